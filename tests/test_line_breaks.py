"""Values that end in or hold a line break are neither blank, nor codes, nor cut in key tables."""

import os

from pyspark.sql import functions as F

from feedloom.functions import postal, text


def test_a_line_break_is_not_blank(spark):
    df = spark.createDataFrame([("\n",), ("  \n",), ("  ",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(text.is_blank(F.col("v"))).collect()] == [False, False, True, True, True]


def test_a_code_ends_with_its_last_digit(spark):
    df = spark.createDataFrame([("1234\n",), (" 01234 ",), ("1234 \n",)], "v string")
    got = df.select(postal.province(F.col("v")), postal.is_digit_code(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(None, False), ("Brussel", True), (None, False)]
