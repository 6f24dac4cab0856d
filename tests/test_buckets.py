import glob
import os

from pyspark.sql import functions as F

from feedloom.sources import buckets
from helpers import rows_of


def add(spark, root, rows, count=8):
    new = spark.createDataFrame(rows, "k long, v long")
    merge = buckets.Merge(spark, root, new, ["k"], buckets=count)
    old = merge.stored()
    merge.write((new if old is None else old.unionByName(new)).groupBy("k").agg(F.max("v").alias("v")))
    return merge


def test_untouched_buckets_keep_their_files(spark, scratch):
    assert buckets.read_table(spark, scratch) is None
    add(spark, scratch, [(k, 0) for k in range(40)]).commit()
    before = set(buckets.read_table(spark, scratch).inputFiles())
    merge = add(spark, scratch, [(3, 5), (100, 1)])
    assert len(merge.touched) <= 2
    assert rows_of(buckets.read_table(spark, scratch)) == sorted(((k, 0) for k in range(40)), key=repr)
    merge.commit()
    table = buckets.read_table(spark, scratch)
    assert rows_of(table) == rows_of(spark.createDataFrame([(k, 5 if k == 3 else 0) for k in range(40)] + [(100, 1)], "k long, v long"))
    after = set(table.inputFiles())
    assert len(before - after) <= 2 and len(before & after) >= 5
    written = glob.glob(os.path.join(merge.path, "rows", "bucket=*"))
    assert len(written) == len(merge.touched)


def test_no_rows(spark, scratch):
    add(spark, scratch, []).commit()
    assert buckets.read_table(spark, scratch).count() == 0
    add(spark, scratch, [(1, 1)]).commit()
    add(spark, scratch, []).commit()
    assert rows_of(buckets.read_table(spark, scratch)) == [(1, 1)]
