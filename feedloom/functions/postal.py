"""Postal code to province by numeric range.

The ranges are data: a list of (name, low, high). The lookup compiles them into one CASE
expression, which stays inside whole-stage code generation and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Belgian postal-code ranges per province (and Brussels), bounds as published.
BELGIAN_PROVINCES = [
    ("Brussel", 1000, 1299),
    ("Waals-Brabant", 1300, 1499),
    ("Vlaams-Brabant", 1500, 1999),
    ("Vlaams-Brabant", 3000, 3499),
    ("Antwerpen", 2000, 2999),
    ("Limburg", 3500, 3999),
    ("Luik", 4000, 4999),
    ("Namen", 5000, 5999),
    ("Henegouwen", 6000, 6599),
    ("Henegouwen", 7000, 7999),
    ("Luxemburg", 6600, 6999),
    ("West-Vlaanderen", 8000, 8999),
    ("Oost-Vlaanderen", 9000, 9999),
]


def trimmed_code(code: Column) -> Column:
    """The code without leading and trailing space characters."""
    return F.regexp_replace(code, r"^ +| +\z", "")


def is_digit_code(code: Column) -> Column:
    """True when the trimmed code is one or more ASCII digits."""
    return trimmed_code(code).rlike(r"^[0-9]+\z")


def postal_number(code: Column) -> Column:
    """The numeric value of a digits-only code (leading zeros allowed), else NULL.

    Codes with more than nine significant digits lie beyond every range and also give NULL,
    so the value never overflows. One regular expression and no CASE, so range tests on the
    result stay flat instead of being pushed into branches.
    """
    return F.regexp_extract(code, r"^ *0*([0-9]{1,9}) *\z", 1).try_cast("int")


def province(code: Column, ranges=BELGIAN_PROVINCES, upper_inclusive: bool = True,
             default: str | None = None) -> Column:
    """Name of the first range holding the code's number; ``default`` when none does.

    ``upper_inclusive=False`` excludes each range's upper bound.
    """
    n = postal_number(code)
    expr = None
    for name, lo, hi in ranges:
        cond = (n >= lo) & ((n <= hi) if upper_inclusive else (n < hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default).cast("string"))


def anomaly_reason(code: Column, ranges=BELGIAN_PROVINCES) -> Column:
    """Why a code has no province: missing, not_digits or out_of_range; NULL when it has one."""
    return (
        F.when(code.isNull(), F.lit("missing"))
        .when(~is_digit_code(code), F.lit("not_digits"))
        .when(province(code, ranges).isNull(), F.lit("out_of_range"))
    )


# The same province rule in DuckDB SQL, used to cross-check the Spark expression.
# ``{code}`` stands for the postal-code expression.
PROVINCE_NUMBER_SQL = """(CASE
  WHEN NOT regexp_full_match(trim({code}, ' '), '[0-9]+') THEN NULL
  WHEN ltrim(trim({code}, ' '), '0') = '' THEN 0
  WHEN length(ltrim(trim({code}, ' '), '0')) > 9 THEN -1
  ELSE CAST(ltrim(trim({code}, ' '), '0') AS INTEGER) END)"""
PROVINCE_CASE_SQL = """(CASE
  WHEN {n} >= 1000 AND {n} {le} 1299 THEN 'Brussel'
  WHEN {n} >= 1300 AND {n} {le} 1499 THEN 'Waals-Brabant'
  WHEN {n} >= 1500 AND {n} {le} 1999 THEN 'Vlaams-Brabant'
  WHEN {n} >= 3000 AND {n} {le} 3499 THEN 'Vlaams-Brabant'
  WHEN {n} >= 2000 AND {n} {le} 2999 THEN 'Antwerpen'
  WHEN {n} >= 3500 AND {n} {le} 3999 THEN 'Limburg'
  WHEN {n} >= 4000 AND {n} {le} 4999 THEN 'Luik'
  WHEN {n} >= 5000 AND {n} {le} 5999 THEN 'Namen'
  WHEN {n} >= 6000 AND {n} {le} 6599 THEN 'Henegouwen'
  WHEN {n} >= 7000 AND {n} {le} 7999 THEN 'Henegouwen'
  WHEN {n} >= 6600 AND {n} {le} 6999 THEN 'Luxemburg'
  WHEN {n} >= 8000 AND {n} {le} 8999 THEN 'West-Vlaanderen'
  WHEN {n} >= 9000 AND {n} {le} 9999 THEN 'Oost-Vlaanderen'
  END)"""


def province_sql(code: str, upper_inclusive: bool = True) -> str:
    """DuckDB text of the province rule for the SQL expression ``code``."""
    return PROVINCE_CASE_SQL.format(n=PROVINCE_NUMBER_SQL.format(code=code), le="<=" if upper_inclusive else "<")
