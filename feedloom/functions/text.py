"""Text predicates shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL, '' or only space characters. A tab, a line break or other white space is not blank."""
    return c.isNull() | c.rlike(r"^ *\z")


def non_blank_elements(arr: Column) -> Column:
    """The array without blank elements, order and repeats kept."""
    return F.filter(arr, lambda x: ~is_blank(x))


def distinct_non_blank(arr: Column) -> Column:
    """Distinct non-blank elements in order of first appearance."""
    return F.array_distinct(non_blank_elements(arr))


def utc_timestamp(text: str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' literal read as UTC, whatever the session time zone."""
    return F.to_timestamp(F.lit(f"{text}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
