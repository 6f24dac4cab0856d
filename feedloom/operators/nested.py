"""Reshaping nested values: exploding arrays, flattening structs, editing struct fields.

Arrays are cleaned (blank elements removed, repeats removed) with higher-order functions
*before* they are exploded, so the fan-out carries no rows that a later filter or
deduplication would throw away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import distinct_non_blank, is_blank


def explode_distinct(df: DataFrame, column: str, drop_blank: bool = True, keep_empty: bool = False,
                     dedupe_rows: bool = True) -> DataFrame:
    """Replace an array column in place by one row per distinct element.

    Blank string elements are dropped first (``drop_blank``; struct arrays skip that step).
    A NULL, empty or all-blank array drops its row unless ``keep_empty``, which gives one row
    with a NULL element instead. ``dedupe_rows`` removes exact duplicate output rows.
    """
    from pyspark.sql import types as T

    arr = F.col(column)
    elem_type = df.schema[column].dataType.elementType
    cleaned = distinct_non_blank(arr) if drop_blank and isinstance(elem_type, T.StringType) \
        else F.array_distinct(arr)
    gen = F.explode_outer(cleaned) if keep_empty else F.explode(cleaned)
    out = df.withColumn(column, gen)
    return out.dropDuplicates() if dedupe_rows else out


def flatten_struct(df: DataFrame, struct: str, fields: list[str] | None = None,
                   keep_struct: bool = True, sep: str = "_") -> DataFrame:
    """Copy struct fields to top-level columns named ``<struct><sep><field>``.

    All copies are NULL when the struct is NULL. ``fields`` defaults to every field.
    """
    names = fields or [f.name for f in df.schema[struct].dataType.fields]
    out = df.withColumns({f"{struct}{sep}{f}": F.col(struct).getField(f) for f in names})
    return out if keep_struct else out.drop(struct)


def element_fields(element: Column, prefix: str, fields: list[str]) -> list[Column]:
    """Columns ``<prefix>_<field>`` read from a struct-valued expression."""
    return [element.getField(f).alias(f"{prefix}_{f}") for f in fields]


def flatten_closures(df: DataFrame, column: str = "temporaryClosures") -> DataFrame:
    """One row per distinct closure with ``<column>_from`` and ``_till``; the array is dropped.

    A NULL or empty array (including a conformed string-typed one) gives one row of NULLs,
    as does a NULL element. Exact duplicate output rows are removed.
    """
    e = F.explode_outer(F.array_distinct(F.col(column))).alias("_closure")
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    exploded = df.select(*others, e)
    return exploded.select(
        *others, *element_fields(F.col("_closure"), column, ["from", "till"])
    ).dropDuplicates()


OPENING_HOURS_FIELDS = ["date", "opens", "closes", "isToday", "isOpenForTheDay"]


def flatten_opening_hours(df: DataFrame, column: str = "placeSearchOpeningHours",
                          fields: list[str] = OPENING_HOURS_FIELDS) -> DataFrame:
    """One row per distinct opening-hours entry with its fields as ``<column>_<field>``.

    Rows whose array is NULL or empty give no row; a NULL entry gives one row of NULLs.
    The array is dropped and exact duplicate output rows are removed.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    exploded = df.select(*others, F.explode(F.array_distinct(F.col(column))).alias("_entry"))
    return exploded.select(*others, *element_fields(F.col("_entry"), column, fields)).dropDuplicates()


def non_blank_positions(df: DataFrame, column: str, keep: list[str],
                        value: str = "value") -> DataFrame:
    """One row per non-blank element with its 1-based ``position``; repeats kept."""
    exploded = df.select(*keep, F.posexplode(F.col(column)).alias("_pos", value))
    return exploded.where(~is_blank(F.col(value))).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), value
    )


def array_presence(df: DataFrame, column: str, flag: str, count: str) -> DataFrame:
    """Add ``flag`` (at least one element, NULL elements counting) and ``count`` (0 for NULL)."""
    n = F.coalesce(F.size(F.col(column)), F.lit(0))
    n = F.when(F.col(column).isNull(), F.lit(0)).otherwise(n)
    return df.withColumns({flag: n > 0, count: n.cast("int")})


def update_field(df: DataFrame, struct: str, field: str, value: Column) -> DataFrame:
    """Replace or append one struct field; siblings stay, and a NULL struct stays NULL."""
    return df.withColumn(struct, F.col(struct).withField(field, value))
