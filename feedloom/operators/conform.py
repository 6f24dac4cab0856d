"""Schema alignment: conform drifted feeds to a declared schema, report drift, union.

Conforming is a single projection built from the two schemas, so Catalyst prunes it like any
other ``select``: a job that reads three columns of a conformed feed scans only those.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A feed field whose type cannot be brought to the declared type."""


@dataclass(frozen=True)
class FieldDifference:
    field: str
    feed_type: str | None
    target_type: str | None
    action: str  # null_fill | convert_empty | ignore | fail


def _is_string_array(t: T.DataType) -> bool:
    return isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StringType)


def _null(t: T.DataType) -> Column:
    return F.lit(None).cast(t)


def _empty_only(c: Column, target: T.ArrayType, path: str) -> Column:
    """An array<string> that may only be NULL or empty, as an array of ``target``'s type.

    A non-empty value fails the task: its strings cannot be read as the declared elements.
    """
    return (
        F.when(c.isNull(), _null(target))
        .when(F.size(c) == 0, F.array().cast(target))
        .otherwise(F.raise_error(F.lit(f"cannot conform non-empty {path} to {target.simpleString()}")))
    )


def conform_column(c: Column, source: T.DataType, target: T.DataType, path: str) -> Column:
    """Expression turning a value of type ``source`` into ``target``, fields matched by name."""
    if source == target:
        return c
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        parts = [
            (conform_column(c.getField(f.name), have[f.name], f.dataType, f"{path}.{f.name}")
             if f.name in have else _null(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(c.isNull(), _null(target)).otherwise(F.struct(*parts))
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        if _is_string_array(source) and isinstance(target.elementType, T.StructType):
            return _empty_only(c, target, path)
        return F.transform(
            c, lambda x: conform_column(x, source.elementType, target.elementType, path)
        )
    raise SchemaConflict(f"{path}: {source.simpleString()} cannot become {target.simpleString()}")


def conform(df: DataFrame, target: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Select ``target``'s columns in order: typed NULLs for missing ones, nested fields by name.

    Columns named in ``keep`` (such as ``brand``) are placed first, unchanged. Columns that
    are not declared are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in (keep or [])]
    for f in target.fields:
        if f.name in have:
            cols.append(conform_column(F.col(f"`{f.name}`"), have[f.name], f.dataType, f.name).alias(f.name))
        else:
            cols.append(_null(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_differences(source: T.StructType, target: T.StructType, prefix: str = "") -> list[FieldDifference]:
    """Every field where ``source`` differs from ``target``, with the action ``conform`` takes.

    ``convert_empty`` is provisional here: it still needs the data check of
    ``check_convertible`` before the feed may be loaded.
    """
    out: list[FieldDifference] = []
    have = {f.name: f.dataType for f in source.fields}
    want = {f.name: f.dataType for f in target.fields}
    for name, t in want.items():
        path = prefix + name
        if name not in have:
            out.append(FieldDifference(path, None, t.simpleString(), "null_fill"))
            continue
        s = have[name]
        if s == t:
            continue
        if isinstance(s, T.StructType) and isinstance(t, T.StructType):
            out.extend(schema_differences(s, t, path + "."))
        elif (isinstance(s, T.ArrayType) and isinstance(t, T.ArrayType)
              and isinstance(s.elementType, T.StructType) and isinstance(t.elementType, T.StructType)):
            out.extend(schema_differences(s.elementType, t.elementType, path + "."))
        elif _is_string_array(s) and isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
            out.append(FieldDifference(path, s.simpleString(), t.simpleString(), "convert_empty"))
        else:
            out.append(FieldDifference(path, s.simpleString(), t.simpleString(), "fail"))
    for name, s in have.items():
        if name not in want:
            out.append(FieldDifference(prefix + name, s.simpleString(), None, "ignore"))
    return out


def check_convertible(df: DataFrame, diffs: list[FieldDifference]) -> list[FieldDifference]:
    """Confirm each provisional ``convert_empty`` on the data; a non-empty array makes it ``fail``.

    All candidate columns are checked in one aggregation over the pruned columns.
    """
    cands = [d for d in diffs if d.action == "convert_empty"]
    if not cands:
        return diffs
    row = df.select(
        *[F.count(F.when(F.size(F.col(d.field)) > 0, 1)).alias(f"c{i}") for i, d in enumerate(cands)]
    ).first()
    bad = {d.field for i, d in enumerate(cands) if row[f"c{i}"] > 0}
    return [
        FieldDifference(d.field, d.feed_type, d.target_type, "fail") if d.field in bad else d
        for d in diffs
    ]


def add_default_columns(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Set each listed column to a typed NULL, overwriting it if present."""
    return df.withColumns({name: _null(t) for name, t in columns.items()})


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop the listed columns; names the frame does not have are ignored."""
    return df.drop(*names)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
