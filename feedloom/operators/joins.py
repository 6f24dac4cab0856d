"""Joins that stay balanced when one key holds a large share of the rows.

``split_join`` finds the keys holding at least ``hot_fraction`` of the large side's rows (at
most 1/``hot_fraction`` of them, so the list is small by construction), joins those rows
against a broadcast of the matching small-side rows, whose count is checked first, and
joins the rest with an ordinary shuffle join. No row is dropped or sampled; the hot rows
simply never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the large side's rows.
HOT_FRACTION = 0.01
# Most small-side rows, and bytes (estimated from the values), that may be broadcast.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def within_bound(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of values.

    One aggregation over the (small) frame: text and binary values count their length,
    other values 8 bytes; nested values count their JSON text.
    """
    from pyspark.sql import types as T

    sizes = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            sizes.append(F.coalesce(F.length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes.cast("bigint")).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key (NULL included), combined on the map side: one row per distinct key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def hot_from_counts(counts: DataFrame, key: str, hot_fraction: float = HOT_FRACTION) -> list:
    """Keys of a ``key_counts`` table holding at least ``hot_fraction`` of all rows."""
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(1, int(total * hot_fraction))
    limit = int(1 / hot_fraction) + 1
    hot = counts.where(F.col(key).isNotNull() & (F.col("_n") >= threshold)).limit(limit)
    return [r[key] for r in hot.collect()]


def hot_keys(df: DataFrame, key: str, hot_fraction: float = HOT_FRACTION) -> list:
    """Keys holding at least ``hot_fraction`` of the rows (never more than 1/hot_fraction)."""
    return hot_from_counts(key_counts(df, key), key, hot_fraction)


def semi_join_small(big: DataFrame, small_keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``big`` whose key is (or, with 'left_anti', is not) in ``small_keys``.

    The key list is broadcast when its size is within bound, so the large side is filtered
    in place without a shuffle; otherwise both sides are shuffled.
    """
    keys = small_keys.select(key).distinct()
    if within_bound(keys):
        keys = F.broadcast(keys)
    return big.join(keys, key, how)


def split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
               hot: list | None = None, hot_fraction: float = HOT_FRACTION) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``how`` is 'inner', 'left' or 'left_semi'/'left_anti'; the large side is always the left.
    """
    hot = hot_keys(big, key, hot_fraction) if hot is None else hot
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    small_hot = small.where(is_hot)
    if not within_bound(small_hot):
        return big.join(small, key, how)
    hot_part = big.where(is_hot).join(F.broadcast(small_hot), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def keyed_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot: list | None = None,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a per-key table (keys, key material) onto large data.

    When the small side is within ``max_broadcast_rows`` rows and ``MAX_BROADCAST_BYTES``
    (checked, not assumed) it is broadcast and the large side is joined where it lies, with
    no shuffle of its wide rows. A larger per-key table is joined by ``split_join``, hot keys
    apart.
    """
    if within_bound(small, max_broadcast_rows):
        return big.join(F.broadcast(small), key, how)
    return split_join(big, small, key, how, hot=hot)
