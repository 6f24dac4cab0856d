"""Latest record per key, and ordered neighbours within a key, safe for hot keys.

``latest_per_key`` is an aggregation (``max`` over a struct led by the ordering columns), so
each task reduces its share of a hot key to one row before the shuffle; a window would send
every delivery of that key to one task.

``previous_in_order`` / ``next_in_order`` give each row its neighbour's values within a key.
Rows are windowed per (key, time bucket), and only the first (or last) row of each bucket
looks across buckets, through a per-bucket summary whose size is the number of buckets. A key
holding a third of all rows is thus split over its buckets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None,
                   count_from: str | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order``; ties broken by the whole row, so the
    pick is deterministic. ``count_as`` adds the number of rows (or the sum of
    ``count_from``) per key."""
    others = [c for c in df.columns if c not in keys and c != count_from]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    aggs = [F.max(packed).alias("_best")]
    if count_as:
        aggs.append((F.sum(count_from) if count_from else F.count(F.lit(1))).cast("bigint").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_best._row").getField(c).alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def hour_bucket(ts: str, seconds: int = 3600) -> Column:
    """Whole periods of ``seconds`` (default one hour) since the epoch, in UTC."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def _neighbour(df: DataFrame, keys: list[str], order: list[str], bucket: Column, values: list[str],
               prefix: str, forward: bool) -> DataFrame:
    b = "_bucket"
    data = df.withColumn(b, bucket)
    ordered = [F.col(o).desc() for o in order] if forward else [F.col(o).asc() for o in order]
    w_in = Window.partitionBy(*keys, b).orderBy(*ordered)
    state = F.struct(F.lit(True).alias("_exists"), *[F.col(v).alias(v) for v in values])
    step = F.lag(state).over(w_in)
    data = data.withColumn("_rank", F.row_number().over(w_in)).withColumn("_nb", step)

    edge = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], state.alias("_s"))
    pick = F.min(edge) if forward else F.max(edge)
    summary = data.groupBy(*keys, b).agg(pick.alias("_edge"))
    w_b = Window.partitionBy(*keys).orderBy(F.col(b).desc() if forward else F.col(b).asc())
    summary = summary.select(*keys, b, F.lag("_edge._s").over(w_b).alias("_cross"))

    firsts = data.where(F.col("_rank") == 1).join(summary, [*keys, b], "left") \
        .withColumn("_nb", F.col("_cross")).drop("_cross")
    rest = data.where(F.col("_rank") > 1)
    both = firsts.unionByName(rest)
    named = {f"{prefix}{v}": F.col("_nb").getField(v) for v in values}
    named[f"{prefix}exists"] = F.coalesce(F.col("_nb._exists"), F.lit(False))
    return both.withColumns(named).drop("_nb", "_rank", b)


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                      prefix: str = "prev_", bucket: Column | None = None) -> DataFrame:
    """Add ``<prefix><value>`` from the previous row of the same key in ``order`` (NULL for
    the first) and ``<prefix>exists``. ``bucket`` (default: UTC hour of the first ordering
    column) must not decrease along ``order``."""
    return _neighbour(df, keys, order, bucket if bucket is not None else hour_bucket(order[0]),
                      values, prefix, forward=False)


def next_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "next_", bucket: Column | None = None) -> DataFrame:
    """As ``previous_in_order`` for the following row."""
    return _neighbour(df, keys, order, bucket if bucket is not None else hour_bucket(order[0]),
                      values, prefix, forward=True)
