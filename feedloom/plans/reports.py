"""Aggregate reports over the brand feeds.

Counts per id are planned as two aggregations: first per (id, brand), which Spark combines
on the map side so a place delivered millions of times leaves each task as one row, then
per id over at most one row per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.postal import anomaly_reason, province, province_sql
from feedloom.functions.text import distinct_non_blank
from feedloom.operators.conform import union_all
from feedloom.plans.places import catalog_base
from feedloom.sources.feeds import (
    BRANDS, FEEDS_SQL, HOURS_BRANDS, SERVICE_BRANDS, feed_path, read_feed, union_feeds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _rows_per_id_and_brand(spark: SparkSession, folder: str) -> DataFrame:
    ids = union_all([read_feed(spark, folder, b).select("brand", "placeId") for b in BRANDS])
    return ids.where(F.col("placeId").isNotNull()).groupBy("placeId", "brand").agg(F.count(F.lit(1)).alias("n"))


def distinct_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-NULL placeId with the number of feeds carrying it and its row count."""
    per_brand = _rows_per_id_and_brand(spark, folder)
    return per_brand.groupBy("placeId").agg(
        F.count(F.lit(1)).cast("int").alias("feeds"), F.sum("n").cast("bigint").alias("rows")
    )


DISTINCT_PLACE_IDS_SQL = f"""
SELECT placeId, CAST(count(DISTINCT brand) AS INTEGER) AS feeds, count(*) AS rows
FROM ({FEEDS_SQL}) WHERE placeId IS NOT NULL GROUP BY placeId
"""


def cross_feed_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids used by two or more feeds, with the sorted brand list and total rows."""
    per_brand = _rows_per_id_and_brand(spark, folder)
    out = per_brand.groupBy("placeId").agg(
        F.array_sort(F.collect_list("brand")).alias("brands"), F.sum("n").cast("bigint").alias("rows")
    )
    return out.where(F.size("brands") >= 2)


CROSS_FEED_ID_COLLISIONS_SQL = f"""
SELECT placeId, list_sort(list(DISTINCT brand)) AS brands, count(*) AS rows
FROM ({FEEDS_SQL}) WHERE placeId IS NOT NULL GROUP BY placeId HAVING count(DISTINCT brand) >= 2
"""


def lag_seconds(later: str = "deliveredAt", earlier: str = "extractedAt"):
    """Exact difference of two timestamps in seconds, as double."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY)).cast("int"))


def late_delivery_report(spark: SparkSession, folder: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per brand and UTC extraction day: rows, rows delivered late, and the longest delay."""
    df = union_all([read_feed(spark, folder, b).select("brand", "extractedAt", "deliveredAt") for b in BRANDS])
    lag = lag_seconds()
    return df.groupBy("brand", utc_date("extractedAt").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > late_after_hours * 3600, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


LATE_DELIVERY_REPORT_SQL = f"""
SELECT brand, CAST(extractedAt AT TIME ZONE 'UTC' AS DATE) AS extract_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(deliveredAt) - epoch_us(extractedAt) > 86400000000) AS late_rows,
       max((epoch_us(deliveredAt) - epoch_us(extractedAt)) / 1e6) AS max_lag_seconds
FROM ({FEEDS_SQL}) GROUP BY ALL
"""


def postal_code_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code texts per brand with no province, why, and how many rows carry them."""
    df = union_feeds(spark, folder).select("brand", F.col("address.postalcode").alias("postalcode"))
    df = df.withColumn("reason", anomaly_reason(F.col("postalcode")))
    return df.where(F.col("reason").isNotNull()).groupBy("brand", "postalcode", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


POSTAL_CODE_ANOMALIES_SQL = f"""
SELECT brand, address.postalcode AS postalcode,
       CASE WHEN address.postalcode IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(trim(address.postalcode, ' '), '[0-9]+') THEN 'not_digits'
            ELSE 'out_of_range' END AS reason,
       count(*) AS rows
FROM ({FEEDS_SQL}) WHERE {province_sql('address.postalcode')} IS NULL GROUP BY ALL
"""


def partner_counts_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and non-blank partner: places listing it in any delivery, and rows listing it."""
    df = union_feeds(spark, folder, SERVICE_BRANDS)
    pairs = df.select("brand", "placeId", F.explode(distinct_non_blank(F.col("sellingPartners"))).alias("partner"))
    per_place = pairs.groupBy("brand", "partner", "placeId").agg(F.count(F.lit(1)).alias("n"))
    return per_place.groupBy("brand", "partner").agg(
        F.count(F.col("placeId")).alias("places"), F.sum("n").cast("bigint").alias("rows")
    )


PARTNER_COUNTS_BY_BRAND_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT brand, placeId, extractedAt, deliveredAt, row_id, partner FROM (
    SELECT brand, placeId, extractedAt, deliveredAt, row_number() OVER () AS row_id,
           unnest(sellingPartners) AS partner
    FROM ({FEEDS_SQL}) WHERE brand IN ('VELA', 'ORBA', 'TIKO'))
  WHERE NOT (partner IS NULL OR regexp_full_match(partner, ' *'))
)
SELECT brand, partner, count(DISTINCT placeId) AS places, count(*) AS rows FROM pairs GROUP BY ALL
"""


def _profile_fields(schema: T.StructType):
    """(dotted path, column expression, data type) of each top-level scalar or array column
    and each field of a top-level struct."""
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            for g in f.dataType.fields:
                yield f"{f.name}.{g.name}", F.col(f"`{f.name}`").getField(g.name), g.dataType
        else:
            yield f.name, F.col(f"`{f.name}`"), f.dataType


def profile_feed(df: DataFrame, brand: str) -> DataFrame:
    """Rows, NULLs, blank strings and empty arrays of every field, in one aggregation pass."""
    fields = list(_profile_fields(df.schema))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, c, t) in enumerate(fields):
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(t, T.StringType):
            aggs.append(F.count(F.when(c.rlike(r"^ *\z"), 1)).alias(f"b{i}"))
        if isinstance(t, T.ArrayType):
            aggs.append(F.count(F.when(F.size(c) == 0, 1)).alias(f"e{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(path).alias("field"),
            F.col(f"n{i}").alias("nulls"),
            (F.col(f"b{i}") if isinstance(t, T.StringType) else F.lit(None).cast("bigint")).alias("blanks"),
            (F.col(f"e{i}") if isinstance(t, T.ArrayType) else F.lit(None).cast("bigint")).alias("empties"),
        )
        for i, (path, _, t) in enumerate(fields)
    ]
    exploded = totals.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    return exploded.select(F.lit(brand).alias("brand"), "field", "rows", "nulls", "blanks", "empties")


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every field of every feed as delivered."""
    return union_all([profile_feed(spark.read.parquet(feed_path(folder, b)), b) for b in BRANDS])


def active_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows and distinct places per brand and active flag, counted with SQL text.

    The catalog is bound to the query as a parameter, which names it with a view private to
    this query, so concurrent jobs never see each other's names.
    """
    catalog = catalog_base(union_feeds(spark, folder))
    return spark.sql(
        "SELECT brand, isActive, count(*) AS row_count, count(DISTINCT placeId) AS places "
        "FROM {catalog} GROUP BY brand, isActive",
        catalog=catalog,
    )


ACTIVE_COUNTS_SQL = f"""
SELECT brand, isActive, count(*) AS row_count, count(DISTINCT placeId) AS places
FROM ({FEEDS_SQL}) GROUP BY ALL
"""


def approx_distinct_places_by_brand(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct place ids per brand (relative error ``rsd``)."""
    df = union_all([read_feed(spark, folder, b).select("brand", "placeId") for b in BRANDS])
    return df.groupBy("brand").agg(F.approx_count_distinct("placeId", rsd).cast("double").alias("places_estimate"))


def opening_minutes(entry) -> tuple:
    """(is good, minutes) of an opening-hours entry; HHMM numbers read as hours and minutes."""
    opens, closes = entry.getField("opens"), entry.getField("closes")
    good = (
        (entry.getField("isOpenForTheDay") == F.lit(True))
        & opens.isNotNull() & closes.isNotNull() & (closes >= opens)
    )
    minutes = (F.floor(closes / 100) * 60 + closes % 100) - (F.floor(opens / 100) * 60 + opens % 100)
    return good, minutes


def approx_open_minutes_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per brand: exact count of good opening-hours entries and approximate median and p90
    of their minutes (rank error about 1/``accuracy``)."""
    df = union_feeds(spark, folder, HOURS_BRANDS).select(
        "brand", F.explode("placeSearchOpeningHours").alias("h")
    )
    good, minutes = opening_minutes(F.col("h"))
    df = df.where(good).select("brand", minutes.cast("double").alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return df.groupBy("brand").agg(F.count(F.lit(1)).alias("entries"), q.alias("q")).select(
        "brand", "entries", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes")
    )


def _distinct_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    codes = union_all([read_feed(spark, folder, b).select(F.col("address.postalcode").alias("postalcode"))
                       for b in BRANDS])
    return codes.distinct()


def province_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct postal code text (NULL included) with its province, bounds inclusive."""
    codes = _distinct_postal_codes(spark, folder)
    return codes.withColumn("province", province(F.col("postalcode")))


PROVINCE_LOOKUP_SQL = f"""
SELECT postalcode, {province_sql('postalcode')} AS province
FROM (SELECT DISTINCT address.postalcode AS postalcode FROM ({FEEDS_SQL}))
"""


def province_lookup_compat(spark: SparkSession, folder: str) -> DataFrame:
    """As ``province_lookup`` with upper bounds excluded and ' ' when nothing matches."""
    codes = _distinct_postal_codes(spark, folder)
    return codes.withColumn("province", province(F.col("postalcode"), upper_inclusive=False, default=" "))


# DuckDB cross-check of province_lookup_compat: upper bounds excluded, ' ' when unmatched.
PROVINCE_LOOKUP_COMPAT_SQL = f"""
SELECT postalcode, coalesce({province_sql('postalcode', upper_inclusive=False)}, ' ') AS province
FROM (SELECT DISTINCT address.postalcode AS postalcode FROM ({FEEDS_SQL}))
"""
