"""Current state of each place, its history, and reports over the current places.

A place is identified by (brand, placeId): ids are the brand's own, and one id can occur in
two feeds. The current record is the delivery with the greatest extractedAt, then greatest
deliveredAt, so late arrivals never overwrite newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.postal import province, province_sql
from feedloom.functions.text import distinct_non_blank, utc_timestamp
from feedloom.operators.joins import semi_join_small
from feedloom.operators.latest import hour_bucket, latest_per_key, next_in_order, previous_in_order
from feedloom.plans.reports import opening_minutes
from feedloom.schema import TAGGED_COLUMNS
from feedloom.sources import buckets, snapshots
from feedloom.sources.feeds import BRANDS, FEEDS_SQL, HOURS_BRANDS, union_feeds, union_feeds_by_file
from feedloom.workspace import run_dir

PLACE_KEY = ["brand", "placeId"]
EVENT_ORDER = ["extractedAt", "deliveredAt"]
STATE = ["isActive", "sourceStatus", "temporaryClosures"]
# Deliveries tied on both times are ranked by their state, then by their other columns.
RANK = [*EVENT_ORDER, *STATE]
CURRENT_COLUMNS = TAGGED_COLUMNS + ["deliveries"]


def current_records(rows: DataFrame) -> DataFrame:
    """One row per (brand, placeId): the latest delivery, plus ``deliveries``, the row count."""
    return latest_per_key(rows, PLACE_KEY, RANK, count_as="deliveries").select(*CURRENT_COLUMNS)


def upsert_current(spark: SparkSession, store: str, rows: DataFrame, source: str | None = None) -> DataFrame:
    """Merge conformed deliveries into the stored current table; returns the whole table.

    Stored rows carry their delivery counts, which add up with the new rows' counts. Only the
    buckets of places that the deliveries touch are read and written (see ``sources.buckets``).
    """
    merge = buckets.Merge(spark, store, rows, PLACE_KEY, source)
    incoming, stored = rows.withColumn("_n", F.lit(1).cast("bigint")), merge.stored()
    if stored is not None:
        incoming = stored.withColumnRenamed("deliveries", "_n").select(*incoming.columns).unionByName(incoming)
    merge.write(latest_per_key(incoming, PLACE_KEY, RANK, count_as="deliveries", count_from="_n").select(*CURRENT_COLUMNS))
    merge.commit()
    return buckets.read_table(spark, store)


def current_places(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert every delivery of the five feeds into a stored current-places table.

    Files that the table has taken in before are left out, so a second run counts nothing twice.
    """
    store = store or run_dir(spark, "current_places")
    rows = union_feeds_by_file(spark, folder)
    return upsert_current(spark, store, semi_join_small(rows, snapshots.new_files(spark, rows, store), "_file").drop("_file"))


def places_as_of(spark: SparkSession, folder: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Each place's record as it stood at ``as_of`` (UTC), by extraction time."""
    rows = union_feeds(spark, folder).where(F.col("extractedAt") <= utc_timestamp(as_of))
    return latest_per_key(rows, PLACE_KEY, RANK).select(*TAGGED_COLUMNS)


HISTORY_COLUMNS = ["brand", "placeId", *STATE, "valid_from", "valid_to", "is_current"]


def one_state_per_extraction(state_rows: DataFrame) -> DataFrame:
    """(place, extractedAt, deliveredAt, state): the state each extraction time ends up with."""
    return latest_per_key(state_rows.select(*PLACE_KEY, *RANK), [*PLACE_KEY, "extractedAt"], ["deliveredAt", *STATE]) \
        .select(*PLACE_KEY, *RANK)


def history_from_rows(state_rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Versions of (isActive, sourceStatus, temporaryClosures) per place from state rows.

    A place has one state per extraction time: that of the last delivery, the greatest state
    among deliveries still tied. A version starts at a state that differs from the one before
    and ends where the next version starts. States are windowed per place and period of
    ``bucket_seconds`` of extraction time; a shorter period splits a place that delivers in
    bursts over more tasks.
    """
    bucket = hour_bucket("extractedAt", bucket_seconds)
    rows = one_state_per_extraction(state_rows)
    rows = previous_in_order(rows, PLACE_KEY, ["extractedAt"], STATE, bucket=bucket)
    same = F.struct(*[F.col(s) for s in STATE]).eqNullSafe(F.struct(*[F.col(f"prev_{s}") for s in STATE]))
    starts = rows.where(~F.col("prev_exists") | ~same).select(*PLACE_KEY, "extractedAt", *STATE)
    starts = next_in_order(starts, PLACE_KEY, ["extractedAt"], ["extractedAt"], bucket=bucket)
    return starts.select(
        *PLACE_KEY, *STATE,
        F.col("extractedAt").alias("valid_from"),
        F.col("next_extractedAt").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )


def merge_history(spark: SparkSession, store: str, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into the stored history; returns the whole history.

    The store keeps one state per extraction time next to the versions. The versions of the
    touched buckets are rebuilt from their states, so a late row lands in its place in time and
    closes or splits the right version; all other buckets keep their files.
    """
    new = deliveries.select(*PLACE_KEY, *RANK)
    merge = buckets.Merge(spark, store, new, PLACE_KEY)
    stored = merge.stored("states")
    states = merge.write(one_state_per_extraction(new if stored is None else stored.unionByName(new)), "states")
    merge.write(history_from_rows(states).select(*HISTORY_COLUMNS), "versions")
    merge.commit()
    return buckets.read_table(spark, store, "versions")


def place_change_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Validity-dated versions of each place's status fields, merged into a stored history."""
    return merge_history(spark, store or run_dir(spark, "place_history"), union_feeds(spark, folder))


def _current(spark: SparkSession, folder: str, brands=BRANDS) -> DataFrame:
    return current_records(union_feeds(spark, folder, brands))


def _good(entry):
    return opening_minutes(entry)[0]


def weekly_opening_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per current place with opening hours: good days, their minutes, and inconsistent entries.

    Computed with array functions on each record's distinct entries, without exploding.
    """
    cur = _current(spark, folder, HOURS_BRANDS).where(F.size("placeSearchOpeningHours") > 0)
    days = F.array_distinct("placeSearchOpeningHours")
    return cur.select(
        "brand", "placeId",
        F.size(F.filter(days, _good)).cast("int").alias("days_open"),
        F.aggregate(F.filter(days, _good), F.lit(0).cast("bigint"),
                    lambda acc, e: acc + opening_minutes(e)[1].cast("bigint")).alias("open_minutes"),
        F.size(F.filter(days, lambda e: (e.getField("isOpenForTheDay") == F.lit(True)) & ~_good(e)))
        .cast("int").alias("bad_entries"),
    )


def places_closed_on_date(spark: SparkSession, folder: str, day: str = "2026-03-15") -> DataFrame:
    """Current places with a distinct temporary closure covering ``day`` (text comparison;
    a NULL till never ends)."""
    cur = _current(spark, folder).select("brand", "placeId", "commercialName",
                                         F.explode(F.array_distinct("temporaryClosures")).alias("c"))
    d = F.lit(day)
    hit = (F.col("c.from") <= d) & (F.col("c.till").isNull() | (d <= F.col("c.till")))
    return cur.where(F.col("c").isNotNull() & hit).select(
        "brand", "placeId", "commercialName",
        F.col("c.from").alias("closure_from"), F.col("c.till").alias("closure_till"),
    )


def service_coverage_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Current places offering each service, per province (NULL province its own group)."""
    cur = _current(spark, folder).select(
        province(F.col("address.postalcode")).alias("province"),
        F.explode(distinct_non_blank(F.col("handoverServices"))).alias("service"),
    )
    return cur.groupBy("province", "service").agg(F.count(F.lit(1)).alias("places"))


def link_same_location_places(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of current places sharing a rounded location or a placeId."""
    from feedloom.operators.components import connected_groups

    cur = _current(spark, folder).select("brand", "placeId", "geoCoordinates")
    lat, lon = F.col("geoCoordinates.latitude"), F.col("geoCoordinates.longitude")
    usable = lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
    loc = F.when(usable, F.concat_ws(",", F.round(lat, 3).cast("string"), F.round(lon, 3).cast("string")))
    edges = cur.select(
        "brand", "placeId",
        F.array_compact(F.array(F.concat(F.lit("L:"), loc), F.concat(F.lit("I:"), F.col("placeId").cast("string"))))
        .alias("hubs"),
    ).select("brand", "placeId", F.explode("hubs").alias("hub"))
    return connected_groups(spark, edges, ["brand", "placeId"], "placeId", "hub")



# DuckDB cross-checks.
_CURRENT_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT f.*, count(*) OVER (PARTITION BY brand, placeId) AS deliveries,
         row_number() OVER (PARTITION BY brand, placeId ORDER BY extractedAt DESC, deliveredAt DESC,
                            isActive DESC NULLS LAST, sourceStatus DESC NULLS LAST, temporaryClosures DESC NULLS LAST,
                            {others}) AS _rn
  FROM ({feeds}) f {where}) WHERE _rn = 1
"""
_OTHERS_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in TAGGED_COLUMNS if c not in PLACE_KEY + RANK)
CURRENT_PLACES_SQL = _CURRENT_SQL.format(feeds=FEEDS_SQL, where="", others=_OTHERS_SQL)
PLACES_AS_OF_SQL = f"""
SELECT * EXCLUDE (deliveries) FROM ({_CURRENT_SQL.format(
    feeds=FEEDS_SQL, others=_OTHERS_SQL, where="WHERE extractedAt <= TIMESTAMPTZ '2026-04-01 00:00:00+00'")})
"""
PLACE_CHANGE_HISTORY_SQL = f"""
WITH r AS (SELECT brand, placeId, extractedAt, isActive, sourceStatus, temporaryClosures FROM ({FEEDS_SQL})
           QUALIFY row_number() OVER (PARTITION BY brand, placeId, extractedAt ORDER BY deliveredAt DESC,
             isActive DESC NULLS LAST, sourceStatus DESC NULLS LAST, temporaryClosures DESC NULLS LAST) = 1),
l AS (SELECT *, lag(struct_pack(a := isActive, s := sourceStatus, t := temporaryClosures)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY brand, placeId ORDER BY extractedAt)),
s AS (SELECT * FROM l WHERE rn = 1
      OR prev IS DISTINCT FROM struct_pack(a := isActive, s := sourceStatus, t := temporaryClosures))
SELECT brand, placeId, isActive, sourceStatus, temporaryClosures, extractedAt AS valid_from,
       lead(extractedAt) OVER w AS valid_to, lead(extractedAt) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY brand, placeId ORDER BY extractedAt)
"""
_GOOD = ("e.isOpenForTheDay AND e.opens IS NOT NULL AND e.closes IS NOT NULL AND e.closes >= e.opens")
_MINUTES = "(e.closes // 100 * 60 + e.closes % 100) - (e.opens // 100 * 60 + e.opens % 100)"
WEEKLY_OPENING_MINUTES_SQL = f"""
SELECT brand, placeId,
  CAST(len(list_filter(list_distinct(placeSearchOpeningHours), lambda e: {_GOOD})) AS INTEGER) AS days_open,
  CAST(coalesce(list_sum(list_transform(list_filter(list_distinct(placeSearchOpeningHours),
       lambda e: {_GOOD}), lambda e: {_MINUTES})), 0) AS BIGINT) AS open_minutes,
  CAST(len(list_filter(list_distinct(placeSearchOpeningHours),
       lambda e: e.isOpenForTheDay AND NOT coalesce({_GOOD}, false))) AS INTEGER) AS bad_entries
FROM ({CURRENT_PLACES_SQL}) WHERE brand <> 'ZUNO' AND len(placeSearchOpeningHours) > 0
"""
PLACES_CLOSED_ON_DATE_SQL = f"""
SELECT brand, placeId, commercialName, c."from" AS closure_from, c.till AS closure_till FROM (
  SELECT brand, placeId, commercialName, unnest(list_distinct(temporaryClosures)) AS c
  FROM ({CURRENT_PLACES_SQL}))
WHERE c IS NOT NULL AND c."from" <= '2026-03-15' AND (c.till IS NULL OR '2026-03-15' <= c.till)
"""
SERVICE_COVERAGE_BY_PROVINCE_SQL = f"""
SELECT province, service, count(*) AS places FROM (
  SELECT {province_sql('address.postalcode')} AS province,
         unnest(list_distinct(list_filter(handoverServices,
                lambda x: NOT (x IS NULL OR regexp_full_match(x, ' *'))))) AS service
  FROM ({CURRENT_PLACES_SQL}))
GROUP BY ALL
"""


def stale_places(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Current places whose latest extraction is more than ``days`` older than the newest
    extraction of their brand's feed: branches a feed has stopped reporting.

    The newest extraction per brand is an aggregation to one row per brand, joined back as a
    broadcast (its size is the number of brands).
    """
    cur = _current(spark, folder).select("brand", "placeId", "commercialName", "extractedAt", "deliveries")
    newest = cur.groupBy("brand").agg(F.max("extractedAt").alias("_newest"))
    lag_days = (F.unix_micros(F.col("_newest")) - F.unix_micros(F.col("extractedAt"))) / F.lit(86_400_000_000.0)
    out = cur.join(F.broadcast(newest), "brand").withColumn("days_behind", lag_days)
    return out.where(F.col("days_behind") > days).select(
        "brand", "placeId", "commercialName", F.col("extractedAt").alias("last_extracted"), "days_behind", "deliveries")


STALE_PLACES_SQL = f"""
WITH c AS ({CURRENT_PLACES_SQL}),
n AS (SELECT brand, max(extractedAt) AS newest FROM c GROUP BY brand)
SELECT c.brand, c.placeId, c.commercialName, c.extractedAt AS last_extracted,
       (epoch_us(n.newest) - epoch_us(c.extractedAt)) / 86400000000.0 AS days_behind, c.deliveries
FROM c JOIN n USING (brand)
WHERE (epoch_us(n.newest) - epoch_us(c.extractedAt)) / 86400000000.0 > 30
"""
