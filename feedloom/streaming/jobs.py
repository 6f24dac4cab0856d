"""Incremental jobs over the feed streams.

- ``stream_current_places``: upsert each batch into the stored current-places table.
- ``stream_delivery_counts_hourly``: rows per brand and UTC hour of extraction, up to 10 days
  late; window state older than that is dropped.
- ``stream_late_row_quarantine``: rows delivered more than 48 hours after extraction go to a
  quarantine; the others are upserted into the current table.
- ``stream_publish_protected``: catalog rows enriched, keyed (new ids get a key stored before
  their rows are written), encrypted and added to the brand-partitioned published table.

Each job takes its source folders, output root and checkpoint folder as arguments; the
``(spark, folder)`` forms place output and checkpoint under the shared folder and run until
the available data is processed (a scheduler would run them continuously instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import key_counts
from feedloom.plans.current import CURRENT_PLACES_SQL, upsert_current
from feedloom.plans.keys import current_keys, store_refreshed_keys, stored_key_rows
from feedloom.plans.places import catalog_base
from feedloom.plans.publish import seal_rows
from feedloom.sources import buckets, snapshots
from feedloom.sources.feeds import FEEDS_SQL
from feedloom.streaming.feeds import feeds_stream, run_to_end
from feedloom.workspace import join, run_dir

LATE_AFTER_SECONDS = 48 * 3600


def batch_name(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Names one batch of one stream: the id kept in the stream's checkpoint, and the epoch.
    A replayed batch has the name it had before; a new checkpoint starts a new stream."""
    kept = spark.read.text(join(checkpoint, "metadata")).select(F.get_json_object("value", "$.id")).first()[0]
    return f"{kept}-{epoch}"


def _start(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = False):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    return writer.start()


# Current places.

def upsert_current_batch(spark: SparkSession, store: str, batch: DataFrame, name: str) -> None:
    """Merge one batch into the current table as its next version; a replayed batch that is
    merged already is skipped."""
    if snapshots.path_from(spark, store, name):
        return
    upsert_current(spark, store, batch, name)


def run_current_places(spark: SparkSession, sources, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger_once: bool = False) -> None:
    stream = feeds_stream(spark, sources, max_files_per_trigger=max_files_per_trigger)
    run_to_end(_start(stream, lambda b, e: upsert_current_batch(spark, store, b, batch_name(spark, checkpoint, e)), checkpoint, trigger_once))


def stream_current_places(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_current_places")
    store = join(base, "current")
    run_current_places(spark, folder, store, join(base, "checkpoint"))
    return buckets.read_table(spark, store)


# Hourly delivery counts.

COUNT_KEY = ["brand", "window_start"]


LATENESS = "10 days"


def on_time(stream: DataFrame) -> DataFrame:
    """Rows delivered at most ``LATENESS`` after their extraction, judged row by row.

    The watermark alone would not do: it lets later rows in as long as their window is still open.
    """
    return stream.where(F.col("extractedAt") >= F.col("deliveredAt") - F.expr(f"INTERVAL {LATENESS}"))


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Rows per brand and UTC hour of extractedAt over a stream carrying a watermark."""
    w = F.window("extractedAt", "1 hour")
    counted = stream.groupBy("brand", w.alias("w")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("brand", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")


def upsert_counts_batch(spark: SparkSession, store: str, batch: DataFrame, name: str) -> None:
    """Replace the counts of the windows updated in this batch (update mode sends each
    changed window with its full count). A replayed batch that is merged already is still
    drained, because the window state of a stateful batch commits only when every
    partition has been read."""
    if snapshots.path_from(spark, store, name):
        batch.write.format("noop").mode("overwrite").save()
        return
    base = snapshots.read_latest(spark, store)
    merged = batch if base is None else base.join(batch.select(*COUNT_KEY), COUNT_KEY, "left_anti") \
        .unionByName(batch)
    snapshots.write_next(spark, merged, store, name)


def run_delivery_counts(spark: SparkSession, sources, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = False) -> None:
    stream = hourly_counts(on_time(feeds_stream(spark, sources, max_files_per_trigger=max_files_per_trigger,
                                                lateness=LATENESS)))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda b, e: upsert_counts_batch(spark, store, b, batch_name(spark, checkpoint, e))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    run_to_end(writer.start())


def stream_delivery_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_delivery_counts")
    store = join(base, "counts")
    run_delivery_counts(spark, folder, store, join(base, "checkpoint"))
    return snapshots.read_latest(spark, store).select("brand", "window_start", "window_end", "rows")


# Late-row quarantine.

LATE_COLUMNS = ["brand", "placeId", "extractedAt", "deliveredAt", "lag_seconds"]


def _lag():
    return (F.unix_micros("deliveredAt") - F.unix_micros("extractedAt")) / F.lit(1_000_000.0)


def route_late_batch(spark: SparkSession, quarantine: str, store: str, batch: DataFrame, name: str) -> None:
    """Late rows to the quarantine (one folder per batch); on-time rows upserted as current."""
    late = F.col("lag_seconds") > LATE_AFTER_SECONDS
    rows = batch.withColumn("lag_seconds", _lag())
    rows.where(late).select(*LATE_COLUMNS).write.mode("overwrite").parquet(join(quarantine, f"batch={name}"))
    upsert_current_batch(spark, store, rows.where(~late).drop("lag_seconds"), name)


def run_late_quarantine(spark: SparkSession, sources, quarantine: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = False) -> None:
    stream = feeds_stream(spark, sources, max_files_per_trigger=max_files_per_trigger)
    run_to_end(_start(stream, lambda b, e: route_late_batch(spark, quarantine, store, b, batch_name(spark, checkpoint, e)),
                      checkpoint, trigger_once))


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root).select(*columns)


def stream_late_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_late_rows")
    quarantine = join(base, "quarantine")
    run_late_quarantine(spark, folder, quarantine, join(base, "current"), join(base, "checkpoint"))
    return read_batches(spark, quarantine, LATE_COLUMNS)


# Incremental protected publishing.

PUBLISHED_COLUMNS = [
    "brand", "address", "branchId", "commercialName", "ensign", "geoCoordinates", "handoverServices",
    "isActive", "moreInfoUrl", "placeId", "placeType", "routeUrl", "sellingPartners", "sourceStatus",
    "temporaryClosures", "extractedAt", "deliveredAt", "postal_code", "province", "lat", "lon",
]


def publish_batch(spark: SparkSession, initial_keys: DataFrame, key_store: str, output: str, quarantine: str,
                  batch: DataFrame, name: str) -> None:
    """Key, encrypt and add one batch of catalog rows.

    The key table version for this batch is committed before any row is
    written; a replayed batch reuses that committed version, so no id ever gets two keys.
    The batch's rows replace only their own (brand, batch) folders of the output.
    """
    def expand(some: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return catalog_base(some).select(*PUBLISHED_COLUMNS, *keep)

    rows = batch.drop("placeSearchOpeningHours")
    ids = rows.select("placeId").where(F.col("placeId").isNotNull()).distinct()
    keys = current_keys(spark, key_store, source=name)
    if keys is None:
        stored = stored_key_rows(spark, key_store)
        stored = initial_keys if stored is None else stored
        keys = store_refreshed_keys(spark, stored, ids, key_store, source=name).select("placeId", "encryption_key")
    counts = key_counts(rows, "placeId")
    sealed = seal_rows(rows, keys, counts, join(quarantine, f"batch={name}"), expand).withColumn("batch", F.lit(name))
    # Tokens are random bytes in base64 text, which the default codec cannot shorten.
    sealed.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd") \
        .partitionBy("brand", "batch").parquet(output)


def run_publish(spark: SparkSession, sources, initial_keys: DataFrame, key_store: str, output: str,
                quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None,
                trigger_once: bool = False) -> None:
    stream = feeds_stream(spark, sources, max_files_per_trigger=max_files_per_trigger)

    def handler(batch, epoch):
        publish_batch(spark, initial_keys, key_store, output, quarantine, batch, batch_name(spark, checkpoint, epoch))

    run_to_end(_start(stream, handler, checkpoint, trigger_once))


def stream_publish_protected(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_publish")
    output = join(base, "published")
    run_publish(spark, folder, spark.read.parquet(join(folder, "place_keys.parquet")), join(base, "keys"),
                output, join(base, "quarantine"), join(base, "checkpoint"))
    return read_batches(spark, output, PUBLISHED_COLUMNS)


# DuckDB cross-checks of the final results, which equal the batch results.
STREAM_CURRENT_PLACES_SQL = CURRENT_PLACES_SQL
STREAM_DELIVERY_COUNTS_HOURLY_SQL = f"""
SELECT brand, time_bucket(INTERVAL 1 HOUR, extractedAt) AS window_start,
       time_bucket(INTERVAL 1 HOUR, extractedAt) + INTERVAL 1 HOUR AS window_end, count(*) AS rows
FROM ({FEEDS_SQL}) WHERE extractedAt >= deliveredAt - INTERVAL 10 DAY GROUP BY ALL
"""
STREAM_LATE_ROW_QUARANTINE_SQL = f"""
SELECT brand, placeId, extractedAt, deliveredAt,
       (epoch_us(deliveredAt) - epoch_us(extractedAt)) / 1e6 AS lag_seconds
FROM ({FEEDS_SQL}) WHERE epoch_us(deliveredAt) - epoch_us(extractedAt) > 172800000000
"""
