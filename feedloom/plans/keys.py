"""Per-entity encryption keys: validating stored keys, generating new ones, storing them.

Keys are random, so they are fixed by writing them and reading them back before any use: a
recomputed task would otherwise draw different keys. The key table is stored as CSV with a
header, one new version per refresh (see ``sources.snapshots``), so a stopped run leaves
the previous table in force and a rerun never gives an id a second key.
"""

from __future__ import annotations

import base64
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.fernet import is_valid_key
from feedloom.operators.conform import union_all
from feedloom.sources import snapshots
from feedloom.sources.feeds import BRANDS, FEEDS_SQL, read_feed
from feedloom.sources.files import read_key_csv, write_key_csv
from feedloom.workspace import join, run_dir


@F.pandas_udf(T.StringType())
def _random_keys(ids: pd.Series) -> pd.Series:
    return pd.Series([base64.urlsafe_b64encode(secrets.token_bytes(32)).decode("ascii") for _ in range(len(ids))])


# 32 bytes from the operating system's secure random source, URL-safe base64 with padding.
new_key = _random_keys.asNondeterministic()


def classify_keys(keys: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a stored key table into (usable, conflicting ids, quarantined rows).

    A row is valid when its id is not NULL and its key is a well-formed 44-character key;
    nothing is trimmed. An id is usable when its valid rows all carry one key, conflicting
    when they carry two or more. Quarantined rows are the invalid rows and every row of a
    conflicting id, with a ``reason``.
    """
    valid_row = F.col(id_col).isNotNull() & is_valid_key(F.col("encryption_key"))
    valid = keys.where(valid_row)
    per_id = valid.groupBy(id_col).agg(
        F.countDistinct("encryption_key").alias("_keys"), F.min("encryption_key").alias("encryption_key")
    )
    usable = per_id.where(F.col("_keys") == 1).select(id_col, "encryption_key")
    conflicting = per_id.where(F.col("_keys") > 1).select(id_col)
    invalid_rows = keys.where(~valid_row).withColumn("reason", F.lit("invalid"))
    conflict_rows = valid.join(conflicting, id_col, "left_semi").withColumn("reason", F.lit("conflicting"))
    return usable, conflicting, invalid_rows.unionByName(conflict_rows)


def feed_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL placeIds over all feeds."""
    ids = union_all([read_feed(spark, folder, b).select("placeId") for b in BRANDS])
    return ids.where(F.col("placeId").isNotNull()).distinct()


def generate_keys(ids: DataFrame, id_col: str) -> DataFrame:
    """A fresh random key for each distinct id (not yet fixed: store and read back)."""
    return ids.select(id_col).distinct().withColumn("encryption_key", new_key(F.col(id_col)))


def generate_place_keys(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One new key per distinct placeId of the feeds, stored as CSV and read back."""
    path = store or join(run_dir(spark, "place_keys"), "keys")
    write_key_csv(generate_keys(feed_place_ids(spark, folder), "placeId"), path)
    return read_key_csv(spark, path)


def refresh_keys(stored: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """(key table, quarantine): usable stored keys kept, new keys for ids that have none.

    Ids with conflicting stored keys get no key; their rows are in the quarantine.
    """
    usable, conflicting, quarantine = classify_keys(stored, id_col)
    known = usable.select(id_col).unionByName(conflicting)
    fresh = generate_keys(ids.join(known, id_col, "left_anti"), id_col)
    table = usable.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
    return table, quarantine


def store_refreshed_keys(spark: SparkSession, stored: DataFrame, ids: DataFrame, store: str,
                         id_col: str = "placeId", source: str | None = None) -> DataFrame:
    """Refresh keys and commit them as the next version of the key store; return the
    committed table (id, encryption_key, is_new) as read back from storage.

    The quarantine is written first, next to the version it belongs to: a run that stops
    before the keys are committed leaves the previous version and its quarantine in force.
    """
    table, quarantine = refresh_keys(stored, ids, id_col)
    path = snapshots.next_path(spark, store, source)
    quarantine.write.mode("overwrite").parquet(_quarantine_path(path))
    # Keys and the new-id flag are written together, so the flag describes the same draw.
    write_key_csv(table.select(id_col, "encryption_key", F.col("is_new").cast("string").alias("is_new")), path,
                  extra=True)
    back = read_key_csv(spark, path, id_col=id_col, extra=True)
    return back.withColumn("is_new", F.col("is_new") == F.lit("true"))


def _quarantine_path(version_path: str) -> str:
    store, _, name = version_path.rpartition("/")
    return join(store, f"quarantine_{name}")


def stored_key_rows(spark: SparkSession, store: str, id_col: str = "placeId") -> DataFrame | None:
    """What the next refresh starts from: the committed keys plus the rows quarantined with
    them, so an id whose stored keys conflict stays quarantined on every later run instead of
    drawing a fresh key."""
    path = snapshots.latest_path(spark, store)
    if path is None:
        return None
    keys = read_key_csv(spark, path, id_col=id_col, extra=True).select(id_col, "encryption_key")
    return keys.unionByName(spark.read.parquet(_quarantine_path(path)).select(id_col, "encryption_key"))


def current_keys(spark: SparkSession, store: str, id_col: str = "placeId", source: str | None = None) -> DataFrame | None:
    """The committed key table of a key store (id, encryption_key), or None: the newest
    version, or the one made from ``source``."""
    path = snapshots.path_from(spark, store, source) if source else snapshots.latest_path(spark, store)
    return read_key_csv(spark, path, id_col=id_col, extra=True).select(id_col, "encryption_key") if path else None


def refresh_place_keys(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the stored place keys (the key store's latest version, else the folder's
    ``place_keys`` table) with the feeds' ids, and commit the result."""
    store = store or run_dir(spark, "place_key_store")
    stored = stored_key_rows(spark, store)
    if stored is None:
        stored = spark.read.parquet(join(folder, "place_keys.parquet"))
    return store_refreshed_keys(spark, stored, feed_place_ids(spark, folder), store)


def key_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: places with a usable key, a conflicting key, or none; invalid key rows and
    usable keys of ids found in no feed (the last two the same on every row)."""
    keys = spark.read.parquet(join(folder, "place_keys.parquet"))
    usable, conflicting, _ = classify_keys(keys, "placeId")
    invalid = keys.where(~(F.col("placeId").isNotNull() & is_valid_key(F.col("encryption_key")))).count()
    places = union_all([read_feed(spark, folder, b).select("brand", "placeId") for b in BRANDS]).distinct()
    orphans = usable.join(places.select("placeId").distinct(), "placeId", "left_anti").count()
    status = places.join(usable.select("placeId", F.lit("usable").alias("s")), "placeId", "left") \
        .join(conflicting.select("placeId", F.lit("conflicting").alias("c")), "placeId", "left")
    per_brand = status.groupBy("brand").agg(
        F.count(F.lit(1)).alias("places"),
        F.count(F.col("s")).alias("with_key"),
        F.count(F.col("c")).alias("conflicting"),
        F.count(F.when(F.col("s").isNull() & F.col("c").isNull(), 1)).alias("without_key"),
    )
    return per_brand.withColumns({
        "invalid_key_rows": F.lit(invalid).cast("bigint"), "orphan_keys": F.lit(orphans).cast("bigint"),
    })


# DuckDB cross-check of key_coverage_audit.
VALID_KEY_SQL = ("placeId IS NOT NULL AND coalesce(regexp_full_match(encryption_key, "
                  "'[A-Za-z0-9_-]{43}='), false)")
KEY_COVERAGE_AUDIT_SQL = f"""
WITH per AS (SELECT placeId, count(DISTINCT encryption_key) AS n FROM place_keys
             WHERE {VALID_KEY_SQL} GROUP BY placeId),
places AS (SELECT DISTINCT brand, placeId FROM ({FEEDS_SQL}))
SELECT brand, count(*) AS places, count(*) FILTER (WHERE n = 1) AS with_key,
       count(*) FILTER (WHERE n > 1) AS conflicting, count(*) FILTER (WHERE n IS NULL) AS without_key,
       (SELECT count(*) FROM place_keys WHERE NOT ({VALID_KEY_SQL})) AS invalid_key_rows,
       (SELECT count(*) FROM per WHERE n = 1 AND placeId NOT IN (SELECT placeId FROM places)) AS orphan_keys
FROM places LEFT JOIN per USING (placeId) GROUP BY brand
"""

# Ids whose valid stored keys all agree (usable) and ids with two different valid keys.
USABLE_PLACE_IDS_SQL = f"""
SELECT placeId FROM place_keys WHERE {VALID_KEY_SQL} GROUP BY placeId HAVING count(DISTINCT encryption_key) = 1
"""
CONFLICTING_PLACE_IDS_SQL = f"""
SELECT placeId FROM place_keys WHERE {VALID_KEY_SQL} GROUP BY placeId HAVING count(DISTINCT encryption_key) > 1
"""
