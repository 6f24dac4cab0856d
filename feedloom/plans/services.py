"""Service-label encoding jobs over the feeds that deliver ``handoverServices``.

Labels are verbatim: 'pickup', ' PICKUP ' and 'PICKUP' are three labels. Blank elements
(NULL, '' or only spaces) are never labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import distinct_non_blank, is_blank, utc_timestamp
from feedloom.operators.encoding import (
    index_text, label_counts, one_hot_vector, ranked_labels, sparse_text, with_flags, with_index,
)
from feedloom.operators.joins import keyed_join
from feedloom.plans.places import service_vocabulary
from feedloom.schema import ROW_ID_COLUMNS
from feedloom.sources.feeds import FEEDS_SQL, SERVICE_BRANDS, union_feeds
from feedloom.workspace import join, run_dir


def service_string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank service label, the number of records offering it, and its index."""
    return ranked_labels(spark, label_counts(_service_rows(spark, folder), "service"), "service")


SERVICE_STRING_INDEX_SQL = f"""
WITH counts AS (
  SELECT s AS service, count(*) AS row_count FROM (
    SELECT unnest(list_distinct(list_filter(handoverServices,
                  lambda x: NOT (x IS NULL OR regexp_full_match(x, ' *'))))) AS s
    FROM ({FEEDS_SQL}) WHERE brand IN ('VELA', 'ORBA', 'TIKO'))
  GROUP BY s)
SELECT service, row_count,
       CAST(row_number() OVER (ORDER BY row_count DESC, encode(service)) - 1 AS DOUBLE) AS service_index
FROM counts
"""


def _service_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per service feed row and distinct non-blank service."""
    df = union_feeds(spark, folder, SERVICE_BRANDS)
    return df.select(*ROW_ID_COLUMNS, F.explode(distinct_non_blank(F.col("handoverServices"))).alias("service"))


def service_one_hot_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Per record and distinct service: its index and a one-hot vector dropping the last label."""
    vocab = service_vocabulary(spark, folder)
    rows = with_index(_service_rows(spark, folder), "service", vocab, "service_index")
    return rows.withColumn("service_vector", one_hot_vector(F.col("service_index"), vocab))


def service_one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Per service element (blank and repeated ones too, and one NULL row for an empty list):
    index text and sparse-vector text, NULL for blank elements.

    The vocabulary ranks labels by the number of distinct (record, label) input rows.
    """
    df = union_feeds(spark, folder, SERVICE_BRANDS)
    rows = df.select(*ROW_ID_COLUMNS, F.explode_outer("handoverServices").alias("service"))
    labelled = rows.where(~is_blank(F.col("service"))).distinct()
    ranked = ranked_labels(spark, label_counts(labelled, "service"), "service", "_i")
    return keyed_join(rows, ranked.select("service", "_i"), "service", "left").select(
        *ROW_ID_COLUMNS, "service",
        F.when(F.col("_i").isNotNull(), index_text(F.col("_i"))).alias("service_numeric"),
        sparse_text(F.col("_i"), ranked.count() - 1).alias("service_onehot"),
    )


def service_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row of every brand: one 0/1 flag per service label, in index order."""
    vocab = service_vocabulary(spark, folder)
    rows = union_feeds(spark, folder).select(*ROW_ID_COLUMNS, "handoverServices")
    return with_flags(rows, "handoverServices", vocab, "handoverServices_flags").drop("handoverServices")


def service_encoder_reuse(spark: SparkSession, folder: str, cutoff: str = "2026-04-01 00:00:00",
                          store: str | None = None) -> DataFrame:
    """Fit the vocabulary on records extracted before ``cutoff`` (UTC), store it, reload it,
    and index the distinct services of later records; unseen labels get NULL.

    The stored vocabulary is broadcast while its checked size allows it.
    """
    cut = utc_timestamp(cutoff)
    rows = _service_rows(spark, folder)
    early = rows.where(F.col("extractedAt") < cut)
    path = store or join(run_dir(spark, "service_vocabulary"), "vocabulary")
    ranked_labels(spark, label_counts(early, "service"), "service").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).select("service", "service_index")
    late = rows.where(F.col("extractedAt") >= cut)
    return keyed_join(late, stored, "service", "left").select(*ROW_ID_COLUMNS, "service", "service_index")


_NON_BLANK = "lambda x: NOT (x IS NULL OR regexp_full_match(x, ' *'))"
_SERVICE_ROWS_SQL = f"""
SELECT brand, placeId, extractedAt, deliveredAt,
       unnest(list_distinct(list_filter(handoverServices, {_NON_BLANK}))) AS service
FROM ({FEEDS_SQL}) WHERE brand IN ('VELA', 'ORBA', 'TIKO')
"""
_LABELS_SQL = """SELECT list(service ORDER BY n DESC, encode(service)) AS labels FROM (
  SELECT service, count(*) AS n FROM ({rows}) GROUP BY service)"""
SERVICE_ONE_HOT_VECTOR_SQL = f"""
SELECT r.*, CAST(list_position(v.labels, r.service) - 1 AS DOUBLE) AS service_index,
       list_transform(range(len(v.labels) - 1), lambda i: CASE
         WHEN i = list_position(v.labels, r.service) - 1 THEN 1.0 ELSE 0.0 END) AS service_vector
FROM ({_SERVICE_ROWS_SQL}) r, ({_LABELS_SQL.format(rows=_SERVICE_ROWS_SQL)}) v
"""
SERVICE_MULTI_HOT_SQL = f"""
SELECT f.brand, f.placeId, f.extractedAt, f.deliveredAt,
       list_transform(v.labels, lambda l: CASE WHEN list_contains(coalesce(f.handoverServices, []), l)
                      THEN 1 ELSE 0 END) AS handoverServices_flags
FROM ({FEEDS_SQL}) f, ({_LABELS_SQL.format(rows=_SERVICE_ROWS_SQL)}) v
"""
_ELEMENT_ROWS_SQL = f"""
SELECT brand, placeId, extractedAt, deliveredAt,
       unnest(CASE WHEN coalesce(len(handoverServices), 0) = 0 THEN [NULL] ELSE handoverServices END) AS service
FROM ({FEEDS_SQL}) WHERE brand IN ('VELA', 'ORBA', 'TIKO')
"""
SERVICE_ONE_HOT_ENCODE_SQL = f"""
WITH r AS ({_ELEMENT_ROWS_SQL}),
v AS ({_LABELS_SQL.format(rows="SELECT DISTINCT * FROM r WHERE NOT (service IS NULL OR regexp_full_match(service, ' *'))")}),
x AS (SELECT r.*, CASE WHEN NOT (r.service IS NULL OR regexp_full_match(r.service, ' *'))
                       THEN list_position(v.labels, r.service) - 1 END AS i, len(v.labels) AS k FROM r, v)
SELECT brand, placeId, extractedAt, deliveredAt, service,
       CASE WHEN i IS NOT NULL THEN printf('%d.0', i) END AS service_numeric,
       CASE WHEN i IS NULL THEN NULL WHEN i < k - 1 THEN printf('(%d,[%d],[1.0])', k - 1, i)
            ELSE printf('(%d,[],[])', k - 1) END AS service_onehot
FROM x
"""
SERVICE_ENCODER_REUSE_SQL = f"""
WITH r AS ({_SERVICE_ROWS_SQL}),
v AS ({_LABELS_SQL.format(rows="SELECT * FROM r WHERE extractedAt < TIMESTAMPTZ '2026-04-01 00:00:00+00'")})
SELECT r.*, CAST(nullif(list_position(v.labels, r.service), 0) - 1 AS DOUBLE) AS service_index
FROM r, v WHERE r.extractedAt >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
