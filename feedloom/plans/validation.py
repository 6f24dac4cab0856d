"""Schema drift: reporting each feed's differences from the declared schema, and loading only
the feeds whose differences can be conformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.operators.conform import SchemaConflict, check_convertible, conform, schema_differences, union_all
from feedloom.schema import FEED_SCHEMA
from feedloom.sources.feeds import BRANDS, feed_path, tag_source

REPORT_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("action", T.StringType()),
])


def feed_differences(df: DataFrame, target: T.StructType = FEED_SCHEMA):
    """Differences of one feed, with ``convert_empty`` confirmed on the data (one pass over
    the candidate columns only)."""
    return check_convertible(df, schema_differences(df.schema, target))


def schema_report(spark: SparkSession, folder: str, brands=BRANDS) -> DataFrame:
    rows = []
    for b in brands:
        df = spark.read.parquet(feed_path(folder, b))
        rows += [(b, d.field, d.feed_type, d.target_type, d.action) for d in feed_differences(df)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def load_validated_feeds(spark: SparkSession, folder: str, brands=BRANDS) -> tuple[DataFrame, list[str]]:
    """The conformed union of the feeds without a 'fail' difference, and the refused brands."""
    frames, refused = [], []
    for b in brands:
        df = spark.read.parquet(feed_path(folder, b))
        if any(d.action == "fail" for d in feed_differences(df)):
            refused.append(b)
            continue
        try:
            frames.append(conform(tag_source(df, b), FEED_SCHEMA, keep=["brand"]))
        except SchemaConflict:
            refused.append(b)
    return (union_all(frames) if frames else None), refused
