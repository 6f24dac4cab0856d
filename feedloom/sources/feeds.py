"""The five brand feeds: locating, reading, tagging and conforming them.

A feed is stored as Parquet named ``places_<tag>.parquet`` (lower-case tag) in a data
folder. Each is read with its own footer schema (no inference), tagged with its brand and
conformed to ``FEED_SCHEMA``; the five are then stacked by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.conform import conform, union_all
from feedloom.schema import FEED_SCHEMA
from feedloom.workspace import join

# Brand tags of the five feeds, in the order their outputs are listed.
BRANDS = ("VELA", "ORBA", "TIKO", "PRAM", "ZUNO")
# Feeds that deliver service and partner lists.
SERVICE_BRANDS = ("VELA", "ORBA", "TIKO")
# Feeds that deliver opening hours.
HOURS_BRANDS = ("VELA", "ORBA", "TIKO", "PRAM")


def feed_path(folder: str, brand: str) -> str:
    return join(folder, f"places_{brand.lower()}.parquet")


def tag_source(df: DataFrame, brand: str, column: str = "brand") -> DataFrame:
    """Add the feed's tag as a constant first column."""
    return df.select(F.lit(brand).alias(column), *[F.col(f"`{c}`") for c in df.columns])


def read_feed(spark: SparkSession, folder: str, brand: str) -> DataFrame:
    """One feed as delivered, with its own schema, tagged with its brand."""
    return tag_source(spark.read.parquet(feed_path(folder, brand)), brand)


def read_feeds(spark: SparkSession, folder: str, brands=BRANDS) -> dict[str, DataFrame]:
    """The tagged feeds as delivered, by brand."""
    return {b: read_feed(spark, folder, b) for b in brands}


def conformed_feed(spark: SparkSession, folder: str, brand: str) -> DataFrame:
    """One feed in the declared schema: brand, then ``FEED_SCHEMA``'s columns."""
    return conform(read_feed(spark, folder, brand), FEED_SCHEMA, keep=["brand"])


def union_feeds(spark: SparkSession, folder: str, brands=BRANDS) -> DataFrame:
    """All conformed feeds stacked by column name; repeats kept, nothing reordered."""
    return union_all([conformed_feed(spark, folder, b) for b in brands])


def union_feeds_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``union_feeds`` with a column ``_file`` that names each row's file and when it was written."""
    name = F.concat_ws("@", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time"))
    feeds = {b: spark.read.parquet(feed_path(folder, b)).select("*", name.alias("_file")) for b in BRANDS}
    return union_all([conform(tag_source(df, b), FEED_SCHEMA, keep=["brand", "_file"]) for b, df in feeds.items()])


# DuckDB text of the conformed, tagged union of the five feeds, used to cross-check jobs.
# String-typed closure arrays (always NULL or empty) become NULL or empty closure arrays.
FEEDS_SQL = """
SELECT 'VELA' AS brand, address, branchId, commercialName, ensign, geoCoordinates,
       handoverServices, isActive, moreInfoUrl, placeId, placeSearchOpeningHours, placeType,
       routeUrl, sellingPartners, sourceStatus, temporaryClosures, extractedAt, deliveredAt
FROM places_vela
UNION ALL
SELECT 'ORBA', address, branchId, commercialName, ensign, geoCoordinates,
       handoverServices, isActive, moreInfoUrl, placeId, placeSearchOpeningHours, placeType,
       routeUrl, sellingPartners, sourceStatus, temporaryClosures, extractedAt, deliveredAt
FROM places_orba
UNION ALL
SELECT 'TIKO', address, branchId, commercialName, ensign, geoCoordinates,
       handoverServices, isActive, moreInfoUrl, placeId, placeSearchOpeningHours, placeType,
       routeUrl, sellingPartners, sourceStatus,
       CASE WHEN temporaryClosures IS NULL THEN NULL
            ELSE CAST([] AS STRUCT("from" VARCHAR, till VARCHAR)[]) END,
       extractedAt, deliveredAt
FROM places_tiko
UNION ALL
SELECT 'PRAM', address, branchId, commercialName, ensign, geoCoordinates,
       CAST(NULL AS VARCHAR[]), isActive, moreInfoUrl, placeId, placeSearchOpeningHours, placeType,
       routeUrl, CAST(NULL AS VARCHAR[]), sourceStatus, temporaryClosures, extractedAt, deliveredAt
FROM places_pram
UNION ALL
SELECT 'ZUNO', address, branchId, commercialName, ensign, geoCoordinates,
       CAST(NULL AS VARCHAR[]), isActive, moreInfoUrl, placeId,
       CAST(NULL AS STRUCT(closes BIGINT, date VARCHAR, isOpenForTheDay BOOLEAN, isToday BOOLEAN, opens BIGINT)[]),
       placeType, routeUrl, CAST(NULL AS VARCHAR[]), sourceStatus,
       CASE WHEN temporaryClosures IS NULL THEN NULL
            ELSE CAST([] AS STRUCT("from" VARCHAR, till VARCHAR)[]) END,
       extractedAt, deliveredAt
FROM places_zuno
"""
