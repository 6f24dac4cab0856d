"""A copy of the current places for readers who may not learn any address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.postal import postal_number, province, province_sql, PROVINCE_NUMBER_SQL
from feedloom.operators.joins import keyed_join
from feedloom.plans.current import CURRENT_PLACES_SQL, current_records
from feedloom.sources import snapshots
from feedloom.sources.feeds import union_feeds
from feedloom.sources.files import read_partitioned, write_partitioned
from feedloom.workspace import join, run_dir

COPIED = ["ensign", "placeType", "isActive", "handoverServices", "sellingPartners"]
ANONYMOUS_COLUMNS = ["brand", "area_level", "area", *COPIED]


def area_levels(codes: DataFrame, k: int) -> DataFrame:
    """(brand, province, number, places) with the level and area shown for each postal code.

    A code shared by ``k`` places of its brand is shown itself. The places left are shown by
    province where ``k`` of them share it, and without an area otherwise; ``shown`` is false when
    fewer than ``k`` of a brand end there. ``codes`` has one row per brand and code.
    """
    own = F.col("province").isNotNull() & (F.col("places") >= k)
    by_province = codes.where(~own & F.col("province").isNotNull()).groupBy("brand", "province").agg(F.sum("places").alias("_left"))
    levels = codes.join(F.broadcast(by_province), ["brand", "province"], "left").withColumn(
        "area_level", F.when(own, "postal_code").when(F.col("_left") >= k, "province").otherwise("none"))
    rest = levels.where("area_level = 'none'").groupBy("brand").agg(F.sum("places").alias("_rest"))
    return levels.join(F.broadcast(rest), "brand", "left").select(
        "brand", "number", "places", "area_level",
        F.when(F.col("area_level") == "postal_code", F.col("number").cast("string"))
        .when(F.col("area_level") == "province", F.col("province")).alias("area"),
        ((F.col("area_level") != "none") | (F.col("_rest") >= k)).alias("shown"))


def publish_anonymous(spark: SparkSession, current: DataFrame, root: str, k: int = 5) -> str:
    """Publish ``current`` places by area as a new release under ``root``; returns its folder.

    ``places`` (partitioned by brand) holds only traits and areas, and every area it shows is
    shared by at least ``k`` places of the brand; ``withheld`` counts the places left out per brand.
    """
    release = snapshots.next_path(spark, root)
    code = F.col("address.postalcode")
    # Codes without a province are one group: provinces have four-digit codes, so groups stay few.
    placed = current.select("brand", *COPIED, province(code).alias("province"), postal_number(code).alias("number")) \
        .withColumn("number", F.when(F.col("province").isNotNull(), F.col("number")))
    codes = placed.groupBy("brand", "province", "number").agg(F.count(F.lit(1)).alias("places")).checkpoint()
    levels = area_levels(codes, k).withColumn("_code", F.concat_ws(":", "brand", F.coalesce("number", F.lit(-1)))).checkpoint()
    levels.where("NOT shown").groupBy("brand").agg(F.sum("places").alias("places")) \
        .write.mode("overwrite").parquet(join(release, "withheld"))
    rows = keyed_join(placed.withColumn("_code", F.concat_ws(":", "brand", F.coalesce("number", F.lit(-1)))),
                      levels.where("shown").select("_code", "area_level", "area"), "_code")
    write_partitioned(rows.select(*ANONYMOUS_COLUMNS), join(release, "places"))
    snapshots.commit(spark, release)
    return release


def publish_anonymous_places(spark: SparkSession, folder: str, root: str | None = None, k: int = 5) -> DataFrame:
    """Publish the current places by area and return the published rows."""
    root = root or run_dir(spark, "anonymous_places")
    release = publish_anonymous(spark, current_records(union_feeds(spark, folder)), root, k)
    return read_partitioned(spark, join(release, "places")).select(*ANONYMOUS_COLUMNS)


PUBLISH_ANONYMOUS_PLACES_SQL = f"""
WITH c AS (SELECT *, {province_sql('address.postalcode')} AS province, {PROVINCE_NUMBER_SQL.format(code='address.postalcode')} AS number
           FROM ({CURRENT_PLACES_SQL})),
a AS (SELECT *, province IS NOT NULL AND count(*) OVER (PARTITION BY brand, province, number) >= 5 AS own FROM c),
b AS (SELECT *, CASE WHEN own THEN 'postal_code'
        WHEN province IS NOT NULL AND count(*) FILTER (NOT own) OVER (PARTITION BY brand, province) >= 5 THEN 'province'
        ELSE 'none' END AS area_level FROM a)
SELECT brand, area_level, CASE area_level WHEN 'postal_code' THEN CAST(number AS VARCHAR) WHEN 'province' THEN province END AS area,
       ensign, placeType, isActive, handoverServices, sellingPartners
FROM b QUALIFY area_level <> 'none' OR count(*) OVER (PARTITION BY brand, area_level) >= 5
"""
