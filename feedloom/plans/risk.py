"""How well outsiders could tell single places apart by what stays readable."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.current import CURRENT_PLACES_SQL, current_records
from feedloom.sources.feeds import union_feeds

TRAITS = ("cityName", "postalcode", "ensign", "placeType", "handoverServices", "sellingPartners")


def _as_set(items: str) -> Column:
    return F.array_sort(F.array_distinct(items))


def trait_risk(current: DataFrame, k: int = 5) -> DataFrame:
    """Per brand and set of traits: groups of equal places, and how many places small groups expose.

    Places that agree in all traits are counted together first, so only distinct combinations are
    regrouped for each of the 63 sets. Arrays agree as sets; NULL agrees only with NULL.
    """
    traits = current.select("brand", "address.cityName", "address.postalcode", "ensign", "placeType",
                            _as_set("handoverServices").alias("handoverServices"), _as_set("sellingPartners").alias("sellingPartners"))
    distinct = traits.groupBy("brand", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    sets = [["brand", *chosen] for size in range(1, len(TRAITS) + 1) for chosen in combinations(TRAITS, size)]
    groups = distinct.groupingSets([[F.col(c) for c in s] for s in sets], "brand", *TRAITS).agg(
        F.concat_ws(",", *[F.when(F.grouping(t) == 0, F.lit(t)) for t in TRAITS]).alias("traits"), F.sum("n").alias("n"))
    return groups.groupBy("brand", "traits").agg(
        F.count(F.lit(1)).alias("groups"), F.min("n").alias("smallest_group"), F.count_if(F.col("n") == 1).alias("unique_places"),
        F.sum(F.when(F.col("n") < k, F.col("n")).otherwise(0)).alias("exposed_places"))


def reidentification_risk(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Which traits of the current places may be shown together without singling places out."""
    return trait_risk(current_records(union_feeds(spark, folder)), k)


# DuckDB restatement; its list_distinct drops NULL elements, so they are noted apart.
_SET_SQL = "{{'s': list_sort(list_distinct({c})), 'n': len(list_filter({c}, lambda x: x IS NULL)) > 0}}"
REIDENTIFICATION_RISK_SQL = f"""
WITH c AS (SELECT brand, address.cityName AS cityName, address.postalcode AS postalcode, ensign, placeType,
             {_SET_SQL.format(c='handoverServices')} AS handoverServices, {_SET_SQL.format(c='sellingPartners')} AS sellingPartners
           FROM ({CURRENT_PLACES_SQL})),
g AS (SELECT brand, concat_ws(',', {', '.join(f"CASE WHEN grouping({t}) = 0 THEN '{t}' END" for t in TRAITS)}) AS traits, count(*) AS n
      FROM c GROUP BY brand, CUBE ({', '.join(TRAITS)}))
SELECT brand, traits, count(*) AS groups, min(n) AS smallest_group, count(*) FILTER (n = 1) AS unique_places,
       CAST(coalesce(sum(n) FILTER (n < 5), 0) AS BIGINT) AS exposed_places
FROM g WHERE traits <> '' GROUP BY ALL
"""
