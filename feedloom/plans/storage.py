"""Writing and reading the stored tables: catalog Parquet by brand, key CSV, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.places import catalog_base, places_catalog
from feedloom.functions.postal import province_sql
from feedloom.sources.feeds import FEEDS_SQL, union_feeds
from feedloom.sources.files import read_key_csv, read_partitioned, save_table, write_key_csv, write_partitioned
from feedloom.workspace import join, run_dir, table_name


def write_catalog(catalog: DataFrame, output: str) -> DataFrame:
    """Write the catalog partitioned by brand, replacing everything at ``output``, and count
    the rows written per brand from what was written (the folders' file footers)."""
    write_partitioned(catalog, output)
    return read_partitioned(catalog.sparkSession, output).groupBy("brand").agg(F.count(F.lit(1)).alias("row_count"))


def write_catalog_by_brand(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``places_catalog`` as Parquet partitioned by brand; rows written per brand."""
    return write_catalog(places_catalog(spark, folder), output or join(run_dir(spark, "catalog"), "catalog"))


def write_place_keys_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``place_keys`` as CSV with a header, replacing earlier files, and read it back."""
    path = output or join(run_dir(spark, "place_keys_csv"), "keys")
    write_key_csv(spark.read.parquet(join(folder, "place_keys.parquet")), path)
    return read_key_csv(spark, path)


def catalog_table_roundtrip(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Save catalog columns under a table name twice, the second time with another schema,
    and read the table back by name."""
    name = name or table_name("catalog_roundtrip")
    path = join(run_dir(spark, "catalog_table"), name)
    rows = catalog_base(union_feeds(spark, folder))
    save_table(rows.select("brand", "placeId", "postal_code"), name, path)
    return save_table(rows.select("brand", "placeId", "postal_code", "province"), name, path)


def read_published_partitions(spark: SparkSession, path: str, brands: list[str] | None = None) -> DataFrame:
    """A brand-partitioned table with brand recovered from the folders; only the folders of
    ``brands`` are read when given."""
    return read_partitioned(spark, path, values=brands)


# DuckDB cross-checks.
WRITE_CATALOG_BY_BRAND_SQL = f"SELECT brand, count(*) AS row_count FROM ({FEEDS_SQL}) GROUP BY brand"
WRITE_PLACE_KEYS_CSV_SQL = "SELECT placeId, encryption_key FROM place_keys"
CATALOG_TABLE_ROUNDTRIP_SQL = f"""
SELECT brand, placeId, address.postalcode AS postal_code, {province_sql('address.postalcode')} AS province
FROM ({FEEDS_SQL})
"""
