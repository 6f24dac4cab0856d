"""Per-record jobs over the brand feeds: tagging, conforming, extracting and reshaping.

Every job here is a narrow transformation (scan, project, generate) except the ones that
remove exact duplicates, which shuffle once on a hash of the whole row; that spreads a hot
place's many distinct deliveries evenly, and identical rows are merged on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.conform import add_default_columns as set_default_columns
from feedloom.operators.conform import drop_columns as drop_named_columns
from feedloom.operators.conform import union_all
from feedloom.operators.nested import (
    array_presence, explode_distinct, flatten_closures as closure_rows,
    flatten_opening_hours as hours_rows, flatten_struct, non_blank_positions,
)
from feedloom.functions.postal import province_sql
from feedloom.plans.places import catalog_base
from feedloom.schema import ROW_ID_COLUMNS
from feedloom.sources.feeds import (
    BRANDS, FEEDS_SQL, HOURS_BRANDS, SERVICE_BRANDS, conformed_feed, feed_path, read_feed, union_feeds,
)

IDS = ", ".join(ROW_ID_COLUMNS)


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its brand tag and its id and event-time columns."""
    return union_all([read_feed(spark, folder, b).select(*ROW_ID_COLUMNS) for b in BRANDS])


TAG_SOURCE_SQL = f"SELECT {IDS} FROM ({FEEDS_SQL})"


def union_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five conformed feeds stacked by column name."""
    return union_feeds(spark, folder)


UNION_FEEDS_SQL = FEEDS_SQL


def conform_feed_schema(spark: SparkSession, folder: str, brand: str = "ZUNO") -> DataFrame:
    """One drifted feed brought to the declared schema (ZUNO by default)."""
    return conformed_feed(spark, folder, brand)


CONFORM_FEED_SCHEMA_SQL = f"SELECT * FROM ({FEEDS_SQL}) WHERE brand = 'ZUNO'"


def add_default_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds without service and partner lists, given those columns as typed NULLs."""
    lists = {"handoverServices": T.ArrayType(T.StringType()), "sellingPartners": T.ArrayType(T.StringType())}
    frames = [
        set_default_columns(read_feed(spark, folder, b), lists).select(*ROW_ID_COLUMNS, *lists)
        for b in ("PRAM", "ZUNO")
    ]
    return union_all(frames)


ADD_DEFAULT_COLUMNS_SQL = f"""
SELECT {IDS}, CAST(NULL AS VARCHAR[]) AS handoverServices, CAST(NULL AS VARCHAR[]) AS sellingPartners
FROM ({FEEDS_SQL}) WHERE brand IN ('PRAM', 'ZUNO')
"""


def drop_columns(spark: SparkSession, folder: str,
                 names=("placeSearchOpeningHours", "placeSearchOpeningHours_isToday",
                        "placeSearchOpeningHours_isOpenForTheDay")) -> DataFrame:
    """VELA without the named columns; names it does not have are ignored."""
    return drop_named_columns(spark.read.parquet(_feed(folder, "VELA")), list(names))


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (placeSearchOpeningHours) FROM places_vela"


def extract_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """``address.postalcode`` verbatim per feed row."""
    return union_feeds(spark, folder).select(*ROW_ID_COLUMNS, F.col("address.postalcode").alias("postalcode"))


EXTRACT_POSTAL_CODE_SQL = f"SELECT {IDS}, address.postalcode AS postalcode FROM ({FEEDS_SQL})"


def extract_lat_long(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude copied out of ``geoCoordinates``, which is kept."""
    return union_feeds(spark, folder).select(
        *ROW_ID_COLUMNS, "geoCoordinates",
        F.col("geoCoordinates.latitude").alias("latitude"),
        F.col("geoCoordinates.longitude").alias("longitude"),
    )


EXTRACT_LAT_LONG_SQL = f"""
SELECT {IDS}, geoCoordinates, geoCoordinates.latitude AS latitude, geoCoordinates.longitude AS longitude
FROM ({FEEDS_SQL})
"""


def flatten_struct_fields(spark: SparkSession, folder: str) -> DataFrame:
    """VELA's ``ensign`` and ``placeType`` fields copied to ``<struct>_<field>`` columns."""
    df = spark.read.parquet(_feed(folder, "VELA")).select("placeId", "extractedAt", "deliveredAt", "ensign", "placeType")
    df = flatten_struct(df, "ensign", ["id", "name"])
    return flatten_struct(df, "placeType", ["id", "longName", "placeTypeDescription"])


FLATTEN_STRUCT_FIELDS_SQL = """
SELECT placeId, extractedAt, deliveredAt, ensign, placeType,
       ensign.id AS ensign_id, ensign.name AS ensign_name, placeType.id AS placeType_id,
       placeType.longName AS placeType_longName,
       placeType.placeTypeDescription AS placeType_placeTypeDescription
FROM places_vela
"""


def update_nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """VELA with ``address.postalcode`` trimmed of spaces and the raw value appended last."""
    df = spark.read.parquet(_feed(folder, "VELA")).select("placeId", "extractedAt", "deliveredAt", "address")
    return df.withColumn("address", _trim_postal(F.col("address")))


def _trim_postal(s):
    # Both new values read the field as stored, before the replacement.
    raw = s.getField("postalcode")
    return s.withField("postalcode", F.trim(raw, F.lit(" "))).withField("postalcode_raw", raw)


UPDATE_NESTED_FIELD_SQL = """
SELECT placeId, extractedAt, deliveredAt,
       CASE WHEN address IS NULL THEN NULL ELSE struct_pack(
           cityName := address.cityName, countryCode := address.countryCode,
           countryName := address.countryName, houseNumber := address.houseNumber,
           postalcode := trim(address.postalcode, ' '), streetName := address.streetName,
           postalcode_raw := address.postalcode) END AS address
FROM places_vela
"""


# A place id to look up when none is given: the most delivered VELA place.
DEFAULT_PLACE_ID = 2900000007


def select_place_by_id(spark: SparkSession, folder: str, place_id: int = DEFAULT_PLACE_ID) -> DataFrame:
    """Every delivered record of one place id over all feeds, conformed.

    The equality reaches each Parquet scan as a pushed filter, so row groups whose
    statistics exclude the id are skipped.
    """
    return union_feeds(spark, folder).where(F.col("placeId") == F.lit(place_id).cast("bigint"))


SELECT_PLACE_BY_ID_SQL = f"SELECT * FROM ({FEEDS_SQL}) WHERE placeId = {DEFAULT_PLACE_ID}"


def preview_places(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` catalog rows by brand, placeId, extractedAt, deliveredAt.

    Planned as a top-k: each task keeps its own best ``n`` and only those are merged.
    """
    cols = ["brand", "placeId", "extractedAt", "deliveredAt", "commercialName", "postal_code", "province"]
    return catalog_base(union_feeds(spark, folder)).select(*cols).orderBy(*cols[:4]).limit(n)


def split_closure_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row: whether it has a temporary closure, and how many elements it holds."""
    df = union_feeds(spark, folder).select(*ROW_ID_COLUMNS, "temporaryClosures")
    return array_presence(df, "temporaryClosures", "has_closures", "closure_count").drop("temporaryClosures")


SPLIT_CLOSURE_ARRAYS_SQL = f"""
SELECT {IDS}, coalesce(len(temporaryClosures), 0) > 0 AS has_closures,
       CAST(coalesce(len(temporaryClosures), 0) AS INTEGER) AS closure_count
FROM ({FEEDS_SQL})
"""


def filter_non_blank_services(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-blank service element with its 1-based position."""
    df = union_feeds(spark, folder, SERVICE_BRANDS)
    return non_blank_positions(df, "handoverServices", ROW_ID_COLUMNS, value="service")


BLANK_SQL = "({x} IS NULL OR regexp_full_match({x}, ' *'))"

FILTER_NON_BLANK_SERVICES_SQL = f"""
SELECT {IDS}, CAST(pos AS INTEGER) AS position, service FROM (
  SELECT {IDS}, unnest(range(1, len(handoverServices) + 1)) AS pos, unnest(handoverServices) AS service
  FROM ({FEEDS_SQL}) WHERE brand IN ('VELA', 'ORBA', 'TIKO')
) WHERE NOT {BLANK_SQL.format(x='service')}
"""


def explode_services(spark: SparkSession, folder: str) -> DataFrame:
    """VELA with one row per distinct non-blank service; records without one are dropped."""
    return explode_distinct(spark.read.parquet(_feed(folder, "VELA")), "handoverServices")


EXPLODE_SERVICES_SQL = f"""
SELECT DISTINCT * EXCLUDE (s) REPLACE (s AS handoverServices) FROM (
  SELECT *, unnest(handoverServices) AS s FROM places_vela
) WHERE NOT {BLANK_SQL.format(x='s')}
"""


def flatten_closures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct temporary closure, or one row of NULLs when there is none."""
    df = union_feeds(spark, folder).select(*ROW_ID_COLUMNS, "temporaryClosures")
    return closure_rows(df)


FLATTEN_CLOSURES_SQL = f"""
SELECT DISTINCT {IDS}, c."from" AS temporaryClosures_from, c.till AS temporaryClosures_till FROM (
  SELECT {IDS}, unnest(CASE WHEN coalesce(len(temporaryClosures), 0) = 0
                            THEN [NULL] ELSE temporaryClosures END) AS c
  FROM ({FEEDS_SQL})
)
"""


def flatten_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct opening-hours entry of the feeds that carry hours."""
    df = union_feeds(spark, folder, HOURS_BRANDS).select(*ROW_ID_COLUMNS, "placeSearchOpeningHours")
    return hours_rows(df)


FLATTEN_OPENING_HOURS_SQL = f"""
SELECT DISTINCT {IDS}, h.date AS placeSearchOpeningHours_date, h.opens AS placeSearchOpeningHours_opens,
       h.closes AS placeSearchOpeningHours_closes, h.isToday AS placeSearchOpeningHours_isToday,
       h.isOpenForTheDay AS placeSearchOpeningHours_isOpenForTheDay
FROM (SELECT {IDS}, unnest(placeSearchOpeningHours) AS h FROM ({FEEDS_SQL}) WHERE brand <> 'ZUNO')
"""


def drop_duplicate_rows(spark: SparkSession, folder: str, brand: str = "VELA") -> DataFrame:
    """A feed without exact duplicate rows; nested values compare whole, NULL equals NULL."""
    return spark.read.parquet(_feed(folder, brand)).dropDuplicates()


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM places_vela"


def _feed(folder: str, brand: str) -> str:
    return feed_path(folder, brand)


PREVIEW_PLACES_SQL = f"""
SELECT brand, placeId, extractedAt, deliveredAt, commercialName, address.postalcode AS postal_code,
       {province_sql('address.postalcode')} AS province
FROM ({FEEDS_SQL}) ORDER BY brand, placeId, extractedAt, deliveredAt LIMIT 20
"""
