"""The merged place tables.

- ``places_catalog``: one row per delivered record of any brand, arrays kept, opening hours
  dropped, with postal code, province, coordinates and multi-hot service flags.
- ``places_exploded``: the wide table, one row per record and combination of one closure,
  one service, one partner and one opening-hours entry, with one-hot service codes.

Per-record work (province lookup, coordinates) happens before the explode, so it runs once
per record rather than once per combination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.postal import province, province_sql
from feedloom.functions.text import distinct_non_blank
from feedloom.operators.encoding import (
    Labels, fit_labels, labels_from_counts, one_hot_vector, with_flags, with_index,
)
from feedloom.operators.conform import conform, union_all
from feedloom.operators.partitions import spread
from feedloom.schema import FEED_SCHEMA
from feedloom.sources.feeds import BRANDS, FEEDS_SQL, SERVICE_BRANDS, read_feeds, union_feeds
from feedloom.workspace import shared_dir


def add_postal_code(df: DataFrame, name: str = "postal_code") -> DataFrame:
    """``address.postalcode`` verbatim as a top-level column (NULL when address is NULL)."""
    return df.withColumn(name, F.col("address.postalcode"))


def add_lat_long(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Coordinates copied out of ``geoCoordinates``, which is kept."""
    return df.withColumns({lat: F.col("geoCoordinates.latitude"), lon: F.col("geoCoordinates.longitude")})


def catalog_base(feeds: DataFrame) -> DataFrame:
    """Catalog rows without service flags: conformed records plus postal code, province, lat, lon."""
    out = feeds.drop("placeSearchOpeningHours")
    out = add_postal_code(out).withColumn("province", province(F.col("postal_code")))
    return add_lat_long(out)


def service_vocabulary(spark: SparkSession, folder: str) -> Labels:
    """Service labels ranked by the number of records offering them, over the service feeds."""
    offered = F.explode(distinct_non_blank(F.col("handoverServices"))).alias("service")
    return fit_labels(spark, union_feeds(spark, folder, SERVICE_BRANDS).select(offered), "service")


def catalog_steps(spark: SparkSession, folder: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The deliveries behind the catalog, and the step that turns them into its rows.

    The step, ``expand(rows, keep)``, carries the columns ``keep`` along. A shuffle before it moves
    only what was delivered.
    """
    vocab = service_vocabulary(spark, folder)

    def expand(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        out = with_flags(catalog_base(rows), "handoverServices", vocab, "handoverServices_flags")
        return out.select(*[c for c in out.columns if c not in keep], *keep)

    return union_feeds(spark, folder).drop("placeSearchOpeningHours"), expand


def places_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered record of every brand, enriched, with multi-hot service flags."""
    deliveries, expand = catalog_steps(spark, folder)
    return expand(deliveries)


def places_per_brand_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct places per (brand, province); NULL province is its own group.

    The distinct is planned as a partial aggregation on (brand, province, placeId), so a
    place delivered many times is collapsed on the map side before any shuffle.
    """
    rows = catalog_base(union_feeds(spark, folder)).select("brand", "province", "placeId")
    return rows.groupBy("brand", "province").agg(F.countDistinct("placeId").alias("places"))


EXPLODED_COLUMNS = [
    "brand", "address", "branchId", "commercialName", "ensign", "geoCoordinates", "isActive",
    "moreInfoUrl", "placeId", "placeType", "routeUrl", "sourceStatus", "extractedAt", "deliveredAt",
    "handoverServices", "sellingPartners", "temporaryClosures_from", "temporaryClosures_till",
    "placeSearchOpeningHours_date", "placeSearchOpeningHours_opens", "placeSearchOpeningHours_closes",
    "postalcode", "province", "latitude", "longitude",
]


SCALAR_COLUMNS = [c for c in EXPLODED_COLUMNS if c not in (
    "handoverServices", "sellingPartners", "temporaryClosures_from", "temporaryClosures_till",
    "placeSearchOpeningHours_date", "placeSearchOpeningHours_opens", "placeSearchOpeningHours_closes")]
COMBINATION_FIELDS = [
    "temporaryClosures_from", "temporaryClosures_till", "handoverServices", "sellingPartners",
    "placeSearchOpeningHours_date", "placeSearchOpeningHours_opens", "placeSearchOpeningHours_closes",
]


def _or_one_null(arr: Column, element_type: str) -> Column:
    """The array, or an array of one NULL when it is NULL or empty (so a product keeps the row)."""
    return F.when(F.size(arr) > 0, arr).otherwise(F.array(F.lit(None).cast(element_type)))


def _combinations(row_closures: Column, services: Column, partners: Column, hours: Column) -> Column:
    """All (closure, service, partner, hours) combinations of one record as an array of structs."""
    return F.flatten(F.transform(row_closures, lambda c: F.flatten(F.transform(services, lambda s: F.flatten(
        F.transform(partners, lambda p: F.transform(hours, lambda h: F.struct(
            c.getField("from").alias("temporaryClosures_from"), c.getField("till").alias("temporaryClosures_till"),
            s.alias("handoverServices"), p.alias("sellingPartners"),
            h.getField("date").alias("placeSearchOpeningHours_date"),
            h.getField("opens").alias("placeSearchOpeningHours_opens"),
            h.getField("closes").alias("placeSearchOpeningHours_closes"),
        ))))))))


def combination_groups(feeds: DataFrame) -> DataFrame:
    """One row per distinct set of scalar output columns with the cleaned arrays of its records.

    Two output rows can only be equal when their records agree on every scalar column, so
    deduplicating per group of records gives the same rows as deduplicating the exploded
    table. The shuffle carries each record's four arrays, their elements reduced to the fields
    the output keeps; ``with_combinations`` multiplies them afterwards.
    """
    closures = F.array_distinct(F.transform("temporaryClosures", lambda c: F.struct(
        c.getField("from").alias("from"), c.getField("till").alias("till"))))
    hours = F.array_distinct(F.transform("placeSearchOpeningHours", lambda h: F.struct(
        h.getField("date").alias("date"), h.getField("opens").alias("opens"), h.getField("closes").alias("closes"))))
    arrays = F.struct(
        _or_one_null(closures, "struct<from:string,till:string>").alias("closures"),
        _or_one_null(distinct_non_blank(F.col("handoverServices")), "string").alias("services"),
        _or_one_null(distinct_non_blank(F.col("sellingPartners")), "string").alias("partners"),
        _or_one_null(hours, "struct<date:string,opens:bigint,closes:bigint>").alias("hours"),
    )
    base = feeds.withColumns({
        "postalcode": F.col("address.postalcode"),
        "province": province(F.col("address.postalcode")),
        "latitude": F.col("geoCoordinates.latitude"),
        "longitude": F.col("geoCoordinates.longitude"),
        "_arrays": arrays,
    })
    return base.groupBy(*SCALAR_COLUMNS).agg(F.collect_set("_arrays").alias("_variants"))


def _product(arrays: Column) -> Column:
    return _combinations(*[arrays.getField(n) for n in ("closures", "services", "partners", "hours")])


def _distinct_products() -> Column:
    return F.array_distinct(F.flatten(F.transform("_variants", _product)))


def with_combinations(groups: DataFrame) -> DataFrame:
    """Groups with ``_combos``, the distinct combinations of their records' array elements."""
    combos = F.when(F.size("_variants") == 1, _product(F.col("_variants")[0])).otherwise(_distinct_products())
    return groups.withColumn("_combos", combos).drop("_variants")


def explode_groups(groups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide rows of combination groups, in the published column order, then ``keep``."""
    x = with_combinations(groups).select(*SCALAR_COLUMNS, *keep, F.inline("_combos"))
    return x.select(*EXPLODED_COLUMNS, *keep)


def count_combinations(groups: DataFrame, by: str, name: str) -> DataFrame:
    """Wide rows per value of ``by``, counted without exploding them.

    The elements of each array are distinct, so a group with one set of arrays has as many rows as
    the product of their sizes; only groups with several sets are multiplied out.
    """
    only = F.col("_variants")[0]
    sizes = [F.size(only.getField(n)).cast("bigint") for n in ("closures", "services", "partners", "hours")]
    rows = F.when(F.size("_variants") == 1, sizes[0] * sizes[1] * sizes[2] * sizes[3]).otherwise(F.size(_distinct_products()))
    return groups.groupBy(by).agg(F.sum(rows).cast("bigint").alias(name))


def add_service_codes(rows: DataFrame, vocab: Labels) -> DataFrame:
    return with_index(rows, "handoverServices", vocab, "handoverServices_numeric").withColumn(
        "handoverServices_onehot", one_hot_vector(F.col("handoverServices_numeric"), vocab)
    )


def exploded_groups(spark: SparkSession, feeds: DataFrame) -> DataFrame:
    """The wide table's groups, checkpointed to the shared folder."""
    shared_dir(spark)
    return combination_groups(spread(feeds)).checkpoint(eager=True)


def wide_vocabulary(groups: DataFrame) -> Labels:
    """Service labels ranked by the number of wide rows that hold them."""
    only, single = F.col("_variants")[0], F.size("_variants") == 1
    others = [F.size(only.getField(n)).cast("bigint") for n in ("closures", "partners", "hours")]
    held = groups.where(single).select(F.explode(only.getField("services")).alias("handoverServices"), (others[0] * others[1] * others[2]).alias("n"))
    mixed = with_combinations(groups.where(~single)).select(F.explode("_combos.handoverServices").alias("handoverServices"), F.lit(1).cast("bigint"))
    counts = held.union(mixed).where("handoverServices IS NOT NULL").groupBy("handoverServices").agg(F.sum("n").alias("row_count"))
    return labels_from_counts(groups.sparkSession, counts, "handoverServices")


def places_exploded(spark: SparkSession, folder: str, brands=BRANDS) -> DataFrame:
    """The wide flattened table of all feeds with one-hot service codes.

    The vocabulary is counted over the wide rows themselves, so the deduplicated groups
    (records, not their fan-out) are checkpointed to the shared folder once; the fit
    explodes only the service of each combination, and the output explodes the rest.
    """
    groups = exploded_groups(spark, union_feeds(spark, folder, brands))
    return add_service_codes(explode_groups(groups), wide_vocabulary(groups))


# DuckDB cross-check of places_per_brand_province.
PLACES_PER_BRAND_PROVINCE_SQL = f"""
WITH feeds AS ({FEEDS_SQL})
SELECT brand, {province_sql('address.postalcode')} AS province, count(DISTINCT placeId) AS places
FROM feeds GROUP BY ALL
"""


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: rows as delivered, distinct rows, distinct places, and wide-table rows.

    Each feed is scanned once: its distinct rows, with how often each occurs, are checkpointed,
    and every count is taken from them. The wide rows are counted without being built.
    """
    shared_dir(spark)
    distinct = []
    for brand, feed in read_feeds(spark, folder).items():
        counted = feed.groupBy(*[F.col(f"`{c}`") for c in feed.columns]).agg(F.count(F.lit(1)).alias("_n"))
        distinct.append(conform(counted, FEED_SCHEMA, keep=["brand", "_n"]))
    rows = union_all(distinct).checkpoint()
    counts = rows.groupBy("brand").agg(
        F.sum("_n").cast("bigint").alias("feed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("placeId").alias("places"),
    )
    return counts.join(count_combinations(combination_groups(rows), "brand", "exploded_rows"), "brand")


def single_row_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids occurring in exactly one row of the wide table, over all brands together.

    A place's wide rows are the combinations of its groups, so they are counted without
    exploding them.
    """
    rows = count_combinations(combination_groups(union_feeds(spark, folder)), "placeId", "row_count")
    return rows.where(F.col("row_count") == 1)


# DuckDB cross-check of the wide table's rows (the service codes are checked separately).
PLACES_EXPLODED_ROWS_SQL = f"""
WITH f AS ({FEEDS_SQL}),
x AS (
  SELECT f.* EXCLUDE (handoverServices, sellingPartners, placeSearchOpeningHours, temporaryClosures),
         c, s AS handoverServices, p AS sellingPartners, h
  FROM f,
  LATERAL (SELECT unnest(CASE WHEN len(coalesce(f.temporaryClosures, [])) = 0 THEN [NULL]
                              ELSE f.temporaryClosures END) AS c),
  LATERAL (SELECT unnest(CASE WHEN len(list_filter(coalesce(f.handoverServices, []),
                                       lambda v: NOT (v IS NULL OR regexp_full_match(v, ' *')))) = 0
                              THEN [NULL] ELSE list_filter(f.handoverServices,
                                       lambda v: NOT (v IS NULL OR regexp_full_match(v, ' *'))) END) AS s),
  LATERAL (SELECT unnest(CASE WHEN len(list_filter(coalesce(f.sellingPartners, []),
                                       lambda v: NOT (v IS NULL OR regexp_full_match(v, ' *')))) = 0
                              THEN [NULL] ELSE list_filter(f.sellingPartners,
                                       lambda v: NOT (v IS NULL OR regexp_full_match(v, ' *'))) END) AS p),
  LATERAL (SELECT unnest(CASE WHEN len(coalesce(f.placeSearchOpeningHours, [])) = 0 THEN [NULL]
                              ELSE f.placeSearchOpeningHours END) AS h)
)
SELECT DISTINCT brand, address, branchId, commercialName, ensign, geoCoordinates, isActive, moreInfoUrl,
       placeId, placeType, routeUrl, sourceStatus, extractedAt, deliveredAt, handoverServices,
       sellingPartners, c."from" AS temporaryClosures_from, c.till AS temporaryClosures_till,
       h.date AS placeSearchOpeningHours_date, h.opens AS placeSearchOpeningHours_opens,
       h.closes AS placeSearchOpeningHours_closes, address.postalcode AS postalcode,
       {province_sql('address.postalcode')} AS province,
       geoCoordinates.latitude AS latitude, geoCoordinates.longitude AS longitude
FROM x
"""
SINGLE_ROW_PLACES_SQL = f"""
SELECT placeId, count(*) AS row_count FROM ({PLACES_EXPLODED_ROWS_SQL}) GROUP BY placeId HAVING count(*) = 1
"""
FEED_ROW_COUNTS_SQL = f"""
WITH e AS (SELECT brand, count(*) AS exploded_rows FROM ({PLACES_EXPLODED_ROWS_SQL}) GROUP BY brand),
d AS (
  SELECT 'VELA' AS brand, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM places_vela)) AS dn,
         count(DISTINCT placeId) AS p FROM places_vela
  UNION ALL SELECT 'ORBA', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM places_orba)),
         count(DISTINCT placeId) FROM places_orba
  UNION ALL SELECT 'TIKO', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM places_tiko)),
         count(DISTINCT placeId) FROM places_tiko
  UNION ALL SELECT 'PRAM', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM places_pram)),
         count(DISTINCT placeId) FROM places_pram
  UNION ALL SELECT 'ZUNO', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM places_zuno)),
         count(DISTINCT placeId) FROM places_zuno)
SELECT d.brand, d.n AS feed_rows, d.dn AS distinct_rows, d.p AS places, coalesce(e.exploded_rows, 0) AS exploded_rows
FROM d LEFT JOIN e USING (brand)
"""


# DuckDB cross-checks of the two merged tables, vocabularies included.
_SERVICE_VOCABULARY_SQL = f"""
SELECT list(s ORDER BY n DESC, encode(s)) AS labels FROM (
  SELECT s, count(*) AS n FROM (
    SELECT unnest(list_distinct(list_filter(handoverServices,
                  lambda x: NOT (x IS NULL OR regexp_full_match(x, ' *'))))) AS s
    FROM ({FEEDS_SQL}))
  GROUP BY s)
"""
PLACES_CATALOG_SQL = f"""
SELECT f.* EXCLUDE (placeSearchOpeningHours), f.address.postalcode AS postal_code,
       {province_sql('f.address.postalcode')} AS province,
       f.geoCoordinates.latitude AS lat, f.geoCoordinates.longitude AS lon,
       list_transform(coalesce(v.labels, []), lambda l: CASE WHEN list_contains(coalesce(f.handoverServices, []), l)
                      THEN 1 ELSE 0 END) AS handoverServices_flags
FROM ({FEEDS_SQL}) f, ({_SERVICE_VOCABULARY_SQL}) v
"""
PLACES_EXPLODED_SQL = f"""
WITH r AS ({PLACES_EXPLODED_ROWS_SQL}),
v AS (SELECT list(handoverServices ORDER BY n DESC, encode(handoverServices)) AS labels FROM (
        SELECT handoverServices, count(*) AS n FROM r WHERE handoverServices IS NOT NULL GROUP BY 1))
SELECT r.*,
       CAST(list_position(v.labels, r.handoverServices) - 1 AS DOUBLE) AS handoverServices_numeric,
       CASE WHEN r.handoverServices IS NULL THEN NULL
            ELSE list_transform(range(len(v.labels) - 1), lambda i: CASE
                 WHEN i = list_position(v.labels, r.handoverServices) - 1 THEN 1.0 ELSE 0.0 END) END
         AS handoverServices_onehot
FROM r, v
"""
