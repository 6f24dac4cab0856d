import pytest

from feedloom.plans import places, validation
from helpers import assert_same, duckdb_rows, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exploded_rows_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    df = places.places_exploded(spark, folder).select(*places.EXPLODED_COLUMNS)
    assert_same(df, folder, places.PLACES_EXPLODED_ROWS_SQL)


def test_exploded_service_codes(spark, odd):
    df = places.places_exploded(spark, odd)
    counts = {}
    for r in df.where("handoverServices IS NOT NULL").groupBy("handoverServices").count().collect():
        counts[r[0]] = r[1]
    ranked = sorted(counts, key=lambda s: (-counts[s], s.encode()))
    k = len(ranked)
    for r in df.select("handoverServices", "handoverServices_numeric", "handoverServices_onehot").collect():
        if r.handoverServices is None:
            assert r.handoverServices_numeric is None and r.handoverServices_onehot is None
        else:
            i = ranked.index(r.handoverServices)
            assert r.handoverServices_numeric == float(i)
            assert len(r.handoverServices_onehot) == k - 1
            assert sum(r.handoverServices_onehot) == (0.0 if i == k - 1 else 1.0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(places.feed_row_counts(spark, folder), folder, places.FEED_ROW_COUNTS_SQL)
    assert_same(places.single_row_places(spark, folder), folder, places.SINGLE_ROW_PLACES_SQL)


def test_catalog_rows(spark, odd):
    df = places.places_catalog(spark, odd)
    n = duckdb_rows(odd, "SELECT (SELECT count(*) FROM places_vela) + (SELECT count(*) FROM places_orba) + "
                         "(SELECT count(*) FROM places_tiko) + (SELECT count(*) FROM places_pram) + "
                         "(SELECT count(*) FROM places_zuno)")[0][0]
    assert df.count() == n
    assert "placeSearchOpeningHours" not in df.columns
    assert df.columns[-5:] == ["postal_code", "province", "lat", "lon", "handoverServices_flags"]
    flags = df.where("brand IN ('PRAM', 'ZUNO')").select("handoverServices_flags").collect()
    assert all(sum(r[0]) == 0 for r in flags)


def test_schema_report(spark, sf001):
    got = {(r.brand, r.field): r.action for r in validation.schema_report(spark, sf001).collect()}
    assert got == {
        ("TIKO", "temporaryClosures"): "convert_empty",
        ("PRAM", "handoverServices"): "null_fill",
        ("PRAM", "sellingPartners"): "null_fill",
        ("ZUNO", "handoverServices"): "null_fill",
        ("ZUNO", "sellingPartners"): "null_fill",
        ("ZUNO", "placeSearchOpeningHours"): "null_fill",
        ("ZUNO", "temporaryClosures"): "convert_empty",
    }


def test_drift_that_cannot_conform_is_refused(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from feedloom.operators.conform import check_convertible, schema_differences
    from feedloom.schema import FEED_SCHEMA

    # A made-up feed: placeId delivered as text, closures as non-empty strings, one extra field.
    df = spark.createDataFrame([("x1", ["2026-01-01"], 1)], "placeId string, temporaryClosures array<string>, extra int")
    diffs = {d.field: d.action for d in check_convertible(df, schema_differences(df.schema, FEED_SCHEMA))}
    assert diffs["placeId"] == "fail"
    assert diffs["temporaryClosures"] == "fail"
    assert diffs["extra"] == "ignore"
    assert diffs["address"] == "null_fill"
    nested = spark.createDataFrame([((1, "x", "y"),)], "ensign struct<id:bigint,name:string,extra:string>") \
        .select(F.struct(F.col("ensign.name").alias("name")).alias("ensign"))
    d2 = {d.field: d.action for d in schema_differences(nested.schema, FEED_SCHEMA)}
    assert d2["ensign.id"] == "null_fill"
    assert rows_of(nested)
    assert os.path.isdir(scratch)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merged_tables_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(places.places_catalog(spark, folder), folder, places.PLACES_CATALOG_SQL)
    assert_same(places.places_exploded(spark, folder), folder, places.PLACES_EXPLODED_SQL)
