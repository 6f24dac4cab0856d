import pytest

from feedloom.plans import reports
from helpers import assert_same, duckdb_rows

CASES = [
    (reports.distinct_place_ids, reports.DISTINCT_PLACE_IDS_SQL),
    (reports.cross_feed_id_collisions, reports.CROSS_FEED_ID_COLLISIONS_SQL),
    (reports.late_delivery_report, reports.LATE_DELIVERY_REPORT_SQL),
    (reports.postal_code_anomalies, reports.POSTAL_CODE_ANOMALIES_SQL),
    (reports.partner_counts_by_brand, reports.PARTNER_COUNTS_BY_BRAND_SQL),
    (reports.active_counts_sql, reports.ACTIVE_COUNTS_SQL),
    (reports.province_lookup, reports.PROVINCE_LOOKUP_SQL),
    (reports.province_lookup_compat, reports.PROVINCE_LOOKUP_COMPAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_approx_distinct_within_error(spark, sf001):
    got = {r.brand: r.places_estimate for r in reports.approx_distinct_places_by_brand(spark, sf001).collect()}
    exact = dict(duckdb_rows(sf001, "SELECT 'VELA', count(DISTINCT placeId) FROM places_vela UNION ALL "
                                    "SELECT 'ZUNO', count(DISTINCT placeId) FROM places_zuno"))
    for brand, n in exact.items():
        assert abs(got[brand] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf001):
    rows = {r.brand: r for r in reports.approx_open_minutes_quantiles(spark, sf001).collect()}
    minutes = duckdb_rows(sf001, """
        SELECT m FROM (SELECT unnest(placeSearchOpeningHours) h FROM places_orba),
        LATERAL (SELECT (h.closes // 100 * 60 + h.closes % 100) - (h.opens // 100 * 60 + h.opens % 100) AS m)
        WHERE h.isOpenForTheDay AND h.opens IS NOT NULL AND h.closes IS NOT NULL AND h.closes >= h.opens""")
    vals = sorted(m[0] for m in minutes)
    n = len(vals)
    r = rows["ORBA"]
    assert r.entries == n
    for p, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_compat_lookup_excludes_upper_bounds(spark):
    from pyspark.sql import functions as F

    from feedloom.functions.postal import province
    # Made-up codes covering range ends, padding and malformed text.
    codes = ["1000", "1299", " 1300 ", "0999", "9999", "10000", "L-1234", "", None, "\t1000", "00001500"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = {r.c: (r.inc, r.exc) for r in df.select(
        "c", province(F.col("c")).alias("inc"),
        province(F.col("c"), upper_inclusive=False, default=" ").alias("exc")).collect()}
    assert got["1299"] == ("Brussel", " ")
    assert got[" 1300 "] == ("Waals-Brabant", "Waals-Brabant")
    assert got["0999"] == (None, " ")
    assert got["9999"] == ("Oost-Vlaanderen", " ")
    assert got["10000"] == (None, " ")
    assert got["L-1234"] == (None, " ")
    assert got[""] == (None, " ")
    assert got[None] == (None, " ")
    assert got["\t1000"] == (None, " ")
    assert got["00001500"] == ("Vlaams-Brabant", "Vlaams-Brabant")


def test_quality_profile_counts(spark, odd):
    rows = {(r.brand, r.field): r for r in reports.feed_quality_profile(spark, odd).collect()}
    want = duckdb_rows(odd, """
        SELECT count(*), count(*) FILTER (WHERE address.postalcode IS NULL),
               count(*) FILTER (WHERE regexp_full_match(address.postalcode, ' *')),
               count(*) FILTER (WHERE handoverServices IS NULL),
               count(*) FILTER (WHERE len(handoverServices) = 0)
        FROM places_vela""")[0]
    pc = rows[("VELA", "address.postalcode")]
    hs = rows[("VELA", "handoverServices")]
    assert (pc.rows, pc.nulls, pc.blanks) == want[:3]
    assert (hs.nulls, hs.empties, hs.blanks) == (want[3], want[4], None)
    assert ("ZUNO", "handoverServices") not in rows
    assert rows[("TIKO", "temporaryClosures")].empties is not None


def _profile_sql(folder):
    """DuckDB text profiling every field of every feed, built from each file's own schema."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    parts = []
    for brand in ("VELA", "ORBA", "TIKO", "PRAM", "ZUNO"):
        table = f"places_{brand.lower()}"
        schema = pq.read_schema(os.path.join(folder, f"{table}.parquet"))
        for field in schema:
            subs = [(f"{field.name}.{c.name}", f'"{field.name}"."{c.name}"', c.type) for c in field.type] \
                if pa.types.is_struct(field.type) else [(field.name, f'"{field.name}"', field.type)]
            for path, expr, typ in subs:
                blanks = f"count(*) FILTER (WHERE regexp_full_match({expr}, ' *'))" \
                    if pa.types.is_string(typ) else "CAST(NULL AS BIGINT)"
                empties = f"count(*) FILTER (WHERE len({expr}) = 0)" \
                    if pa.types.is_list(typ) else "CAST(NULL AS BIGINT)"
                parts.append(f"SELECT '{brand}', '{path}', count(*), count(*) FILTER (WHERE {expr} IS NULL), "
                             f"{blanks}, {empties} FROM {table}")
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_profile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(reports.feed_quality_profile(spark, folder), folder, _profile_sql(folder))
