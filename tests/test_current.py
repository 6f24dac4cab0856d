import pytest

from feedloom.plans import current
from helpers import assert_same, duckdb_rows, rows_of

CASES = [
    (current.current_places, current.CURRENT_PLACES_SQL),
    (current.places_as_of, current.PLACES_AS_OF_SQL),
    (current.place_change_history, current.PLACE_CHANGE_HISTORY_SQL),
    (current.weekly_opening_minutes, current.WEEKLY_OPENING_MINUTES_SQL),
    (current.places_closed_on_date, current.PLACES_CLOSED_ON_DATE_SQL),
    (current.service_coverage_by_province, current.SERVICE_COVERAGE_BY_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


# The odd tables hold deliveries tied on (brand, placeId, extractedAt, deliveredAt) with
# different content; any one of them is a right pick, so only the keys are compared there.
KEYS = "brand, placeId, extractedAt, deliveredAt"


@pytest.mark.parametrize("job,sql,cols", [
    (current.current_places, current.CURRENT_PLACES_SQL, KEYS + ", deliveries"),
    (current.places_as_of, current.PLACES_AS_OF_SQL, KEYS),
], ids=["current_places", "places_as_of"])
def test_keys_on_odd_rows(spark, odd, job, sql, cols):
    got = job(spark, odd)
    assert_same(got.selectExpr(*cols.split(", ")), odd, f"SELECT {cols} FROM ({sql})")
    tied = duckdb_rows(odd, f"SELECT {KEYS}, address FROM ({current.FEEDS_SQL})")
    picks = {tuple(r[:4]) for r in rows_of(got.select(*KEYS.split(", ")))}
    options = {}
    for r in tied:
        options.setdefault(tuple(r[:4]), set()).add(r[4])
    for r in rows_of(got.select(*KEYS.split(", "), "address")):
        assert r[4] in options[tuple(r[:4])]
    assert picks


def test_upsert_is_order_independent(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from feedloom.sources.feeds import union_feeds

    rows = union_feeds(spark, sf001)
    late = rows.where(F.col("deliveredAt") >= "2026-04-01")
    early = rows.where(F.col("deliveredAt") < "2026-04-01")
    current.upsert_current(spark, scratch, late)
    got = current.upsert_current(spark, scratch, early)
    assert_same(got, sf001, current.CURRENT_PLACES_SQL)


def test_second_run_counts_no_file_twice(spark, sf001, scratch):
    current.current_places(spark, sf001, scratch)
    assert_same(current.current_places(spark, sf001, scratch), sf001, current.CURRENT_PLACES_SQL)


def test_history_merge_in_two_steps(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from feedloom.sources.feeds import union_feeds

    rows = union_feeds(spark, sf001)
    current.merge_history(spark, scratch, rows.where(F.col("deliveredAt") >= "2026-03-01"))
    got = current.merge_history(spark, scratch, rows.where(F.col("deliveredAt") < "2026-03-01"))
    assert_same(got, sf001, current.PLACE_CHANGE_HISTORY_SQL)


def _brute_groups(places):
    parent = {p: p for p in places}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    by_loc, by_id = {}, {}
    for p, loc in places.items():
        by_id.setdefault(p[1], []).append(p)
        if loc is not None:
            by_loc.setdefault(loc, []).append(p)
    for group in list(by_loc.values()) + list(by_id.values()):
        for q in group[1:]:
            union(group[0], q)
    comps = {}
    for p in places:
        comps.setdefault(find(p), []).append(p)
    out = {}
    for members in comps.values():
        gid = min(m[1] for m in members)
        for m in members:
            out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_groups_against_union_find(spark, request, which):
    from decimal import ROUND_HALF_UP, Decimal

    folder = request.getfixturevalue(which)
    cur = duckdb_rows(folder, f"SELECT brand, placeId, geoCoordinates FROM ({current.CURRENT_PLACES_SQL})")

    def rnd(x):
        return Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)

    places = {}
    for brand, pid, geo in cur:
        loc = None
        if geo is not None and geo[0] is not None and geo[1] is not None and not (geo[0] == 0 and geo[1] == 0):
            loc = (rnd(geo[0]), rnd(geo[1]))
        places[(brand, pid)] = loc
    want = _brute_groups(places)
    got = {(r.brand, r.placeId): (r.group_id, r.group_size)
           for r in current.link_same_location_places(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stale_places_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = current.stale_places(spark, folder)
    if which == "odd":
        got = got.drop("commercialName")
        sql = f"SELECT * EXCLUDE (commercialName) FROM ({current.STALE_PLACES_SQL})"
    else:
        sql = current.STALE_PLACES_SQL
    assert_same(got, folder, sql)


def test_history_independent_of_bucket_size(spark, sf001):
    from feedloom.sources.feeds import union_feeds

    rows = union_feeds(spark, sf001)
    hourly = rows_of(current.history_from_rows(rows))
    assert rows_of(current.history_from_rows(rows, bucket_seconds=60)) == hourly
    assert rows_of(current.history_from_rows(rows, bucket_seconds=7 * 86400)) == hourly


def test_tied_deliveries_give_one_state(spark):
    import datetime as dt

    at = lambda h: dt.datetime(2026, 1, 5, h)
    rows = [("VELA", 1, at(10), at(10), True, s, None) for s in ("B", "A", None)]
    rows += [("VELA", 1, at(10), at(9), True, "Z", None), ("VELA", 1, at(12), at(12), True, "A", None)]
    frame = spark.createDataFrame(rows, "brand string, placeId long, extractedAt timestamp, deliveredAt timestamp, "
                                        "isActive boolean, sourceStatus string, temporaryClosures array<string>")
    got = sorted(current.history_from_rows(frame).collect(), key=lambda r: r.valid_from)
    assert [(r.sourceStatus, r.is_current) for r in got] == [("B", False), ("A", True)]


@pytest.mark.parametrize("job,sql", [
    (current.place_change_history, current.PLACE_CHANGE_HISTORY_SQL),
    (current.weekly_opening_minutes, None),
    (current.places_closed_on_date, None),
    (current.service_coverage_by_province, None),
], ids=["history", "minutes", "closed", "coverage"])
def test_reports_on_odd_rows(spark, odd, job, sql):
    """Ties between odd deliveries make single values a matter of order inside nested columns,
    so reports over current places are restated over the stored current table."""
    got = job(spark, odd)
    if sql is not None:
        assert got.groupBy("brand", "placeId", "valid_from").count().where("count > 1").isEmpty()
        assert_same(got, odd, sql)
        return
    import tempfile

    folder = tempfile.mkdtemp(prefix="feedloom-case-")
    stored = current.current_places(spark, odd)
    stored.coalesce(1).write.parquet(f"{folder}/stored")
    text = {current.weekly_opening_minutes: current.WEEKLY_OPENING_MINUTES_SQL,
            current.places_closed_on_date: current.PLACES_CLOSED_ON_DATE_SQL,
            current.service_coverage_by_province: current.SERVICE_COVERAGE_BY_PROVINCE_SQL}[job]
    assert_same(got, odd, text.replace(f"({current.CURRENT_PLACES_SQL})", f"read_parquet('{folder}/stored/*.parquet')"))
