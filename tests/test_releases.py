"""Releases: a published table and the keys that open it come into force together."""

import json
import os

import pytest
from feedloom.plans import anonymous, current
from feedloom.sources import snapshots
from helpers import assert_same, duckdb_rows


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def write_feeds(folder, streets):
    """Made-up JSON feeds, the second with a record that breaks off."""
    paths = {}
    for brand in ("VELA", "ZUNO"):
        os.makedirs(os.path.join(folder, brand))
        paths[brand] = os.path.join(folder, brand)
        lines = [json.dumps({"placeId": i, "address": {"streetName": s, "houseNumber": None}, "unknown": 1,
                             "handoverServices": ["A", "B"], "extractedAt": "2026-01-05T10:00:00.123456+01:00"})
                 for i, s in enumerate(streets)]
        with open(os.path.join(paths[brand], "part.json"), "w") as f:
            f.write("\n".join(lines + ['{"placeId": 7, "addr'] * (brand == "ZUNO")))
    return paths


def test_anonymous_places_share_their_area(spark, odd, sf001, scratch):
    assert_same(anonymous.publish_anonymous_places(spark, sf001), sf001, anonymous.PUBLISH_ANONYMOUS_PLACES_SQL)
    rows = anonymous.publish_anonymous_places(spark, odd, scratch)
    assert rows.groupBy("brand", "area_level", "area").count().where("count < 5").isEmpty()
    held = spark.read.parquet(os.path.join(snapshots.latest_path(spark, scratch), "withheld")).agg({"places": "sum"}).first()[0] or 0
    assert rows.count() + held == duckdb_rows(odd, f"SELECT count(*) FROM ({current.CURRENT_PLACES_SQL})")[0][0]


def test_areas_of_few_places_are_withheld(spark):
    # One brand with five places at one code, three at another of the province, two elsewhere.
    codes = spark.createDataFrame([("A", "Luik", 4000, 5), ("A", "Luik", 4001, 3), ("A", "Namen", 5000, 2), ("B", None, None, 5)],
                                  "brand string, province string, number int, places long")
    got = {(r.brand, r.number): (r.area_level, r.area, r.shown) for r in anonymous.area_levels(codes, 5).collect()}
    assert got == {("A", 4000): ("postal_code", "4000", True), ("A", 4001): ("none", None, True),
                   ("A", 5000): ("none", None, True), ("B", None): ("none", None, True)}
    got = {r.number: r.shown for r in anonymous.area_levels(codes, 6).where("brand = 'A'").collect()}
    assert got == {4000: True, 4001: True, 5000: False}
