from feedloom.plans import risk
from helpers import assert_same


def test_risk_matches_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(risk.reidentification_risk(spark, folder), folder, risk.REIDENTIFICATION_RISK_SQL)


def test_arrays_agree_as_sets_and_null_only_with_null(spark):
    place = lambda city, services: ("A", (city, "1000"), None, None, services, None)
    rows = spark.createDataFrame(
        [place("x", ["a", "b"]), place("x", ["b", "a", "a"]), place("x", ["a", None]), place("x", None), place(None, []), place("X", [])],
        "brand string, address struct<cityName:string,postalcode:string>, ensign struct<id:long>, placeType struct<id:long>, "
        "handoverServices array<string>, sellingPartners array<string>")
    got = {r.traits: tuple(r)[2:] for r in risk.trait_risk(rows, k=3).collect()}
    assert len(got) == 63
    assert got["handoverServices"] == (4, 1, 2, 6)
    assert got["cityName"] == (3, 1, 2, 2)
    assert got["postalcode"] == got["ensign"] == (1, 6, 0, 0)
    assert got["cityName,handoverServices"] == (5, 1, 4, 6)
    assert risk.trait_risk(rows.limit(0)).count() == 0
