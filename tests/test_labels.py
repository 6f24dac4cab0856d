"""Vocabularies too long for a list in the plan give the same codes, from joined indexes."""

import pytest

from feedloom.operators import encoding
from feedloom.plans import places, services
from helpers import assert_same


@pytest.mark.parametrize("job,sql", [
    (services.service_one_hot_vector, services.SERVICE_ONE_HOT_VECTOR_SQL),
    (services.service_multi_hot, services.SERVICE_MULTI_HOT_SQL),
    (places.places_catalog, places.PLACES_CATALOG_SQL),
], ids=["one_hot", "multi_hot", "catalog"])
def test_long_vocabulary_gives_the_same_codes(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(encoding, "MAX_LABELS", 3)
    assert_same(job(spark, sf001), sf001, sql)


def test_twenty_thousand_labels(spark):
    names = [f"service {i:05d}" for i in range(20_000)]
    rows = spark.createDataFrame([(1, names), (2, [names[7], None, "other", names[7]]), (3, None)], "id long, a array<string>")
    labels = encoding.fit_labels(spark, rows.where("id = 1").selectExpr("explode(a) AS s"), "s")
    assert labels.size == 20_000
    flags = {r.id: r.f for r in encoding.with_flags(rows, "a", labels, "f").select("id", "f").collect()}
    assert sum(flags[1]) == 20_000 and sum(flags[2]) == 1 and flags[2][7] == 1 and sum(flags[3]) == 0 and len(flags[3]) == 20_000
    coded = encoding.with_index(spark.createDataFrame([(names[19_999],), ("other",), (None,)], "s string"), "s", labels, "i")
    got = {r.s: (r.i, r.v) for r in coded.withColumn("v", encoding.one_hot_vector(coded.i, labels)).collect()}
    assert got["other"] == got[None] == (None, None)
    assert got[names[19_999]][0] == 19_999.0 and len(got[names[19_999]][1]) == 19_999 and sum(got[names[19_999]][1]) == 0
