import pytest
from pyspark.sql import functions as F

from feedloom.operators.encoding import (
    Vocabulary, fit_vocabulary, index_of, label_counts, one_hot_text, one_hot_vector, ranked_labels,
)
from feedloom.plans import services
from helpers import assert_same, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_string_index_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(services.service_string_index(spark, folder), folder, services.SERVICE_STRING_INDEX_SQL)


def test_one_hot_text_matches_mllib_known_answer(spark):
    # Labels Z, Z, B, A: MLlib indexes Z 0, A 1, B 2 and prints these vectors.
    df = spark.createDataFrame([("Z",), ("Z",), ("B",), ("A",)], "s string")
    vocab = fit_vocabulary(df, "s")
    assert vocab.labels == ("Z", "A", "B")
    out = {r.s: (r.t, r.v) for r in df.select(
        "s", one_hot_text(index_of(F.col("s"), vocab), vocab).alias("t"),
        one_hot_vector(index_of(F.col("s"), vocab), vocab).alias("v")).collect()}
    assert out["Z"] == ("(2,[0],[1.0])", [1.0, 0.0])
    assert out["A"] == ("(2,[1],[1.0])", [0.0, 1.0])
    assert out["B"] == ("(2,[],[])", [0.0, 0.0])


def test_one_and_zero_labels(spark):
    one = Vocabulary(("X",), (3,))
    df = spark.createDataFrame([("X",), (None,)], "s string")
    rows = df.select(one_hot_vector(index_of(F.col("s"), one), one).alias("v")).collect()
    assert sorted(str(r.v) for r in rows) == ["None", "[]"]
    none = Vocabulary((), ())
    assert df.select(index_of(F.col("s"), none).alias("i")).where("i IS NOT NULL").count() == 0


def test_one_hot_vector_rows(spark, sf001):
    df = services.service_one_hot_vector(spark, sf001)
    vocab = {r.service: r.service_index for r in services.service_string_index(spark, sf001).collect()}
    k = len(vocab)
    rows = df.collect()
    n = duckdb_rows(sf001, """SELECT count(*) FROM (SELECT unnest(list_distinct(list_filter(handoverServices,
        lambda x: NOT (x IS NULL OR regexp_full_match(x, ' *'))))) FROM (
        SELECT handoverServices FROM places_vela UNION ALL SELECT handoverServices FROM places_orba
        UNION ALL SELECT handoverServices FROM places_tiko))""")[0][0]
    assert len(rows) == n
    for r in rows[:200]:
        assert r.service_index == vocab[r.service]
        assert len(r.service_vector) == k - 1
        assert sum(r.service_vector) == (0 if r.service_index == k - 1 else 1)


def test_one_hot_encode_keeps_every_element(spark, odd):
    df = services.service_one_hot_encode(spark, odd)
    n = duckdb_rows(odd, """SELECT sum(CASE WHEN coalesce(len(handoverServices), 0) = 0 THEN 1
        ELSE len(handoverServices) END) FROM (
        SELECT handoverServices FROM places_vela UNION ALL SELECT handoverServices FROM places_orba
        UNION ALL SELECT handoverServices FROM places_tiko)""")[0][0]
    assert df.count() == n
    blank = df.where("service IS NULL OR service RLIKE '^ *$'")
    assert blank.where("service_numeric IS NOT NULL OR service_onehot IS NOT NULL").count() == 0
    assert df.where("service_numeric IS NULL AND NOT (service IS NULL OR service RLIKE '^ *$')").count() == 0


def test_multi_hot_flags(spark, odd):
    vocab = [r.service for r in services.service_string_index(spark, odd).orderBy("service_index").collect()]
    for r in services.service_multi_hot(spark, odd).collect()[:300]:
        assert len(r.handoverServices_flags) == len(vocab)


def test_encoder_reuse_uses_stored_vocabulary(spark, sf001, scratch):
    import os

    store = os.path.join(scratch, "vocab")
    out = services.service_encoder_reuse(spark, sf001, store=store)
    stored = {r.service: r.service_index for r in spark.read.parquet(store).collect()}
    for r in out.collect():
        assert r.extractedAt.isoformat() >= "2026-04-01"
        assert r.service_index == stored.get(r.service)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encoders_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(services.service_one_hot_vector(spark, folder), folder, services.SERVICE_ONE_HOT_VECTOR_SQL)
    assert_same(services.service_one_hot_encode(spark, folder), folder, services.SERVICE_ONE_HOT_ENCODE_SQL)
    assert_same(services.service_multi_hot(spark, folder), folder, services.SERVICE_MULTI_HOT_SQL)
    assert_same(services.service_encoder_reuse(spark, folder), folder, services.SERVICE_ENCODER_REUSE_SQL)


def test_ranks_of_more_labels_than_a_vocabulary_holds(spark):
    rows = spark.range(60_000).selectExpr("concat('label ', id % 20000 % (1 + id % 3 * 10000)) AS service")
    counts = label_counts(rows, "service")
    got = {r.service: r.service_index for r in ranked_labels(spark, counts.repartition(7), "service").collect()}
    want = sorted(counts.collect(), key=lambda r: (-r.row_count, r.service.encode()))
    assert len(want) > 10_000 and got == {r.service: float(i) for i, r in enumerate(want)}
