import pytest
from pyspark.sql import functions as F

from feedloom.operators import joins, latest, nested
from feedloom.functions.text import distinct_non_blank
from helpers import rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    # Built rows: key 1 is hot, NULL keys on both sides, a key with two small-side rows.
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0), (4, 1)], "k bigint, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "n"), (5, "z")], "k bigint, s string")
    want = rows_of(big.join(small, "k", how))
    assert rows_of(joins.split_join(big, small, "k", how, hot_fraction=0.2)) == want
    assert rows_of(joins.split_join(big, small, "k", how, hot=[1, 2])) == want
    assert rows_of(joins.keyed_join(big, small, "k", how)) == want
    assert rows_of(joins.keyed_join(big, small, "k", how, max_broadcast_rows=1)) == want


def test_hot_keys_bounded(spark):
    df = spark.createDataFrame([(1,)] * 30 + [(i,) for i in range(2, 12)], "k int")
    assert joins.hot_keys(df, "k", hot_fraction=0.5) == [1]
    assert sorted(joins.hot_keys(df, "k", hot_fraction=0.01)) == list(range(1, 12))


def test_string_array_cleaning(spark):
    # Built arrays: NULL, empty, blank strings, a NULL element, a tab, repeats, case variants.
    rows = [(1, None), (2, []), (3, [""]), (4, [" "]), (5, [None]), (6, ["\t"]),
            (7, ["A", "A", " A ", "a", "", None])]
    df = spark.createDataFrame(rows, "id int, a array<string>")
    got = {r.id: r.c for r in df.select("id", distinct_non_blank(F.col("a")).alias("c")).collect()}
    assert got == {1: None, 2: [], 3: [], 4: [], 5: [], 6: ["\t"], 7: ["A", " A ", "a"]}
    inner = rows_of(nested.explode_distinct(df, "a"))
    assert inner == [(6, "\t"), (7, " A "), (7, "A"), (7, "a")]
    outer = nested.explode_distinct(df, "a", keep_empty=True)
    assert sorted(r.id for r in outer.where("a IS NULL").collect()) == [1, 2, 3, 4, 5]


def test_closure_rows(spark):
    # Built closures: NULL, empty, one, two equal, two different, NULL till, NULL element.
    rows = [(1, None), (2, []), (3, [("2026-01-01", "2026-01-05")]),
            (4, [("2026-02-01", "2026-02-02"), ("2026-02-01", "2026-02-02")]),
            (5, [("a", "b"), ("c", "d")]), (6, [("2026-03-01", None)]), (7, [None])]
    df = spark.createDataFrame(rows, "id int, temporaryClosures array<struct<`from`:string,till:string>>")
    got = rows_of(nested.flatten_closures(df))
    assert got == sorted([(1, None, None), (2, None, None), (3, "2026-01-01", "2026-01-05"),
                          (4, "2026-02-01", "2026-02-02"), (5, "a", "b"), (5, "c", "d"),
                          (6, "2026-03-01", None), (7, None, None)], key=repr)


def test_neighbours_cross_buckets(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    # One hot key spread over many hours, one quiet key, ties broken by the second column.
    rows = [("h", base + dt.timedelta(minutes=37 * i), i % 3) for i in range(60)] + \
           [("q", base, 0), ("q", base + dt.timedelta(days=3), 1)]
    df = spark.createDataFrame(rows, "k string, t timestamp, s int")
    out = latest.previous_in_order(df, ["k"], ["t"], ["s"])
    out = latest.next_in_order(out, ["k"], ["t"], ["s"])
    got = {(r.k, r.t): (r.prev_exists, r.prev_s, r.next_exists, r.next_s) for r in out.collect()}
    for k in ("h", "q"):
        seq = sorted((t, s) for kk, t, s in rows if kk == k)
        for i, (t, s) in enumerate(seq):
            prev = seq[i - 1][1] if i else None
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            assert got[(k, t)] == (i > 0, prev, i + 1 < len(seq), nxt)


def test_latest_per_key_counts_and_ties(spark):
    rows = [("a", 1, 1, "x"), ("a", 2, 1, "y"), ("a", 2, 1, "y"), ("b", 1, 5, "z")]
    df = spark.createDataFrame(rows, "k string, e int, d int, v string")
    got = rows_of(latest.latest_per_key(df, ["k"], ["e", "d"], count_as="n"))
    assert got == [("a", 2, 1, "y", 3), ("b", 1, 5, "z", 1)]


def test_conform_matches_fields_by_name(spark):
    from pyspark.sql import types as T

    from feedloom.operators.conform import SchemaConflict, conform

    # Built drifted rows: struct fields reordered and one missing, an extra column, a NULL struct.
    target = T.StructType([
        T.StructField("s", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                                         T.StructField("c", T.DoubleType())])),
        T.StructField("n", T.LongType()),
    ])
    df = spark.createDataFrame([(("x", 1), 5, "extra"), (None, 6, "e")], "s struct<b:string,a:bigint>, n bigint, z string")
    out = conform(df, target)
    assert out.schema == target
    assert rows_of(out) == sorted([((1, "x", None), 5), (None, 6)], key=repr)
    bad = spark.createDataFrame([("7",)], "n string")
    with pytest.raises(SchemaConflict):
        conform(bad, target)


def test_vocabulary_ties_follow_code_points(spark):
    import os

    import duckdb

    from feedloom.operators.encoding import fit_vocabulary

    # At this scale two priorities have equal counts, so the tie-break decides their order.
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "orders.parquet")
    vocab = fit_vocabulary(spark.read.parquet(path), "o_orderpriority")
    want = duckdb.sql(f"""SELECT o_orderpriority, count(*) AS c FROM read_parquet('{path}')
        WHERE o_orderpriority IS NOT NULL GROUP BY 1 ORDER BY c DESC, encode(o_orderpriority)""").fetchall()
    assert list(zip(vocab.labels, vocab.counts)) == want
    assert len(set(c for _, c in want)) < len(want)


def test_labels_with_dots_and_spaces(spark):
    from feedloom.operators.encoding import fit_vocabulary, index_of, one_hot_text

    # Built labels: a dot, spaces, a NULL; two labels tie and order by code point.
    df = spark.createDataFrame([("a.b",), ("a b",), ("a.b",), ("a b",), ("Z",), (None,)], "s string")
    vocab = fit_vocabulary(df, "s")
    assert vocab.labels == ("a b", "a.b", "Z")
    out = {r.s: r.t for r in df.select("s", one_hot_text(index_of(F.col("s"), vocab), vocab).alias("t")).collect()}
    assert out == {"a b": "(2,[0],[1.0])", "a.b": "(2,[1],[1.0])", "Z": "(2,[],[])", None: None}
