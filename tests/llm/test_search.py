"""Ranked search against a score written out over all documents."""

import math
import re
from collections import Counter

from feedloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total = sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c, n in counted:
            m = 25 + 75 * n * len(counted) // total
            s = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in TERM.findall(text.translate(LOWER)) if c[t])
            scored += [(-s, doc)] * (s > 0)
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def frames(spark, docs, items):
    return (spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, score string"),
            spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int"))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCS", 7)
    monkeypatch.setattr(search, "PASS_ITEMS", 2)
    words = "sea Sail wind Été mast 42 rope_knot l'eau ocean tide".split()
    docs = [(i, " ".join(words[(i * j) % 10] for j in range(1, 3 + i % 23))) for i in range(60)]
    docs += [(100 + i, "wind wind sail") for i in range(15)]
    docs += [(200, None), (201, ""), (202, " .,; "), (203, "sail " * 50_000 + "keel")]
    items = [(1, "Sail the wind, sail!"), (2, "knot and ÉTÉ été"), (3, "nothing here"), (4, ""), (5, "keel tide 42 eau"), (6, "wind")]
    got = search.rank_documents(spark, *frames(spark, docs, [*items, items[0], (7, None)]), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(docs, items, 10)


def test_bounds_are_never_below_scores():
    rng = __import__("random").Random(5)
    names = [f"t{i}".encode() for i in range(300)]
    block = search.Block([(i, rng.randint(25, 900), {t: rng.choice([1, 1, 2, 3, 5, 9, 4000]) for t in rng.sample(names, 40)}) for i in range(50)])
    weights = {t: rng.randint(1, 20_000) for t in rng.sample(names, 60)}
    bounds = block.bounds(weights)
    assert all(bounds[i] >= block.score(i, weights) for i in range(50))


def test_empty_tables(spark):
    docs, items = frames(spark, [(1, "a")], [(1, "a")])
    assert search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert search.rank_documents(spark, docs, items.limit(0)).count() == 0
