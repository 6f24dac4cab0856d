"""Spelling variants against every pair of words compared."""

import random
import re
from collections import Counter
from zlib import crc32

from feedloom.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(docs):
    n = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    stems = ["harbour", "Mooring", "étendue", "aaaaa", "aaaaaa", "lantern", "b" * 300]
    words = []
    for stem in stems:
        for _ in range(12):
            w, i = stem, rng.randrange(len(stem))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abé") + w[i:], w[:i] + rng.choice("xy") + w[i + 1:]])
            words += [w] * rng.choice([1, 3, 3, 4, 7])
        words += [stem] * rng.choice([3, 20, 50])
    rng.shuffle(words)
    docs = [(i, " ".join(words[i::40]) + " ЖЖx, shor t××÷") for i in range(40)] + [(900, None), (901, ""), (901, "harbour")]
    frame = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, n int")
    want = brute(docs)
    assert rows(spelling.spelling_variants(spark, frame)) == want
    # The same words in crowded groups: every group is cut into several tiles.
    monkeypatch.setattr(spelling, "TILE", 3)
    assert rows(spelling.spelling_variants(spark, frame)) == want


def test_no_documents(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
