"""Removed bytes against a brute-force search over all windows."""

import hashlib
import random

import pytest

from feedloom.llm import repeats


def brute(docs, length):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            window = raw[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeinorstüé") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(40) for _ in range(5)]
    texts = [f"{prose(rng.randrange(60))} {rng.choice(passages)[rng.randrange(60):]} {prose(rng.randrange(60))}" for _ in range(60)]
    near = texts[3].split(" ")
    near[20] = "changed"
    return texts + [None, "", "short", "a" * 99, "a" * 100, "a" * 1000, "ab" * 400, texts[3], texts[3], " ".join(near),
                    texts[7] + texts[7], passages[0], "é" * 200, "x" * 30 + "é" * 150]


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 5])
def test_same_bytes_as_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SHARD_FRAGMENTS", 300)
    texts = made_up_texts()
    ids = random.Random(2).sample(range(-50, 10_000), len(texts))
    docs = [*zip(ids, texts)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, name int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(spark, frame).collect()}
    want = brute(docs, repeats.LENGTH)
    assert {k for k in want if got[k] != want[k]} == set() and len(got) == len(want)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 5])
def test_short_periodic_passages(spark, monkeypatch, crowded):
    """Each stands once in the corpus, or its text a second time, and repeats only itself."""
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(5)
    made_up = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    texts = [(made_up(period) * size)[:size] for size in (101, 102, 130, 177, 200, 230) for period in (1, 2, 7, 30, 76, 77)]
    texts = [made_up(40) + t + made_up(40) if i % 2 else t for i, t in enumerate(texts)]
    docs = [*enumerate(texts + texts[::5])]
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute(docs, repeats.LENGTH)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
