"""A quality classifier: histogram gradient-boosted trees over document statistics.

Every whole text is reduced to a few numbers (kinds of characters, word and line repetition,
how well it compresses). Boosted trees are fitted on a bounded sample of labelled documents;
each tree is complete and kept as plain arrays, so scoring walks all trees for a whole batch
of documents with a handful of numpy operations.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents the trees are fitted on at most, taken by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 64
TREES = 80
DEPTH = 4
RATE = 0.15
LEAST_ROWS = 10
# A document is accepted from this score on.
ACCEPT = 0.7

_KINDS = {
    "space": b" \t\n\r\x0b\x0c", "line_end": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)),
    "digit": b"0123456789", "sentence": b".?!", "comma": b",;:", "symbol": b"#$%&*+/<=>@\\^_`{|}~", "quote": b"\"'()[]-",
    "control": bytes([*range(9), *range(14, 32), 127]), "beyond_ascii": bytes(range(128, 256)),
}
KINDS = np.array([[b in group for group in _KINDS.values()] for b in range(256)], dtype=np.float64)
FEATURES = [*_KINDS, "log_words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours",
            "distinct_lines", "compressed", "byte_entropy", "short_words", "word_end_symbols"]


def statistics(text: str) -> list[float]:
    """The numbers a text is judged by, ``FEATURES`` in order; all 0 for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    shares = counts[counts > 0] / len(raw)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    common = Counter(words)
    return [
        *(counts @ KINDS / len(raw)), np.log1p(len(words)), sum(map(len, words)) / n, len(common) / n ** 0.8,
        max(common.values(), default=0) / n, sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines),
        len(zlib.compress(raw, 1)) / (len(raw) + 64), float(-(shares * np.log2(shares)).sum()),
        sum(len(w) < 3 for w in common) / max(1, len(common)), sum(not w[-1].isalnum() for w in words) / n,
    ]


@dataclass
class Trees:
    """Complete trees of one depth: node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray  # rows above it go right
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        tree, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), dtype=np.int64)
        for _ in range(int(np.log2(self.value.shape[1]))):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.cut[tree, node])
        total = self.base + self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for the log-odds of y; constant when there is one class or no row."""
    inner, (n, width) = 2**depth - 1, x.shape
    mean = (y.sum() + 1) / (n + 2)
    model = Trees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log(mean / (1 - mean))))
    if n == 0 or y.min() == y.max():
        return model
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cells, total = binned + np.arange(width) * BINS, np.full(n, model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), many * width * BINS).reshape(many, width, BINS).cumsum(2)
                    for v in (slope, bend, np.ones(n))]
            g, h, c = (s[:, :, :-1] for s in sums)
            g_all, h_all, c_all = (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain = np.where((c >= LEAST_ROWS) & (c_all - c >= LEAST_ROWS), gain, 0).reshape(many, -1)
            best = gain.argmax(1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            split = gain[np.arange(many), best] > 1e-9
            model.feature[t, first:first + many] = f
            model.cut[t, first:first + many] = np.where(split, cuts[f, b], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.value[t] = RATE * g / (h + 1)
        total += model.value[t, leaf]
    return model


def _each_text(model: Trees | None):
    """Arrow batches of (doc_id, text, ...) with the text replaced by its statistics or score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch["text"]], dtype=np.float64).reshape(-1, len(FEATURES))
            out = pa.array(model.score(x)) if model else pa.array(list(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), out, *batch.columns[2:]], ["doc_id", "x", *batch.schema.names[2:]])

    return run


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)) == part


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted on at most ``rows`` labelled documents outside the held-out part.

    ``labels`` has doc_id and quality; rows with another quality than 0 or 1 are ignored.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)  # small enough to broadcast
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    got = texts.mapInArrow(_each_text(None), "doc_id bigint, x array<double>, quality int").toPandas()
    got = got.sort_values(["doc_id", "quality"])
    x = np.stack(got.x.to_numpy()) if len(got) else np.zeros((0, len(FEATURES)))
    return train(x, got.quality.to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (0 or 1).

    Scores depend on the text alone, so equal texts score equally; a null text counts as empty
    and gets the score of an empty one. Without usable labels every score is the same.
    Columns of ``docs`` other than doc_id and text are ignored.
    """
    model = fit_quality(docs, labels)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(_each_text(model), "doc_id bigint, x double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("x").alias("score"), (F.col("x") >= accept).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts, columns unchanged."""
    model = fit_quality(docs, labels)

    @F.pandas_udf("double")
    def score(texts):
        x = np.array([statistics(t or "") for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))
        return pd.Series(model.score(x))

    return docs.where(score("text") >= accept)
