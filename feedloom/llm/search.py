"""Ranked search of whole documents for a set of texts, by bit-sliced signatures.

Documents are taken in blocks. A block's index has one bitmap of documents per slice; a document
is entered in the slices its terms hash to, once more for each level its term frequency reaches. The
bitmap of a term's slice thus overestimates where the term occurs, never the contrary. Summing the
slices of an item's terms, weighted by rarity, bounds every document's score from above, for the
whole block at once. Only documents whose bound can still enter the item's best ones are scored
exactly.

Scores are integers. A term has the weight w = floor(1000 * ln((2N + 2) / (2 df + 1))) and adds
w * (10^9 tf div (1000 tf + 8 m)), where m grows with the document's length against the mean.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_DOCS = 4096
SLICES = 4096
# A term frequency reaches level i from LEVELS[i] on.
LEVELS = (1, 2, 4, 8)
# Items searched in one pass over the documents: at most this many, and this much text.
PASS_ITEMS = 2000
PASS_BYTES = 8 << 20
# Partial rankings of an item are merged in this many groups first.
MERGE_GROUPS = 64

# Bytes of ASCII letters and digits and of all other characters make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_TERM_BYTES).split() if text else []


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _statistics(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, all their terms, and how many documents hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in _texts(batch):
                found = terms(text)
                documents += bool(found)
                length += len(found)
                held.update(wanted.intersection(found))
        rows = [(None, documents, length), *((term, n, 0) for term, n in held.items())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))], ["term", "documents", "length"])

    parts = docs.select("text").mapInArrow(count, "term binary, documents long, length long")
    rows = parts.groupBy("term").agg(F.sum("documents"), F.sum("length")).collect()
    total = next((r for r in rows if r[0] is None), (None, 0, 0))
    return total[1], total[2], {bytes(r[0]): r[1] for r in rows if r[0] is not None}


def term_score(tf, m):
    """What one occurrence of a term in an item adds per unit of weight (numbers or arrays)."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


class Block:
    """The signatures of one block of documents, and their counts of the wanted terms."""

    def __init__(self, docs: list[tuple[int, int, dict[bytes, int]]]):
        self.ids = np.array([d[0] for d in docs], np.int64)
        self.m = np.array([d[1] for d in docs], np.int64)
        self.counts = [d[2] for d in docs]
        slots, rows = [], []
        for row, found in enumerate(self.counts):
            for term, tf in found.items():
                for level, least in enumerate(LEVELS):
                    if tf < least:
                        break
                    slots.append(_slot(term, level))
                    rows.append(row)
        entered = np.zeros((SLICES, len(docs)), np.uint8)
        entered[slots, rows] = 1
        self.slices = np.packbits(entered, axis=1)
        # What a level adds to the bound: the highest score before the next level starts.
        tops = [term_score(np.int64(after - 1), self.m) for after in LEVELS[1:]] + [np.full(len(docs), 1_000_000)]
        self.steps = np.diff(np.array([np.zeros(len(docs)), *tops]), axis=0)

    def bounds(self, weights: dict[bytes, int]) -> np.ndarray:
        """No document's score exceeds its bound."""
        w = np.array(list(weights.values()), np.float64)
        out = np.zeros(len(self.ids))
        for level, step in enumerate(self.steps):
            bits = np.unpackbits(self.slices[[_slot(t, level) for t in weights]], axis=1, count=len(self.ids))
            out += (w @ bits) * step
        return out

    def score(self, row: int, weights: dict[bytes, int]) -> int:
        found, m = self.counts[row], int(self.m[row])
        return sum(weights[t] * term_score(found[t], m) for t in weights.keys() & found.keys())


def _slot(term: bytes, level: int) -> int:
    return (crc32(term) + level * 1_000_003) % SLICES


def _search(block: Block, items: list[tuple[object, dict[bytes, int]]], best: list[list[tuple[int, int]]], k: int) -> None:
    """Bring each item's ``best`` (a heap of score and negated id) up to date with a block."""
    for (_, weights), heap in zip(items, best):
        if not weights:
            continue
        bounds = block.bounds(weights)
        rows = np.flatnonzero(bounds >= (heap[0][0] if len(heap) == k else 1))
        for row in rows[np.lexsort((block.ids[rows], -bounds[rows]))]:
            if len(heap) == k and bounds[row] < heap[0][0]:
                break
            entry = (block.score(row, weights), -int(block.ids[row]))
            if entry[0] > 0 and len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry[0] > 0 and entry > heap[0]:
                heapq.heapreplace(heap, entry)


def _rank_pass(docs: DataFrame, rows: list, id_type: T.DataType, k: int) -> DataFrame:
    """(item_id, doc_id, score): for every item the ``k`` best documents of each task."""
    counted = [(r["item_id"], Counter(terms(r["text"].encode()))) for r in rows]
    wanted = frozenset(t for _, found in counted for t in found)
    n, length, held = _statistics(docs, wanted)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}
    items = [(item, {t: c * weight[t] for t, c in found.items() if weight.get(t)}) for item, found in counted]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = [[] for _ in items], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                found = terms(text)
                counts = {t: c for t, c in Counter(filter(wanted.__contains__, found)).items()}
                if counts:
                    waiting.append((doc_id, 25 + 75 * len(found) * n // length, counts))
                if len(waiting) == BLOCK_DOCS:
                    _search(Block(waiting), items, best, k)
                    waiting = []
        if waiting:
            _search(Block(waiting), items, best, k)
        out = [{"item": i, "doc_id": -doc, "score": score} for i, heap in enumerate(best) for score, doc in heap]
        if out:
            yield pa.RecordBatch.from_pylist(out)

    numbers = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)])
    named = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], numbers)
    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "item long, doc_id long, score long")
    return found.join(F.broadcast(named), "item").select("item_id", "doc_id", "score")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every item.

    Documents need doc_id and text, items item_id and text; other columns are ignored. A null text
    has no terms, and a document without terms is never found. Equal scores go by doc_id, so
    copies of a text are ranked side by side. An item that shares no term with any document has no
    rows. Repeated item rows count once; different texts under one item_id are searched as one text.
    Items are searched in passes of bounded size, each over all documents.
    """
    texts = items.where("text IS NOT NULL").select("item_id", "text").distinct().groupBy("item_id").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(size[0] / PASS_ITEMS), math.ceil(size[1] / PASS_BYTES))
    found = None
    for i in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        part = _rank_pass(docs, rows, items.schema["item_id"].dataType, k)
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    merged = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order))).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
