"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is a bag of five-word shingles. Every shingle sends a Poisson process of arrivals,
with its count as the rate and random numbers that depend on the shingle alone, to the
signature's registers; a register keeps the shingle that arrives first. Once all registers of
a document are taken, arrivals later than the latest of them cannot matter and the processes
stop. Two documents agree in a register with their probability Jaccard similarity.

Signatures are cut into bands, and all documents that share a band are compared. First each
band's members meet one leader, which settles families of close copies with few pairs. Bands
whose other members are still in several groups are then compared whole, tile by tile: matrix
products give each pair the share of either bag that the other one holds, and with it an upper
bound of their similarity. Only pairs that the bound lets pass are verified on the full shingle
bags. Groups are the connected components of the verified links.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.rows import keep_one_each
from feedloom.operators.components import components
from feedloom.operators.joins import keyed_join, semi_join_small, within_bound
from feedloom.workspace import release_shuffles, run_dir, shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Found with probability 1 - (1 - 0.8**6) ** 24, over 0.999, at the least similarity.
BANDS, BAND_ROWS = 24, 6
# Documents and bytes of their bags in half a tile, about.
TILE_ROWS, TILE_BYTES = 1_000, 4_000_000
# Shingles whose shares are multiplied at once.
TILE_SHINGLES = 2_048
# Bags of leaders are broadcast up to this many bytes and rows, and shuffled beyond.
LEADER_BYTES, LEADER_ROWS = 32_000_000, 50_000
# Bytes of text whose shingles a task holds at once; a longer text is taken alone.
BLOCK_BYTES = 500_000
CACHE_WORDS = 150_000


class WordHashes(dict):
    """64-bit hash of a word without its case and the punctuation around it."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        plain = word.lower().strip(string.punctuation) or word
        self[word] = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass"))
        return self[word]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers (wrapping products and shifts)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: list[str], hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """(document index, shingle hash) of all shingles, sorted; a text of one to four words is
    a single shingle, one without words has none."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), dtype=np.uint64, count=int(counts.sum()))
    ends = counts.cumsum()
    doc = np.repeat(np.arange(len(texts)), counts)
    index = np.arange(len(flat))
    mixed = np.zeros(len(flat), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        at = index + k
        inside = at < ends[doc]
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, flat[np.minimum(at, len(flat) - 1)], np.uint64(k))
    first = index == (ends - counts)[doc]
    whole = (index + SHINGLE_WORDS <= ends[doc]) | first
    # The document's index in the high bits: one sort groups and orders all bags.
    key = np.sort((doc[whole].astype(np.uint64) << np.uint64(32)) | (scramble(mixed[whole]) >> np.uint64(32)))
    return (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def signatures(doc: np.ndarray, shingle: np.ndarray, n_docs: int, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """(n_docs, registers): the first shingle to arrive in each register."""
    start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])][:len(doc)])
    count = np.diff(np.r_[start, len(doc)]).astype(np.float64)
    owner, seed = doc[start], scramble(shingle[start].astype(np.uint64) + np.uint64(1))
    time, soonest = np.zeros(len(start)), np.full(n_docs * registers, np.inf)
    winner, latest = np.zeros(n_docs * registers, dtype=np.uint64), np.full(n_docs, np.inf)
    open_, arrivals = np.arange(len(start)), 0
    while len(open_):
        many = int(np.clip(200_000 // len(open_), 1, 32))
        number = (np.arange(arrivals + 1, arrivals + many + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        z = scramble(seed[open_][:, None] + number)
        wait = -np.log(((z >> np.uint64(11)) + 0.5) * 2.0**-53) / count[open_][:, None]
        at = time[open_][:, None] + wait.cumsum(1)
        time[open_] = at[:, -1]
        cell = (owner[open_][:, None] * registers + (z & np.uint64(2047)).astype(np.int64) % registers).ravel()
        np.minimum.at(soonest, cell, at.ravel())
        won = at.ravel() == soonest[cell]
        winner[cell[won]] = np.repeat(seed[open_], many)[won]
        busy = np.unique(owner[open_])
        latest[busy] = soonest.reshape(n_docs, registers)[busy].max(1)
        open_ = open_[time[open_] < latest[owner[open_]]]
        arrivals += many
    return winner.reshape(n_docs, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """(n_docs, BANDS) 64-bit keys; documents with equal registers in a band share its key."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for r in range(BAND_ROWS):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return key.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        held = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        for block in np.split(np.arange(len(held)), np.flatnonzero(np.diff(held)) + 1):
            if not len(block):
                continue
            part = batch["text"].slice(block[0], len(block)).to_pylist()
            doc, shingle = shingle_bags(part, hashes)
            cut = np.searchsorted(doc, np.arange(len(part) + 1))
            keys = band_keys(signatures(doc, shingle, len(part)))
            bags = [shingle[a:b].tobytes() for a, b in zip(cut, cut[1:])]
            bands = [k.tolist() if b else [] for k, b in zip(keys, bags)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(block)), pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in part]),
                 pa.array(bands, pa.list_(pa.int64())), pa.array([len(b) for b in bags], pa.int64()), pa.array(bags, pa.binary())],
                ["doc_id", "digest", "bands", "size", "bag"])


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two sorted shingle bags (repeats count)."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    p, q = n[i] / len(a), m[j] / len(b)
    order = np.argsort(p / q, kind="stable")
    p, q = p[order], q[order]
    # Shingles with a ratio at least as high count by their first share, the others by their second.
    above = 1 - p.sum() + p[::-1].cumsum()[::-1]
    below = 1 - q.sum() + q.cumsum() - q
    return float((1 / (above / p + below / q)).sum())


def _verified(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["bag_a"], batch["bag_b"])
            same = [probability_jaccard(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
                    >= similarity for a, b in pairs]
            yield batch.select(["root_a", "root_b"]).filter(pa.array(same, pa.bool_()))

    return run


def similarity_bound(bags: list[np.ndarray]) -> np.ndarray:
    """Upper bounds of the probability Jaccard similarity of all pairs of different bags.

    With a and b the shares of two bags that the other one holds too, it is at most
    1 / (1/a + 1/b - 1), and just that if no shingle repeats.
    """
    sizes = np.array([len(b) for b in bags])
    _, shingle = np.unique(np.concatenate(bags), return_inverse=True)
    cell, times = np.unique(shingle * len(bags) + np.repeat(np.arange(len(bags)), sizes), return_counts=True)
    shingle, doc = np.divmod(cell, len(bags))
    common = np.bincount(shingle)[shingle] > 1
    shingle, doc, part = shingle[common], doc[common], (times / sizes[doc])[common].astype(np.float32)
    column = np.cumsum(np.diff(shingle, prepend=-1) > 0) - 1
    held = np.zeros((len(bags), len(bags)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_SHINGLES):
        some = slice(*np.searchsorted(column, (start, start + TILE_SHINGLES)))
        parts = np.zeros((len(bags), int(column[some][-1]) - start + 1), dtype=np.float32)
        parts[doc[some], column[some] - start] = part[some]
        held += parts @ (parts > 0).astype(np.float32).T
    held = 1 / np.maximum(held, np.float32(1e-9))
    return 1 / (held + held.T - 1)


def _linked(similarity: float):
    """Links that join the groups of a tile's documents."""

    def run(tile: pa.Table) -> pa.Table:
        bags = [np.frombuffer(b, np.uint32) for b in tile["bag"].to_pylist()]
        root, links = tile["root"].to_numpy(), []
        group = root.copy()
        # Sums of single precision may fall short by a little.
        close = (similarity_bound(bags) >= similarity - 1e-3) & (root[:, None] < root)
        for a, b in zip(*(x.tolist() for x in np.nonzero(close))):
            if group[a] != group[b] and probability_jaccard(bags[a], bags[b]) >= similarity:
                links.append((root[a], root[b]))
                group[group == group[b]] = group[a]
        return pa.table({c: pa.array([k[i] for k in links], pa.int64()) for i, c in enumerate(("root_a", "root_b"))})

    return run


def _tiles(members: DataFrame) -> DataFrame:
    """The members of bands that hold several groups: band, low, high, id, root.

    A band's members are dealt into parts of bounded size; any two parts meet in one tile.
    """
    bands = members.groupBy("band").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / TILE_ROWS), F.ceil(F.sum("size") / TILE_BYTES)).cast("int").alias("parts"),
        F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = members.join(bands, "band").select("band", "id", "root", part.alias("part"), "parts")
    # A band of several parts has no tile of one part alone: its pairs meet in the others.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 OR other <> part")
    return met.select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "root")


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id, group_id, group_size, kept.

    group_id is the smallest doc_id that verified links of at least ``similarity`` reach, and
    that document is kept. Equal texts are one class from the start, empty and null ones
    included (null counts as empty); an empty text is near no other. Case, white space and
    punctuation around words do not count. Repeated rows share their group. Other columns of ``docs`` are ignored.
    """
    shared_dir(spark)
    # Bags stay in a table, so that later steps read only the columns and rows they need.
    path = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_signed, "doc_id bigint, digest binary, bands array<bigint>, size bigint, bag binary").write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                           F.any_value("bands").alias("bands"), F.any_value("size").alias("size"))
    members = classes.select("id", "size", F.explode("bands").alias("band"))
    bags = signed.select("doc_id", "bag")

    leaders = members.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    apart = members.join(leaders, "band").where("id <> b").checkpoint()
    pairs = apart.select(F.col("id").alias("a"), "b").distinct().checkpoint()
    asked, led = (semi_join_small(bags, pairs.select(F.col(c).alias("doc_id")), "doc_id").select(
        F.col("doc_id").alias(c), F.col("bag").alias(f"bag_{c}")) for c in "ab")
    if within_bound(led, LEADER_ROWS, LEADER_BYTES):
        led = F.broadcast(led)
    with_bags = pairs.join(asked, "a").join(led, "b").withColumnsRenamed({"a": "root_a", "b": "root_b"})
    links = with_bags.mapInArrow(_verified(similarity), "root_a bigint, root_b bigint").checkpoint()
    groups = components(spark, links, "root_a", "root_b").select(F.col("node").alias("id"), "root")
    # Leaders have met all of their band; the others have not met each other.
    grouped = keyed_join(apart.drop("b"), groups, "id", "left").withColumn("root", F.coalesce("root", "id")).checkpoint()
    release_shuffles(spark)
    tiles = _tiles(grouped).checkpoint()
    wanted = semi_join_small(bags, tiles.select(F.col("id").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "id")
    found = tiles.join(wanted, "id").groupBy("band", "low", "high").applyInArrow(
        _linked(similarity), "root_a bigint, root_b bigint").distinct().checkpoint()
    links = links.unionByName(found)
    groups = components(spark, links, "root_a", "root_b")
    roots = classes.select("digest", "id", "copies").join(groups, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "id").alias("group_id"), "copies")
    sizes = roots.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    return signed.select("doc_id", "digest").join(roots.drop("copies"), "digest").join(sizes, "group_id").select(
        "doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    return keep_one_each(docs, near_duplicates(spark, docs, similarity))
