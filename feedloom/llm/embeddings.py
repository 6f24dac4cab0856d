"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the space again and again by a random direction at the median; vectors
close to a cut go to both sides. Vectors that share a leaf are compared exactly, and a pair
missed by one tree is met in another. The splits are fitted on a bounded sample, but every
vector is indexed and compared.

Links found in several leaves count once: each leaf leaves out pairs that already share an
earlier one. A leaf passes on one count and one connection per vector, never its pairs, so
a dense group of vectors stays as small in the shuffle as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.components import components
from feedloom.workspace import shared_dir

COSINE = 0.95
TREES = 6
# Vectors a leaf should hold about.
LEAF_ROWS = 1000
# How far from the first cut, in units of the vectors' length, both sides take a vector, and how much
# narrower that gets with every further cut: a vector's copies stay few however deep the trees are.
OVERLAP = 0.025
NARROWING = 0.8
# Vectors the splits are fitted on at most; no split is made on fewer than FEWEST of them.
SAMPLE_ROWS = 50_000
FEWEST = 20
# Rows of a leaf compared with all others of it at once.
BLOCK = 1024
# Rows with more close vectors than this, on average, are compared as whole matrices.
MANY_CLOSE = 32


@dataclass
class Tree:
    direction: np.ndarray  # (splits, dimensions)
    cut: np.ndarray
    overlap: np.ndarray
    below: np.ndarray  # next split on either side; -1 - leaf for leaves
    above: np.ndarray


def grow(sample: np.ndarray, rows: int, seed: int) -> Tree:
    """A tree whose leaves hold about ``LEAF_ROWS`` of ``rows`` vectors like the sample."""
    rng = np.random.default_rng(seed)
    directions, cuts, overlaps, below, above, leaves = [], [], [], [], [], 0

    def split(part: np.ndarray, overlap: float) -> int:
        nonlocal leaves
        if len(part) * rows / max(1, len(sample)) > LEAF_ROWS and len(part) >= FEWEST:
            direction = rng.normal(size=part.shape[1])
            direction /= np.linalg.norm(direction)
            side = part @ direction
            cut = float(np.median(side))
            low, high = side <= cut + overlap, side > cut - overlap
            if max(low.sum(), high.sum()) < 0.95 * len(part):
                me = len(cuts)
                for values, x in ((directions, direction), (cuts, cut), (overlaps, overlap), (below, 0), (above, 0)):
                    values.append(x)
                below[me], above[me] = (split(part[side_], overlap * NARROWING) for side_ in (low, high))
                return me
        leaves += 1
        return -leaves

    split(sample, OVERLAP)
    return Tree(np.array(directions).reshape(-1, sample.shape[1]), np.array(cuts), np.array(overlaps), np.array(below, int), np.array(above, int))


def leaves_of(tree: Tree, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows of x in it); a row near a cut is in several leaves."""
    todo = [(0 if len(tree.cut) else -1, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if node < 0:
            yield -1 - node, rows
        elif len(rows):
            side = x[rows] @ tree.direction[node]
            todo += [(tree.below[node], rows[side <= tree.cut[node] + tree.overlap[node]]),
                     (tree.above[node], rows[side > tree.cut[node] - tree.overlap[node]])]


def _padded(leaves: list[np.ndarray], fill: int) -> np.ndarray:
    """Lists of leaves as the rows of one matrix."""
    out = np.full((len(leaves), max(map(len, leaves), default=0)), fill)
    for i, some in enumerate(leaves):
        out[i, :len(some)] = some
    return out


def leaf_links(leaf: int, x: np.ndarray, copies: np.ndarray, inside: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of one leaf: vectors newly linked to it here, and a row it is connected to.

    Only pairs that are close are looked up in the lists of earlier leaves. Where a row is close to
    very many others, as among thousands of near copies, a matrix product does it for all at once.
    """
    n = len(x)
    earlier = [m[m < leaf] for m in inside]
    mine, theirs, member = _padded(earlier, -1), _padded(earlier, -2), None
    linked, group = np.zeros(n, dtype=np.int64), np.arange(n)
    pairs, crowds = [], []
    for start in range(0, n, BLOCK):
        rows = slice(start, start + BLOCK)
        close = x[rows] @ x.T >= cosine
        close[np.arange(len(close)), np.arange(start, start + len(close))] = False
        if np.count_nonzero(close) <= MANY_CLOSE * len(close):
            a, b = np.nonzero(close)
            a += start
            met = np.zeros(len(a), dtype=bool)
            for k in range(mine.shape[1]):
                met |= (mine[a, k][:, None] == theirs[b]).any(axis=1)
            np.add.at(linked, a[~met], copies[b[~met]])
            pairs.append((a, b))
            continue
        if member is None:
            names = np.unique(np.concatenate(earlier))
            member = np.zeros((n, len(names) + 1), dtype=np.float32)
            for i, m in enumerate(earlier):
                member[i, np.searchsorted(names, m)] = 1
        linked[rows] = (close & (member[rows] @ member.T == 0)) @ copies
        crowds.append((start, np.packbits(close, axis=1)))
    a, b = (np.concatenate([p[side] for p in pairs]) if pairs else np.zeros(0, dtype=int) for side in (0, 1))
    changed = True
    while changed:  # smallest row reachable: neighbours' labels, then labels of labels
        before = group.copy()
        np.minimum.at(group, a, group[b])
        for start, bits in crowds:
            close = np.unpackbits(bits, axis=1, count=n).astype(bool)
            rows = slice(start, start + len(close))
            group[rows] = np.minimum(group[rows], np.where(close, group, n).min(1, initial=n))
        group = group[group]
        changed = (group != before).any()
    return linked, group


def linked_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Links join vectors with a cosine of at least ``cosine``, computed in double precision.
    Null and zero vectors, and those with a null or non-finite component, link with nothing.
    Vectors are compared with others of the same length. Equal vectors are indexed once and
    counted as often as they occur. Other columns of ``vectors`` are ignored.
    """
    shared_dir(spark)
    v = F.col(vector_column).cast("array<double>")
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) \
        & F.exists(v, lambda e: e != 0)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.when(F.coalesce(usable, F.lit(False)), v).alias("v"))
    classes = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    forest = {}
    for width, many in classes.groupBy(F.size("v")).count().collect():  # one row per vector length
        sample = classes.where(F.size("v") == width).orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").toPandas()
        x = np.stack(sample.v.to_numpy())
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        forest[width] = [grow(x, many, seed) for seed in range(TREES)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for width, part in table.groupby(table.v.map(len)):
                x = np.stack(part.v.to_numpy())
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                at, leaf = [], []
                for t, tree in enumerate(forest[width]):
                    for number, who in leaves_of(tree, unit):
                        at.append(who)
                        leaf.append(np.full(len(who), (width << 40) | (t << 32) | number))
                at, leaf = np.concatenate(at), np.concatenate(leaf)
                order = np.lexsort((leaf, at))
                at, leaf = at[order], leaf[order]
                inside = np.split(leaf, np.flatnonzero(np.diff(at)) + 1)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "leaf": leaf, "id": part.id.to_numpy()[at], "copies": part.copies.to_numpy()[at],
                    "inside": [inside[i] for i in at], "v": [unit[i].tobytes() for i in at]}), preserve_index=False)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_numpy()
        order = np.argsort(ids)  # labels are positions: the smallest then names the smallest id
        group, ids = group.take(order), ids[order]
        x = np.frombuffer(b"".join(group["v"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        inside = [np.array(m) for m in group["inside"].to_pylist()]
        linked, label = leaf_links(group["leaf"][0].as_py(), x, group["copies"].to_numpy(), inside, cosine)
        return pa.table({"id": ids, "links": linked, "near": ids[label]})

    indexed = classes.mapInArrow(index, "leaf bigint, id bigint, copies bigint, inside array<bigint>, v binary")
    found = indexed.groupBy("leaf").applyInArrow(compare, "id bigint, links bigint, near bigint").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(spark, found, "id", "near")
    known = classes.join(counts, "id").join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("v").alias("_v"), (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return rows.join(known, F.col("v") == F.col("_v"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
