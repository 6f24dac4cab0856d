"""Exact duplicates by tree-merging sorted digest runs.

Every text becomes a SHA-256 digest. Each partition sorts its digests into a run and merges
equal neighbours: per digest one row with the id that stays and the number of copies. Then the
runs exchange rows in rounds. In each round, those that differ in one base-``FANOUT`` digit
trade, so that each keeps the digests which carry its own digit there; what meets is merged in
order again. After the last round a run holds a whole digest range. Copies shrink to one row per
run before they move, so a text that fills a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.rows import keep_one_each
from feedloom.workspace import shared_dir

FANOUT = 16
# Rounds are added until a final run has about this many rows.
RUN_ROWS = 1_000_000
# Texts with at least this share of all rows find their copies by broadcast, so at most 1,000 of them.
COMMON = 0.001


def _digit(value: Column, place: int) -> Column:
    return F.pmod(F.floor(value / F.lit(FANOUT**place)), F.lit(FANOUT))


def merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with neighbours of equal run, digest and length as one: the first one's id, all their copies."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), dtype=np.uint64).reshape(-1, 4)
        keys = np.column_stack([digests, rows["run"].to_numpy().view(np.uint64), rows["n_bytes"].to_numpy().astype(np.uint64)])
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        copies = np.add.reduceat(rows["group_size"].to_numpy(), first)
        # The column keeps its field, so the row held back fits the next batch whether or not nulls are declared.
        at = rows.schema.get_field_index("group_size")
        merged = rows.take(pa.array(first)).set_column(at, rows.schema.field(at), pa.array(copies, pa.int64()))
        merged = merged.combine_chunks().to_batches()[0]
        if merged.num_rows > 1:
            yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def merged_runs(digests: DataFrame, n_rows: int, keep: str = "smallest") -> DataFrame:
    """(digest, n_bytes, keep_id, group_size) from (doc_id, digest, n_bytes): one row per text.

    The byte length travels with the digest through every merge, so two texts only ever meet
    when both agree.
    """
    rounds = 1
    while FANOUT**rounds * RUN_ROWS < n_rows:
        rounds += 1
    best = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("keep_id")
    # The first digest bytes as a number: its low digits name the run a text ends up in. Six bytes,
    # since division is in doubles, which would round the low digits of a larger number away.
    home = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("bigint")

    def merge(runs: DataFrame) -> DataFrame:
        return runs.select("run", "digest", "n_bytes", "keep_id", "group_size").sortWithinPartitions(
            "run", "digest", "n_bytes", best).mapInArrow(
            merge_neighbours, "run bigint, digest binary, n_bytes bigint, keep_id bigint, group_size bigint")

    runs = merge(digests.select(
        F.pmod(F.spark_partition_id(), F.lit(FANOUT**rounds)).cast("bigint").alias("run"), "digest",
        F.col("n_bytes").cast("bigint").alias("n_bytes"), F.col("doc_id").cast("bigint").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size")))
    for place in range(rounds):
        moved = F.col("run") + (_digit(home, place) - _digit(F.col("run"), place)) * FANOUT**place
        runs = merge(runs.withColumn("run", moved.cast("bigint")).repartitionById(FANOUT**rounds, F.col("run").cast("int")))
    return runs.drop("run")


def exact_duplicates(spark: SparkSession, docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their characters are; a null text counts as empty. Of equal texts the
    ``keep`` ('smallest' or 'largest') id stays; rows without an id never stay unless no copy
    has one. Repeated rows are copies of each other and share the kept id. Other columns of
    ``docs`` are ignored.
    """
    shared_dir(spark)
    text = F.encode(F.coalesce(text_column, F.lit("")), "utf-8")
    digests = docs.select(F.col(id_column).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                          F.octet_length(text).cast("bigint").alias("n_bytes")).checkpoint()
    n_rows = digests.count()
    groups = merged_runs(digests, n_rows, keep).checkpoint()
    key, is_common = ["digest", "n_bytes"], F.col("group_size") >= max(2, n_rows * COMMON)
    common = F.broadcast(groups.where(is_common))
    found = digests.join(common, key).unionByName(digests.join(common, key, "left_anti").join(groups.where(~is_common), key))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each distinct text, columns unchanged."""
    return keep_one_each(docs, exact_duplicates(spark, docs, keep))
