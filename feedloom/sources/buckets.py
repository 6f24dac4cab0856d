"""Stored tables that grow by merging: only the part that new rows touch is written again.

The rows of such a table are dealt over a fixed number of buckets by a hash of their key. A merge
reads the buckets of the new rows, and writes those buckets as part of the next version. The
version's ``buckets.json`` says where every bucket lies, so untouched buckets keep the files
they have. Versions are committed as in ``sources.snapshots``: a merge that stops half-way changes nothing,
and a version can be named for the input it was made from. Tables that belong together, such as
states and the history made of them, share one store and one commit.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources import snapshots
from feedloom.workspace import join

# Buckets of a new store. A store keeps its number; large tables want more of them.
BUCKETS = 32
ROWS = "rows"
_LAYOUT = "buckets.json"


def _layout(spark: SparkSession, version: str) -> dict:
    return json.loads(spark.read.text(join(version, _LAYOUT), wholetext=True).first()[0])


def _read(spark: SparkSession, root: str, layout: dict, table: str, only: set[int] | None = None) -> DataFrame:
    paths = [join(root, path) for bucket, path in layout["tables"][table].items() if only is None or int(bucket) in only]
    schema = snapshots.schema_from_json(layout["schemas"][table])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, table: str = ROWS) -> DataFrame | None:
    """The newest committed state of a table, or None when the store has none."""
    version = snapshots.latest_path(spark, root)
    return _read(spark, root, _layout(spark, version), table) if version else None


class Merge:
    """One merge of ``incoming`` rows, bucketed by ``key``, into the store at ``root``."""

    def __init__(self, spark: SparkSession, root: str, incoming: DataFrame, key: list[str],
                 source: str | None = None, buckets: int = BUCKETS):
        self.spark, self.root, self.key = spark, root, key
        version = snapshots.latest_path(spark, root)
        self.path = snapshots.next_path(spark, root, source)
        self.layout = _layout(spark, version) if version else {"buckets": buckets, "tables": {}, "schemas": {}}
        self.touched = {r[0] for r in incoming.select(self._bucket()).distinct().collect()} if version else set()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.layout["buckets"])).cast("int").alias("bucket")

    def stored(self, table: str = ROWS) -> DataFrame | None:
        """Stored rows of the touched buckets, or None when the table is new."""
        return _read(self.spark, self.root, self.layout, table, self.touched) if table in self.layout["tables"] else None

    def write(self, rows: DataFrame, table: str = ROWS) -> DataFrame:
        """Write the touched buckets' new content; returns it as read back from storage."""
        folder = join(self.path, table)
        rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        version = self.path.rstrip("/").rpartition("/")[2]
        written = {b: f"{version}/{table}/bucket={b}" for b in snapshots.partition_values(self.spark, folder, "bucket")}
        self.layout["tables"][table] = self.layout["tables"].get(table, {}) | written
        self.layout["schemas"][table] = rows.schema.json()
        return _read(self.spark, self.root, self.layout, table, {int(b) for b in written})

    def commit(self) -> None:
        snapshots.write_text(self.spark, join(self.path, _LAYOUT), json.dumps(self.layout))
        snapshots.commit(self.spark, self.path)
