"""Connected components by star contraction.

``components`` takes plain edges between orderable ids (numbers, texts, structs) and labels
every node with the smallest id it can reach. Each round rewires all neighbours of a node to
the smallest id among them, first upwards, then downwards, which roughly halves the depth of
every chain: the number of rounds grows with the logarithm of the longest chain. Every step
is an aggregation with map-side combining or a shuffled join that adaptive execution may
split, so a node with very many neighbours does not land in one task. Edges are checkpointed
to the shared folder each round, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import keyed_join
from feedloom.workspace import release_shuffles, shared_dir


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free digest of an edge table: equal when nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003))
                 .first())


def _upwards(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _downwards(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def components(spark: SparkSession, edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): root is the smallest id reachable from node, for every node that has an
    edge to another one. Loops, repeated edges and edges with a NULL end change nothing."""
    shared_dir(spark)
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before, state = None, _state(now)
    while state != before:
        now = _downwards(_upwards(now)).checkpoint()
        before, state = state, _state(now)
        release_shuffles(spark)
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def connected_groups(spark: SparkSession, edges: DataFrame, node: list[str], label: str, hub: str) -> DataFrame:
    """(node..., group_id, group_size): group_id is the smallest ``label`` in the node's group.

    ``edges`` holds one row per (node, hub); nodes that share a hub are linked. A hub costs one
    edge per node, to the hub's smallest node, not one per pair. The edges are computed once and
    checkpointed, since the rows behind them may be much wider.
    """
    me = F.struct(F.col(label).alias("label"), *[F.col(c).alias(f"n{i}") for i, c in enumerate(node)])
    given = edges.select(me.alias("id"), F.col(hub).alias("hub")).distinct().checkpoint()
    members = given.where("hub IS NOT NULL")
    leaders = members.groupBy("hub").agg(F.min("id").alias("leader"))
    links = keyed_join(members, leaders, "hub").select("id", "leader")
    roots = components(spark, links, "id", "leader")
    nodes = given.select(F.col("id").alias("node")).distinct()
    labelled = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")).checkpoint()
    sizes = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return keyed_join(labelled, sizes, "root").select(
        *[F.col(f"node.n{i}").alias(c) for i, c in enumerate(node)], F.col("root.label").alias("group_id"), "group_size")
