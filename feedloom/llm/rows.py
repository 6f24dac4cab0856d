"""Applying decisions on document ids to whole documents without moving their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import semi_join_small


def keep_one_each(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is not kept, columns unchanged.

    ``decisions`` has doc_id and kept, one row per row of ``docs``. Ids that go are broadcast
    while they are few enough (checked), so texts stay where they are. Rows without an id go;
    of rows that repeat a kept id, one stays.
    """
    judged = decisions.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")).checkpoint()
    docs = docs.where("doc_id IS NOT NULL")
    once = semi_join_small(docs, judged.where("NOT kept OR n > 1"), "doc_id", "left_anti")
    repeated = judged.where("kept AND n > 1")
    if not repeated.isEmpty():
        once = once.unionByName(semi_join_small(docs, repeated, "doc_id").dropDuplicates(["doc_id"]))
    return once.select(*docs.columns)
