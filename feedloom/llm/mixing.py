"""Mixing sources to target weights, to the exact word.

Each source has a word budget. Its documents are put in a random but repeatable order by a
hash of their id, a running total of words tells where each document lies in that order, and
the budget cuts the order at an exact word. A budget above the source's size repeats the
whole source first and cuts the last, partial pass.

The order is range-partitioned: hash keys are uniform, so equal ranges of the key hold about
equally many documents. Totals of the ranges are summed first, then the rows within each
range, which spreads even a source with most of the corpus over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import keyed_join
from feedloom.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# No source is repeated more often than this.
MAX_EPOCHS = 3
# Documents that one range of a source's order holds, about.
RANGE_ROWS = 2_000


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    Sources in code-point order, the null source last, take the weights in turn. Together they
    share ``share`` of all words by weight, but none more than ``max_epochs`` times its size:
    what is above goes to the others by weight. With the sources sorted by the level at which
    they reach that limit, the level that uses up all words follows from two running totals.
    """
    turn = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    i = F.row_number().over(turn) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(i, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    rows = rows.withColumn("full_at", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    below = Window.orderBy("full_at", F.col("source").isNull(), F.encode("source", "utf-8")).rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * float(share)
    spent, taken = F.coalesce(F.sum("limit").over(below), F.lit(0.0)), F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    # The common level if exactly the sources before this one are at their limit.
    level = (budget - spent) / (F.sum("weight").over(everything) - taken)
    rows = rows.withColumn("level", level)
    first = F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("full_at")))
    rows = rows.withColumn("level", first.over(everything))
    target = F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit"))
    return rows.select("source", "source_size", target.alias("target"))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    ``taken`` counts the words the mix takes from the document, repeats included; per source
    they sum to the target, rounded to a whole word. A null text has no words; documents of a
    null source form a source of their own; repeated rows are separate documents, put in order
    by their content. Other columns of ``docs`` are ignored.
    """
    shared_dir(spark)
    rows = docs.select("doc_id", "source", words(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("key")).checkpoint()
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, max_epochs)
    plan = per_source.select(F.col("source").alias("_s"), F.greatest(F.ceil(F.col("rows") / RANGE_ROWS), F.lit(1)).alias("ranges")) \
        .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
    # One row per source: few enough for every task, however many documents there are.
    plan = plan.select(F.col("source").alias("_s"), "source_size", "target", "ranges").checkpoint()
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    unit = F.col("key") / F.lit(2.0**64) + 0.5
    rows = rows.withColumn("range", F.least(F.floor(unit * F.col("ranges")), F.col("ranges") - 1))
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_s"), F.col("range").alias("_r"),
                           F.coalesce(F.sum("total").over(before), F.lit(0)).alias("range_start"))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r"))).drop("_s", "_r")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return rows.withColumn("start", start).select(
        "doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + last).cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a document appears once per pass
    that takes it whole, and once cut after its last taken word where a budget ends inside it.
    Documents without words, or beyond their source's budget, are left out."""
    taken = mix(spark, docs, **options).where("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken")).distinct()
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    rows = keyed_join(docs, taken.checkpoint(), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    left = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(left < F.col("_size"), F.array_join(F.slice(pieces, F.lit(1), left), "")).otherwise(F.col("text"))
    return rows.withColumn("text", cut).select(*docs.columns)
