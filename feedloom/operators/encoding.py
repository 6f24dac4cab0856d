"""Categorical encoding: frequency-ranked vocabularies, one-hot and multi-hot codes.

A fitted vocabulary is a model, like a fitted ``StringIndexerModel``: the labels are counted
in a distributed aggregation (partial counts per partition, so a hot label costs nothing
extra) and ranked. A short list comes back to the driver and is applied as a literal lookup inside the
projection, with no join or Python. ``Labels`` holds vocabularies of any size: long ones stay a
table, and codes are built from indexes joined to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.joins import keyed_join
from feedloom.workspace import shared_dir

# Labels in a list that is brought to the driver and put into plans; longer ones stay tables.
MAX_LABELS = 10_000


class VocabularyTooLarge(ValueError):
    pass


@dataclass(frozen=True)
class Vocabulary:
    """Labels in index order (index = position) with the counts they were ranked by."""

    labels: tuple[str, ...]
    counts: tuple[int, ...]

    @property
    def size(self) -> int:
        return len(self.labels)

    def to_frame(self, spark: SparkSession, label: str = "service", count: str = "row_count",
                 index: str = "service_index") -> DataFrame:
        schema = T.StructType([
            T.StructField(label, T.StringType()),
            T.StructField(count, T.LongType()),
            T.StructField(index, T.DoubleType()),
        ])
        rows = [(lab, int(c), float(i)) for i, (lab, c) in enumerate(zip(self.labels, self.counts))]
        return spark.createDataFrame(rows, schema)

    @staticmethod
    def from_frame(df: DataFrame, label: str = "service", count: str = "row_count",
                   index: str = "service_index", max_labels: int = MAX_LABELS) -> "Vocabulary":
        rows = df.orderBy(index).limit(max_labels + 1).collect()
        if len(rows) > max_labels:
            raise VocabularyTooLarge(f"more than {max_labels} labels")
        return Vocabulary(tuple(r[label] for r in rows), tuple(int(r[count]) for r in rows))


def label_counts(labels: DataFrame, label: str) -> DataFrame:
    """(label, row_count) for a frame holding one row per (record, label) pair; NULL skipped."""
    return labels.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))


def rank_labels(counts: DataFrame, label: str, max_labels: int = MAX_LABELS) -> Vocabulary:
    """Rank by falling count, ties by label in ascending code-point order (UTF-8 byte order)."""
    rows = counts.orderBy(F.desc("row_count"), F.asc(label)).limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        raise VocabularyTooLarge(f"more than {max_labels} labels")
    return Vocabulary(tuple(r[label] for r in rows), tuple(int(r["row_count"]) for r in rows))


def ranked_labels(spark: SparkSession, counts: DataFrame, label: str, index: str = "service_index") -> DataFrame:
    """(label, row_count, index) in the order of ``rank_labels``, as a table of any size.

    A range-partitioned sort places the labels; an index is the place within its partition
    plus the sizes of the partitions before it.
    """
    shared_dir(spark)
    placed = counts.orderBy(F.desc("row_count"), F.asc(label)).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "_part").select(label, "row_count", place.cast("double").alias(index))


def fit_vocabulary(df: DataFrame, col: str, max_labels: int = MAX_LABELS) -> Vocabulary:
    """Vocabulary of a scalar column over the frame's rows (NULL never a label)."""
    return rank_labels(label_counts(df.select(F.col(col).alias("_label")), "_label"), "_label", max_labels)


@dataclass(frozen=True)
class Labels:
    """A vocabulary of any size: a short list, or a table of (label, index)."""

    size: int
    short: Vocabulary | None
    table: DataFrame | None


def fit_labels(spark: SparkSession, labels: DataFrame, label: str) -> Labels:
    """The labels of a scalar column, ranked by the number of rows that hold them."""
    return labels_from_counts(spark, label_counts(labels, label), label)


def labels_from_counts(spark: SparkSession, counts: DataFrame, label: str) -> Labels:
    """The labels of a (label, row_count) table, ranked by their counts."""
    try:
        short = rank_labels(counts, label, MAX_LABELS)
        return Labels(short.size, short, None)
    except VocabularyTooLarge:
        ranked = ranked_labels(spark, counts, label, "index").select(F.col(label).alias("label"), "index")
        return Labels(ranked.count(), None, ranked)


def with_index(rows: DataFrame, column: str, labels: Labels, name: str) -> DataFrame:
    """``rows`` with the 0-based index (double) of a label column; NULL for NULL and unknown labels."""
    if labels.short is not None:
        return rows.withColumn(name, index_of(F.col(column), labels.short))
    indexes = labels.table.select(F.col("label").alias("_label"), F.col("index").alias(name))
    return keyed_join(rows.withColumn("_label", F.col(column)), indexes, "_label", "left").select(*rows.columns, name)


def with_flags(rows: DataFrame, column: str, labels: Labels, name: str) -> DataFrame:
    """``rows`` with one 0/1 int per label in index order: 1 when the array column holds that label.

    For a long vocabulary, each distinct array is indexed once and its positions are joined to the rows.
    """
    if labels.short is not None:
        return rows.withColumn(name, multi_hot(F.col(column), labels.short))
    text = F.to_json(F.coalesce(F.col(column), F.array().cast("array<string>")))
    found = rows.select(text.alias("_set"), column).distinct().select("_set", F.explode(F.array_distinct(column)).alias("label"))
    places = keyed_join(found, labels.table, "label").groupBy("_set").agg(F.collect_set(F.col("index").cast("int")).alias("_at")).checkpoint()
    flags = F.transform(F.sequence(F.lit(0), F.lit(labels.size - 1)),
                        lambda i: F.coalesce(F.array_contains("_at", i), F.lit(False)).cast("int"))
    return keyed_join(rows.withColumn("_set", text), places, "_set", "left").select(*rows.columns, flags.alias(name))


def _labels_literal(vocab: Vocabulary) -> Column:
    return F.array(*[F.lit(x) for x in vocab.labels]).cast("array<string>")


def index_of(value: Column, vocab: Vocabulary) -> Column:
    """0-based index as double; NULL for NULL or a label outside the vocabulary."""
    if vocab.size == 0:
        return F.lit(None).cast("double")
    pos = F.array_position(_labels_literal(vocab), value)
    return F.when(pos > 0, (pos - 1).cast("double"))


def one_hot_vector(index: Column, vocab: Vocabulary | Labels, drop_last: bool = True) -> Column:
    """Dense one-hot array: k-1 entries (``drop_last``) or k; the dropped label is all zeros."""
    width = vocab.size - 1 if drop_last else vocab.size
    if width <= 0:
        return F.when(index.isNotNull(), F.array().cast("array<double>"))
    slots = F.sequence(F.lit(0), F.lit(width - 1))
    return F.when(
        index.isNotNull(),
        F.transform(slots, lambda i: F.when(i.cast("double") == index, 1.0).otherwise(0.0)),
    )


def one_hot_text(index: Column, vocab: Vocabulary | Labels, drop_last: bool = True) -> Column:
    """Sparse-vector text as MLlib prints it: ``(n,[i],[1.0])``, or ``(n,[],[])`` when dropped."""
    return sparse_text(index, vocab.size - 1 if drop_last else vocab.size)


def sparse_text(index: Column, width: int) -> Column:
    """``one_hot_text`` for a vector of ``width`` entries; an index beyond them is all zeros."""
    i = index.cast("int")
    return F.when(index.isNull(), F.lit(None).cast("string")).when(
        i < F.lit(width), F.format_string(f"({width},[%d],[1.0])", i)
    ).otherwise(F.lit(f"({width},[],[])"))


def index_text(index: Column) -> Column:
    """The index as MLlib's double text: '0.0', '1.0', ..."""
    return F.format_string("%d.0", index.cast("int"))


def multi_hot(array_col: Column, vocab: Vocabulary) -> Column:
    """One 0/1 int per label in index order: 1 when the array holds exactly that label."""
    if vocab.size == 0:
        return F.array().cast("array<int>")
    arr = F.coalesce(array_col, F.array().cast("array<string>"))
    return F.transform(_labels_literal(vocab), lambda lab: F.coalesce(F.array_contains(arr, lab), F.lit(False)).cast("int"))
