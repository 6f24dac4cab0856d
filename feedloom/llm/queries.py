"""The corpus operators over the tables of a data folder.

Each function takes (spark, folder), applies one operator with its production parameters to
the whole table it is meant for, and returns one row per input row or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import (
    embeddings, exact, mixing, near, packing, pages, quality, repeats, search, spelling,
)
from feedloom.workspace import join


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the copy with the largest id stays."""
    return exact.exact_duplicates(spark, table(spark, folder, "documents"), keep="largest")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing.mix(spark, table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def packing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group stays."""
    return near.near_duplicates(spark, table(spark, folder, "documents"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors whose cosine is at least 0.95."""
    return embeddings.linked_vectors(spark, table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that occur earlier."""
    return repeats.remove_repeats(spark, table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with its near words and the form it is a variant of."""
    return spelling.spelling_variants(spark, table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, folder, "pages"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
