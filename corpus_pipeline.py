"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns the documents it lets through, with the
columns they came with; the last returns packed pieces with their token ids. ``run`` writes
each stage's result under the shared checkpoint folder and hands the stored table to the next,
so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import exact, mixing, near, packing, quality
from feedloom.workspace import join, run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    return quality.accepted(docs, spark.read.parquet(join(folder, "labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact.drop_exact_duplicates(spark, docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until every source has its share of words."""
    return mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with their ids, placed in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_unlike),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's stored result."""
    docs, out = spark.read.parquet(join(folder, "documents.parquet")), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = join(out, str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
