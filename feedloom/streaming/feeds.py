"""The brand feeds as streams.

Each feed folder is watched for new Parquet data named ``places_<tag>*.parquet``, single files
or folders of part files, taken in arrival order. Rows are tagged with their brand and conformed to the declared
schema, exactly as in batch, and the five streams are stacked into one.

Every sink here is written per micro-batch under the batch's id (a version or a folder per
epoch), so a batch replayed after a restart rewrites its own output instead of adding to it;
with the checkpoint that makes each job exactly-once end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.conform import conform, union_all
from feedloom.schema import FEED_SCHEMA
from feedloom.sources.feeds import BRANDS, tag_source
from feedloom.workspace import join


def feed_glob(brand: str) -> str:
    return f"places_{brand.lower()}*.parquet"


def feed_stream(spark: SparkSession, folder: str, brand: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One feed as a stream of conformed, tagged rows. The file schema is read from a footer."""
    path = join(folder, feed_glob(brand))
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(tag_source(reader.parquet(path), brand), FEED_SCHEMA, keep=["brand"])


def feeds_stream(spark: SparkSession, folders: dict[str, str] | str, brands=BRANDS,
                 max_files_per_trigger: int | None = None, lateness: str | None = None) -> DataFrame:
    """All feeds as one stream; ``folders`` maps brand to folder, or is one folder for all.

    With ``lateness``, each feed gets its own watermark on extractedAt before the union; the
    stream's watermark is then the slowest feed's (Spark's default 'min' policy), so a feed
    that lags behind the others never has its rows dropped as late.
    """
    where = folders if isinstance(folders, dict) else {b: folders for b in brands}
    streams = [feed_stream(spark, where[b], b, max_files_per_trigger) for b in brands]
    if lateness:
        streams = [s.withWatermark("extractedAt", lateness) for s in streams]
    return union_all(streams)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
