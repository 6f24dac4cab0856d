"""Files the jobs exchange: CSV key tables, brand-partitioned Parquet, catalog tables.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources import snapshots
from feedloom.workspace import join, table_name

# CSV options that keep values verbatim. Spark writes NULL as an empty field and '' as "";
# leading and trailing spaces are kept.
_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, an empty field is NULL and "" arrives as this marker, turned back into ''. A
# quoted value may hold line breaks, so a file is one read task; key tables are written by
# many tasks and stay in many files.
_EMPTY_MARK = "\u0000empty\u0000"
_CSV_READ = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARK,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}


def key_schema(id_col: str = "placeId", extra: bool = False) -> T.StructType:
    fields = [T.StructField(id_col, T.LongType()), T.StructField("encryption_key", T.StringType())]
    if extra:
        fields.append(T.StructField("is_new", T.StringType()))
    return T.StructType(fields)


def write_key_csv(keys: DataFrame, path: str, extra: bool = False) -> None:
    """Write a key table as CSV with a header, replacing any earlier files at ``path``."""
    keys.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_key_csv(spark: SparkSession, path: str, id_col: str = "placeId", extra: bool = False) -> DataFrame:
    """Read a CSV key table with declared types (id bigint, encryption_key string).

    A malformed row fails the job; the error never quotes the row, which may hold a key.
    """
    schema = key_schema(id_col, extra)
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())])).options(**_CSV_READ).csv(path)
    refuse = F.raise_error(F.lit("the stored key table holds a malformed row"))
    return df.select(*[
        F.when(F.col("_malformed").isNotNull(), refuse.cast(f.dataType)).when(F.col(f.name).cast("string") == _EMPTY_MARK, F.lit("").cast(f.dataType))
        .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


# An empty file beside the folders of a bucketed table; its name tells how many buckets of which column.
_BUCKETS = ".buckets"


def write_partitioned(df: DataFrame, path: str, by: str = "brand", bucket_by: str | None = None) -> None:
    """Write Parquet with one folder per value of ``by``, replacing everything at ``path``.

    Published rows are mostly tokens, random bytes written as base64 text: zstd takes a quarter off
    them, which the default codec cannot. With ``bucket_by`` the files are also bucketed by that
    column, as many buckets as a shuffle has partitions, so later joins on it leave the rows where they lie.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd").partitionBy(by)
    if bucket_by is None:
        writer.parquet(path)
        return
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer.format("parquet").option("path", path).bucketBy(n, bucket_by).saveAsTable(table_name("written"))
    snapshots.write_text(df.sparkSession, join(path, f"{_BUCKETS}={n},{bucket_by}"), "")


def read_partitioned(spark: SparkSession, path: str, by: str = "brand", values: list[str] | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """Read brand-partitioned Parquet; ``by`` comes from the folder names and is last.

    With ``values``, the filter on the partition column prunes the listing, so only the
    folders of those values are read. Files written in buckets are read as a bucketed table.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for layout in snapshots.partition_values(spark, path, _BUCKETS):
        df = _bucketed(spark, path, by, df.schema, *layout.split(",", 1))
    if values is not None:
        df = df.where(F.col(by).isin(list(values)))
    return df


def _bucketed(spark: SparkSession, path: str, by: str, schema: T.StructType, n: str, column: str) -> DataFrame:
    """The files at ``path`` as an external table that knows their buckets."""
    name = table_name("published")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{by}`) "
              f"CLUSTERED BY (`{column}`) INTO {n} BUCKETS LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save rows as a named catalog table, replacing its data and schema; read it back by name.

    With ``path`` the table's files live there (for example on shared storage).
    """
    writer = df.write.mode("overwrite").format("parquet").option("overwriteSchema", "true")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
