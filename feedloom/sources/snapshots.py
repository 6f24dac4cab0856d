"""Stored tables that are replaced as a whole: each write goes to a new numbered folder
under the table's root (``v=000001``, ``v=000002``, ...), and readers take the highest one
whose write committed (Spark's ``_SUCCESS`` marker). A job that stops half-way leaves an
uncommitted folder that readers ignore, so the previous version stays the table; rewriting a
version after a retry overwrites only that version's own folder. A version may carry the name
of the input it was made from, which tells a repeated input from a new one.

A release is a version made of several parts that belong together, such as a published table
and the keys that open it. Each part is a folder inside the version's folder, and the version
counts only once ``commit`` has marked it, after all parts are written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.workspace import join

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder name) of the versions under ``root`` whose write committed, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        number = name.removeprefix(_PREFIX).partition("-")[0]
        if st.isDirectory() and name.startswith(_PREFIX) and number.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(number), name))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [number for number, _ in _committed(spark, root)]


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = _committed(spark, root)
    return join(root, versions[-1][1]) if versions else None


def next_path(spark: SparkSession, root: str, source: str | None = None) -> str:
    """Folder for the next version; ``source`` names what the version is made from."""
    versions = _committed(spark, root)
    name = f"{_PREFIX}{(versions[-1][0] if versions else 0) + 1:06d}"
    return join(root, f"{name}-{source}" if source else name)


def path_from(spark: SparkSession, root: str, source: str) -> str | None:
    """Folder of the committed version made from ``source``, or None."""
    return next((join(root, name) for _, name in _committed(spark, root) if name.partition("-")[2] == source), None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when the table has none."""
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def write_next(spark: SparkSession, df: DataFrame, root: str, source: str | None = None) -> DataFrame:
    """Write ``df`` as the next version and return it read back from storage."""
    path = next_path(spark, root, source)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def commit(spark: SparkSession, path: str) -> None:
    """Mark the release at ``path`` as complete: from now on it is the newest version."""
    fs, p, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing it if it exists."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of the ``column=value`` folders right under ``path``."""
    fs, p, _ = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def schema_from_json(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def new_files(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """The names in ``rows._file`` that no committed version under ``root`` has taken in.

    They are stored beside the next version before it is written, and count only once that
    version is committed: after a stop in between, the same files are new again.
    """
    lists = join(root, "files")
    versions = committed_versions(spark, root)
    files = rows.select("_file").distinct()
    fs, _, jvm = _fs(spark, root)
    taken = [p for p in (join(lists, str(v)) for v in versions) if fs.exists(jvm.org.apache.hadoop.fs.Path(p))]
    if taken:
        files = files.join(spark.read.parquet(*taken), "_file", "left_anti")
    path = join(lists, str((versions[-1] if versions else 0) + 1))
    files.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
