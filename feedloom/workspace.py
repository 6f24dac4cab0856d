"""Shared scratch and output locations.

Jobs that must write (published tables, key tables, stream checkpoints) write under the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that folder is on shared
storage, so outputs survive the loss of any executor. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for this session if it was unset.

    A session without ``spark.checkpoint.dir`` is accepted only in local mode, where a new
    temporary folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return str(path).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a shared folder when running on a cluster")
    path = tempfile.mkdtemp(prefix="feedloom-")
    sc.setCheckpointDir(path)
    spark.conf.set(_CONF, path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return join(shared_dir(spark), "feedloom", job, uuid.uuid4().hex)


def stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """``rows`` as read back from a new folder of compressed Parquet files: a checkpoint for wide rows."""
    path = join(run_dir(spark, job), "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps in a job of many rounds.

    Spark deletes them once the driver's JVM has collected the plans that made them, which may
    be long after a round has stored its result.
    """
    spark.sparkContext._jvm.System.gc()


def join(base: str, *parts: str) -> str:
    """Join path parts; works for URIs (``s3a://…``) as well as local paths."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)


def table_name(prefix: str) -> str:
    """A catalog or view name that no other job run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
