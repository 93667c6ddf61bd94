"""Durable results: where a job writes what it must not compute twice.

A DataFrame that called a service must be written before it is used again,
because every evaluation calls again.  Results go to a folder under the
session's ``spark.checkpoint.dir``, which on a cluster names shared storage
that survives executor loss.  A local session without that setting gets a
fresh folder of its own; a cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate results."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder: results of service calls must be "
            "written somewhere every executor and the driver can read"
        )
    root = tempfile.mkdtemp(prefix="rowcall-checkpoint-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, unique across runs."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame reading it back.

    Downstream actions, sorts and joins then read the written rows instead
    of re-running the plan (and its calls).  Task retries of the write may
    still call again, so delivery stays at least once.  ``partition_by``
    writes one folder per value, which later filters on those columns prune.
    ``compression`` names another codec than the session's.
    """
    spark = df.sparkSession
    target = path or run_folder(spark, name)
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    read = spark.read.schema(df.schema).parquet(target)
    return read.select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def append(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` and return just those rows.

    The rows go to a folder ``run=<id>`` of the table, each task's as soon as
    the task ends: a job that is stopped halfway leaves the finished tasks'
    rows in the table, so calls already made are on record.
    """
    target = os.path.join(path, f"run={uuid.uuid4().hex}")
    df.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether the job that wrote ``folder`` ended well (it then leaves ``_SUCCESS``)."""
    try:
        spark.read.format("binaryFile").load(os.path.join(folder, "_SUCCESS")).select("path").limit(1).collect()
    except AnalysisException:
        return False
    return True


def newest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest whole version of the table at ``path``; 0 and None without any."""
    if not table_exists(spark, path):
        return 0, None
    versions = spark.read.parquet(path).select("version").distinct().orderBy(F.desc("version"))
    for row in versions.toLocalIterator():
        folder = os.path.join(path, f"version={row['version']}")
        if committed(spark, folder):
            return row["version"], spark.read.parquet(folder)
    return 0, None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``; readers of the last one are not disturbed."""
    spark = df.sparkSession
    last = spark.read.parquet(path).agg(F.max("version")).first()[0] if table_exists(spark, path) else 0
    return materialize(df, "version", os.path.join(path, f"version={(last or 0) + 1}"))
