"""Where jobs write their tables.

Every table goes into a fresh folder under the shared folder named by the
session's `spark.checkpoint.dir`, so a job never overwrites or deletes a
path it did not create in the same run, and every executor can read what
another wrote. Reading a written table back also cuts the plan's lineage.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; it must be set by the cluster or caller."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for table `name`."""
    return f"{shared_root(spark)}/shelfscope/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Write `df` as Parquet at `path` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save(spark: SparkSession, df: DataFrame, name: str,
         partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` to a fresh folder for `name` and return it read back, with
    the columns in the order of `df`."""
    written = write_table(df, fresh_path(spark, name), partition_by)
    return written.select(*df.columns)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


@contextmanager
def cached(df: DataFrame):
    """Keep `df` in executor memory (spilling to disk) while a job reads it
    several times; released afterwards. Lost blocks are recomputed from the
    plan, so a lost executor costs time, not correctness."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
