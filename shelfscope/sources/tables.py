"""Loading the source tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.schemas import SCHEMAS, check_schema


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table as `<source>/<name>.parquet` and check its schema.

    The scan is lazy: later filters and projections are pushed into it.
    """
    df = spark.read.parquet(table_path(source, name))
    check_schema(df.schema, name)
    return df.select(*SCHEMAS[name].fieldNames())


def data_version(spark: SparkSession, source: str) -> int | None:
    """A number that changes when a file of the folder's tables is added, removed or rewritten.

    Reads one row for each file and none of its content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(source, name) for name in SCHEMAS]))
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


class Tables:
    """The nine source tables of one data folder, loaded on first use."""

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.source, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def dim(self, name: str, derive=None) -> DataFrame:
        """Table `name`, optionally reshaped by `derive`; Spark broadcasts it where its size allows."""
        return derive(self[name]) if derive is not None else self[name]
