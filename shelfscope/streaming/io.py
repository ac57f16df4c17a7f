"""Stream sources and exactly-once sinks.

Aggregating streams run in update mode and hand each micro-batch's changed
rows to `changelog_writer`, which appends them under their batch id. A
replayed batch (after a failure) appends the same rows under the same id,
so `read_latest`, which keeps for each key the row of the highest batch
id, yields the same table whether or not a batch was replayed. `compact`
keeps the log short for readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shelfscope.plans.workspace import read_if_present
from shelfscope.sources.schemas import SCHEMAS

_STATE_STORE = "spark.sql.streaming.stateStore"

#: State in RocksDB, whose batches write what they changed and whose memory is bounded for each executor.
DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None
                ) -> DataFrame:
    """A file stream of table `name` with its declared schema (no inference)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def changelog_writer(path: str):
    """foreachBatch function appending a batch's rows under batch_id=<id>."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{path}/changes"))
    return write


def _log(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame | None, DataFrame]:
    """The last snapshot, if there is one, and the changes since."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    changes = spark.read.schema(full).parquet(f"{path}/changes")
    made = read_if_present(spark, f"{path}/snapshots")
    if made is None:
        return None, changes
    last = made.agg(F.max(F.struct("batch_id", "folder")).alias("last")).first().last
    return spark.read.schema(full).parquet(f"{path}/{last.folder}"), changes.where(F.col("batch_id") > last.batch_id)


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], "batch_id"))


def read_latest(spark: SparkSession, path: str, keys: list[str], values: list[str],
                schema: StructType) -> DataFrame:
    """Current value of every key: its row from the highest batch id.

    Reads the last snapshot and the changes since. `schema` is the schema of
    the streamed rows; with it an empty log (no batch changed anything yet)
    reads as an empty table.
    """
    snapshot, changes = _log(spark, path, schema)
    log = changes if snapshot is None else snapshot.unionByName(changes)
    return _latest(log, keys).select(*keys, *values)


def compact(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> bool:
    """Write a snapshot once the changes since the last one outnumber its rows; tells whether it did.

    So reading costs at most two rows a key, and each change is rewritten a
    few times at most. Call it between runs of the stream, when no batch can be
    replayed. A snapshot counts from the moment it is listed in `snapshots`;
    one that a stop leaves half written is never read.
    """
    snapshot, changes = _log(spark, path, schema)
    many, last = changes.agg(F.count("*"), F.max("batch_id")).first()
    if many <= (0 if snapshot is None else snapshot.count()):
        return False
    folder = f"snapshot-{uuid.uuid4().hex}"
    log = changes if snapshot is None else snapshot.unionByName(changes)
    _latest(log, keys).write.parquet(f"{path}/{folder}")
    (spark.createDataFrame([(last, folder)], "batch_id long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{path}/snapshots"))
    return True


def keep_latest(query_builder, checkpoint: str, path: str, keys: list[str], rows: DataFrame) -> None:
    """Run an update-mode stream of `rows` into the change log at `path`, then compact the log."""
    run_available(rows, query_builder.foreachBatch(changelog_writer(path)), checkpoint)
    compact(rows.sparkSession, path, keys, rows.schema)


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Have streams that start meanwhile keep their state on disk, in at most two partitions a core.

    Every batch loads and commits each partition's state store, however few rows
    it has for it, so more partitions make every batch slower. Distinct sets grow
    with the stream and would outgrow executor memory. A state store that the
    session names is kept, and a stream goes on with the settings of its first start.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(partitions)}
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        settings |= DISK_STATE
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(rows: DataFrame, query_builder: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a stream of `rows` with the available-now trigger and wait until it has
    processed everything present at start. Progress lives in `checkpoint`,
    so a stopped run resumes where it left off."""
    with state_settings(rows.sparkSession):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
