"""Ingestion jobs: raw exports in, clean partitioned tables out.

Each job reads with the declared schema and refuses files whose columns or
types differ, keeps every usable row, and writes the rows it cannot use to
a quarantine table with a reason instead of dropping them silently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.workspace import read_if_present
from shelfscope.sources.schemas import SCHEMAS, check_schema

#: Buckets of a new member table. A merge rewrites whole buckets.
PROFILE_BUCKETS = 64

#: Reason given for a line that leaves the quarantine.
RELEASED = "receipt_arrived"


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at `path`, rejecting it unless it has table `name`'s declared
    columns and types; returns exactly the declared columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, name)
    return df.select(*SCHEMAS[name].fieldNames())


def write_partitions(df: DataFrame, target: str, partition: str) -> None:
    """Write `df` partitioned by `partition`, replacing only the partitions
    present in `df` and leaving all others in `target` untouched. Each
    partition's rows are gathered first, so that it gets few files."""
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(target))


def quarantine_new(rows: DataFrame, quarantine: str) -> None:
    """Append the rows that `quarantine` doesn't hold yet, so that a rerun adds none."""
    known = read_if_present(rows.sparkSession, quarantine)
    if known is not None:
        rows = rows.exceptAll(known.select(*rows.columns))
    rows.write.mode("append").parquet(quarantine)


def clean_receipts(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): distinct receipt rows split on a usable sale time."""
    distinct = receipts.dropDuplicates()
    clean = (distinct.where(F.col("receipt_timestamp").isNotNull())
             .withColumn("sale_date", F.to_date("receipt_timestamp")))
    quarantined = (distinct.where(F.col("receipt_timestamp").isNull())
                   .withColumn("reason", F.lit("null_sale_time")))
    return clean, quarantined


def ingest_receipts(spark: SparkSession, source: str, target: str, quarantine: str) -> None:
    """Receipts without repeated uploads, partitioned by sale_date; rows without
    a sale time go to `quarantine`. Rerunning on the same input rewrites the
    same partitions with the same rows."""
    clean, quarantined = clean_receipts(read_declared(spark, source, "receipts"))
    write_partitions(clean, target, "sale_date")
    quarantine_new(quarantined, quarantine)


def match_lines(items: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched, orphans): lines with the sale_date of their receipt, and lines without a receipt.

    Receipts are first reduced to one row per receipt_id so repeated uploads
    do not multiply lines; repeated lines stay separate rows.
    """
    sale_dates = (receipts.dropDuplicates(["receipt_id"])
                  .select("receipt_id", F.to_date("receipt_timestamp").alias("sale_date")))
    orphans = (items.join(receipts.select("receipt_id"), "receipt_id", "left_anti")
               .withColumn("reason", F.lit("orphan_receipt")))
    return items.join(sale_dates, "receipt_id"), orphans


def ingest_receipt_items(spark: SparkSession, items_source: str, receipts_source: str,
                         target: str, quarantine: str) -> None:
    """Receipt lines with their sale_date, partitioned by it; lines whose
    receipt is missing go to `quarantine` with a reason.

    Once a later run over the same lines finds their receipt and writes them,
    they no longer count as quarantined: `read_quarantined_lines` returns those
    that still wait. A line that is not among this run's lines stays there.
    """
    matched, orphans = match_lines(read_declared(spark, items_source, "receipt_item"),
                                   read_declared(spark, receipts_source, "receipts"))
    write_partitions(matched, target, "sale_date")
    if read_if_present(spark, quarantine) is not None:
        waiting = read_quarantined_lines(spark, quarantine)
        written = matched.join(waiting.select("receipt_id"), "receipt_id", "left_semi")
        lines = [c for c in waiting.columns if c != "reason"]
        released = waiting.select(lines).intersectAll(written.select(lines)).withColumn("reason", F.lit(RELEASED))
        orphans = orphans.exceptAll(waiting.select(*orphans.columns)).unionByName(released)
    orphans.write.mode("append").parquet(quarantine)


def read_quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """The lines that still wait for their receipt.

    The quarantine is only ever appended to: a line that leaves it is written
    again as released, and each such row cancels one that was quarantined.
    """
    rows = spark.read.parquet(quarantine)
    released = rows.where(F.col("reason") == RELEASED).withColumn("reason", F.lit("orphan_receipt"))
    return rows.where(F.col("reason") != RELEASED).exceptAll(released)


def with_view_date(telemetry: DataFrame) -> DataFrame:
    return telemetry.withColumn("view_date", F.to_date("timestamp"))


def ingest_telemetry(spark: SparkSession, source: str, target: str) -> None:
    """Every page view, repeats included, partitioned by the date it was viewed."""
    write_partitions(with_view_date(read_declared(spark, source, "telemetry")), target,
                     "view_date")


def catalogue(products: DataFrame, classes: DataFrame, drink_tags: DataFrame,
              product_tags: DataFrame) -> DataFrame:
    """One row per catalogue product with class, category and tags (NULL when absent)."""
    return (products
            .join(classes.select("product_id", "medium_pid", "category"), "product_id", "left")
            .join(drink_tags.select("product_id", "f_sugar"), "product_id", "left")
            .join(product_tags.dropDuplicates(["product_id"])
                  .select("product_id", "small_vol_tag"), "product_id", "left")
            .select("product_id", "friendly_name", "medium_pid", "category", "f_sugar",
                    "small_vol_tag"))


def merge_member_profiles(spark: SparkSession, batch: DataFrame, target: str, buckets: int = PROFILE_BUCKETS) -> None:
    """Upsert a batch of member profiles into the member table at `target`.

    Members are dealt to buckets by a hash of their id. A merge reads and
    rewrites only the buckets that the batch touches, each as its rows without
    the batch's members plus the batch, one row per user_id. The new buckets
    count from the moment `target/merges` lists them, all at once, so a reader
    never sees half a merge. Merging a batch again yields the same rows.
    `buckets` holds for a new table; one that exists keeps its own number.
    """
    merges = read_if_present(spark, f"{target}/merges")
    number = 0
    if merges is not None:
        number, buckets = merges.agg(F.max("number") + 1, F.max("buckets")).first()
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    incoming = (batch.select(*SCHEMAS["user_tags"].fieldNames()).dropDuplicates(["user_id"])
                .withColumn("bucket", bucket))
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    merged = incoming
    current = _bucket_folders(merges, touched) if merges is not None else []
    if current:
        previous = spark.read.schema(SCHEMAS["user_tags"]).parquet(*current).withColumn("bucket", bucket)
        merged = previous.join(incoming, "user_id", "left_anti").unionByName(incoming)
    folder = f"merge-{uuid.uuid4().hex}"
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/{folder}")
    (spark.createDataFrame([(number, buckets, b, f"{target}/{folder}/bucket={b}") for b in touched],
                           "number long, buckets int, bucket int, path string")
     .coalesce(1).write.mode("append").parquet(f"{target}/merges"))


def _bucket_folders(merges: DataFrame, buckets: list[int] | None = None) -> list[str]:
    """Where the current rows of each bucket are, or of some buckets."""
    latest = merges.groupBy("bucket").agg(F.max_by("path", "number").alias("path"))
    return [r.path for r in latest.collect() if buckets is None or r.bucket in set(buckets)]


def read_member_table(spark: SparkSession, target: str) -> DataFrame:
    """The current member table: the latest rows of every bucket."""
    folders = _bucket_folders(spark.read.parquet(f"{target}/merges"))
    return spark.read.schema(SCHEMAS["user_tags"]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS["user_tags"])
