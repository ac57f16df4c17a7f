"""The member feature table kept current one day of input at a time.

Each delivery is reduced to facts that can be merged: the receipts, shops and
products of a member, and each page view with the number of its copies. A
delivery may hold a whole day or only rows that arrived late; merging takes
every fact once, however often it was delivered.

State is append-only under `state_dir`. A fold writes its facts to a new
folder and then records that folder, the day and a fingerprint of the delivery
in a log. Only recorded folders count, so a job that stops in between resumes
by folding the day again, and a delivery whose fingerprint is recorded for the
day is a replay and is skipped.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import CUSTOMER_SCOPE, Scope
from shelfscope.operators.members import count_facts, purchase_facts, unique_members
from shelfscope.operators.sales import receipt_products, scoped_lines
from shelfscope.plans.workspace import fresh_path
from shelfscope.sources.ingest import clean_receipts, match_lines, with_view_date, write_partitions
from shelfscope.sources.tables import Tables

OUTPUT_COLUMNS = ("user_id", "uv", "pv", "trx_all", "visited_shops", "purchased_skus",
                  "amount_per_trx", "buy_or_not")


def window_days(scope: Scope) -> list[date]:
    first = date.fromisoformat(scope.start[:10])
    last = date.fromisoformat(scope.end[:10])
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def partitioned_by_day(spark: SparkSession, tables: Tables) -> Tables:
    """The tables with receipts, lines and views written by day, so that a fold reads its day alone."""
    receipts, views = fresh_path(spark, "receipts_by_day"), fresh_path(spark, "views_by_day")
    lines = fresh_path(spark, "lines_by_day")
    write_partitions(clean_receipts(tables.receipts)[0], receipts, "sale_date")
    write_partitions(match_lines(tables.receipt_item, tables.receipts)[0], lines, "sale_date")
    write_partitions(with_view_date(tables.telemetry), views, "view_date")
    frames = {name: tables[name] for name in ("user_tags", "shops", "product_class")}
    return Tables(spark, frames=frames | {"receipts": spark.read.parquet(receipts),
                                          "receipt_item": spark.read.parquet(lines),
                                          "telemetry": spark.read.parquet(views)})


def _of_day(df: DataFrame, day: date, partition: str, time: str) -> DataFrame:
    date_of = F.col(partition) if partition in df.columns else F.to_date(time)
    return df.where(date_of == F.lit(day)).drop(partition)


def day_tables(tables: Tables, day: date, arrived_by: str | None = None,
               arrived_after: str | None = None) -> Tables:
    """The source tables restricted to one sale/view date and, optionally,
    to rows that arrived by or after a time."""
    receipts = _of_day(tables.receipts, day, "sale_date", "receipt_timestamp")
    views = _of_day(tables.telemetry, day, "view_date", "timestamp")
    if arrived_by is not None:
        cutoff = F.lit(arrived_by).cast("timestamp_ntz")
        receipts, views = receipts.where(F.col("uploaded_at") <= cutoff), views.where(F.col("received_at") <= cutoff)
    if arrived_after is not None:
        cutoff = F.lit(arrived_after).cast("timestamp_ntz")
        receipts, views = receipts.where(F.col("uploaded_at") > cutoff), views.where(F.col("received_at") > cutoff)
    lines = tables.receipt_item
    if "sale_date" in lines.columns:
        lines = lines.where(F.col("sale_date") == F.lit(day)).drop("sale_date")
    lines = lines.join(receipts.select("receipt_id").distinct(), "receipt_id", "left_semi")
    frames = {name: tables[name] for name in ("user_tags", "shops", "product_class")}
    return Tables(tables.spark, frames=frames | {"receipts": receipts, "telemetry": views, "receipt_item": lines})


def _fingerprint(df: DataFrame) -> F.Column:
    """Order-independent digest of a table's rows (count and hash sum)."""
    return df.select(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"))


def fingerprint(day_view: Tables) -> str:
    """Digest of a day's delivery: receipts, their lines and page views."""
    names = ("receipts", "receipt_item", "telemetry")
    digests = None
    for name in names:
        d = _fingerprint(day_view[name]).select(F.lit(name).alias("t"), "n", "h")
        digests = d if digests is None else digests.unionByName(d)
    rows = {r["t"]: f"{r['n']}:{r['h']}" for r in digests.collect()}
    return "|".join(rows[name] for name in names)


def _read_log(spark: SparkSession, state_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state_dir}/batches")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _day_facts(day_view: Tables, scope: Scope) -> DataFrame:
    """The delivery's purchase facts and page views per member, as one table.

    A view is a fact of kind 'v': `ts` is when the page was viewed, `key` when
    the server got it, `n` how many equal views there are.
    """
    purchases = purchase_facts(receipt_products(scoped_lines(day_view, scope)), scope.category)
    views = (day_view.telemetry
             .where(F.col("user_id").isNotNull()
                    & (F.col("region_id") == scope.telemetry_region)
                    & F.col("timestamp").between(F.lit(scope.start).cast("timestamp_ntz"),
                                                 F.lit(scope.end).cast("timestamp_ntz")))
             .groupBy("user_id", F.lit("v").alias("kind"),
                      F.unix_micros(F.col("received_at").cast("timestamp")).alias("key"), F.col("timestamp").alias("ts"))
             .agg(F.count(F.lit(1)).alias("n")))
    return purchases.withColumn("n", F.lit(1).cast("long")).unionByName(views, allowMissingColumns=True)


def _record(spark: SparkSession, state_dir: str, day: date | None, number: int, folder: str, digest: str | None) -> None:
    (spark.createDataFrame([(day, number, folder, digest)], "day date, number long, fold string, fingerprint string")
     .write.mode("append").parquet(f"{state_dir}/batches"))


def fold(spark: SparkSession, delivery: Tables, state_dir: str, day: date,
         scope: Scope = CUSTOMER_SCOPE) -> bool:
    """Merge a delivery of one day into the state; False when it is a replay."""
    digest = fingerprint(delivery)
    log = _read_log(spark, state_dir)
    if log is not None and log.where((F.col("day") == F.lit(day)) & (F.col("fingerprint") == digest)).count():
        return False
    number, folder = 0 if log is None else log.count(), uuid.uuid4().hex
    _day_facts(delivery, scope).write.parquet(f"{state_dir}/facts/fold={folder}")
    _record(spark, state_dir, day, number, folder, digest)
    return True


def fold_day(spark: SparkSession, tables: Tables, state_dir: str, day: date,
             scope: Scope = CUSTOMER_SCOPE, arrived_by: str | None = None) -> bool:
    """Fold all rows of one day, or those that had arrived by a time."""
    return fold(spark, day_tables(tables, day, arrived_by), state_dir, day, scope)


def _merged_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every fact once, from the last compaction and the folds since.

    Of a receipt that several deliveries hold, the latest one's amount counts.
    """
    log = _read_log(spark, state_dir)
    start = log.where(F.col("day").isNull()).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    recent = {r.fold: r.number for r in log.where(F.col("number") >= start).select("fold", "number").collect()}
    folders = [f"{state_dir}/facts/fold={fold}" for fold in recent]
    numbers = spark.createDataFrame(list(recent.items()), "fold string, number long")
    return (spark.read.option("basePath", f"{state_dir}/facts").parquet(*folders).join(numbers, "fold")
            .groupBy("user_id", "kind", "key", F.when(F.col("kind") == "v", F.col("ts")).alias("viewed"))
            .agg(F.max(F.struct("number", "ts", "amount", "target")).alias("latest"), F.max("n").alias("n"))
            .select("user_id", "kind", "key", "latest.ts", "latest.amount", "latest.target", "n"))


def compact(spark: SparkSession, state_dir: str) -> None:
    """Merge all recorded facts into one folder, which later reads start from.

    The log names it as a fold without a day, so it counts from that moment or,
    if the job stops before, not at all. Replays are still recognised. Run it
    every few weeks of folds: a read then merges only the facts folded since.
    """
    number, folder = _read_log(spark, state_dir).count(), uuid.uuid4().hex
    _merged_facts(spark, state_dir).write.parquet(f"{state_dir}/facts/fold={folder}")
    _record(spark, state_dir, None, number, folder, None)


def current_features(spark: SparkSession, tables: Tables, state_dir: str) -> DataFrame:
    """The member table assembled from all recorded folds."""
    facts = _merged_facts(spark, state_dir)
    purchases = count_facts(facts.where(F.col("kind") != "v"))
    visits = facts.where(F.col("kind") == "v").groupBy("user_id").agg(F.sum("n").alias("pv"))
    members = unique_members(tables.user_tags).select("user_id")
    zero = F.lit(0).cast("long")
    trx = F.coalesce(F.col("trx_all"), zero)
    joined = members.join(visits, "user_id", "left").join(purchases, "user_id", "left")
    return joined.select(
        "user_id",
        F.when(F.col("pv").isNull(), zero).otherwise(F.lit(1).cast("long")).alias("uv"),
        F.coalesce(F.col("pv"), zero).cast("long").alias("pv"),
        trx.alias("trx_all"),
        F.coalesce("visited_shops", zero).alias("visited_shops"),
        F.coalesce("purchased_skus", zero).alias("purchased_skus"),
        F.coalesce(F.try_divide(F.col("amount_cents").cast("double"),
                                trx.cast("double") * 100.0), F.lit(0.0)).alias("amount_per_trx"),
        F.coalesce("buy_or_not", F.lit(0)).alias("buy_or_not"))
