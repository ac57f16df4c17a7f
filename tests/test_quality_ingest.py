import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import quality_sql
from shelfscope.plans import batch
from shelfscope.sources import ingest
from shelfscope.sources.schemas import SCHEMAS, SchemaMismatch
from tests.helpers import assert_matches_sql, d, money, ts

ORACLE_CASES = [
    ("input_validation_report", quality_sql.INPUT_VALIDATION_REPORT_SQL),
    ("late_upload_report", quality_sql.LATE_UPLOAD_REPORT_SQL),
    ("ingest_receipts", quality_sql.INGEST_RECEIPTS_SQL),
    ("ingest_receipt_items", quality_sql.INGEST_RECEIPT_ITEMS_SQL),
    ("ingest_telemetry", quality_sql.INGEST_TELEMETRY_SQL),
    ("ingest_member_profiles", quality_sql.INGEST_MEMBER_PROFILES_SQL),
    ("ingest_catalogue", quality_sql.INGEST_CATALOGUE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_quality_and_ingest_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(batch, name)(spark, sf001), sf001, sql)


def test_receipt_ingest_quarantine_law(spark, sf001, scratch):
    target, quarantine = f"{scratch}/t", f"{scratch}/q"
    source = os.path.join(sf001, "receipts.parquet")
    ingest.ingest_receipts(spark, source, target, quarantine)
    raw = spark.read.parquet(source)
    assert spark.read.parquet(target).count() + spark.read.parquet(quarantine).count() == \
        raw.distinct().count()
    assert spark.read.parquet(quarantine).where("reason = 'null_sale_time'").count() == \
        raw.distinct().where("receipt_timestamp IS NULL").count()
    # a rerun rewrites only the partitions it rebuilds and leaves the same rows
    ingest.ingest_receipts(spark, source, target, quarantine)
    assert spark.read.parquet(target).count() + spark.read.parquet(quarantine).count() == \
        raw.distinct().count()


def test_line_ingest_law(spark, sf001, scratch):
    target, quarantine = f"{scratch}/t", f"{scratch}/q"
    ingest.ingest_receipt_items(spark, os.path.join(sf001, "receipt_item.parquet"),
                                os.path.join(sf001, "receipts.parquet"), target, quarantine)
    ingest.ingest_receipt_items(spark, os.path.join(sf001, "receipt_item.parquet"),
                                os.path.join(sf001, "receipts.parquet"), target, quarantine)  # a rerun changes nothing
    total = spark.read.parquet(os.path.join(sf001, "receipt_item.parquet")).count()
    kept = spark.read.parquet(target).count()
    quarantined = spark.read.parquet(quarantine)
    assert kept + quarantined.count() == total
    assert quarantined.where("reason <> 'orphan_receipt'").count() == 0


def test_lines_leave_the_quarantine_when_their_receipt_arrives(spark, scratch):
    t = ts("2019-07-22 10:00:00")
    lines = [(1, 5, 1, None, money("2.00"), 0), (2, 5, 1, None, money("2.00"), 0), (2, 5, 1, None, money("2.00"), 0),
             (3, 6, None, None, money("1.00"), None)]
    receipts = [(1, 9, 4, t, t), (2, 9, 4, t, t), (2, 9, 4, t, t)]
    items, target, quarantine = f"{scratch}/items", f"{scratch}/t", f"{scratch}/q"
    spark.createDataFrame(lines, SCHEMAS["receipt_item"]).write.parquet(items)
    other_items = f"{scratch}/other"
    spark.createDataFrame(lines[:1], SCHEMAS["receipt_item"]).write.parquet(other_items)
    for source_lines, known, waiting in ((items, 1, [2, 2, 3]), (other_items, 3, [2, 2, 3]), (items, 3, [3]), (items, 3, [3])):
        source = f"{scratch}/receipts-{known}"
        spark.createDataFrame(receipts[:known], SCHEMAS["receipts"]).write.mode("ignore").parquet(source)
        ingest.ingest_receipt_items(spark, source_lines, source, target, quarantine)
        assert sorted(r.receipt_id for r in ingest.read_quarantined_lines(spark, quarantine).collect()) == waiting


def test_declared_schema_is_enforced(spark, scratch):
    bad = f"{scratch}/bad"
    spark.range(3).withColumnRenamed("id", "receipt_id").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        ingest.read_declared(spark, bad, "receipts")


def test_member_merge_upserts_and_is_idempotent(spark, scratch):
    target = f"{scratch}/members"
    schema = "user_id long, gender int, age int, udtday date"
    first = spark.createDataFrame([(1, 1, 20, d("2019-01-01")), (2, 2, 30, None),
                                   (2, 2, 30, None)], schema)
    second = spark.createDataFrame([(2, 9, 31, d("2019-09-01")), (3, None, -4, None)], schema)
    ingest.merge_member_profiles(spark, first, target)
    ingest.merge_member_profiles(spark, second, target)
    once = sorted(ingest.read_member_table(spark, target).collect())
    ingest.merge_member_profiles(spark, second, target)
    assert sorted(ingest.read_member_table(spark, target).collect()) == once
    assert [(r.user_id, r.gender, r.age) for r in once] == [(1, 1, 20), (2, 9, 31), (3, None, -4)]


def test_a_small_merge_rewrites_only_its_buckets(spark, scratch):
    target = os.path.join(scratch, "members")
    schema = "user_id long, gender int, age int, udtday date"
    ingest.merge_member_profiles(spark, spark.createDataFrame([(k, 1, k, None) for k in range(200)], schema), target, 16)
    ingest.merge_member_profiles(spark, spark.createDataFrame([(7, 2, 70, None), (7, 2, 70, None)], schema), target)
    merges = [r.number for r in spark.read.parquet(f"{target}/merges").collect()]
    assert sorted(merges) == [0] * 16 + [1]
    rows = {r.user_id: r.age for r in ingest.read_member_table(spark, target).collect()}
    assert rows == {k: 70 if k == 7 else k for k in range(200)}

    # A merge that stopped before it was listed is not read.
    spark.createDataFrame([(7, 9, 9, None)], schema).write.parquet(f"{target}/merge-stopped/bucket=0")
    assert len(ingest.read_member_table(spark, target).collect()) == 200
