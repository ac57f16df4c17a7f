"""Streaming jobs over small made-up files, including a stop and restart."""

import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.config import CUSTOMER_SCOPE
from shelfscope.operators import members
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.sources.tables import Tables
from shelfscope.streaming import incremental, io
from tests.golden import write_golden


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


class _State:
    """Stands in for Spark's state of one key."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    with io.state_settings(spark):
        assert spark.conf.get(setting).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(setting, None) is None
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(setting, own)
    try:
        with io.state_settings(spark):
            assert spark.conf.get(setting) == own
        assert spark.conf.get(setting) == own
    finally:
        spark.conf.unset(setting)


def test_incremental_features_equal_batch_with_replays_and_late_rows(spark, scratch):
    folder = write_golden(spark, f"{scratch}/golden")
    tables = Tables(spark, folder)
    state = f"{scratch}/state"
    days = incremental.window_days(CUSTOMER_SCOPE)
    for day in reversed(days):
        incremental.fold_day(spark, tables, state, day, arrived_by=f"{day} 00:00:00")
    for day in days:
        incremental.fold_day(spark, tables, state, day)
    assert not incremental.fold_day(spark, tables, state, days[0])  # replay
    got = incremental.current_features(spark, tables, state)
    want = members.customer_features(tables, CUSTOMER_SCOPE).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_deliveries_merge_in_any_order_and_after_a_stop(spark, scratch, sf001):
    tables, state = Tables(spark, sf001), f"{scratch}/state"
    day = incremental.window_days(CUSTOMER_SCOPE)[2]
    evening = f"{day} 18:00:00"
    early, late = (incremental.day_tables(tables, day, **when)
                   for when in ({"arrived_by": evening}, {"arrived_after": evening}))
    assert incremental.fold(spark, late, state, day)  # holds nothing but the late rows
    # A stop after the facts were written leaves a folder that the log doesn't name.
    incremental._day_facts(early, CUSTOMER_SCOPE).write.parquet(f"{state}/facts/fold=stopped")
    assert incremental.fold(spark, early, state, day)
    merged = sorted(incremental.current_features(spark, tables, state).collect())
    assert incremental.fold_day(spark, tables, state, day)
    assert not incremental.fold(spark, early, state, day)  # an older delivery again
    assert sorted(incremental.current_features(spark, tables, state).collect()) == merged
    incremental.compact(spark, state)
    assert not incremental.fold(spark, late, state, day)   # still known as a replay
    assert sorted(incremental.current_features(spark, tables, state).collect()) == merged
    assert incremental.fold_day(spark, tables, state, incremental.window_days(CUSTOMER_SCOPE)[3])
    two_days = sorted(incremental.current_features(spark, tables, state).collect())
    incremental.compact(spark, state)
    assert sorted(incremental.current_features(spark, tables, state).collect()) == two_days != merged
    whole = f"{scratch}/whole"
    incremental.fold_day(spark, tables, whole, day)
    assert sorted(incremental.current_features(spark, tables, whole).collect()) == merged
    assert sum(r.pv for r in merged) > 0 and sum(r.trx_all for r in merged) > 0


def test_compacted_log_reads_the_same(spark, scratch):
    path = os.path.join(scratch, "log")
    schema = StructType.fromDDL("k long, v long")
    write, expected = io.changelog_writer(path), {}
    snapshots = []
    for batch in range(6):
        rows = [(k, 10 * batch + k) for k in range(batch % 3 + 1)]
        expected.update(rows)
        write(spark.createDataFrame(rows, schema), batch)
        snapshots.append(io.compact(spark, path, ["k"], schema))
        # A snapshot that a stop left unlisted changes nothing.
        spark.createDataFrame([(0, -1, 99)], "k long, v long, batch_id long").write.mode("append").parquet(f"{path}/snapshot-stopped")
        assert {r.k: r.v for r in io.read_latest(spark, path, ["k"], ["v"], schema).collect()} == expected
    assert snapshots[0] and not all(snapshots)
