"""Laws of the member models: no look ahead, no member scored by a model fitted on them, exact classes."""

import os
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.ml import boosting, recommendations, value_classes
from shelfscope.ml.propensity import MODEL_FEATURES
from shelfscope.plans import member_models
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.sources.tables import data_version, scan_table
from tests.helpers import assert_matches_sql, write_tables


def test_value_classes(spark, sf001):
    df = member_models.member_rfm_classes(spark, sf001)
    assert_matches_sql(df.select("user_id", "recency_days", "frequency", "spend"), sf001, value_classes.MEMBER_VALUES_SQL)
    rows = [r for r in df.collect() if r.frequency]
    assert all(r.cluster is None and r.f_recent is None for r in df.collect() if not r.frequency)

    # Nobody is nearer to another cluster's centre.
    x = np.array([[r.recency_days, r.frequency, float(r.spend)] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    cluster = np.array([r.cluster for r in rows])
    centres = np.array([x[cluster == k].mean(axis=0) for k in range(4)])
    far = np.linalg.norm(x[:, None] - centres, axis=2)
    assert (far[np.arange(len(x)), cluster] <= far.min(axis=1) + 1e-9).all()

    for measure, flag, sign in (("recency_days", "f_recent", -1), ("frequency", "f_frequent", 1), ("spend", "f_high_spend", 1)):
        own = defaultdict(list)
        for r in rows:
            own[r.cluster].append(r[measure])
        middle = {k: median(v) for k, v in own.items()}
        standard = median(middle.values())
        assert all(r[flag] == (sign * middle[r.cluster] >= sign * standard) for r in rows), measure


def test_value_classes_of_a_small_case(spark):
    """Two clusters far apart: ties and even counts take the mean of the middle two."""
    values = spark.createDataFrame([(1, 1, 9, 900), (2, 2, 9, 1000), (3, 10, 1, 100), (4, 10, 1, 100), (5, 10, 1, 101)],
                                   "user_id long, recency_days int, frequency long, spend_cents long")
    clustered = value_classes.clustered(values, 2).persist()
    everyone = spark.createDataFrame([(k,) for k in range(1, 7)], "user_id long")
    out = {r.user_id: r for r in value_classes.classed(everyone, clustered, value_classes.cluster_medians(clustered)).collect()}
    assert [tuple(out[k])[5:] for k in (1, 2)] == [(1, 1, 1)] * 2 and [tuple(out[k])[5:] for k in (3, 4, 5)] == [(0, 0, 0)] * 3
    assert tuple(out[6]) == (6, None, 0, 0, None, None, None, None)
    none = value_classes.clustered(values.limit(0), 2)
    assert value_classes.classed(everyone, none, value_classes.cluster_medians(none)).count() == 6
    same = value_classes.clustered(values.limit(1).union(values.limit(1)), 2)
    assert {r.cluster for r in same.collect()} == {0}


def model_rows(spark, members):
    """(user_id, buyer) pairs as model inputs whose first trait tells the label."""
    rows = spark.createDataFrame(members, "user_id long, buy_or_not int")
    return rows.select("user_id", *[(F.col("buy_or_not") if n == 0 else F.col("user_id") % (n + 1)).alias(name)
                                    for n, name in enumerate(MODEL_FEATURES)], "buy_or_not")


def test_no_member_is_scored_by_a_model_fitted_on_them(spark):
    inputs = model_rows(spark, [(k, int(k % 3 == 0)) for k in range(200)])
    first = {r.user_id: r for r in boosting.cross_validated(inputs, trees=3).collect()}
    assert len(first) == 200 and {r.fold for r in first.values()} == set(range(5))
    assert all(r.prediction == r.buy_or_not for r in first.values())
    own = [k for k, r in first.items() if r.fold == 2]
    turned = inputs.withColumn("buy_or_not", F.when(F.col("user_id").isin(own), 1 - F.col("buy_or_not"))
                               .otherwise(F.col("buy_or_not")))
    again = {r.user_id: r for r in boosting.cross_validated(turned, trees=3).collect()}
    assert all(again[k].probability == first[k].probability for k in own)
    assert any(again[k].probability != first[k].probability for k in first if k not in own)
    metrics = {r.fold: r for r in boosting.fold_metrics(boosting.cross_validated(turned, trees=3)).collect()}
    assert metrics[2].accuracy == 0 and metrics[2].f1 == 0


def test_models_of_all_folds_grow_in_the_same_passes(spark):
    """Boosting takes hundreds of passes, so more folds must not bring more of them."""
    inputs, jobs = model_rows(spark, [(k, int(k % 3 == 0)) for k in range(200)]), {}
    try:
        for folds in (2, 5):
            spark.sparkContext.setJobGroup(f"boosting-{folds}", "made up for the test")
            assert boosting.cross_validated(inputs, folds=folds, trees=2).count() == 200
            jobs[folds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{folds}"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 6 <= jobs[5] <= jobs[2] + 2


def test_one_label_is_predicted_if_there_is_no_other(spark):
    rows = boosting.cross_validated(model_rows(spark, [(k, 1) for k in range(40)]), trees=3).collect()
    assert {(r.probability, r.prediction) for r in rows} == {(1.0, 1)}
    assert boosting.cross_validated(model_rows(spark, [(1, 1)]).limit(0)).count() == 0


def test_forecast_sees_nothing_of_the_period_it_forecasts(spark, sf001, scratch):
    for name in SCHEMAS:
        table = scan_table(spark, sf001, name)
        for column in {"receipt_timestamp", "timestamp"} & set(table.columns):
            table = table.where(F.col(column) < F.lit("2019-07-21").cast("timestamp_ntz"))
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    whole, cut = (member_models.next_period_tea_buyers(spark, folder, trees=8).orderBy("user_id").collect()
                  for folder in (sf001, scratch))
    assert [(r.user_id, r.probability, r.bought_before) for r in whole] == [(r.user_id, r.probability, r.bought_before) for r in cut]
    assert sum(r.bought_next for r in whole) > 0 == sum(r.bought_next for r in cut)
    assert all(0 <= r.probability <= 1 for r in whole)


def test_recommendations(spark):
    """Members of two tastes, made up for the test; each lacks a few products of their own taste."""
    bought = [(10**12 + u, 10**11 + 2 * p + u % 2, 1 + p % 2) for u in range(60) for p in range(12) if (u * 7 + p) % 5]
    table = spark.createDataFrame(bought, "user_id long, product_id long, receipts long").persist()
    rows = recommendations.recommendations(table, top=15).collect()
    own = defaultdict(set)
    for user, product, _ in bought:
        own[user].add(product)
    lists = defaultdict(list)
    for r in sorted(rows):
        lists[r.user_id].append(r)
    assert set(lists) == set(own)
    for user, found in lists.items():
        assert [r.rank for r in found] == list(range(1, min(15, 24 - len(own[user])) + 1))
        assert len({r.product_id for r in found} - own[user]) == len(found)
        assert all((-a.score, a.product_id) < (-b.score, b.product_id) for a, b in zip(found, found[1:]))
        assert found[0].product_id % 2 == user % 2
    report = recommendations.recovery(table, top=3).first()
    assert report.members == 60 and report.recovered > report.expected_at_random
    assert recommendations.recommendations(table.limit(0)).count() == 0


def test_best_products_are_exact_in_one_pass(spark, monkeypatch):
    """Lists equal those of all scores, hold no more than was asked for, and one buyer of much costs no further pass."""
    monkeypatch.setattr(recommendations, "FIRST_PRODUCTS", 4)
    bought = [(u, p, 1.0 + (u + p) % 3) for u in range(70) for p in range(90) if (u * 31 + p * p) % (2 if u == 5 else 11) == 0]
    pairs = spark.createDataFrame(bought, "member int, product int, receipts float").persist()
    model = recommendations.fit_tastes(pairs)
    users, items = ({r.id: np.array(r.features) for r in side.collect()} for side in (model.userFactors, model.itemFactors))
    own = {(u, p) for u, p, _ in bought}
    for products in (recommendations.CELL_PRODUCTS, 40):
        monkeypatch.setattr(recommendations, "CELL_PRODUCTS", products)
        found = defaultdict(list)
        for r in recommendations.best_unbought(model, pairs, top=3).collect():
            found[r.member].append(r.score)
            assert (r.member, r.product) not in own and r.score == pytest.approx(users[r.member] @ items[r.product], abs=1e-5)
        assert set(found) == set(users)
        for user, scores in found.items():
            expected = sorted((users[user] @ items[p] for p in items if (user, p) not in own), reverse=True)[:3]
            assert sorted(scores, reverse=True)[:3] == pytest.approx(expected, abs=1e-5)
            assert len(scores) == 3 * (1 + len(items) // products)


def test_data_version_follows_files(spark, scratch):
    write_tables(spark, scratch, {name: [] for name in SCHEMAS})
    before = data_version(spark, scratch)
    assert data_version(spark, scratch) == before
    spark.createDataFrame([], SCHEMAS["shops"]).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "shops.parquet"))
    assert data_version(spark, scratch) != before
