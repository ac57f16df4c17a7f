import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfscope.ml import propensity as P
from shelfscope.ml import segmentation as S
from shelfscope.operators.silhouette import (
    euclidean_silhouette_points, mean_silhouette, squared_silhouette_points,
)


def _planted_members(spark, n=400, seed=7):
    """Made-up members: one trait (pv) decides the label, the rest is noise."""
    rng = np.random.default_rng(seed)
    signal = rng.random(n)
    rows = []
    for i in range(n):
        values = {c: float(rng.integers(0, 3)) for c in P.MODEL_FEATURES}
        values["pv"] = float(signal[i])
        values["f_male"] = 1.0  # constant: must get importance 0
        rows.append((i + 1, *[values[c] for c in P.MODEL_FEATURES], int(signal[i] > 0.5)))
    cols = ["user_id", *P.MODEL_FEATURES, "buy_or_not"]
    return spark.createDataFrame(rows, cols)


def test_fit_uses_no_more_tasks_than_cores_can_use(spark):
    """Each task of a fit sends statistics of every tree node."""
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for shuffles, tasks in ((10 * cores, 2 * cores), (cores, cores)):
            spark.conf.set("spark.sql.shuffle.partitions", shuffles)
            assert P.spread_by_member(spark.range(100).toDF("user_id")).rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forest_finds_planted_signal_and_reloads(spark, scratch):
    members = P.holdout_split(_planted_members(spark), seed=1234)
    train, test = members.where(~F.col("is_test")), members.where(F.col("is_test"))
    model = P.fit_forest(train, trees=30, seed=1234, max_depth=6)
    ranked = P.importances(spark, model).collect()
    assert ranked[0].feature == "pv"
    assert sum(r.importance for r in ranked) == pytest.approx(1.0, abs=1e-6)
    assert all(r.importance >= 0 for r in ranked)
    assert {r.feature: r.importance for r in ranked}["f_male"] == 0.0
    assert [r.rank for r in ranked] == list(range(1, len(P.MODEL_FEATURES) + 1))
    scored = P.score(model, test)
    acc = P.accuracy(scored, members).first()
    assert acc.accuracy > 0.9
    matrix = {(r.label, r.prediction): r.members for r in P.confusion_matrix(scored, members).collect()}
    assert len(matrix) == 4 and sum(matrix.values()) == acc.test_rows
    path = f"{scratch}/model"
    model.write().save(path)
    again = P.score(PipelineModel.load(path), members).collect()
    assert sorted(again) == sorted(P.score(model, members).collect())


def test_large_forest_grows_in_parts(spark, scratch, monkeypatch):
    """No fit keeps more tree nodes of rows than allowed, and all parts count alike in scores and importances."""
    members = _planted_members(spark, n=200).persist()
    monkeypatch.setattr(P, "FOREST_NODE_IDS", 2000)
    model = P.fit_forest(members, trees=25, seed=1234, max_depth=4)
    forests = model.stages[1:]
    assert sum(f.getNumTrees for f in forests) == 25 and all(200 * f.getNumTrees <= 2000 for f in forests)
    assert len({tree.toDebugString.split("\n", 1)[1] for f in forests for tree in f.trees}) > 20  # parts are not copies
    whole = model.transform(members).select("user_id", *[f.getProbabilityCol() for f in forests]).collect()
    expected = {r.user_id: sum(f.getNumTrees * v[1] for f, v in zip(forests, r[1:])) / 25 for r in whole}
    scored = P.score(model, members).collect()
    assert {r.user_id: r.probability for r in scored} == pytest.approx(expected)
    assert all(r.prediction == (r.probability > 0.5) for r in scored)
    ranked = P.importances(spark, model).collect()
    assert ranked[0].feature == "pv" and sum(r.importance for r in ranked) == pytest.approx(1)
    model.write().save(f"{scratch}/parts")
    assert sorted(P.score(PipelineModel.load(f"{scratch}/parts"), members).collect()) == sorted(scored)


def test_forest_settings():
    forest = P.forest_pipeline().getStages()[-1]
    assert forest.getNumTrees() == 200
    assert forest.getFeatureSubsetStrategy() == "sqrt"
    assert forest.getImpurity() == "gini"
    # a pass over the rows may spend 1 GB on split statistics, and node ids
    # are cached so rows are not re-routed through every tree each pass
    assert forest.getMaxMemoryInMB() == 1024
    assert forest.getCacheNodeIds()
    assert forest.getCheckpointInterval() == 10


def test_holdout_split_is_stable_and_about_a_quarter(spark):
    users = spark.range(1, 20001).withColumnRenamed("id", "user_id")
    a = P.holdout_split(users, seed=1234)
    b = P.holdout_split(users.repartition(7), seed=1234)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("is_test").count() / 20000
    assert abs(share - 0.25) < 0.02


def _planted_products(spark, per_group=25, seed=3):
    """Made-up products in four well separated groups of 16 features."""
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    for g in range(4):
        centre = np.zeros(16)
        centre[g * 4:(g + 1) * 4] = 5.0
        for i in range(per_group):
            pid = g * 1000 + i
            rows.append((pid, *map(float, centre + rng.normal(0, 0.1, 16))))
            truth[pid] = g
    return spark.createDataFrame(rows, ["product_id", *S.FEATURES]), truth


def test_kmeans_recovers_planted_groups_and_is_settled(spark):
    features, truth = _planted_products(spark)
    model = S.fit_kmeans(features, k=4, seed=0)
    assigned = {r.product_id: r.cluster for r in S.assign_clusters(model, features).collect()}
    mapping = {}
    for pid, g in truth.items():
        mapping.setdefault(g, set()).add(assigned[pid])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 4
    pts = np.array([[r[c] for c in S.FEATURES] for r in features.orderBy("product_id").collect()])
    ids = [r.product_id for r in features.orderBy("product_id").collect()]
    labels = np.array([assigned[i] for i in ids])
    centres = np.array(model.clusterCenters())
    for j in range(4):
        assert np.allclose(centres[j], pts[labels == j].mean(axis=0))
    dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(dist[np.arange(len(pts)), labels] <= dist.min(axis=1) + 1e-12)
    sizes = S.cluster_sizes(S.assign_clusters(model, features)).collect()
    assert [r.products for r in sizes] == [25, 25, 25, 25]


def test_pca_matches_numpy_svd(spark):
    features, _ = _planted_products(spark)
    rows = features.orderBy("product_id").collect()
    x = np.array([[r[c] for c in S.FEATURES] for r in rows])
    centred = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ vt[:2].T
    projection = S.fit_projection(features)
    got = S.project(projection, features).orderBy("product_id").collect()
    coords = np.array([[r.pca_x1, r.pca_x2] for r in got])
    for j in range(2):
        sign = np.sign(coords[:, j] @ expected[:, j])
        assert np.allclose(coords[:, j], sign * expected[:, j], atol=1e-8)
    ratios = s ** 2 / (s ** 2).sum()
    assert projection.ratios[0] == pytest.approx(ratios[0])
    assert projection.ratios[1] == pytest.approx(ratios[1])
    assert abs(np.corrcoef(coords[:, 0], coords[:, 1])[0, 1]) < 1e-8
    assert np.allclose(coords.mean(axis=0), 0, atol=1e-9)


SIX = [(1, 1., 0., 2., 0), (2, 2., 1., 2., 0), (3, 3., 0., 1., 0),
       (4, 6., 5., 4., 1), (5, 7., 7., 3., 1), (6, 9., 6., 6., 1)]


def test_silhouettes_on_six_points(spark):
    df = spark.createDataFrame(SIX, "pid long, x1 double, x2 double, x3 double, cluster int")
    f = ["x1", "x2", "x3"]
    euclid = mean_silhouette(euclidean_silhouette_points(df, "pid", "cluster", f)).first()[0]
    small_blocks = mean_silhouette(euclidean_silhouette_points(
        df, "pid", "cluster", f, block_size=2)).first()[0]
    squared = mean_silhouette(squared_silhouette_points(df, "pid", "cluster", f)).first()[0]
    assert euclid == pytest.approx(0.692170, abs=1e-6)
    assert small_blocks == pytest.approx(euclid, abs=1e-12)
    assert squared == pytest.approx(0.893208, abs=1e-6)


def test_silhouette_against_brute_force_with_singletons(spark):
    rng = np.random.default_rng(11)
    x = rng.random((300, 4))
    g = rng.integers(0, 5, 300)
    g[0] = 9  # a group of one point
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    scores = []
    for i in range(len(x)):
        own = g == g[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, g == c].mean() for c in set(g) if c != g[i])
        scores.append((b - a) / max(a, b))
    df = spark.createDataFrame([(i, *map(float, x[i]), int(g[i])) for i in range(len(x))],
                               "pid long, a double, b double, c double, e double, grp int")
    got = mean_silhouette(euclidean_silhouette_points(df, "pid", "grp", list("abce"),
                                                      block_size=64)).first()[0]
    assert got == pytest.approx(np.mean(scores), abs=1e-12)
