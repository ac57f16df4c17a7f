"""The model jobs from raw tables to results, checked with numpy on their written inputs."""

import numpy as np
import pytest

from shelfscope.ml import propensity, segmentation
from shelfscope.plans import models


def test_product_map_is_the_principal_plane(spark, sf001):
    rows = models.product_features(spark, sf001).orderBy("product_id").collect()
    x = np.array([[float(r[c]) for c in segmentation.FEATURES] for r in rows])
    x -= x.mean(axis=0)
    _, spread, axes = np.linalg.svd(x, full_matrices=False)
    named = {r.product_id: r for r in models.named_product_map(spark, sf001).collect()}
    clustered = {r.product_id: r for r in models.product_segmentation(spark, sf001).collect()}
    assert set(named) == set(clustered) == {r.product_id for r in rows}
    assert len({r.cluster for r in clustered.values()}) == 4
    for n, column in enumerate(("pca_x1", "pca_x2")):
        got = np.array([named[r.product_id][column] for r in rows])
        assert np.allclose(np.abs(got), np.abs(x @ axes[n]), atol=1e-6 * np.abs(x).max())
        assert np.allclose(got, [clustered[r.product_id][column] for r in rows])
    ratios = [r.ratio for r in models.explained_variance(spark, sf001).orderBy("component").collect()]
    assert ratios == pytest.approx((spread ** 2 / (spread ** 2).sum())[:2].tolist(), abs=1e-9)


def test_one_product_has_a_map_without_variance(spark):
    one = spark.createDataFrame([(1, *[2.0] * len(segmentation.FEATURES))], ["product_id", *segmentation.FEATURES])
    fitted = segmentation.fit_projection(one)
    assert segmentation.project(fitted, one).first()[:] == (1, 0.0, 0.0)
    assert [r.ratio for r in segmentation.explained_variance(spark, fitted).collect()] == [None, None]


def test_correlations_and_means_against_numpy(spark, sf001):
    inputs = models.member_model_inputs(spark, sf001).toPandas()
    label = inputs["buy_or_not"].to_numpy(dtype=float)
    found = {r.feature: r.correlation for r in models.feature_label_correlation(spark, sf001).collect()}
    assert set(found) == set(propensity.MODEL_FEATURES)
    for name, value in found.items():
        trait = inputs[name].to_numpy(dtype=float)
        if trait.std() == 0:
            assert value is None
        else:
            assert value == pytest.approx(np.corrcoef(trait, label)[0, 1], abs=1e-9)
    means = {(r.feature, r.buy_or_not): r for r in models.buyer_feature_means(spark, sf001).collect()}
    for buys in (0, 1):
        assert means["pv", buys].members == (label == buys).sum()
        assert means["pv", buys].mean == pytest.approx(inputs["pv"][label == buys].astype(float).mean())


def test_purchase_drivers_rank_all_traits(spark, sf001):
    ranked = models.purchase_drivers(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 50))
    assert sum(r.importance for r in ranked) == pytest.approx(1)
    assert models.propensity_accuracy(spark, sf001).first().accuracy > 0.9
