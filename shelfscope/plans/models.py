"""Model jobs: the purchase-propensity forest and the product segmentation.

A fit is expensive, so each session fits a model once per parameters and state
of the data folder's files, and every job that reads it (scores, accuracy, confusion
matrix, reload check; clusters, sizes, silhouette, map) shares that fit.
Model inputs are written to the shared folder and read back before fitting,
which cuts their lineage; the read-back copy is cached for the iterations.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import (
    CUSTOMER_SCOPE, FOREST_MAX_DEPTH, FOREST_SEED, FOREST_TREES, KMEANS_K, KMEANS_SEED,
    PRODUCT_SCOPE, TEST_SHARE, Scope,
)
from shelfscope.ml import propensity as P
from shelfscope.ml import segmentation as S
from shelfscope.operators import members, products
from shelfscope.operators.sales import receipt_products, scoped_lines
from shelfscope.operators.silhouette import (
    euclidean_silhouette_points, group_silhouettes, mean_silhouette, squared_silhouette_points,
)
from shelfscope.plans.workspace import cached, fresh_path, save
from shelfscope.sources.tables import Tables, data_version

_LOCK = Lock()
_FORESTS: dict[tuple, "ForestRun"] = {}
_SEGMENTS: dict[tuple, "SegmentationRun"] = {}


def _key(spark: SparkSession, source: str, *params) -> tuple:
    return (spark.sparkContext.applicationId, source, data_version(spark, source), *params)


def _drop_outdated(runs: dict[tuple, "ForestRun | SegmentationRun"], key: tuple) -> None:
    """Release runs of the same folder whose data has changed since."""
    for old in [k for k in runs if k[:2] == key[:2] and k[2] != key[2]]:
        runs.pop(old).release()


# ---------------------------------------------------------------- propensity

@dataclass
class ForestRun:
    inputs: DataFrame          # user_id, 49 inputs, buy_or_not, is_test (cached)
    model: PipelineModel
    model_path: str

    def release(self) -> None:
        self.inputs.unpersist()


def member_model_inputs(spark: SparkSession, source: str,
                        scope: Scope = CUSTOMER_SCOPE, seed: int = FOREST_SEED,
                        test_share: float = TEST_SHARE) -> DataFrame:
    """Written model inputs with the holdout flag, one row per member."""
    tables = Tables(spark, source)
    with cached(receipt_products(scoped_lines(tables, scope))) as rp:
        inputs = P.model_inputs(members.customer_features(tables, scope, rp),
                                members.member_category_receipts(tables, scope, rp=rp))
        return save(spark, P.holdout_split(inputs, seed, test_share), "member_model_inputs")


def forest_run(spark: SparkSession, source: str, scope: Scope = CUSTOMER_SCOPE,
               trees: int = FOREST_TREES, seed: int = FOREST_SEED,
               max_depth: int = FOREST_MAX_DEPTH) -> ForestRun:
    """Fit (once per session and parameters) and save the purchase forest."""
    key = _key(spark, source, scope, trees, seed, max_depth)
    with _LOCK:
        if key not in _FORESTS:
            _drop_outdated(_FORESTS, key)
            inputs = member_model_inputs(spark, source, scope, seed).persist()
            model = P.fit_forest(inputs.where(~F.col("is_test")), trees=trees, seed=seed,
                                 max_depth=max_depth)
            path = fresh_path(spark, "propensity_model")
            model.write().save(path)
            _FORESTS[key] = ForestRun(inputs, model, path)
        return _FORESTS[key]


def purchase_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Fits and saves the forest, writes the holdout accuracy and returns the
    written ranked importances of the 49 inputs."""
    run = forest_run(spark, source)
    save(spark, propensity_accuracy(spark, source), "propensity_accuracy")
    return save(spark, P.importances(spark, run.model), "purchase_drivers")


def propensity_scores(spark: SparkSession, source: str) -> DataFrame:
    run = forest_run(spark, source)
    return P.score(run.model, run.inputs)


def _holdout_scores(run: ForestRun) -> DataFrame:
    return P.score(run.model, run.inputs.where(F.col("is_test")))


def propensity_accuracy(spark: SparkSession, source: str) -> DataFrame:
    run = forest_run(spark, source)
    return P.accuracy(_holdout_scores(run), run.inputs)


def propensity_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    run = forest_run(spark, source)
    return P.confusion_matrix(_holdout_scores(run), run.inputs)


def propensity_model_reload(spark: SparkSession, source: str) -> DataFrame:
    """Scores every member with the forest loaded back from storage."""
    run = forest_run(spark, source)
    return P.score(PipelineModel.load(run.model_path), run.inputs)


def holdout_split(spark: SparkSession, source: str, seed: int = FOREST_SEED,
                  test_share: float = TEST_SHARE) -> DataFrame:
    users = members.unique_members(Tables(spark, source).user_tags).select("user_id")
    return P.holdout_split(users, seed, test_share)


def feature_label_correlation(spark: SparkSession, source: str,
                              scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    tables = Tables(spark, source)
    rp = save(spark, receipt_products(scoped_lines(tables, scope)), "receipt_products")
    inputs = P.model_inputs(members.customer_features(tables, scope, rp),
                            members.member_category_receipts(tables, scope, rp=rp))
    return P.feature_label_correlation(inputs)


def buyer_feature_means(spark: SparkSession, source: str,
                        scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return P.buyer_feature_means(members.customer_features(Tables(spark, source), scope))


# -------------------------------------------------------------- segmentation

class SegmentationRun:
    """The cached product inputs of one data folder and parameters, with the
    k-means fit, its assignment and the PCA projection made on first use, so
    a job that needs only the map never fits the clustering."""

    def __init__(self, features: DataFrame, k: int, seed: int):
        self.features = features   # product_id + 16 inputs (cached)
        self._k, self._seed = k, seed
        self._lock = Lock()
        self._model: KMeansModel | None = None
        self._assignment: DataFrame | None = None
        self._projection: S.Projection | None = None

    @property
    def model(self) -> KMeansModel:
        with self._lock:
            if self._model is None:
                self._model = S.fit_kmeans(self.features, k=self._k, seed=self._seed)
            return self._model

    @property
    def assignment(self) -> DataFrame:
        """product_id, cluster (cached)."""
        model = self.model
        with self._lock:
            if self._assignment is None:
                self._assignment = S.assign_clusters(model, self.features).persist()
            return self._assignment

    @property
    def projection(self) -> S.Projection:
        with self._lock:
            if self._projection is None:
                self._projection = S.fit_projection(self.features)
            return self._projection

    def release(self) -> None:
        self.features.unpersist()
        if self._assignment is not None:
            self._assignment.unpersist()


def product_features(spark: SparkSession, source: str,
                     scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Writes the 16 model inputs per sold product of the target category."""
    tables = Tables(spark, source)
    with cached(products.scoped_receipt_products(tables, scope, scope.category)) as rp, \
            cached(products.product_profile(tables, scope, rp)) as profile:
        return save(spark, S.product_features(profile), "product_features")


def segmentation_run(spark: SparkSession, source: str, scope: Scope = PRODUCT_SCOPE,
                     k: int = KMEANS_K, seed: int = KMEANS_SEED) -> SegmentationRun:
    key = _key(spark, source, scope, k, seed)
    with _LOCK:
        if key not in _SEGMENTS:
            _drop_outdated(_SEGMENTS, key)
            features = product_features(spark, source, scope).persist()
            _SEGMENTS[key] = SegmentationRun(features, k, seed)
        return _SEGMENTS[key]


def product_kmeans(spark: SparkSession, source: str) -> DataFrame:
    return segmentation_run(spark, source).assignment


def cluster_sizes(spark: SparkSession, source: str) -> DataFrame:
    return S.cluster_sizes(segmentation_run(spark, source).assignment)


def _cluster_silhouette(run: SegmentationRun) -> DataFrame:
    points = run.features.join(run.assignment, "product_id", "inner")
    scores = euclidean_silhouette_points(points, "product_id", "cluster", list(S.FEATURES))
    return mean_silhouette(scores)


def product_cluster_silhouette(spark: SparkSession, source: str) -> DataFrame:
    return _cluster_silhouette(segmentation_run(spark, source))


def kmeans_k_selection(spark: SparkSession, source: str, ks: range = range(2, 9)) -> DataFrame:
    """Cost and Euclidean silhouette of a settled clustering for each k."""
    features = segmentation_run(spark, source).features
    rows = None
    for k in ks:
        model = S.fit_kmeans(features, k=k)
        points = features.join(S.assign_clusters(model, features), "product_id", "inner")
        scores = euclidean_silhouette_points(points, "product_id", "cluster", list(S.FEATURES))
        row = (scores.join(S.centre_distances(model, points), "product_id", "inner")
               .agg(F.sum("sq_dist").alias("cost"), F.avg("score").alias("silhouette"))
               .select(F.lit(k).alias("k"), "cost", "silhouette"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def pca_projection(spark: SparkSession, source: str) -> DataFrame:
    run = segmentation_run(spark, source)
    return S.project(run.projection, run.features)


def explained_variance(spark: SparkSession, source: str) -> DataFrame:
    run = segmentation_run(spark, source)
    return S.explained_variance(spark, run.projection)


def named_product_map(spark: SparkSession, source: str) -> DataFrame:
    return S.name_points(pca_projection(spark, source), Tables(spark, source).products)


def product_segmentation(spark: SparkSession, source: str) -> DataFrame:
    """Profiles, clusters and maps the target category's products; writes the
    cluster sizes, the clustering's silhouette, the explained variance and
    the product map, and returns the map."""
    run = segmentation_run(spark, source)
    save(spark, S.cluster_sizes(run.assignment), "cluster_sizes")
    save(spark, _cluster_silhouette(run), "product_cluster_silhouette")
    save(spark, S.explained_variance(spark, run.projection), "explained_variance")
    coords = S.project(run.projection, run.features)
    product_map = (run.assignment.join(coords, "product_id", "inner")
                   .select("product_id", "cluster", "pca_x1", "pca_x2"))
    return save(spark, product_map, "product_map")


def _class_points(spark: SparkSession, source: str, scope: Scope) -> DataFrame:
    """Written model inputs with medium_pid for every sold product of every class."""
    tables = Tables(spark, source)
    with cached(products.scoped_receipt_products(tables, scope, None)) as rp, \
            cached(products.class_product_profile(tables, scope, None, rp)) as profile:
        return save(spark, S.product_features(profile, keep=("medium_pid",)),
                    "class_product_features")


def category_separation_silhouette(spark: SparkSession, source: str,
                                   scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    points = _class_points(spark, source, scope)
    scores = euclidean_silhouette_points(points, "product_id", "medium_pid", list(S.FEATURES))
    return group_silhouettes(scores, "medium_pid")


def category_silhouette_squared(spark: SparkSession, source: str,
                                scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    points = _class_points(spark, source, scope)
    return mean_silhouette(squared_silhouette_points(points, "product_id", "medium_pid",
                                                     list(S.FEATURES)))


def clear_fitted() -> None:
    """Forget the fitted models of this process, releasing their cached inputs."""
    with _LOCK:
        for run in [*_FORESTS.values(), *_SEGMENTS.values()]:
            run.release()
        _FORESTS.clear()
        _SEGMENTS.clear()
