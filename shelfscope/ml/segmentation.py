"""Product segmentation: model inputs, k-means, silhouette and a 2-D PCA map.

The feature table has one row per sold product, so it is bounded by the
catalogue; it is written once, read back and cached, and every model fits
on that cached copy. k-means and the PCA covariance run as MLlib jobs over
its partitions; only the fitted centres, the 16 x 2 component matrix and
the 16 feature means come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DAYPARTS, KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, PCA_COMPONENTS

FEATURES = (
    "shops_num", "per_male", "per_female", *(f"per_{name}" for name, _ in DAYPARTS),
    "per_weekday", "per_weekendday", "min_max_price", "f_sugar_no", "f_sugar_yes",
    "small_vol_tag_large", "small_vol_tag_small",
)

# Levels of the two tags, each becoming one 0/1 column; a NULL tag sets none.
TAG_LEVELS = (("f_sugar", ("no", "yes")), ("small_vol_tag", ("large", "small")))


def product_features(profile: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16 numeric model inputs per product of a product profile, after
    product_id and any `keep` columns.

    shops_num is divided by its largest value over all rows (a scalar
    subquery), shares are copied, a missing price ratio becomes 0 and the tags
    become one-hot columns. No column is NULL.
    """
    top = profile.select(F.max("shops_num")).scalar()
    copied = [F.col(c).cast("double").alias(c) for c in FEATURES[1:11]]
    onehot = [F.when(F.col(tag) == level, 1.0).otherwise(0.0).alias(f"{tag}_{level}")
              for tag, levels in TAG_LEVELS for level in levels]
    return profile.select(
        "product_id", *keep,
        F.coalesce(F.try_divide(F.col("shops_num").cast("double"), top.cast("double")),
                   F.lit(0.0)).alias("shops_num"),
        *copied,
        F.coalesce(F.col("min_max_price"), F.lit(0.0)).alias("min_max_price"),
        *onehot)


def assemble(df: DataFrame, features=FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


class UnsettledClustering(RuntimeError):
    """Every fit was still moving or left a cluster empty."""


def fit_kmeans(features: DataFrame, k: int = KMEANS_K, seed: int = KMEANS_SEED,
               max_iter: int = KMEANS_MAX_ITER, attempts: int = 5,
               inputs: tuple[str, ...] = FEATURES) -> KMeansModel:
    """Euclidean k-means run to a settled clustering (tolerance 0: stop only
    when no centre moves). A fit that has not settled after `max_iter` rounds,
    or leaves a cluster empty although there are at least k distinct points, is
    repeated with the next seed; if none of `attempts` fits will do, this fails."""
    data = assemble(features, inputs)
    distinct_points = None
    for attempt in range(attempts):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=0.0,
                       featuresCol="features", predictionCol="cluster").fit(data)
        if model.summary.numIter >= max_iter:
            continue
        used = model.summary.clusterSizes
        if sum(1 for size in used if size > 0) >= k:
            return model
        if distinct_points is None:
            distinct_points = features.select(*inputs).distinct().count()
        if distinct_points < k:
            return model
    raise UnsettledClustering(f"no settled clustering into {k} groups in {attempts} fits of {max_iter} rounds")


def assign_clusters(model: KMeansModel, features: DataFrame) -> DataFrame:
    """(product_id, cluster) for every product."""
    return (model.transform(assemble(features))
            .select("product_id", F.col("cluster").cast("int").alias("cluster")))


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Products per used cluster, largest first."""
    return (assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.desc("products"), F.asc("cluster")))


def centre_distances(model: KMeansModel, assigned: DataFrame) -> DataFrame:
    """(product_id, sq_dist): squared distance of each product to the centre
    of its cluster, as column arithmetic over the k fitted centres."""
    dist = None
    for j, centre in enumerate(model.clusterCenters()):
        d = sum(((F.col(c) - float(centre[i])) ** 2 for i, c in enumerate(FEATURES)),
                F.lit(0.0))
        dist = (F.when(F.col("cluster") == j, d) if dist is None
                else dist.when(F.col("cluster") == j, d))
    return assigned.select("product_id", dist.alias("sq_dist"))


@dataclass(frozen=True)
class Projection:
    """A fitted principal component map: feature means, unit components
    (one tuple of loadings per component), explained variance ratios and the
    summed sample variance of the features."""

    means: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    ratios: tuple[float | None, ...]
    total_variance: float | None


def fit_projection(features: DataFrame, k: int = PCA_COMPONENTS) -> Projection:
    """Principal components of the centred features.

    MLlib computes the covariance matrix as a distributed aggregate and
    returns its top eigenvectors and eigenvalue shares. Each component's sign
    is fixed by making its largest loading positive.
    """
    stats = features.agg(*[F.avg(c).alias(c) for c in FEATURES],
                         sum((F.variance(c) for c in FEATURES), F.lit(0.0)).alias("_total"))
    means_row = stats.first()
    means = tuple(float(means_row[c] or 0) for c in FEATURES)
    if not means_row["_total"]:
        # No spread, so no direction explains any: every point maps to the origin.
        axes = tuple(tuple(float(i == j) for i in range(len(FEATURES))) for j in range(k))
        return Projection(means, axes, (None,) * k, means_row["_total"])
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(assemble(features))
    pc = model.pc.toArray()
    components = []
    for j in range(k):
        col = pc[:, j]
        if col[abs(col).argmax()] < 0:
            col = -col
        components.append(tuple(float(v) for v in col))
    ratios = tuple(None if r != r else float(r) for r in model.explainedVariance.toArray())
    total = means_row["_total"]
    return Projection(means, tuple(components), ratios, None if total is None else float(total))


def project(projection: Projection, features: DataFrame) -> DataFrame:
    """(product_id, pca_x1, pca_x2): dot products of centred points with the
    components, as plain column arithmetic."""
    coords = []
    for j, comp in enumerate(projection.components):
        expr = sum(((F.col(c) - projection.means[i]) * comp[i] for i, c in enumerate(FEATURES)),
                   F.lit(0.0))
        coords.append(expr.alias(f"pca_x{j + 1}"))
    return features.select("product_id", *coords)


def explained_variance(spark: SparkSession, projection: Projection) -> DataFrame:
    """(component, ratio) for the fitted components; NULL ratios when all
    points are equal (zero total variance)."""
    total = projection.total_variance
    rows = [(j + 1, None if not total else r) for j, r in enumerate(projection.ratios)]
    return spark.createDataFrame(rows, "component int, ratio double")


def name_points(coords: DataFrame, products: DataFrame) -> DataFrame:
    """Map coordinates with the stored display names, matched by product_id."""
    return (coords.join(products.select("product_id", "friendly_name"), "product_id", "left")
            .select("product_id", "friendly_name", "pca_x1", "pca_x2"))
