"""Purchase propensity: which member traits go with buying the target category.

The 49 inputs are the member feature table (minus id and label) and the
per-category receipt counts, joined on user_id. About a quarter of members
are held out by a hash of the seed and user_id, so the split depends on
nothing but those two and is the same under any partitioning. The forest is
an MLlib pipeline fitted on the cached training rows; only the fitted trees
and the 49 importances come back to the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import (
    CATEGORIES, FOREST_MAX_DEPTH, FOREST_MAX_MEMORY_MB, FOREST_NODE_IDS, FOREST_SEED, FOREST_TREES,
    TEST_SHARE, category_column,
)
from shelfscope.operators.members import CUSTOMER_FEATURE_COLUMNS
from shelfscope.plans.workspace import cached

MEMBER_TRAITS = tuple(c for c in CUSTOMER_FEATURE_COLUMNS
                      if c not in ("user_id", "buy_or_not", "amount_per_trx"))
MODEL_FEATURES = (*MEMBER_TRAITS, *(category_column(c) for c in CATEGORIES), "amount_per_trx")
_SPLIT_BUCKETS = 10_000
#: Parts of a forest draw their samples from seeds this far apart; each task adds its number to the seed.
_SEED_STEP = 1_000_003


def model_inputs(features: DataFrame, category_receipts: DataFrame) -> DataFrame:
    """user_id, the 49 inputs (NULL tenure as 0) and the label, one row per member."""
    joined = features.join(category_receipts, "user_id", "inner")
    return joined.select(
        "user_id",
        *[(F.coalesce(F.col(c), F.lit(0)) if c == "member_days" else F.col(c)).alias(c)
          for c in MODEL_FEATURES],
        "buy_or_not")


def holdout_split(members: DataFrame, seed: int = FOREST_SEED,
                  test_share: float = TEST_SHARE) -> DataFrame:
    """Adds is_test: true for about `test_share` of members, chosen by a hash
    of (seed, user_id) and so independent of label, order and partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(_SPLIT_BUCKETS))
    return members.withColumn("is_test", bucket < int(round(test_share * _SPLIT_BUCKETS)))


def forest_pipeline(trees: int = FOREST_TREES, seed: int = FOREST_SEED,
                    max_depth: int = FOREST_MAX_DEPTH,
                    inputs: tuple[str, ...] = MODEL_FEATURES) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, seed=seed,
        maxDepth=max_depth, featureSubsetStrategy="sqrt", impurity="gini",
        maxMemoryInMB=FOREST_MAX_MEMORY_MB, cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED, **params) -> PipelineModel:
    """Fit the forest. Tree building makes one pass over the training rows per
    tree level, so the rows are first spread over all tasks by user_id. The
    partitions, and with them the trees, then depend on the data and the
    session's shuffle partitions and cores alone.

    In each pass the fit keeps the node of every row in every tree. With many
    rows the trees are therefore grown in several parts, one stage of the
    model each, so that these nodes stay in memory."""
    assembler = forest_pipeline(**params).getStages()[0]
    labelled = spread_by_member(train.withColumn("label", F.col("buy_or_not").cast("double")))
    with cached(assembler.transform(labelled).select("label", "features")) as rows:
        parts = min(trees, 1 + trees * rows.count() // FOREST_NODE_IDS)
        forests = []
        for part in range(parts):
            forest = forest_pipeline(trees * (part + 1) // parts - trees * part // parts, seed + part * _SEED_STEP,
                                     **params).getStages()[-1]
            if part:
                forest.setRawPredictionCol(f"rawPrediction_{part}").setProbabilityCol(f"probability_{part}")
                forest.setPredictionCol(f"prediction_{part}")
            forests.append(forest.fit(rows))
    return PipelineModel([assembler, *forests])


def spread_by_member(rows: DataFrame, rows_each: int = 1) -> DataFrame:
    """Deal rows by user_id to at most two tasks a core, or to as many as get `rows_each` of them.

    In each pass of a tree fit, every task sends the split statistics of all
    nodes. More tasks would send more of them and end no sooner.
    """
    spark = rows.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    if rows_each > 1:
        partitions = min(partitions, 1 + rows.count() // rows_each)
    return rows.repartition(partitions, "user_id").sortWithinPartitions("user_id")


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """(user_id, probability of the label 1, predicted label) per member."""
    forests = model.stages[1:]
    trees = sum(forest.getNumTrees for forest in forests)
    probability = reduce(add, [vector_to_array(forest.getProbabilityCol())[1] * (forest.getNumTrees / trees) for forest in forests])
    return model.transform(inputs).select("user_id", probability.alias("probability"),
                                          (probability > 0.5).cast("int").alias("prediction"))


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance, rank): impurity importances, rank 1 the largest,
    ties by feature name."""
    values = sum(forest.getNumTrees * forest.featureImportances.toArray() for forest in model.stages[1:])
    values = values / (values.sum() or 1)
    rows = [(name, float(v)) for name, v in zip(MODEL_FEATURES, values)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def accuracy(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: held-out rows and the share predicted correctly."""
    joined = scored.join(labels.select("user_id", "buy_or_not"), "user_id", "inner")
    return joined.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("buy_or_not")).cast("double"))
                      .alias("accuracy"))


def confusion_matrix(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Held-out members per (label, prediction), all four pairs present."""
    joined = scored.join(labels.select("user_id", "buy_or_not"), "user_id", "inner")
    counts = joined.agg(*[
        F.sum(F.when((F.col("buy_or_not") == a) & (F.col("prediction") == b), 1).otherwise(0))
        .cast("long").alias(f"n_{a}_{b}") for a in (0, 1) for b in (0, 1)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                 F.col(f"n_{a}_{b}").alias("members"))
        for a in (0, 1) for b in (0, 1)])).alias("c")).select("c.*")


def feature_label_correlation(inputs: DataFrame) -> DataFrame:
    """Pearson correlation of each model input with the label over all
    members; NULL when either side is constant."""
    y = F.col("buy_or_not").cast("double")
    aggs = []
    for c in MODEL_FEATURES:
        x = F.col(c).cast("double")
        # covariance over the product of deviations; a zero deviation gives NULL
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
                    .alias(c))
    row = inputs.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("correlation"))
        for c in MODEL_FEATURES])).alias("r")).select("r.*")


def buyer_feature_means(features: DataFrame) -> DataFrame:
    """Mean of each member trait for buyers and non-buyers; NULL values skipped."""
    traits = [c for c in CUSTOMER_FEATURE_COLUMNS if c not in ("user_id", "buy_or_not")]
    per_label = (features.groupBy("buy_or_not")
                 .agg(F.count(F.lit(1)).alias("members"),
                      *[F.avg(F.col(c).cast("double")).alias(c) for c in traits]))
    labels = features.sparkSession.createDataFrame([(0,), (1,)], "buy_or_not int")
    per_label = labels.join(per_label, "buy_or_not", "left")
    return per_label.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("buy_or_not").alias("buy_or_not"),
                 F.coalesce(F.col("members"), F.lit(0).cast("long")).alias("members"),
                 F.col(c).alias("mean"))
        for c in traits])).alias("r")).select("r.*")
