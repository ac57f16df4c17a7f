"""Jobs that model members: forecasts, cross-validated propensity, value classes and recommendations."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import CUSTOMER_SCOPE, FOREST_TREES, KMEANS_K, PRODUCT_SCOPE, Scope
from shelfscope.ml import boosting, propensity, recommendations, value_classes
from shelfscope.operators import members
from shelfscope.operators.sales import receipt_products, scoped_lines
from shelfscope.plans.workspace import cached, fresh_path, save
from shelfscope.sources.tables import Tables


def period(first: date, after: date) -> Scope:
    """The member scope for whole days from `first` up to the day before `after`, seen from `after`."""
    last = date.fromordinal(after.toordinal() - 1)
    return replace(CUSTOMER_SCOPE, start=f"{first} 00:00:00", end=f"{last} 23:59:59", as_of=after)


#: A period to learn from, the one whose buyers it forecasts, and the one to forecast.
FORECAST_PERIODS = (period(date(2019, 6, 29), date(2019, 7, 10)), period(date(2019, 7, 10), date(2019, 7, 21)),
                    period(date(2019, 7, 21), date(2019, 8, 1)))


def propensity_gradient_boosting(spark: SparkSession, source: str) -> DataFrame:
    """Scores every member by boosted trees that never saw them; writes the measures of each fold."""
    inputs = period_inputs(spark, source)
    scored = save(spark, boosting.cross_validated(inputs), "propensity_gradient_boosting")
    save(spark, boosting.fold_metrics(scored), "gradient_boosting_folds")
    return scored


def period_inputs(spark: SparkSession, source: str, scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    """user_id, the purchase model's 49 inputs and buy_or_not of every member, written."""
    tables = Tables(spark, source)
    with cached(receipt_products(scoped_lines(tables, scope))) as rp:
        return save(spark, propensity.model_inputs(members.customer_features(tables, scope, rp),
                                                   members.member_category_receipts(tables, scope, rp=rp)),
                    "member_model_inputs")


def next_period_tea_buyers(spark: SparkSession, source: str,
                           periods: tuple[Scope, Scope, Scope] = FORECAST_PERIODS,
                           trees: int = FOREST_TREES) -> DataFrame:
    """Forecasts who buys in the last period from behaviour in the one before, and tells who did.

    The forest learns how one period's behaviour leads to the next period's
    purchases from the first two, so nothing of the last period reaches it.
    Saves the model and writes the forecast.
    """
    first, second = (period_inputs(spark, source, scope).withColumn("bought_before", F.col("buy_or_not"))
                     for scope in periods[:2])
    train = first.drop("buy_or_not").join(second.select("user_id", "buy_or_not"), "user_id")
    with cached(train) as rows:
        model = propensity.fit_forest(rows, trees=trees, inputs=(*propensity.MODEL_FEATURES, "bought_before"))
    model.write().save(fresh_path(spark, "next_period_model"))
    bought = members.customer_features(Tables(spark, source), periods[2]).select(
        "user_id", F.col("buy_or_not").alias("bought_next"))
    forecast = propensity.score(model, second).join(second.select("user_id", "bought_before"), "user_id").join(bought, "user_id")
    return save(spark, forecast.select("user_id", "probability", "bought_before", "bought_next"), "next_period_tea_buyers")


def member_rfm_classes(spark: SparkSession, source: str, scope: Scope = CUSTOMER_SCOPE, k: int = KMEANS_K) -> DataFrame:
    """Classes every member by how recently, often and much they bought; writes the medians of each cluster."""
    tables = Tables(spark, source)
    everyone = members.unique_members(tables.user_tags).select("user_id")
    values = value_classes.member_values(scoped_lines(tables, scope), scope.as_of)
    values = save(spark, values.join(everyone, "user_id", "left_semi"), "member_values")
    clustered = save(spark, value_classes.clustered(values, k), "member_value_clusters")
    medians = save(spark, value_classes.cluster_medians(clustered), "member_value_medians")
    return value_classes.classed(everyone, clustered, medians)


def member_product_recommendations(spark: SparkSession, source: str, scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Writes ten products for every buying member to try next, and how well such lists find hidden purchases."""
    bought = save(spark, recommendations.purchases(scoped_lines(Tables(spark, source), scope)), "member_purchases")
    save(spark, recommendations.recovery(bought), "recovered_purchases")
    return save(spark, recommendations.recommendations(bought), "member_product_recommendations")
