"""Members classed by recency, frequency and spend.

Buying members are clustered on the three measures. Each cluster is high or low
on a measure by its median, compared with the median of all clusters' medians.
"""

from __future__ import annotations

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.expressions import cents
from shelfscope.ml.segmentation import assemble, fit_kmeans

MEASURES = ("recency_days", "frequency", "spend_cents")

#: What the class job returns for recency, frequency and spend with its default scope.
MEMBER_VALUES_SQL = """
WITH sales AS (SELECT DISTINCT receipt_id, user_id, shop_id, receipt_timestamp FROM receipts
               WHERE user_id > 0 AND receipt_timestamp BETWEEN '2019-07-21 00:00:00' AND '2019-07-31 23:59:59'),
     spent AS (SELECT user_id, receipt_id, receipt_timestamp, discount_price * quantity AS amount
               FROM sales JOIN receipt_item USING (receipt_id) JOIN shops USING (shop_id) JOIN product_class USING (product_id)
               WHERE region_block_code = 'east' AND promotion_type = 0),
     members AS (SELECT user_id, date_diff('day', CAST(max(receipt_timestamp) AS DATE), DATE '2019-08-02') AS recency_days,
                        count(DISTINCT receipt_id) AS frequency, coalesce(sum(amount), 0) AS spend FROM spent GROUP BY user_id)
SELECT user_id, CAST(recency_days AS INTEGER) AS recency_days, coalesce(frequency, 0) AS frequency,
       CAST(coalesce(spend, 0) AS DECIMAL(20, 2)) AS spend
FROM (SELECT DISTINCT user_id FROM user_tags) LEFT JOIN members USING (user_id)
"""

_SCALED = tuple(f"{name}_scaled" for name in MEASURES)


def member_values(lines: DataFrame, as_of: date) -> DataFrame:
    """(user_id, recency_days, frequency, spend_cents) of every member with lines; a line without price or quantity adds 0."""
    spent = cents(F.col("discount_price")) * F.col("quantity")
    receipts = lines.groupBy("user_id", "receipt_id").agg(
        F.max("receipt_timestamp").alias("sold"), F.sum(spent).alias("spent"))
    return receipts.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max("sold").cast("date")).alias("recency_days"),
        F.count("*").alias("frequency"), F.coalesce(F.sum("spent"), F.lit(0)).alias("spend_cents"))


def clustered(values: DataFrame, k: int) -> DataFrame:
    """Adds the cluster of each member, by measures scaled to mean 0 and deviation 1, or 0 if constant.

    With no more than k different members, each kind is a cluster.
    """
    kinds = values.select(*MEASURES).distinct().limit(k + 1)
    if kinds.count() <= k:
        number = F.row_number().over(Window.orderBy(*MEASURES)) - 1
        return values.join(kinds.withColumn("cluster", number), list(MEASURES)).select(*values.columns, "cluster")
    stats = values.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    points = values.select("*", *[
        ((F.col(c) - stats[f"avg_{c}"]) / stats[f"stddev_pop_{c}"] if stats[f"stddev_pop_{c}"] else F.lit(0.0))
        .cast("double").alias(scaled) for c, scaled in zip(MEASURES, _SCALED)])
    with_points = assemble(points, _SCALED)
    model = fit_kmeans(points.persist(), k=k, inputs=_SCALED)
    points.unpersist()
    return model.transform(with_points).select(*values.columns, F.col("cluster").cast("int").alias("cluster"))


def cluster_medians(members: DataFrame) -> DataFrame:
    """(cluster, members, median of each measure); an even count takes the mean of the middle two."""
    return members.groupBy("cluster").agg(F.count("*").alias("members"), *[F.median(c).alias(c) for c in MEASURES])


def classed(everyone: DataFrame, members: DataFrame, medians: DataFrame) -> DataFrame:
    """Every member with measures, cluster and classes; without purchases only frequency and spend, both 0."""
    rows = medians.collect()  # one row for each cluster
    recent, frequent, high = (median([r[c] for r in rows]) if rows else 0.0 for c in MEASURES)
    flags = medians.select(
        "cluster", (F.col("recency_days") <= recent).cast("int").alias("f_recent"),
        (F.col("frequency") >= frequent).cast("int").alias("f_frequent"),
        (F.col("spend_cents") >= high).cast("int").alias("f_high_spend"))
    spend = (F.coalesce("spend_cents", F.lit(0)).cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return everyone.join(members.join(flags, "cluster"), "user_id", "left").select(
        "user_id", "recency_days", F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        spend.alias("spend"), "cluster", "f_recent", "f_frequent", "f_high_spend")
