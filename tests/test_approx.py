from pyspark.sql import functions as F

from shelfscope.config import PRODUCT_SCOPE
from shelfscope.operators import approx
from shelfscope.operators.sales import scoped_lines
from shelfscope.plans import batch
from shelfscope.sources.tables import Tables


def test_product_buyer_estimates_against_exact(spark, sf001):
    lines = scoped_lines(Tables(spark, sf001), PRODUCT_SCOPE)
    exact = lines.groupBy("product_id").agg(F.count_distinct("user_id").alias("exact"))
    est = batch.approx_product_buyers(spark, sf001)
    both = exact.join(est, "product_id", "full").collect()
    assert all(r.exact is not None and r.buyers_estimate is not None for r in both)
    for r in both:
        assert abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact
        if r.exact <= 100:
            assert r.buyers_estimate == r.exact


def test_shop_reach_against_exact(spark, sf001):
    receipts = Tables(spark, sf001).receipts.where(
        "user_id > 0 AND receipt_timestamp BETWEEN '2019-07-01 00:00:00' AND '2019-07-31 23:59:59'")
    exact = receipts.groupBy("shop_id").agg(F.count_distinct("user_id").alias("exact"))
    est = batch.approx_shop_reach(spark, sf001)
    both = exact.join(est, "shop_id", "full").collect()
    assert all(abs(r.members_estimate - r.exact) <= 0.05 * r.exact for r in both)


def test_basket_quantiles_against_nearest_rank(spark, sf001):
    values = approx.receipt_values(Tables(spark, sf001), PRODUCT_SCOPE)
    got = {r.region: r for r in approx.approx_basket_quantiles(values).collect()}
    by_region = {}
    for r in values.collect():
        by_region.setdefault(r.region, []).append(float(r.value))
    assert set(got) == set(by_region)
    for region, vals in by_region.items():
        vals.sort()
        assert got[region].receipts == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            rank = max(1, -(-int(q * len(vals) * 1000) // 1000))
            exact = vals[min(len(vals), rank) - 1]
            assert abs(getattr(got[region], col) - exact) <= 0.02 * abs(exact)


def test_frequent_products_bounds(spark, sf001):
    lines = scoped_lines(Tables(spark, sf001), PRODUCT_SCOPE)
    n = lines.select("receipt_id").distinct().count()
    exact = {r.product_id: r.c for r in lines.groupBy("product_id")
             .agg(F.count_distinct("receipt_id").alias("c")).collect()}
    got = {r.product_id: r.receipts_estimate for r in batch.approx_frequent_products(
        spark, sf001).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n
