"""Plan shape: the feature jobs stay JVM-side, shuffle on keys and never
form a Cartesian product."""

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["customer_features", "product_profile",
                                 "member_category_receipts", "visit_to_purchase_conversion"])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(_lazy(spark, sf001, job))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _lazy(spark, sf001, job):
    from shelfscope.config import CUSTOMER_SCOPE, PRODUCT_SCOPE
    from shelfscope.operators import members, products
    from shelfscope.sources.tables import Tables
    tables = Tables(spark, sf001)
    return {
        "customer_features": lambda: members.customer_features(tables, CUSTOMER_SCOPE),
        "product_profile": lambda: products.product_profile(tables, PRODUCT_SCOPE),
        "member_category_receipts": lambda: members.member_category_receipts(tables,
                                                                            CUSTOMER_SCOPE),
        "visit_to_purchase_conversion": lambda: members.visit_to_purchase_conversion(
            tables, CUSTOMER_SCOPE),
    }[job]()


def test_filters_reach_the_scan(spark, sf001):
    from shelfscope.config import CUSTOMER_SCOPE
    from shelfscope.operators.sales import scoped_lines
    from shelfscope.sources.tables import Tables
    plan = _plan(scoped_lines(Tables(spark, sf001), CUSTOMER_SCOPE))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(receipt_timestamp), GreaterThan(user_id,0)" in plan
    assert "EqualTo(promotion_type,0)" in plan
