import pytest

from shelfscope.config import PRODUCT_SCOPE
from shelfscope.ml import segmentation_sql
from shelfscope.operators import products, products_sql
from shelfscope.plans import batch, models
from shelfscope.sources.tables import Tables
from tests.golden import write_golden
from tests.helpers import assert_matches_sql

ORACLE_CASES = [
    ("scoped_sales_lines", products_sql.SCOPED_SALES_LINES_SQL),
    ("category_purchase_labels", products_sql.CATEGORY_PURCHASE_LABELS_SQL),
    ("product_profile", products_sql.PRODUCT_PROFILE_SQL),
    ("product_profile_all_categories", products_sql.PRODUCT_PROFILE_ALL_CATEGORIES_SQL),
    ("paid_to_list_ratio", products_sql.PAID_TO_LIST_RATIO_SQL),
    ("product_buyer_age_shares", products_sql.PRODUCT_BUYER_AGE_SHARES_SQL),
    ("category_weekpart_shares", products_sql.CATEGORY_WEEKPART_SHARES_SQL),
    ("shop_daypart_traffic", products_sql.SHOP_DAYPART_TRAFFIC_SQL),
    ("top_products_by_receipts", products_sql.TOP_PRODUCTS_BY_RECEIPTS_SQL),
    ("products_bought_together", products_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_product_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(batch, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_product_queries_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(getattr(batch, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name,sql", [
    ("product_features", segmentation_sql.PRODUCT_FEATURES_SQL),
    ("category_separation_silhouette", segmentation_sql.CATEGORY_SEPARATION_SILHOUETTE_SQL),
    ("category_silhouette_squared", segmentation_sql.CATEGORY_SILHOUETTE_SQUARED_SQL),
])
def test_product_model_inputs_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(models, name)(spark, sf001), sf001, sql)


def test_product_profile_golden(spark, scratch):
    folder = write_golden(spark, scratch)
    rows = {r.product_id: r for r in products.product_profile(Tables(spark, folder),
                                                              PRODUCT_SCOPE).collect()}
    assert sorted(rows) == [100, 101]
    green = rows[100]
    assert (green.friendly_name, green.f_sugar, green.small_vol_tag) == ("green tea", "no", "small")
    assert (green.shops_num, green.per_male, green.per_female) == (2, 0.5, 0.5)
    assert (green.per_6am_10am, green.per_10pm_2am, green.per_2am_6am) == (0.33, 0.33, 0.33)
    assert (green.per_weekday, green.per_weekendday, green.min_max_price) == (0.33, 0.67, 0.15)
    black = rows[101]
    assert (black.f_sugar, black.small_vol_tag, black.shops_num) == ("yes", None, 1)
    assert (black.per_male, black.per_female) == (0.5, 0.0)
    assert (black.per_6pm_10pm, black.per_10pm_2am, black.per_weekday) == (0.5, 0.5, 1.0)
    assert black.min_max_price == 0.83


def test_all_categories_agree_with_tea_profile(spark, sf001):
    tea = {r.product_id: r for r in batch.product_profile(spark, sf001).collect()}
    every = batch.product_profile_all_categories(spark, sf001).where("medium_pid = 1808")
    for r in every.collect():
        t = tea[r.product_id]
        assert (r.shops_num, r.per_male, r.per_female, r.per_weekendday, r.min_max_price) == \
            (t.shops_num, t.per_male, t.per_female, t.per_weekendday, t.min_max_price)
