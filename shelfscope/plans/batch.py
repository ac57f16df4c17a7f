"""Batch jobs over a data folder holding the nine source tables.

Each function takes a SparkSession and the folder and returns the job's
result as a DataFrame. Jobs whose purpose is a table write it to a fresh
folder under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.config import CUSTOMER_SCOPE, PRODUCT_SCOPE, Scope
from shelfscope.operators import approx, baskets, members, products, quality
from shelfscope.operators.sales import receipt_products, scoped_lines
from shelfscope.plans.workspace import cached, fresh_path, save
from shelfscope.sources import ingest
from shelfscope.streaming import incremental
from shelfscope.sources.tables import Tables, table_path


def scoped_sales_lines(spark: SparkSession, source: str,
                       scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Writes the in-scope sales lines shared by member and product features."""
    return save(spark, scoped_lines(Tables(spark, source), scope), "scoped_sales_lines")


def customer_features(spark: SparkSession, source: str,
                      scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    """Writes the member feature table (schemas are checked on load)."""
    return save(spark, members.customer_features(Tables(spark, source), scope),
                "customer_features")


def member_demographic_flags(spark: SparkSession, source: str,
                             scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    tables = Tables(spark, source)
    return members.demographic_flags(members.unique_members(tables.user_tags), scope)


def member_visit_counts(spark: SparkSession, source: str,
                        scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.visit_counts(Tables(spark, source).telemetry, scope)


def member_purchase_counts(spark: SparkSession, source: str,
                           scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.member_purchase_counts(scoped_lines(Tables(spark, source), scope))


def member_daypart_shares(spark: SparkSession, source: str,
                          scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.member_daypart_shares(scoped_lines(Tables(spark, source), scope))


def member_category_receipts(spark: SparkSession, source: str,
                             scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.member_category_receipts(Tables(spark, source), scope)


def category_purchase_labels(spark: SparkSession, source: str,
                             scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.category_purchase_labels(scoped_lines(Tables(spark, source), scope))


def member_share_of_wallet(spark: SparkSession, source: str,
                           scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return members.member_share_of_wallet(scoped_lines(Tables(spark, source), scope))


def member_region_activity(spark: SparkSession, source: str,
                           scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return members.member_region_activity(Tables(spark, source), scope)


def visit_to_purchase_conversion(spark: SparkSession, source: str,
                                 scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    return members.visit_to_purchase_conversion(Tables(spark, source), scope)


def product_profile(spark: SparkSession, source: str,
                    scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Writes the sales profile of the target category's sold products."""
    tables = Tables(spark, source)
    with cached(products.scoped_receipt_products(tables, scope, scope.category)) as rp:
        return save(spark, products.product_profile(tables, scope, rp), "product_profile")


def product_profile_all_categories(spark: SparkSession, source: str,
                                   scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Writes the profile of every sold catalogue product of every class."""
    tables = Tables(spark, source)
    with cached(products.scoped_receipt_products(tables, scope, None)) as rp:
        return save(spark, products.product_profile_all_categories(tables, scope, rp),
                    "product_profile_all_categories")


def paid_to_list_ratio(spark: SparkSession, source: str,
                       scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    lines = scoped_lines(Tables(spark, source), scope, category=scope.category)
    return products.paid_to_list_ratio(lines)


def product_buyer_age_shares(spark: SparkSession, source: str,
                             scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    tables = Tables(spark, source)
    lines = scoped_lines(tables, scope, category=scope.category)
    return products.product_buyer_age_shares(lines, members.unique_members(tables.user_tags))


def category_weekpart_shares(spark: SparkSession, source: str,
                             scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return products.category_weekpart_shares(scoped_lines(Tables(spark, source), scope))


def shop_daypart_traffic(spark: SparkSession, source: str,
                         scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return products.shop_daypart_traffic(scoped_lines(Tables(spark, source), scope))


def top_products_by_receipts(spark: SparkSession, source: str,
                             scope: Scope = PRODUCT_SCOPE, k: int = 20) -> DataFrame:
    return products.top_products_by_receipts(scoped_lines(Tables(spark, source), scope), k)


def input_validation_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.input_validation_report(Tables(spark, source))


def late_upload_report(spark: SparkSession, source: str, threshold_hours: float = 24.0
                       ) -> DataFrame:
    return quality.late_upload_report(Tables(spark, source).receipts, threshold_hours)


def approx_product_buyers(spark: SparkSession, source: str,
                          scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return approx.approx_product_buyers(scoped_lines(Tables(spark, source), scope))


def approx_shop_reach(spark: SparkSession, source: str,
                      scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return approx.approx_shop_reach(Tables(spark, source).receipts, scope)


def approx_basket_quantiles(spark: SparkSession, source: str,
                            scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    return approx.approx_basket_quantiles(approx.receipt_values(Tables(spark, source), scope))


def approx_frequent_products(spark: SparkSession, source: str,
                             scope: Scope = PRODUCT_SCOPE, support: float = 0.01) -> DataFrame:
    counts = save(spark, approx.product_receipts(scoped_lines(Tables(spark, source), scope)), "product_receipts")
    return approx.frequent_products(counts, support)


def ingest_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Loads receipts into a fresh receipt table partitioned by sale_date."""
    target = fresh_path(spark, "receipts_clean")
    ingest.ingest_receipts(spark, table_path(source, "receipts"), target,
                           fresh_path(spark, "receipts_quarantine"))
    return spark.read.parquet(target).select(
        "receipt_id", "user_id", "shop_id", "receipt_timestamp", "uploaded_at", "sale_date")


def ingest_receipt_items(spark: SparkSession, source: str) -> DataFrame:
    """Loads receipt lines into a fresh line table partitioned by sale_date."""
    target = fresh_path(spark, "receipt_items_clean")
    ingest.ingest_receipt_items(spark, table_path(source, "receipt_item"),
                                table_path(source, "receipts"), target,
                                fresh_path(spark, "receipt_items_quarantine"))
    return spark.read.parquet(target).select(
        "receipt_id", "product_id", "quantity", "discount_price", "item_sell_price",
        "promotion_type", "sale_date")


def ingest_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Loads page views into a fresh table partitioned by view_date."""
    target = fresh_path(spark, "telemetry_clean")
    ingest.ingest_telemetry(spark, table_path(source, "telemetry"), target)
    return spark.read.parquet(target).select(
        "user_id", "timestamp", "region_id", "received_at", "view_date")


def ingest_member_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Merges the member profile export into a fresh member table."""
    target = fresh_path(spark, "members")
    batch = ingest.read_declared(spark, table_path(source, "user_tags"), "user_tags")
    ingest.merge_member_profiles(spark, batch, target)
    return ingest.read_member_table(spark, target).select("user_id", "gender", "age", "udtday")


def ingest_catalogue(spark: SparkSession, source: str) -> DataFrame:
    """Writes the product dimension table."""
    t = Tables(spark, source)
    dim = ingest.catalogue(t.products, t.dim("product_class"), t.dim("drink_tags"),
                           t.dim("product_tags"))
    return save(spark, dim, "catalogue")


def customer_features_incremental(spark: SparkSession, source: str,
                                  scope: Scope = CUSTOMER_SCOPE) -> DataFrame:
    """Folds the window's days into fresh member state and writes the table.

    Each day is first delivered as it stood at the end of that day, in
    reverse order, so receipts uploaded later are missing; then every day is
    delivered again complete. Days without late rows are recognised as
    replays and skipped, days with late rows are merged.
    """
    tables = incremental.partitioned_by_day(spark, Tables(spark, source))
    state = fresh_path(spark, "member_state")
    days = incremental.window_days(scope)
    for day in reversed(days):
        incremental.fold_day(spark, tables, state, day, scope,
                             arrived_by=f"{day.isoformat()} 23:59:59.999999")
    for day in days:
        incremental.fold_day(spark, tables, state, day, scope)
    return save(spark, incremental.current_features(spark, tables, state),
                "customer_features_incremental")


def products_bought_together(spark: SparkSession, source: str, scope: Scope = PRODUCT_SCOPE) -> DataFrame:
    """Pairs of products that share receipts; the baskets are written once and read three times."""
    return baskets.products_bought_together(
        save(spark, baskets.receipt_baskets(scoped_lines(Tables(spark, source), scope)), "baskets"))
