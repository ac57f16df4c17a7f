"""Per-member aggregates and the member feature table.

All member aggregates start from the scoped sales lines, which arrive
partitioned by receipt_id. Grouping by receipt_id plus receipt attributes
first is therefore shuffle-free and turns lines into one row per receipt;
only those much smaller rows are shuffled by user_id. Distinct products per
member are counted from a separate (user_id, product_id) aggregation, which
Spark combines map-side before the shuffle. No aggregation uses more than
one DISTINCT, so no row is replicated by an Expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import CATEGORIES, DAYPARTS, Scope, category_column
from shelfscope.functions.expressions import (
    age_band_flags, cents, daypart_flag, gender_flags, in_window, line_amount, member_days,
    share,
)
from shelfscope.operators.sales import (
    receipt_products, scoped_lines, unclassified_scoped_lines,
)
from shelfscope.sources.tables import Tables

DAYPART_SHARE_COLUMNS = tuple(f"trx_{name}" for name, _ in DAYPARTS)
DEMOGRAPHIC_COLUMNS = (
    "f_male", "f_female", "f_genderless",
    *(f"f_age_{lo}_{lo + 9}" for lo in range(10, 80, 10)), "f_age_others", "member_days",
)
CUSTOMER_FEATURE_COLUMNS = (
    "user_id", *DEMOGRAPHIC_COLUMNS, "uv", "pv", "trx_all", *DAYPART_SHARE_COLUMNS,
    "visited_shops", "purchased_skus", "amount_per_trx", "buy_or_not",
)


def unique_members(user_tags: DataFrame) -> DataFrame:
    """One row per user_id; rows sharing a user_id are exact copies."""
    return user_tags.dropDuplicates(["user_id"])


def demographic_flags(members: DataFrame, scope: Scope) -> DataFrame:
    """Gender and age flags and tenure days per member."""
    return members.select(
        "user_id", *gender_flags("gender"), *age_band_flags("age"),
        member_days("udtday", scope.as_of).alias("member_days"))


def visit_counts(telemetry: DataFrame, scope: Scope) -> DataFrame:
    """Page views per member in the telemetry region and window, repeats counted.

    uv is 1 for every returned member; user_id 0 is a member like any other.
    """
    return (telemetry
            .where(F.col("user_id").isNotNull()
                   & (F.col("region_id") == scope.telemetry_region)
                   & in_window("timestamp", scope.start, scope.end))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("pv"))
            .select("user_id", F.lit(1).cast("long").alias("uv"), "pv"))


def receipt_rows(rp: DataFrame, category: int | None = None) -> DataFrame:
    """One row per (user_id, receipt_id) with the receipt's shop, time, spend and
    whether it holds a line of `category`, from receipt-product rows. Runs
    without a shuffle on rows partitioned by receipt_id."""
    target = (F.max(F.when(F.col("medium_pid") == category, 1).otherwise(0))
              if category is not None else F.lit(0))
    return (rp
            .groupBy("receipt_id", "user_id", "shop_id", "receipt_timestamp")
            .agg(F.sum("amount").alias("amount"), target.alias("has_target")))


def purchase_facts(rp: DataFrame, category: int | None = None) -> DataFrame:
    """Distinct (user_id, kind, key) facts of receipt-product rows: kind 'r'
    keys a receipt (with its time, spend and category label), 's' a shop and
    'p' a product.

    Each row becomes up to three facts; grouping by (user_id, kind, key)
    removes repeats map-side first, so a receipt's products collapse before
    the shuffle, and a heavy member is spread over many tasks by the key.
    """
    target = (F.when(F.col("medium_pid") == category, 1).otherwise(0)
              if category is not None else F.lit(0))
    amount_type = rp.schema["amount"].dataType

    def fact(kind: str, key: str, with_receipt: bool) -> F.Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.col(key).alias("key"),
            (F.col("receipt_timestamp") if with_receipt
             else F.lit(None).cast("timestamp_ntz")).alias("ts"),
            (F.col("amount") if with_receipt else F.lit(None).cast(amount_type)).alias("amount"),
            (target if with_receipt else F.lit(None).cast("int")).alias("target"))

    facts = (rp.select("user_id", F.explode(F.array(
        fact("r", "receipt_id", True), fact("s", "shop_id", False),
        fact("p", "product_id", False))).alias("f")).select("user_id", "f.*"))
    return (facts.groupBy("user_id", "kind", "key")
            .agg(F.max("ts").alias("ts"), F.sum("amount").alias("amount"),
                 F.max("target").alias("target")))


def count_facts(facts: DataFrame) -> DataFrame:
    """Per member: receipts, receipts per daypart, shops, products, spend in
    cents and the category label, from distinct purchase facts."""
    is_receipt = F.col("kind") == "r"
    return (facts.groupBy("user_id")
            .agg(F.sum(F.when(is_receipt, 1).otherwise(0)).cast("long").alias("trx_all"),
                 *[F.sum(F.when(is_receipt, daypart_flag("ts", name)).otherwise(0))
                   .alias(f"n_{name}") for name, _ in DAYPARTS],
                 F.sum(F.when(F.col("kind") == "s", 1).otherwise(0)).cast("long")
                 .alias("visited_shops"),
                 F.coalesce(cents(F.sum("amount")), F.lit(0)).alias("amount_cents"),
                 F.max("target").alias("buy_or_not"),
                 F.sum(F.when(F.col("kind") == "p", 1).otherwise(0)).cast("long")
                 .alias("purchased_skus")))


def purchase_counts(rp: DataFrame, category: int | None = None) -> DataFrame:
    """Per buying member: receipts, receipts per daypart, shops, products,
    spend in cents and the category label, in one pass over the lines."""
    return count_facts(purchase_facts(rp, category))


def amount_per_trx(amount_cents: F.Column, trx: F.Column) -> F.Column:
    """Spend per receipt, unrounded; 0 without receipts. Whole cents are
    divided as doubles, so the quotient is correctly rounded."""
    return F.coalesce(F.try_divide(amount_cents.cast("double"), trx.cast("double") * 100.0),
                      F.lit(0.0))


def daypart_share_columns(counts_prefix: str = "n_", out_prefix: str = "trx_",
                          total: str = "trx_all") -> list[F.Column]:
    return [share(F.col(f"{counts_prefix}{name}"), F.col(total)).alias(f"{out_prefix}{name}")
            for name, _ in DAYPARTS]


def member_purchase_counts(lines: DataFrame) -> DataFrame:
    """Receipts, shops, distinct products and basket value per buying member."""
    pc = purchase_counts(receipt_products(lines))
    return pc.select("user_id", "trx_all", "visited_shops", "purchased_skus",
                     amount_per_trx(F.col("amount_cents"), F.col("trx_all"))
                     .alias("amount_per_trx"))


def member_daypart_shares(lines: DataFrame) -> DataFrame:
    """Share of each buying member's receipts in each part of the day."""
    per_member = (receipt_rows(receipt_products(lines))
                  .groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("trx_all"),
                       *[F.sum(daypart_flag("receipt_timestamp", name)).alias(f"n_{name}")
                         for name, _ in DAYPARTS]))
    return per_member.select("user_id", *daypart_share_columns())


def customer_features(tables: Tables, scope: Scope, rp: DataFrame | None = None) -> DataFrame:
    """The member feature table: one row per member of user_tags.

    Demographics and tenure, app visits in the telemetry region, purchase
    counts, daypart shares and basket value over the scoped sales, and
    whether the member bought the target category. Members, visits and
    purchases are each reduced to one row per user_id before the two left
    joins, so the joins are between co-partitioned, deduplicated inputs.
    """
    members = demographic_flags(unique_members(tables.user_tags), scope)
    visits = visit_counts(tables.telemetry, scope)
    if rp is None:
        rp = receipt_products(scoped_lines(tables, scope))
    purchases = purchase_counts(rp, scope.category)
    joined = members.join(visits, "user_id", "left").join(purchases, "user_id", "left")
    zero = F.lit(0).cast("long")
    trx = F.coalesce(F.col("trx_all"), zero)
    return joined.select(
        "user_id", *DEMOGRAPHIC_COLUMNS,
        F.coalesce("uv", zero).alias("uv"), F.coalesce("pv", zero).alias("pv"),
        trx.alias("trx_all"),
        *[share(F.col(f"n_{name}"), trx).alias(f"trx_{name}") for name, _ in DAYPARTS],
        F.coalesce("visited_shops", zero).alias("visited_shops"),
        F.coalesce("purchased_skus", zero).alias("purchased_skus"),
        amount_per_trx(F.col("amount_cents"), trx).alias("amount_per_trx"),
        F.coalesce("buy_or_not", F.lit(0)).alias("buy_or_not"),
    )


def member_category_receipts(tables: Tables, scope: Scope,
                             categories: tuple[str, ...] = CATEGORIES,
                             rp: DataFrame | None = None) -> DataFrame:
    """Distinct receipts per member holding each category, one column per
    category, for every member of user_tags (0 when none)."""
    if rp is None:
        rp = receipt_products(scoped_lines(tables, scope))
    per_receipt = (rp.where(F.col("category").isin(*categories))
                   .select("user_id", "receipt_id", "category").distinct())
    counts = (per_receipt.groupBy("user_id")
              .agg(*[F.sum(F.when(F.col("category") == c, 1).otherwise(0)).cast("long")
                     .alias(category_column(c)) for c in categories]))
    members = unique_members(tables.user_tags).select("user_id")
    zero = F.lit(0).cast("long")
    return (members.join(counts, "user_id", "left")
            .select("user_id", *[F.coalesce(category_column(c), zero).alias(category_column(c))
                                 for c in categories]))


def category_purchase_labels(lines: DataFrame) -> DataFrame:
    """(medium_pid, user_id) pairs with the member's distinct receipts in the class."""
    return (lines.select("medium_pid", "user_id", "receipt_id").distinct()
            .groupBy("medium_pid", "user_id")
            .agg(F.count(F.lit(1)).alias("receipts")))


def member_share_of_wallet(lines: DataFrame) -> DataFrame:
    """Spend per (member, category) and its share of the member's total spend."""
    spend = (lines.where(F.col("category").isNotNull())
             .groupBy("user_id", "category")
             .agg(F.coalesce(F.sum(line_amount()), F.lit(0)).cast("decimal(20,2)")
                  .alias("spend")))
    totals = spend.groupBy("user_id").agg(F.sum("spend").alias("total"))
    return (spend.join(totals, "user_id", "inner")
            .select("user_id", "category", "spend",
                    F.try_divide(cents(F.col("spend")).cast("double"),
                                 F.when(F.col("total") != 0, cents(F.col("total")))
                                 .cast("double")).alias("share")))


def member_region_activity(tables: Tables, scope: Scope) -> DataFrame:
    """Receipts, shops and spend per member and cleaned region code.

    Lines need no product class here. The region key is the stored code
    trimmed and lower-cased, so 'EAST' and 'east ' count as 'east'.
    """
    lines = (unclassified_scoped_lines(tables, scope)
             .withColumn("region", F.lower(F.trim(F.col("region_block_code")))))
    per_receipt = (lines.groupBy("receipt_id", "user_id", "region", "shop_id")
                   .agg(F.sum(line_amount()).alias("amount")))
    return (per_receipt.groupBy("user_id", "region")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_distinct("shop_id").alias("shops"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("spend")))


def visit_to_purchase_conversion(tables: Tables, scope: Scope) -> DataFrame:
    """Per stored region code: app visitors, buyers there and the visitors who bought."""
    members = unique_members(tables.user_tags).select("user_id")
    visitors = members.join(visit_counts(tables.telemetry, scope).select("user_id"),
                            "user_id", "left_semi")
    buyers = (scoped_lines(tables, scope, any_region=True)
              .select("region_block_code", "user_id").distinct())
    per_region = (buyers.join(visitors.withColumn("is_visitor", F.lit(1)), "user_id", "left")
                  .groupBy("region_block_code")
                  .agg(F.count(F.lit(1)).alias("buyers"),
                       F.count("is_visitor").alias("converted")))
    regions = (tables.dim("shops", lambda d: d.select("region_block_code")
                          .where(F.col("region_block_code").isNotNull()).distinct()))
    n_visitors = visitors.select(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("long")
    return (regions.join(per_region, "region_block_code", "left")
            .select("region_block_code", n_visitors.alias("visitors"),
                    F.coalesce("buyers", zero).alias("buyers"),
                    F.coalesce("converted", zero).alias("converted"),
                    F.try_divide(F.coalesce("converted", zero).cast("double"),
                                 F.when(n_visitors > 0, n_visitors.cast("double")))
                    .alias("conversion")))
