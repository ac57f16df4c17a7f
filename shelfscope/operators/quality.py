"""Data quality reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.tables import Tables

HOUR_MICROS = 3_600_000_000


def _rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """One row per rule from a single aggregate row of `df`."""
    row = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.coalesce(expr, F.lit(0)).cast("long").alias(rule) for rule, expr in rules.items()])
    return (row.unpivot(["total_rows"], list(rules), "rule", "bad_rows")
            .select(F.lit(table).alias("table_name"), "rule",
                    F.col("bad_rows").cast("long").alias("bad_rows"), "total_rows"))


def _repeats(df: DataFrame, key: list[str] | None) -> F.Column:
    """Scalar: rows minus distinct keys (or distinct rows when key is None)."""
    distinct = (df.select(*key) if key else df).distinct()
    return distinct.select(F.count(F.lit(1))).scalar()


def input_validation_report(tables: Tables) -> DataFrame:
    """Rows breaking each expectation the feature jobs rely on, per table and rule.

    Each table is aggregated in one pass; the distinct counts and key lookups
    run as scalar subqueries or joins against the deduplicated key sets.
    """
    users, telemetry = tables.user_tags, tables.telemetry
    receipts, items = tables.receipts, tables.receipt_item
    tags = tables.product_tags

    receipt_ids = receipts.select("receipt_id").distinct().withColumn("has_receipt", F.lit(1))
    shops = tables.dim("shops", lambda d: d.select("shop_id").withColumn("known_shop", F.lit(1)))
    classes = tables.dim("product_class",
                         lambda d: d.select("product_id").withColumn("classified", F.lit(1)))
    flagged_items = (items.join(receipt_ids, "receipt_id", "left")
                     .join(classes, "product_id", "left"))
    flagged_receipts = receipts.join(shops, "shop_id", "left")
    count = F.count(F.lit(1))

    parts = [
        _rules(users, "user_tags", {"repeated_key": count - _repeats(users, ["user_id"])}),
        _rules(flagged_receipts, "receipts", {
            "repeated_key": count - _repeats(receipts, ["receipt_id"]),
            "unknown_shop": F.sum(F.when(F.col("known_shop").isNull(), 1).otherwise(0)),
            "null_sale_time": F.sum(F.when(F.col("receipt_timestamp").isNull(), 1).otherwise(0)),
        }),
        _rules(tags, "product_tags", {"repeated_key": count - _repeats(tags, ["product_id"])}),
        _rules(telemetry, "telemetry", {"exact_repeat": count - _repeats(telemetry, None)}),
        _rules(flagged_items, "receipt_item", {
            "exact_repeat": count - _repeats(items, None),
            "orphan_receipt": F.sum(F.when(F.col("has_receipt").isNull(), 1).otherwise(0)),
            "unclassified_product": F.sum(F.when(F.col("classified").isNull(), 1).otherwise(0)),
            "nonpositive_quantity": F.sum(F.when(F.col("quantity") <= 0, 1).otherwise(0)),
            "null_price": F.sum(F.when(F.col("discount_price").isNull(), 1).otherwise(0)),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_upload_report(receipts: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per shop and sale date: receipts, receipts uploaded more than
    `threshold_hours` after the sale, and the largest delay in hours."""
    delay = F.expr("timestampdiff(MICROSECOND, receipt_timestamp, uploaded_at)")
    unique = (receipts.where(F.col("receipt_timestamp").isNotNull())
              .dropDuplicates(["receipt_id"])
              .select("shop_id", F.to_date("receipt_timestamp").alias("sale_date"),
                      delay.alias("delay")))
    return (unique.groupBy("shop_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sum(F.when(F.col("delay") > threshold_hours * HOUR_MICROS, 1).otherwise(0))
                 .cast("long").alias("late_receipts"),
                 (F.max("delay") / float(HOUR_MICROS)).alias("max_delay_hours")))
