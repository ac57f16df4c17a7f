"""Declared schemas of the nine source tables.

Jobs bind columns by name and check these on load, so a file whose columns
are renamed or retyped fails fast instead of producing wrong features.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(12, 2)

SCHEMAS: dict[str, StructType] = {
    "user_tags": _schema(("user_id", LongType()), ("gender", IntegerType()),
                         ("age", IntegerType()), ("udtday", DateType())),
    "telemetry": _schema(("user_id", LongType()), ("timestamp", TimestampNTZType()),
                         ("region_id", IntegerType()), ("received_at", TimestampNTZType())),
    "shops": _schema(("shop_id", LongType()), ("new_shop_id", LongType()),
                     ("region_block_code", StringType())),
    "receipts": _schema(("receipt_id", LongType()), ("user_id", LongType()),
                        ("shop_id", LongType()), ("receipt_timestamp", TimestampNTZType()),
                        ("uploaded_at", TimestampNTZType())),
    "receipt_item": _schema(("receipt_id", LongType()), ("product_id", LongType()),
                            ("quantity", IntegerType()), ("discount_price", MONEY),
                            ("item_sell_price", MONEY), ("promotion_type", IntegerType())),
    "products": _schema(("product_id", LongType()), ("friendly_name", StringType())),
    "product_class": _schema(("product_id", LongType()), ("medium_pid", IntegerType()),
                             ("category", StringType())),
    "drink_tags": _schema(("product_id", LongType()), ("f_sugar", StringType())),
    "product_tags": _schema(("product_id", LongType()), ("small_vol_tag", StringType())),
}


class SchemaMismatch(ValueError):
    """A source does not have the declared columns and types."""


def check_schema(actual: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type.

    Extra columns are allowed; they are pruned away by the jobs.
    """
    declared = SCHEMAS[name]
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
