"""Declared schemas of the raw input tables.

The raw tables arrive without declared types, so every read states the
columns and types it relies on; a file whose columns do not match fails early
instead of silently changing a result.  Money is decimal(18,2) THB and
timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_COLUMNS = (
    ("customer_id", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("customer_segment", StringType()),
    ("loyalty_tier", StringType()),
    ("registration_date", DateType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

PRODUCT_COLUMNS = (
    ("product_id", StringType()),
    ("supplier_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("unit_cost", MONEY),
    ("selling_price", MONEY),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

LOAD_COLUMNS = (("load_id", LongType()), ("loaded_at", TimestampType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "sales_transactions": _schema(
        ("transaction_id", StringType()),
        ("customer_id", StringType()),
        ("store_id", StringType()),
        ("product_id", StringType()),
        ("quantity", LongType()),
        ("unit_price", MONEY),
        ("total_amount", MONEY),
        ("discount_amount", MONEY),
        ("payment_method", StringType()),
        ("transaction_timestamp", TimestampType()),
        ("created_at", TimestampType()),
    ),
    "customers": _schema(*CUSTOMER_COLUMNS),
    "products": _schema(*PRODUCT_COLUMNS),
    "stores": _schema(
        ("store_id", StringType()),
        ("store_name", StringType()),
        ("location", StringType()),
        ("district", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("store_type", StringType()),
        ("opening_date", TimestampType()),
        ("is_active", BooleanType()),
    ),
    "inventory_levels": _schema(
        ("store_id", StringType()),
        ("product_id", StringType()),
        ("current_stock", LongType()),
        ("reorder_point", LongType()),
        ("max_stock", LongType()),
        ("last_restock_date", DateType()),
        ("snapshot_timestamp", TimestampType()),
    ),
    "supply_orders": _schema(
        ("order_id", StringType()),
        ("supplier_id", StringType()),
        ("product_id", StringType()),
        ("quantity_ordered", LongType()),
        ("unit_cost", MONEY),
        ("order_date", DateType()),
        ("expected_delivery_date", DateType()),
        ("status", StringType()),
    ),
    "supply_deliveries": _schema(("order_id", StringType()), ("delivered_date", DateType())),
    "web_events": _schema(
        ("session_id", StringType()),
        ("customer_id", StringType()),
        ("product_id", StringType()),
        ("event_type", StringType()),
        ("page_url", StringType()),
        ("timestamp", TimestampType()),
    ),
    "marketing_campaigns": _schema(
        ("campaign_id", StringType()),
        ("campaign_name", StringType()),
        ("channel", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("budget", MONEY),
        ("target_audience", StringType()),
    ),
    "customer_loads": _schema(*LOAD_COLUMNS, *CUSTOMER_COLUMNS),
    "product_loads": _schema(*LOAD_COLUMNS, *PRODUCT_COLUMNS),
}

CUSTOMER_ATTRIBUTES = tuple(name for name, _ in CUSTOMER_COLUMNS)
PRODUCT_ATTRIBUTES = tuple(name for name, _ in PRODUCT_COLUMNS)
