"""Facts: sales, inventory readings and web events with dimension keys.

Dimension lookups are left joins on the natural id, with the dimension filtered
to current rows and projected to (id, key) *before* the join, so the build side
is as small as it can be.  No broadcast is forced: the adaptive planner turns the
join into a broadcast when the projected dimension is small and otherwise keeps
a sort-merge join whose skewed partitions (the walk-in customer) it splits, which it
can only do if nothing stands between the shuffle and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import rules as R
from shelfline.operators.staging import enrich_sales, event_fields
from shelfline.operators.sequencing import number_within_groups


SALES_DIMENSION_KEYS = ("customer_key", "product_key")


def _customer_keys(dim_customers: DataFrame) -> DataFrame:
    """(customer_id, customer_key) of current customers; ids are unique in the master."""
    return dim_customers.where(F.col("is_current")).select("customer_id", "customer_key")


def _product_keys(dim_products: DataFrame) -> DataFrame:
    """(product_id, product_key) of current products; ids are unique in the catalogue."""
    return dim_products.where(F.col("is_current")).select("product_id", "product_key")


def fact_sales(stg_sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Staged sales plus customer, product and sales keys, gross sales and a discount flag.

    Unmatched and NULL ids keep their rows with NULL keys; the row count equals
    that of the staged sales.
    """
    return _sales_fact(sales_with_keys(stg_sales, dim_customers, dim_products))


def sales_with_keys(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Raw or staged sales plus customer and product keys."""
    joined = sales.join(_customer_keys(dim_customers), "customer_id", "left").join(
        _product_keys(dim_products), "product_id", "left"
    )
    return joined.select(*sales.columns, *SALES_DIMENSION_KEYS)


def _sales_fact(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        R.surrogate_key("transaction_id", "product_id").alias("sales_key"),
        *SALES_DIMENSION_KEYS,
        *[c for c in keyed.columns if c not in SALES_DIMENSION_KEYS],
        (F.col("quantity") * F.col("unit_price")).alias("gross_sales"),
        (F.col("discount_rate") > 0).alias("had_discount"),
    )


def pack_sales(keyed: DataFrame) -> DataFrame:
    """Raw sales with keys in the form in which they take least space in a shuffle by date.

    The keys' hex digits become bytes, and the date is the only column that others tell.
    """
    packed = {c: F.unhex(c) for c in SALES_DIMENSION_KEYS}
    return keyed.withColumns({**packed, "transaction_date": F.to_date("transaction_timestamp")})


def unpack_sales(packed: DataFrame) -> DataFrame:
    """The sales fact of the valid ones among packed sales; rows sorted by date stay so."""
    keys = {c: F.lower(F.hex(c)) for c in SALES_DIMENSION_KEYS}
    staged = enrich_sales(packed.withColumnRenamed("transaction_date", "day").withColumns(keys))
    return _sales_fact(staged.withColumn("transaction_date", F.col("day")).drop("day"))


def fact_inventory(stg_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Staged readings plus product key, reading key, stock deficit and excess stock."""
    status, stock = F.col("stock_status"), F.col("current_stock")
    joined = stg_inventory.join(_product_keys(dim_products), "product_id", "left")
    return joined.select(
        R.surrogate_key("store_id", "product_id", R.timestamp_text("snapshot_timestamp")).alias("inventory_key"),
        "product_key",
        *stg_inventory.columns,
        F.when(status == "Out of Stock", -stock)
        .when(status == "Needs Reorder", F.col("reorder_point") - stock)
        .otherwise(F.lit(0).cast("bigint"))
        .alias("stock_deficit"),
        F.when(status == "Overstocked", (stock * 10 - F.col("max_stock") * 9).cast("double") / 10.0)
        .otherwise(F.lit(0.0))
        .alias("excess_stock"),
    )


SESSION_ORDER = ("timestamp", "event_type", "page_url", "product_id", "customer_id")


def pack_web_events(raw: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Raw events plus position within the session and keys, without what other columns tell.

    Events are numbered within session_id by time, ties broken by type, page,
    product and customer (NULLs first), so numbering is repeatable.  All NULL
    session ids form one session.  Sessions are numbered hour by hour, and events
    without a time type by type, so that no session has to fit in one task.

    Rows are shuffled several times from here on, so their classes and event keys are
    left to ``unpack_web_events``, and the dimension keys' hex digits become bytes.
    """
    numbered = number_within_groups(
        raw,
        "session_id",
        [F.date_trunc("hour", "timestamp"), F.when(F.col("timestamp").isNull(), F.col("event_type"))],
        [F.col(c).asc_nulls_first() for c in SESSION_ORDER],
        "event_sequence",
    )
    joined = numbered.join(_customer_keys(dim_customers), "customer_id", "left").join(
        _product_keys(dim_products), "product_id", "left"
    )
    return joined.select(
        "session_id",
        "event_type",
        "page_url",
        "timestamp",
        "event_sequence",
        F.col("customer_id").isNotNull().alias("is_registered"),
        F.unhex("customer_key").alias("customer_key"),
        F.unhex("product_key").alias("product_key"),
        F.to_date("timestamp").alias("event_date"),
    )


def unpack_web_events(packed: DataFrame) -> DataFrame:
    """The web events fact: packed events with an event key, their classes and conversion flags.

    Rows sorted by date stay so.
    """
    et = F.col("event_type")
    fields = packed.withColumnRenamed("event_date", "day").select("*", *event_fields(F.col("is_registered")))
    return fields.select(
        R.surrogate_key("session_id", R.timestamp_text("event_timestamp"), "event_type").alias("event_key"),
        F.lower(F.hex("customer_key")).alias("customer_key"),
        F.lower(F.hex("product_key")).alias("product_key"),
        "session_id",
        "event_type",
        "page_url",
        "event_timestamp",
        F.col("day").alias("event_date"),
        "event_hour",
        "day_of_week",
        "day_type",
        "page_category",
        "user_type",
        "event_category",
        F.lit(1).cast("bigint").alias("event_count"),
        "event_sequence",
        F.when(et == "purchase", 1).otherwise(0).cast("bigint").alias("purchase_event"),
        F.when(et == "add_to_cart", 1).otherwise(0).cast("bigint").alias("cart_event"),
    )
