"""Plan shape: no Python per row, no Cartesian products, filters reach the scans."""

import pytest

from shelfline.operators.facts import unpack_sales, unpack_web_events
from shelfline.plans import queries
from shelfline.plans.layers import Layers
from shelfline.sources import storage

LAZY_JOBS = [
    "daily_sales_totals", "customer_purchase_profile", "inventory_health", "campaign_attribution",
    "campaign_performance_by_campaign", "weekly_store_sales", "top_products_by_store", "session_summary",
    "customer_web_and_sales_activity", "holiday_sales_comparison", "store_type_monthly_sales",
]


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, tiny, name):
    text = plan(getattr(queries, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in text, (name, node)


def test_sales_filters_and_columns_reach_the_scan(spark, tiny):
    text = plan(Layers(spark, tiny).stg_sales.select("transaction_id", "net_revenue"))
    assert "PushedFilters: [IsNotNull(transaction_timestamp)" in text
    assert "GreaterThanOrEqual(transaction_timestamp" in text and "LessThan(transaction_timestamp" in text
    assert "ReadSchema: struct<transaction_id:string,quantity:bigint,total_amount:decimal(18,2),discount_amount" in text


def test_daily_sales_take_each_row_once_for_each_distinct_count(spark, tiny):
    from shelfline.operators import marts as M

    sales = Layers(spark, tiny).fct_sales
    for mart in (M.daily_sales_summary, M.daily_sales_totals):
        assert "Expand" not in plan(mart(sales)), mart.__name__


def test_customer_profiles_take_each_sale_once_for_each_distinct_count(spark, tiny):
    assert "Expand" not in plan(queries.customer_purchase_profile(spark, tiny))


def test_trailing_sales_prunes_written_fact_partitions(spark, tiny):
    from shelfline.operators import marts as M

    fact = queries.fct_sales(spark, tiny)
    text = plan(M.trailing_sales(fact))
    assert "PartitionFilters: [isnotnull(transaction_date" in text and "2024-12-02" in text


def test_sales_fact_is_shuffled_without_what_other_columns_tell(spark, tiny):
    packed = Layers(spark, tiny).packed_sales
    assert {"sales_key", "day_type", "time_of_day", "net_revenue", "discount_rate"}.isdisjoint(packed.columns)
    assert packed.schema["customer_key"].dataType.typeName() == "binary"
    by_date = unpack_sales(packed.hint("rebalance", "transaction_date").sortWithinPartitions("transaction_date"))
    fact = Layers(spark, tiny).fct_sales
    assert by_date.schema.names == fact.schema.names
    assert by_date.exceptAll(fact).isEmpty() and fact.exceptAll(by_date).isEmpty()
    text = plan(by_date)
    assert text.index("day_type") < text.index("Exchange") and "day_type" not in text[text.index("Exchange") :]


def test_web_fact_is_shuffled_without_what_other_columns_tell(spark, tiny):
    by_date = unpack_web_events(Layers(spark, tiny).packed_web_events.hint("rebalance", "event_date").sortWithinPartitions("event_date"))
    fact = Layers(spark, tiny).fct_web_events
    assert by_date.schema.names == fact.schema.names
    assert by_date.exceptAll(fact).isEmpty() and fact.exceptAll(by_date).isEmpty()
    text = plan(by_date)
    shuffled = text[text.index("Exchange") :]
    for name in ("event_key", "day_type", "page_category", "user_type", "event_category"):
        assert name in text and name not in shuffled, name


def test_file_paths_are_taken_apart_once_and_not_for_each_row(spark, tmp_path):
    root, run_id = str(tmp_path), storage.new_run_id()
    entries = [(name, *storage.write_version(spark.range(rows), root, name, run_id)) for name, rows in (("marts/a", 5), ("marts/b", 7), ("checks/a", 0))]
    storage.commit(spark, root, entries, run_id)
    counts = storage.count_rows(spark, root, run_id)
    assert sorted(map(tuple, counts.collect())) == [("marts", "a", 5), ("marts", "b", 7)]
    assert "regexp_extract" not in plan(counts)
