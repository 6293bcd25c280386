"""Test the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_sale, make_master_tables, write_tables
from tests.comparison import assert_matches_sql
from tillwise.plans import (
    data_quality,
    features,
    reordering,
    sales_dashboards,
    sales_reports,
)
from tillwise.plans.sales_reports_sql import TOP_CUSTOMERS


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize(
    "report",
    [
        sales_reports.top_customers,
        sales_dashboards.sales_kpis_by_slice,
        features.enriched_sales,
        features.demand_features,
        reordering.inventory_action_counts,
    ],
)
def test_plan_has_no_broadcast_cross_join_python_udf_or_sort_aggregate(
    large, small_dir, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InArrow|SortAggregate",
        get_executed_plan(report(large, small_dir)),
    )


def test_report_prunes_unused_columns(large, small_dir):
    plan = get_executed_plan(sales_reports.month_over_month_growth(large, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(transaction_id.*)>", plan)
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == [
        "transaction_id",
        "sale_date",
        "store_id",
        "customer_id",
        "product_id",
        "revenue",
    ]


def test_dense_panel_is_never_shuffled_or_sorted(large, small_dir):
    plan_above_generate = get_executed_plan(
        features.demand_features(large, small_dir)
    ).split("Generate")[0]
    assert not re.search("Exchange|Sort|Window", plan_above_generate)


def test_skewed_customer_triggers_adaptive_skew_join(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100k")
    sales = [
        make_sale(f"T{n}", quantity=n, customer_id=f"C{n if n % 3 else 1}")
        for n in range(30_000)
    ]
    input_dir = write_tables(tmp_path, pos_sales=sales, **make_master_tables())
    result_df = sales_reports.top_customers(session, input_dir)
    assert_matches_sql(result_df, TOP_CUSTOMERS, input_dir)
    assert "SortMergeJoin(skew=true) [customer_id" in get_executed_plan(result_df)


@pytest.mark.parametrize("report", [features.enriched_sales, data_quality.orphan_ids])
def test_null_customer_ids_do_not_cause_partition_skew(large, small_dir, report):
    plan = get_executed_plan(report(large, small_dir))
    assert re.search(
        r"hashpartitioning\(coalesce\(customer_id#\d+, transaction_id", plan
    )
