"""Test shuffle counts and per-task row limits for large sales tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    spark_partition_id,
)

from tests.builders import days_ago, make_sale, make_master_tables, write_tables
from tests.comparison import assert_matches_sql
from tests.test_query_plans import get_executed_plan
from tillwise import RetailTables, session
from tillwise.operators import customers, sales
from tillwise.plans import features, warehouse
from tillwise.plans.features_sql import DAILY_DEMAND, ENRICHED_SALES
from tillwise.plans.job import Job, build_demand, get_master_tables
from tillwise.plans.warehouse_sql import SALES_DETAIL_VIEW, WAREHOUSE_REFRESH
from tillwise.sources import releases
from tillwise.sources.formats import read_files, write_files
from tillwise.streaming.caught_up_sql import STREAM_DAILY_DEMAND
from tillwise.streaming.sales import stream_daily_demand


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write 1,000 sales and 200 duplicates, skewed toward customer C1.

    One sale with a null customer has a transaction ID that collides with a customer ID.
    """
    customer_ids = ["C1"] * 7 + ["C2", "unlisted", None]
    rows = [
        make_sale(f"T{n}", days_ago(n % 41), customer_id=customer_ids[n % 10])
        for n in range(999)
    ]
    rows += [make_sale("C2", customer_id=None), *rows[:200]]
    return write_tables(
        tmp_path_factory.mktemp("busy"), pos_sales=rows, **make_master_tables()
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Return a function that lists the physical plan of each table written to a release so far."""
    monkeypatch.setattr(releases, "write_files", write_spy := Mock(wraps=write_files))
    return lambda: [
        get_executed_plan(call.args[0]) for call in write_spy.call_args_list
    ]


def count_shuffles_by(plan: str, column_pattern: str) -> int:
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*\b(?:{column_pattern})#", plan)
    )


def test_detail_view_reuses_dedup_shuffle_for_customer_join(large, busy_dir):
    detail_df = warehouse.sales_detail_view(large, busy_dir)
    assert (
        count_shuffles_by(
            get_executed_plan(detail_df), "transaction_id|customer_id|_buyer"
        )
        == 1
    )
    assert_matches_sql(detail_df, SALES_DETAIL_VIEW, busy_dir)


def test_processed_tables_deduplicate_without_extra_shuffle(large, busy_dir):
    daily_df = features.daily_demand(large, busy_dir)
    assert get_executed_plan(daily_df).count("Exchange") == 1
    assert_matches_sql(daily_df, DAILY_DEMAND, busy_dir)
    rfm_df = customers.customer_rfm(RetailTables(large, busy_dir).sales)
    assert "hashpartitioning(coalesce(customer_id" in get_executed_plan(rfm_df)


def test_detail_view_totals_do_not_shuffle_by_customer_key(large, busy_dir):
    totals_df = warehouse.sales_detail_view(large, busy_dir).agg(
        count("*"), F.sum("revenue")
    )
    assert count_shuffles_by(get_executed_plan(totals_df), "customer_key") == 0
    assert totals_df.first() == (800, 8000)


def test_large_csv_export_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    path = str(tmp_path / "export")
    write_files(df, path, "csv")
    reloaded_df = read_files(spark, [path], "csv", df.schema).withColumn(
        "file", input_file_name()
    )
    file_stats_df = (
        reloaded_df.groupBy("file")
        .agg(F.min("id"), count("*"))
        .orderBy("file")
        .drop("file")
    )
    assert file_stats_df.collect() == [
        (0, 250_000),
        (250_000, 250_000),
        (500_000, 100_000),
    ]


@pytest.mark.parametrize("per_task, tasks", [(100, 12), (50, 24)])
def test_demand_series_aggregation_limits_rows_per_task(
    large, busy_dir, monkeypatch, per_task, tasks
):
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", per_task)
    demand = build_demand(RetailTables(large, busy_dir))
    plan_above_scan = get_executed_plan(demand.series(demand.period).frame).split(
        "FileScan"
    )[0]
    first_stage = plan_above_scan.rpartition("Exchange")[2]
    assert (
        f", {tasks}), REPARTITION_BY_NUM" in first_stage
        and "Aggregate" not in first_stage
    )


def test_enrichment_handles_dedup_and_customer_skew_in_one_shuffle(
    large, busy_dir, monkeypatch
):
    monkeypatch.setattr(sales, "SALES_PER_SHARE", 50)
    enriched_df = features.enriched_sales(large, busy_dir)
    assert (
        count_shuffles_by(
            get_executed_plan(enriched_df), "transaction_id|customer_id|_buyer"
        )
        == 1
    )
    assert_matches_sql(enriched_df, ENRICHED_SALES, busy_dir)


def test_fact_table_distributes_skewed_customer_in_one_shuffle(
    spark, large, busy_dir, monkeypatch
):
    monkeypatch.setattr(sales, "SALES_PER_SHARE", 20)
    plan = get_executed_plan(warehouse.fact_sales(large, busy_dir))
    assert count_shuffles_by(plan, "transaction_id|customer_id|_buyer") == 1
    fact_df = warehouse.fact_sales(spark, busy_dir).withColumn(
        "task", spark_partition_id()
    )
    fact_df = fact_df.toPandas()
    assert fact_df.customer_id.value_counts().to_dict() == {"C1": 700, "C2": 100}
    assert fact_df.transaction_id.is_unique and fact_df.sales_key.is_unique
    assert fact_df.task.value_counts().max() < 400


def test_full_refresh_writes_fact_table_without_extra_shuffle(
    large, awkward_dir, tmp_path, written_plans
):
    report_df = warehouse.warehouse_refresh(large, awkward_dir, str(tmp_path))
    assert_matches_sql(report_df, WAREHOUSE_REFRESH, awkward_dir)
    (plan,) = [plan for plan in written_plans() if "sales_key" in plan]
    assert count_shuffles_by(plan, "transaction_id|customer_id|_buyer") == 1
    assert "REBALANCE" not in plan


def test_merge_deduplicates_against_existing_sales_once(large, busy_dir, written_plans):
    job = Job(large, busy_dir, None)
    dataset = job.dataset("star")
    sales_df = job.tables.sales
    warehouse.merge_sales(
        dataset, sales_df.where("customer_id = 'C1'"), get_master_tables(job.tables)
    )
    merged_df = warehouse.merge_sales(dataset, sales_df, {}).read("fact_sales")
    assert merged_df.agg(count("*"), count_distinct("transaction_id")).first() == (
        800,
        800,
    )
    assert "LeftSemi" not in written_plans()[-1] and "REBALANCE" in written_plans()[-1]


def test_initial_feature_table_is_written_without_extra_shuffle(
    spark, busy_dir, written_plans
):
    job = Job(spark, busy_dir, None)
    assert (
        features.refresh_features(job, job.tables.sales, job.tables.sales).count()
        == 4 * 27
    )
    (plan,) = written_plans()
    assert "Exchange" not in plan.split("Generate")[0]


def test_micro_batch_aggregation_limits_rows_per_task(
    spark, busy_dir, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", 100)
    assert_matches_sql(
        stream_daily_demand(spark, busy_dir), STREAM_DAILY_DEMAND, busy_dir
    )
    for plan, tasks in zip(written_plans(), (12, 10), strict=True):
        first_stage = plan.rpartition("Exchange")[2]
        assert (
            f", {tasks}), REPARTITION_BY_NUM" in first_stage
            and "Aggregate" not in first_stage
        )
