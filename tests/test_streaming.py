"""Tests that streaming matches batch results across arrival orders, micro-batches and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    append_parquet_file,
    make_edge_case_tables,
    days_ago,
    collect_sorted_rows,
    make_sale,
    make_master_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tillwise.sources.releases import Dataset, Draft
from tillwise.streaming import alerts, caught_up_sql, sales

STREAM_CASES = [
    (sales.stream_daily_demand, "pos_sales", caught_up_sql.STREAM_DAILY_DEMAND),
    (sales.stream_monthly_sales, "pos_sales", caught_up_sql.STREAM_MONTHLY_SALES),
    (sales.stream_customer_rfm, "pos_sales", caught_up_sql.STREAM_CUSTOMER_RFM),
    (alerts.stream_reorder_alerts, "stock_counts", caught_up_sql.STREAM_REORDER_ALERTS),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAM_CASES, ids=[s[0].__name__ for s in STREAM_CASES]
)
def test_stream_is_exactly_once_across_restarts_and_replays(
    spark, tmp_path, monkeypatch, job, table, sql
):
    tables = make_edge_case_tables()
    rows = tables[table]
    input_dir = write_tables(tmp_path / "in", **tables | {table: rows[::3]})
    original_commit = Draft.commit

    def run_stream():
        return job(spark, input_dir, str(tmp_path / "out"), files_per_batch=1)

    def crash_before_commit(draft):
        raise InterruptedError

    def crash_after_commit(draft):
        original_commit(draft)
        raise InterruptedError

    for failing_commit in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "commit", failing_commit)
            run_stream()
    append_parquet_file(input_dir, table, rows[1::3])
    append_parquet_file(input_dir, table, rows[2::3] + rows[::3])
    assert_matches_sql(run_stream(), sql, input_dir)
    assert_matches_sql(run_stream(), sql, input_dir)


@pytest.mark.parametrize(("job", "table"), [STREAM_CASES[0][:2], STREAM_CASES[3][:2]])
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, write_tables(tmp_path, **make_master_tables())).isEmpty()


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", pos_sales=[make_sale("A")])
    dataset = Dataset(spark, tmp_path / "stream_daily_demand")

    def wait_for_release(release_number: int) -> None:
        deadline = time.monotonic() + 120
        while not ((latest := dataset.latest()) and latest.number == release_number):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = sales.stream_daily_demand
        future = pool.submit(job, spark, input_dir, str(tmp_path), interval="1 second")
        try:
            wait_for_release(1)
            append_parquet_file(
                input_dir, "pos_sales", [make_sale("A"), make_sale("B", quantity=2)]
            )
            wait_for_release(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "quantity") == [(3,)]


def test_alerts_use_latest_stock_count_and_ignore_stale_counts(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **make_master_tables())

    def ingest_stock_count(count_id: int, age_days: int, units: int) -> list[tuple]:
        stock_count = (
            count_id,
            "S1",
            "P1",
            days_ago(age_days),
            units,
            8,
            datetime(2026, 4, count_id),
        )
        append_parquet_file(input_dir, "stock_counts", [stock_count])
        return collect_sorted_rows(
            alerts.stream_reorder_alerts(spark, input_dir, str(tmp_path)),
            "stock_status",
        )

    assert ingest_stock_count(1, age_days=5, units=10) == [("LOW STOCK",)]
    assert ingest_stock_count(2, age_days=1, units=11) == []
    assert ingest_stock_count(3, age_days=2, units=0) == []
    assert ingest_stock_count(4, age_days=1, units=8) == [("REORDER",)]
