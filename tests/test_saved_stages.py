"""Tests for jobs that reuse persisted state: incremental refreshes and resumable pipelines."""

from datetime import datetime, time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.builders import (
    LAST_DAY,
    append_parquet_file,
    days_ago,
    frame,
    collect_sorted_rows,
    make_sale,
    make_master_tables,
    write_tables,
)
from tillwise import DataError
from tillwise.plans import (
    features,
    replenishment_runs,
)
from tillwise.sources.releases import Dataset

POSTED_TODAY = {"posted_at": datetime.combine(LAST_DAY, time(20))}
SALES_HISTORY = [make_sale(f"T{n}", days_ago(n), n % 5 + 1) for n in range(5, 100, 3)]


def write_input_tables(input_dir: Path, sales) -> str:
    inventory = [("S1", "P1", LAST_DAY, 3, 5), ("S1", "P2", days_ago(1), 3, 5)]
    return write_tables(
        input_dir, pos_sales=sales, inventory=inventory, **make_master_tables()
    )


@pytest.mark.parametrize(
    ("stored_sales", "table", "delivery"),
    [
        (
            SALES_HISTORY,
            "pos_sales",
            [
                make_sale("new", **POSTED_TODAY),
                make_sale("late", days_ago(50), **POSTED_TODAY),
            ],
        ),
        (
            SALES_HISTORY,
            "pos_sales",
            [make_sale("in the warm-up", days_ago(95), store_id="S2", **POSTED_TODAY)],
        ),
        (
            SALES_HISTORY,
            "pos_sales",
            [make_sale("before the first", days_ago(104), **POSTED_TODAY)],
        ),
        (SALES_HISTORY, "stores", [("S3", "Just opened", None)]),
        (
            SALES_HISTORY[:3],
            "pos_sales",
            [make_sale("enough at last", days_ago(-9), **POSTED_TODAY)],
        ),
        ([], "pos_sales", [row | POSTED_TODAY for row in SALES_HISTORY]),
    ],
    ids=[
        "late and new",
        "warm-up",
        "earlier start",
        "new store",
        "short history",
        "no history",
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, stored_sales, table, delivery
):
    input_dir = write_input_tables(tmp_path / "in", stored_sales)

    def refresh() -> set[tuple]:
        changes_df = features.demand_features_refresh(
            spark, input_dir, str(tmp_path), posted_since=LAST_DAY
        )
        return set(collect_sorted_rows(changes_df))

    previous_by_key = {row[:3]: row[:-1] for row in refresh()}
    append_parquet_file(input_dir, table, delivery)
    changes = refresh()
    rebuilt_rows = collect_sorted_rows(features.demand_features(spark, input_dir))
    assert changes and changes == {
        (*row, "changed" if row[:3] in previous_by_key else "new")
        for row in rebuilt_rows
        if previous_by_key.get(row[:3]) != row
    }
    assert refresh() == set()
    stored_df = (
        Dataset(spark, tmp_path / "demand_feature_store").latest().read("features")
    )
    assert collect_sorted_rows(stored_df) == rebuilt_rows


def test_refresh_applies_store_deletion_and_product_rename(spark, tmp_path):
    master_tables = {
        "stores": [("S1",), ("S3",)],
        "products": [("P1", "Chai", "Drinks"), ("P2", "Bun", "B")],
    }
    updated_dir = write_tables(
        tmp_path / "changed", pos_sales=SALES_HISTORY, **master_tables
    )
    for input_dir in (write_input_tables(tmp_path / "in", SALES_HISTORY), updated_dir):
        features.demand_features_refresh(
            spark, input_dir, str(tmp_path), posted_since=LAST_DAY
        )
    stored_df = (
        Dataset(spark, tmp_path / "demand_feature_store").latest().read("features")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        features.demand_features(spark, updated_dir)
    )


def test_replenishment_zero_pads_short_sales_history(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, [make_sale("first", days_ago(1), 7), make_sale("second", quantity=7)]
    )
    daily_demand = [0, 0, 0, 0, 0, 7, 7]
    for _ in range(14):
        daily_demand.append(sum(daily_demand[-7:]) / 7)
    (plan_row,) = replenishment_runs.sales_to_replenishment(
        spark, input_dir, input_dir
    ).collect()
    release = Dataset(spark, tmp_path / "sales_to_replenishment" / "features").latest()
    assert release.read("features").isEmpty()
    assert float(plan_row.expected_demand) == pytest.approx(
        sum(round(x, 3) for x in daily_demand[7:])
    )
    with pytest.raises(DataError, match="incomplete history"):
        replenishment_runs.poisson_replenishment(spark, input_dir)


def test_feature_build_fails_before_writing_when_an_output_is_empty(spark, tmp_path):
    refund = make_sale("refund", quantity=-1)
    features.feature_build(
        spark,
        write_input_tables(tmp_path / "long", [*SALES_HISTORY, refund, refund]),
        str(tmp_path),
    )
    files_before = set(tmp_path.glob("feature_build/**/*"))
    with pytest.raises(DataError, match="demand_features"):
        features.feature_build(
            spark,
            write_input_tables(tmp_path / "short", SALES_HISTORY[:2]),
            str(tmp_path),
        )
    assert set(tmp_path.glob("feature_build/**/*")) == files_before
    release = Dataset(spark, tmp_path / "feature_build").latest()
    assert release.read("enriched_sales").count() == len(SALES_HISTORY)
    assert collect_sorted_rows(release.read("set_aside_sales"), "transaction_id") == [
        ("refund",)
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(
        tmp_path / "in", [*SALES_HISTORY, make_sale("today", quantity=7)]
    )

    def run_pipeline() -> list[tuple]:
        return collect_sorted_rows(
            replenishment_runs.sales_to_replenishment(spark, input_dir, str(tmp_path))
        )

    def get_latest_release(stage: str):
        return Dataset(spark, tmp_path / "sales_to_replenishment" / stage).latest()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replenishment_runs, "save_risk", lambda *_: 1 / 0)
        run_pipeline()
    assert get_latest_release("forecast") and not get_latest_release("risk")
    resumed_rows = run_pipeline()
    stages = ["features", "forecast", "risk", "plan"]
    assert [get_latest_release(stage).number for stage in stages] == [1, 1, 1, 1]
    assert resumed_rows == collect_sorted_rows(
        replenishment_runs.sales_to_replenishment(spark, input_dir)
    )
    reasons = set(
        collect_sorted_rows(get_latest_release("risk").read("quarantine"), "reason")
    )
    assert reasons == {("snapshot_date",), ("no_stock",)}

    append_parquet_file(input_dir, "pos_sales", [make_sale("one more", quantity=70)])
    assert run_pipeline() != resumed_rows
    assert [get_latest_release(stage).number for stage in stages] == [2, 2, 2, 2]
    append_parquet_file(input_dir, "inventory", [("S2", "P1", LAST_DAY, 3, 5)])
    assert len(run_pipeline()) == len(resumed_rows) + 1
    assert [get_latest_release(stage).number for stage in stages] == [2, 2, 3, 3]


def test_forecast_fails_when_saved_series_is_missing_a_day(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", [*SALES_HISTORY, make_sale("today")]
    )
    replenishment_runs.sales_to_replenishment(spark, input_dir, str(tmp_path))
    features_dataset = Dataset(spark, tmp_path / "sales_to_replenishment" / "features")
    with features_dataset.publish(incremental=True) as draft:
        truncated_history = expr("slice(sold_before, 1, size(sold_before) - 1)")
        draft.write(
            "series", draft.read("series").withColumn("sold_before", truncated_history)
        )
    with pytest.raises(PySparkException, match="incomplete or invalid history"):
        replenishment_runs.sales_to_replenishment(spark, input_dir, str(tmp_path))
