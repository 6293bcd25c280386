"""Tests for days of cover, reorder rules and inventory upserts."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    LAST_DAY,
    days_ago,
    frame,
    collect_sorted_rows,
    make_sale,
    write_tables,
)
from tillwise.operators import reorder, stock
from tillwise.plans import reordering
from tillwise.sources import schemas
from tillwise.sources.releases import Dataset

STOCK_COVER_SCHEMA = "stock_on_hand int, reorder_level int, units_last_30_days bigint, estimated_days_cover double"


def test_days_of_cover_uses_last_30_days_and_rounds_half_to_even(spark):
    sales = [
        make_sale("old", days_ago(30), 90),
        make_sale("in", days_ago(29), 30),
        make_sale("new", quantity=30),
    ]
    sales += [
        make_sale(product, quantity=120, product_id=product) for product in ("P3", "P4")
    ]
    stock_levels = {"P1": 8, "P2": 40, "P3": 1, "P4": 3}
    inventory_df = frame(
        spark,
        schemas.INVENTORY,
        [("S1", p, LAST_DAY, n, 10) for p, n in stock_levels.items()],
    )
    cover_df = stock.with_days_of_cover(
        inventory_df, frame(spark, schemas.SALES, sales)
    )
    assert collect_sorted_rows(
        cover_df, "product_id", "avg_daily_demand_30d", "estimated_days_cover"
    ) == [
        ("P1", 2, 4),
        ("P2", 0, None),
        ("P3", 4, 0.2),
        ("P4", 4, 0.8),
    ]


def test_reorder_rules(spark):
    cases = {
        (4, 20, 30, 4.0): ("URGENT", 23),
        (7, 0, 30, 7.0): ("URGENT", 14),
        (14, 0, 30, 14.0): ("REORDER", 7),
        (16, 20, 30, 16.0): ("REORDER", 11),
        (24, 20, 15, 48.0): ("WATCH", 0),
        (25, 20, 30, 25.0): ("WATCH", 2),
        (5, 20, 0, None): ("REVIEW", 0),
        (20, 20, 0, None): ("REVIEW", 0),
        (21, 20, 0, None): ("OK", 0),
        (50, 20, 15, 100.0): ("OK", 0),
        # In floating point, three weeks of this demand evaluates to 49.00000000000001 units.
        (0, 0, 70, 0.0): ("URGENT", 49),
    }
    cover_df = frame(spark, STOCK_COVER_SCHEMA, cases)
    result_df = reorder.recommend_reorders(cover_df)
    actual_rows = collect_sorted_rows(
        result_df, *cover_df.columns, "inventory_action", "recommended_reorder_qty"
    )
    assert {row[:4]: row[4:] for row in actual_rows} == cases
    reasons = dict(
        collect_sorted_rows(result_df, "inventory_action", "recommendation_reason")
    )
    assert reasons == reorder.ReorderPolicy().reasons()


def test_longer_lead_time_increases_reorder_urgency_and_quantity(spark):
    policy = reorder.ReorderPolicy(forecast_days=28, safety_days=20)
    row = reorder.recommend_reorders(
        frame(spark, STOCK_COVER_SCHEMA, [(16, 5, 30, 16.0)]), policy
    ).first()
    assert (row.inventory_action, row.recommended_reorder_qty) == ("URGENT", 32)
    assert "20 days" in row.recommendation_reason


def test_invalid_inventory_rows_are_quarantined(spark, tmp_path):
    inventory = [
        ("S1", "P1", LAST_DAY, 1, 1),
        ("S1", "P2", LAST_DAY, -1, 1),
        ("S1", "P3", LAST_DAY, 1, None),
    ]
    input_dir = write_tables(
        tmp_path / "in", inventory=inventory * 2, pos_sales=[make_sale("T")]
    )
    result_df = reordering.reorder_recommendations(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(result_df, "product_id") == [("P1",)]
    release = Dataset(spark, tmp_path / "reorder_recommendations").latest()
    assert collect_sorted_rows(release.read("quarantine"), "product_id") == [
        ("P2",),
        ("P3",),
    ]


@pytest.fixture
def risk_report(spark):
    rows = [
        (14, 5, 10, "12"),
        (14, 18, 20, "4.2"),
        (14, 80, 10, "2"),
        (14, 2, 8, "0"),
        (14, 10, 10, "0"),
    ]
    return frame(
        spark,
        schemas.INVENTORY_RISK,
        [
            ("S1", f"P{n}", horizon, LAST_DAY, units, reorder_level, Decimal(demand))
            for n, (horizon, units, reorder_level, demand) in enumerate(
                [*rows, (7, 1, 1, "999")]
            )
        ],
    )


def test_inventory_upsert_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    def make_stock_count(count_id, product, age_days, units):
        return (
            count_id,
            "S1",
            product,
            days_ago(age_days),
            units,
            5,
            datetime(2026, 4, 1),
        )

    snapshot = [("S1", product, days_ago(1), 9, 5) for product in ("kept", "same day")]
    batches = [
        [
            make_stock_count(5, "new", 0, 50),
            make_stock_count(4, "same day", 1, 40),
            make_stock_count(6, "kept", 0, -1),
        ],
        [
            make_stock_count(1, "kept", 2, 10),
            make_stock_count(2, "same day", 1, 20),
            make_stock_count(7, "new", 1, 70),
        ],
    ]
    for batch_index, batch in enumerate([*batches, batches[0]]):
        input_dir = write_tables(
            tmp_path / f"in{batch_index}", inventory=snapshot, stock_counts=batch
        )
        result_df = reordering.inventory_upsert(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(
        result_df, "product_id", "stock_on_hand", "count_id", "outcome"
    ) == [
        ("kept", 9, None, "kept"),
        ("new", 50, 5, "inserted"),
        ("same day", 40, 4, "updated"),
    ]
    release = Dataset(spark, tmp_path / "inventory_upsert").latest()
    assert collect_sorted_rows(release.read("quarantine"), "count_id") == [(6,)]


def test_inventory_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    snapshot = [("S1", f"P{n}", days_ago(1), 9, 5) for n in range(400)]

    def run_upsert(count_id: int, **options) -> set[str]:
        stock_count = (
            count_id,
            "S1",
            "P7",
            LAST_DAY,
            count_id,
            5,
            datetime(2026, 4, 1),
        )
        input_dir = write_tables(
            tmp_path / f"in{count_id}", inventory=snapshot, stock_counts=[stock_count]
        )
        inventory_df = reordering.inventory_upsert(
            spark, input_dir, str(tmp_path), **options
        )
        assert inventory_df.agg(F.sum("stock_on_hand")).first()[0] == 399 * 9 + count_id
        return set(inventory_df.inputFiles())

    initial_files = run_upsert(1, buckets=30)
    assert (len(initial_files), len(run_upsert(2) - initial_files)) == (30, 1)
