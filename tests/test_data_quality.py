"""Test strict CSV ingestion and data quality checks on raw tables and saved reports."""

import math
from decimal import Decimal

import pytest

from tests.builders import (
    LAST_DAY,
    frame,
    make_forecast_rows,
    collect_sorted_rows,
    make_sale,
    make_master_tables,
    write_tables,
)
from tillwise import DataError
from tillwise.operators import quality
from tillwise.plans import data_quality, loading
from tillwise.sources import schemas
from tillwise.sources.releases import Dataset

VALID_FIELDS = dict(
    zip(schemas.TILL_SALES.names, "T 2026-03-31 S1 C1 P1 1 10 6 0 10 6 4 0".split())
)

# Synthetic POS data: each case overrides one field of a valid line, often with deliberately invalid input.
FIELD_CASES_BY_OUTCOME = {
    "loaded": [
        ("customer_id", '"card lost, ""ask"" at desk"'),
        ("customer_id", '""'),
        ("customer_id", '"' + 'ab""' * 8000 + '"'),
        ("store_id", " "),
        ("sale_date", "2024-02-29"),
        ("sale_date", "0001-01-01"),
        ("sale_date", "1582-10-10"),
        ("quantity", "-2147483648"),
        ("quantity", "0" * 50 + "7"),
        ("unit_price", "9999999999.99"),
        ("unit_price", "0" * 50 + "1.5" + "0" * 50),
        ("discount_pct", "-0.0001"),
        ("promotion", ""),
        ("promotion", '"1"\r'),
    ],
    "malformed": [
        ("customer_id", '"open'),
        ("customer_id", 'a"b'),
        ("customer_id", '"a"b'),
        ("customer_id", ' "a"'),
        ("customer_id", "a,b"),
        ("customer_id", '"a",b'),
        ("customer_id", '"x,' * 7000),
        ("promotion", '"1"\n'),
    ],
    "bad_value": [
        *[
            ("sale_date", day)
            for day in ("2026-02-29", "2026-3-1", "0000-01-01", "2026-03-31 ")
        ],
        *[
            ("quantity", number)
            for number in ("2147483648", "1.0", "+1", " 1", "1e3", "\u0661", "-")
        ],
        *[
            ("unit_price", number)
            for number in ("1.005", "10000000000", ".5", "5.", "NaN")
        ],
        ("discount_pct", "100"),
        ("promotion", "1\r\r"),
        ("promotion", "1\n"),
    ],
    "missing_value": [("transaction_id", ""), ("sale_date", '""'), ("quantity", "")],
}


def line(**overrides) -> str:
    return ",".join((VALID_FIELDS | overrides).values())


def test_ingest_assigns_expected_status_to_each_line(spark, tmp_path):
    cases = [
        (status, *case)
        for status, field_cases in FIELD_CASES_BY_OUTCOME.items()
        for case in field_cases
    ]
    lines = [
        (n, "a.csv", n + 2, line(**{"transaction_id": f"T{n}", column: raw_value}))
        for n, (_, column, raw_value) in enumerate(cases)
    ]
    result_df = loading.sales_csv_ingest(
        spark, write_tables(tmp_path, sales_csv_lines=lines)
    )
    assert collect_sorted_rows(result_df, "line_id", "status") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]
    parsed_rows = collect_sorted_rows(result_df, "line_id", "customer_id", "unit_price")
    assert [parsed_rows[0][1], parsed_rows[1][1], parsed_rows[10][2]] == [
        'card lost, "ask" at desk',
        None,
        1.5,
    ]


def test_ingest_loads_first_valid_line_per_transaction(spark, tmp_path):
    lines = [
        (1, "b.csv", 1, "header"),
        (2, "b.csv", 2, line(quantity="x")),
        (3, "b.csv", 3, "\r"),
        (5, "a.csv", 2, line(quantity="5")),
        (4, "b.csv", 4, line(quantity="4")),
    ]
    input_dir = write_tables(tmp_path / "in", sales_csv_lines=lines)
    for _ in range(2):
        result_df = loading.sales_csv_ingest(spark, input_dir, str(tmp_path))
    expected = [(2, "bad_value", None), (4, "loaded", 4), (5, "duplicate", None)]
    assert collect_sorted_rows(result_df, "line_id", "status", "quantity") == expected
    quarantine_df = (
        Dataset(spark, tmp_path / "sales_csv_ingest").latest().read("quarantine")
    )
    assert collect_sorted_rows(quarantine_df) == [
        (*lines[1], "bad_value"),
        (*lines[3], "duplicate"),
    ]


def test_strict_checks_pass_clean_tables_and_fail_dirty_tables(
    spark, awkward_dir, tmp_path
):
    clean_dir = write_tables(
        tmp_path,
        pos_sales=[make_sale("T")],
        inventory=[("S1", "P1", LAST_DAY, 0, 0)],
        demand_plans=make_forecast_rows("S1", "P1", 0.0),
        **make_master_tables(),
    )
    assert data_quality.raw_data_quality(spark, clean_dir, strict=True).count() == 20
    assert (
        data_quality.forecast_snapshot_checks(spark, clean_dir, strict=True).count()
        == 4
    )
    assert data_quality.orphan_ids(spark, clean_dir).isEmpty()
    with pytest.raises(DataError, match="inventory_level.*sales_repeated_key"):
        data_quality.raw_data_quality(spark, awkward_dir, strict=True)
    with pytest.raises(DataError, match="date_mismatch"):
        data_quality.forecast_snapshot_checks(spark, awkward_dir, strict=True)


def test_counts_empty_tables_and_primary_key_violations(spark, tmp_path):
    tables = make_master_tables() | {
        "pos_sales": [],
        "inventory": [],
        "demand_plans": [],
    }
    tables["stores"] += [("S1", "again", None), (None, "no id", None)]
    input_dir = write_tables(tmp_path, **tables)
    failed_checks_df = data_quality.raw_data_quality(spark, input_dir).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_checks_df, "check_name", "violations") == [
        ("empty_tables", 2),
        ("stores_key", 2),
    ]
    with pytest.raises(DataError, match="no rows"):
        data_quality.forecast_snapshot_checks(spark, input_dir)


def test_audit_tolerance_boundary_is_exact(spark):
    def make_overstated_sale(transaction_id, quantity, excess):
        row = make_sale(transaction_id, quantity=quantity)
        return row | {
            column: row[column] + Decimal(excess) for column in ("revenue", "profit")
        }

    # The tolerance for an amount of 900.00 is exactly 0.02.
    sales = [
        make_overstated_sale("at the limit", 90, "0.02"),
        make_overstated_sale("over", 89, "0.02"),
        make_overstated_sale("cent", 1, "0.01"),
    ]
    audit_df = quality.audit_sales_arithmetic(frame(spark, schemas.SALES, sales * 2))
    assert collect_sorted_rows(audit_df) == [
        ("over", "revenue", "mismatch", Decimal("890.02"), 890)
    ]


def failed_check_names(results_df) -> list[str]:
    return [
        name
        for (name,) in collect_sorted_rows(
            results_df.filter("NOT passed"), "check_name"
        )
    ]
