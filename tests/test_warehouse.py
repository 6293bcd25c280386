"""Tests for star schema surrogate keys, full and incremental loads, and catalog publishing."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    LAST_DAY,
    append_parquet_file,
    days_ago,
    collect_sorted_rows,
    make_sale,
    make_master_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.test_results_match_sql import SQL_STATEMENTS
from tillwise import DataError
from tillwise.cli import COMMANDS
from tillwise.operators import reports, sales_dashboard
from tillwise.operators.warehouse import SALES_DETAIL_VIEW, apply_view
from tillwise.plans import (
    publishing,
    sales_dashboards,
    sales_reports,
    sales_reports_sql,
    warehouse,
    warehouse_sql,
)
from tillwise.plans.sales_dashboards_sql import EXACT_SLICE_COUNTS
from tillwise.session import map_concurrently
from tillwise.sources.releases import Dataset


def write_input_tables(folder, **overrides) -> str:
    sales = [
        make_sale(f"T{n}", days_ago(20 * n), n + 1, customer_id=f"C{n}")
        for n in range(4)
    ]
    tables = make_master_tables() | {
        "pos_sales": sales,
        "inventory": [("S1", "P1", LAST_DAY, 3, 5)],
    }
    return write_tables(folder, **tables | overrides)


@pytest.mark.parametrize(
    ("build", "sql"),
    [
        (warehouse.fact_sales, warehouse_sql.FACT_SALES_WITHOUT_KEYS),
        (warehouse.fact_inventory, warehouse_sql.FACT_INVENTORY_WITHOUT_KEYS),
    ],
    ids=["sales", "inventory"],
)
def test_fact_surrogate_keys_map_one_to_one_to_natural_keys(
    spark, awkward_dir, build, sql
):
    fact_df = build(spark, awkward_dir)
    primary_key, *foreign_keys = keys = [
        name for name, dtype in fact_df.dtypes if dtype == "bigint"
    ]
    assert_matches_sql(fact_df.drop(*keys), sql, awkward_dir)
    fact_pdf = fact_df.toPandas()
    assert fact_pdf[primary_key].is_unique and fact_pdf[keys].notna().all(axis=None)
    for key in foreign_keys:
        key_pairs = fact_pdf[[key, key.replace("_key", "_id")]].drop_duplicates()
        assert set(key_pairs.nunique()) == {len(key_pairs)}


def test_reports_run_on_persisted_warehouse(spark, awkward_dir, tmp_path):
    warehouse.warehouse_refresh(spark, awkward_dir, str(tmp_path))
    release = Dataset(spark, tmp_path / "warehouse_refresh").latest()
    star_tables = {name: release.read(name) for name in release.tables}
    for table_df in star_tables.values():
        key = next(column for column in table_df.columns if column.endswith("_key"))
        assert table_df.select(key).dropna().distinct().count() == table_df.count()
    detail_df = apply_view(SALES_DETAIL_VIEW, **star_tables)
    assert_matches_sql(detail_df, warehouse_sql.SALES_DETAIL_VIEW, awkward_dir)
    assert_matches_sql(
        reports.top_products(detail_df), sales_reports_sql.TOP_PRODUCTS, awkward_dir
    )
    inventory_df = star_tables["fact_inventory"]
    joined_df = inventory_df.join(star_tables["dim_store"], "store_key").join(
        star_tables["dim_product"], "product_key"
    )
    assert joined_df.count() == inventory_df.count()


def test_rejected_refresh_leaves_warehouse_unchanged(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    initial_rows = collect_sorted_rows(
        warehouse.warehouse_refresh(spark, input_dir, str(output_dir))
    )
    append_parquet_file(input_dir, "pos_sales", [make_sale("T1", days_ago(20), 2)])
    assert (
        collect_sorted_rows(
            warehouse.warehouse_refresh(spark, input_dir, str(output_dir))
        )
        == initial_rows
    )

    files_before = set(output_dir.rglob("*"))
    append_parquet_file(input_dir, "products", [("P1", "Tea again", "Drinks")])
    with pytest.raises(DataError, match="products_key"):
        warehouse.warehouse_refresh(spark, input_dir, str(output_dir))
    assert set(output_dir.rglob("*")) == files_before


def delivery(folder, sales, **overrides) -> str:
    tables = make_master_tables() | overrides
    delivery_tables = {
        f"delivery_{name.removeprefix('retail_')}": rows
        for name, rows in tables.items()
    }
    return write_tables(folder, delivery_sales=sales, **delivery_tables)


def test_incremental_merge_preserves_existing_rows_and_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    def read_warehouse() -> dict[str, list]:
        release = Dataset(spark, tmp_path / "out" / "warehouse_refresh").latest()
        return {
            table: collect_sorted_rows(release.read(table)) for table in release.tables
        }

    def merge_batch(name: str, sales, **master_tables) -> dict[str, list]:
        input_dir = delivery(tmp_path / name, sales, **master_tables)
        warehouse.merge_sales_delivery(
            spark, input_dir, output_dir, batch_start=date(2026, 4, 1)
        )
        return read_warehouse()

    output_dir = str(tmp_path / "out")
    initial_sales = [
        make_sale("A", days_ago(70)),
        make_sale("B", days_ago(70), -1),
        make_sale("orphan", store_id="S?"),
    ]
    warehouse.warehouse_refresh(
        spark, write_input_tables(tmp_path / "in", pos_sales=initial_sales), output_dir
    )
    initial = read_warehouse()
    assert merge_batch("repeated", initial_sales * 2) == initial

    sales = [
        make_sale("A", quantity=5),
        make_sale("late", days_ago(71)),
        make_sale("new", customer_id="C0"),
    ]
    customers = [("C0", "Joined"), ("C1", "Renamed")]
    files_before = set(tmp_path.glob("out/**/*"))
    with pytest.raises(DataError, match="customers_key"):
        merge_batch("refused", sales, retail_customers=customers * 2)
    assert set(tmp_path.glob("out/**/*")) == files_before
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillwise.sources.releases.Draft.commit", lambda _: 1 / 0)
        merge_batch("stopped", sales, retail_customers=customers)
    assert read_warehouse() == initial

    final = merge_batch("resumed", sales, retail_customers=customers)
    assert final["fact_sales"][:2] == initial["fact_sales"]
    assert [row[0] for row in final["fact_sales"]] == ["A", "B", "late", "new"]
    assert len({row[1] for row in final["fact_sales"]}) == 4
    assert {row[:2] for row in initial["dim_customer"]} < {
        row[:2] for row in final["dim_customer"]
    }
    assert [row[2] for row in final["dim_customer"]] == ["Renamed", "Bo", "Joined"]
    assert [row[1] for row in final["dim_date"]] == [
        days_ago(71),
        days_ago(70),
        LAST_DAY,
    ]
    assert final["fact_inventory"] == initial["fact_inventory"]
    assert sales_reports.overall_kpis(spark, output_dir).first().total_transactions == 4


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_merge_reports_outcome_for_every_row(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = warehouse.merge_sales_delivery(spark, input_dir)
    without_keys_df = result_df.drop("key_before", "key_after")
    assert_matches_sql(
        without_keys_df, warehouse_sql.MERGE_OUTCOMES_WITHOUT_KEYS, input_dir
    )
    key_rows = result_df.select(
        "table_name", "key_after", "key_before", "outcome"
    ).collect()
    assert len({row[:2] for row in key_rows if row.key_after is not None}) == len(
        key_rows
    )
    assert all(
        row.key_before == (None if row.outcome == "inserted" else row[1])
        for row in key_rows
    )


def test_reports_require_only_persisted_warehouse(spark, awkward_dir, tmp_path):
    warehouse_dir = str(tmp_path / "stored")
    reports_dir = tmp_path / "pack"
    warehouse.warehouse_refresh(spark, awkward_dir, warehouse_dir)
    sales_reports.warehouse_report_pack(spark, warehouse_dir, str(reports_dir))
    release = Dataset(spark, reports_dir / "warehouse_report_pack").latest()
    assert len(release.tables) == 12
    for name in release.tables:
        assert_matches_sql(release.read(name), SQL_STATEMENTS[name], awkward_dir)

    def assert_report_matches_sql(name: str) -> None:
        assert_matches_sql(
            COMMANDS[name](spark, warehouse_dir), SQL_STATEMENTS[name], awkward_dir
        )

    dashboards = [name for name in SQL_STATEMENTS if name.endswith("_by_slice")]
    standalone_reports = [
        "top_customers",
        "reorder_alerts",
        "insight_summary",
        "sales_filter_values",
    ]
    map_concurrently(spark, assert_report_matches_sql, dashboards + standalone_reports)
    plan = (
        sales_reports.top_products(spark, warehouse_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "customer_key" not in plan and "transaction_id" not in plan

    with Dataset(spark, f"{warehouse_dir}/warehouse_refresh").publish(
        incremental=True
    ) as draft:
        del draft.tables["dim_store"]
    with pytest.raises(DataError, match="no saved table dim_store"):
        sales_reports.warehouse_report_pack(spark, warehouse_dir, str(reports_dir))


def test_catalog_bootstrap_requires_initialise_flag_and_rejects_reruns(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in")
    output_dir = tmp_path / "out"

    def bootstrap(**options):
        return publishing.bootstrap_catalog(
            spark, input_dir, str(output_dir), prefix="once_", **options
        )

    assert bootstrap().isEmpty()
    assert not output_dir.exists() and not spark.catalog.databaseExists("once_staging")
    assert bootstrap(initialise=True).count() == 17
    monthly_sales_df = spark.table("once_analytics.vw_monthly_sales")
    assert collect_sorted_rows(monthly_sales_df, "month_name", "transactions") == [
        ("February", 1),
        ("March", 1),
    ]
    files_before = set(output_dir.rglob("*"))
    with pytest.raises(FileExistsError, match="staging, warehouse, analytics"):
        bootstrap(initialise=True)
    assert set(output_dir.rglob("*")) == files_before


def test_catalog_refresh_updates_views_atomically(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def refresh(source_dir: str = input_dir) -> list[tuple]:
        return collect_sorted_rows(
            publishing.refresh_catalog(spark, source_dir, output_dir, prefix="live_")
        )

    def get_monthly_transactions() -> list[tuple]:
        return collect_sorted_rows(
            spark.table("live_analytics.vw_monthly_sales"), "month", "transactions"
        )

    with pytest.raises(DataError, match="has been initialised"):
        refresh()
    publishing.bootstrap_catalog(
        spark, input_dir, output_dir, initialise=True, prefix="live_"
    )
    files_before = set(tmp_path.glob("out/**/*"))
    with pytest.raises(DataError, match="inventory has no rows"):
        refresh(write_input_tables(tmp_path / "no stock", inventory=[]))
    assert set(tmp_path.glob("out/**/*")) == files_before

    append_parquet_file(
        input_dir, "pos_sales", [make_sale("April", days_ago(-5), customer_id="C9")]
    )
    append_parquet_file(input_dir, "retail_customers", [("C9", "Joined")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillwise.sources.catalog.Catalog.switch", lambda _: 1 / 0)
        refresh()
    assert (
        get_monthly_transactions() == [(2, 1), (3, 1)]
        and spark.table("live_warehouse.dim_customer").count() == 2
    )
    assert ("analytics", "vw_customer_segments", 4, 5, 110) in refresh()
    assert get_monthly_transactions() == [(2, 1), (3, 1), (4, 1)]
    with pytest.raises(FileExistsError):
        publishing.bootstrap_catalog(
            spark, input_dir, output_dir, initialise=True, prefix="live_"
        )


def test_catalog_bootstrap_fails_on_files_from_another_session(spark, tmp_path):
    (tmp_path / "left_warehouse").mkdir()
    with pytest.raises(FileExistsError, match="layers: warehouse"):
        publishing.bootstrap_catalog(
            spark,
            write_input_tables(tmp_path / "in"),
            str(tmp_path),
            initialise=True,
            prefix="left_",
        )


def test_database_bootstrap_fails_on_empty_view(spark, tmp_path):
    with pytest.raises(DataError, match="vw_sales_detail, vw_monthly_sales"):
        publishing.database_bootstrap(
            spark, write_input_tables(tmp_path, stores=[("elsewhere",)])
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sketches_estimate_distinct_counts_per_slice_and_are_mergeable(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    estimates_df = sales_dashboards.approx_slice_counts(spark, input_dir, str(tmp_path))
    exact_pdf = run_sql(EXACT_SLICE_COUNTS, input_dir).to_pandas()
    joined_pdf = estimates_df.toPandas().merge(
        exact_pdf, "outer", sales_dashboard.FILTER_COLUMNS
    )
    for name in sales_dashboard.SKETCHED_IDS:
        assert joined_pdf[f"approx_{name}"].tolist() == pytest.approx(
            joined_pdf[name].tolist(), rel=0.03
        )
    sketches_df = (
        Dataset(spark, tmp_path / "approx_slice_counts").latest().read("sketches")
    )
    merged_estimates_df = sales_dashboard.estimate_distinct_counts(
        sketches_df.union(sketches_df)
    )
    total = merged_estimates_df.agg(F.max("approx_transactions")).first()[0]
    assert total == pytest.approx(exact_pdf.transactions.max(), rel=0.03)
