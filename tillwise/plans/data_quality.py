"""Data quality reports for the raw tables and incoming forecast snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.calendar import DateRange
from tillwise.operators import quality
from tillwise.operators.checks import enforce_and_return
from tillwise.operators.sales import deduplicate_sales, compute_line_amounts
from tillwise.operators.warehouse import SALE_MEASURES
from tillwise.plans.job import get_master_tables
from tillwise.sources.schemas import STORE_PRODUCT_KEY
from tillwise.sources.tables import RAW_TABLES, RetailTables


def raw_data_quality(
    spark: SparkSession,
    input_dir: str,
    *,
    strict: bool = False,
    first_day: date = quality.TRADING_PERIOD.first,
    last_day: date = quality.TRADING_PERIOD.last,
) -> DataFrame:
    """Count violations of each key, referential integrity and value check on the five raw tables.

    A missing table or column always fails the run; with ``strict``, so does any violation.
    """
    tables = RetailTables(spark, input_dir)
    tables.require(*RAW_TABLES, rows=False)
    period = DateRange(first_day, last_day)
    results = quality.check_raw_tables(
        tables.sales, tables.inventory, get_master_tables(tables), period
    )
    return enforce_and_return(results, "raw data") if strict else results


def orphan_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return IDs in sales or inventory that are missing from the master tables, with row counts."""
    tables = RetailTables(spark, input_dir)
    sales_orphans = quality.find_orphan_ids(
        tables.sales, "pos_sales", ["transaction_id"], get_master_tables(tables)
    )
    return sales_orphans.union(
        quality.find_orphan_ids(
            tables.inventory, "inventory", STORE_PRODUCT_KEY, get_master_tables(tables)
        )
    )


def sales_arithmetic_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recorded revenue, cost and profit amounts that are missing or do not reconcile."""
    return quality.audit_sales_arithmetic(RetailTables(spark, input_dir).sales)


def repriced_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute each transaction's revenue, cost and profit from quantity, prices and discount."""
    sales = RetailTables(spark, input_dir).sales
    return compute_line_amounts(deduplicate_sales(sales)).select(
        "transaction_id", *SALE_MEASURES
    )


def forecast_snapshot_checks(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each model's forecast snapshot before it is used for planning.

    An empty snapshot or a missing column always fails the run; with ``strict``, so does any
    violation.
    """
    tables = RetailTables(spark, input_dir)
    tables.require("demand_plans")
    results = quality.check_forecasts(tables.read("demand_plans"))
    return enforce_and_return(results, "forecast snapshots") if strict else results
