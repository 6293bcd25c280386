"""Data quality checks and audits for raw tables and incoming forecasts."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillwise.functions.arithmetic import line_cost, line_revenue, zero_if_null
from tillwise.functions.calendar import DateRange
from tillwise.functions.frames import union_by_name
from tillwise.operators.checks import (
    count_invalid_amounts,
    count_duplicate_keys,
    count_violations,
    run_checks,
    count_unknown_labels,
)
from tillwise.operators.sales import deduplicate_sales, join_master
from tillwise.operators.snapshots import is_misdated
from tillwise.sources.schemas import STORE_PRODUCT_KEY, TOTAL

# Valid range for sale dates.
TRADING_PERIOD = DateRange(date(2025, 1, 1), date(2026, 9, 30))

# A booked amount may differ by cent rounding (absolute) plus a fraction of the expected amount.
ABSOLUTE_TOLERANCE = Decimal("0.011")
RELATIVE_TOLERANCE = Decimal("0.00001")


def check_master_keys(masters: Mapping[str, DataFrame]) -> DataFrame:
    """Check master tables for null or duplicate ids. ``masters`` is keyed by entity, e.g. 'store'."""
    return union_by_name(
        run_checks(master, {f"{entity}s_key": count_duplicate_keys(f"{entity}_id")})
        for entity, master in masters.items()
    )


def _check_referential_integrity(
    df: DataFrame, prefix: str, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows with orphaned foreign keys, pre-aggregating by key to avoid join skew."""
    results = []
    for entity, master in masters.items():
        key_col = f"{entity}_id"
        if key_col in df.columns:
            key_counts = df.dropna(subset=key_col).groupBy(key_col).count()
            check = {f"{prefix}_unknown_{entity}": zero_if_null(F.sum("count"))}
            results.append(
                run_checks(key_counts.join(master, key_col, "left_anti"), check)
            )
    return union_by_name(results)


def _check_sales_values(sales: DataFrame, period: DateRange) -> DataFrame:
    discount = col("discount_pct")
    checks = {
        "sales_null_customer": count_if(isnull("customer_id")),
        "sales_quantity": count_violations(col("quantity") > 0),
        "sales_negative_amount": count_if((col("revenue") < 0) | (col("cost") < 0)),
        "sales_promotion": count_unknown_labels("promotion", [0, 1]),
        "sales_discount": count_violations(discount.between(0, 1)),
        "sales_unpromoted_discount": count_if(
            (col("promotion") == 0) & (discount != 0)
        ),
        "sales_date": count_violations(period.covers("sale_date")),
    }
    return run_checks(sales, checks)


def check_raw_tables(
    sales: DataFrame,
    inventory: DataFrame,
    masters: Mapping[str, DataFrame],
    period: DateRange = TRADING_PERIOD,
) -> DataFrame:
    """Run key, referential integrity and value checks on the five raw tables, duplicates included."""
    stock_checks = {
        "inventory_repeated_key": count_duplicate_keys(*STORE_PRODUCT_KEY),
        "inventory_stock": count_invalid_amounts("stock_on_hand"),
        "inventory_level": count_invalid_amounts("reorder_level"),
    }
    tables = [sales, inventory, *masters.values()]
    first_rows = union_by_name(table.select().limit(1) for table in tables)
    results = [
        # Run the key check separately so that only the id column is shuffled.
        run_checks(
            sales, {"sales_repeated_key": count_duplicate_keys("transaction_id")}
        ),
        _check_sales_values(sales, period),
        _check_referential_integrity(sales, "sales", masters),
        run_checks(inventory, stock_checks),
        _check_referential_integrity(inventory, "inventory", masters),
        check_master_keys(masters),
        run_checks(first_rows, {"empty_tables": len(tables) - count("*")}),
    ]
    return union_by_name(results).drop("rows_checked")


def find_orphan_ids(
    df: DataFrame,
    source_table: str,
    row_key: list[str],
    masters: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each null or unmatched foreign key in ``df`` with its distinct row count."""
    orphans = union_by_name(
        join_master(
            df, master.select(key_col), key_col, row_key[0], "left_anti"
        ).select(
            *row_key, lit(key_col).alias("id_column"), col(key_col).alias("id_value")
        )
        for entity, master in masters.items()
        if (key_col := f"{entity}_id") in df.columns
    )
    grouped = orphans.groupBy("id_column", "id_value")
    orphan_counts = grouped.agg(count_distinct(*row_key).alias("row_count"))
    return orphan_counts.select(lit(source_table).alias("source_table"), "*")


def audit_sales_arithmetic(sales: DataFrame) -> DataFrame:
    """Find booked revenue, cost or profit values that are missing or do not match their inputs.

    Deduplication runs on the findings, which are much smaller than the full sales table.
    """
    expected_amounts = {
        "revenue": line_revenue(),
        "cost": line_cost(),
        "profit": col("revenue") - col("cost"),
    }
    amounts = [
        struct(
            lit(name).alias("measure"), col(name).alias("booked"), value.alias("exact")
        )
        for name, value in expected_amounts.items()
    ]
    deviation = F.abs(col("booked") - col("exact"))
    # Scale by the inverse tolerance to keep precision; using it directly would overflow the decimal.
    mismatch = (deviation - ABSOLUTE_TOLERANCE) * int(1 / RELATIVE_TOLERANCE) > F.abs(
        "exact"
    )
    problem = when(deviation.isNull(), "missing").when(mismatch, "mismatch")
    findings = sales.select("transaction_id", inline(array(amounts))).select(
        "transaction_id",
        "measure",
        problem.alias("problem"),
        "booked",
        col("exact").cast(TOTAL).alias("expected"),
    )
    return deduplicate_sales(
        findings.filter(col("problem").isNotNull()), "measure", "problem"
    )


def check_forecasts(snapshots: DataFrame) -> DataFrame:
    """Check each model for invalid quantities, duplicate keys, stale cutoffs and date mismatches."""
    latest_cutoff = snapshots.agg(F.max("as_of_date")).scalar()
    checks = {
        "invalid_quantity": count_invalid_amounts("forecast_quantity"),
        "repeated_day": count_duplicate_keys("forecast_date", *STORE_PRODUCT_KEY),
        "other_cutoff": count_violations(col("is_latest")),
        "date_mismatch": count_if(is_misdated()),
    }
    flagged_df = snapshots.withColumn("is_latest", col("as_of_date") == latest_cutoff)
    return run_checks(flagged_df, checks, by=["model"])
