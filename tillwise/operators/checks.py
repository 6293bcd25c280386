"""Building blocks for data quality checks.

A *check* is an aggregate expression that counts violations. All checks on a table run in one pass
and return rows of ``check_name``, ``rows_checked``, ``violations`` and ``passed``, so a run reports
every problem at once. ``enforce_checks`` raises an error if any check in the report failed.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tillwise.errors import DataError
from tillwise.functions.arithmetic import is_valid_amount
from tillwise.sources.workspace import checkpoint


def run_checks(
    df: DataFrame, checks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check and ``by`` group, including checks with no violations."""
    counts = [
        violations.cast("bigint").alias(name) for name, violations in checks.items()
    ]
    totals_df = df.groupBy(*by).agg(count("*").alias("rows_checked"), *counts)
    results_df = totals_df.unpivot(
        [*by, "rows_checked"], list(checks), "check_name", "violations"
    )
    passed = (col("violations") == 0).alias("passed")
    return results_df.select(*by, "check_name", "rows_checked", "violations", passed)


def enforce_checks(results_df: DataFrame, dataset_name: str) -> None:
    """Raise a ``DataError`` listing all failed checks, if any."""
    failures = (
        results_df.filter(~col("passed"))
        .groupBy("check_name")
        .sum("violations")
        .collect()
    )
    if failures:
        details = ", ".join(
            f"{name} ({violations})" for name, violations in sorted(failures)
        )
        raise DataError(f"{dataset_name} failed checks: {details}")


def enforce_and_return(results_df: DataFrame, dataset_name: str) -> DataFrame:
    """Call ``enforce_checks`` and return the results, checkpointed to avoid recomputation."""
    results_df = checkpoint(results_df)
    enforce_checks(results_df, dataset_name)
    return results_df


def count_violations(condition: Column) -> Column:
    """Count the rows where ``condition`` is false or null."""
    return count_if(~condition.eqNullSafe(True))


def empty_table_flag() -> Column:
    """Flag an empty table, which counts as one violation."""
    return count("*") == 0


def count_duplicate_keys(*key_cols: str) -> Column:
    """Count duplicates as rows minus distinct keys. Rows with a null key column also count."""
    return count("*") - count_distinct(*key_cols)


def count_invalid_amounts(*columns: str) -> Column:
    """Count the rows in which any of the columns is not a finite, non-negative number."""
    return count_violations(
        reduce(and_, [is_valid_amount(col(column)) for column in columns])
    )


def count_unknown_labels(column: str, labels: Iterable) -> Column:
    """Count the rows whose value is null or not one of ``labels``."""
    return count_violations(col(column).isin(*labels))


def count_inconsistent_values(column: str) -> Column:
    """Count nulls in the column, plus 1 if it has more than one distinct non-null value."""
    has_multiple_values = ~F.min(column).eqNullSafe(F.max(column))
    return count_if(isnull(column)) + has_multiple_values.cast("int")
