"""Test exact rounding, boolean flags, calendar fields, row numbering and ranking."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, desc

from tests.builders import frame, collect_sorted_rows
from tillwise.functions.arithmetic import is_valid_amount, round_ratio
from tillwise.functions.labels import is_promoted
from tillwise.operators.ordering import (
    dense_rank_descending,
    add_row_number,
    add_row_number_by_group,
)
from tillwise.operators.warehouse import build_date_dimension


@pytest.mark.parametrize(
    ("half_even", "rounding"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_round_ratio_is_exact_without_double_rounding(spark, half_even, rounding):
    pairs = [
        (Decimal(numerator), Decimal(denominator))
        for numerator in range(-30, 30)
        for denominator in (-200, 7, 8, 200)
    ]
    pairs.append((Decimal("4999999999999999999.99"), Decimal("1000000000000000000000")))
    df = frame(spark, "a decimal(24,2), b decimal(24,2)", [*pairs, (1, 0), (None, 1)])
    result = collect_sorted_rows(
        df.withColumn("q", round_ratio(col("a"), col("b"), 2, half_even=half_even))
    )
    expected = {
        (a, b): float((a / b).quantize(Decimal("0.01"), rounding)) for a, b in pairs
    }
    assert {(a, b): q for a, b, q in result} == expected | {
        (1, 0): None,
        (None, 1): None,
    }


def test_only_finite_non_negative_numbers_are_valid_amounts(spark):
    values = [0.0, -0.0, 2.5, -0.001, math.nan, math.inf, -math.inf, None]
    df = frame(spark, "n int, x double", enumerate(values))
    result = collect_sorted_rows(
        df.select("n", is_valid_amount(col("x")).alias("valid"))
    )
    assert [valid for _, valid in result] == [True] * 3 + [False] * 5


def test_is_promoted_parses_flag_variants(spark):
    expected_by_flag = {
        " TRUE ": True,
        "1": True,
        "Yes": True,
        "t": True,
        "2": False,
        "no": False,
        None: False,
    }
    df = frame(spark, "flag string", [(flag,) for flag in expected_by_flag])
    assert (
        dict(collect_sorted_rows(df.withColumn("promoted", is_promoted(col("flag")))))
        == expected_by_flag
    )


def test_date_dimension_handles_date_skipped_by_session_time_zone(spark):
    samoa_session = spark.newSession()
    samoa_session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    skipped_date = date(2011, 12, 30)
    assert collect_sorted_rows(
        build_date_dimension(frame(samoa_session, "sale_date date", [(skipped_date,)]))
    ) == [(20111230, skipped_date, 30, 12, "December", 4, 2011, 5, "Friday", False)]


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a skewed DataFrame with ties and nulls, plus its sorted rows. AQE coalescing is disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aaaabc"), rng.choice([None, 0, 0, rng.randrange(99)]))
        for n in range(500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    return frame(session, "id int, kind string, value int", rows), sorted_rows


def test_row_numbers_are_consecutive_across_partitions(scattered):
    df, sorted_rows = scattered
    numbered_df = add_row_number(df, [desc("value"), "id"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [(n, *row) for n, row in enumerate(sorted_rows, 1)]
    assert add_row_number(df.limit(0), ["id"]).collect() == []


def test_row_numbers_restart_in_each_group(scattered):
    df, sorted_rows = scattered
    groups = [[row for row in sorted_rows if row[1] == kind] for kind in "abc"]
    expected = {(n, *row) for group in groups for n, row in enumerate(group, 1)}
    assert (
        set(
            collect_sorted_rows(
                add_row_number_by_group(df, ["kind"], [desc("value"), "id"])
            )
        )
        == expected
    )


def test_dense_rank_gives_ties_equal_rank_and_puts_nulls_last(scattered):
    df, sorted_rows = scattered
    distinct_values = list(dict.fromkeys(row[2] for row in sorted_rows))
    expected = {(*row, distinct_values.index(row[2]) + 1) for row in sorted_rows}
    assert (
        set(collect_sorted_rows(dense_rank_descending(df, "value", "rank"))) == expected
    )
