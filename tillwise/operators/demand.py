"""Daily demand per store-product pair, zero-filled for days without sales.

The date-store-product grid is sparse, so only days with sales are shuffled and sorted. They are
aggregated into one array of cumulative sums per pair, spanning the full date range. A day's
quantity, lags and trailing means are each derived from the difference of two array elements.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    date_add,
    datediff,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from tillwise.errors import DataError
from tillwise.functions.arithmetic import zero_if_null, ratio
from tillwise.functions.calendar import DateRange, calendar_features
from tillwise.functions.frames import alias_columns, union_by_name
from tillwise.operators.sales import deduplicate_sales, is_purchase
from tillwise.session import (
    ROWS_PER_TASK,
    run_concurrently,
    repartition_by_keys,
    estimate_num_partitions,
)
from tillwise.sources.schemas import STORE_PRODUCT_KEY
from tillwise.sources.workspace import checkpoint

DAY_KEY = ["sale_date", *STORE_PRODUCT_KEY]
SERIES_LABELS = [*STORE_PRODUCT_KEY, "product_name", "category"]
SECONDARY_MEASURES = ("revenue", "profit", "avg_discount", "promotion_rate")

# Lag and trailing-mean feature names, mapped to their lookback in days.
LAGS = {"lag_1_qty": 1, "lag_7_qty": 7, "lag_14_qty": 14}
TRAILING_MEANS = {"rolling_7_avg": 7, "rolling_28_avg": 28}
WARM_UP_DAYS = max(LAGS.values())
LOOKBACK_DAYS = max(TRAILING_MEANS.values())

CATEGORICAL_FEATURES = ("store_id", "product_id", "category")
NUMERIC_FEATURES = (
    "day_of_week",
    "month",
    "quarter",
    "year",
    "is_weekend",
    *LAGS,
    *TRAILING_MEANS,
)

EMPTY_DATE_RANGE = DateRange.ending(date(1970, 1, 1), 0)


def encoded_feature_name() -> Column:
    """Build a feature name from ``column`` and, for one-hot encoded features, ``value``."""
    categorical_name = format_string("categorical__%s_%s", "column", "value")
    numeric_name = format_string("numeric__%s", "column")
    return when(col("column").isin(*CATEGORICAL_FEATURES), categorical_name).otherwise(
        numeric_name
    )


def daily_totals(purchases_df: DataFrame) -> DataFrame:
    """Aggregate sums and counts per day and pair. The results are additive across batches."""
    sum_cols = ("quantity", "revenue", "profit", "discount_pct", "promotion")
    return purchases_df.groupBy(DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        count("discount_pct").alias("discounts"),
        count("promotion").alias("promotions"),
    )


def demand_measures() -> dict[str, Column]:
    """Return the five demand measures derived from ``daily_totals``, with 0 for missing values."""
    return {
        "quantity": col("quantity"),
        "revenue": zero_if_null("revenue"),
        "profit": zero_if_null("profit"),
        "avg_discount": zero_if_null(ratio(col("discount_pct"), col("discounts"))),
        "promotion_rate": zero_if_null(ratio(col("promotion"), col("promotions"))),
    }


def daily_demand(sales_df: DataFrame) -> DataFrame:
    """Return units, revenue, profit, mean discount and promotion rate per day and pair with purchases."""
    # Duplicates share the same DAY_KEY, so deduplication and aggregation need only one shuffle.
    purchases_df = deduplicate_sales(
        repartition_by_keys(sales_df.filter(is_purchase()), *DAY_KEY), *DAY_KEY
    )
    return daily_totals(purchases_df).select(
        *DAY_KEY, *alias_columns(demand_measures())
    )


def assortment(
    stores_df: DataFrame, products_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Return the Cartesian product of stores and products, with one row per demand series.

    Stores are hashed into ``num_buckets`` buckets and products are replicated to each bucket, so
    the join runs in parallel regardless of which side Spark broadcasts.
    """
    bucketed_df = stores_df.selectExpr(
        "store_id", f"pmod(xxhash64(store_id), {num_buckets}) AS tile"
    )
    replicated_df = products_df.selectExpr(
        "*", f"explode(sequence(0L, {num_buckets - 1})) AS tile"
    )
    pairs_df = bucketed_df.repartition(num_buckets, "tile").join(
        replicated_df.repartition(num_buckets, "tile"), "tile"
    )
    return pairs_df.select(SERIES_LABELS)


def _units_sold_sql(start: str, end: str) -> str:
    """Return SQL for the units sold from day offset ``start`` (inclusive) to ``end`` (exclusive)."""
    return f"(sold_before[{end}] - sold_before[{start}])"


@dataclass(frozen=True)
class DemandSeries:
    """Cumulative demand, one row per pair. ``sold_before[i]`` sums the first ``i`` days' units."""

    frame: DataFrame
    days: DateRange
    pairs: int

    @property
    def tasks(self) -> int:
        """The estimated number of partitions needed to process the series."""
        return estimate_num_partitions(
            self.frame.sparkSession, self.pairs * len(self.days)
        )

    def training_rows(self, date_range: DateRange) -> int:
        """Return the feature row count for ``date_range``. Raises ``DataError`` if it is zero."""
        self._require_features(date_range)
        if not date_range or not self.pairs:
            raise DataError("there are no training rows")
        return self.pairs * len(date_range)

    def padded(self, min_days: int) -> Self:
        """Return the series left-padded with zero demand to at least ``min_days`` days."""
        padding_days = max(0, min_days - len(self.days))
        padded_totals = concat(
            array_repeat(lit(0).cast("bigint"), padding_days), "sold_before"
        )
        padded_range = DateRange.ending(self.days.last, len(self.days) + padding_days)
        return replace(
            self,
            frame=self.frame.withColumn("sold_before", padded_totals),
            days=padded_range,
        )

    def _require_features(self, date_range: DateRange) -> None:
        if date_range and (
            self.days.offset(date_range.first) < WARM_UP_DAYS
            or date_range.last > self.days.last
        ):
            raise DataError(
                f"no features for {date_range.first} to {date_range.last} in this series"
            )

    def quantities(self) -> DataFrame:
        """Return one row per pair, with daily units sold in the ``quantities`` array."""
        daily_sql = f"transform(sequence(1, size(sold_before) - 1), day -> {_units_sold_sql('day - 1', 'day')})"
        return self.frame.selectExpr(*SERIES_LABELS, f"{daily_sql} AS quantities")

    def panel(self) -> DataFrame:
        """Explode the series into one row per day and pair."""
        return self._one_row_per_day(self.days)

    def features(self, date_range: DateRange) -> DataFrame:
        """Return the panel for ``date_range`` with calendar, lag and trailing-mean features.

        Trailing means exclude the current day and use a shorter window when history is limited.
        """
        self._require_features(date_range)
        lag_exprs = [
            f"double({_units_sold_sql(f'offset - {lag}', f'offset - {lag - 1}')}) AS {name}"
            for name, lag in LAGS.items()
        ]
        mean_exprs = [
            f"{_units_sold_sql(f'greatest(offset - {n}, 0)', 'offset')} / least(offset, {n}) AS {name}"
            for name, n in TRAILING_MEANS.items()
        ]
        calendar_cols = alias_columns(calendar_features(col("sale_date")))
        return self._one_row_per_day(
            date_range, *calendar_cols, *map(expr, lag_exprs + mean_exprs)
        )

    def _one_row_per_day(
        self, date_range: DateRange, *derived_cols: Column
    ) -> DataFrame:
        first_offset = self.days.offset(date_range.first)
        last_offset = self.days.offset(date_range.last)
        # sequence() counts down when its bounds are reversed, so an empty range needs the filter.
        exploded_df = self.frame.filter(lit(first_offset <= last_offset)).selectExpr(
            "*", f"explode(sequence({first_offset}, {last_offset})) AS offset"
        )
        measure_exprs = [f"{_units_sold_sql('offset', 'offset + 1')} AS quantity"]
        if "measures" in self.frame.columns:
            measure_exprs += [
                f"nvl(measures[offset].{name}, 0) AS {name}"
                for name in SECONDARY_MEASURES
            ]
        dated_df = exploded_df.withColumn(
            "sale_date", date_add(lit(self.days.first), "offset")
        )
        return dated_df.select(
            "sale_date", *SERIES_LABELS, *map(expr, measure_exprs), *derived_cols
        )


@dataclass(frozen=True)
class Demand:
    """The demand of every listed pair on every day from the first purchase to the last."""

    sales: DataFrame
    stores: DataFrame
    products: DataFrame
    period: DateRange
    pairs: int
    cells_per_task: int = ROWS_PER_TASK

    @classmethod
    def measure(
        cls, sales_df: DataFrame, stores_df: DataFrame, products_df: DataFrame
    ) -> Self:
        """Compute the period and pair count. Sales with unknown IDs count towards the period."""
        bounds_df = sales_df.filter(is_purchase()).agg(
            F.min("sale_date"), F.max("sale_date")
        )
        (first_date, last_date), store_count, product_count = run_concurrently(
            sales_df.sparkSession, bounds_df.first, stores_df.count, products_df.count
        )
        period = DateRange(first_date, last_date) if first_date else EMPTY_DATE_RANGE
        return cls(
            sales_df, stores_df, products_df, period, store_count * product_count
        )

    @property
    def feature_days(self) -> DateRange:
        """The date range with all lag features available, after the two-week warm-up."""
        return self.period.skip(WARM_UP_DAYS)

    def require_feature_days(self, date_range: DateRange, purpose: str) -> None:
        """Raise ``DataError`` if the sales history is too short for features on ``date_range``."""
        if date_range.first < self.feature_days.first:
            required_days = (
                len(DateRange(date_range.first, self.period.last)) + WARM_UP_DAYS
            )
            raise DataError(
                f"{purpose} needs {required_days} days of sales, found {len(self.period)}"
            )

    def panel(self) -> DataFrame:
        """Return one row per day and pair with the five demand measures."""
        return self.series(self.period, measures=True).panel()

    def features(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the panel with model features for ``date_range``, defaulting to ``feature_days``."""
        date_range = self.feature_days if date_range is None else date_range
        start = max(self.period.first, date_range.first - timedelta(LOOKBACK_DAYS))
        return self.series(DateRange(start, date_range.last), measures=True).features(
            date_range
        )

    def history(self, until: date | None = None) -> DemandSeries:
        """Return the series from the start of the period, checkpointed for repeated reads."""
        series = self.series(DateRange(self.period.first, until or self.period.last))
        return replace(series, frame=checkpoint(series.frame))

    def series(self, date_range: DateRange, *, measures: bool = False) -> DemandSeries:
        """Build each pair's series of units and optional ``measures``, reading only ``date_range``."""
        spark = self.sales.sparkSession
        daily_df = daily_demand(
            self.sales.filter(date_range.covers("sale_date"))
        ).select(
            *STORE_PRODUCT_KEY,
            datediff("sale_date", lit(date_range.first)).alias("offset"),
            "quantity",
            struct(*SECONDARY_MEASURES).alias("measures"),
        )
        # A sentinel row just past the last day marks a pair as in the assortment and ends its final gap.
        sentinel_df = assortment(
            self.stores, self.products, estimate_num_partitions(spark, self.pairs)
        )
        combined_df = union_by_name(
            [daily_df, sentinel_df.withColumn("offset", lit(len(date_range)))]
        )
        preceding_window = (
            Window.partitionBy(STORE_PRODUCT_KEY)
            .orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sparse_df = (
            combined_df.repartition(
                estimate_num_partitions(
                    spark, self.pairs * len(date_range), self.cells_per_task
                ),
                *STORE_PRODUCT_KEY,
            )
            .withColumn(
                "sold_before", zero_if_null(F.sum("quantity").over(preceding_window))
            )
            .groupBy(STORE_PRODUCT_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("product_name", "category", "offset")
                ],
                _collect_by_day_offset("sold_before"),
                _collect_by_day_offset("measures"),
            )
        )
        dense_df = sparse_df.filter(col("offset") == len(date_range)).select(
            *SERIES_LABELS,
            _fill_gaps("sold_before", "day.value"),
            _fill_gaps("measures", "NULL"),
        )
        return DemandSeries(
            dense_df if measures else dense_df.drop("measures"), date_range, self.pairs
        )


def _collect_by_day_offset(column: str) -> Column:
    """Collect a pair's rows, at most one per day, into a sorted array of ``(offset, value)`` structs."""
    return expr(
        f"sort_array(collect_list(struct(offset, {column} AS value))) AS {column}"
    )


def _fill_gaps(column: str, fill_sql: str) -> Column:
    """Densify an ``(offset, value)`` array, filling the gap before each ``day`` with ``fill_sql``."""
    gap_length_sql = f"day.offset - nvl(get({column}, i - 1).offset, -1) - 1"
    segment_sql = (
        f"concat(array_repeat({fill_sql}, {gap_length_sql}), array(day.value))"
    )
    return expr(f"flatten(transform({column}, (day, i) -> {segment_sql})) AS {column}")
