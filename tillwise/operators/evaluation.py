"""Evaluate demand predictions on a final holdout set and the rolling folds that precede it.

*Error* is always predicted minus actual quantity, so a positive bias indicates over-forecasting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    min_by,
    raise_error,
    rint,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tillwise.errors import DataError
from tillwise.functions.arithmetic import (
    is_valid_amount,
    zero_if_null,
    percent,
    ratio,
    round_double,
)
from tillwise.functions.calendar import DateRange
from tillwise.functions.frames import alias_columns
from tillwise.functions.labels import translate
from tillwise.operators.demand import DAY_KEY, SERIES_LABELS, Demand, daily_demand
from tillwise.operators.forecasting import SCORED_HORIZONS, DAYS_PER_WEEK
from tillwise.operators.ordering import add_row_number_small, get_top_n
from tillwise.operators.sales import last_purchase_day
from tillwise.operators.slices import totals_by_slice
from tillwise.operators.snapshots import is_misdated
from tillwise.sources.schemas import STORE_PRODUCT_KEY, TOTAL
from tillwise.sources.workspace import materialise_to_parquet

HOLDOUT_DAYS = 90
FOLDS = 3
FOLD_DAYS = 30

LAG_BASELINE = "Lag 7 Baseline"
ROLLING_BASELINE = "Rolling 7 Baseline"
BASELINES = {LAG_BASELINE: "lag_7_qty", ROLLING_BASELINE: "rolling_7_avg"}

BREAKDOWNS = {
    "store": "store_id",
    "product": "product_id",
    "demand_type": "demand_type",
}


@dataclass(frozen=True)
class TrainTestSplit:
    """A test date range and a training range covering all earlier feature days."""

    training: DateRange
    testing: DateRange

    @property
    def cutoff(self) -> date:
        """The last date available for training."""
        return self.training.last


def _make_split(demand: Demand, test_days: int, days_from_end: int) -> TrainTestSplit:
    test_range = DateRange.ending(
        demand.period.last - timedelta(days_from_end), test_days
    )
    if not test_range or not demand.pairs:
        raise DataError("the split has no rows to test on")
    demand.require_feature_days(test_range.skip(-1), "a split with training rows")
    return TrainTestSplit(demand.feature_days.before(test_range.first), test_range)


def holdout_split(demand: Demand, holdout_days: int = HOLDOUT_DAYS) -> TrainTestSplit:
    """Hold out the last ``holdout_days`` days. Raises ``DataError`` if either set would be empty."""
    return _make_split(demand, holdout_days, 0)


def rolling_folds(
    demand: Demand,
    folds: int = FOLDS,
    fold_days: int = FOLD_DAYS,
    holdout_days: int = HOLDOUT_DAYS,
) -> dict[int, TrainTestSplit]:
    """Return consecutive splits, numbered from 1, with the last ending where the holdout begins."""
    return {
        fold: _make_split(demand, fold_days, holdout_days + (folds - fold) * fold_days)
        for fold in range(1, folds + 1)
    }


def validation_days(folds: Mapping[int, TrainTestSplit]) -> DateRange:
    """Return the date range spanning the validation periods of all folds."""
    return DateRange(folds[min(folds)].testing.first, folds[max(folds)].testing.last)


def with_fold(features_df: DataFrame, folds: Mapping[int, TrainTestSplit]) -> DataFrame:
    """Filter to validation rows and add each row's fold number as ``fold``."""
    fold_exprs = [
        when(split.testing.covers("sale_date"), n) for n, split in folds.items()
    ]
    validation_df = features_df.filter(validation_days(folds).covers("sale_date"))
    return validation_df.withColumn("fold", coalesce(*fold_exprs))


def error_metrics(error: Column, scale: int = 1) -> dict[str, Column]:
    """Return count, MAE, RMSE and bias aggregates for errors given in ``1 / scale`` units."""
    return {
        "observations": count("*"),
        "mae": avg(F.abs(error)) / scale,
        "rmse": sqrt(avg(error * error)) / scale,
        "bias": avg(error) / scale,
    }


def _prediction_metrics(prediction_col: str) -> dict[str, Column]:
    error = col(prediction_col) - col("quantity")
    if prediction_col in BASELINES.values():
        # Baseline errors are multiples of 1/7. Sum them as whole numbers so equal errors tie exactly.
        return error_metrics(rint(error * DAYS_PER_WEEK), DAYS_PER_WEEK)
    return error_metrics(error)


def score_models(
    df: DataFrame, models: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per group and model in one pass. ``models`` maps names to prediction columns."""
    metric_structs = [
        struct(
            lit(model).alias("model"),
            *alias_columns(_prediction_metrics(prediction_col)),
        )
        for model, prediction_col in models.items()
    ]
    scores_df = df.groupBy(*group_cols).agg(array(metric_structs).alias("scores"))
    return scores_df.select(*group_cols, inline("scores"))


def fold_summary(scores_df: DataFrame) -> DataFrame:
    """Return each model's mean MAE, mean RMSE and sample standard deviation of MAE across folds."""
    summary_df = scores_df.groupBy("model").agg(
        count("*").alias("folds"),
        avg("mae").alias("mean_mae"),
        stddev_samp("mae").alias("std_mae"),
        avg("rmse").alias("mean_rmse"),
    )
    return add_row_number_small(summary_df, ["mean_mae", "model"])


def highest_error_products(features_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products with the highest rolling baseline MAE."""
    product_cols = ["product_id", "product_name", "category"]
    scores_df = features_df.groupBy(product_cols).agg(
        *alias_columns(_prediction_metrics(BASELINES[ROLLING_BASELINE]))
    )
    return get_top_n(scores_df, [desc("mae"), "product_id"], top_n)


def prediction_errors(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per validation row and model, adding error columns and the demand type."""
    prediction_cols = [col(column).alias(model) for model, column in models.items()]
    id_cols = ["fold", "sale_date", "store_id", "product_id", "quantity"]
    error = col("predicted_quantity") - col("quantity")
    return df.unpivot(
        id_cols, prediction_cols, "model", "predicted_quantity"
    ).withColumns(
        {
            "signed_error": error,
            "absolute_error": F.abs(error),
            "squared_error": error * error,
            "demand_type": when(col("quantity") == 0, "Zero Sales").otherwise(
                "Positive Sales"
            ),
        }
    )


def error_breakdown(errors_df: DataFrame) -> DataFrame:
    """Pool ``prediction_errors`` into metrics per model: by store, product, demand type and overall."""
    error_cols = ("absolute_error", "squared_error", "signed_error")
    totals_df = errors_df.groupBy("model", *BREAKDOWNS.values()).agg(
        count("*").alias("rows"), *[F.sum(name).alias(name) for name in error_cols]
    )
    dimensions = [col(column).alias(name) for name, column in BREAKDOWNS.items()]
    row_count = F.sum("rows")
    return (
        totals_df.withColumn("overall", lit("All"))
        .unpivot(
            ["model", "rows", *error_cols],
            [*dimensions, "overall"],
            "breakdown",
            "group_value",
        )
        .groupBy("model", "breakdown", "group_value")
        .agg(
            row_count.alias("observations"),
            (F.sum("absolute_error") / row_count).alias("mae"),
            sqrt(F.sum("squared_error") / row_count).alias("rmse"),
            (F.sum("signed_error") / row_count).alias("bias"),
        )
    )


def rounded_predictions(predictions_df: DataFrame) -> DataFrame:
    """Round holdout predictions to two decimal places for reporting, then add the absolute error."""
    rounded = round_double(col("predicted_quantity"), 2)
    return predictions_df.select(
        *["sale_date", *SERIES_LABELS, "quantity"],
        rounded.alias("predicted_quantity"),
        F.abs(col("quantity") - rounded).alias("absolute_error"),
    )


def actual_vs_predicted(predictions_df: DataFrame, num_days: int = 30) -> DataFrame:
    """Sum the last ``num_days`` days of ``rounded_predictions`` by date and store-product slice."""
    cutoff = predictions_df.agg(date_sub(F.max("sale_date"), num_days)).scalar()
    recent_df = predictions_df.filter(col("sale_date") > cutoff)
    agg_exprs = {
        "quantity": F.sum("quantity"),
        "predicted_quantity": F.sum(col("predicted_quantity").cast(TOTAL)),
    }
    slices_df = totals_by_slice(
        recent_df, ["store_id", "product_name"], ["sale_date"], agg_exprs
    )
    return slices_df.withColumn(
        "predicted_quantity", col("predicted_quantity").cast("double")
    )


def leaderboard(scores_df: DataFrame) -> DataFrame:
    """Rank models by MAE and RMSE, and add their MAE improvement over the rolling baseline."""
    global_window = Window.partitionBy()
    baseline_mae = F.max(when(col("model") == ROLLING_BASELINE, col("mae"))).over(
        global_window
    )
    ranked_df = scores_df.withColumns(
        {
            "mae_improvement_pct": percent(baseline_mae - col("mae"), baseline_mae),
            "mae_rank": row_number().over(global_window.orderBy("mae", "model")),
            "rmse_rank": row_number().over(global_window.orderBy("rmse", "model")),
        }
    )
    return ranked_df.orderBy("mae_rank")


def best_models(leaderboard_df: DataFrame) -> DataFrame:
    """Return one row with the leaderboard's best model by MAE and by RMSE."""
    return leaderboard_df.groupBy("testing_rows", "holdout_days").agg(
        count("*").alias("models_compared"),
        min_by("model", "mae_rank").alias("best_by_mae"),
        F.min("mae").alias("best_mae"),
        min_by("model", "rmse_rank").alias("best_by_rmse"),
        F.min("rmse").alias("best_rmse"),
    )


def score_backtest(
    forecasts_df: DataFrame, folds: Mapping[int, TrainTestSplit]
) -> DataFrame:
    """Compute metrics per fold, method and horizon, over all forecast days within that horizon.

    Each forecast row must include the actual quantity for its pair and day, or the job fails.
    """
    error_message = format_string(
        "no actual for store %s, product %s on %s",
        "store_id",
        "product_id",
        col("forecast_date").cast("string"),
    )
    by_horizon_df = forecasts_df.select(
        col("as_of_date").alias("cutoff_date"),
        col("model").alias("method"),
        explode(lit(list(SCORED_HORIZONS))).alias("horizon_days"),
        "horizon_day",
        col("forecast_quantity").alias("forecast"),
        coalesce("actual_quantity", raise_error(error_message)).alias("actual"),
    ).filter(col("horizon_day") <= col("horizon_days"))
    metrics = error_metrics(col("forecast") - col("actual"))
    metrics["volume_ratio"] = ratio(F.sum("forecast"), F.sum("actual"))
    fold = translate(
        "cutoff_date", {split.cutoff: number for number, split in folds.items()}
    )
    results_df = by_horizon_df.groupBy("cutoff_date", "method", "horizon_days").agg(
        *alias_columns(metrics)
    )
    return results_df.select(fold.alias("fold"), "*")


def score_snapshots(snapshots_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Score saved forecasts against actual demand, per model, cutoff and horizon.

    A forecast row is scored only if it is unique, correctly dated, finite, non-negative and no
    later than the last purchase date. Sales before the earliest forecast date are not aggregated.
    """
    forecast_key = ["model", "as_of_date", *STORE_PRODUCT_KEY, "horizon_day"]
    is_valid = is_valid_amount(col("forecast_quantity")) & ~is_misdated()
    valid_df = materialise_to_parquet(
        snapshots_df.filter(col("horizon_day").between(1, max(SCORED_HORIZONS)))
        .groupBy(forecast_key)
        .agg(
            count("*").alias("times"),
            F.max(when(is_valid, col("forecast_quantity"))).alias("forecast"),
            F.max("forecast_date").alias("sale_date"),
        )
        .filter((col("times") == 1) & isnotnull("forecast"))
        .filter(col("sale_date") <= last_purchase_day(sales_df))
    )
    recent_sales_df = sales_df.filter(
        col("sale_date") >= valid_df.agg(F.min("sale_date")).scalar()
    )
    demand_df = daily_demand(recent_sales_df).select(*DAY_KEY, "quantity")
    actual = zero_if_null("quantity")
    metrics = error_metrics(col("forecast") - actual)
    metrics["volume_ratio"] = ratio(F.sum("forecast"), F.sum(actual))
    return (
        valid_df.join(demand_df, DAY_KEY, "left")
        .withColumn("horizon_days", explode(lit(list(SCORED_HORIZONS))))
        .filter(col("horizon_day") <= col("horizon_days"))
        .groupBy("model", "as_of_date", "horizon_days")
        .agg(*alias_columns(metrics))
    )


def backtest_summary(results_df: DataFrame, rank_by: str = "rmse") -> DataFrame:
    """Average metrics across folds (unweighted) and rank methods by ``rank_by`` within each horizon."""
    mean_exprs = [
        avg(name).alias(f"mean_{name}")
        for name in ("mae", "rmse", "bias", "volume_ratio")
    ]
    summary_df = results_df.groupBy("horizon_days", "method").agg(*mean_exprs)
    ranked_df = add_row_number_small(
        summary_df, [f"mean_{rank_by}", "method"], within=["horizon_days"]
    )
    return ranked_df.select(*summary_df.columns, "position")
