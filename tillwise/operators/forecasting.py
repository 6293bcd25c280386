"""Recursive multi-step forecasting, where each prediction becomes history for the next day.

A forecast starts from *origins*: one row per store-product pair and ``as_of_date``, with a
``history`` array ending on that date. Each method adds a ``path`` array of predictions, which is
exploded into one row per day. Pairs are independent, so forecasting from origins needs no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    element_at,
    explode,
    flatten,
    forall,
    format_string,
    get,
    lit,
    map_from_arrays,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.errors import DataError
from tillwise.functions.arithmetic import (
    clip_at_zero,
    is_finite,
    is_valid_amount,
    round_double,
)
from tillwise.functions.calendar import DateRange, calendar_features
from tillwise.operators.demand import LAGS, SERIES_LABELS, TRAILING_MEANS, DemandSeries
from tillwise.sources.schemas import FORECAST, STORE_PRODUCT_KEY
from tillwise.sources.workspace import checkpoint

HORIZON = 14
SCORED_HORIZONS = (7, 14)
DAYS_PER_WEEK = 7

ROLLING_MEAN = "Recursive Rolling-7"
SEASONAL_NAIVE = "Seasonal Naive-7"
ZERO = "Zero Forecast"
BASELINE_METHODS = (ROLLING_MEAN, SEASONAL_NAIVE, ZERO)


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` unless there is at least one day to forecast."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")


def build_forecast_origins(
    series: DemandSeries, cutoffs: Sequence[date], history_days: int
) -> DataFrame:
    """Return each pair's last ``history_days`` quantities at each cutoff.

    Quantities after the cutoff are included as ``actuals`` for backtest scoring.
    No forecasting method reads them.
    """
    for cutoff in cutoffs:
        if series.days.offset(cutoff) + 1 < history_days or cutoff > series.days.last:
            raise DataError(
                f"incomplete history: need the {history_days} days up to {cutoff}"
            )
    observed_days = datediff("as_of_date", lit(series.days.first)) + 1
    history = F.slice(
        "quantities", observed_days - history_days + 1, history_days
    ).cast("array<double>")
    by_cutoff_df = series.quantities().withColumn(
        "as_of_date", explode(lit(list(cutoffs)))
    )
    return by_cutoff_df.select(
        *SERIES_LABELS,
        "as_of_date",
        _validate_history(history, size(history) == history_days).alias("history"),
        F.slice("quantities", observed_days + 1, max(SCORED_HORIZONS)).alias("actuals"),
    )


def build_forecast_origins_from_panel(
    panel_df: DataFrame, pairs_df: DataFrame, cutoff: date, history_days: int
) -> DataFrame:
    """Build forecast origins for the labelled ``pairs_df`` from a stored panel or feature table.

    Only the history window is read. Evaluating the result fails unless each pair has exactly one
    finite, non-negative quantity on every day in the window, so a series that ends early also fails.
    """
    history_range = DateRange.ending(cutoff, history_days)
    daily_df = (
        panel_df.filter(history_range.covers("sale_date"))
        .groupBy(*STORE_PRODUCT_KEY, col("sale_date").alias("day"))
        .agg(when(count("*") == 1, F.max("quantity").cast("double")).alias("quantity"))
    )
    observations = sort_array(collect_list(struct("day", "quantity"))).alias("seen")
    pairs_df = pairs_df.join(
        daily_df.groupBy(STORE_PRODUCT_KEY).agg(observations), STORE_PRODUCT_KEY, "left"
    )
    is_complete = col("seen.day") == sequence(
        lit(history_range.first), lit(history_range.last)
    )
    return pairs_df.select(
        *SERIES_LABELS,
        lit(cutoff).alias("as_of_date"),
        _validate_history(col("seen.quantity"), is_complete).alias("history"),
        array().cast("array<bigint>").alias("actuals"),
    )


def _validate_history(history: Column, is_complete: Column) -> Column:
    """Return ``history`` if it is complete, finite and non-negative; otherwise fail the job."""
    error_message = format_string(
        "incomplete or invalid history for store %s, product %s", *STORE_PRODUCT_KEY
    )
    is_valid = is_complete & forall(history, is_valid_amount)
    return when(is_valid, history).otherwise(raise_error(error_message))


def _trailing_mean(history: Column, num_days: int) -> Column:
    return (
        aggregate(
            F.slice(history, -num_days, num_days), lit(0.0), lambda acc, x: acc + x
        )
        / num_days
    )


def build_next_day_features(
    history: Column, forecast_date: Column
) -> dict[str, Column]:
    """Build the numeric features for ``forecast_date`` from quantities up to the previous day."""
    lags = {name: element_at(history, -days) for name, days in LAGS.items()}
    means = {
        name: _trailing_mean(history, days) for name, days in TRAILING_MEANS.items()
    }
    return calendar_features(forecast_date) | lags | means


def _explode_forecast_paths(
    origins_df: DataFrame, paths: Mapping[str, Column]
) -> DataFrame:
    """Explode paths into one row per model and day. Non-finite quantities fail on evaluation."""
    paths_by_model = map_from_arrays(lit(list(paths)), array(*paths.values()))
    error_message = format_string(
        "%s is not finite for store %s, product %s", "model", *STORE_PRODUCT_KEY
    )
    quantity = when(is_finite(col("predicted")), col("predicted"))
    daily_df = (
        origins_df.select("*", explode(paths_by_model).alias("model", "path"))
        .select("*", posexplode("path").alias("step", "predicted"))
        .withColumns(
            {
                "horizon_day": col("step") + 1,
                "forecast_date": date_add("as_of_date", col("step") + 1),
                "forecast_quantity": quantity.otherwise(raise_error(error_message)),
            }
        )
    )
    return daily_df.select(
        *FORECAST.names, get("actuals", "step").alias("actual_quantity")
    )


def _clip_prediction(prediction: Column) -> Column:
    """Clip negative predictions to 0. Non-finite values become NaN so clipping cannot mask them."""
    return when(is_finite(prediction), clip_at_zero(prediction)).otherwise(float("nan"))


def _build_recursive_forecast(
    predict: Callable[[Column, Column], Column], horizon: int
) -> Column:
    """Apply ``predict(history, forecast_date)`` at each step, appending the result to the history."""
    validate_horizon(horizon)

    def append_prediction(history: Column, step: Column) -> Column:
        return concat(history, array(predict(history, date_add("as_of_date", step))))

    steps = sequence(lit(1), lit(horizon))
    return F.slice(
        aggregate(steps, col("history"), append_prediction), -horizon, horizon
    )


def forecast_with_baselines(
    origins_df: DataFrame,
    methods: Sequence[str] = BASELINE_METHODS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast with the selected baseline methods in a single pass.

    The rolling mean averages the previous seven values, including earlier forecasts. Seasonal
    naive repeats the last week. The zero forecast is a strong MAE benchmark for intermittent
    demand, where most days have no sales.
    """
    repeated_weeks = array_repeat(
        F.slice("history", -DAYS_PER_WEEK, DAYS_PER_WEEK), horizon // DAYS_PER_WEEK + 1
    )
    paths = {
        ROLLING_MEAN: _build_recursive_forecast(
            lambda history, _: _trailing_mean(history, DAYS_PER_WEEK), horizon
        ),
        SEASONAL_NAIVE: F.slice(flatten(repeated_weeks), 1, horizon),
        ZERO: array_repeat(lit(0.0), horizon),
    }
    return _explode_forecast_paths(origins_df, {name: paths[name] for name in methods})


def forecast_with_formula(
    origins_df: DataFrame,
    formula: Callable[[dict[str, Column]], Column],
    model_name: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast in a single pass using a column expression over the numeric features."""

    def predict(history: Column, forecast_date: Column) -> Column:
        # Wrap the formula in an array so it is evaluated once, although clipping references it repeatedly.
        return transform(
            array(formula(build_next_day_features(history, forecast_date))),
            _clip_prediction,
        )[0]

    return _explode_forecast_paths(
        origins_df, {model_name: _build_recursive_forecast(predict, horizon)}
    )


def forecast_with_model(
    origins_df: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    model_name: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast with any model whose ``predict`` adds ``predicted_quantity`` to feature rows.

    The model is called once per day for all pairs. Each step is checkpointed, so the query plan
    does not grow and executor loss requires recomputing only one step.
    """
    validate_horizon(horizon)
    state_df = origins_df
    for step in range(1, horizon + 1):
        features = build_next_day_features(col("history"), date_add("as_of_date", step))
        updated_history = array_append(
            "history", _clip_prediction(col("predicted_quantity"))
        )
        predictions_df = predict(state_df.withColumns(features)).withColumn(
            "history", updated_history
        )
        state_df = checkpoint(predictions_df.select(origins_df.columns))
    return _explode_forecast_paths(
        state_df, {model_name: F.slice("history", -horizon, horizon)}
    )


def build_forecast_snapshot(
    forecast_df: DataFrame, *, keep_unrounded: bool = False
) -> DataFrame:
    """Return the forecast in the planner-facing schema, rounding quantities to three decimal places."""
    quantity = col("forecast_quantity")
    rounded_df = forecast_df.withColumns(
        {"unrounded_quantity": quantity, "forecast_quantity": round_double(quantity, 3)}
    )
    extra_cols = ["unrounded_quantity"] if keep_unrounded else []
    return rounded_df.select(*FORECAST.names, *extra_cols)
