"""Test demand features, recursive forecasts and evaluation against hand-calculated series."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.builders import LAST_DAY, days_ago, frame, collect_sorted_rows, make_sale
from tillwise.functions.calendar import DateRange
from tillwise.functions.frames import alias_columns
from tillwise.operators import evaluation, forecasting
from tillwise.operators.demand import LAGS, TRAILING_MEANS, Demand
from tillwise.operators.forecasting import (
    ROLLING_MEAN,
    SEASONAL_NAIVE,
    ZERO,
    forecast_with_baselines,
)
from tillwise.plans import features
from tillwise.sources import schemas

PANEL_SCHEMA = "sale_date date, store_id string, product_id string, product_name string, category string"


def make_demand(spark, sales) -> Demand:
    stores_df = frame(spark, "store_id string", [("S1",), ("S2",)])
    products_df = frame(spark, schemas.PRODUCTS, [("P1", "Tea", "Drinks")])
    return Demand.measure(frame(spark, schemas.SALES, sales), stores_df, products_df)


def make_three_week_sales() -> list[dict]:
    """Build sales for January 1-21: on day n, S1 sells n units (none on the 6th) and S2 sells 100 + n."""
    days = {n: date(2026, 1, n) for n in range(1, 22)}
    s1_sales = [make_sale(f"A{n}", day, n) for n, day in days.items() if n != 6]
    return s1_sales + [
        make_sale(f"B{n}", day, 100 + n, store_id="S2") for n, day in days.items()
    ]


def features_by_day(spark, sales) -> dict:
    rows = collect_sorted_rows(
        make_demand(spark, sales).features(),
        "store_id",
        "sale_date",
        "quantity",
        *LAGS,
        *TRAILING_MEANS,
    )
    return {(store_id, sale_date.day): values for store_id, sale_date, *values in rows}


def test_features_use_only_prior_days_of_same_series(spark):
    base_features = features_by_day(spark, make_three_week_sales())
    assert {day for _, day in base_features} == set(range(15, 22))
    assert base_features["S1", 21] == [21, 20, 14, 7, 17, 10.2]
    assert base_features["S1", 20][3] == 0
    assert base_features["S2", 21] == [121, 120, 114, 107, 117, 110.5]

    spike_features = features_by_day(
        spark, [*make_three_week_sales(), make_sale("spike", date(2026, 1, 21), 1000)]
    )
    assert spike_features == base_features | {("S1", 21): [1021, 20, 14, 7, 17, 10.2]}


@pytest.mark.parametrize(
    ("sales", "cells"),
    [([], 0), ([make_sale("refund", quantity=-1)], 0), ([make_sale("T")], 2)],
)
def test_insufficient_history_produces_no_features(spark, sales, cells):
    demand = make_demand(spark, sales)
    assert (demand.panel().count(), demand.features().count()) == (cells, 0)


def make_panel_rows(
    store_id: str, quantities, last_day: date = LAST_DAY
) -> list[tuple]:
    start_ordinal = last_day.toordinal() - len(quantities) + 1
    return [
        (date.fromordinal(start_ordinal + n), store_id, "P1", "Tea", "Drinks", quantity)
        for n, quantity in enumerate(quantities)
    ]


def make_forecast_origins(spark, rows, history_days: int = 7):
    panel_df = frame(spark, f"{PANEL_SCHEMA}, quantity double", rows)
    store_products_df = panel_df.drop("sale_date", "quantity").distinct()
    return forecasting.build_forecast_origins_from_panel(
        panel_df, store_products_df, LAST_DAY, history_days
    )


def paths(forecast_df) -> dict[str, list[float]]:
    quantities_by_store = {}
    for store_id, _, quantity in collect_sorted_rows(
        forecast_df, "store_id", "horizon_day", "forecast_quantity"
    ):
        quantities_by_store.setdefault(store_id, []).append(quantity)
    return quantities_by_store


def test_rolling_mean_is_recursive_and_ignores_days_outside_window(spark):
    rows = make_panel_rows("S1", [900, 1, 2, 3, 4, 5, 6, 7, 900], days_ago(-1))
    rows += make_panel_rows("S2", [3] * 7)
    forecast_df = forecast_with_baselines(
        make_forecast_origins(spark, rows), [ROLLING_MEAN]
    )
    result = paths(forecast_df)
    assert result["S1"][:2] == [4, 31 / 7]
    assert result["S2"] == [3] * 14
    expected_dates = {(LAST_DAY, days_ago(-day), day) for day in range(1, 15)}
    assert (
        set(
            collect_sorted_rows(
                forecast_df, "as_of_date", "forecast_date", "horizon_day"
            )
        )
        == expected_dates
    )
    assert paths(forecasting.build_forecast_snapshot(forecast_df))["S1"][:2] == [
        4,
        4.429,
    ]


def test_naive_baselines_repeat_last_week_or_predict_zero(spark):
    origins = make_forecast_origins(spark, make_panel_rows("S1", range(1, 11)))
    assert paths(forecast_with_baselines(origins, [SEASONAL_NAIVE])) == {
        "S1": [*range(4, 11)] * 2
    }
    assert paths(forecast_with_baselines(origins, [ZERO], 3)) == {"S1": [0, 0, 0]}


ONE_WEEK_ROWS = make_panel_rows("S1", [1] * 7)


@pytest.mark.parametrize(
    "rows",
    [
        *[
            make_panel_rows("S1", [1] * 6 + [value])
            for value in (-1, math.nan, math.inf, None)
        ],
        ONE_WEEK_ROWS[1:],
        make_panel_rows("S1", [1] * 3, days_ago(7))
        + ONE_WEEK_ROWS[:4]
        + ONE_WEEK_ROWS[5:],
        ONE_WEEK_ROWS + ONE_WEEK_ROWS[:1],
        ONE_WEEK_ROWS + make_panel_rows("stopped", [1] * 7, days_ago(30)),
    ],
)
def test_forecast_fails_on_incomplete_or_invalid_history(spark, rows):
    with pytest.raises(PySparkException, match="incomplete or invalid history"):
        forecast_with_baselines(
            make_forecast_origins(spark, rows), [ROLLING_MEAN]
        ).collect()


@pytest.mark.parametrize("horizon", [0, -1])
def test_rejects_non_positive_horizon(spark, horizon):
    with pytest.raises(ValueError, match="at least 1"):
        forecast_with_baselines(
            make_forecast_origins(spark, ONE_WEEK_ROWS), horizon=horizon
        )


@pytest.fixture(params=["formula", "model"])
def forecast_with(request, spark):
    """Return a function that recursively forecasts two constant series with a stub formula or model."""
    origins = make_forecast_origins(
        spark, make_panel_rows("S1", [1] * 28) + make_panel_rows("S2", [4] * 28), 28
    )

    def run_forecast(formula, horizon):
        def predict(df):
            columns = {name: col(name) for name in df.columns}
            return df.withColumn("predicted_quantity", formula(columns).cast("double"))

        if request.param == "formula":
            return paths(
                forecasting.forecast_with_formula(origins, formula, "Stub", horizon)
            )
        return paths(forecasting.forecast_with_model(origins, predict, "Stub", horizon))

    return run_forecast


def test_predictions_feed_back_into_lags_and_trailing_means(forecast_with):
    def formula(feature_cols):
        history_sum = sum(feature_cols[name] for name in (*LAGS, *TRAILING_MEANS))
        return history_sum / 4 + feature_cols["day_of_week"]

    expected = [1] * 28
    for day in range(1, 16):
        lag_sum = expected[-1] + expected[-7] + expected[-14]
        mean_sum = sum(expected[-7:]) / 7 + sum(expected[-28:]) / 28
        expected.append((lag_sum + mean_sum) / 4 + days_ago(-day).weekday())
    assert forecast_with(formula, 15)["S1"] == pytest.approx(expected[28:])


def test_negative_predictions_are_clipped_before_they_feed_back(forecast_with):
    result = forecast_with(lambda feature_cols: 2 - feature_cols["lag_1_qty"], 2)
    assert result == {"S1": [1, 1], "S2": [0, 2]}


@pytest.mark.parametrize("value", [math.nan, math.inf, -math.inf, None])
def test_forecast_fails_on_non_finite_prediction(forecast_with, value):
    with pytest.raises(PySparkException, match="not finite"):
        forecast_with(lambda _: lit(value), 1)


def test_bias_is_negative_for_an_under_forecast(spark):
    metrics_df = frame(spark, "error double", [(0.0,), (-2.0,)]).agg(
        *alias_columns(evaluation.error_metrics(col("error")))
    )
    assert collect_sorted_rows(metrics_df) == [(2, 1, math.sqrt(2), -1)]


def test_folds_are_consecutive_and_end_before_the_holdout(spark):
    demand = make_demand(spark, [make_sale("first", days_ago(300)), make_sale("last")])
    folds = evaluation.rolling_folds(demand)
    assert [split.cutoff for split in folds.values()] == [
        days_ago(n) for n in (180, 150, 120)
    ]
    assert {split.training.first for split in folds.values()} == {days_ago(286)}
    assert evaluation.validation_days(folds) == DateRange(days_ago(179), days_ago(90))
    assert evaluation.holdout_split(demand).testing == DateRange(days_ago(89), LAST_DAY)


def test_backtest_fails_on_missing_actuals(spark):
    demand = make_demand(spark, [make_sale("first", days_ago(60)), make_sale("last")])
    folds = evaluation.rolling_folds(demand, folds=1, fold_days=13, holdout_days=0)
    origins = forecasting.build_forecast_origins(
        demand.series(demand.period), [folds[1].cutoff], 7
    )
    with pytest.raises(PySparkException, match="no actual"):
        evaluation.score_backtest(forecast_with_baselines(origins), folds).collect()
