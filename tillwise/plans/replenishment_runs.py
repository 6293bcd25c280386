"""Sales-to-replenishment pipeline with four persisted stages: features, forecast, risk and plan.

Each stage validates its inputs and is published atomically. An interrupted run resumes after the
last completed stage, and a changed input table invalidates only the stages that depend on it.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.errors import DataError
from tillwise.functions.calendar import DateRange
from tillwise.models.poisson import fit_poisson
from tillwise.operators import forecasting, risk
from tillwise.operators.demand import LOOKBACK_DAYS, WARM_UP_DAYS, DemandSeries
from tillwise.operators.forecasting import ROLLING_MEAN, DAYS_PER_WEEK
from tillwise.plans.job import Job, build_demand
from tillwise.plans.stock_planning import save_plan, save_risk
from tillwise.sources.releases import Draft
from tillwise.sources.tables import RetailTables
from tillwise.sources.workspace import checkpoint

Forecaster = Callable[[DemandSeries], DataFrame]


def _save_features(job: Job, draft: Draft) -> None:
    demand = build_demand(job.tables)
    series = demand.series(demand.period, measures=True)
    series = replace(series, frame=checkpoint(series.frame))
    features = series.features(demand.feature_days)
    draft.write_all({"features": features, "series": series.frame.drop("measures")})
    draft.notes.update(days=demand.period.isoformat(), pairs=series.pairs)


def _run_stages(job: Job, name: str, forecaster: Forecaster) -> DataFrame:
    # Validate outside the job's tracked reads so inventory changes do not invalidate the forecast.
    RetailTables(job.spark, job.input_dir).require(
        "pos_sales", "stores", "products", "inventory"
    )
    features_release = job.stage(
        f"{name}/features", lambda draft: _save_features(job, draft)
    )
    date_range = DateRange.fromisoformat(features_release.notes["days"])

    def save_forecast(draft: Draft) -> None:
        series = DemandSeries(
            features_release.read("series"), date_range, features_release.notes["pairs"]
        )
        draft.write("forecast", forecasting.build_forecast_snapshot(forecaster(series)))

    forecast = job.stage(f"{name}/forecast", save_forecast).read("forecast")
    matched = risk.match_stock_to_forecast(
        job.tables.inventory, forecast, as_of=lit(date_range.last)
    )
    risk_release = job.stage(f"{name}/risk", lambda draft: save_risk(draft, matched))
    plan_release = job.stage(
        f"{name}/plan", lambda draft: save_plan(draft, risk_release)
    )
    return plan_release.read("plan").drop("planning_reason", "snapshot_date")


def _forecast_rolling_mean(series: DemandSeries) -> DataFrame:
    """Forecast with the seven-day rolling mean.

    History is zero-padded so a newly opened retail chain still has a full week to average.
    """
    origins = forecasting.build_forecast_origins(
        series.padded(DAYS_PER_WEEK), [series.days.last], DAYS_PER_WEEK
    )
    return forecasting.forecast_with_baselines(origins, [ROLLING_MEAN])


def _forecast_poisson(series: DemandSeries) -> DataFrame:
    feature_days = series.days.skip(WARM_UP_DAYS)
    if len(feature_days) < LOOKBACK_DAYS:
        raise DataError(
            f"incomplete history: the forecast needs {LOOKBACK_DAYS} days of features"
        )
    origins = forecasting.build_forecast_origins(
        series, [series.days.last], LOOKBACK_DAYS
    )
    return fit_poisson(series, feature_days).forecast(origins)


def sales_to_replenishment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan replenishment from raw sales, forecasting with the recursive seven-day mean."""
    job = Job(spark, input_dir, output_dir)
    return _run_stages(job, "sales_to_replenishment", _forecast_rolling_mean)


def poisson_replenishment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan replenishment from raw sales, forecasting with Poisson regression on all history."""
    job = Job(spark, input_dir, output_dir)
    return _run_stages(job, "poisson_replenishment", _forecast_poisson)
