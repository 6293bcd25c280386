"""Demand-based reordering jobs: stock positions, recommendations and purchasing worklists."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import reorder, stock
from tillwise.operators.checks import enforce_checks
from tillwise.operators.reorder import ReorderPolicy
from tillwise.operators.report_checks import recommendation_checks
from tillwise.operators.slices import filter_values
from tillwise.plans.books import resolve_report_source
from tillwise.plans.job import Job
from tillwise.sources.releases import HASH_BUCKETS, collect_partition_values
from tillwise.sources.schemas import STORE_PRODUCT_KEY, REORDER_RECOMMENDATIONS
from tillwise.sources.tables import RetailTables


def _build_recommendations(
    tables: RetailTables, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    valid_positions = stock.positions(tables.inventory.filter(stock.has_valid_stock()))
    recommendations = reorder.recommend_reorders(
        stock.with_days_of_cover(valid_positions, tables.sales), policy
    )
    return recommendations.select(REORDER_RECOMMENDATIONS.names)


def _build_enriched_recommendations(tables: RetailTables) -> DataFrame:
    return stock.with_store_product_attributes(
        _build_recommendations(tables), tables.stores, tables.products
    )


def reorder_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all stock positions with their reorder status, most severe first."""
    return stock.reorder_alerts(resolve_report_source(spark, input_dir).statuses)


def reorder_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_days: int = ReorderPolicy.forecast_days,
    safety_days: int = ReorderPolicy.safety_days,
) -> DataFrame:
    """Compute each position's target, order quantity and action from stock and recent demand.

    Publishes the recommendations and quarantines positions with null or negative values.
    """
    job = Job(spark, input_dir, output_dir)
    policy = ReorderPolicy(forecast_days, safety_days)
    outputs = {
        "reorder_recommendations": _build_recommendations(job.tables, policy),
        "quarantine": stock.positions(
            job.tables.inventory.filter(~stock.has_valid_stock())
        ),
    }
    with job.publish("reorder_recommendations", **asdict(policy)) as draft:
        recommendations = draft.write_all(outputs)["reorder_recommendations"]
        enforce_checks(
            recommendation_checks(recommendations), "reorder recommendations"
        )
    return recommendations.drop(
        "avg_daily_demand_30d", "demand_based_target", "policy_target_stock"
    )


def top_reorders(spark: SparkSession, input_dir: str, *, count: int = 15) -> DataFrame:
    """Return the ``count`` highest-priority reorder recommendations."""
    return reorder.get_top_reorders(
        _build_enriched_recommendations(RetailTables(spark, input_dir)), count
    )


def reorder_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all stock positions that need reordering, ranked by priority."""
    return reorder.build_worklist(
        _build_enriched_recommendations(RetailTables(spark, input_dir))
    )


def reorder_units_by_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total units each store should order now."""
    return reorder.sum_reorder_units_by_store(
        _build_enriched_recommendations(RetailTables(spark, input_dir))
    )


def inventory_action_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count stock positions by reorder action for each region and category filter."""
    tables = RetailTables(spark, input_dir)
    latest_snapshot_date = (
        tables.inventory.filter(stock.has_valid_stock())
        .agg(F.max("snapshot_date"))
        .scalar()
    )
    return reorder.count_actions(
        _build_enriched_recommendations(tables), latest_snapshot_date
    )


def stock_filter_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the region, category and action filter values for the stock dashboard."""
    recommendations = _build_enriched_recommendations(RetailTables(spark, input_dir))
    return filter_values(recommendations, ["region", "category", "inventory_action"])


def inventory_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Upsert stock counts into the positions table, keeping the latest per store and product.

    The first run seeds the table from the inventory snapshot and fixes the number of ``buckets``.
    Later runs rewrite only buckets with incoming counts. Counts with null or negative values are
    appended to the quarantine table.
    """
    job = Job(spark, input_dir, output_dir)
    stock_counts = job.tables.read("stock_counts")
    is_valid = stock.has_valid_stock()
    valid_counts = stock_counts.filter(is_valid)
    rejected_counts = stock_counts.filter(~is_valid)
    with job.dataset("inventory_upsert").publish(incremental=True) as draft:
        affected_buckets, bucket = set(), draft.hash_partition(
            STORE_PRODUCT_KEY, buckets
        )
        if draft.tables:
            affected_buckets = collect_partition_values(valid_counts, bucket)
            existing_positions = draft.read("positions", affected_buckets)
            quarantined_counts = draft.read(
                "quarantine", collect_partition_values(rejected_counts, bucket)
            )
            rejected_counts = rejected_counts.join(
                quarantined_counts, "count_id", "left_anti"
            )
        else:
            existing_positions = stock.build_opening_positions(job.tables.inventory)
        draft.write_partitions(
            "positions",
            stock.upsert_stock_counts(existing_positions, valid_counts),
            bucket,
            affected_buckets,
        )
        draft.write_partitions("quarantine", rejected_counts.distinct(), bucket)
        return draft.read("positions")
