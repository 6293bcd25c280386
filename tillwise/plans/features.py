"""Full and incremental builds of the processed tables used by models and inventory rules."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit, to_date

from tillwise.errors import DataError
from tillwise.functions.arithmetic import zero_if_null
from tillwise.functions.calendar import DateRange, month_start
from tillwise.functions.frames import union_by_name
from tillwise.models.scaling import RfmScaling
from tillwise.operators import customers, demand, refresh, stock
from tillwise.operators.demand import DAY_KEY, Demand
from tillwise.operators.sales import enrich_purchases, is_purchase
from tillwise.plans.job import Job, build_demand
from tillwise.session import map_concurrently
from tillwise.sources.releases import collect_partition_values
from tillwise.sources.schemas import LONG, STRING, build_schema
from tillwise.sources.tables import RAW_TABLES, RetailTables
from tillwise.sources.workspace import checkpoint, create_small_dataframe

BUILD_REPORT_SCHEMA = build_schema(
    table_name=STRING, row_count=LONG, control_total=LONG
)
# Each write task sorts its feature rows by month; this many rows fit without spilling to disk.
STORED_ROWS_PER_TASK = 1_000_000


def enriched_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return purchases enriched with product, store, customer and calendar attributes."""
    tables = RetailTables(spark, input_dir)
    return enrich_purchases(
        tables.sales, tables.products, tables.stores, tables.customers
    )


def daily_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate demand by date, store and product, omitting days without demand."""
    return demand.daily_demand(RetailTables(spark, input_dir).sales)


def dense_demand_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return zero-filled demand for every combination of date, known store and known product."""
    return build_demand(RetailTables(spark, input_dir)).panel()


def demand_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the demand panel from day 15 onward, with calendar, lag and rolling-mean features."""
    return build_demand(RetailTables(spark, input_dir)).features()


def customer_rfm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each purchasing customer's RFM metrics, both raw and standardised for clustering."""
    rfm = checkpoint(customers.customer_rfm(RetailTables(spark, input_dir).sales))
    return RfmScaling.fit(rfm).apply(rfm)


def inventory_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each stock position with its recent demand, days of cover and status."""
    tables = RetailTables(spark, input_dir)
    return stock.inventory_cover(
        tables.inventory, tables.sales, tables.stores, tables.products
    )


def _refunds_and_voids(spark: SparkSession, input_dir: str) -> DataFrame:
    return RetailTables(spark, input_dir).sales.filter(~is_purchase()).distinct()


# Table name -> (builder, control total column, SQL predicate matching invalid rows).
PROCESSED_TABLES = {
    "enriched_sales": (enriched_sales, "quantity", "quantity <= 0"),
    "demand_features": (demand_features, "quantity", "quantity < 0"),
    "customer_rfm": (customer_rfm, "frequency", "recency < 0 OR frequency <= 0"),
    "inventory_cover": (
        inventory_cover,
        "units_last_30_days",
        "units_last_30_days < 0",
    ),
}


def _collect_table_stats(outputs: dict[str, DataFrame]) -> list[Row]:
    return union_by_name(
        outputs[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(control_col)).alias("control_total"),
            count_if(expr(invalid_predicate)).alias("implausible"),
        )
        for name, (_, control_col, invalid_predicate) in PROCESSED_TABLES.items()
    ).collect()


def feature_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the four processed tables, and report their row counts and control totals.

    Refunds and voids are written to a fifth table. A validation pass computes only the checked
    columns, so an empty table or an invalid row fails the run before anything is written.
    """
    job = Job(spark, input_dir, output_dir)
    job.tables.require(*RAW_TABLES, rows=False)
    builders = {name: builder for name, (builder, _, _) in PROCESSED_TABLES.items()}
    builders["set_aside_sales"] = _refunds_and_voids
    outputs = map_concurrently(
        spark, lambda name: builders[name](spark, input_dir), builders
    )
    table_stats = _collect_table_stats(outputs)
    if failed := [
        row.table_name for row in table_stats if row.implausible or not row.row_count
    ]:
        raise DataError(f"empty or implausible outputs: {', '.join(failed)}")
    with job.publish("feature_build") as draft:
        written = draft.write_all(outputs)
    return create_small_dataframe(
        spark,
        [row.asDict() for row in _collect_table_stats(written)],
        BUILD_REPORT_SCHEMA,
    )


def refresh_features(job: Job, sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Incrementally refresh the stored demand features and return the changed rows.

    ``sales`` is the full sales history, and ``new_sales`` is the subset that arrived since the last
    refresh. Rows are upserted by date, store and product, rewriting only changed month partitions.
    The table is fully rebuilt on the first run, and when stores, products or the start date change.
    """
    current_demand = Demand.measure(sales, job.tables.stores, job.tables.products)
    month = month_start("sale_date")
    metadata = {
        "period": current_demand.period.isoformat(),
        "grid": refresh.compute_grid_signature(current_demand),
    }
    dataset = job.dataset("demand_feature_store")
    previous = dataset.latest()
    if not previous or previous.notes["grid"] != metadata["grid"]:
        features = replace(
            current_demand, cells_per_task=STORED_ROWS_PER_TASK
        ).features()
        with dataset.publish(**metadata) as draft:
            written = draft.write_partitions(
                "features", features, month, rebalance=False
            )
        return refresh.find_changed_rows(
            written, previous.read("features") if previous else written.limit(0)
        )

    with dataset.publish(incremental=True, **metadata) as draft:
        stored_period = DateRange.fromisoformat(previous.notes["period"])
        changes = refresh.find_delivery_changes(
            current_demand, previous.read("features"), stored_period, new_sales
        )
        changes = draft.write("last_changes", changes)
        changed_months = collect_partition_values(changes, month)
        unchanged = draft.read("features", changed_months).join(
            changes, DAY_KEY, "left_anti"
        )
        upserted = changes.drop("change_type").unionByName(unchanged)
        draft.write_partitions("features", upserted, month, replacing=changed_months)
        return changes


def demand_features_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted_since: date,
) -> DataFrame:
    """Apply sales posted on or after ``posted_since`` to the stored demand features.

    The date may be earlier than the last refresh, because reapplying sales is idempotent.
    """
    job = Job(spark, input_dir, output_dir)
    sales = job.tables.sales
    new_sales = sales.filter(
        isnull("posted_at") | (to_date("posted_at") >= posted_since)
    )
    return refresh_features(job, sales, new_sales)
