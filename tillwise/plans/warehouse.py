"""Full refresh of the star schema and incremental merges of later deliveries.

The sales fact is partitioned by month, so a merge appends files without overwriting any. Its
``batch_start`` is the date of the delivery that inserted a row, or null for a full refresh.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_date

from tillwise.functions.frames import union_by_name
from tillwise.operators import warehouse
from tillwise.operators.checks import enforce_checks
from tillwise.operators.quality import check_master_keys
from tillwise.operators.sales import find_new_transactions
from tillwise.plans.books import WAREHOUSE_DATASET
from tillwise.plans.job import (
    Job,
    get_delivery_master_tables,
    get_master_tables,
    row_counts,
)
from tillwise.session import run_concurrently, map_concurrently
from tillwise.sources.releases import Dataset, Draft, Release
from tillwise.sources.schemas import LONG, STORE_PRODUCT_KEY, STRING, build_schema
from tillwise.sources.tables import DELIVERY_TABLES, RAW_TABLES, RetailTables
from tillwise.sources.workspace import materialise_to_parquet, create_small_dataframe

Tables = dict[str, DataFrame]

REFRESH_REPORT_SCHEMA = build_schema(table_name=STRING, row_count=LONG, left_out=LONG)


def _build_dimensions(master_tables: Mapping[str, DataFrame]) -> Tables:
    return {
        f"dim_{entity}": warehouse.build_dimension(df, entity)
        for entity, df in master_tables.items()
    }


def build_star_schema(
    sales: DataFrame,
    inventory: DataFrame,
    master_tables: Mapping[str, DataFrame],
    write_tables: Callable[[Tables], Tables],
) -> Tables:
    """Write the four dimensions, then the two fact tables using the persisted surrogate keys.

    Raises ``DataError`` before writing anything if a master table has a null or duplicate id.
    """
    enforce_checks(check_master_keys(master_tables), "master tables")
    dimensions = write_tables(
        _build_dimensions(master_tables)
        | {"dim_date": warehouse.build_date_dimension(sales)}
    )
    facts = {
        "fact_sales": warehouse.build_sales_fact(sales, dimensions),
        "fact_inventory": warehouse.build_inventory_fact(inventory, dimensions),
    }
    return dimensions | write_tables(facts)


def _write_warehouse_tables(
    draft: Draft, frames: Tables, batch_start: date | None = None
) -> Tables:
    """Append to ``fact_sales`` and replace any other given tables. Return the rows written."""

    def write_table(name: str) -> DataFrame:
        if name != "fact_sales":
            return draft.write(name, frames[name])
        batch = frames[name].withColumn("batch_start", lit(batch_start).cast("date"))
        # Rebalance incremental loads into one file per month. A full load is already evenly
        # partitioned, so write it directly to avoid a second shuffle of all sales.
        month_key = _month_key(col("date_key"))
        return draft.write_partitions(
            name, batch, month_key, rebalance=name in draft.tables
        )

    return map_concurrently(draft.spark, write_table, frames)


def warehouse_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six warehouse tables and atomically replace the previous ones.

    Returns each table's row count and the number of distinct source rows dropped for an unknown id.
    """
    job = Job(spark, input_dir, output_dir)
    tables = job.tables
    tables.require(*RAW_TABLES)

    def rebuild() -> dict[str, int]:
        with job.publish(WAREHOUSE_DATASET) as draft:
            write_tables = partial(_write_warehouse_tables, draft)
            star_schema = build_star_schema(
                tables.sales, tables.inventory, get_master_tables(tables), write_tables
            )
        return row_counts(star_schema)

    source_keys = {
        "fact_sales": tables.sales.select("transaction_id").distinct(),
        "fact_inventory": tables.inventory.select(STORE_PRODUCT_KEY).distinct(),
    }
    written_counts, source_counts = run_concurrently(
        spark, rebuild, partial(row_counts, source_keys)
    )
    report = [
        {
            "table_name": name,
            "row_count": count,
            "left_out": source_counts.get(name, count) - count,
        }
        for name, count in written_counts.items()
    ]
    return create_small_dataframe(spark, report, REFRESH_REPORT_SCHEMA)


def _materialise_dimensions(master_tables: Mapping[str, DataFrame]) -> Tables:
    """Build the dimensions and materialise them to shared storage to keep surrogate keys stable."""
    dimensions = _build_dimensions(master_tables)
    spark = master_tables["store"].sparkSession
    return map_concurrently(
        spark, lambda name: materialise_to_parquet(dimensions[name]), dimensions
    )


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date dimension, with one row for each day that has a POS transaction."""
    return warehouse.build_date_dimension(RetailTables(spark, input_dir).sales)


def fact_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sales fact with both business keys and surrogate keys."""
    tables = RetailTables(spark, input_dir)
    return warehouse.build_keyed_sales(
        tables.sales, _materialise_dimensions(get_master_tables(tables))
    )


def fact_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inventory fact with both business keys and surrogate keys."""
    tables = RetailTables(spark, input_dir)
    dimensions = _materialise_dimensions(
        {"product": tables.products, "store": tables.stores}
    )
    return warehouse.build_keyed_inventory(tables.inventory, dimensions)


def sales_detail_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register ``vw_sales_detail``, which joins the sales fact to its dimensions."""
    tables = RetailTables(spark, input_dir)
    dimensions = _materialise_dimensions(get_master_tables(tables))
    return warehouse.register_view(
        "vw_sales_detail",
        warehouse.SALES_DETAIL_VIEW,
        fact_sales=warehouse.build_sales_fact(tables.sales, dimensions),
        dim_date=materialise_to_parquet(warehouse.build_date_dimension(tables.sales)),
        **dimensions,
    )


def merge_sales(
    dataset: Dataset,
    delivery: DataFrame,
    master_tables: Mapping[str, DataFrame],
    batch_start: date | None = None,
) -> Release:
    """Merge a delivery into the warehouse as a single release, and return that release.

    ``master_tables`` holds the delivery's master tables by entity; an empty warehouse needs all
    three. Existing sales and surrogate keys are preserved, so the merge is idempotent.
    Raises ``DataError`` before writing anything if a master table has a null or duplicate id.
    """
    if master_tables:
        enforce_checks(check_master_keys(master_tables), "master tables")
    with dataset.publish(incremental=True) as draft:
        existing_tables = {name: draft.read(name) for name in draft.tables}
        dimensions = {
            f"dim_{entity}": warehouse.build_dimension(
                master, entity, existing_tables.get(f"dim_{entity}")
            )
            for entity, master in master_tables.items()
        }
        dates, max_sales_key = warehouse.build_date_dimension(delivery), 0
        if existing_tables:
            dates = dates.union(existing_tables["dim_date"]).distinct()
            # Materialise the new sales: they are counted before key assignment, and recomputing
            # them would rescan every transaction id.
            delivery = materialise_to_parquet(
                find_new_transactions(delivery, existing_tables["fact_sales"])
            )
            max_sales_key = warehouse.get_max_key(
                existing_tables["fact_sales"], "sales_key"
            )
        merged_tables = existing_tables | _write_warehouse_tables(
            draft, dimensions | {"dim_date": dates}
        )
        _write_warehouse_tables(
            draft,
            {
                "fact_sales": warehouse.build_sales_fact(
                    delivery, merged_tables, max_sales_key
                )
            },
            batch_start,
        )
    return draft


def _month_key(date_key: Column) -> Column:
    return floor(date_key / 100)


def compute_delivery_totals(sales_fact: DataFrame) -> DataFrame:
    """Aggregate a sales fact maintained by ``merge_sales`` by sale month and delivery."""
    date_key = col("date_key")
    sale_month = make_date(floor(date_key / 10_000), _month_key(date_key) % 100, lit(1))
    return sales_fact.groupBy(sale_month.alias("sale_month"), "batch_start").agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )


def merge_sales_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_start: date | None = None,
) -> DataFrame:
    """Merge the input's four ``delivery_`` tables into the warehouse in the output folder.

    If the warehouse does not exist, it is first built from the input's raw tables. Returns the
    merge outcome of every product, store, customer and sale, with its key before and after.
    """
    job = Job(spark, input_dir, output_dir)
    job.tables.require(*DELIVERY_TABLES, rows=False)
    dataset = job.dataset(WAREHOUSE_DATASET)
    master_tables = get_delivery_master_tables(job.tables)
    if not dataset.latest():
        enforce_checks(check_master_keys(master_tables), "master tables")
        warehouse_refresh(spark, input_dir, job.output_dir)
    previous_release = dataset.latest()
    new_release = merge_sales(
        dataset, job.tables.read("delivery_sales"), master_tables, batch_start
    )
    sales_fact = new_release.read("fact_sales")
    outcomes = [
        warehouse.get_dimension_merge_outcomes(
            entity,
            previous_release.read(f"dim_{entity}"),
            new_release.read(f"dim_{entity}"),
            master,
            sales_fact,
        )
        for entity, master in master_tables.items()
    ]
    return union_by_name(
        [
            *outcomes,
            warehouse.get_sales_merge_outcomes(
                previous_release.read("fact_sales"), sales_fact
            ),
        ]
    )
