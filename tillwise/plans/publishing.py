"""Jobs that publish the analytics layer and the full catalog as tables and views for BI tools."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.errors import DataError
from tillwise.functions.arithmetic import zero_if_null
from tillwise.functions.frames import union_by_name
from tillwise.operators import warehouse
from tillwise.plans.books import STAR_TABLES
from tillwise.plans.job import Job, get_master_tables, row_counts
from tillwise.plans.loading import STAGING_TABLES, get_staging_tables
from tillwise.plans.reordering import reorder_recommendations
from tillwise.plans.segmentation import customer_segmentation
from tillwise.plans.warehouse import Tables, build_star_schema
from tillwise.session import run_concurrently, map_concurrently
from tillwise.sources.catalog import Catalog
from tillwise.sources.schemas import (
    CUSTOMER_SEGMENTS,
    LONG,
    REORDER_RECOMMENDATIONS,
    STRING,
    TOTAL,
    build_schema,
)
from tillwise.sources.tables import RAW_TABLES, RetailTables
from tillwise.sources.workspace import create_small_dataframe

VIEWS = {
    "vw_sales_detail": warehouse.SALES_DETAIL_VIEW,
    "vw_monthly_sales": warehouse.MONTHLY_SALES_VIEW,
    "vw_customer_segments": warehouse.CUSTOMER_SEGMENTS_VIEW,
    "vw_inventory_decisions": warehouse.INVENTORY_DECISIONS_VIEW,
}
LAYERS = {
    "staging": tuple(STAGING_TABLES),
    "warehouse": STAR_TABLES,
    "analytics": ("customer_segments", "reorder_recommendations", *VIEWS),
}
CONTROL_TOTALS = {
    **dict.fromkeys(
        ["stg_sales", "fact_sales", "vw_sales_detail", "vw_monthly_sales"], "revenue"
    ),
    **dict.fromkeys(["stg_inventory", "fact_inventory"], "stock_on_hand"),
    **dict.fromkeys(["customer_segments", "vw_customer_segments"], "monetary"),
    **dict.fromkeys(
        ["reorder_recommendations", "vw_inventory_decisions"], "recommended_reorder_qty"
    ),
}
DATED_SALES = "{fact_sales} JOIN {dim_date} USING (date_key)"
CATALOG_REPORT_SCHEMA = build_schema(layer=STRING, object_name=STRING, row_count=LONG)


def _read_analytics_tables(job: Job) -> Tables:
    """Read the saved segments and recommendations with the schemas the views expect."""
    segments, recommendations = run_concurrently(
        job.spark,
        partial(job.result_of, customer_segmentation),
        partial(job.result_of, reorder_recommendations),
    )
    return {
        "customer_segments": segments.read_as("customer_segments", CUSTOMER_SEGMENTS),
        "reorder_recommendations": recommendations.read_as(
            "reorder_recommendations", REORDER_RECOMMENDATIONS
        ),
    }


def analytics_publish(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the two analytics tables with the saved segments and reorder recommendations.

    Registers ``vw_customer_segments`` and ``vw_inventory_decisions``, and returns the latter.
    """
    job = Job(spark, input_dir, output_dir)
    analytics = _read_analytics_tables(job)
    with job.publish("analytics_publish") as draft:
        expected_counts, published = run_concurrently(
            spark, partial(row_counts, analytics), partial(draft.write_all, analytics)
        )
        if (actual_counts := row_counts(published)) != expected_counts:
            raise DataError(
                f"published row counts {actual_counts} differ from the saved {expected_counts}"
            )
    relations = published | {
        f"dim_{entity}": df for entity, df in get_master_tables(job.tables).items()
    }
    warehouse.register_view(
        "vw_customer_segments", VIEWS["vw_customer_segments"], **relations
    )
    return warehouse.register_view(
        "vw_inventory_decisions", VIEWS["vw_inventory_decisions"], **relations
    )


def _load_catalog(catalog: Catalog, tables: RetailTables, analytics: Tables) -> None:
    """Load staging, warehouse and analytics in order. Raise ``DataError`` if any view is empty."""
    staged = catalog.save(get_staging_tables(tables))
    staged_masters = {entity: staged[f"stg_{entity}s"] for entity in warehouse.ENTITIES}
    star_tables = build_star_schema(
        staged["stg_sales"], staged["stg_inventory"], staged_masters, catalog.save
    )
    relations = star_tables | catalog.save(analytics)
    relations["dated_sales"] = star_tables["fact_sales"].join(
        star_tables["dim_date"], "date_key"
    )
    views = {
        name: warehouse.apply_view(sql, **relations) for name, sql in VIEWS.items()
    }
    is_empty = map_concurrently(
        catalog.spark, lambda name: views[name].isEmpty(), views
    )
    if empty_views := [name for name in views if is_empty[name]]:
        raise DataError(f"views without rows: {', '.join(empty_views)}")


def bootstrap_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    initialise: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Validate the catalog's prerequisites, and create it only if ``initialise`` is true.

    Creates the databases ``<prefix>staging``, ``<prefix>warehouse`` and ``<prefix>analytics`` with
    13 tables and 4 views, and returns their row counts. A dry run returns an empty DataFrame.
    Raises ``FileExistsError`` without making changes if any layer already exists.
    """
    job = Job(spark, input_dir, output_dir)
    catalog = Catalog(spark, job.output_dir, prefix, LAYERS)
    job.tables.require(*RAW_TABLES)
    if existing := catalog.existing_layers():
        raise FileExistsError(
            f"refusing to initialise over existing layers: {', '.join(existing)}"
        )
    if not initialise:
        return create_small_dataframe(spark, [], CATALOG_REPORT_SCHEMA)

    # Run the models first: they can reject the data, and leftover layers would block a retry.
    analytics = _read_analytics_tables(job)
    catalog.create_databases()
    _load_catalog(catalog, job.tables, analytics)
    relations = catalog.full_names | {
        "dated_sales": DATED_SALES.format(**catalog.full_names)
    }
    catalog.create_names({name: sql.format(**relations) for name, sql in VIEWS.items()})
    report = [
        {"layer": catalog.layer_of[name], "object_name": name, "row_count": row_count}
        for name, row_count in row_counts(catalog.read_all()).items()
    ]
    return create_small_dataframe(spark, report, CATALOG_REPORT_SCHEMA)


def refresh_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Run a full refresh of an initialised catalog so its views reflect the input data.

    Tables are swapped atomically under their existing names, so an interrupted run changes nothing.
    Returns each object's row count before and after, and its control total where one is defined.
    """
    job = Job(spark, input_dir, output_dir)
    catalog = Catalog(spark, job.output_dir, prefix, LAYERS)
    job.tables.require(*RAW_TABLES)
    if not catalog.is_initialised():
        raise DataError(f"no catalog with the prefix {prefix!r} has been initialised")
    counts_before, analytics = run_concurrently(
        spark,
        partial(row_counts, catalog.read_all()),
        partial(_read_analytics_tables, job),
    )
    _load_catalog(catalog, job.tables, analytics)
    catalog.switch()

    def compute_refresh_stats(name: str, df: DataFrame) -> DataFrame:
        total = (
            zero_if_null(F.sum(CONTROL_TOTALS[name]))
            if name in CONTROL_TOTALS
            else lit(None)
        )
        return df.agg(
            lit(catalog.layer_of[name]).alias("layer"),
            lit(name).alias("object_name"),
            lit(counts_before[name]).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
            total.cast(TOTAL).alias("total_after"),
        )

    report = union_by_name(
        compute_refresh_stats(name, df) for name, df in catalog.read_all().items()
    )
    return create_small_dataframe(
        spark, [row.asDict() for row in report.collect()], report.schema
    )


def database_bootstrap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Smoke-test ``bootstrap_catalog`` with a unique prefix in the shared output directory."""
    prefix = f"tillwise_{uuid.uuid4().hex[:12]}_"
    return bootstrap_catalog(spark, input_dir, initialise=True, prefix=prefix)
