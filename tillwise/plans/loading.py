"""Jobs that ingest source CSV data into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit

from tillwise.functions.arithmetic import zero_if_null
from tillwise.functions.frames import union_by_name
from tillwise.operators.ingest import STATUS_LOADED, mark_duplicates, parse_sales_lines
from tillwise.plans.job import Job
from tillwise.sources.schemas import SALES_CSV_LINES, STRING, TILL_SALES
from tillwise.sources.tables import RetailTables
from tillwise.sources.workspace import materialise_to_parquet

STAGING_TABLES = {
    "stg_sales": "pos_sales",
    "stg_products": "products",
    "stg_stores": "stores",
    "stg_customers": "retail_customers",
    "stg_inventory": "inventory",
}


def get_staging_tables(tables: RetailTables) -> dict[str, DataFrame]:
    """Return the five raw tables, keyed by staging table name."""
    return {name: tables.read(source) for name, source in STAGING_TABLES.items()}


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Count rows, null cells and string characters to reconcile a load with its source."""
    null_count = sum(count_if(isnull(column)) for column in df.columns)
    char_count = sum(
        zero_if_null(F.sum(length(f.name))) for f in df.schema if f.dataType == STRING
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        null_count.alias("null_cells"),
        char_count.alias("text_chars"),
    )


def staging_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the five staging tables with uncleaned source data and profile the written tables.

    Nothing is written if an input is missing, lacks a column or has no rows.
    """
    job = Job(spark, input_dir, output_dir)
    job.tables.require(*STAGING_TABLES.values())
    with job.publish("staging_load") as draft:
        staged = draft.write_all(get_staging_tables(job.tables))
    return union_by_name(_profile_table(name, df) for name, df in staged.items())


def sales_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid, deduplicated sales CSV lines and quarantine the rest with a rejection reason.

    Publishes ``stg_sales`` and ``quarantine``; returns every data line with its status.
    """
    job = Job(spark, input_dir, output_dir)
    lines = mark_duplicates(
        materialise_to_parquet(parse_sales_lines(job.tables.read("sales_csv_lines")))
    )
    is_loaded = col("status") == STATUS_LOADED
    audit_cols = ["line_id", "file_name", "status"]
    outputs = {
        "stg_sales": lines.filter(is_loaded).select(*audit_cols, *TILL_SALES.names),
        "quarantine": lines.filter(~is_loaded).select(*SALES_CSV_LINES.names, "status"),
    }
    with job.publish("sales_csv_ingest") as draft:
        written = draft.write_all(outputs)
    return union_by_name(
        [written["stg_sales"], written["quarantine"].select(audit_cols)]
    )
