"""Data sources for reports: a published warehouse, with the raw tables as a fallback."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.labels import stock_status
from tillwise.operators import stock, warehouse
from tillwise.operators.sales import enrich_matched_sales, build_sales_lines
from tillwise.plans.job import Job
from tillwise.sources.releases import Release
from tillwise.sources.tables import RetailTables

WAREHOUSE_DATASET = "warehouse_refresh"
STAR_TABLES = (
    "dim_product",
    "dim_customer",
    "dim_store",
    "dim_date",
    "fact_sales",
    "fact_inventory",
)


class RawSource:
    """Report source over the raw tables. Each report must deduplicate and join master data."""

    def __init__(self, tables: RetailTables):
        self._tables = tables

    @property
    def lines(self) -> DataFrame:
        """Deduplicated sales with a known store, product and customer, plus their attributes."""
        return build_sales_lines(*self._sales_and_masters())

    @property
    def lines_with_resends(self) -> DataFrame:
        """Sales lines without the deduplication shuffle, for results unaffected by duplicates."""
        return enrich_matched_sales(*self._sales_and_masters())

    @property
    def customers(self) -> DataFrame:
        """The customer master table (cardholders)."""
        return self._tables.customers

    @property
    def last_day(self) -> Column:
        """The latest sale date, as a scalar subquery."""
        return self._tables.sales.agg(F.max("sale_date")).scalar()

    @property
    def statuses(self) -> DataFrame:
        """The stock positions of known stores and products, with their names and status."""
        positions = stock.positions(self._tables.inventory)
        return stock.classify_stock_status(
            positions, self._tables.stores, self._tables.products
        )

    def _sales_and_masters(self) -> tuple[DataFrame, ...]:
        return (
            self._tables.sales,
            self._tables.products,
            self._tables.stores,
            self.customers,
        )


class WarehouseSource:
    """Report source over one warehouse release. Raises ``DataError`` if a table is missing."""

    def __init__(self, release: Release):
        self._star = {name: release.read(name) for name in STAR_TABLES}
        self.lines = self.lines_with_resends = warehouse.build_sales_lines_from_star(
            self._star
        )
        self.customers = self._star["dim_customer"]
        self.last_day = self._star["dim_date"].agg(F.max("full_date")).scalar()

    @cached_property
    def statuses(self) -> DataFrame:
        """The stock positions with their store and product names and stock status."""
        stores = self._star["dim_store"]
        products = self._star["dim_product"].drop("reorder_level")
        enriched = (
            self._star["fact_inventory"]
            .join(stores, "store_key")
            .join(products, "product_key")
        )
        return enriched.withColumn("stock_status", stock_status())


ReportSource = RawSource | WarehouseSource


def find_warehouse_release(spark: SparkSession, data_dir: str) -> Release | None:
    """Return the latest warehouse release, or None if missing or stale against the raw data."""
    job = Job(spark, data_dir, data_dir)
    if job.tables.has("pos_sales"):
        return job.current(WAREHOUSE_DATASET)
    return job.dataset(WAREHOUSE_DATASET).latest()


def resolve_report_source(spark: SparkSession, data_dir: str) -> ReportSource:
    """Return a report source for the directory's warehouse, falling back to its raw tables."""
    release = find_warehouse_release(spark, data_dir)
    return (
        WarehouseSource(release)
        if release
        else RawSource(RetailTables(spark, data_dir))
    )
