"""Readers for the retail input tables stored in a single folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.errors import DataError, require_columns
from tillwise.session import map_concurrently
from tillwise.sources import schemas
from tillwise.sources.files import Location
from tillwise.sources.formats import READ_OPTIONS, read_files

SCHEMAS = {
    "pos_sales": schemas.SALES,
    "products": schemas.PRODUCTS,
    "stores": schemas.STORES,
    "retail_customers": schemas.CUSTOMERS,
    "inventory": schemas.INVENTORY,
    "stock_counts": schemas.STOCK_COUNTS,
    "demand_plans": schemas.FORECAST,
    "sales_csv_lines": schemas.SALES_CSV_LINES,
    "delivery_sales": schemas.SALES,
    "delivery_products": schemas.PRODUCTS,
    "delivery_stores": schemas.STORES,
    "delivery_customers": schemas.CUSTOMERS,
}
RAW_TABLES = ("pos_sales", "products", "stores", "retail_customers", "inventory")
DELIVERY_TABLES = (
    "delivery_sales",
    "delivery_products",
    "delivery_stores",
    "delivery_customers",
)

# CSV exports often use shorter file and date column names, and may omit the optional column.
FILE_ALIASES = {"pos_sales": "sales", "retail_customers": "customers"}
DATE_COLUMNS = {"pos_sales": "sale_date", "demand_plans": "forecast_date"}
OPTIONAL_COLUMNS = {"posted_at"}

# Set to true if the input CSVs have no multiline records, so Spark can split a file across tasks.
SINGLE_LINE_CSV = "spark.tillwise.singleLineCsv"


class RetailTables:
    """Reader for tables stored as ``<table>.parquet`` or ``<table>.csv`` files or directories.

    Operators assume only the following data contract:

    * ``products``, ``stores`` and ``retail_customers`` have one row per ID.
    * Rows that share a key are exact duplicates in ``pos_sales`` (``transaction_id``),
      ``inventory`` (store and product) and ``stock_counts`` (``count_id``).
    * IDs are matched exactly, and the only nullable ID is ``customer_id`` on a sale.

    The ``delivery_`` tables hold a subsequent load of sales and the three master data tables.
    ``used`` records each table's file signature at first access.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.used: dict[str, str | None] = {}

    @cached_property
    def sales(self) -> DataFrame:
        """Raw POS transactions, including duplicates, refunds and unmatched IDs."""
        return self.read("pos_sales")

    @cached_property
    def products(self) -> DataFrame:
        """Product master data."""
        return self.read("products")

    @cached_property
    def stores(self) -> DataFrame:
        """Store master data."""
        return self.read("stores")

    @cached_property
    def customers(self) -> DataFrame:
        """Customer master data."""
        return self.read("retail_customers")

    @cached_property
    def inventory(self) -> DataFrame:
        """Inventory snapshot."""
        return self.read("inventory")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        file_name, file_format = self._find(table)
        path = f"{self.folder}/{file_name}"
        schema = self._file_schema(table)
        options = self._options(file_format)
        df = read_files(self.spark, [path], file_format, schema, **options)
        return df if file_format == "parquet" else _conform_to_schema(df, table)

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        file_name, file_format = self._find(table)
        reader = self.spark.readStream.format(file_format).options(
            **self._options(file_format)
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source requires a directory or glob; a glob also works for a single file.
        df = reader.load(
            f"{self.folder}/{{{file_name}}}", schema=self._file_schema(table)
        )
        return _conform_to_schema(df, table)

    def require(self, *tables: str, rows: bool = True) -> None:
        """Raise ``DataError`` for missing tables or columns, or empty tables if ``rows`` is set."""

        def validate_table(table: str) -> None:
            self._delivered_columns(table)
            if rows and self.read(table).isEmpty():
                raise DataError(f"input table {table} has no rows")

        map_concurrently(self.spark, validate_table, tables)

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input folder."""
        if table not in self.used:
            self.used[table] = self.signature(table)
        return self.used[table] is not None

    def signature(self, table: str) -> str | None:
        """Return a file signature for change detection, or None if the table is missing."""
        name = self._file_name(table)
        return name and f"{self.folder}/{name}:{(self.folder / name).signature()}"

    def _options(self, file_format: str) -> dict:
        splittable = (
            file_format == "csv" and self.spark.conf.get(SINGLE_LINE_CSV, "") == "true"
        )
        return READ_OPTIONS[file_format] | ({"multiLine": False} if splittable else {})

    @cached_property
    def _file_names(self) -> set[str]:
        names = [name for table in SCHEMAS for name in _get_candidate_filenames(table)]
        return set(self.folder.names(f"{{{','.join(names)}}}"))

    def _file_name(self, table: str) -> str | None:
        return next(
            (
                name
                for name in _get_candidate_filenames(table)
                if name in self._file_names
            ),
            None,
        )

    def _find(self, table: str) -> tuple[str, str]:
        if not self.has(table):
            raise DataError(f"input table {table} is missing from {self.folder}")
        name = self._file_name(table)
        return name, name.rpartition(".")[2]

    def _file_schema(self, table: str) -> StructType:
        """Return the read schema, in header order for CSV because it is read by position."""
        if self._find(table)[1] == "parquet":
            return SCHEMAS[table]
        column_types = {field.name: field.dataType for field in SCHEMAS[table]} | {
            "date": schemas.DATE
        }
        header = self._delivered_columns(table)
        return schemas.build_schema(
            **{name: column_types.get(name, schemas.STRING) for name in header}
        )

    def _delivered_columns(self, table: str) -> list[str]:
        """Return the source column names after checking that all required columns are present."""
        file_name, file_format = self._find(table)
        source_df = read_files(
            self.spark, [f"{self.folder}/{file_name}"], file_format, None
        )
        required_columns = [
            name for name in SCHEMAS[table].names if name not in OPTIONAL_COLUMNS
        ]
        require_columns(
            _standardise_column_names(source_df, table),
            required_columns,
            f"input table {table}",
        )
        return source_df.columns


def _get_candidate_filenames(table: str) -> tuple[str, ...]:
    return f"{table}.parquet", f"{table}.csv", f"{FILE_ALIASES.get(table, table)}.csv"


def _standardise_column_names(df: DataFrame, table: str) -> DataFrame:
    return df.withColumnRenamed("date", DATE_COLUMNS.get(table, "date"))


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in schema order, filling missing optional columns with nulls."""
    df = _standardise_column_names(df, table)
    missing_fields = [field for field in SCHEMAS[table] if field.name not in df.columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(SCHEMAS[table].names)
