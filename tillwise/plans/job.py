"""Shared job context: input tables, the output directory and upstream jobs' published results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.functions.frames import union_by_name
from tillwise.operators.demand import Demand
from tillwise.operators.warehouse import ENTITIES
from tillwise.sources.releases import Dataset, Draft, Release
from tillwise.sources.tables import RetailTables
from tillwise.sources.workspace import new_scratch_path


class Job:
    """A single run that reads from an input directory and writes to an output directory.

    Each release records its lineage: its parameters, the input tables that its job read, and the
    upstream releases that it depends on. It stays up to date until any of those changes. A
    downstream job reuses an up-to-date release, and rebuilds one that is stale or missing.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or new_scratch_path(spark)
        self.tables = RetailTables(spark, input_dir)
        self._sources: dict[str, int] = {}

    def dataset(self, name: str) -> Dataset:
        """Return the named dataset in the output directory."""
        return Dataset(self.spark, f"{self.output_dir}/{name}")

    @contextmanager
    def publish(self, name: str, **parameters) -> Iterator[Draft]:
        """Replace a dataset's contents with the tables written in the ``with`` block."""
        with self.dataset(name).publish(parameters=parameters) as draft:
            yield draft
            draft.notes.update(
                inputs=dict(self.tables.used), sources=dict(self._sources)
            )

    def save(
        self, name: str, df: DataFrame, file_format: str = "parquet", **parameters
    ) -> DataFrame:
        """Publish a single-table dataset, using ``name`` for both, and return the written table."""
        with self.publish(name, **parameters) as draft:
            return draft.write(name, df, file_format)

    def stage(self, name: str, builder: Callable[[Draft], object]) -> Release:
        """Return the dataset's release, calling ``builder`` to write it if stale or missing."""
        if not self.current(name):
            with self.publish(name) as draft:
                builder(draft)
        return self._build_on(name)

    def result_of(self, upstream: Callable[..., DataFrame], **parameters) -> Release:
        """Return the upstream release for these parameters, running its job if stale or missing."""
        if not self.current(upstream.__name__, **parameters):
            upstream(self.spark, self.input_dir, self.output_dir, **parameters)
        return self._build_on(upstream.__name__)

    def current(self, name: str, **parameters) -> Release | None:
        """Return the dataset's latest release if it is up to date and matches these parameters."""
        latest = self.dataset(name).latest()
        if not latest or "sources" not in latest.notes:
            return None
        metadata = latest.notes
        is_up_to_date = (
            all(
                metadata["parameters"].get(key) == value
                for key, value in parameters.items()
            )
            and all(
                self.tables.signature(table) == signature
                for table, signature in metadata["inputs"].items()
            )
            and all(
                (upstream := self.current(upstream_name))
                and upstream.number == release_number
                for upstream_name, release_number in metadata["sources"].items()
            )
        )
        return latest if is_up_to_date else None

    def _build_on(self, name: str) -> Release:
        release = self.dataset(name).latest()
        self._sources[name] = release.number
        return release


def get_master_tables(tables: RetailTables) -> dict[str, DataFrame]:
    """Return the three master tables, keyed by entity."""
    return {
        "product": tables.products,
        "customer": tables.customers,
        "store": tables.stores,
    }


def get_delivery_master_tables(tables: RetailTables) -> dict[str, DataFrame]:
    """Return the three master tables from the incremental delivery, keyed by entity."""
    return {entity: tables.read(f"delivery_{entity}s") for entity in ENTITIES}


def build_demand(tables: RetailTables) -> Demand:
    """Build the daily demand history used for forecasting."""
    return Demand.measure(tables.sales, tables.stores, tables.products)


def row_counts(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single Spark action."""
    counts = (
        df.agg(lit(name).alias("name"), count("*")) for name, df in frames.items()
    )
    return dict(union_by_name(counts).collect())
