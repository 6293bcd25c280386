"""Session catalog databases whose tables are replaced together atomically.

A catalog can change only one object at a time. Each table's data is therefore stored in
``<name>_loads``, partitioned by load id, and ``<name>`` is a view filtered to the id in the
single-row view ``current_load``. Altering that view switches all tables atomically, so a load that
fails earlier is never visible. Previous loads remain until their partitions are dropped manually.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.session import map_concurrently
from tillwise.sources.files import Location


class Catalog:
    """Manages one ``<prefix><layer>`` database per layer and stages the next load into them.

    ``layers`` maps each layer to its table and view names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str,
        layers: Mapping[str, Sequence[str]],
    ):
        if not f"{prefix}x".isidentifier():
            raise ValueError(
                f"the prefix must start a valid database name, got {prefix!r}"
            )
        self.spark = spark
        self.layer_of = {
            name: layer for layer, names in layers.items() for name in names
        }
        self.full_names = {
            name: f"{prefix}{layer}.{name}" for name, layer in self.layer_of.items()
        }
        self._databases = {layer: f"{prefix}{layer}" for layer in layers}
        self._folder = Location(spark, folder)
        self._pointer = f"{prefix}{next(iter(layers))}.current_load"
        self._load_id = f"load_{uuid.uuid4().hex}"

    def existing_layers(self) -> list[str]:
        """Return the layers that exist in the catalog or have files from an earlier session."""
        return [
            layer
            for layer, database in self._databases.items()
            if self.spark.catalog.databaseExists(database)
            or (self._folder / database).exists()
        ]

    def is_initialised(self) -> bool:
        """Return whether every table and view exists."""
        return all(map(self.spark.catalog.tableExists, self.full_names.values()))

    def read_all(self) -> dict[str, DataFrame]:
        """Return the published version of every table and view, keyed by name."""
        return {
            name: self.spark.table(full_name)
            for name, full_name in self.full_names.items()
        }

    def create_databases(self) -> None:
        """Create a database for each layer. Fails if one already exists."""
        for database in self._databases.values():
            folder = (self._folder / database).qualified()
            self.spark.sql(
                f"CREATE DATABASE {database} LOCATION {{folder}}", folder=folder
            )

    def save(self, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage tables for the next load without publishing them, and return the rows written."""

        def stage_table(name: str) -> DataFrame:
            table = f"{self.full_names[name]}_loads"
            df = frames[name].withColumn("load_id", lit(self._load_id))
            df.write.saveAsTable(table, "parquet", "append", "load_id")
            return (
                self.spark.table(table)
                .filter(col("load_id") == self._load_id)
                .drop("load_id")
            )

        return map_concurrently(self.spark, stage_table, frames)

    def create_names(self, views: Mapping[str, str]) -> None:
        """Publish the first load: create ``current_load``, a view per table, then ``views``."""
        self.spark.sql(
            f"CREATE VIEW {self._pointer} AS SELECT '{self._load_id}' AS load_id"
        )
        load_filter = f"WHERE load_id = (SELECT load_id FROM {self._pointer})"
        table_queries = {
            name: f"SELECT * EXCEPT (load_id) FROM {full_name}_loads {load_filter}"
            for name, full_name in self.full_names.items()
            if name not in views
        }
        for name, query in (table_queries | dict(views)).items():
            self.spark.sql(f"CREATE VIEW {self.full_names[name]} AS {query}")

    def switch(self) -> None:
        """Publish a subsequent load by pointing ``current_load`` at it."""
        self.spark.sql(
            f"ALTER VIEW {self._pointer} AS SELECT '{self._load_id}' AS load_id"
        )
