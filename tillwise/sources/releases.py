"""Job outputs, published as numbered releases.

Plain Parquet cannot replace several tables atomically, and an overwrite deletes the old data
before the new data exists. A job therefore writes to a new folder and, as its last step, commits
a small manifest that lists the folders of each table::

    <dataset>/00000002.json
    <dataset>/00000002-5f3a9c1e/<table>/part-....parquet

Readers use the highest-numbered manifest, so they always see a consistent snapshot, and a failed
run is safe to retry. An incremental job writes only the changed partitions and references the rest
from earlier releases. A dataset supports one writer at a time. Files are never deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillwise.errors import DataError, require_columns
from tillwise.session import map_concurrently
from tillwise.sources.files import Location
from tillwise.sources.formats import read_files, write_files

# A partition with this many appended folders is compacted into one before the next append.
MAX_PIECES = 32

# Tables without a date are hash-partitioned by key. A batch rewrites every bucket containing one
# of its keys, so a large table that receives small batches should use many more buckets.
HASH_BUCKETS = 16

_PARTITION_COLUMN = "part"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]


def collect_partition_values(frame: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct values of ``partition_expr``, which is a month or a hash bucket."""
    return {
        row[0]
        for row in frame.select(partition_expr.cast("string")).distinct().collect()
    }


class Release:
    """A consistent snapshot of a dataset's tables, with job metadata in ``notes``."""

    def __init__(
        self, root: Location, number: int, tables: dict[str, dict], notes: dict
    ):
        self.spark = root.spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to ``partitions``."""
        if table not in self.tables:
            raise DataError(f"{self.root} has no saved table {table}")
        return [
            f"{self.root}/{folder}"
            for folder in self.tables[table]["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table with its saved schema, optionally limited to ``partitions``."""
        paths = self.paths(table, partitions)
        entry = self.tables[table]
        return read_files(
            self.spark, paths, entry["format"], StructType.fromJson(entry["schema"])
        )

    def read_as(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to ``schema``. Raises ``DataError`` if a column is missing."""
        df = self.read(table)
        require_columns(df, schema.names, f"saved table {table}")
        return df.select([col(field.name).cast(field.dataType) for field in schema])


class Draft(Release):
    """An uncommitted release, initialised with the tables and notes of ``base``, if any."""

    def __init__(self, root: Location, number: int, base: Release | None):
        tables, notes = (dict(base.tables), dict(base.notes)) if base else ({}, {})
        super().__init__(root, number, tables, notes)
        self._folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"

    def write(
        self, table: str, frame: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or replace the table with ``frame``, and return the rows written."""
        folder = f"{self._folder}/{table}"
        write_files(frame, f"{self.root}/{folder}", file_format)
        self._record(table, frame, [folder], file_format)
        return self.read(table)

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent Parquet tables concurrently, and return the written tables by name."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, frames[name]), frames
        )

    def write_partitions(
        self,
        table: str,
        frame: DataFrame,
        partition_expr: Column,
        replacing: Collection[str] = (),
        *,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``frame`` to a partitioned table, overwriting the partitions in ``replacing``.

        Returns the newly written rows. If ``rebalance`` is false there is no shuffle, and each task
        writes its own file to every partition that it has rows for.
        """
        existing_folders = self.tables[table]["folders"] if table in self.tables else []
        retained_folders = [
            folder
            for folder in existing_folders
            if _parse_partition_value(folder) not in replacing
        ]
        folder_counts = Counter(map(_parse_partition_value, retained_folders))
        if partitions_to_compact := {
            name for name, count in folder_counts.items() if count >= MAX_PIECES
        }:
            retained_folders = [
                folder
                for folder in retained_folders
                if _parse_partition_value(folder) not in partitions_to_compact
            ]
            retained_folders += self._write_split(
                f"{table}-merged",
                self.read(table, partitions_to_compact),
                partition_expr,
            )
        new_folders = self._write_split(table, frame, partition_expr, rebalance)
        self._record(table, frame, retained_folders + new_folders)
        return read_files(
            self.spark,
            [f"{self.root}/{f}" for f in new_folders],
            "parquet",
            frame.schema,
        )

    def hash_partition(self, key: Sequence[str], buckets: int) -> Column:
        """Return the hash bucket expression for ``key``. The first release fixes the bucket count."""
        if buckets < 1:
            raise ValueError(f"buckets must be at least 1, got {buckets}")
        return pmod(xxhash64(*key), lit(self.notes.setdefault("buckets", buckets)))

    def _write_split(
        self,
        name: str,
        frame: DataFrame,
        partition_expr: Column,
        rebalance: bool = True,
    ) -> list[str]:
        folder = f"{self._folder}/{name}"
        df = frame.withColumn(_PARTITION_COLUMN, partition_expr)
        # Rebalancing writes one file per small partition and still splits large ones across tasks.
        if rebalance:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        write_files(df, f"{self.root}/{folder}", partition_by=[_PARTITION_COLUMN])
        return [
            f"{folder}/{subfolder}"
            for subfolder in (self.root / folder).names(f"{_PARTITION_COLUMN}=*")
        ]

    def _record(
        self,
        table: str,
        frame: DataFrame,
        folders: list[str],
        file_format: str = "parquet",
    ) -> None:
        schema = frame.schema.jsonValue()
        self.tables[table] = {
            "format": file_format,
            "folders": folders,
            "schema": schema,
        }

    def commit(self) -> None:
        """Publish the release. The manifest is renamed into place only after it is fully written."""
        manifest = self.root / self._folder / "manifest.json"
        manifest.create(
            json.dumps({"notes": self.notes, "tables": self.tables}).encode()
        )
        manifest.rename(self.root / f"{self.number:08d}.json")


class Dataset:
    """The folder that holds all releases of one job's output."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def latest(self) -> Release | None:
        """The newest complete release, or None before the first."""
        manifest_name = self.root.last_name("[0-9]*.json")
        if manifest_name is None:
            return None
        manifest = json.loads((self.root / manifest_name).read_bytes())
        return Release(self.root, int(manifest_name.removesuffix(".json")), **manifest)

    @contextmanager
    def publish(self, *, incremental: bool = False, **notes) -> Iterator[Draft]:
        """Yield a draft of the next release and commit it on exit, unless the block raises.

        The release replaces all earlier content, unless it is ``incremental``.
        """
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        draft = Draft(self.root, number, latest if incremental else None)
        yield draft
        draft.notes.update(notes)
        draft.commit()
