"""Store intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A single-machine session without one gets a temporary folder that lasts as long as the
    process. On a cluster the setting is required, because executors share no local disk.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tillwise-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not current_checkpoint_dir or not current_checkpoint_dir.startswith(
            Location(spark, folder).qualified()
        ):
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillwise-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, fixing its rows, partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(df: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, the result has accurate size statistics for Spark's join planning.
    With ``free_shuffles``, Spark deletes the write's shuffle files without waiting for garbage
    collection, so a job with many large steps needs shuffle disk space for only one at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    with _enable_shuffle_cleanup(spark) if free_shuffles else nullcontext():
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _setup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip archive so executors can import it without installing it.

    The archive is written under the SparkFiles root directory, so Spark can serve it to new
    executors for the lifetime of the application.
    """
    package_dir = Path(__file__).parents[1]
    with _setup_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if package_dir.is_dir() and spark.sparkContext not in _shipped_to:
            archive_base = Path(
                SparkFiles.getRootDirectory(), "built", f"tillwise-{uuid.uuid4().hex}"
            )
            archive_path = shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
            spark.sparkContext.addPyFile(archive_path)
            _shipped_to.add(spark.sparkContext)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as counts or model parameters."""
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
