"""Readers and writers for Parquet, CSV with headers and JSON Lines, using explicit schemas."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json")

# RFC 4180 quoting. Null is an empty field and an empty string is "", so both survive a round trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Multiline CSV is not splittable, so cap the rows per file to limit what a single task reads.
CSV_ROWS_PER_FILE = 250_000

WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS | {"maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "json": _TIMESTAMP_OPTIONS,
}

# Spark reads an unquoted empty field as null regardless of nullValue. A random sentinel that never
# occurs in the data prevents it from also reading "" as null.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
}
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}

READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | _CSV_READ_OPTIONS | _FAILFAST_OPTIONS,
    "json": _FAILFAST_OPTIONS,
}


def write_files(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``frame`` to a folder that must not already exist. Part files preserve row order."""
    writer = frame.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType | None,
    **options,
) -> DataFrame:
    """Read files or folders. If ``schema`` is None, the columns are inferred from the files."""
    reader = spark.read.format(file_format).options(
        **READ_OPTIONS[file_format] | options
    )
    return reader.load(paths, schema=schema)
