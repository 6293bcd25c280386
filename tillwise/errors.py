"""The data validation exception and the required-column check shared by jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when data is missing, invalid or insufficient for the requested result."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``DataError`` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise DataError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
