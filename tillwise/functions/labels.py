"""Business labels shared across reports, and helpers for ordered label sets."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    trim,
    try_element_at,
    when,
)

# Stock statuses, most severe first, and the multiple of the reorder level that counts as low.
STOCK_STATUSES = ("REORDER", "LOW STOCK", "OK")
LOW_STOCK_FACTOR = 1.25

# Flag values treated as true in exported reports, after trimming and lower-casing.
TRUTHY_STRINGS = ("true", "1", "yes", "t")


def label_sort_key(column: str, labels: Iterable[str]) -> Column:
    """Return a sort key that orders the column's values by their position in ``labels``."""
    return array_position(lit(list(labels)), col(column))


def translate(column: str, mapping: Mapping) -> Column:
    """Look up the column's values in a small literal map. Unmapped values become null."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, col(column))


def at_reorder_level() -> Column:
    """Return true where stock is at or below the reorder level."""
    return col("stock_on_hand") <= col("reorder_level")


def near_reorder_level(factor: float = LOW_STOCK_FACTOR) -> Column:
    """Return true where stock is at most ``factor`` times the reorder level."""
    return col("stock_on_hand") <= col("reorder_level") * factor


def stock_status() -> Column:
    """Classify stock against its reorder level. The status is OK if either value is null."""
    reorder, low, ok = STOCK_STATUSES
    return (
        when(at_reorder_level(), reorder).when(near_reorder_level(), low).otherwise(ok)
    )


def is_promoted(flag: Column) -> Column:
    """Parse a boolean, numeric or string promotion flag. Null and unknown values are false."""
    return coalesce(lower(trim(flag.cast("string"))).isin(*TRUTHY_STRINGS), lit(False))


def promotion_label(flag: Column) -> Column:
    """Return 'Promotion' for a true flag and 'No Promotion' otherwise."""
    return when(is_promoted(flag), "Promotion").otherwise("No Promotion")
