"""Column expressions for exact rounding, safe division and sales line calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return call_function("div", numerator, denominator)


def round_ratio(
    numerator: Column, denominator: Column, decimals: int, *, half_even: bool = False
) -> Column:
    """Divide integer or decimal columns and round once. Return null for a zero denominator.

    Ties round away from zero, or to even if ``half_even`` is set. Dividing first would cause double
    rounding and could move a value across a tie, so the exact remainder determines the last digit.
    """
    scaled = F.abs(numerator) * lit(10**decimals).cast("bigint")
    divisor = when(denominator != 0, F.abs(denominator))
    quotient = _integer_divide(scaled, divisor)
    twice_remainder = scaled % divisor * 2
    if half_even:
        rounds_up = (twice_remainder > divisor) | (
            (twice_remainder == divisor) & (quotient % 2 == 1)
        )
    else:
        rounds_up = twice_remainder >= divisor
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return sign * (quotient + rounds_up.cast("int")) / float(10**decimals)


def ceil_ratio(numerator: Column, denominator: int) -> Column:
    """Ceiling-divide a non-negative integer by a positive integer, without floating point."""
    return _integer_divide(numerator + (denominator - 1), lit(denominator))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null for a zero total."""
    return ratio(part * 100, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null for a zero total."""
    return round_ratio(part * 100, total, 2)


def round_double(value: Column, decimals: int) -> Column:
    """Round a model output the way NumPy does: scale, round half to even, scale back."""
    return rint(value * 10**decimals) / 10**decimals


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with zero."""
    return coalesce(value, lit(0))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def ceil_units(quantity: Column) -> Column:
    """Round an exact stock quantity up to whole units, clipping negative values to zero."""
    return clip_at_zero(ceil(quantity).cast("bigint"))


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return coalesce(F.abs(value.try_cast("double")) < float("inf"), lit(False))


def is_valid_amount(value: Column) -> Column:
    """Return whether the value is finite and non-negative. The result is never null."""
    return is_finite(value) & (value.try_cast("double") >= 0)


def line_revenue() -> Column:
    """Calculate unrounded line revenue from unit price, quantity and discount."""
    return col("unit_price") * col("quantity") * (1 - col("discount_pct"))


def line_cost() -> Column:
    """Calculate line cost from unit cost and quantity."""
    return col("unit_cost") * col("quantity")
