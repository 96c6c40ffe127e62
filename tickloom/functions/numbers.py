"""Null-safe arithmetic: a null operand or zero divisor returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, try_divide

from tickloom.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_positive(value: ColumnLike) -> Column:
    """Return true if the value is finite and greater than zero."""
    return is_finite(value) & (as_column(value) > 0)


def change(before: ColumnLike, after: ColumnLike) -> Column:
    """Return the relative change between two values, e.g. 0.1 for a 10% increase."""
    return try_divide(after, before) - 1


def percent_change(before: ColumnLike, after: ColumnLike) -> Column:
    """Return the percentage change between two values."""
    return 100 * change(before, after)


def percent_label(share: ColumnLike) -> Column:
    """Format a ratio as a whole percentage with thousands separators, rounding half to even."""
    percent = as_column(share) * 100 + 0.0  # Adding 0.0 normalizes negative zero.
    return concat(format_number(percent, 0), lit("%"))
