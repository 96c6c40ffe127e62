"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so Spark won't inline it into downstream expressions."""
    return explode(array(value))


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if ``condition(value)`` is true, else null, evaluating ``value`` once."""
    return get(F.filter(array(value), condition), 0)
