"""Running aggregates that can be computed incrementally.

A fold pairs an aggregate with a function that merges the partial results of two adjacent segments
of a series. This allows a long series to be split across tasks or resumed from saved state.
Folds are evaluated by :meth:`tickloom.operators.series.Series.running`.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, lit, struct, when

from tickloom.functions.columns import ColumnLike, as_column


@dataclass(frozen=True, eq=False)
class Fold:
    """A running aggregate of ``value`` over the rows of a series.

    Aggregates skip nulls. A ``positional`` fold wraps its value in a struct to preserve them.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False
    exclusive: bool = False
    opening: Column | None = None

    def before(self) -> "Fold":
        """Return a copy of this fold that excludes the current row."""
        return replace(self, exclusive=True)

    def resume(self, state: Column | None, field: str) -> "Fold":
        """Resume from ``state[field]``; a null state starts a new series."""
        if state is None:
            return self
        return replace(self, opening=when(state.isNotNull(), self._wrap(state[field])))

    def total(self, window: WindowSpec) -> Column:
        """Aggregate a whole window partition into a partial result that :meth:`running` accepts."""
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return self.aggregate(self._wrap(self.value)).over(frame)

    def running(self, window: WindowSpec, carry_in: Column | None = None) -> Column:
        """Evaluate the fold at each row, merging in the ``carry_in`` from preceding partitions."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.exclusive else 0
        )
        result = self.aggregate(self._wrap(self.value)).over(frame)
        initial = self._join(self.opening, carry_in)
        result = self._join(initial, result)
        return result["value"] if self.positional else result

    def _wrap(self, value: Column) -> Column:
        return struct(value.alias("value")) if self.positional else value

    def _join(self, left: Column | None, right: Column | None) -> Column | None:
        if left is None or right is None:
            return right if left is None else left
        return coalesce(self.merge(left, right), left, right)


def total(value: ColumnLike) -> Fold:
    """Return a fold for the running sum."""
    return Fold(as_column(value), F.sum, operator.add)


def count(condition: Column | None = None) -> Fold:
    """Return a fold for the running count of all rows, or of those matching ``condition``."""
    return total(lit(1) if condition is None else when(condition, 1).otherwise(0))


def product(value: ColumnLike) -> Fold:
    """Return a fold for the running product."""
    return Fold(as_column(value), F.product, operator.mul)


def highest(value: ColumnLike) -> Fold:
    """Return a fold for the running maximum."""
    return Fold(as_column(value), F.max, greatest)


def latest(value: ColumnLike) -> Fold:
    """Return a fold for the last non-null value (forward fill)."""
    return Fold(
        as_column(value), partial(last, ignorenulls=True), lambda _, right: right
    )


def first(value: ColumnLike) -> Fold:
    """Return a fold for the first row's value, even if it is null."""
    return Fold(as_column(value), F.first, lambda left, _: left, positional=True)


def previous(value: ColumnLike) -> Fold:
    """Return a fold for the previous row's value (lag), even if it is null."""
    return replace(latest(value), positional=True).before()
