"""Point-in-interval range joins and interval merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, sequence

from tickloom.functions.partitions import lookup
from tickloom.functions.times import SECONDS_PER_DAY, duration, epoch_seconds
from tickloom.operators import folds
from tickloom.operators.series import Series


def time_extents(
    points: DataFrame, keys: Sequence[str], time_col: str = "start"
) -> DataFrame:
    """Return the ``earliest`` and ``latest`` timestamp for each key."""
    return points.groupBy(*keys).agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    extents: DataFrame,
    bound_cols: tuple[str, str],
) -> DataFrame:
    """Join each point to the intervals of its key that contain its ``start``, bounds inclusive.

    ``extents`` (see :func:`time_extents`) supplies the join keys and clips the intervals first, so
    that a very long interval only explodes into daily bins that can contain data.
    """
    keys = [name for name in extents.columns if name not in ("earliest", "latest")]
    lower = greatest(bound_cols[0], "earliest")
    upper = least(bound_cols[1], "latest")
    with_extents = lookup(intervals, extents, keys)
    candidates = binned_range_join(
        points,
        with_extents,
        keys,
        *map(epoch_seconds, ("start", lower, upper)),
        SECONDS_PER_DAY
    )
    return candidates.filter(col("start").between(*map(col, bound_cols))).drop(
        "earliest", "latest"
    )


def binned_range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    place: Column,
    lower: Column,
    upper: Column,
    width: Column | int,
) -> DataFrame:
    """Join each point to the intervals of its key that overlap its bin of size ``width``.

    Joining on the key alone would compare every point of a hot key with all of its intervals in a
    single task. Instead, intervals are exploded into bins and the bin is added to the join key.
    """
    interval_bins = explode(sequence(floor(lower / width), floor(upper / width)))
    binned_intervals = intervals.filter(lower <= upper).withColumn(
        "_cell", interval_bins
    )
    # The output can be far larger than either input, so a broadcast join could run in too few tasks.
    binned_points = points.withColumn("_cell", floor(place / width))
    return binned_points.join(binned_intervals.hint("merge"), ["_cell", *keys]).drop(
        "_cell"
    )


def merge_intervals(
    ranges: DataFrame, series: Series, weight_col: str, max_gap_seconds: int = 0
) -> DataFrame:
    """Transitively merge each series' ranges that overlap or are at most ``max_gap_seconds`` apart.

    ``ranges`` must be unique on ``range_from`` and ``range_to`` within a series. The result sums
    ``weight_col`` and numbers each series' merged ranges from 0 in ``range_idx``.
    """
    series = series.ordered_by("range_from", "range_to")
    with_max_end = series.running(
        series.blocked(ranges), reach=folds.highest("range_to").before()
    )
    is_gap = col("range_from") > col("reach") + duration(max_gap_seconds)
    return (
        series.running(with_max_end, gaps=folds.count(is_gap))
        .groupBy(*series.keys, col("gaps").cast("int").alias("range_idx"))
        .agg(
            F.min("range_from").alias("range_from"),
            F.max("range_to").alias("range_to"),
            F.sum(weight_col).alias(weight_col),
        )
    )
