"""Per-group order statistics that stay distributed under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile_approx, row_number, when

from tickloom.functions.partitions import lookup

_SKETCH_ACCURACY = 10_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``, limited before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("rank") <= count)


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, count: int = 1
) -> DataFrame:
    """Return the ``count`` rows per group with the highest values in the ``order`` column."""
    return top_n_per_group(df, keys, [desc(order)], count).drop("rank")


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per key.

    For an even row count, this is the mean of the two middle values.

    The built-in ``median`` collects all values of a group in one task. To avoid that, a quantile
    sketch with bounded rank error first finds lower and upper bounds for the median. Values outside
    the bounds are only counted, and the few within them are ranked.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = df.groupBy(key).agg(
        percentile_approx(value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY).alias(
            "bracket"
        )
    )
    clamped = (
        when(col(value) < col("bracket")[0], -math.inf)
        .when(col(value) > col("bracket")[1], math.inf)
        .otherwise(col(value))
    )
    value_counts = (
        lookup(df, bounds, [key]).groupBy(key, clamped.alias("value")).count()
    )

    cumulative_window = Window.partitionBy(key).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excess = 2 * F.sum("count").over(cumulative_window) - F.sum("count").over(
        full_window
    )
    lower = F.min(when(col("excess") >= 0, col("value")))
    upper = F.min(when(col("excess") > 0, col("value")))
    ranked = value_counts.withColumn("excess", excess)
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias("median"))
