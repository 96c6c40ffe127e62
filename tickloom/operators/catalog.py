"""Build and query the catalog of time ranges for which each market has data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickloom.functions.times import (
    SECONDS_PER_HOUR,
    MINUTE,
    bucket_start,
    epoch_seconds,
    from_epoch,
)
from tickloom.operators import folds
from tickloom.operators.candles import market_series
from tickloom.operators.intervals import (
    join_points_to_intervals,
    time_extents,
    merge_intervals,
)
from tickloom.operators.series import Series
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize

# A gap longer than this ends a range.
MAX_GAP_MINUTES = 60


def flatten_ranges(datasets: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode ``ranges`` into one row per non-null element, with its index and timestamp bounds."""
    other_cols = [name for name in datasets.columns if name != "ranges"]
    return (
        datasets.select(*other_cols, posexplode("ranges").alias("range_idx", "range"))
        .filter(col("range").isNotNull())
        .select(
            *other_cols,
            "range_idx",
            from_epoch("range.from").alias("range_from"),
            from_epoch("range.to").alias("range_to"),
            *[f"range.{name}" for name in extra_fields],
        )
    )


def nest_ranges(ranges: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect each market's disjoint ranges into a time-ordered array, in epoch seconds."""
    range_struct = struct(
        epoch_seconds("range_from").alias("from"),
        epoch_seconds("range_to").alias("to"),
        *extra_fields,
    )
    return ranges.groupBy(*MARKET_KEYS).agg(
        sort_array(collect_list(range_struct)).alias("ranges")
    )


def is_valid_range() -> Column:
    """True if both bounds of a range are non-null and in order."""
    return col("range_from") <= col("range_to")


def first_ranges(datasets: DataFrame) -> DataFrame:
    """Return each market's first range with non-null bounds, in catalog order, not time order."""
    return (
        flatten_ranges(datasets)
        .dropna(subset=["range_from", "range_to"])
        .groupBy(*MARKET_KEYS)
        .agg(
            F.min(struct("dataset_id", "range_idx", "range_from", "range_to")).alias(
                "first"
            )
        )
        .select(*MARKET_KEYS, "first.*")
    )


def discover_ranges(
    candles: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find each market's contiguous ranges of minute candles, regardless of their values.

    Candles are first aggregated into time buckets too short to contain a gap. A bitmask tracks the
    minutes present in each bucket, so duplicates count once. The buckets are materialized so that
    detecting long markets and merging ranges across block boundaries do not rescan the candles.
    """
    bucket_seconds = max(MINUTE, min(SECONDS_PER_HOUR, max_gap_minutes * MINUTE))
    minute_offset = (pmod(epoch_seconds("start"), lit(bucket_seconds)) / MINUTE).cast(
        "int"
    )
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute_offset)
    buckets = candles.groupBy(
        *MARKET_KEYS, bucket_start("start", bucket_seconds).alias("slot")
    ).agg(
        F.min("start").alias("range_from"),
        F.max("start").alias("range_to"),
        bit_count(bit_or(minute_bit)).alias("candles"),
    )
    buckets = materialize(buckets.drop("slot"))
    series = market_series(buckets.withColumnRenamed("range_from", "start"))
    return merge_intervals(buckets, series, "candles", max_gap_minutes * MINUTE)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each market's overlapping or touching ranges; ``sources`` counts distinct inputs."""
    deduplicated = materialize(
        ranges.select(*MARKET_KEYS, "range_from", "range_to")
        .dropna()
        .filter(is_valid_range())
        .distinct()
    )
    series = Series.measure(deduplicated, MARKET_KEYS, "range_from")
    return merge_intervals(
        deduplicated.withColumn("sources", lit(1)), series, "sources"
    )


def range_coverage(datasets: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute how much of each valid catalog range is covered by stored candles."""
    range_key = ["dataset_id", "range_idx"]
    ranges = flatten_ranges(datasets).filter(is_valid_range())
    starts = market_series(candles).running(
        candles.select("start", *MARKET_KEYS).distinct(),
        previous_start=folds.latest("start").before(),
    )
    gap = ((epoch_seconds("start") - epoch_seconds("previous_start")) / MINUTE).cast(
        "long"
    )
    range_stats = (
        join_points_to_intervals(
            starts,
            ranges,
            time_extents(candles, MARKET_KEYS),
            ("range_from", "range_to"),
        )
        .groupBy(*range_key)
        .agg(
            count("*").alias("candles"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.max(when(col("previous_start") >= col("range_from"), gap)).alias(
                "longest_gap"
            ),
        )
    )
    first_minute = ceil(epoch_seconds("range_from") / MINUTE)
    expected_count = floor(epoch_seconds("range_to") / MINUTE) - first_minute + 1
    stored_count = coalesce("candles", lit(0))
    return ranges.join(range_stats, range_key, "left").select(
        *range_key,
        expected_count.alias("minutes"),
        stored_count.alias("candles"),
        try_divide(stored_count, expected_count).alias("coverage"),
        "first_start",
        "last_start",
        "longest_gap",
    )
