"""Find the minutes that must be backfilled before requests can be served."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tickloom.functions.times import (
    MINUTE,
    bucket_start,
    format_iso,
    from_epoch,
    next_bucket_start,
)
from tickloom.operators import folds
from tickloom.operators.series import Series
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize


def find_missing_ranges(requests: DataFrame, covered_ranges: DataFrame) -> DataFrame:
    """Return each market's maximal ranges of minutes that are requested but not covered.

    Uses a sweep line over the boundaries of the requests and covered ranges, so the cost does not
    depend on their length. ``runs`` counts the requests that overlap a missing range: those that
    started before its end, minus those that had ended by its start.
    """
    events = _boundary_events(requests, "date_from", "date_to", is_need=True).union(
        _boundary_events(covered_ranges, "range_from", "range_to", is_need=False)
    )
    is_request, step = col("is_need"), col("step")
    boundaries = materialize(
        events.groupBy(*MARKET_KEYS, "second").agg(
            count_if(is_request & (step > 0)).alias("beginning"),
            count_if(is_request & (step < 0)).alias("ending"),
            F.sum(when(is_request, 0).otherwise(step)).alias("covering"),
        )
    )
    series = Series.measure(boundaries, MARKET_KEYS, "second")
    running_totals = series.running(
        series.blocked(boundaries),
        begun=folds.total("beginning"),
        ended=folds.total("ending"),
        cover=folds.total("covering"),
    )
    started_before = col("begun") - col("beginning")
    ended_before = col("ended") - col("ending")
    is_missing = (col("begun") > col("ended")) & (col("cover") == 0)
    was_missing = (started_before > ended_before) & (col("cover") == col("covering"))
    transitions = series.running(
        running_totals.filter(is_missing != was_missing),
        opening=folds.latest(struct("second", "ended")).before(),
    )
    return transitions.filter(was_missing).select(
        *MARKET_KEYS,
        from_epoch("opening.second").alias("fetch_from"),
        from_epoch(col("second") - MINUTE).alias("fetch_to"),
        ((col("second") - col("opening.second")) / MINUTE)
        .cast("long")
        .alias("minutes"),
        (started_before - col("opening.ended")).alias("runs"),
    )


def fetch_requests(missing_ranges: DataFrame) -> DataFrame:
    """Build a trading server request for the one-minute candles of each missing range."""
    bounds = format_iso("fetch_from").alias("from"), format_iso("fetch_to").alias("to")
    return missing_ranges.select(
        struct(*MARKET_KEYS).alias("watch"),
        struct(*bounds).alias("daterange"),
        lit(1).alias("candleSize"),
    )


def _boundary_events(
    intervals: DataFrame, start_col: str, end_col: str, is_need: bool
) -> DataFrame:
    """Emit ``step`` +1 where an interval's first minute starts and -1 where its last one ends."""

    def build_event(epoch_second: Column, step: int) -> Column:
        return struct(epoch_second.alias("second"), lit(step).alias("step"))

    start = next_bucket_start(start_col, MINUTE)
    end = bucket_start(end_col, MINUTE) + MINUTE
    events = inline(array(build_event(start, 1), build_event(end, -1)))
    return intervals.filter(start < end).select(
        *MARKET_KEYS, lit(is_need).alias("is_need"), events
    )
