"""Streaming jobs on the live tick feed. Each starts its queries and returns an output reader."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    isnotnull,
    lit,
    make_interval,
    session_window,
    sort_array,
    struct,
    window_time,
)

from tickloom.functions.numbers import change
from tickloom.functions.times import MINUTE, bucket_start, epoch_seconds, from_epoch
from tickloom.operators.candles import aggregate_candles
from tickloom.operators.catalog import MAX_GAP_MINUTES
from tickloom.operators.intervals import merge_intervals
from tickloom.operators.series import Series
from tickloom.operators.ticks import (
    MAX_DELAY_SECONDS,
    candle_aggregates,
    is_usable,
    timing_error_reason,
    value_error_reason,
)
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_KEYS, MARKET_FIELDS
from tickloom.sources.scratch import materialize
from tickloom.strategies import Strategy
from tickloom.streaming import windows
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    event_window,
    is_end_marker,
    window_start,
    with_watermark,
)
from tickloom.streaming.jobs import StreamReader, StreamJob
from tickloom.streaming.state import (
    ColumnArrays,
    apply_ordered_with_state,
    join_static_after_state,
)

RANGES_SCHEMA = (
    f"{MARKET_FIELDS}, range_from timestamp_ntz, range_to timestamp_ntz, ticks bigint"
)

_PEAK_STATE_SCHEMA = "peak_tick_id bigint, peak_price double"


def build_finalized_candles(ticks: DataFrame, minutes: int) -> DataFrame:
    """Aggregate valid, on-time ticks into candles, emitting each once its window is finalized."""
    return _aggregate_candle_windows(ticks, minutes).select(
        *MARKET_KEYS, "start", *CANDLE_VALUE_COLUMNS
    )


def build_finalized_bars(ticks: DataFrame, candle_sizes: DataFrame) -> DataFrame:
    """Like :func:`build_finalized_candles`, for each market and ``candle_size`` in a static table.

    Tumbling windows have the same duration for all rows, so this uses session windows with a
    dynamic gap. Each finalized minute opens a session that lasts until the end of its bar, and
    Spark emits the bar once the watermark reaches that point.
    """
    minute_candles = _aggregate_minute_windows(ticks).withColumn(
        "event_time", window_time("window")
    )
    bar_seconds = col("candle_size").cast("long") * MINUTE
    candles_with_size = join_static_after_state(
        minute_candles.drop("window"), candle_sizes, MARKET_KEYS
    )
    remaining_seconds = col("bucket") + bar_seconds - epoch_seconds("start") - MINUTE
    # Add a second: a minute's event time is its last instant, and the session gap must be positive.
    bar_session = session_window(
        "event_time", make_interval(secs=remaining_seconds + 1)
    )
    bars = aggregate_candles(
        candles_with_size.withColumn("bucket", bucket_start("start", bar_seconds)),
        [*MARKET_KEYS, "candle_size", "bucket", bar_session],
    )
    return bars.select(
        *MARKET_KEYS,
        "candle_size",
        from_epoch("bucket").alias("start"),
        *CANDLE_VALUE_COLUMNS,
    )


def start_candles(job: StreamJob, ticks: DataFrame, minutes: int) -> StreamReader:
    """Append finalized candles to ``candles`` and rejected ticks to ``rejected_ticks``."""
    quarantine_rejected_ticks(job, ticks)
    return job.append(build_finalized_candles(ticks, minutes), "candles")


def start_live_advice(
    job: StreamJob, ticks: DataFrame, strategy: Strategy, minutes: int
) -> StreamReader:
    """Append finalized candles to ``candles`` and the strategy's advice for each to ``advice``."""
    quarantine_rejected_ticks(job, ticks)
    candles = job.relay(build_finalized_candles(ticks, minutes), "candles")
    scored_candles = windows.apply_single_strategy(
        candles, MARKET_KEYS, ["start"], strategy
    )
    return job.append(
        scored_candles.select(*MARKET_KEYS, "start", "close", "advice"), "advice"
    )


def start_ranges(
    job: StreamJob, ticks: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> StreamReader:
    """Upsert each market's contiguous on-time tick ranges, including open ones, into ``ranges``."""
    max_gap_seconds = max_gap_minutes * MINUTE
    ranges = job.keyed_table("ranges", RANGES_SCHEMA, MARKET_KEYS)

    def merge_ranges(partial_ranges: DataFrame) -> DataFrame:
        grouped = partial_ranges.groupBy(*MARKET_KEYS, "range_from", "range_to")
        series = Series.measure(partial_ranges, MARKET_KEYS, "range_from")
        tick_counts = grouped.agg(F.sum("ticks").alias("ticks"))
        return merge_intervals(tick_counts, series, "ticks", max_gap_seconds).drop(
            "range_idx"
        )

    def upsert_ranges(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by time bucket before sorting; a bucket is too short to contain a gap.
        partial_ranges = batch_df.groupBy(
            *MARKET_KEYS, bucket_start("ts", max_gap_seconds).alias("slot")
        ).agg(
            F.min("ts").alias("range_from"),
            F.max("ts").alias("range_to"),
            count("*").alias("ticks"),
        )
        ranges.upsert(
            materialize(partial_ranges.drop("slot")), batch_id, merge=merge_ranges
        )

    job.each_batch(
        _deduplicate_on_time_ticks(ticks.filter(~is_end_marker("ts")), lit(True)),
        "ranges",
        upsert_ranges,
    )
    return ranges.read


def start_drawdown_alerts(
    job: StreamJob, ticks: DataFrame, floor: float = 0.97
) -> StreamReader:
    """Append to ``alerts`` the first tick after each peak that is below ``floor`` times the peak.

    Ticks are processed in arrival order rather than by event time, so late ticks are included.
    """

    def detect_drawdowns(
        _: dict, rows: ColumnArrays, state: dict
    ) -> Iterator[ColumnArrays]:
        prices = rows["price"]
        running_max = np.maximum.accumulate(np.r_[state.get("peak_price", 0.0), prices])
        is_peak = prices > running_max[:-1]
        # Label each tick with its most recent peak; 0 is the last peak from earlier batches.
        peak_index = np.cumsum(is_peak)
        peak_tick_ids = np.r_[state.get("peak_tick_id", 0), rows["tick_id"][is_peak]]
        breach_indices = np.flatnonzero(prices < floor * running_max[1:])
        alerted_peaks = np.r_[
            0 if state.get("alerted") else -1, peak_index[breach_indices]
        ]
        alert_indices = breach_indices[np.diff(alerted_peaks) > 0]
        state.update(
            peak_tick_id=peak_tick_ids[-1],
            peak_price=running_max[-1],
            alerted=alerted_peaks[-1] == peak_index[-1],
        )
        alerts = {
            name: rows[name][alert_indices] for name in ("tick_id", "ts", "price")
        }
        yield alerts | {
            "peak_tick_id": peak_tick_ids[peak_index[alert_indices]],
            "peak_price": running_max[alert_indices + 1],
        }

    order = ARRIVAL_ORDER["ticks"]
    valid_ticks = ticks.filter(is_usable()).select(*MARKET_KEYS, *order, "ts", "price")
    output_ddl = f"tick_id bigint, ts timestamp_ntz, price double, {_PEAK_STATE_SCHEMA}"
    drawdown = change("peak_price", "price").alias("drawdown")
    alerts = apply_ordered_with_state(
        valid_ticks,
        MARKET_KEYS,
        order,
        detect_drawdowns,
        output_ddl,
        f"{_PEAK_STATE_SCHEMA}, alerted boolean",
    ).select(
        "tick_id", *MARKET_KEYS, "ts", "price", "peak_tick_id", "peak_price", drawdown
    )
    return job.append(alerts, "alerts")


def quarantine_rejected_ticks(job: StreamJob, ticks: DataFrame) -> None:
    """Append ticks with value or timing errors to ``rejected_ticks``; ``fault`` is the reason."""
    validated_ticks = ticks.withColumn(
        "fault", coalesce(value_error_reason(), timing_error_reason())
    )
    job.append(
        validated_ticks.filter(isnotnull("fault") & ~is_end_marker("ts")),
        "rejected_ticks",
    )


def _aggregate_candle_windows(ticks: DataFrame, minutes: int) -> DataFrame:
    return (
        _deduplicate_on_time_ticks(ticks, is_usable())
        .groupBy(event_window(minutes * MINUTE), *MARKET_KEYS)
        .agg(*candle_aggregates())
        .withColumn("start", window_start())
    )


def _aggregate_minute_windows(ticks: DataFrame) -> DataFrame:
    """Like :func:`_aggregate_candle_windows` for one minute, with state per candle, not per tick.

    Each open window collects its ticks into a set, which deduplicates redeliveries. This avoids a
    shuffle and a state store lookup, write and eviction for every tick. Longer windows would hold
    too many ticks in a single state entry.
    """
    tick_struct = struct("ts", "tick_id", "price", "size")
    sorted_ticks = col("traded")
    return (
        _filter_on_time_ticks(ticks, is_usable())
        .groupBy(event_window(MINUTE), *MARKET_KEYS)
        .agg(sort_array(collect_set(tick_struct)).alias("traded"))
        .select(
            "window",
            *MARKET_KEYS,
            window_start().alias("start"),
            element_at(sorted_ticks, 1)["price"].alias("open"),
            array_max(sorted_ticks["price"]).alias("high"),
            array_min(sorted_ticks["price"]).alias("low"),
            element_at(sorted_ticks, -1)["price"].alias("close"),
            aggregate(
                sorted_ticks["size"], lit(0.0), lambda acc, size: acc + size
            ).alias("volume"),
            F.size(sorted_ticks).cast("long").alias("trades"),
        )
    )


def _deduplicate_on_time_ticks(ticks: DataFrame, condition: Column) -> DataFrame:
    """Apply :func:`_filter_on_time_ticks` and drop redelivered duplicates."""
    return _filter_on_time_ticks(ticks, condition).dropDuplicates(
        ["tick_id", "event_time"]
    )


def _filter_on_time_ticks(ticks: DataFrame, condition: Column) -> DataFrame:
    """Keep on-time ticks that match ``condition``, plus end markers, and add a watermark.

    An on-time tick never falls behind the watermark.
    """
    on_time_ticks = ticks.filter(
        (condition & timing_error_reason().isNull()) | is_end_marker("ts")
    )
    return with_watermark(on_time_ticks, "ts", MAX_DELAY_SECONDS)
