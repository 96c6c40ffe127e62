"""Tick data operators: candle aggregation, feed audits, price spike detection and fills."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.partitions import spread
from tickloom.functions.times import (
    SECONDS_PER_HOUR,
    MINUTE,
    bucket_start,
    to_calendar_day,
    duration,
    from_epoch,
    millis_between,
)
from tickloom.operators import folds
from tickloom.operators.series import Series
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_KEYS

# A tick received more than this long after it was traded is late.
MAX_DELAY_SECONDS = 10 * MINUTE


def is_usable() -> Column:
    """Return true for a tick whose price and size are finite and positive."""
    return is_positive("price") & is_positive("size")


def value_error_reason() -> Column:
    """Return the reason a tick's price or size is invalid, or null if both are valid."""
    return (
        when(~is_finite("price"), "missing_price")
        .when(col("price") <= 0, "bad_price")
        .when(~is_finite("size"), "missing_size")
        .when(col("size") <= 0, "bad_size")
    )


def timing_error_reason() -> Column:
    """Return ``early`` or ``late`` for a tick that was not received on time, otherwise null."""
    received_at = col("received_at")
    traded_at = col("ts")
    is_late = received_at > traded_at + duration(MAX_DELAY_SECONDS)
    return when(received_at < traded_at, "early").when(is_late, "late")


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the usable ticks, deduplicated. Ticks that share a ``tick_id`` are exact copies."""
    return ticks.filter(is_usable()).dropDuplicates(["tick_id", *MARKET_KEYS])


def tick_series(ticks: DataFrame) -> Series:
    """Build a :class:`Series` of ticks, partitioned by market and ordered by trade time."""
    return Series.measure(ticks, MARKET_KEYS, "ts", "tick_id")


def candle_aggregates() -> list[Column]:
    """Return the OHLCV and trade count aggregates for a group of deduplicated ticks."""
    order = struct("ts", "tick_id")
    return [
        min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count("*").alias("trades"),
    ]


def to_candles(ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Aggregate ticks into one candle per market and trade-time bucket that has a usable tick.

    The ticks are shuffled once, by market and a period of about an hour of whole buckets. That
    partitioning serves both the deduplication and the aggregation.
    """
    bucket_seconds = minutes * MINUTE
    partition_cols = ["period", *MARKET_KEYS]
    period = bucket_start(
        "ts", bucket_seconds * max(SECONDS_PER_HOUR // bucket_seconds, 1)
    )
    return (
        spread(ticks.filter(is_usable()).withColumn("period", period), *partition_cols)
        .dropDuplicates(["tick_id", *partition_cols])
        .groupBy(bucket_start("ts", bucket_seconds).alias("bucket"), *partition_cols)
        .agg(*candle_aggregates())
        .select(
            *MARKET_KEYS, from_epoch("bucket").alias("start"), *CANDLE_VALUE_COLUMNS
        )
    )


def audit_feed(ticks: DataFrame) -> DataFrame:
    """Compute feed quality metrics per market and trading day.

    These cover redeliveries, invalid values, late, early and out-of-order ticks, and the longest gap.
    """
    by_trade_time = tick_series(ticks).by("day")
    by_arrival_time = by_trade_time.ordered_by("received_at", "tick_id")
    deduplicated = (
        ticks.groupBy(
            "tick_id", *MARKET_KEYS, "ts", "received_at", is_usable().alias("usable")
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("day", to_calendar_day("ts"))
    )
    with_max_ts = by_arrival_time.running(deduplicated, newest_ts=folds.highest("ts"))
    with_previous_ts = by_trade_time.running(
        with_max_ts, previous_ts=folds.latest("ts").before()
    )
    return with_previous_ts.groupBy(*MARKET_KEYS, "day").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("ticks"),
        count_if(~col("usable")).alias("unusable"),
        count_if(timing_error_reason() == "late").alias("late"),
        count_if(timing_error_reason() == "early").alias("early"),
        count_if(col("newest_ts") > col("ts")).alias("out_of_order"),
        F.max(millis_between("previous_ts", "ts")).alias("longest_silence_ms"),
    )


def detect_price_spikes(
    ticks: DataFrame, radius: int = 5, factor: float = 2.0, min_ticks: int = 5
) -> DataFrame:
    """Return ticks priced more than ``factor`` times above or below the rolling median.

    The window covers the tick itself and up to ``radius`` ticks on each side.
    """
    lag_offsets = {
        f"neighbour_{offset + radius}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lag("price", offset).over(window)
            for name, offset in lag_offsets.items()
        }

    def is_outlier(low: Column, high: Column) -> Column:
        return (col("price") > low * factor) | (col("price") < high / factor)

    price_cols = ["price", *lag_offsets]
    count = sum(isnotnull(name).cast("int") for name in price_cols)
    sorted_nulls_last = sort_array(array(*price_cols), asc=False)
    median = (
        sorted_nulls_last[shiftright(count - 1, 1)]
        + sorted_nulls_last[shiftright(count, 1)]
    ) / 2
    prices = usable_ticks(ticks).select("tick_id", *MARKET_KEYS, "ts", "price")
    return (
        tick_series(ticks)
        .sliding(prices, build_lag_columns, before=radius, after=radius)
        # The median lies between the min and max, so this prefilter skips the sort for most ticks.
        .filter(is_outlier(least(*price_cols), greatest(*price_cols)))
        .filter((count >= min_ticks) & is_outlier(median, median))
        .select(*prices.columns, median.alias("local_median"))
    )


def quotes_and_fills(
    calls: DataFrame, ticks: DataFrame, max_minutes: int = 60
) -> DataFrame:
    """As-of join each call to the last price at or before it and the first price after it.

    ``calls`` has ``call_id``, ``run_id``, the market keys and ``called_at``. Ticks more than
    ``max_minutes`` away are ignored. Calls and ticks are unioned into one timeline per market, so
    the cost grows with the sum of their row counts rather than the product.
    """
    series = tick_series(ticks).ordered_by("ts", "is_call", "id")
    is_call = col("is_call")
    tick_events = ticks.filter(is_usable()).select(
        *MARKET_KEYS,
        "ts",
        lit(False).alias("is_call"),
        col("tick_id").alias("id"),
        "price",
    )
    call_events = calls.select(
        *MARKET_KEYS,
        col("called_at").alias("ts"),
        lit(True).alias("is_call"),
        col("call_id").alias("id"),
        "run_id",
    )
    nearest_tick = folds.latest(when(~is_call, struct("ts", "price")))
    with_quotes = series.running(
        series.blocked(tick_events.unionByName(call_events, allowMissingColumns=True)),
        quote=nearest_tick,
        follows_call=folds.latest(is_call).before(),
    )
    candidates = with_quotes.filter(is_call | col("follows_call"))
    with_fills = (
        series.reversed().running(candidates, fill=nearest_tick).filter(is_call)
    )

    def tick_within_tolerance(tick_col: str) -> Column:
        time_gap = F.abs(col(tick_col)["ts"] - col("ts"))
        return when(time_gap <= duration(max_minutes * MINUTE), col(tick_col))

    quote = tick_within_tolerance("quote")
    fill = tick_within_tolerance("fill")
    return with_fills.select(
        col("id").alias("call_id"),
        "run_id",
        quote["price"].alias("quote_price"),
        fill["price"].alias("fill_price"),
        millis_between("ts", fill["ts"]).alias("wait_ms"),
        (100 * (fill["price"] - quote["price"]) / quote["price"]).alias("move_pct"),
    )
