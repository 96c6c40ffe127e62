"""Warm up strategies on historical bars so they can produce advice from the first live bar.

With only the live feed, a strategy that needs 200 hourly bars produces no advice for eight days.
This module backfills the earlier bars once from the candle store and passes them through the same
keyed state as the live bars, so windows, averages and strategy state carry over from the history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    zeroifnull,
)

from tickloom.functions.partitions import lookup
from tickloom.functions.times import (
    MINUTE,
    epoch_seconds,
    from_epoch,
    timestamp_literal,
)
from tickloom.operators.candles import requested_bars
from tickloom.sources.folders import Location
from tickloom.sources.schemas import (
    CANDLE_FIELDS,
    CANDLE_VALUE_COLUMNS,
    MARKET_KEYS,
    MARKET_FIELDS,
    RUN_KEYS,
)
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import write_table
from tickloom.streaming.jobs import StreamJob
from tickloom.streaming.ticks import build_finalized_bars

HISTORY_BARS = 1_000

_SERIES_KEYS = [*MARKET_KEYS, "candle_size"]
_BARS_SCHEMA = f"{MARKET_FIELDS}, candle_size int, {CANDLE_FIELDS}"
_CUTOVER_MARKER_PREFIX = "_LIVE_FROM_"

# Lower bound on the history start date, for very large candle sizes that would reach back further.
_MIN_DATE = "1000-01-01"


@dataclass(frozen=True)
class WarmUpConfig:
    """Settings for the cutover from stored ``candles`` to the live feed.

    The cutover is at ``live_from``, in epoch seconds, rounded down to the minute. Each series looks
    back ``bars`` full bar intervals, some of which may be empty in an illiquid market. The lookback
    is the same for all requests, so a run's advice never depends on other requests.
    """

    candles: DataFrame
    live_from: int
    bars: int = HISTORY_BARS

    def __post_init__(self):
        if self.bars < 0:
            raise ValueError("a history cannot have a negative number of bars")


def build_bars_with_warm_up(
    job: StreamJob, ticks: DataFrame, candle_sizes: DataFrame, warm_up: WarmUpConfig
) -> tuple[DataFrame, Column]:
    """Return a stream of historical bars followed by live bars, and a predicate for the live ones.

    ``candle_sizes`` has one row per market and ``candle_size``. History is written to
    ``stored_bars`` and live bars are appended to ``bars``. Ticks before the cutover and stored
    candles after it are ignored. A bar that spans the cutover merges both sources, and is omitted
    if it has no live ticks. A resumed job reuses its original history and cutover time.
    """
    spark = job.spark
    history_path = f"{job.folder}/stored_bars"
    cutover_marker = Location(spark, f"{history_path}/{_CUTOVER_MARKER_PREFIX}*")
    if not cutover_marker.matches():
        live_from = warm_up.live_from // MINUTE * MINUTE
        with scratch_scope():
            write_table(
                _load_history_bars(warm_up, candle_sizes, live_from), history_path
            )
        Location(spark, f"{history_path}/{_CUTOVER_MARKER_PREFIX}{live_from}").touch()
    live_from = int(cutover_marker.matches()[0].rpartition("_")[2])

    is_live = epoch_seconds("start") >= _floor_to_bar_start(live_from)
    partial_bars = spark.read.schema(_BARS_SCHEMA).parquet(history_path).filter(is_live)
    live_ticks = ticks.filter(col("ts") >= from_epoch(lit(live_from).cast("long")))
    live_bars = job.relay(
        _merge_partial_bars(
            build_finalized_bars(live_ticks, candle_sizes), partial_bars
        ),
        "bars",
    )
    # All history files exist before the query starts, so the first micro-batch reads them all.
    history_bars = (
        spark.readStream.schema(_BARS_SCHEMA).parquet(history_path).filter(~is_live)
    )
    return history_bars.unionByName(live_bars), is_live


def _load_history_bars(
    warm_up: WarmUpConfig, candle_sizes: DataFrame, live_from: int
) -> DataFrame:
    """Load each series' last bars before the cutover, scanning only their markets and months."""
    history_start = _floor_to_bar_start(live_from) - warm_up.bars * _width()
    request_columns = {
        "run_id": monotonically_increasing_id(),
        "date_from": greatest(from_epoch(history_start), timestamp_literal(_MIN_DATE)),
        "date_to": from_epoch(lit(live_from - MINUTE).cast("long")),
    }
    requests = materialize(candle_sizes.withColumns(request_columns))
    bars = lookup(
        requested_bars(warm_up.candles, requests),
        requests.select(*RUN_KEYS, *_SERIES_KEYS),
        RUN_KEYS,
    )
    return bars.select(*_SERIES_KEYS, "start", *CANDLE_VALUE_COLUMNS)


def _merge_partial_bars(live_bars: DataFrame, partial_bars: DataFrame) -> DataFrame:
    """Merge each live bar with its stored partial bar from before the cutover, if there is one."""
    join_keys = [*_SERIES_KEYS, "start"]
    stored = col("stored")
    stored_values = partial_bars.select(
        *join_keys, struct(*CANDLE_VALUE_COLUMNS).alias("stored")
    )
    merged_columns = {
        "open": coalesce(stored["open"], "open"),
        "high": greatest(stored["high"], "high"),
        "low": least(stored["low"], "low"),
        **{name: zeroifnull(stored[name]) + col(name) for name in ("volume", "trades")},
    }
    return (
        lookup(live_bars, stored_values, join_keys, "left")
        .withColumns(merged_columns)
        .drop("stored")
    )


def _width() -> Column:
    return col("candle_size").cast("long") * MINUTE


def _floor_to_bar_start(epoch_second: int) -> Column:
    """Round ``epoch_second`` down to the start of the bar that contains it, for each series."""
    return epoch_second - pmod(lit(epoch_second), _width())
