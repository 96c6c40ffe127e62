"""Tick-to-candle and candle-to-bar aggregations each shuffle once, even without broadcast joins."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tests.helpers import (
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    candle,
    run,
    collect_stage_metrics,
    make_tick,
)
from tickloom.operators.candles import shared_bars, resample, usable_candles
from tickloom.operators.requests import resolve_requests
from tickloom.operators.ticks import to_candles

ROWS = 3_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_with_shuffle_count(
    spark, build_df: Callable[[], DataFrame]
) -> tuple[list, int]:
    rows = []
    stages = collect_stage_metrics(spark, lambda: rows.extend(build_df().collect()))
    return rows, sum(stage.shuffleWriteRecords() for stage in stages)


def test_ticks_are_shuffled_once(spark, tables):
    tick_rows = [make_tick(n, at(seconds=30 * n), 100.0 + n) for n in range(ROWS)]
    ticks = tables.frame("ticks", tick_rows + tick_rows[:100])
    candles, shuffled_records = collect_with_shuffle_count(
        spark, lambda: to_candles(ticks)
    )
    prices = {at(n // 2): (100.0 + n, 101.0 + n) for n in range(0, ROWS, 2)}
    assert_rows(
        candles,
        [
            (*DEFAULT_MARKET_KEY, start, *pair, *pair, 2.0, 2)
            for start, pair in prices.items()
        ],
    )
    assert shuffled_records <= ROWS + 100


def test_minute_candles_are_shuffled_once_for_all_bar_sizes(spark, tables):
    candle_rows = [candle(43 * n, 100.0 + n * 7 % 23) for n in range(ROWS)]
    candles = tables.frame("candles", candle_rows + candle_rows[:100])
    # The last two sizes produce bars that cross a period boundary.
    sizes = (1, 60, 1_013, 100_003)
    runs = tables.frame("runs", [run(size, candle_size=size) for size in sizes])
    requests = resolve_requests(runs, tables.frame("datasets", []))
    bars, shuffled_records = collect_with_shuffle_count(
        spark, lambda: shared_bars(candles, requests)
    )
    exploded_df = usable_candles(candles).withColumn(
        "run_id", explode(lit(list(sizes)))
    )
    assert_rows(bars, resample(exploded_df, col("run_id"), ["run_id"]).collect())
    assert shuffled_records < 1.5 * ROWS
