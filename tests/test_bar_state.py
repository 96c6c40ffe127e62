"""Tests for the streaming state used to aggregate ticks into bars."""

from pathlib import Path

from tests.helpers import (
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    run,
    make_tick,
    write_rows,
)
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.streaming.feeds import read_feed
from tickloom.streaming.jobs import StreamJob
from tickloom.streaming.ticks import build_finalized_bars

NUM_TICKS = 600


def test_state_is_stored_per_minute_and_deduplicates_redelivered_ticks(
    spark, tables, out_dir
):
    ticks = [make_tick(n, at(seconds=n / 5), 100.0 + n) for n in range(NUM_TICKS)]
    input_batches = [
        ticks[:400] + ticks[:50],
        ticks[200:] + [make_tick(NUM_TICKS, at(30))],
    ]
    candle_sizes_df = tables.frame("runs", [run(candle_size=2)]).select(
        *MARKET_KEYS, "candle_size"
    )
    landing_dir = Path(out_dir, "landing")
    landing_dir.mkdir(parents=True)
    with StreamJob(spark, out_dir, partitions=2) as job:
        read_bars = job.append(
            build_finalized_bars(
                read_feed(spark, str(landing_dir), "ticks"), candle_sizes_df
            ),
            "bars",
        )
        for batch_idx, rows in enumerate(input_batches):
            write_rows(landing_dir / f"{batch_idx}.parquet", "ticks", rows)
            job.catch_up()
        recent_progress = spark.streams.active[0].recentProgress
    assert_rows(
        read_bars(),
        [(*DEFAULT_MARKET_KEY, 2, at(0), 100.0, 699.0, 100.0, 699.0, 600.0, NUM_TICKS)],
    )
    assert (
        0
        < sum(
            op.numRowsUpdated
            for progress in recent_progress
            for op in progress.stateOperators
        )
        < 10
    )
