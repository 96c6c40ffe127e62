"""Live strategies warmed up from stored history behave as if they had run continuously."""

import json
from pathlib import Path

import pytest

from tests.helpers import assert_rows, at, candle, run, make_tick
from tickloom.plans import streams
from tickloom.sources.tables import read_table
from tickloom.streaming.paper import start_paper_trading
from tickloom.streaming.warm_up import WarmUpConfig

HANDOVER_POINT = 40


def test_in_progress_bar_merges_stored_candles_and_live_ticks(spark, tables, out_dir):
    stored_candles = [candle(minute, 10.0 + minute) for minute in range(60)]
    live_ticks = [
        make_tick(1, at(43, seconds=5), 99.0),
        make_tick(2, at(44), 51.0),
        make_tick(3, at(50), 7.0),
    ]
    new_market_tick = make_tick(4, at(45), 3.0, asset="NEW")
    requests = [
        run(1, candle_size=10),
        run(2, candle_size=2**31 - 1),
        run(3, asset="NEW"),
    ]
    data_dir = tables.fill(
        candles=stored_candles * 2, ticks=[*live_ticks, new_market_tick], runs=requests
    )
    streams.warm_paper_trading(spark, data_dir, out_dir, history_bars=2)

    columns = "candle_size open high low close trades".split()
    history = spark.read.parquet(f"{out_dir}/stored_bars").filter("candle_size = 10")
    assert_rows(
        history.select("start", "trades"), [(at(20), 10), (at(30), 10), (at(40), 3)]
    )
    assert_rows(
        spark.read.parquet(f"{out_dir}/bars").select(columns),
        [
            (10, 50.0, 99.0, 50.0, 51.0, 5),
            (10, 7.0, 7.0, 7.0, 7.0, 1),
            (2**31 - 1, 10.0, 99.0, 7.0, 7.0, 46),
            (1, 3.0, 3.0, 3.0, 3.0, 1),
        ],
    )


def test_rejects_negative_history_length(tables):
    with pytest.raises(ValueError, match="negative"):
        WarmUpConfig(tables.frame("candles", []), 0, bars=-1)
