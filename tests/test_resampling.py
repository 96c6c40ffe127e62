"""Resampling to all bar sizes handles edge-case rows and avoids shuffling the data once per size."""

import math
from datetime import datetime

import pytest

from tests.helpers import assert_rows, candle, collect_stage_metrics
from tickloom.operators.candles import resample, usable_candles
from tickloom.plans.candles import BAR_SIZES, candle_resample
from tickloom.sources.tables import read_table

STORED_CANDLES = [candle(43 * n, 100.0 + n * 7 % 23) for n in range(3_000)]
EDGE_CASE_CANDLES = [
    *(candle(minute, 1.0 + minute, asset=None) for minute in (0, 1, 1_439, 1_440)),
    *(candle(2, close) for close in (None, math.nan, math.inf, 0.0)),
    candle(3, start=None),
    candle(4, start=datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    candle(5, start=datetime(1970, 1, 1)),
]


def test_resample_avoids_per_size_shuffle_and_parallelizes_single_market(spark, tables):
    data_dir = tables.fill(candles=STORED_CANDLES + STORED_CANDLES[:100])
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(candle_resample(spark, data_dir))
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(STORED_CANDLES)
    assert len(results[0].inputFiles()) > 4 * len(BAR_SIZES)


@pytest.mark.parametrize("sizes", [BAR_SIZES, (7, 45), (1_013, 100_003)])
@pytest.mark.parametrize(
    "stored", [STORED_CANDLES[:200] + EDGE_CASE_CANDLES * 2, []], ids=["odd", "empty"]
)
def test_multi_size_resample_matches_per_size_resample(spark, tables, stored, sizes):
    data_dir = tables.fill(candles=stored)
    valid_df = usable_candles(read_table(spark, data_dir, "candles"))
    expected = [
        (*bar[:3], n, *bar[3:])
        for n in sizes
        for bar in resample(valid_df, n).collect()
    ]
    assert_rows(candle_resample(spark, data_dir, sizes=sizes), expected)
