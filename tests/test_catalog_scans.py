"""Tests that range discovery scans the candles once, regardless of a market's history length."""

import pytest

from tests.helpers import (
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    candle,
    count_records_read,
)
from tickloom.operators.catalog import discover_ranges

MINUTES = [*range(3_000), *range(3_100, 6_000)]


@pytest.mark.parametrize("max_rows", [100_000, 40])
def test_scans_candles_once(spark, tables, cut_series, max_rows):
    cut_series(max_rows)
    candles_df = tables.frame("candles", map(candle, MINUTES))
    ranges = []
    records_read = count_records_read(
        spark, lambda: ranges.extend(discover_ranges(candles_df).collect())
    )
    expected = [(0, at(0), at(2_999), 3_000), (1, at(3_100), at(5_999), 2_900)]
    assert_rows(ranges, [(*DEFAULT_MARKET_KEY, *row) for row in expected])
    assert records_read < 1.2 * len(MINUTES)


@pytest.mark.parametrize("max_rows", [100_000, 2])
def test_deduplicates_candles_and_treats_null_asset_as_separate_market(
    tables, cut_series, max_rows
):
    cut_series(max_rows)
    assets = ("AAA", None)
    candles = [
        candle(minute, None, asset=asset)
        for asset in assets
        for minute in (0, 60, 121, 122)
    ]
    ranges_df = discover_ranges(tables.frame("candles", candles * 2))
    expected = [(0, at(0), at(60), 2), (1, at(121), at(122), 2)]
    assert_rows(
        ranges_df,
        [("north", asset, "ZZZ", *row) for asset in assets for row in expected],
    )


def test_empty_input_returns_no_ranges(tables):
    assert discover_ranges(tables.frame("candles", [])).isEmpty()
