"""Tests for the single-request Workspace API."""

from datetime import date

import pytest

from tests.helpers import DEFAULT_MARKET_KEY, assert_rows, at, candle, to_epoch_seconds
from tickloom.sources.scratch import materialize
from tickloom.strategies import LONG, SHORT, Strategy
from tickloom.workspace import Workspace


class BuyTheDip(Strategy):
    window_size = 2

    def advice(self, window):
        return LONG if window[1, 3] < window[0, 3] else SHORT


@pytest.fixture
def workspace(spark, tables) -> Workspace:
    closes = (100.0, 80.0, 120.0, 60.0)
    data_dir = tables.fill(
        datasets=[
            (
                0,
                *DEFAULT_MARKET_KEY,
                [{"from": to_epoch_seconds(at(0)), "to": to_epoch_seconds(at(days=2))}],
            )
        ],
        candles=[
            candle(0, asset="BBB"),
            *[candle(day * 1440, close) for day, close in enumerate(closes)],
        ],
    )
    return Workspace(spark, data_dir)


def test_ranges(workspace):
    assert_rows(workspace.ranges(), [(0, *DEFAULT_MARKET_KEY, 0, at(0), at(days=2))])


def test_candles_default_missing_date_to_catalog_range(workspace, capsys, monkeypatch):
    def explain_then_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(
        "tickloom.operators.candles.materialize", explain_then_materialize
    )
    bars = workspace.candles(DEFAULT_MARKET_KEY, 60, date_start=date(2023, 10, 2))
    assert [(bar.start, bar.close) for bar in bars.collect()] == [
        (at(1440), 80),
        (at(2880), 120),
    ]
    bars.explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    [candle_scan] = [line for line in pushed_filters if "GreaterThan(close" in line]
    assert "(asset,AAA)" in candle_scan and "GreaterThanOrEqual(start" in candle_scan


def test_backtest_with_custom_strategy(workspace):
    workspace.strategies.register("dip", BuyTheDip())
    zero_cost_settings = {"fee_maker": 0, "slippage": 0, "asset0": 0, "history_size": 0}
    result = workspace.backtest(DEFAULT_MARKET_KEY, 1440, "dip", **zero_cost_settings)
    assert (result.report["balance"], result.report["trades"]) == (150.0, 2)
    assert [row.action for row in result.frame.collect()] == [None, "buy", "sell"]
    assert result.monthly_profits.first().stratProfit == 0.5
    assert result.chart_points().filter("series = 'buy'").count() == 2


def test_invalid_requests_raise_with_reason(workspace):
    with pytest.raises(ValueError, match="BBB.*no_range"):
        workspace.candles(("north", "BBB", "ZZZ"), 60)
    with pytest.raises(ValueError, match="bad_params"):
        workspace.backtest(DEFAULT_MARKET_KEY, 60, "MACD", {"short": 10})
