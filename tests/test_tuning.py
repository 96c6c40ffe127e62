"""Check parameter tuning against a reference backtest that processes closes sequentially."""

import math
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pandas.tseries.offsets import MonthEnd

from tests.awkward import EdgeCaseGenerator
from tests.helpers import assert_rows, candle, load_candles_by_market
from tickloom.plans import tuning

PARAM_GRID = list(product((5, 10, 15), (21, 42), (5, 9)))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, tables, cut_series) -> str:
    """Return sample data, or edge-case data split into blocks with one market flat across several."""
    if request.param == "sample":
        return sample_dir
    cut_series(250)
    rng, close, long_series = Random(0), 100.0, []
    for hour in range(4_000):
        close *= math.exp(rng.gauss(0, 0.01)) if hour % 500 < 250 else 1
        long_series.append(candle(60 * hour, close, asset="LONG"))
    return tables.fill(
        candles=[*EdgeCaseGenerator(seed=2).tables()["candles"], *long_series]
    )


@pytest.fixture
def hours(data_dir) -> dict[tuple, dict]:
    return {
        market: {row["start"].replace(minute=0): row["close"] for row in rows}
        for market, rows in load_candles_by_market(data_dir).items()
    }


def trade(
    closes: list[float], short_span: int, long_span: int, signal_span: int
) -> tuple[int, list[float]]:
    fast_ema = slow_ema = closes[0]
    signal_ema = 0.0
    cash = 1.0
    asset = 0.0
    num_trades = 0
    equity_curve = []
    for bar_number, close in enumerate(closes, 1):
        fast_ema += 2 / (short_span + 1) * (close - fast_ema)
        slow_ema += 2 / (long_span + 1) * (close - slow_ema)
        signal_ema += 2 / (signal_span + 1) * (fast_ema - slow_ema - signal_ema)
        histogram = fast_ema - slow_ema - signal_ema
        if bar_number >= 200 and cash and histogram > 0.00025 * close:
            cash, asset, num_trades = 0.0, cash * 0.997 / close, num_trades + 1
        elif bar_number >= 200 and asset and histogram < -0.00025 * close:
            cash = asset * close * 0.997
            asset = 0.0
            num_trades = num_trades + 1
        equity_curve.append(cash + asset * close)
    return num_trades, equity_curve


def test_parameter_sweep_matches_reference(spark, data_dir, hours):
    expected = []
    for (market, closes), spans in product(hours.items(), PARAM_GRID):
        num_trades, equity_curve = trade(list(closes.values()), *spans)
        expected.append((*market, *spans, num_trades, equity_curve[-1]))
    assert any(row[-2] for row in expected)
    assert_rows(tuning.macd_parameter_sweep(spark, data_dir), expected)


def test_walk_forward_matches_reference(spark, data_dir, hours):
    expected = []
    for market, closes in hours.items():
        months, growth = [(hour + MonthEnd(0)).date() for hour in closes], {}
        for spans in PARAM_GRID:
            prev_equity = 1.0
            for month, equity in dict(
                zip(months, trade(list(closes.values()), *spans)[1])
            ).items():
                growth[month, spans], prev_equity = equity / prev_equity, equity
        for month in set(months):
            prev_month = month.replace(day=1) - timedelta(days=1)
            if prev_month in months:
                _, best = min(
                    (-round(growth[prev_month, spans], 9), spans)
                    for spans in PARAM_GRID
                )
                expected.append(
                    (
                        *market,
                        month,
                        *best,
                        growth[prev_month, best],
                        growth[month, best],
                    )
                )
    assert_rows(tuning.walk_forward(spark, data_dir), expected)


def climb(closes: list[float]) -> tuple:
    def compute_growth(spans: tuple[int, int]) -> float:
        return trade(closes, *spans, 9)[1][-1]

    def score(spans: tuple[int, int]) -> float:
        return round(math.log(compute_growth(spans)), 9)

    short, long, num_steps = 10, 21, 0
    while True:
        neighbors = [
            (short - 2, long),
            (short, long - 4),
            (short, long + 4),
            (short + 2, long),
        ]
        best = max(
            ((s, n) for s, n in neighbors if 2 <= s <= 20 and s < n <= 61), key=score
        )
        if score(best) <= score((short, long)):
            return (
                short,
                long,
                num_steps,
                compute_growth((10, 21)),
                compute_growth((short, long)),
            )
        (short, long), num_steps = best, num_steps + 1


def test_parameter_search_matches_reference_hill_climb(spark, data_dir, hours):
    expected = [
        (*market, *climb(list(closes.values()))) for market, closes in hours.items()
    ]
    assert any(row[5] for row in expected)
    assert_rows(tuning.macd_parameter_search(spark, data_dir), expected)


def test_hindsight_best_return_matches_reference(spark, data_dir, hours):
    expected = []
    for market, closes_by_hour in hours.items():
        closes = list(closes_by_hour.values())
        cash = 1.0
        asset = 0.0
        for close in closes:
            cash, asset = max(cash, asset * close * 0.997), max(
                asset, cash * 0.997 / close
            )
        buy_and_hold_return = math.log(0.997 * 0.997 * closes[-1] / closes[0])
        expected.append((*market, len(closes), math.log(cash), buy_and_hold_return))
    assert_rows(tuning.hindsight_best_return(spark, data_dir), expected)
