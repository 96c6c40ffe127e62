"""Tests for the trade ledger, breakeven costs, and live versus backtest advice parity."""

import json

import pytest
from tests.helpers import assert_rows, at, run
from tickloom.operators.parity import compare_advice
from tickloom.plans import trading
from tickloom.sources.schemas import SCHEMAS

TABLES = (
    "reports",
    "joint_frames",
    "trades",
    "roundtrips",
    "monthly_profits",
    "rejected_runs",
)


def make_macd_run(run_id: int, persistence: int) -> dict:
    thresholds = {"down": -0.025, "up": 0.025, "persistence": persistence}
    params = {"short": 1, "long": 3, "signal": 3, "thresholds": thresholds}
    return run(run_id, strategy="MACD", params=json.dumps(params))


def test_ledger_with_default_costs(spark, tables):
    advice_log = [
        (1, at(0), 100.0, "long"),
        (1, at(1), 5.0, "long"),
        (1, at(2), 110.0, "short"),
    ]
    assert_rows(
        trading.trade_ledger(spark, tables.fill(advice_log=advice_log, runs=[run()])),
        [
            (1, 0, at(0), "buy", 100.0, 1.997, 199.7),
            (1, 1, at(2), "sell", 110.0, 1.997, 219.01099),
        ],
    )


def test_breakeven_statuses(spark, tables):
    exit_prices = {1: 121.0, 2: 100.0, 3: 200.0, 4: 121.0, 5: 121.0}
    advice_log = [(n, at(0), 100.0, "long") for n in exit_prices]
    advice_log += [(n, at(1), price, "short") for n, price in exit_prices.items()] + [
        (6, at(0), 1.0, "hold")
    ]
    runs = [*(run(n, asset0=0.0) for n in (1, 2, 3, 6)), run(4, asset0=-0.1)]
    assert_rows(
        trading.breakeven_cost(spark, tables.fill(advice_log=advice_log, runs=runs)),
        [
            (1, 2, 1.21, "found", 100 / 11),
            (2, 2, 1.0, "never", None),
            (3, 2, 2.0, "always", None),
        ],
    )


def test_net_return_is_zero_at_breakeven_cost(spark, sample_dir):
    breakeven_rows = trading.breakeven_cost(spark, sample_dir).collect()
    costs = [0.0, 10.0, *(row.cost for row in breakeven_rows if row.status == "found")]
    sensitivity_rows = trading.fee_sensitivity(spark, sample_dir, costs).collect()
    growth = {(row.run_id, row.cost): row.growth for row in sensitivity_rows}
    assert len(costs) > 2
    assert {row.run_id for row in breakeven_rows} == {
        r.run_id for r in sensitivity_rows if r.trades and r.growth
    }
    for row in breakeven_rows:
        assert row.free_growth == pytest.approx(growth[row.run_id, 0.0])
        if row.status == "found":
            assert growth[row.run_id, row.cost] == pytest.approx(1, abs=1e-12)
        else:
            assert row.free_growth <= 1 + 1e-9 or growth[row.run_id, 10.0] >= 1


def test_unmatched_advice_updates_live_and_backtest_positions(spark):
    def make_advice_df(*rows: tuple):
        advice_rows = [
            (run_id, at(minute), close, advice)
            for run_id, minute, close, advice in rows
        ]
        return spark.createDataFrame(advice_rows, SCHEMAS["advice_log"])

    live_df = make_advice_df(
        *[(1, 0, 101.0, "hold")] * 2,
        (1, 1, 1.0, "long"),
        (1, 2, 97.0, "hold"),
        (1, 3, 1.0, "LONG"),
        (1, 4, 98.0, "short"),
        (2, 0, 1.0, "hold"),
    )
    backtest_df = make_advice_df(
        *[(1, n, 100.0, "short" if n == 3 else "hold") for n in (0, 2, 3, 4)],
        (3, 0, 1.0, "long"),
    )
    assert_rows(
        compare_advice(live_df, backtest_df),
        [(1, 3, 1, 1, 2, 2, at(4), 2.0), (2, 0, 1, 0, 0, 0, None, None)],
    )
