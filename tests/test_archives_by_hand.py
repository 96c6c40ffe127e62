"""Edge-case tests for jobs on archived runs, with small inputs and hand-computed results."""

import math
from datetime import date
from itertools import accumulate

import pytest

from tests.helpers import DEFAULT_MARKET_KEY, assert_rows, at
from tickloom.plans import frames, performance, streams


def make_archived_run(
    run_id: int, start_balance: float | None = 100.0, history_size: int = 0
) -> tuple:
    return run_id, *DEFAULT_MARKET_KEY, 1440, "own", history_size, 2.0, start_balance


def daily(run_id: int, *closes: float | None, first_day: int = 0) -> list[tuple]:
    return [
        (run_id, at(days=n), None, None, None, c)
        for n, c in enumerate(closes, first_day)
    ]


def holding(tables, *close_series: tuple) -> str:
    """Write one buy-and-hold run per series of daily closes, buying one unit on the first day."""
    return tables.fill(
        result_runs=[make_archived_run(n) for n in range(len(close_series))],
        result_candles=[
            row for n, closes in enumerate(close_series) for row in daily(n, *closes)
        ],
        result_trades=[
            (n, 0, at(0), "buy", 1.0, 100.0) for n in range(len(close_series))
        ],
    )


@pytest.fixture
def traded_dir(tables) -> str:
    """Write a run for 20-23 October: a buy, a same-candle sell and buy, and two unmatched trades."""
    return tables.fill(
        result_runs=[make_archived_run(1)],
        result_candles=daily(1, 100.0, 80.0, 100.0, 50.0, first_day=19),
        result_indicators=[
            (1, at(days=19), {"hist": 0.5}),
            (1, at(1, days=20), {"hist": 9.0}),
        ],
        result_trades=[
            (1, 0, at(0), "sell", 9.0, 9.0),
            (1, 1, at(days=19), "buy", 1.0, 100.0),
            (1, 2, at(1.5, days=20), "sell", 9.0, 9.0),
            (1, 3, at(days=21), "sell", 1.0, 100.0),
            (1, 4, at(days=21), "buy", None, None),
        ],
    )


def test_date_filtered_rows_are_computed_from_full_history(spark, traded_dir):
    result_df = frames.joint_frame_days(spark, traded_dir).drop(
        "run_id", "start", "close", "marketP"
    )
    assert_rows(
        result_df,
        [
            (2, None, "buy", -0.2, 80.0, 0.8, -0.2, -0.2),
            (3, "sell", "sell", 0.0, 100.0, 1.0, 0.0, 0.0),
            (4, "buy", "buy", 0.0, 100.0, 1.0, 0.0, 0.0),
        ],
    )


def test_trade_row_profit_uses_new_position(spark, traded_dir):
    result_df = frames.short_ratio_profit(spark, traded_dir).filter(
        "short_ratio = 0.25"
    )
    assert_rows(
        result_df.select("row_no", "profit", "cumulative_profit"),
        [
            (1, None, 0.0),
            (2, -0.15, -0.15),
            (3, -0.05, -0.2),
            (4, 0.0, -0.2),
            (5, -0.375, -0.575),
        ],
    )


def test_drawdown_ends_on_exact_recovery_to_previous_peak(spark, traded_dir):
    assert_rows(
        frames.drawdown_episodes(spark, traded_dir),
        [
            (1, 1, 1, at(days=19), at(days=20), at(days=21), -0.2),
            (1, 2, 1, at(days=21), at(days=22), None, -0.5),
        ],
    )


def test_each_trade_has_a_marker_or_is_unmatched(spark, traded_dir):
    assert_rows(
        frames.off_grid_trades(spark, traded_dir).drop("run_id", "date", "action"),
        [(0, None, None, None), (2, at(days=20), 80.0, 90)],
    )
    assert_rows(
        frames.trade_markers(spark, traded_dir).drop("run_id", "date"),
        [(1, "buy", 100.0, 1.0), (3, "sell", 100.0, 1.0), (4, "buy", 100.0, 1.0)],
    )


def test_streams_join_on_exact_timestamps(spark, traded_dir):
    assert_rows(
        streams.stream_joint_rows(spark, traded_dir).select(
            "start", "trade_seq", "ind_hist"
        ),
        [
            (at(days=19), 1, 0.5),
            (at(days=20), None, None),
            (at(days=21), 3, None),
            (at(days=21), 4, None),
            (at(days=22), None, None),
        ],
    )


def test_report_period_starts_after_warmup_unless_run_is_too_short(spark, tables):
    data_dir = tables.fill(
        result_runs=[make_archived_run(n, history_size=n) for n in (2, 3, 4)],
        result_candles=[row for n in (2, 3, 4) for row in daily(n, 10.0, 0.0, 15.0)]
        * 2,
    )
    assert_rows(
        performance.report_market(spark, data_dir),
        [
            (2, at(days=1), at(days=2), 86_400, 10.0, 0.0, 15.0, None),
            (3, at(days=2), at(days=2), 0, 10.0, 15.0, 15.0, 0.0),
            (4, at(days=0), at(days=2), 172_800, 10.0, 10.0, 15.0, 50.0),
        ],
    )


def test_risk_metrics_with_two_one_and_zero_returns(spark, tables):
    roundtrips = [
        (1, 0, 1, 100.0, 130.0),
        (1, 1, 2, 100.0, 90.0),
        (1, 2, 3, 0.0, 5.0),
        (2, 0, 0, 1.0, 2.0),
    ]
    data_dir = tables.fill(
        result_runs=[make_archived_run(n) for n in (1, 2, 3)],
        result_candles=daily(1, *[1.0] * 5) + daily(2, 1.0, 1.0) + daily(3, 1.0),
        result_roundtrips=[
            (n, at(days=start), at(days=end), *balances)
            for n, start, end, *balances in roundtrips
        ],
    )
    assert_rows(
        performance.report_risk(spark, data_dir),
        [
            (1, 3, 0.75, -0.1, -math.sqrt(50)),
            (2, 1, 0.0, None, 0.0),
            (3, 0, None, None, None),
        ],
    )


def test_losing_streak_resets_on_breakeven_but_not_on_null_balance(spark, tables):
    exit_balances = (90.0, None, 80.0, 100.0, 90.0, 150.0, 110.0)
    roundtrips = [
        (1, at(n), at(n + 1), 100.0, balance) for n, balance in enumerate(exit_balances)
    ]
    data_dir = tables.fill(
        result_roundtrips=[*roundtrips, (2, at(0), at(1), 10.0, 11.0)]
    )
    assert_rows(
        performance.roundtrip_stats(spark, data_dir),
        [
            (1, 6, 2, 3, -5.0, 50.0, -20.0, 1.5, 2),
            (2, 1, 1, 0, 10.0, 10.0, 10.0, None, 0),
        ],
    )


def test_trailing_stop_triggers_only_below_stop_price(spark, tables):
    data_dir = tables.fill(
        result_candles=daily(1, 100.0, 200.0, 190.0, 200.0, 189.0, 1.0),
        result_roundtrips=[(1, at(0), at(days=4)), (1, at(1), at(2))],
    )
    assert_rows(
        performance.roundtrip_excursions(spark, data_dir),
        [
            (1, at(0), 5, 100.0, 0.0, at(days=1), at(days=4), 189.0),
            (1, at(1), 0, *[None] * 5),
        ],
    )


def test_audit_reports_first_mismatch_per_roundtrip(spark, tables):
    reported_roundtrips = [(0, 1, None), (2, 4, 7.0), (4, 5, 7.0), (20, 21, None)]
    data_dir = tables.fill(
        result_trades=[(1, n, at(n), ("buy", "sell")[n % 2]) for n in range(9)],
        result_roundtrips=[
            (1, at(start), at(end), balance)
            for start, end, balance in reported_roundtrips
        ],
    )
    assert_rows(
        performance.roundtrip_audit(spark, data_dir).drop("run_id"),
        [
            (at(2), "exit_differs", at(3), at(4)),
            (at(4), "balance_differs", at(5), at(5)),
            (at(6), "not_listed", at(7), None),
            (at(20), "no_trades", None, at(21)),
        ],
    )


def test_leaderboard_breaks_ties_by_run_id_and_excludes_unscored_runs(spark, tables):
    data_dir = holding(
        tables,
        (100.0, 50.0),
        (100.0, 150.0),
        (100.0, 100.0),
        (200.0, 300.0),
        (0.0, 1.0),
    )
    assert_rows(
        performance.run_leaderboard(spark, data_dir).drop(
            "exchange", "asset", "currency", "strategy"
        ),
        [
            (1, 3, 200.0, 150.0, 0.0, 1, 4),
            (2, 0, -50.0, 0.0, -0.5, 1, 4),
            (3, 1, 50.0, 0.0, 0.0, 1, 4),
        ],
    )


def test_matching_market_return_is_not_outperformance(spark, tables):
    holding(tables, (100.0, 150.0), (100.0, 50.0), (0.0, 1.0))
    data_dir = tables.fill(result_trades=[(0, 0, at(0), "buy", 1.0, 100.0)])
    month = date(2023, 10, 31)
    metrics = (2, 2, 1, 0.0, 0.25, 0.25)
    assert_rows(
        performance.strategy_month_summary(spark, data_dir),
        [
            ("strategy_month", "own", month, *metrics),
            ("strategy", "own", None, *metrics),
            ("month", None, month, *metrics),
            ("all", None, None, *metrics),
        ],
    )


def test_portfolio_first_day_loss_counts_as_drawdown(spark, tables):
    data_dir = holding(tables, (100.0, 50.0, 100.0), (100.0, 110.0))
    assert_rows(
        performance.portfolio_daily(spark, data_dir).drop("strategy"),
        [
            (date(2023, 10, 2), 2, -0.2, 0.8, -0.2),
            (date(2023, 10, 3), 1, 1.0, 1.6, 0.0),
        ],
    )


def test_runs_at_exact_correlation_threshold_are_grouped_transitively(spark, tables):
    def make_closes(angle: float, days: int = 12) -> tuple:
        """Mix two uncorrelated return patterns so that two runs correlate by cos(angle difference)."""
        patterns = zip([1, -1] * 6, [1, 1, -1, -1] * 3)
        returns = [
            0.01 * (x * math.cos(angle) + y * math.sin(angle)) for x, y in patterns
        ]
        return tuple(
            accumulate(returns[:days], lambda close, r: close * (1 + r), initial=100.0)
        )

    angle_step = math.acos(0.8)
    data_dir = holding(
        tables,
        make_closes(0),
        make_closes(2 * angle_step),
        make_closes(angle_step),
        make_closes(0, 9),
        (100.0,) * 13,
    )
    assert_rows(
        performance.run_correlation(spark, data_dir),
        [(0, 1, 12, 0.28), (0, 2, 12, 0.8), (1, 2, 12, 0.8)],
    )
    assert_rows(
        performance.redundant_run_groups(spark, data_dir),
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)],
    )
