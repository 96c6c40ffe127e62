"""Test boundary conditions of market data and advice jobs against hand-computed results."""

import json
import math
from datetime import date

from tests.helpers import (
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    candle,
    to_epoch_seconds,
    run,
    make_tick,
)
from tickloom.plans import candles, catalog, feed, signals, streams, trading
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.strategies import Momentum, StrategyRegistry


def span(start_minute: float, end_minute: float) -> dict:
    return {
        "from": to_epoch_seconds(at(start_minute)),
        "to": to_epoch_seconds(at(end_minute)),
    }


def test_market_filter_matches_names_exactly_and_first_range_uses_list_order(
    spark, tables
):
    datasets = [
        (2, *DEFAULT_MARKET_KEY, [span(0, 9)]),
        (1, *DEFAULT_MARKET_KEY, [None, span(50, 60), span(1, 2)]),
        (3, "North", "AAA", "ZZZ", [span(3, 4)]),
    ]
    data_dir = tables.fill(datasets=datasets, runs=[run(1), run(2)])
    key_columns = ("dataset_id", "range_idx")
    assert_rows(
        catalog.market_filter(spark, data_dir).select(*key_columns),
        [(2, 0), (1, 1), (1, 2)],
    )
    assert_rows(
        catalog.first_range(spark, data_dir).select(*key_columns), [(1, 1), (3, 0)]
    )


def test_coverage_has_inclusive_bounds_and_is_null_without_minute_boundary(
    spark, tables
):
    data_dir = tables.fill(
        datasets=[
            (
                1,
                *DEFAULT_MARKET_KEY,
                [span(0, 9), span(0.25, 0.75), span(5, 4), span(8.5, 12)],
            )
        ],
        candles=[candle(0), candle(0), candle(2, None), candle(9), candle(13)],
    )
    assert_rows(
        catalog.catalog_coverage(spark, data_dir),
        [
            (1, 0, 10, 3, 0.3, at(0), at(9), 7),
            (1, 1, 0, 0, None, None, None, None),
            (1, 3, 4, 1, 0.25, at(9), at(9), None),
        ],
    )


def test_fills_gaps_of_at_most_one_day(spark, tables):
    data_dir = tables.fill(
        candles=[candle(59, 5.0), candle(24 * 60, 6.0), candle(49 * 60, 7.0)]
    )
    observed_rows = [
        (at(0), 5.0, 1, False),
        (at(hours=24), 6.0, 1, False),
        (at(hours=49), 7.0, 1, False),
    ]
    assert_rows(
        candles.candle_gap_fill(spark, data_dir).select(
            "start", "open", "trades", "filled"
        ),
        observed_rows + [(at(hours=hour), 5.0, 0, True) for hour in range(1, 24)],
    )


def test_ranking_breaks_ties_by_name_and_keeps_top_ten(spark, tables):
    flat_candles = [candle(n, asset=asset) for asset in "aJIHGFEDCB" for n in (0, 1)]
    rising_candles = [
        candle(0, 4.0, asset="z"),
        candle(1, 5.0, asset="z"),
        candle(0, asset="A"),
    ]
    ranked_df = candles.market_month_ranking(
        spark, tables.fill(candles=flat_candles + rising_candles)
    )
    assert_rows(
        ranked_df.select("rank", "asset", "marketProfit"),
        [
            (1, "z", 0.25),
            *((rank, asset, 0.0) for rank, asset in enumerate("BCDEFGHIJ", 2)),
        ],
    )


def test_tick_is_late_only_after_ten_minutes(spark, tables):
    ticks = [
        *[make_tick(1, at(0), received_at=at(10))] * 2,
        make_tick(
            2, at(1, microseconds=999), 0.0, received_at=at(11, microseconds=1_000)
        ),
        make_tick(3, at(1.5), received_at=at(1)),
        make_tick(4, at(days=1)),
    ]
    assert_rows(
        feed.tick_feed_audit(spark, tables.fill(ticks=ticks)).drop(*MARKET_KEYS),
        [
            (date(2023, 10, 1), 4, 3, 1, 1, 1, 2, 60_000),
            (date(2023, 10, 2), 1, 1, 0, 0, 0, 0, None),
        ],
    )


def test_price_at_exactly_twice_or_half_median_is_not_a_spike(spark, tables):
    prices = (10.0, 20.0, 10.0, 5.0, 10.0, 20.5, 10.0, 4.5, 10.0)
    short_series = [
        make_tick(20 + n, at(n), price, asset="BBB")
        for n, price in enumerate((1.0, 1.0, 1.0, 99.0))
    ]
    data_dir = tables.fill(
        ticks=[*(make_tick(n, at(0), p) for n, p in enumerate(prices)), *short_series]
    )
    spikes_df = feed.tick_price_spikes(spark, data_dir)
    assert_rows(spikes_df.select("tick_id", "local_median"), [(5, 10.0), (7, 10.0)])


def test_spread_uses_latest_tick_per_exchange_and_breaks_ties_by_name(spark, tables):
    quotes = [
        ("a", 0, 1.0),
        ("a", 0, 110.0),
        ("c", 14, 100.0),
        ("b", 1, 100.0),
        ("d", 15, 5.0),
    ]
    ticks = [
        make_tick(n, at(minute), p, exchange=name)
        for n, (name, minute, p) in enumerate(quotes)
    ]
    assert_rows(
        feed.cross_exchange_spread(spark, tables.fill(ticks=ticks)),
        [("AAA", "ZZZ", at(0), 3, "b", "a", 100.0, 110.0, 10.0)],
    )


def test_one_hour_tolerance_for_quotes_and_fills_is_inclusive(spark, tables):
    signal_times = [at(0), at(microseconds=-1_500), at(120), at(120, microseconds=1)]
    data_dir = tables.fill(
        runs=[run()],
        ticks=[make_tick(1, at(0), 100.0), make_tick(2, at(60), 102.0)],
        advice_calls=[(n, 1, "dummy", time) for n, time in enumerate(signal_times)],
    )
    assert_rows(
        feed.signal_slippage(spark, data_dir).drop("run_id"),
        [
            (0, 100.0, 102.0, 3_600_000, 2.0),
            (1, None, 100.0, 1, None),
            (2, 102.0, None, None, None),
            (3, None, None, None, None),
        ],
    )


def test_macd_is_seeded_with_first_close_and_ignores_gaps(spark, tables):
    data_dir = tables.fill(
        candles=[candle(0, 100.0), candle(1, 0.0), candle(9_000, 111.0)]
    )
    assert_rows(
        signals.macd_indicator(spark, data_dir).drop(*MARKET_KEYS),
        [
            (at(0), 100.0, 100.0, 0.0, 0.0, 0.0),
            (at(9_000), 102.0, 101.0, 1.0, 0.2, 0.8),
        ],
    )


def test_rolling_indicators_require_twenty_candles_and_exclude_24h_boundary(
    spark, tables
):
    candle_rows = [*(candle(n, n + 1.0) for n in range(19)), candle(1_440, 20.0)]
    indicators_df = signals.rolling_indicators(
        spark, tables.fill(candles=candle_rows)
    ).filter("candles_24h = 19")
    assert_rows(
        indicators_df.drop(*MARKET_KEYS),
        [
            (at(18), None, None, None, None, 19.0, 19),
            (at(1_440), 10.5, math.sqrt(399 / 12), 20.0, 1.0, 19.0, 19),
        ],
    )


def test_value_at_threshold_is_flat_and_resets_streak(spark, tables):
    indicator_rows = [
        (1, at(n), {"hist": h}) for n, h in enumerate((0.03, 0.03, 0.025, None, -0.03))
    ]
    data_dir = tables.fill(
        result_indicators=[*indicator_rows, (2, at(0), {"rsi": 1.0})]
    )
    assert_rows(
        signals.threshold_signal(spark, data_dir).drop("run_id", "date", "hist"),
        [
            ("up", 1, "long", "hold", "hold"),
            ("up", 2, "long", "long", "hold"),
            ("flat", 1, "hold", "hold", "hold"),
            ("flat", 2, "hold", "hold", "hold"),
            ("down", 1, "short", "hold", "hold"),
        ],
    )


def test_daily_trend_uses_only_completed_days(spark, tables):
    closes = {**dict.fromkeys(range(9), 10.0), 24: 11.0, 48: 5.0, 49: 12.0}
    data_dir = tables.fill(
        candles=[candle(60 * hour, close) for hour, close in closes.items()]
    )
    assert_rows(
        signals.multi_timeframe_advice(spark, data_dir)
        .drop(*MARKET_KEYS)
        .dropna(subset="hourly"),
        [
            (at(hours=24), "long", None, None),
            (at(hours=48), "short", "long", "hold"),
            (at(hours=49), "long", "long", "long"),
        ],
    )


def test_leading_sell_and_trailing_buy_are_trades_but_not_roundtrips(spark, tables):
    advice_rows = [
        (9.0, "short"),
        (9.0, "LONG"),
        (0.0, "long"),
        (10.0, "long"),
        (11.0, "long"),
    ]
    advice_rows += [(12.0, "hold"), (15.0, "short"), (20.0, "long")]
    data_dir = tables.fill(
        advice_log=[(1, at(n), *row) for n, row in enumerate(advice_rows)] * 2,
        runs=[run(fee_maker=0.0, slippage=0.0, asset0=0.0)],
    )
    assert_rows(
        trading.position_changes(spark, data_dir).drop("run_id", "price"),
        [(0, at(0), "sell"), (1, at(3), "buy"), (2, at(6), "sell"), (3, at(7), "buy")],
    )
    assert_rows(
        trading.roundtrip_pairs(spark, data_dir),
        [(1, at(3), at(6), 100.0, 150.0, 180, 50.0, 50.0)],
    )


def test_unchanged_price_does_not_count_as_hit(spark, tables):
    advice_rows = [(10.0, "long"), (10.0, "long"), (20.0, "hold"), (10.0, "short")]
    data_dir = tables.fill(
        advice_log=[(1, at(n), *row) for n, row in enumerate(advice_rows)], runs=[run()]
    )
    assert_rows(
        trading.advice_hit_rate(spark, data_dir),
        [("dummy", "long", 1, 2, 0.5, 0.5), ("dummy", "hold", 1, 1, -0.5, None)],
    )


def test_out_of_order_tick_merges_two_streaming_ranges(spark, tables):
    ticks = [
        make_tick(1, at(0)),
        make_tick(2, at(65)),
        make_tick(3, at(60), None, received_at=at(70)),
    ]
    data_dir = tables.fill(ticks=[*ticks, make_tick(4, at(125, microseconds=1))])
    assert_rows(
        streams.stream_ranges(spark, data_dir).drop(*MARKET_KEYS),
        [(at(0), at(65), 3), (at(125, microseconds=1), at(125, microseconds=1), 1)],
    )


def test_drawdown_alerts_once_per_peak_and_equal_price_does_not_reset_peak(
    spark, tables
):
    prices = (100.0, 97.0, 96.0, 90.0, 100.0, 50.0, 200.0, 150.0)
    data_dir = tables.fill(
        ticks=[make_tick(n, at(n), price) for n, price in enumerate(prices)]
    )
    alerts_df = streams.stream_drawdown_alerts(spark, data_dir)
    assert_rows(
        alerts_df.select("tick_id", "peak_tick_id", "drawdown"),
        [(2, 0, -0.04), (7, 6, -0.25)],
    )


def test_streaming_advice_drops_late_candles(spark, tables):
    candle_rows = [
        candle(0, 2.0),
        candle(2, 3.0),
        candle(1, 1.0, stored_at=at(3.5)),
        candle(3, 3.0),
    ]
    data_dir = tables.fill(
        candles=candle_rows, runs=[run(1, strategy="step"), run(2, strategy="step")]
    )
    advice_df = streams.stream_advice(
        spark, data_dir, registry=StrategyRegistry(step=Momentum(2))
    )
    assert_rows(
        advice_df.select("start", "candle_no", "advice"),
        [(at(0), 1, None), (at(2), 2, "long"), (at(3), 3, "hold")],
    )
