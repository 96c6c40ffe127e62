"""Test that approximate results stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import col, lit

from tests.helpers import (
    DEFAULT_MARKET,
    assert_rows,
    at,
    load_rows,
    load_candles_by_market,
    run_sql,
)
from tickloom.functions.times import timestamp_literal
from tickloom.operators import screening
from tickloom.operators.roundtrips import bootstrap_mean_return
from tickloom.plans import candles, feed, performance
from tickloom.plans.feed_sql import VALID_TICKS


def assert_quantile_ranks(
    row, values: list[float], quantiles: dict[str, float], relative_error: float
) -> None:
    values = sorted(values)
    rank_tolerance = relative_error * len(values) + 1
    for name, quantile in quantiles.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        assert min_rank <= max_rank, "an estimate must be one of the values"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_return_quantiles(spark, sample_dir):
    returns = {
        market: [
            current["close"] / previous["close"] - 1
            for previous, current in pairwise(rows)
        ]
        for market, rows in load_candles_by_market(sample_dir).items()
        if len(rows) > 1
    }
    rows = candles.approx_return_quantiles(spark, sample_dir).collect()
    assert {row[:3]: row.returns for row in rows} == {
        m: len(r) for m, r in returns.items()
    }
    for row in rows:
        assert_quantile_ranks(row, returns[row[:3]], screening.RETURN_QUANTILES, 0.002)


def test_trade_value_quantiles(spark, sample_dir):
    sql = (
        f"SELECT exchange, asset, currency, ts::DATE, price * size FROM ({VALID_TICKS})"
    )
    values = defaultdict(list)
    for *market, day, value in run_sql(sample_dir, sql)[1]:
        values[*market, day].append(value)
        values[*market, None].append(value)
    rows = feed.approx_trade_value_quantiles(spark, sample_dir).collect()
    assert {row[:4]: row.ticks for row in rows} == {
        key: len(v) for key, v in values.items()
    }
    for row in rows:
        assert_quantile_ranks(
            row, values[row[:4]], screening.TRADE_VALUE_QUANTILES, 0.005
        )


def test_error_bounds_hold_for_large_market_across_many_partitions(spark):
    count = 300_000
    ticks_df = spark.range(1, count + 1, numPartitions=24).select(
        col("id").alias("tick_id"),
        *[lit(name).alias(field) for field, name in DEFAULT_MARKET.items()],
        timestamp_literal("2023-10-01").alias("ts"),
        col("id").cast("double").alias("price"),
        lit(1.0).alias("size"),
    )
    for row in screening.trade_value_quantiles(ticks_df).collect():
        assert_quantile_ranks(
            row, list(range(1, count + 1)), screening.TRADE_VALUE_QUANTILES, 0.005
        )
    estimate = screening.estimate_feed_counts(ticks_df.coalesce(1)).first().ticks
    assert math.isclose(estimate, count, rel_tol=0.05)
    for row in screening.estimate_feed_counts(ticks_df.union(ticks_df)).collect():
        assert (row.deliveries, row.ticks, row.markets) == (2 * count, estimate, 1)


def test_feed_counts(spark, sample_dir):
    sql = """
        SELECT exchange, date_trunc('hour', ts) AS hour, count(*), count(DISTINCT tick_id),
               count(DISTINCT (asset, currency))
        FROM ticks GROUP BY GROUPING SETS ((exchange, hour), (exchange))"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(sample_dir, sql)[1]}
    rows = feed.approx_feed_counts(spark, sample_dir).collect()
    assert {row[:2]: row.deliveries for row in rows} == {
        key: c[0] for key, c in exact_counts.items()
    }
    for row in rows:
        for estimate, exact in zip(row[3:], exact_counts[row[:2]][1:]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_interval_bounds(row, returns: list[float]) -> None:
    means = (
        np.random.default_rng(7).choice(returns, (40_000, len(returns))).mean(axis=1)
    )
    p02, p08, p92, p98 = np.quantile(means, [0.02, 0.08, 0.92, 0.98])
    assert row.trips == len(returns)
    assert math.isclose(row.mean_return, np.mean(returns), abs_tol=1e-9)
    assert p02 - 1e-9 <= row.lower <= p08 + 1e-9
    assert p92 - 1e-9 <= row.upper <= p98 + 1e-9


def test_bootstrap_intervals(spark, sample_dir):
    returns = defaultdict(dict)
    for roundtrip in load_rows(sample_dir, "result_roundtrips"):
        if (roundtrip["entry_balance"] or 0) > 0 and roundtrip[
            "exit_balance"
        ] is not None:
            return_pct = 100 * (
                roundtrip["exit_balance"] / roundtrip["entry_balance"] - 1
            )
            returns[roundtrip["run_id"]][roundtrip["entry_at"]] = return_pct
    rows = performance.roundtrip_bootstrap(spark, sample_dir).collect()
    assert {row.run_id for row in rows} == {
        run_id for run_id in returns if len(returns[run_id]) >= 5
    }
    for row in rows:
        assert_interval_bounds(row, list(returns[row.run_id].values()))


def test_chunked_bootstrap_is_accurate_and_independent_of_row_order(tables):
    returns = np.random.default_rng(3).standard_t(2, 900).tolist()
    roundtrips = [
        (1, at(n), at(n + 1), 100.0, 100 + return_pct)
        for n, return_pct in enumerate(returns)
    ]

    def compute_intervals(rows: list[tuple]) -> list:
        df = tables.frame("result_roundtrips", rows)
        return bootstrap_mean_return(df, part_trips=128).collect()

    baseline_intervals = compute_intervals(roundtrips)
    assert_interval_bounds(baseline_intervals[0], returns)
    assert_rows(compute_intervals(roundtrips[::-1]), baseline_intervals)


def test_bootstrap_with_tiny_chunks_resamples_entire_run(tables):
    returns = [float(n * n) for n in range(12)]
    roundtrips = [
        (1, at(n), at(n + 1), 100.0, 100 + return_pct)
        for n, return_pct in enumerate(returns)
    ]
    (row,) = bootstrap_mean_return(
        tables.frame("result_roundtrips", roundtrips), part_trips=1
    ).collect()
    assert_interval_bounds(row, returns)
