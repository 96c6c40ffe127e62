"""DuckDB SQL queries that reproduce the streaming jobs' final results from the recorded tables."""

from tickloom.plans.backtests_sql import advice_sql, equity_curve_sql
from tickloom.plans.candles_sql import BAR_VALUES, USABLE_CANDLES
from tickloom.plans.catalog_sql import RUN_SETTINGS
from tickloom.plans.feed_sql import TICK_CANDLE_AGGREGATES, VALID_TICKS
from tickloom.plans.signals_sql import (
    MARKET_WINDOW,
    WINDOW_STRATEGY_ADVICE,
    build_macd_sql,
)
from tickloom.plans.trading_sql import RUN_COSTS, PRICED_ADVICE, build_ledger_sql

_IS_ON_TIME = "received_at BETWEEN ts AND ts + INTERVAL 10 MINUTE"

STREAM_CANDLES = f"""
SELECT exchange, asset, currency, date_trunc('hour', ts) AS start, {TICK_CANDLE_AGGREGATES}
FROM ({VALID_TICKS}) WHERE {_IS_ON_TIME} GROUP BY 1, 2, 3, 4
"""

LIVE_ADVICE = f"""
SELECT exchange, asset, currency, start, close, {WINDOW_STRATEGY_ADVICE} AS advice
FROM (
    SELECT exchange, asset, currency, time_bucket(INTERVAL 5 MINUTE, ts) AS start,
           'dummy' AS strategy, {TICK_CANDLE_AGGREGATES}
    FROM ({VALID_TICKS}) WHERE {_IS_ON_TIME} GROUP BY 1, 2, 3, 4
) {MARKET_WINDOW}
"""

_LIVE_BARS = f"""
SELECT run_id, strategy, history_size,
       time_bucket(to_minutes(greatest(candle_size, 1)), ts, TIMESTAMP '1970-01-01') AS start,
       {TICK_CANDLE_AGGREGATES}
FROM ({RUN_SETTINGS}) JOIN ({VALID_TICKS}) USING (exchange, asset, currency)
WHERE candle_size >= 1 AND {_IS_ON_TIME} GROUP BY 1, 2, 3, 4
"""


def _build_paper_trading_sql(advice_query: str) -> str:
    return f"""
SELECT run_id, start, close, advice, action, amount, balance,
       if(advice IS NULL, NULL, currentBalance) AS currentBalance,
       if(advice IS NULL, NULL, stratDrawdown) AS stratDrawdown
FROM ({equity_curve_sql(advice_query)})
"""


LIVE_PAPER_TRADING = _build_paper_trading_sql(advice_sql(_LIVE_BARS))

_CUTOVERS = f"""
SELECT *, time_bucket(to_minutes(minutes), live_from, TIMESTAMP '1970-01-01') AS first_live_bar
FROM (
    SELECT *, greatest(candle_size, 1)::BIGINT AS minutes, (
        SELECT date_trunc('minute', min(ts)) FROM ({VALID_TICKS}) WHERE {_IS_ON_TIME}
    ) AS live_from
    FROM ({RUN_SETTINGS}) WHERE candle_size >= 1
)
"""

_HISTORICAL_AND_LIVE_BARS = f"""
SELECT run_id, strategy, history_size,
       time_bucket(to_minutes(minutes), c.start, TIMESTAMP '1970-01-01') AS start, {BAR_VALUES}
FROM ({_CUTOVERS}) JOIN (
    SELECT *, false AS from_feed FROM ({USABLE_CANDLES})
    UNION ALL BY NAME
    SELECT exchange, asset, currency, date_trunc('minute', ts) AS start, {TICK_CANDLE_AGGREGATES},
           true AS from_feed
    FROM ({VALID_TICKS}) WHERE {_IS_ON_TIME} GROUP BY 1, 2, 3, 4
) c USING (exchange, asset, currency)
WHERE from_feed
   OR c.start < live_from AND date_diff('minute', c.start, first_live_bar) <= 1000 * minutes
GROUP BY 1, 2, 3, 4
"""

_EFFECTIVE_ADVICE = (
    "SELECT run_id, start, close, coalesce(standing, advice) AS advice FROM live"
)

WARM_PAPER_TRADING = f"""
WITH live AS MATERIALIZED (
    SELECT run_id, start, close, advice,
           last_value(if(advice IN ('long', 'short'), advice, NULL) IGNORE NULLS)
               OVER (PARTITION BY run_id ORDER BY start) AS standing
    FROM ({advice_sql(_HISTORICAL_AND_LIVE_BARS)}) JOIN ({_CUTOVERS}) USING (run_id)
    QUALIFY start >= first_live_bar
)
SELECT run_id, start, live.close, live.advice, action, amount, balance, currentBalance,
       stratDrawdown
FROM ({_build_paper_trading_sql(_EFFECTIVE_ADVICE)}) JOIN live USING (run_id, start)
"""

STREAM_RANGES = f"""
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY exchange, asset, currency ORDER BY ts) AS gap
    FROM (SELECT DISTINCT * FROM ticks WHERE {_IS_ON_TIME})
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
        OVER (PARTITION BY exchange, asset, currency ORDER BY ts) AS range_idx
    FROM gaps
)
SELECT exchange, asset, currency, min(ts) AS range_from, max(ts) AS range_to, count(*) AS ticks
FROM numbered GROUP BY exchange, asset, currency, range_idx
"""

STREAM_DRAWDOWN_ALERTS = f"""
WITH peaked AS (
    SELECT *, max(price) OVER (PARTITION BY exchange, asset, currency
                               ORDER BY received_at, tick_id) AS peak_price
    FROM ({VALID_TICKS})
)
SELECT tick_id, exchange, asset, currency, ts, price, first(tick_id) OVER spell AS peak_tick_id,
       peak_price, price / peak_price - 1 AS drawdown
FROM peaked
WINDOW spell AS (PARTITION BY exchange, asset, currency, peak_price ORDER BY received_at, tick_id)
QUALIFY price < 0.97e0 * peak_price
    AND count(*) FILTER (price < 0.97e0 * peak_price) OVER spell = 1
"""

_ARRIVED_CANDLES = f"""
SELECT *, start = max(start) OVER (PARTITION BY exchange, asset, currency
                                   ORDER BY stored_at, start) AS is_kept
FROM ({USABLE_CANDLES})
"""

_ACCEPTED_CANDLES = f"FROM ({_ARRIVED_CANDLES}) WHERE is_kept"

STREAM_WINDOW_STATE = f"""
SELECT exchange, asset, currency, count(*) FILTER (is_kept) AS kept, count(*) - kept AS dropped,
       greatest(kept - 4, 0) AS windows, max(start) AS last_start,
       list_reverse((list([open, high, low, close, volume, trades] ORDER BY start DESC)
                     FILTER (is_kept))[:5]) AS buffer
FROM ({_ARRIVED_CANDLES}) GROUP BY 1, 2, 3
"""

STREAM_ADVICE = f"""
SELECT exchange, asset, currency, strategy, start, row_number() OVER series AS candle_no,
       {WINDOW_STRATEGY_ADVICE} AS advice
FROM ({_ACCEPTED_CANDLES}) JOIN (
    SELECT DISTINCT exchange, asset, currency, strategy FROM runs
    WHERE strategy IN ('dummy', 'momentum', 'breakout')
) USING (exchange, asset, currency)
WINDOW series AS (PARTITION BY exchange, asset, currency, strategy ORDER BY start)
"""

STREAM_MACD = f"""
SELECT exchange, asset, currency, start, macd, signal, hist,
       CASE WHEN bar_no < 200 THEN NULL WHEN hist > 0.025e0 THEN 'long'
            WHEN hist < -0.025e0 THEN 'short' ELSE 'hold' END AS advice
FROM ({build_macd_sql(_ACCEPTED_CANDLES, "exchange, asset, currency", "10", "21", "9")})
"""

STREAM_POSITIONS = f"""
WITH newest AS (
    SELECT run_id, max(start) AS last_start, arg_max(close, start) AS close
    FROM ({PRICED_ADVICE}) GROUP BY run_id
), last_trades AS (
    FROM ({build_ledger_sql(PRICED_ADVICE)}) QUALIFY trade_seq = max(trade_seq) OVER (PARTITION BY run_id)
)
SELECT run_id, coalesce(trade_seq + 1, 0) AS trades, action AS lastAction, date AS last_trade_at,
       last_start, coalesce(t.asset_held, asset0) AS asset_held,
       coalesce(t.currency_held, currency0) AS currency_held,
       coalesce(t.asset_held * close + t.currency_held, asset0 * close + currency0) AS worth
FROM newest JOIN ({RUN_COSTS}) USING (run_id) LEFT JOIN last_trades t USING (run_id)
"""

STREAM_JOINT_ROWS = """
SELECT DISTINCT c.run_id, start, trade_seq, close, indicators['hist'] AS ind_hist,
       action, amount, balance
FROM result_candles c
LEFT JOIN result_indicators i ON i.run_id = c.run_id AND i.date = c.start
LEFT JOIN result_trades t ON t.run_id = c.run_id AND t.date = c.start
"""
