"""DuckDB SQL equivalents of the joint-frame jobs, querying views named after the source tables."""

_DISTINCT_CANDLES = "(SELECT DISTINCT * FROM result_candles)"
DISTINCT_TRADES = "(SELECT DISTINCT * FROM result_trades)"
DISTINCT_ROUNDTRIPS = "(SELECT DISTINCT * FROM result_roundtrips)"

_CANDLES_WITH_TRADES = f"""
SELECT c.*, trade_seq, action, amount, balance
FROM {_DISTINCT_CANDLES} c LEFT JOIN {DISTINCT_TRADES} t ON t.run_id = c.run_id AND t.date = c.start
"""


def _build_equity_curve_sql(source_sql: str, order_by: str) -> str:
    window_clause = f"WINDOW run AS (PARTITION BY run_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return f"""
    SELECT *, marketP - lag(marketP) OVER run AS move,
           CASE lastAction WHEN 'buy' THEN move WHEN 'sell' THEN 0 * move ELSE 0 END AS profit,
           CASE WHEN marketP IS NOT NULL THEN max(marketP) OVER run END AS marketMax,
           CASE WHEN stratP IS NOT NULL THEN max(stratP) OVER run END AS stratMax,
           marketP / nullif(marketMax, 0) - 1 AS marketDrawdown,
           stratP / nullif(stratMax, 0) - 1 AS stratDrawdown
    FROM (
        SELECT r.*, start_balance, row_number() OVER run AS row_no,
               last_value(action IGNORE NULLS) OVER run AS lastAction,
               last_value(amount IGNORE NULLS) OVER run AS lastAmount,
               last_value(balance IGNORE NULLS) OVER run AS lastBalance,
               coalesce(if(lastAction = 'sell', lastBalance, lastAmount * close), start_balance)
                   AS currentBalance,
               close / nullif(first_value(close) OVER run, 0) AS marketP,
               currentBalance / nullif(start_balance, 0) AS stratP
        FROM ({source_sql}) r JOIN result_runs USING (run_id) {window_clause}
    ) {window_clause}
    """


EQUITY_CURVES = _build_equity_curve_sql(_CANDLES_WITH_TRADES, "start, trade_seq")

_JOINT_FRAME_BASE = _build_equity_curve_sql(
    f"""
    SELECT c.*, indicators, entering.entry_balance AS entryBalance,
           exiting.exit_balance AS exitBalance, exiting.entry_at
    FROM ({_CANDLES_WITH_TRADES}) c
    LEFT JOIN result_indicators i ON i.run_id = c.run_id AND i.date = c.start
    LEFT JOIN {DISTINCT_ROUNDTRIPS} entering ON entering.run_id = c.run_id AND entering.entry_at = c.start
    LEFT JOIN {DISTINCT_ROUNDTRIPS} exiting ON exiting.run_id = c.run_id AND exiting.exit_at = c.start
    """,
    "start, trade_seq, entry_at",
)

MONTHLY_BALANCES = f"""
SELECT run_id, last_day(start) AS month_end,
       first(currentBalance ORDER BY row_no) AS fcurrentBalance,
       first(close ORDER BY row_no) AS fclose,
       last(currentBalance ORDER BY row_no) AS lcurrentBalance,
       last(close ORDER BY row_no) AS lclose,
       (lclose - fclose) / nullif(fclose, 0) AS marketProfit,
       (lcurrentBalance - fcurrentBalance) / nullif(fcurrentBalance, 0) AS stratProfit
FROM ({EQUITY_CURVES}) GROUP BY 1, 2
"""

JOINT_FRAME = f"""
SELECT run_id, row_no, start, open, high, low, close, indicators['macd'] AS ind_macd,
       indicators['signal'] AS ind_signal, indicators['hist'] AS ind_hist,
       indicators['rsi'] AS ind_rsi, indicators['upper'] AS ind_upper,
       indicators['lower'] AS ind_lower, trade_seq, action, amount, balance, entryBalance,
       exitBalance, lastAction, lastAmount, lastBalance, profit, currentBalance, marketP, stratP,
       marketMax, stratMax, marketDrawdown, stratDrawdown, start AS date
FROM ({_JOINT_FRAME_BASE})
"""

JOINT_FRAME_DAYS = f"""
SELECT run_id, row_no, start, close, action, lastAction, profit, currentBalance, marketP, stratP,
       marketDrawdown, stratDrawdown
FROM ({_JOINT_FRAME_BASE}) WHERE start::DATE BETWEEN '2023-10-21' AND '2023-10-22'
"""

JOINT_FRAME_APPEND = f"""
SELECT run_id, row_no, start, currentBalance, marketP, stratP, marketDrawdown, stratDrawdown
FROM ({EQUITY_CURVES}) WHERE start >= '2023-10-15'
"""

SHORT_RATIO_PROFIT = f"""
WITH profits AS (
    SELECT *, row_number() OVER run AS row_no,
           last_value(action IGNORE NULLS) OVER run AS lastAction,
           (close - lag(close) OVER run) / nullif(first_value(close) OVER run, 0) AS move,
           CASE lastAction WHEN 'buy' THEN move * (1 - short_ratio)
                           WHEN 'sell' THEN -move * short_ratio ELSE 0 END AS profit
    FROM (SELECT *, unnest([0.25e0, 0.5e0]) AS short_ratio FROM ({_CANDLES_WITH_TRADES}))
    WINDOW run AS (PARTITION BY run_id, short_ratio ORDER BY start, trade_seq)
)
SELECT run_id, short_ratio, row_no, start, lastAction, profit,
       sum(coalesce(profit, 0)) OVER (PARTITION BY run_id, short_ratio ORDER BY row_no)
           AS cumulative_profit
FROM profits
"""

DRAWDOWN_EPISODES = f"""
WITH marked AS (
    SELECT *, max(currentBalance) OVER run AS peak, lag(start) OVER run AS start_before,
           lead(start) OVER run AS start_after
    FROM ({EQUITY_CURVES}) WHERE start_balance > 0
    WINDOW run AS (PARTITION BY run_id ORDER BY row_no)
), under_water AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY run_id ORDER BY row_no) AS stretch
    FROM marked WHERE currentBalance < peak
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY stretch) AS episode_no,
       count(*) AS length, first(start_before ORDER BY row_no) AS peak_at,
       first(start ORDER BY currentBalance, row_no) AS trough_at,
       last(start_after ORDER BY row_no) AS recovered_at,
       min(currentBalance) / nullif(max(peak), 0) - 1 AS depth
FROM under_water GROUP BY run_id, stretch
"""

OFF_GRID_TRADES = f"""
SELECT t.run_id, trade_seq, date, action, start AS candle_start, close,
       date_sub('second', start, date) AS offset_seconds
FROM {DISTINCT_TRADES} t ASOF LEFT JOIN {_DISTINCT_CANDLES} c ON t.run_id = c.run_id AND t.date >= c.start
WHERE start IS DISTINCT FROM date
"""

TRADE_MARKERS = f"""
SELECT run_id, row_no, start AS date, action, close, stratP FROM ({_JOINT_FRAME_BASE}) WHERE action IS NOT NULL
"""

CHART_SERIES = f"""
WITH frame AS MATERIALIZED ({_JOINT_FRAME_BASE}),
months AS (
    SELECT *, 100 * year(month_end) + month(month_end) AS month_no FROM ({MONTHLY_BALANCES})
), points(run_id, panel, series, point_no, x, y) AS (
    SELECT run_id, 'market', 'close', row_no, start, close FROM frame
    UNION ALL SELECT run_id, 'market', action, row_no, start, close FROM frame
    UNION ALL SELECT run_id, 'relative profit', 'market', row_no, start, marketP FROM frame
    UNION ALL SELECT run_id, 'relative profit', 'strategy', row_no, start, stratP FROM frame
    UNION ALL SELECT run_id, 'relative profit', action, row_no, start, stratP FROM frame
    UNION ALL SELECT run_id, 'drawdown', 'market', row_no, start, marketDrawdown FROM frame
    UNION ALL SELECT run_id, 'drawdown', 'strategy', row_no, start, stratDrawdown FROM frame
    UNION ALL
    SELECT run_id, 'Profit per month', 'market', month_no, month_end, marketProfit FROM months
    UNION ALL
    SELECT run_id, 'Profit per month', 'strategy', month_no, month_end, stratProfit FROM months
)
SELECT *, CASE WHEN panel IN ('drawdown', 'Profit per month')
    THEN if(y < 0, '-', '') || format('{{:,}}', round_even(abs(100 * y), 0)::BIGINT) || '%'
    END AS label
FROM points WHERE series IS NOT NULL AND y IS NOT NULL
"""

RESULT_EXPORT = f"""
WITH exported(run_id, section, moment) AS (
    SELECT run_id, 'stratCandles', start FROM {_DISTINCT_CANDLES}
    UNION ALL SELECT run_id, 'stratUpdates', date FROM result_indicators
    UNION ALL SELECT run_id, 'trades', date FROM {DISTINCT_TRADES}
    UNION ALL SELECT run_id, 'roundtrips', entry_at FROM {DISTINCT_ROUNDTRIPS}
), sections AS (
    SELECT run_id, unnest(['stratCandles', 'stratUpdates', 'trades', 'roundtrips']) AS section
    FROM result_runs
)
SELECT run_id, section, count(moment) AS records, floor(epoch(min(moment)))::BIGINT AS first_time,
       floor(epoch(max(moment)))::BIGINT AS last_time
FROM sections LEFT JOIN exported USING (run_id, section) GROUP BY 1, 2
"""
