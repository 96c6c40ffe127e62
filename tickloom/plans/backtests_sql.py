"""DuckDB SQL equivalents of the backtest jobs, run against views named after the tables."""

from tickloom.plans.candles_sql import BAR_START, BAR_VALUES, USABLE_CANDLES
from tickloom.plans.catalog_sql import RESOLVED_RUNS, RUN_SETTINGS
from tickloom.plans.signals_sql import WINDOW_STRATEGY_ADVICE, build_macd_sql
from tickloom.plans.trading_sql import build_ledger_sql, build_roundtrips_sql

RUN_BARS = f"""
FROM (
    SELECT run_id, strategy, history_size, date_from, date_to, {BAR_START} AS start, {BAR_VALUES}
    FROM ({RESOLVED_RUNS}) r JOIN ({USABLE_CANDLES}) c USING (exchange, asset, currency)
    WHERE status = 'ok' GROUP BY 1, 2, 3, 4, 5, 6
) WHERE start BETWEEN date_from AND date_to
"""


def _window_advice_sql(bars: str) -> str:
    return f"""
SELECT run_id, start, close,
       CASE WHEN row_number() OVER series >= history_size THEN {WINDOW_STRATEGY_ADVICE} END AS advice
FROM ({bars}) WHERE strategy IN ('dummy', 'momentum', 'breakout')
WINDOW series AS (PARTITION BY run_id ORDER BY start)
"""


STRATEGY_ADVICE = _window_advice_sql(RUN_BARS)


def _json_number_sql(path: str, json_types: str = "'UBIGINT'") -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN (doc->>'$.{path}')::DOUBLE END"


_JSON_NUMBER_TYPES = "'UBIGINT', 'BIGINT', 'DOUBLE'"


def _with_params_sql(bars: str) -> str:
    return f"""
FROM ({bars}) JOIN (
    SELECT run_id, {_json_number_sql("short")} AS short_span, {_json_number_sql("long")} AS long_span,
           {_json_number_sql("signal")} AS signal_span, {_json_number_sql("thresholds.persistence")} AS persistence,
           {_json_number_sql("thresholds.up", _JSON_NUMBER_TYPES)} AS up,
           {_json_number_sql("thresholds.down", _JSON_NUMBER_TYPES)} AS down
    FROM (SELECT run_id, try_cast(params AS JSON) AS doc FROM runs)
) USING (run_id)
WHERE short_span >= 1 AND long_span >= 1 AND up IS NOT NULL AND down IS NOT NULL
"""


def _macd_advice_sql(bars: str) -> str:
    macd_bars = f"{_with_params_sql(bars)} AND strategy = 'MACD' AND signal_span >= 1 AND persistence >= 1"
    return f"""
SELECT run_id, start, close, macd, signal, hist, CASE
    WHEN bar_no < history_size THEN NULL
    WHEN count(*) FILTER (hist > up) OVER recent = persistence THEN 'long'
    WHEN count(*) FILTER (hist < down) OVER recent = persistence THEN 'short'
    ELSE 'hold' END AS advice
FROM ({build_macd_sql(macd_bars, "run_id", "short_span", "long_span", "signal_span")})
WINDOW recent AS (PARTITION BY run_id ORDER BY start ROWS (persistence::BIGINT - 1) PRECEDING)
"""


MACD_ADVICE = _macd_advice_sql(RUN_BARS)


def advice_sql(bars: str) -> str:
    """Build a query that applies each run's strategy to ``bars`` and returns its advice."""
    return f"""
({_window_advice_sql(bars)})
UNION ALL SELECT run_id, start, close, advice FROM ({_macd_advice_sql(bars)})
"""


_ALL_ADVICE = advice_sql(RUN_BARS)


def _backtest_sql(advice: str) -> str:
    return f"""
WITH advised AS MATERIALIZED ({advice}), ledger AS MATERIALIZED ({build_ledger_sql("FROM advised")}),
openings AS (
    SELECT run_id, risk_free_return, first(start ORDER BY advice IS NULL, start) AS startTime,
           first(close ORDER BY advice IS NULL, start) AS report_start_price,
           asset0 * report_start_price + currency0 AS startBalance
    FROM advised JOIN ({RUN_SETTINGS}) USING (run_id)
    GROUP BY run_id, risk_free_return, asset0, currency0
), valued AS (
    SELECT a.*, o.* EXCLUDE (run_id), if(date = start, t.action, NULL) AS action,
           if(date = start, t.amount, NULL) AS amount, if(date = start, t.balance, NULL) AS balance,
           coalesce(asset_held * close + currency_held, startBalance) AS currentBalance
    FROM advised a JOIN openings o USING (run_id)
    ASOF LEFT JOIN ledger t ON a.run_id = t.run_id AND a.start >= t.date
)"""


def equity_curve_sql(advice: str) -> str:
    """Build a query that computes trades, balances and drawdowns from ``advice``."""
    return f"""
{_backtest_sql(advice)}
SELECT *, marketP / max(marketP) OVER run - 1 AS marketDrawdown,
          stratP / nullif(max(stratP) OVER run, 0) - 1 AS stratDrawdown
FROM (
    SELECT run_id, start, close, advice, action, amount, balance, currentBalance,
           close / first(close) OVER (PARTITION BY run_id ORDER BY start) AS marketP,
           currentBalance / nullif(startBalance, 0) AS stratP
    FROM valued
) WINDOW run AS (PARTITION BY run_id ORDER BY start)
"""


BACKTEST_EQUITY_CURVE = equity_curve_sql(_ALL_ADVICE)

BACKTEST_REPORT = f"""
{_backtest_sql(_ALL_ADVICE)}, totals AS (
    SELECT run_id, risk_free_return, startTime, report_start_price, startBalance,
           max(start) AS endTime, arg_min(close, start) AS startPrice,
           arg_max(close, start) AS endPrice, arg_max(currentBalance, start) AS balance,
           count(action) AS trades
    FROM valued GROUP BY 1, 2, 3, 4, 5
), trips AS (
    SELECT run_id, sum(duration) AS exposed, stddev_pop(return_pct) AS deviation,
           -sqrt(avg(if(return_pct > 0, 0, return_pct) ** 2)) AS downside
    FROM ({build_roundtrips_sql("FROM ledger")}) GROUP BY run_id
)
SELECT run_id, startTime, endTime, date_sub('second', startTime, endTime) AS timespan,
       100 * endPrice / report_start_price - 100 AS market, balance,
       balance - startBalance AS profit, 100 * profit / nullif(startBalance, 0) AS relativeProfit,
       profit * 365.2425 * 86400 / nullif(timespan, 0) AS yearlyProfit,
       relativeProfit * 365.2425 * 86400 / nullif(timespan, 0) AS relativeYearlyProfit,
       startPrice, report_start_price, endPrice, trades, startBalance,
       coalesce(exposed, 0) / nullif(timespan, 0) AS exposure,
       (relativeYearlyProfit - risk_free_return) / nullif(deviation, 0) AS sharpe,
       downside, profit - market AS alpha
FROM totals LEFT JOIN trips USING (run_id)
"""

_CROSSOVER_ADVICE = f"""
SELECT run_id, start, close, if(is_due, fast, NULL) AS ind_fast, if(is_due, slow, NULL) AS ind_slow,
       CASE WHEN NOT is_due THEN NULL WHEN round(fast - slow, 9) > up THEN 'long'
            WHEN round(fast - slow, 9) < down THEN 'short' ELSE 'hold' END AS advice
FROM (
    SELECT *, row_number() OVER run >= greatest(short_span, long_span, history_size) AS is_due,
           avg(close) OVER (run ROWS (short_span::BIGINT - 1) PRECEDING) AS fast,
           avg(close) OVER (run ROWS (long_span::BIGINT - 1) PRECEDING) AS slow
    FROM ({_with_params_sql(RUN_BARS)}) WINDOW run AS (PARTITION BY run_id ORDER BY start)
)
"""

CONFIGURED_STRATEGY_BACKTEST = f"""
{_backtest_sql(_CROSSOVER_ADVICE)}
SELECT run_id, start, close, ind_fast, ind_slow, advice, action, currentBalance,
       stratP / nullif(max(stratP) OVER run, 0) - 1 AS stratDrawdown
FROM (SELECT *, currentBalance / nullif(startBalance, 0) AS stratP FROM valued)
WINDOW run AS (PARTITION BY run_id ORDER BY start)
"""

_BREAKOUT_ADVICE = _window_advice_sql(
    f"SELECT * REPLACE ('breakout' AS strategy) FROM ({RUN_BARS})"
)

_TRAILING_STOP_ADVICE = f"""
WITH RECURSIVE signals AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY start) AS bar_no FROM ({_BREAKOUT_ADVICE})
), stops AS (
    SELECT DISTINCT run_id, 0::BIGINT AS bar_no, NULL::VARCHAR AS reason, NULL::DOUBLE AS entry,
           NULL::DOUBLE AS peak
    FROM signals
    UNION ALL
    SELECT run_id, bar_no, why, if(is_open, coalesce(entry, close), NULL),
           if(is_open, greatest(peak, close), NULL)
    FROM (
        SELECT s.run_id, s.bar_no, close, entry, peak,
               CASE WHEN entry IS NULL THEN if(advice = 'long', 'entry', NULL)
                    WHEN round(close / peak, 9) < 0.97e0 THEN 'stop'
                    WHEN advice = 'short' THEN 'exit' END AS why,
               coalesce(why = 'entry', entry IS NOT NULL) AS is_open
        FROM stops p JOIN signals s ON s.run_id = p.run_id AND s.bar_no = p.bar_no + 1
    )
)
SELECT run_id, start, close,
       CASE WHEN reason = 'entry' THEN 'long' WHEN reason IS NOT NULL THEN 'short'
            WHEN advice IS NOT NULL THEN 'hold' END AS advice,
       reason AS ind_reason, if(signals.advice IS NULL, NULL, entry IS NOT NULL) AS ind_holding,
       if(entry IS NULL, NULL, struct_pack(entry, peak)) AS ind_position
FROM signals JOIN stops USING (run_id, bar_no)
"""

TRAILING_STOP_BACKTEST = f"""
{_backtest_sql(_TRAILING_STOP_ADVICE)}
SELECT run_id, start, close, advice, ind_reason, ind_holding, ind_position, action, currentBalance,
       stratP / nullif(max(stratP) OVER run, 0) - 1 AS stratDrawdown
FROM (SELECT *, currentBalance / nullif(startBalance, 0) AS stratP FROM valued)
WINDOW run AS (PARTITION BY run_id ORDER BY start)
"""


def _with_position_sql(advice: str) -> str:
    return f"""
SELECT *, last(nullif(advice, 'hold') IGNORE NULLS) OVER run AS position
FROM (
    SELECT DISTINCT run_id, start, close, advice FROM ({advice})
    WHERE close > 0 AND NOT isnan(close) AND advice IN ('long', 'short', 'hold')
) WINDOW run AS (PARTITION BY run_id ORDER BY start)"""


LIVE_BACKTEST_PARITY = f"""
SELECT run_id, count(l.close + t.close) AS pairs, count(l.close) - pairs AS live_only,
       count(t.close) - pairs AS backtest_only,
       count(*) FILTER (l.advice = t.advice) AS same_advice,
       count(l.close + t.close) FILTER (l.position IS NOT DISTINCT FROM t.position)
           AS same_position,
       min(start) FILTER (l.advice <> t.advice) AS first_difference,
       avg(100 * abs(l.close / t.close - 1)) AS close_gap_pct
FROM ({_with_position_sql("FROM advice_log")}) l
FULL JOIN ({_with_position_sql(_ALL_ADVICE)}) t USING (run_id, start)
GROUP BY run_id HAVING count(l.close) > 0
"""
