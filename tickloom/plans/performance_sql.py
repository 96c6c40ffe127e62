"""DuckDB SQL equivalents of the performance jobs, querying views named after the source tables."""

from tickloom.plans.frames_sql import (
    EQUITY_CURVES,
    MONTHLY_BALANCES,
    DISTINCT_TRADES,
    DISTINCT_ROUNDTRIPS,
)

MONTHLY_PROFIT = MONTHLY_BALANCES

RUN_DAILY_RETURNS = f"""
WITH days AS (
    SELECT run_id, start::DATE AS day, last(currentBalance ORDER BY row_no) AS balance,
           last(close ORDER BY row_no) AS close
    FROM ({EQUITY_CURVES}) WHERE close > 0 GROUP BY 1, 2
)
SELECT d.*, d.balance / nullif(y.balance, 0) - 1 AS strat_return,
       d.close / y.close - 1 AS market_return
FROM days d LEFT JOIN days y ON y.run_id = d.run_id AND y.day = d.day - 1
"""

REPORT_MARKET = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY start) = greatest(history_size, 1)
        AS opens
    FROM (SELECT DISTINCT * FROM result_candles) JOIN result_runs USING (run_id)
)
SELECT run_id, first(start ORDER BY opens DESC, start) AS startTime, max(start) AS endTime,
       date_sub('second', startTime, endTime) AS timespan,
       first(close ORDER BY start) AS startPrice,
       first(close ORDER BY opens DESC, start) AS report_start_price,
       last(close ORDER BY start) AS endPrice,
       100 * endPrice / nullif(report_start_price, 0) - 100 AS market
FROM numbered GROUP BY run_id
"""

REPORT_PROFIT = f"""
SELECT run_id, startBalance, balance, balance - startBalance AS profit,
       100 * profit / nullif(startBalance, 0) AS relativeProfit,
       profit * 365.2425 * 86400 / nullif(timespan, 0) AS yearlyProfit,
       relativeProfit * 365.2425 * 86400 / nullif(timespan, 0) AS relativeYearlyProfit,
       trades, profit - market AS alpha, relativeProfit - market AS excess_return
FROM (
    SELECT run_id, start_balance AS startBalance, count(action) AS trades,
           last(currentBalance ORDER BY row_no) AS balance
    FROM ({EQUITY_CURVES}) GROUP BY 1, 2
) JOIN ({REPORT_MARKET}) USING (run_id)
"""

REPORT_RISK = f"""
SELECT run_id, count(entry_at) AS roundtrips,
       coalesce(sum(epoch(exit_at - entry_at)), 0) / nullif(timespan, 0) AS exposure,
       CASE WHEN count(gain) >= 2
            THEN (relativeYearlyProfit - risk_free_return) / nullif(stddev_pop(gain), 0)
            END AS sharpe,
       -sqrt(avg(if(gain > 0, 0, gain) ** 2)) AS downside
FROM ({REPORT_PROFIT}) JOIN ({REPORT_MARKET}) USING (run_id) JOIN result_runs USING (run_id)
LEFT JOIN (
    SELECT *, 100 * (exit_balance / nullif(entry_balance, 0) - 1) AS gain FROM {DISTINCT_ROUNDTRIPS}
) USING (run_id)
GROUP BY run_id, timespan, relativeYearlyProfit, risk_free_return
"""

ROUNDTRIP_STATS = f"""
WITH priced AS (
    SELECT *, exit_balance - entry_balance AS gain, 100 * gain / entry_balance AS gain_pct,
           row_number() OVER (PARTITION BY run_id ORDER BY entry_at)
               - row_number() OVER (PARTITION BY run_id, gain < 0 ORDER BY entry_at) AS stretch
    FROM {DISTINCT_ROUNDTRIPS} WHERE entry_balance > 0 AND exit_balance IS NOT NULL
)
SELECT run_id, count(*) AS trips, count(*) FILTER (gain > 0) AS wins,
       count(*) FILTER (gain < 0) AS losses, median(gain_pct) AS median_return,
       max(gain_pct) AS best_return, min(gain_pct) AS worst_return,
       coalesce(sum(gain) FILTER (gain > 0), 0) / -sum(gain) FILTER (gain < 0) AS profit_factor,
       coalesce(max(streak) FILTER (gain < 0), 0) AS longest_losing_streak
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, gain < 0, stretch) AS streak FROM priced)
GROUP BY run_id
"""

ROUNDTRIP_EXCURSIONS = f"""
WITH paths AS (
    SELECT t.run_id, entry_at, start, close,
           close < 0.95e0 * max(close) OVER (PARTITION BY t.run_id, entry_at ORDER BY start)
               AS is_stopped
    FROM {DISTINCT_ROUNDTRIPS} t LEFT JOIN (SELECT DISTINCT * FROM result_candles WHERE close > 0) c
        ON c.run_id = t.run_id AND start BETWEEN entry_at AND exit_at
)
SELECT run_id, entry_at, count(start) AS candles,
       100 * (max(close) / arg_min(close, start) - 1) AS best_pct,
       100 * (min(close) / arg_min(close, start) - 1) AS worst_pct,
       first(start ORDER BY close DESC, start) AS best_at,
       min(start) FILTER (is_stopped) AS stop_at,
       arg_min(close, start) FILTER (is_stopped) AS stop_close
FROM paths GROUP BY 1, 2
"""

ROUNDTRIP_AUDIT = f"""
WITH paired AS (
    SELECT run_id, trade_seq, date AS entry_at, balance AS bought_for,
           lead(date) OVER run AS implied_exit, lead(balance) OVER run AS sold_for
    FROM {DISTINCT_TRADES} WINDOW run AS (PARTITION BY run_id ORDER BY trade_seq)
    QUALIFY action = 'buy' AND lead(action) OVER run = 'sell'
), implied AS (
    FROM paired QUALIFY row_number() OVER (PARTITION BY run_id, entry_at ORDER BY trade_seq) = 1
)
SELECT run_id, entry_at, CASE
    WHEN exit_at IS NULL THEN 'not_listed' WHEN implied_exit IS NULL THEN 'no_trades'
    WHEN implied_exit <> exit_at THEN 'exit_differs'
    WHEN bought_for IS DISTINCT FROM entry_balance OR sold_for IS DISTINCT FROM exit_balance
    THEN 'balance_differs' END AS finding, implied_exit, exit_at AS listed_exit
FROM implied FULL JOIN {DISTINCT_ROUNDTRIPS} USING (run_id, entry_at) WHERE finding IS NOT NULL
"""

RUN_LEADERBOARD = f"""
SELECT exchange, asset, currency,
       row_number() OVER (field ORDER BY round(excess_return, 6) DESC, run_id)::INT AS rank,
       run_id, strategy, relativeProfit, excess_return, max_drawdown, trades,
       count(*) OVER field AS rivals
FROM ({REPORT_PROFIT}) JOIN result_runs USING (run_id)
JOIN (SELECT run_id, min(stratDrawdown) AS max_drawdown FROM ({EQUITY_CURVES}) GROUP BY 1)
    USING (run_id)
WHERE excess_return IS NOT NULL
WINDOW field AS (PARTITION BY exchange, asset, currency) QUALIFY rank <= 3
"""

STRATEGY_MONTH_SUMMARY = f"""
SELECT ['strategy_month', 'strategy', 'month', 'all'][grouping(strategy, month_end) + 1] AS level,
       strategy, month_end, count(*) AS run_months, count(DISTINCT run_id) AS runs,
       count(*) FILTER (stratProfit - marketProfit > 1e-9) AS beat_market,
       avg(marketProfit) AS mean_market, avg(stratProfit) AS mean_strategy,
       median(stratProfit) AS median_strategy
FROM ({MONTHLY_PROFIT}) JOIN result_runs USING (run_id)
WHERE marketProfit IS NOT NULL AND stratProfit IS NOT NULL
GROUP BY CUBE (strategy, month_end) HAVING count(*) > 0
"""

PORTFOLIO_DAILY = f"""
WITH grown AS (
    SELECT strategy, day, count(*) AS runs, avg(strat_return) AS portfolio_return,
           product(1 + portfolio_return) OVER (PARTITION BY strategy ORDER BY day) AS growth
    FROM ({RUN_DAILY_RETURNS}) JOIN result_runs USING (run_id)
    WHERE strat_return IS NOT NULL GROUP BY 1, 2
)
SELECT *, growth / greatest(1, max(growth) OVER (PARTITION BY strategy ORDER BY day)) - 1
    AS drawdown
FROM grown
"""

RUN_CORRELATION = f"""
WITH daily AS MATERIALIZED (
    FROM ({RUN_DAILY_RETURNS}) JOIN result_runs USING (run_id) WHERE strat_return IS NOT NULL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS days,
       corr(a.strat_return, b.strat_return) AS correlation
FROM daily a JOIN daily b USING (exchange, asset, currency, day)
WHERE a.run_id < b.run_id GROUP BY 1, 2
HAVING count(*) >= 10 AND least(stddev_pop(a.strat_return), stddev_pop(b.strat_return)) > 1e-9
"""

REDUNDANT_RUN_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([run_a, run_b]) AS source, unnest([run_b, run_a]) AS target
    FROM ({RUN_CORRELATION}) WHERE round(correlation, 9) >= 0.8
), reached(run_id, other) AS (
    SELECT run_id, run_id FROM result_runs
    UNION
    SELECT run_id, target FROM reached JOIN links ON source = other
)
SELECT run_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY run_id
"""
