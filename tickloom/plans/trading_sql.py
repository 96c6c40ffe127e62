"""DuckDB SQL versions of the advice log jobs, run against views named after the tables."""

from tickloom.plans.catalog_sql import RUN_SETTINGS

PRICED_ADVICE = "SELECT DISTINCT * FROM advice_log WHERE close > 0"

RUN_COSTS = (
    f"SELECT run_id, asset0, currency0, fee + slippage AS cost FROM ({RUN_SETTINGS})"
)


def build_position_changes_sql(advice_sql: str) -> str:
    """Build SQL that finds and numbers the long/short position changes in each run's advice."""
    return f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY start) - 1 AS trade_seq,
           start AS date, if(advice = 'long', 'buy', 'sell') AS action, close AS price
    FROM (
        FROM ({advice_sql}) WHERE advice IN ('long', 'short')
        QUALIFY advice IS DISTINCT FROM lag(advice) OVER (PARTITION BY run_id ORDER BY start)
    )
    """


def build_ledger_sql(advice_sql: str, accounts_sql: str = RUN_COSTS) -> str:
    """Build SQL that simulates the advised trades, tracking asset and currency holdings."""
    return f"""
    WITH RECURSIVE changes AS MATERIALIZED ({build_position_changes_sql(advice_sql)}),
    holdings(run_id, cost, trade_seq, asset_before, asset_held, currency_held) AS (
        SELECT run_id, cost, -1::BIGINT, asset0, asset0, currency0 FROM ({accounts_sql})
        UNION ALL
        SELECT h.run_id, cost, c.trade_seq, asset_held,
               if(action = 'buy', asset_held + currency_held * (1 - cost / 100) / price, 0),
               if(action = 'buy', 0, currency_held + asset_held * price * (1 - cost / 100))
        FROM holdings h JOIN changes c ON c.run_id = h.run_id AND c.trade_seq = h.trade_seq + 1
    )
    SELECT *, if(action = 'buy', asset_held, asset_before) AS amount,
              if(action = 'buy', asset_held * price, currency_held) AS balance
    FROM changes JOIN holdings USING (run_id, trade_seq)
    """


def build_roundtrips_sql(trades_sql: str) -> str:
    """Build SQL that pairs each buy in a ledger with the next trade to form a round trip."""
    return f"""
    SELECT run_id, date AS entryAt, lead(date) OVER run AS exitAt,
           balance AS entryBalance, lead(balance) OVER run AS exitBalance,
           date_sub('second', entryAt, exitAt) AS duration, exitBalance - entryBalance AS pnl,
           100 * (exitBalance / nullif(entryBalance, 0) - 1) AS return_pct
    FROM ({trades_sql}) WINDOW run AS (PARTITION BY run_id ORDER BY trade_seq)
    QUALIFY action = 'buy' AND exitAt IS NOT NULL
    """


POSITION_CHANGES = build_position_changes_sql(PRICED_ADVICE)

TRADE_LEDGER = f"""
SELECT run_id, trade_seq, date, action, price, amount, balance FROM ({build_ledger_sql(PRICED_ADVICE)})
"""

ROUNDTRIP_PAIRS = build_roundtrips_sql(TRADE_LEDGER)

_COST_LEVELS = f"""
SELECT run_id, asset0, currency0, unnest([0, 0.1, 0.3, 0.5, 1]::DOUBLE[]) AS cost
FROM ({RUN_SETTINGS})
"""

FEE_SENSITIVITY = f"""
WITH closes AS (
    SELECT run_id, arg_min(close, start) AS first_close, arg_max(close, start) AS last_close
    FROM ({PRICED_ADVICE}) GROUP BY run_id
), ends AS (
    SELECT run_id, cost, count(*) AS trades, arg_max(asset_held, trade_seq) AS asset_held,
           arg_max(currency_held, trade_seq) AS currency_held
    FROM ({build_ledger_sql(PRICED_ADVICE, _COST_LEVELS)}) GROUP BY run_id, cost
)
SELECT run_id, cost, coalesce(trades, 0) AS trades,
       asset0 * first_close + currency0 AS startBalance,
       coalesce(asset_held * last_close + currency_held, startBalance) AS balance,
       balance / nullif(startBalance, 0) AS growth
FROM ({_COST_LEVELS}) JOIN closes USING (run_id) LEFT JOIN ends USING (run_id, cost)
"""

ADVICE_HIT_RATE = f"""
WITH outcomes AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY run_id, horizon ORDER BY start) AS later
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM ({PRICED_ADVICE}))
)
SELECT strategy, advice, horizon, count(*) AS signals, avg(later / close - 1) AS mean_return,
       avg((CASE advice WHEN 'long' THEN later > close WHEN 'short' THEN later < close END)::INT)
           AS hit_rate
FROM outcomes JOIN runs USING (run_id)
WHERE later IS NOT NULL AND advice IN ('long', 'short', 'hold')
GROUP BY 1, 2, 3
"""
