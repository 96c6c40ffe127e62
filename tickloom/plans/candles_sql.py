"""DuckDB SQL equivalents of the candle store jobs, run against views named after the tables."""

from tickloom.plans.catalog_sql import RESOLVED_RUNS

_IS_COMPLETE = """
    isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    AND trades IS NOT NULL"""

BAR_VALUES = """
    arg_min(c.open, c.start) AS open, max(c.high) AS high, min(c.low) AS low,
    arg_max(c.close, c.start) AS close, sum(c.volume) AS volume, sum(c.trades)::BIGINT AS trades"""

USABLE_CANDLES = f"SELECT DISTINCT * FROM candles WHERE {_IS_COMPLETE} AND close > 0"

HOURLY_BARS = f"""
SELECT exchange, asset, currency, date_trunc('hour', c.start) AS start, {BAR_VALUES}
FROM ({USABLE_CANDLES}) c GROUP BY 1, 2, 3, 4
"""

BAR_START = (
    "time_bucket(to_minutes(greatest(candle_size, 1)), c.start, TIMESTAMP '1970-01-01')"
)

CANDLE_PULL = f"""
SELECT run_id, {BAR_START} AS start, {BAR_VALUES}
FROM ({RESOLVED_RUNS}) r JOIN ({USABLE_CANDLES}) c USING (exchange, asset, currency)
WHERE status = 'ok' AND c.start BETWEEN date_from AND date_to
GROUP BY 1, 2
"""

CANDLE_RESAMPLE = f"""
SELECT exchange, asset, currency, candle_size, {BAR_START} AS start, {BAR_VALUES}
FROM (SELECT *, unnest([15, 60, 360, 1440]) AS candle_size FROM ({USABLE_CANDLES})) c
GROUP BY 1, 2, 3, 4, 5
"""

CANDLE_GAP_FILL = f"""
WITH bars AS (
    SELECT *, lead(start) OVER (PARTITION BY exchange, asset, currency ORDER BY start) AS next_start
    FROM ({HOURLY_BARS})
)
SELECT * EXCLUDE (next_start), false AS filled FROM bars
UNION ALL
SELECT exchange, asset, currency,
       unnest(range(start + INTERVAL 1 HOUR, next_start, INTERVAL 1 HOUR)),
       close, close, close, close, 0, 0, true
FROM bars WHERE next_start <= start + INTERVAL 24 HOUR
"""

CANDLE_VALIDATION = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN ({_IS_COMPLETE}) IS NOT TRUE THEN 'missing'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
        WHEN open > high OR close > high OR open < low OR close < low THEN 'bad_shape'
        WHEN volume < 0 OR trades < 0 THEN 'negative' ELSE 'valid' END AS verdict
    FROM (SELECT *, count(*) AS copies FROM candles GROUP BY ALL)
)
SELECT exchange, asset, currency, sum(copies)::BIGINT AS total, total - count(*) AS repeats,
       count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'bad_price') AS bad_price,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'negative') AS negative,
       count(*) FILTER (verdict = 'valid') AS valid
FROM judged GROUP BY 1, 2, 3
"""

MARKET_MONTH_RANKING = f"""
WITH months AS (
    SELECT currency, last_day(start) AS month_end, exchange, asset, count(*) AS candles,
           arg_min(close, start) AS fclose, arg_max(close, start) AS lclose,
           (lclose - fclose) / fclose AS marketProfit
    FROM ({USABLE_CANDLES}) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)
SELECT currency, month_end,
       row_number() OVER (PARTITION BY currency, month_end
                          ORDER BY round(marketProfit, 9) DESC, exchange, asset)::INT AS rank,
       exchange, asset, candles, fclose, lclose, marketProfit
FROM months QUALIFY rank <= 10
"""
