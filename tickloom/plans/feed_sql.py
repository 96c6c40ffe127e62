"""DuckDB SQL equivalents of the trade feed jobs, run against views named after the tables."""

_IS_VALID_TICK = "isfinite(price) AND isfinite(size) AND price > 0 AND size > 0"

VALID_TICKS = f"SELECT DISTINCT * FROM ticks WHERE {_IS_VALID_TICK}"

TICK_CANDLE_AGGREGATES = """
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close, sum(size) AS volume, count(*) AS trades"""

TICK_CANDLES = f"""
SELECT exchange, asset, currency, date_trunc('minute', ts) AS start, {TICK_CANDLE_AGGREGATES}
FROM ({VALID_TICKS}) GROUP BY 1, 2, 3, 4
"""

TICK_FEED_AUDIT = f"""
WITH linked AS (
    SELECT *, max(ts) OVER (market_day ORDER BY received_at, tick_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
              lag(ts) OVER (market_day ORDER BY ts) AS previous_ts
    FROM (SELECT *, count(*) AS copies FROM ticks GROUP BY ALL)
    WINDOW market_day AS (PARTITION BY exchange, asset, currency, ts::DATE)
)
SELECT exchange, asset, currency, ts::DATE AS day, sum(copies)::BIGINT AS deliveries,
       count(*) AS ticks, count(*) FILTER (({_IS_VALID_TICK}) IS NOT TRUE) AS unusable,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late,
       count(*) FILTER (received_at < ts) AS early,
       count(*) FILTER (newest_before > ts) AS out_of_order,
       max(epoch_us(ts) - epoch_us(previous_ts)) // 1000 AS longest_silence_ms
FROM linked GROUP BY 1, 2, 3, 4
"""

TICK_PRICE_SPIKES = f"""
SELECT tick_id, exchange, asset, currency, ts, price, median(price) OVER around AS local_median
FROM ({VALID_TICKS})
WINDOW around AS (PARTITION BY exchange, asset, currency ORDER BY ts, tick_id
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 5 AND (price > 2 * local_median OR price < local_median / 2)
"""

CROSS_EXCHANGE_SPREAD = f"""
WITH prices AS (
    SELECT asset, currency, time_bucket(INTERVAL 15 MINUTE, ts) AS start, exchange,
           last(price ORDER BY ts, tick_id) AS price
    FROM ({VALID_TICKS}) GROUP BY 1, 2, 3, 4
)
SELECT asset, currency, start, count(*)::INT AS exchanges,
       first(exchange ORDER BY price, exchange) AS low_exchange,
       first(exchange ORDER BY price DESC, exchange) AS high_exchange,
       min(price) AS low_price, max(price) AS high_price,
       100 * (high_price - low_price) / low_price AS spread_pct
FROM prices GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

SIGNAL_SLIPPAGE = f"""
SELECT call_id, c.run_id,
       last(price ORDER BY ts, tick_id) FILTER (ts <= called_at) AS quote_price,
       first(price ORDER BY ts, tick_id) FILTER (ts > called_at) AS fill_price,
       min(epoch_us(ts) - epoch_us(called_at)) FILTER (ts > called_at) // 1000 AS wait_ms,
       100 * (fill_price - quote_price) / quote_price AS move_pct
FROM (SELECT DISTINCT call_id, run_id, called_at FROM advice_calls) c
JOIN runs r USING (run_id)
LEFT JOIN ({VALID_TICKS}) t
    ON t.exchange = r.exchange AND t.asset = r.asset AND t.currency = r.currency
    AND ts BETWEEN called_at - INTERVAL 60 MINUTE AND called_at + INTERVAL 60 MINUTE
GROUP BY 1, 2
"""
