"""DuckDB SQL equivalents of the signal jobs, querying views named after the source tables."""

from tickloom.plans.candles_sql import HOURLY_BARS, USABLE_CANDLES

MARKET_WINDOW = (
    "WINDOW series AS (PARTITION BY exchange, asset, currency ORDER BY start)"
)

# CHECKSUM and WINDOW_STRATEGY_ADVICE require an ordered window named "series".
CHECKSUM = """ceil(round(
    sum(open + high + low + close + volume + trades) OVER (series ROWS 4 PRECEDING), 6))::BIGINT"""
WINDOW_STRATEGY_ADVICE = f"""CASE
    WHEN strategy = 'dummy' AND row_number() OVER series >= 5
    THEN ['hold', 'long', 'short'][({CHECKSUM} % 3 + 3) % 3 + 1]
    WHEN strategy = 'momentum' AND row_number() OVER series >= 10 THEN CASE
        WHEN close > lag(close, 9) OVER series THEN 'long'
        WHEN close < lag(close, 9) OVER series THEN 'short' ELSE 'hold' END
    WHEN strategy = 'breakout' AND row_number() OVER series >= 20 THEN CASE
        WHEN close > max(high) OVER (series ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) THEN 'long'
        WHEN close < min(low) OVER (series ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) THEN 'short'
        ELSE 'hold' END
    END"""


def build_macd_sql(
    bars_sql: str,
    partition_by: str,
    short_period: str,
    long_period: str,
    signal_period: str,
) -> str:
    """Build a recursive query that adds ``bar_no`` and the MACD columns to ``bars_sql``."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {partition_by}) AS series_no,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY start) AS bar_no
        FROM ({bars_sql})
    ), averages(series_no, bar_no, ema_short, ema_long, signal) AS (
        SELECT series_no, bar_no, close, close, 0e0 FROM numbered WHERE bar_no = 1
        UNION ALL
        SELECT b.series_no, b.bar_no,
               ema_short + 2 / ({short_period} + 1) * (close - ema_short) AS fast,
               ema_long + 2 / ({long_period} + 1) * (close - ema_long) AS slow,
               signal + 2 / ({signal_period} + 1) * (fast - slow - signal)
        FROM averages a JOIN numbered b ON b.series_no = a.series_no AND b.bar_no = a.bar_no + 1
    )
    SELECT *, ema_short - ema_long AS macd, macd - signal AS hist
    FROM numbered JOIN averages USING (series_no, bar_no)
    """


MACD_INDICATOR = f"""
SELECT exchange, asset, currency, start, ema_short, ema_long, macd, signal, hist
FROM ({build_macd_sql(USABLE_CANDLES, "exchange, asset, currency", "10", "21", "9")})
"""

ROLLING_INDICATORS = f"""
SELECT exchange, asset, currency, start,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_close,
    CASE WHEN count(*) OVER recent = 20 THEN stddev_pop(close) OVER recent END AS sd_close,
    CASE WHEN count(*) OVER recent = 20 THEN max(high) OVER recent END AS channel_high,
    CASE WHEN count(*) OVER recent = 20 THEN min(low) OVER recent END AS channel_low,
    sum(volume) OVER one_day AS volume_24h, count(*) OVER one_day AS candles_24h
FROM ({USABLE_CANDLES})
{MARKET_WINDOW}, recent AS (series ROWS 19 PRECEDING),
    one_day AS (series RANGE INTERVAL 86399 SECOND PRECEDING)
"""

THRESHOLD_SIGNAL = """
WITH zoned AS (
    SELECT run_id, date, indicators['hist'] AS hist,
           CASE WHEN hist > 0.025e0 THEN 'up' WHEN hist < -0.025e0 THEN 'down'
                ELSE 'flat' END AS zone,
           row_number() OVER (PARTITION BY run_id ORDER BY date)
               - row_number() OVER (PARTITION BY run_id, zone ORDER BY date) AS stretch
    FROM result_indicators
    WHERE run_id IN (SELECT run_id FROM result_indicators WHERE indicators['hist'] IS NOT NULL)
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, zone, stretch ORDER BY date) AS streak,
           CASE zone WHEN 'up' THEN 'long' WHEN 'down' THEN 'short' ELSE 'hold' END AS word
    FROM zoned
)
SELECT run_id, date, hist, zone, streak, word AS advice_1,
       if(streak >= 2, word, 'hold') AS advice_2, if(streak >= 3, word, 'hold') AS advice_3
FROM streaks
"""

CHECKSUM_STRATEGY = f"""
SELECT exchange, asset, currency, start,
       CASE WHEN row_number() OVER series >= 5 THEN {CHECKSUM} END AS checksum,
       {WINDOW_STRATEGY_ADVICE} AS advice
FROM (SELECT *, 'dummy' AS strategy FROM ({USABLE_CANDLES})) {MARKET_WINDOW}
"""

MULTI_TIMEFRAME_ADVICE = f"""
WITH hours AS (
    SELECT *, start::DATE AS day,
           ['short', 'hold', 'long'][sign(close - lag(close, 9) OVER series)::INT + 2] AS hourly
    FROM ({HOURLY_BARS}) {MARKET_WINDOW}
), days AS (
    SELECT *, ['short', 'hold', 'long'][sign(close - lag(close) OVER series)::INT + 2] AS daily
    FROM (SELECT exchange, asset, currency, day AS start, arg_max(close, hours.start) AS close
          FROM hours GROUP BY 1, 2, 3, 4)
    {MARKET_WINDOW}
)
SELECT h.exchange, h.asset, h.currency, h.start, hourly, daily,
       CASE WHEN hourly = daily THEN hourly WHEN hourly <> daily THEN 'hold' END AS advice
FROM hours h ASOF LEFT JOIN days d
    ON h.exchange = d.exchange AND h.asset = d.asset AND h.currency = d.currency AND h.day > d.start
"""
