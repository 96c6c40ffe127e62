"""DuckDB SQL equivalents of the catalog jobs, run against views named after the tables."""

_SAVED_RANGES = """
SELECT dataset_id, exchange, asset, currency, (position - 1)::INT AS range_idx,
       make_timestamp(entry."from" * 1000000) AS range_from,
       make_timestamp(entry."to" * 1000000) AS range_to
FROM (SELECT *, unnest(ranges) AS entry, generate_subscripts(ranges, 1) AS position FROM datasets)
WHERE entry IS NOT NULL
"""

VALID_RANGES = (
    f"FROM ({_SAVED_RANGES}) WHERE range_from IS NOT NULL AND range_to IS NOT NULL"
)

MARKET_FILTER = (
    f"SELECT * FROM ({_SAVED_RANGES}) SEMI JOIN runs USING (exchange, asset, currency)"
)

FIRST_RANGE = f"""
SELECT exchange, asset, currency, dataset_id, range_idx, range_from, range_to
FROM ({VALID_RANGES})
QUALIFY row_number() OVER (
    PARTITION BY exchange, asset, currency ORDER BY dataset_id, range_idx) = 1
"""

CATALOG_REBUILD = """
WITH gaps AS (
    SELECT *, start - lag(start) OVER (PARTITION BY exchange, asset, currency ORDER BY start) AS gap
    FROM (SELECT DISTINCT exchange, asset, currency, start FROM candles)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
        OVER (PARTITION BY exchange, asset, currency ORDER BY start)::INT AS range_idx
    FROM gaps
)
SELECT exchange, asset, currency, range_idx,
       min(start) AS range_from, max(start) AS range_to, count(*) AS candles
FROM numbered GROUP BY ALL
"""

CATALOG_COVERAGE = f"""
WITH inside AS (
    SELECT r.dataset_id, r.range_idx, c.start,
           (floor(epoch(range_to) / 60) - ceil(epoch(range_from) / 60) + 1)::BIGINT AS minutes,
           lag(c.start) OVER (PARTITION BY r.dataset_id, r.range_idx ORDER BY c.start) AS earlier
    FROM ({VALID_RANGES}) r
    LEFT JOIN (SELECT DISTINCT exchange, asset, currency, start FROM candles) c
        ON c.exchange = r.exchange AND c.asset = r.asset AND c.currency = r.currency
        AND c.start BETWEEN range_from AND range_to
    WHERE range_from <= range_to
)
SELECT dataset_id, range_idx, minutes, count(start) AS candles,
       count(start) / nullif(minutes, 0) AS coverage,
       min(start) AS first_start, max(start) AS last_start,
       max(date_sub('minute', earlier, start)) AS longest_gap
FROM inside GROUP BY dataset_id, range_idx, minutes
"""

_ISO_TIME = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

RUN_SETTINGS = """
SELECT run_id, exchange, asset, currency, candle_size, strategy, params, date_start, date_end,
       coalesce(history_size, 200) AS history_size,
       coalesce(CASE WHEN fee_using = 'taker' THEN fee_taker ELSE fee_maker END, 0.25) AS fee,
       coalesce(slippage, 0.05) AS slippage, coalesce(asset0, 1) AS asset0,
       coalesce(currency0, 100) AS currency0, coalesce(risk_free_return, 2) AS risk_free_return,
       coalesce(short_ratio, 0) AS short_ratio
FROM runs
"""

RESOLVED_RUNS = f"""
SELECT *,
    CASE WHEN date_start IS NULL THEN range_from
         WHEN regexp_full_match(date_start, '{_ISO_TIME}')
         THEN try_cast(date_start AS TIMESTAMP) END AS date_from,
    CASE WHEN date_end IS NULL THEN range_to
         WHEN regexp_full_match(date_end, '{_ISO_TIME}')
         THEN try_cast(date_end AS TIMESTAMP) END AS date_to,
    CASE WHEN date_start IS NOT NULL AND date_from IS NULL THEN 'bad_date'
         WHEN date_end IS NOT NULL AND date_to IS NULL THEN 'bad_date'
         WHEN date_from IS NULL OR date_to IS NULL THEN 'no_range'
         WHEN candle_size < 1 THEN 'bad_size' ELSE 'ok' END AS status
FROM ({RUN_SETTINGS}) LEFT JOIN ({FIRST_RANGE}) USING (exchange, asset, currency)
"""

RUN_TABLE_BUILD = f"""
SELECT run_id, status,
    CASE WHEN status = 'ok'
         THEN replace(strftime(date_from, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') END AS date_from,
    CASE WHEN status = 'ok'
         THEN replace(strftime(date_to, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') END AS date_to,
    history_size, fee, slippage, asset0, currency0, risk_free_return, short_ratio
FROM ({RESOLVED_RUNS})
"""

UNMATCHED_MARKETS = f"""
SELECT run_id, exchange, asset, currency,
    CASE WHEN date_start IS NOT NULL THEN 'end' WHEN date_end IS NOT NULL THEN 'start'
         ELSE 'both' END AS missing,
    EXISTS (FROM datasets d WHERE d.exchange = r.exchange AND d.asset = r.asset
                              AND d.currency = r.currency) AS listed
FROM runs r ANTI JOIN ({VALID_RANGES}) USING (exchange, asset, currency)
WHERE date_start IS NULL OR date_end IS NULL
"""

CANDLE_BACKFILL_PLAN = f"""
WITH needs AS (
    SELECT run_id, exchange, asset, currency, date_trunc('minute', date_to) AS hi,
           date_trunc('minute', date_from - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS lo
    FROM ({RESOLVED_RUNS}) WHERE status = 'ok'
), covered AS (
    SELECT exchange, asset, currency, range_from, range_to FROM ({CATALOG_REBUILD})
    UNION SELECT exchange, asset, currency, edge, edge
    FROM needs, unnest(['-infinity'::TIMESTAMP, 'infinity'::TIMESTAMP]) edges(edge)
), holes AS (
    SELECT exchange, asset, currency, range_to + INTERVAL 1 MINUTE AS lo,
           lead(range_from) OVER market - INTERVAL 1 MINUTE AS hi
    FROM covered WINDOW market AS (PARTITION BY exchange, asset, currency ORDER BY range_from)
), lacking AS (
    SELECT run_id, exchange, asset, currency, greatest(n.lo, h.lo) AS lo, least(n.hi, h.hi) AS hi
    FROM needs n JOIN holes h USING (exchange, asset, currency)
    WHERE h.hi IS NOT NULL AND greatest(n.lo, h.lo) <= least(n.hi, h.hi)
), marked AS (
    SELECT *, if(lo <= max(hi) OVER earlier + INTERVAL 1 MINUTE, NULL, lo) AS opening FROM lacking
    WINDOW earlier AS (
        PARTITION BY exchange, asset, currency ORDER BY lo
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT exchange, asset, currency, fetch_from, max(hi) AS fetch_to,
       date_sub('minute', fetch_from, fetch_to) + 1 AS minutes, count(DISTINCT run_id) AS runs
FROM (
    SELECT *, max(opening) OVER (PARTITION BY exchange, asset, currency ORDER BY lo) AS fetch_from
    FROM marked
) GROUP BY 1, 2, 3, 4
"""
