"""Streaming jobs on candles: trailing windows, strategy advice and MACD."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tickloom.functions.times import from_micros
from tickloom.operators.advice import extras_as_json
from tickloom.operators.candles import is_usable
from tickloom.operators.macd import INDICATOR_COLUMNS, Macd, MacdSettings
from tickloom.operators.requests import DEFAULTS
from tickloom.sources.schemas import MARKET_KEYS, MARKET_FIELDS
from tickloom.strategies import StrategyRegistry
from tickloom.streaming import windows
from tickloom.streaming.feeds import ARRIVAL_ORDER
from tickloom.streaming.jobs import StreamReader, StreamJob

_CANDLE_ARRIVAL_ORDER = ARRIVAL_ORDER["candles"]


def start_windows(job: StreamJob, candles: DataFrame, size: int) -> StreamReader:
    """Append each full window to ``windows``; return a reader of per-market counts and buffers."""
    job.append(
        windows.build_full_windows(
            candles.filter(is_usable()), MARKET_KEYS, _CANDLE_ARRIVAL_ORDER, size
        ),
        "windows",
    )
    return lambda: job.state(
        "windows", f"{MARKET_FIELDS}, {windows.BUFFER_FIELDS}"
    ).select(
        *MARKET_KEYS,
        "kept",
        "dropped",
        greatest(col("kept") - size + 1, lit(0)).alias("windows"),
        from_micros("last_start").alias("last_start"),
        "buffer",
    )


def start_advice(
    job: StreamJob, candles: DataFrame, runs: DataFrame, registry: StrategyRegistry
) -> StreamReader:
    """Append per-candle advice to ``advice`` for each market and registered strategy in ``runs``."""
    registered_runs_df = runs.filter(col("strategy").isin(list(registry)))
    advisers_df = registered_runs_df.select(
        *MARKET_KEYS, "strategy", lit(0).alias("history_size")
    ).distinct()
    advice_df = windows.apply_strategies(
        candles.filter(is_usable()),
        advisers_df,
        MARKET_KEYS,
        _CANDLE_ARRIVAL_ORDER,
        registry,
    ).select(
        *MARKET_KEYS,
        "strategy",
        "start",
        col("bar_no").alias("candle_no"),
        "advice",
        extras_as_json(),
    )
    return job.append(advice_df, "advice")


def start_macd(
    job: StreamJob,
    candles: DataFrame,
    settings: MacdSettings = MacdSettings(),
    history_size: int = DEFAULTS["history_size"],
) -> StreamReader:
    """Append each candle's MACD indicator values and advice to ``readings``."""
    strategy = Macd(settings, history_size)
    advice_df = windows.apply_single_strategy(
        candles.filter(is_usable()), MARKET_KEYS, _CANDLE_ARRIVAL_ORDER, strategy
    )
    indicator_cols = (col("indicators")[name].alias(name) for name in INDICATOR_COLUMNS)
    return job.append(
        advice_df.select(*MARKET_KEYS, "start", *indicator_cols, "advice"), "readings"
    )
