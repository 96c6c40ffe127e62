"""Jobs that compute indicators and advice outside of a backtest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.operators import advice, calls, candles, indicators, macd
from tickloom.operators.requests import is_accepted
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import resolve_output_folder, read_table, write_table
from tickloom.strategies import Confirmed, StrategyRegistry, default_registry


def macd_indicator(
    spark: SparkSession,
    data_dir: str,
    settings: macd.MacdSettings = macd.MacdSettings(),
) -> DataFrame:
    """Compute the MACD line, signal and histogram over each market's full minute history."""
    candles_df = read_table(spark, data_dir, "candles")
    closes_df = candles_df.filter(candles.is_usable()).select(
        *MARKET_KEYS, "start", "close", settings.as_column().alias("settings")
    )
    macd_df = macd.with_macd(closes_df, candles.market_series(candles_df))
    return macd_df.select(
        *MARKET_KEYS, "start", "ema_short", "ema_long", "macd", "signal", "hist"
    )


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, price channel and 24-hour volume per candle."""
    candles_df = read_table(spark, data_dir, "candles")
    return indicators.rolling_statistics(*candles.market_history(candles_df))


def threshold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive advice from archived MACD histograms at three persistence levels.

    Does not require a new backtest.
    """
    return indicators.threshold_advice(read_table(spark, data_dir, "result_indicators"))


def checksum_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example strategy on every stored candle as a full-scale smoke test."""
    candles_df = read_table(spark, data_dir, "candles")
    return advice.checksum_advice(*candles.market_history(candles_df))


def multi_timeframe_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hourly momentum advice, confirmed against the trend of completed days."""
    hourly_df = materialize(
        candles.hourly_closes(read_table(spark, data_dir, "candles"))
    )
    return advice.confirm_with_daily_trend(hourly_df, candles.market_series(hourly_df))


@scratch_scope()
def candle_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Build sliding windows of hourly candles as strategy input, as matrices and JSON payloads.

    Writes them to ``windows`` for later scoring.
    """
    usable_df = candles.usable_candles(read_table(spark, data_dir, "candles"))
    hourly_df = materialize(candles.resample(usable_df, 60))
    windows_df = advice.trailing_windows(
        hourly_df, candles.market_series(hourly_df), size
    )
    payloads_df = windows_df.withColumn("payload", calls.encode_window(col("matrix")))
    return write_table(payloads_df, f"{resolve_output_folder(spark, out_dir)}/windows")


def advice_calls_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry: StrategyRegistry | None = None,
) -> DataFrame:
    """Score each logged call with the registered strategy it specifies.

    Writes ``calls`` partitioned by status: ``status=ok`` holds the JSON responses, and the other
    partitions quarantine the failed calls with their request bodies.
    """
    calls_df = read_table(spark, data_dir, "advice_calls").select(
        "call_id", "strategy", "body"
    )
    scored_df = calls.score_calls(calls_df.distinct(), registry or default_registry())
    scored_df = scored_df.withColumn("body", when(~is_accepted(), col("body")))
    output_df = write_table(
        scored_df, f"{resolve_output_folder(spark, out_dir)}/calls", ["status"]
    )
    return output_df.select("call_id", "status", "window_rows", "advice")


def advice_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logged responses to a common schema: an advice value plus any extra keys."""
    return calls.normalize_replies(read_table(spark, data_dir, "advice_calls"))


def stateful_strategy_replay(
    spark: SparkSession, data_dir: str, registry: StrategyRegistry | None = None
) -> DataFrame:
    """Replay the logged calls in order through stateful strategies.

    By default, each built-in strategy must give the same advice three times in a row to confirm it.
    """
    registry = registry or StrategyRegistry(
        **{name: Confirmed(strategy) for name, strategy in default_registry().items()}
    )
    return calls.replay_calls(read_table(spark, data_dir, "advice_calls"), registry)
