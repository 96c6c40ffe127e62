"""Jobs that process the recorded trade feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.partitions import lookup
from tickloom.functions.times import to_calendar_day
from tickloom.operators import screening, ticks
from tickloom.sources.market_data import FEED_CANDLES
from tickloom.sources.schemas import MARKET_KEYS, RUN_KEYS
from tickloom.sources.tables import (
    resolve_output_folder,
    read_table,
    overwrite_day_partitions,
    run_concurrently,
)


def tick_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed into one-minute candles and return the full candle table.

    Writes ``candles`` and ``rejected_ticks``, partitioned by day. In both tables, the partition
    for each day in the feed is fully overwritten and all other partitions are left unchanged.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    feed = read_table(spark, data_dir, "ticks")
    rejected = (
        feed.filter(~ticks.is_usable())
        .distinct()
        .withColumn("fault", ticks.value_error_reason())
    )
    days = feed.select(to_calendar_day("ts").alias("day"))
    candles, _ = run_concurrently(
        spark,
        lambda: overwrite_day_partitions(
            ticks.to_candles(feed), f"{out_dir}/{FEED_CANDLES}", "start", days
        ),
        lambda: overwrite_day_partitions(
            rejected, f"{out_dir}/rejected_ticks", "ts", days
        ),
    )
    return candles.drop("day")


def tick_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, invalid, late and out-of-order ticks and feed gaps per market and day."""
    return ticks.audit_feed(read_table(spark, data_dir, "ticks"))


def tick_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier prices from input errors, which would distort candle highs and lows."""
    return ticks.detect_price_spikes(read_table(spark, data_dir, "ticks"))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's price spread across exchanges in 15-minute windows."""
    return screening.exchange_spreads(read_table(spark, data_dir, "ticks"))


def signal_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price slippage between each strategy signal and the next trade."""
    calls = read_table(spark, data_dir, "advice_calls").select(
        "call_id", "run_id", "called_at"
    )
    markets = read_table(spark, data_dir, "runs").select("run_id", *MARKET_KEYS)
    return ticks.quotes_and_fills(
        lookup(calls.distinct(), markets, RUN_KEYS),
        read_table(spark, data_dir, "ticks"),
    )


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per market, to assess whether orders could be filled."""
    return screening.trade_value_quantiles(read_table(spark, data_dir, "ticks"))


def approx_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade and market counts for each exchange, per hour and overall."""
    return screening.estimate_feed_counts(read_table(spark, data_dir, "ticks"))
