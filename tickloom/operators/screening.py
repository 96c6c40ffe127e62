"""Cross-market screening: rankings, spreads between exchanges and approximate statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    xxhash64,
)

from tickloom.functions.times import (
    SECONDS_PER_HOUR,
    MINUTE,
    bucket_start,
    to_calendar_day,
    from_epoch,
    month_end,
)
from tickloom.operators import folds
from tickloom.operators.ranking import top_n_per_group
from tickloom.operators.series import Series
from tickloom.operators.ticks import is_usable, usable_ticks
from tickloom.sources.schemas import MARKET_KEYS

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
TRADE_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers keep the standard error of distinct counts below one percent.
_SKETCH_BITS = 14


def best_markets_by_month(candles: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` markets by buy-and-hold return per currency and month."""
    monthly_returns = (
        candles.groupBy(*MARKET_KEYS, month_end("start").alias("month_end"))
        .agg(
            F.count("*").alias("candles"),
            min_by("close", "start").alias("fclose"),
            max_by("close", "start").alias("lclose"),
        )
        .filter(col("candles") >= 2)
        .withColumn("marketProfit", (col("lclose") - col("fclose")) / col("fclose"))
    )
    order = [F.round("marketProfit", 9).desc(), asc("exchange"), asc("asset")]
    return top_n_per_group(
        monthly_returns, ["currency", "month_end"], order, count
    ).select(
        "currency",
        "month_end",
        "rank",
        "exchange",
        "asset",
        "candles",
        "fclose",
        "lclose",
        "marketProfit",
    )


def exchange_spreads(ticks: DataFrame, minutes: int = 15) -> DataFrame:
    """Find the exchanges with the lowest and highest last price per pair and time bucket."""
    low = col("low_price")
    high = col("high_price")
    return (
        ticks.filter(is_usable())
        .groupBy(bucket_start("ts", minutes * MINUTE).alias("bucket"), *MARKET_KEYS)
        .agg(max_by("price", struct("ts", "tick_id")).alias("price"))
        .groupBy("asset", "currency", from_epoch("bucket").alias("start"))
        .agg(
            F.count("*").cast("int").alias("exchanges"),
            min_by("exchange", struct("price", "exchange")).alias("low_exchange"),
            min_by("exchange", struct(-col("price"), "exchange")).alias(
                "high_exchange"
            ),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .filter(col("exchanges") >= 2)
        .withColumn("spread_pct", 100 * (high - low) / low)
    )


def return_quantiles(candles: DataFrame, series: Series) -> DataFrame:
    """Compute approximate quantiles of close-to-close returns for each series."""
    with_previous_close = series.running(
        candles, previous_close=folds.latest("close").before()
    )
    candle_return = col("close") / col("previous_close") - 1
    return (
        with_previous_close.filter(col("previous_close").isNotNull())
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("returns"),
            *_approx_quantile_columns(candle_return, RETURN_QUANTILES),
        )
    )


def trade_value_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate quantiles of trade value (price times size) per market and day.

    Each market also gets a rollup row with a null ``day``.
    """
    value = col("price") * col("size")
    return (
        usable_ticks(ticks)
        .select(*MARKET_KEYS, to_calendar_day("ts").alias("day"), value.alias("value"))
        .groupingSets([[*MARKET_KEYS, "day"], [*MARKET_KEYS]], *MARKET_KEYS, "day")
        .agg(
            F.count("*").alias("ticks"),
            *_approx_quantile_columns(col("value"), TRADE_VALUE_QUANTILES),
        )
    )


def estimate_feed_counts(ticks: DataFrame) -> DataFrame:
    """Count deliveries and approximate distinct ticks and markets per exchange and hour.

    Each exchange also gets a rollup row with a null ``hour``. It merges the hourly sketches, so
    the feed is scanned only once.
    """
    hourly = ticks.groupBy(
        bucket_start("ts", SECONDS_PER_HOUR).alias("bucket"), "exchange"
    ).agg(
        F.count("*").alias("deliveries"),
        hll_sketch_agg("tick_id", _SKETCH_BITS).alias("ticks"),
        hll_sketch_agg(xxhash64("asset", "currency"), _SKETCH_BITS).alias("markets"),
    )
    return (
        hourly.withColumn("hour", explode(array(from_epoch("bucket"), lit(None))))
        .groupBy("exchange", "hour")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            _merged_hll_estimate("ticks").alias("ticks"),
            _merged_hll_estimate("markets").alias("markets"),
        )
    )


def _merged_hll_estimate(sketch_column: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count.

    The union of the merged sketch with itself makes the estimate independent of input order.
    """
    merged = hll_union_agg(sketch_column)
    return hll_sketch_estimate(hll_union(merged, merged))


def _approx_quantile_columns(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
