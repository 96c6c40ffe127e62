"""The maximum return achievable on a market with perfect hindsight: an upper bound for backtests."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tickloom.functions.times import month_end
from tickloom.operators.tuning import TradingRule
from tickloom.sources.schemas import MARKET_KEYS


def optimal_growth(
    hourly_candles: DataFrame, retention_rate: float = TradingRule.keep
) -> DataFrame:
    """Compute each market's log growth under optimal trading and under buy-and-hold.

    Each segment of closes is summarized by its best log gain for every combination of entry and
    exit position (cash or asset). Summaries merge associatively, so months are computed in
    parallel and then merged in time order.
    """
    log_retention = log(lit(retention_rate))
    log_close = log("close")
    candle_gains = _gains_struct(
        lit(0.0), log_retention - log_close, log_retention + log_close, lit(0.0)
    )
    segments = hourly_candles.select(
        *MARKET_KEYS,
        "start",
        lit(1).alias("closes"),
        col("close").alias("first_close"),
        col("close").alias("last_close"),
        candle_gains.alias("gains"),
    )
    monthly_segments = _combine_segments(segments, month_end("start"), *MARKET_KEYS)
    best_growth = col("gains.cash_cash")
    hold_growth = log(
        retention_rate * retention_rate * col("last_close") / col("first_close")
    )
    return _combine_segments(monthly_segments, *MARKET_KEYS).select(
        *MARKET_KEYS,
        "closes",
        greatest(best_growth, hold_growth).alias("best_log_growth"),
        hold_growth.alias("hold_log_growth"),
    )


def _gains_struct(*values: Column) -> Column:
    names = ("cash_cash", "cash_asset", "asset_cash", "asset_asset")
    return struct(*[value.alias(name) for name, value in zip(names, values)])


def _combine_segments(segments: DataFrame, *keys: Column | str) -> DataFrame:
    positions = ("cash", "asset")

    def merge_gains(left: Column, right: Column) -> Column:
        def best_gain(start: str, end: str) -> Column:
            return greatest(
                *[left[f"{start}_{mid}"] + right[f"{mid}_{end}"] for mid in positions]
            )

        return _gains_struct(
            *[best_gain(start, end) for start, end in product(positions, repeat=2)]
        )

    identity = _gains_struct(*map(lit, (0.0, -math.inf, -math.inf, 0.0)))
    sorted_gains = sort_array(collect_list(struct("start", "gains")))["gains"]
    return segments.groupBy(*keys).agg(
        F.min("start").alias("start"),
        F.sum("closes").alias("closes"),
        min_by("first_close", "start").alias("first_close"),
        max_by("last_close", "start").alias("last_close"),
        aggregate(sorted_gains, identity, merge_gains).alias("gains"),
    )
