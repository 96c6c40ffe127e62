"""Compare archived runs and aggregate their results by strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from tickloom.operators.ranking import exact_median, top_n_per_group
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize

SUMMARY_LEVELS = {
    "strategy_month": ("strategy", "month_end"),
    "strategy": ("strategy",),
    "month": ("month_end",),
    "all": (),
}

# Excess returns below this threshold are treated as rounding error.
_EPSILON = 1e-9


def leaderboard(reports: DataFrame, runs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each market's top runs by excess return over buy-and-hold.

    ``rivals`` is the total number of runs ranked in the market.
    """
    report_cols = [
        "run_id",
        "strategy",
        "relativeProfit",
        "excess_return",
        "max_drawdown",
        "trades",
    ]
    candidates = materialize(
        reports.filter(isnotnull("excess_return"))
        .join(runs.select("run_id", *MARKET_KEYS, "strategy"), "run_id")
        .select(*MARKET_KEYS, *report_cols)
    )
    run_counts = candidates.groupBy(*MARKET_KEYS).agg(count("*").alias("rivals"))
    top_runs = top_n_per_group(
        candidates,
        MARKET_KEYS,
        [F.round("excess_return", 6).desc(), asc("run_id")],
        top_n,
    )
    return top_runs.join(run_counts, list(MARKET_KEYS)).select(
        *MARKET_KEYS, "rank", *report_cols, "rivals"
    )


def summarize_months(monthly_profits: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize monthly strategy profits against the market at each of the ``SUMMARY_LEVELS``."""
    profits = materialize(
        monthly_profits.dropna(subset=["marketProfit", "stratProfit"])
        .join(runs.select("run_id", "strategy"), "run_id")
        .select("run_id", "strategy", "month_end", "marketProfit", "stratProfit")
    )
    keys = ("strategy", "month_end")
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *[when(lit(key in level_keys), col(key)).alias(key) for key in keys],
        )
        for level, level_keys in SUMMARY_LEVELS.items()
    ]
    exploded = profits.withColumn("group", explode(array(*grouping_sets)))
    summary = exploded.groupBy("group").agg(
        count("*").alias("run_months"),
        count_distinct("run_id").alias("runs"),
        count_if(col("stratProfit") - col("marketProfit") > _EPSILON).alias(
            "beat_market"
        ),
        avg("marketProfit").alias("mean_market"),
        avg("stratProfit").alias("mean_strategy"),
    )
    return summary.join(exact_median(exploded, "group", "stratProfit"), "group").select(
        "group.*", *summary.columns[1:], col("median").alias("median_strategy")
    )


def strategy_portfolios(daily_returns: DataFrame, runs: DataFrame) -> DataFrame:
    """Combine each strategy's runs into an equal-weighted portfolio that is rebalanced daily."""
    cumulative_window = (
        Window.partitionBy("strategy")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = greatest(F.max("growth").over(cumulative_window), lit(1.0))
    return (
        daily_returns.filter(isnotnull("strat_return"))
        .join(runs.select("run_id", "strategy"), "run_id")
        .groupBy("strategy", "day")
        .agg(count("*").alias("runs"), avg("strat_return").alias("portfolio_return"))
        .withColumn(
            "growth", product(1 + col("portfolio_return")).over(cumulative_window)
        )
        .withColumn("drawdown", col("growth") / peak - 1)
    )
