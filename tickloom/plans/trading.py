"""Jobs that convert advice logged by live bots into trades and evaluate its performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import ledger
from tickloom.operators.advice import compute_hit_rates
from tickloom.sources.tables import read_table

COST_LEVELS = (0.0, 0.1, 0.3, 0.5, 1.0)
HORIZONS = (1, 5, 20)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive alternating buys and sells from the logged advice."""
    advice_df = read_table(spark, data_dir, "advice_log")
    return ledger.position_changes(
        ledger.signals(advice_df), ledger.run_series(advice_df)
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trades with amount and balance, compounded net of fees and slippage."""
    advice_df = read_table(spark, data_dir, "advice_log")
    runs_df = read_table(spark, data_dir, "runs")
    return ledger.build_trade_ledger(
        ledger.signals(advice_df), runs_df, ledger.run_series(advice_df)
    )


def roundtrip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each buy in the ledger with its closing sell and compute the round-trip return."""
    return ledger.pair_trades(trade_ledger(spark, data_dir))


def fee_sensitivity(
    spark: SparkSession, data_dir: str, costs: Sequence[float] = COST_LEVELS
) -> DataFrame:
    """Simulate each run's return at each transaction cost in ``costs`` (percent per trade)."""
    advice_df = read_table(spark, data_dir, "advice_log")
    runs_df = read_table(spark, data_dir, "runs")
    return ledger.growth_by_cost(
        ledger.filter_priced_advice(advice_df),
        runs_df,
        ledger.run_series(advice_df),
        costs,
    )


def breakeven_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per trade at which each run breaks even."""
    advice_df = read_table(spark, data_dir, "advice_log")
    runs_df = read_table(spark, data_dir, "runs")
    return ledger.breakeven_costs(
        ledger.filter_priced_advice(advice_df), runs_df, ledger.run_series(advice_df)
    )


def advice_hit_rate(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute hit rates by strategy and advice from forward returns at ``horizons`` candles."""
    advice_df = read_table(spark, data_dir, "advice_log")
    runs_df = read_table(spark, data_dir, "runs")
    return compute_hit_rates(
        ledger.filter_priced_advice(advice_df).distinct(),
        runs_df,
        ledger.run_series(advice_df),
        horizons,
    )
