"""Jobs that tune MACD parameters and compute the upper bound on any strategy's return."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import tuning
from tickloom.operators.candles import hourly_closes, market_series
from tickloom.operators.hindsight import optimal_growth
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table


def macd_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[tuning.Spans] = tuning.DEFAULT_GRID,
) -> DataFrame:
    """Compute trades and growth for a MACD parameter grid on each market's hourly closes."""
    return tuning.grid_search(*_load_hourly_history(spark, data_dir), grid)


def walk_forward(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[tuning.Spans] = tuning.DEFAULT_GRID,
) -> DataFrame:
    """Evaluate each month's best parameters on the following month."""
    return tuning.walk_forward(*_load_hourly_history(spark, data_dir), grid)


def macd_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locally optimal MACD spans for each market by hill climbing."""
    return tuning.search(*_load_hourly_history(spark, data_dir))


def hindsight_best_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum achievable return, net of costs, on each market's hourly closes."""
    return optimal_growth(hourly_closes(read_table(spark, data_dir, "candles")))


def _load_hourly_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Series]:
    hourly_df = materialize(hourly_closes(read_table(spark, data_dir, "candles")))
    return hourly_df, market_series(hourly_df)
