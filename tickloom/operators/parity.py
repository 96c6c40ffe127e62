"""Parity checks between live bot advice and backtests of the same requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tickloom.functions.numbers import percent_change
from tickloom.operators import folds
from tickloom.operators.ledger import filter_priced_advice, run_series
from tickloom.sources.scratch import materialize
from tickloom.strategies import HOLD, LONG, SHORT


def compare_advice(live_df: DataFrame, backtest_df: DataFrame) -> DataFrame:
    """Return match counts and the time of the first mismatch for each run with live advice.

    Both inputs must have ``run_id``, ``start``, ``close`` and ``advice``. Each side's position is
    its latest long or short advice, whether or not the other side has a row at that time.
    """

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        valid_df = filter_priced_advice(df).filter(
            col("advice").isin(LONG, SHORT, HOLD)
        )
        deduped_df = valid_df.dropDuplicates(["run_id", "start"])
        return deduped_df.select(
            "run_id", "start", struct("close", "advice").alias(name)
        )

    def latest_position(name: str) -> folds.Fold:
        return folds.latest(nullif(f"{name}.advice", lit(HOLD)))

    timeline = materialize(
        prepare_side(live_df, "live").join(
            prepare_side(backtest_df, "tested"), ["run_id", "start"], "full"
        )
    )
    with_positions = run_series(timeline).running(
        timeline,
        live_position=latest_position("live"),
        tested_position=latest_position("tested"),
    )
    is_pair = isnotnull("live") & isnotnull("tested")
    advice_matches = col("live.advice") == col("tested.advice")
    position_matches = is_pair & equal_null("live_position", "tested_position")
    summary = with_positions.groupBy("run_id").agg(
        count_if(is_pair).alias("pairs"),
        count_if(isnull("tested")).alias("live_only"),
        count_if(isnull("live")).alias("backtest_only"),
        count_if(advice_matches).alias("same_advice"),
        count_if(position_matches).alias("same_position"),
        F.min(when(~advice_matches, col("start"))).alias("first_difference"),
        avg(F.abs(percent_change("tested.close", "live.close"))).alias("close_gap_pct"),
    )
    return summary.filter("pairs + live_only > 0")
