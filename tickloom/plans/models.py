"""Jobs that fit models on the candle store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, isnotnull, lit, size

from tickloom.functions.times import timestamp_literal
from tickloom.learning import direction, forecast, regimes, volatility
from tickloom.operators.advice import score_blocks
from tickloom.operators.candles import (
    is_usable,
    market_history,
    market_series,
    usable_candles,
)
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_KEYS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import resolve_output_folder, read_table, write_table
from tickloom.strategies import StrategyRegistry


def learned_direction_strategy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: date = date(2023, 11, 1),
) -> DataFrame:
    """Train a single price direction model and apply it as a strategy to the holdout windows.

    Writes the ``model``, which is reloaded for scoring, and its ``holdout_report``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    cutoff = timestamp_literal(holdout_from.isoformat())
    candles_df = read_table(spark, data_dir, "candles")
    usable_df = candles_df.filter(is_usable()).drop("stored_at")
    blocks_df = materialize(
        market_series(candles_df).pack(
            usable_df, CANDLE_VALUE_COLUMNS, direction.WINDOW_SIZE
        )
    )

    with scratch_scope():
        labelled_df = materialize(direction.build_labelled_windows(blocks_df))
        model = direction.train(labelled_df.filter(col("next_start") < cutoff))
        model.save(spark, f"{out_dir}/model")
        strategy = direction.DirectionStrategy.load(spark, f"{out_dir}/model")
        report_df = direction.holdout_report(
            labelled_df.filter(col("start") >= cutoff), strategy
        )
        write_table(report_df, f"{out_dir}/holdout_report")

    # Candles before the cutoff are used only for warm-up, so they produce no advice.
    warm_up_count = col("skipped") + size(
        F.filter("rows.start", lambda start: start < cutoff)
    )
    holdout_blocks_df = blocks_df.filter(
        element_at("rows.start", -1) >= cutoff
    ).withColumns({"strategy": lit("direction"), "history_size": warm_up_count + 1})
    return (
        score_blocks(holdout_blocks_df, StrategyRegistry(direction=strategy))
        .filter(isnotnull("advice"))
        .select(
            *MARKET_KEYS, "start", col("indicators")["p_up"].alias("p_up"), "advice"
        )
    )


@scratch_scope()
def learned_return_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a small return forecaster per market and compute its holdout error. Writes ``models``."""
    models_df = forecast.fit_and_evaluate(
        *market_history(read_table(spark, data_dir, "candles"))
    )
    return write_table(models_df, f"{resolve_output_folder(spark, out_dir)}/models")


def learned_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's volatility decay and forecast the next candle's volatility."""
    candles_df = read_table(spark, data_dir, "candles")
    return volatility.fit_volatility(
        candles_df.filter(is_usable()), market_series(candles_df)
    )


def market_regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster market days into four regimes. Writes feature scaling and centroids to ``model``."""
    features_df = materialize(
        regimes.compute_daily_features(
            usable_candles(read_table(spark, data_dir, "candles"))
        )
    )
    model = regimes.fit_regimes(features_df)
    write_table(model.as_table(spark), f"{resolve_output_folder(spark, out_dir)}/model")
    return features_df.withColumn("regime", model.regime())
