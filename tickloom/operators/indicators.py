"""Rolling-window indicators, and advice derived from archived indicator values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, stddev_pop, when

from tickloom.functions.partitions import lookup
from tickloom.functions.times import SECONDS_PER_DAY, MINUTE, epoch_micros
from tickloom.operators import folds
from tickloom.operators.advice import advice_from_conditions
from tickloom.operators.macd import MacdSettings
from tickloom.operators.series import Series
from tickloom.sources.schemas import RUN_KEYS
from tickloom.sources.scratch import materialize


def rolling_statistics(candles: DataFrame, series: Series, size: int = 20) -> DataFrame:
    """Compute mean, standard deviation and price channel over ``size`` candles, and 24-hour volume.

    A 24-hour sliding frame would sum 1,440 candles per row, whereas subtracting two running totals
    costs the same for any window length. Volumes are split into a rounded part, which sums
    exactly, and a small remainder, so that the subtraction loses no precision.
    """
    rounded_volume = rint(col("volume") * 1024) / 1024

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def sum_last_24h(value: Column) -> Column:
            running_total = F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            expired_frame = window.rangeBetween(
                Window.unboundedPreceding, -SECONDS_PER_DAY * 1_000_000
            )
            expired_total = F.sum(value).over(expired_frame)
            return running_total - coalesce(expired_total, lit(0))

        rolling_frame = window.rowsBetween(1 - size, 0)
        return {
            "mean_close": avg("close").over(rolling_frame),
            "sd_close": stddev_pop("close").over(rolling_frame),
            "channel_high": F.max("high").over(rolling_frame),
            "channel_low": F.min("low").over(rolling_frame),
            "volume_24h": sum_last_24h(col("coarse")) + sum_last_24h(col("rest")),
            "candles_24h": sum_last_24h(lit(1)),
        }

    df = candles.select(
        *series.keys, "start", "high", "low", "close", "volume"
    ).withColumns(
        {
            "micros": epoch_micros("start"),
            "coarse": rounded_volume,
            "rest": col("volume") - rounded_volume,
        }
    )
    series = series.in_micros("micros")
    is_window_full = col("row_no") >= size
    rolling_cols = ("mean_close", "sd_close", "channel_high", "channel_low")
    return series.sliding(
        df, build_window_columns, before=max(size, SECONDS_PER_DAY // MINUTE) - 1
    ).select(
        *series.keys,
        "start",
        *[when(is_window_full, col(name)).alias(name) for name in rolling_cols],
        "volume_24h",
        "candles_24h",
    )


def with_streak(df: DataFrame, series: Series, label_col: str) -> DataFrame:
    """Add ``streak``, the count of consecutive rows with the same label, including the current row."""
    numbered = series.running(
        series.blocked(df),
        _row_no=folds.count(),
        _label_before=folds.previous(label_col),
    )
    is_streak_start = (col("_row_no") == 1) | ~col(label_col).eqNullSafe(
        col("_label_before")
    )
    with_streak_start = series.running(
        numbered, _began=folds.highest(when(is_streak_start, col("_row_no")))
    )
    return with_streak_start.select(
        *df.columns, (col("_row_no") - col("_began") + 1).alias("streak")
    )


def threshold_advice(
    indicators: DataFrame,
    persistences: Sequence[int] = (1, 2, 3),
    indicator_name: str = "hist",
    lower_threshold: float = MacdSettings.down,
    upper_threshold: float = MacdSettings.up,
) -> DataFrame:
    """Derive advice from an archived indicator, adding ``advice_N`` for each persistence ``N``.

    Runs with no non-null value for the indicator are excluded.
    """
    value = col(indicator_name)
    values = indicators.select(
        "run_id", "date", col("indicators")[indicator_name].alias(indicator_name)
    )
    runs_with_values = materialize(
        values.filter(value.isNotNull()).select("run_id").distinct()
    )
    with_zones = lookup(values, runs_with_values, RUN_KEYS).withColumn(
        "zone",
        when(value > upper_threshold, "up")
        .when(value < lower_threshold, "down")
        .otherwise("flat"),
    )

    def build_advice(persistence: int) -> Column:
        has_persisted = col("streak") >= persistence
        return advice_from_conditions(
            has_persisted & (col("zone") == "up"),
            has_persisted & (col("zone") == "down"),
        )

    streaks = with_streak(
        with_zones, Series.measure(indicators, RUN_KEYS, "date"), "zone"
    )
    return streaks.withColumns({f"advice_{n}": build_advice(n) for n in persistences})
