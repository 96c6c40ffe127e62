"""Apply sliding-window strategies to candle series."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
)

from tickloom.functions.arrays import iter_matrices, build_list_array
from tickloom.functions.partitions import lookup
from tickloom.functions.times import to_calendar_day
from tickloom.operators.series import Series, unpack
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, RUN_KEYS
from tickloom.strategies import HOLD, LONG, SHORT, Checksum, Strategy, StrategyRegistry
from tickloom.strategies.base import (
    AdviceBatch,
    to_advice_sequence,
    serialize_state,
    split_advice,
    restore_state,
)
from tickloom.strategies.builtin import CHECKSUM_ADVICE, CHECKSUM_TOLERANCE

_SCORES_SCHEMA = """array<struct<
    bar_no bigint, advice string, extras string, indicators map<string, double>>>"""
_INDICATORS_TYPE = pa.map_(pa.string(), pa.float64())


def score_blocks(blocks: DataFrame, registry: StrategyRegistry) -> DataFrame:
    """Score and unpack blocks of bars, adding ``bar_no``, ``advice`` and extra keys to each bar.

    ``blocks`` must come from :meth:`Series.pack` and include the lookback rows required by their
    ``strategy``, a registered name. Advice is null until there are enough bars for both the window
    and ``history_size``. The optional ``params`` column configures the strategy, and the optional
    ``memory`` column holds its serialized state at the start of the block.

    Extra keys returned as numeric arrays go in the ``indicators`` map; any others go in the
    ``extras`` JSON object. Windows are views into the block's array, so neither shuffle size nor
    Python memory usage grows with the window size.
    """

    @arrow_udf(_SCORES_SCHEMA)
    def score(scoring_args: pa.Array, rows: pa.Array) -> pa.Array:
        def compute_scores(
            args: dict, candles: np.ndarray
        ) -> dict[str, np.ndarray | pa.Array]:
            strategy = restore_state(
                registry.for_adviser(args["adviser"]), args.get("memory")
            )
            return _score_block(strategy, candles, args["skipped"], args["unscored"])

        return build_list_array(
            list(
                map(
                    compute_scores,
                    scoring_args.to_pylist(),
                    iter_matrices(rows, CANDLE_VALUE_COLUMNS),
                )
            )
        )

    scored = blocks.withColumn("scores", score(block_scoring_args(blocks), "rows"))
    return unpack(scored.drop("params", "memory"), "scores")


def extras_as_json() -> Column:
    """Return the extra keys of a :func:`score_blocks` row as a JSON object, or null if none."""
    return coalesce("extras", to_json("indicators")).alias("extras")


def adviser_key(df: DataFrame) -> Column:
    """Build the struct that identifies a row's strategy to :meth:`StrategyRegistry.for_adviser`."""
    return struct("strategy", "history_size", *({"params"} & set(df.columns)))


def block_scoring_args(blocks: DataFrame) -> Column:
    """Build a struct of the inputs needed to score a block, other than its rows.

    ``unscored`` is the number of leading lookback or warm-up rows that get no advice.
    """
    warmup_rows = col("history_size") - col("skipped") - 1
    return struct(
        adviser_key(blocks).alias("adviser"),
        "skipped",
        greatest("borrowed", warmup_rows).alias("unscored"),
        *({"memory"} & set(blocks.columns)),
    )


def state_after_block(
    strategy: Strategy,
    initial_state: bytes | None,
    candles: np.ndarray,
    num_unscored: int,
) -> bytes:
    """Run a strategy over a block from ``initial_state`` and return its serialized final state."""
    strategy = restore_state(strategy, initial_state)
    _run_strategy(strategy, candles, num_unscored)
    return serialize_state(strategy)


def trailing_windows(bars: DataFrame, series: Series, size: int) -> DataFrame:
    """Return each bar that has a full trailing window, with it as ``matrix``, oldest row first."""

    def build_matrix(window: WindowSpec) -> dict[str, Column]:
        rows = [lag("values", offset).over(window) for offset in reversed(range(size))]
        return {"matrix": array(*rows)}

    values = array(*[col(name).cast("double") for name in CANDLE_VALUE_COLUMNS])
    with_values = bars.withColumn("values", values).drop(*CANDLE_VALUE_COLUMNS)
    windows = series.sliding(with_values, build_matrix, before=size - 1)
    return windows.filter(col("row_no") >= size).drop("values", "row_no")


def checksum_advice(candles: DataFrame, series: Series) -> DataFrame:
    """Compute the checksum strategy's advice and ``checksum`` natively, without a Python UDF."""
    size = Checksum.window_size

    def rolling_sum(window: WindowSpec) -> dict[str, Column]:
        return {"window_sum": F.sum("candle_sum").over(window.rowsBetween(1 - size, 0))}

    candle_sum = sum(map(col, CANDLE_VALUE_COLUMNS))
    sums = candles.select(*series.keys, "start", candle_sum.alias("candle_sum"))
    checksum = when(col("row_no") >= size, ceil(col("window_sum") - CHECKSUM_TOLERANCE))
    remainder = pmod(checksum, lit(len(CHECKSUM_ADVICE))).cast("int")
    return series.sliding(sums, rolling_sum, before=size - 1).select(
        *series.keys,
        "start",
        checksum.alias("checksum"),
        get(lit(list(CHECKSUM_ADVICE)), remainder).alias("advice"),
    )


def advice_from_conditions(is_long: Column, is_short: Column) -> Column:
    """Return ``long`` if ``is_long``, else ``short`` if ``is_short``, otherwise ``hold``."""
    return when(is_long, LONG).when(is_short, SHORT).otherwise(HOLD)


def confirm_with_daily_trend(
    hourly_bars: DataFrame, series: Series, lookback: int = 9
) -> DataFrame:
    """Emit hourly momentum as ``advice`` only where it matches the trend of completed days."""

    def direction(previous: Column, current: Column) -> Column:
        return when(
            previous.isNotNull(),
            advice_from_conditions(current > previous, current < previous),
        )

    def hourly_momentum(window: WindowSpec) -> dict[str, Column]:
        return {"hourly": direction(lag("close", lookback).over(window), col("close"))}

    with_day = hourly_bars.withColumn("day", to_calendar_day("start"))
    day_window = Window.partitionBy(*series.keys).orderBy("day")
    daily_trends = (
        with_day.groupBy(*series.keys, "day")
        .agg(max_by("close", "start").alias("close"))
        .withColumn(
            "daily",
            direction(lag("close", 2).over(day_window), lag("close").over(day_window)),
        )
        .drop("close")
    )
    is_confirmed = col("hourly") == col("daily")
    return (
        series.sliding(with_day, hourly_momentum, before=lookback)
        .join(daily_trends, [*series.keys, "day"])
        .select(*series.keys, "start", "hourly", "daily")
        .withColumn(
            "advice", when(is_confirmed, col("hourly")).when(~is_confirmed, HOLD)
        )
    )


def compute_hit_rates(
    advice: DataFrame, runs: DataFrame, series: Series, horizons: Sequence[int]
) -> DataFrame:
    """Compute the mean forward return and directional hit rate per strategy, advice and horizon."""

    def future_closes(window: WindowSpec) -> dict[str, Column]:
        return {f"close_{n}": lead("close", n).over(window) for n in horizons}

    outcomes = [
        struct(lit(n).alias("horizon"), col(f"close_{n}").alias("later"))
        for n in horizons
    ]
    signal = col("advice")
    close = col("close")
    future_close = col("later")
    is_hit = when(signal == LONG, future_close > close).when(
        signal == SHORT, future_close < close
    )
    return (
        series.sliding(advice, future_closes, before=0, after=max(horizons))
        .filter(signal.isin(LONG, SHORT, HOLD))
        .transform(lookup, runs.select("run_id", "strategy"), RUN_KEYS)
        .select("strategy", signal, close, inline(array(*outcomes)))
        .filter(future_close.isNotNull())
        .groupBy("strategy", "advice", "horizon")
        .agg(
            count("*").alias("signals"),
            avg(future_close / close - 1).alias("mean_return"),
            avg(is_hit.cast("int")).alias("hit_rate"),
        )
    )


def _run_strategy(
    strategy: Strategy, candles: np.ndarray, num_unscored: int
) -> tuple[int, AdviceBatch]:
    """Return the index of the first scored candle and the advice from that candle onward.

    Scoring skips ``num_unscored`` candles and starts at the next one that has a full window.
    """
    size = strategy.window_size
    first_index = min(max(num_unscored, size - 1), len(candles))
    if first_index == len(candles):
        return first_index, []
    windows = sliding_window_view(candles[first_index - size + 1 :], size, axis=0)
    return first_index, strategy.advise_many(windows.swapaxes(1, 2))


def _score_block(
    strategy: Strategy, candles: np.ndarray, bar_offset: int, num_unscored: int
) -> dict[str, np.ndarray | pa.Array]:
    first_index, results = _run_strategy(strategy, candles, num_unscored)
    columns = dict(zip(("advice", "extras", "indicators"), _answers_to_arrow(results)))
    if len(columns["advice"]) != len(candles) - first_index:
        raise ValueError(f"{type(strategy).__name__} must give one answer per window")
    padded = {
        name: pa.concat_arrays([pa.nulls(first_index, c.type), c])
        for name, c in columns.items()
    }
    return {"bar_no": bar_offset + np.arange(1, len(candles) + 1), **padded}


def _answers_to_arrow(results: AdviceBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Convert strategy results to Arrow arrays of advice, JSON extras and indicators.

    Advice arrays and numeric arrays are converted in bulk, never row by row.
    """
    if isinstance(results, np.ndarray) and results.dtype.kind == "U":
        results = {"advice": results}
    if isinstance(results, Mapping) and "advice" in results:
        extras = {
            key: np.asarray(column)
            for key, column in results.items()
            if key != "advice"
        }
        if all(
            column.ndim == 1 and column.dtype.kind in "iuf"
            for column in extras.values()
        ):
            advice = pa.array(results["advice"], pa.string())
            return (
                advice,
                pa.nulls(len(advice), pa.string()),
                _to_map_array(extras, len(advice)),
            )

    pairs = [split_advice(result) for result in to_advice_sequence(results)]
    advice, extras_json = (
        pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)
    )
    return advice, extras_json, pa.nulls(len(advice), _INDICATORS_TYPE)


def _to_map_array(columns: dict[str, np.ndarray], num_rows: int) -> pa.Array:
    if not columns:
        return pa.nulls(num_rows, _INDICATORS_TYPE)
    values = np.column_stack(list(columns.values())).astype(float).ravel()
    keys = pa.array(list(columns)).take(np.tile(np.arange(len(columns)), num_rows))
    return pa.MapArray.from_arrays(len(columns) * np.arange(num_rows + 1), keys, values)
