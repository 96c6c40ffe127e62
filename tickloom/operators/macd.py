"""The MACD indicator and the strategy built on it.

An exponential moving average (EMA) of span ``n`` is seeded with the first value and uses the
smoothing factor ``2 / (n + 1)``. The code tracks a value's deviation from its EMA (the ``*_lead``
fields) rather than the EMA itself. This avoids the precision loss of subtracting two nearly equal
averages, and a constant price gives exactly zero. The recurrence is linear, so the initial state of
every block of a long series can be derived from one summary row per block, and all blocks can then
be computed in parallel.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.functions.arrays import (
    compute_decayed_sums,
    build_list_array,
    split_lists,
)
from tickloom.functions.json_text import decode
from tickloom.operators import folds
from tickloom.operators.advice import advice_from_conditions
from tickloom.operators.series import Series, unpack
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.strategies import HOLD, LONG, SHORT, UNLIMITED
from tickloom.strategies.builtin import CLOSE, VectorizedStrategy

STRATEGY_NAME = "MACD"
INDICATOR_COLUMNS = ("macd", "signal", "hist")

# State from the last bar of a series that is needed to resume computing indicators and advice.
STATE_FIELDS = ("bar_no", "close", "short_lead", "long_lead", "hist")
STREAK_STATE_FIELDS = ("last_not_above", "last_not_below")

_PARAMS_SCHEMA = """struct<
    short bigint, long bigint, signal bigint,
    thresholds struct<down double, up double, persistence bigint>>"""
_READINGS_SCHEMA = """array<struct<
    bar_no bigint, short_lead double, long_lead double, hist double,
    last_not_above bigint, last_not_below bigint>>"""

# Values in STATE_FIELDS order, or None at the start of a series.
InitialState = list[float] | None


@dataclass(frozen=True)
class MacdSettings:
    """EMA spans and thresholds for the strategy, with conventional defaults."""

    short: int = 10
    long: int = 21
    signal: int = 9
    down: float = -0.025
    up: float = 0.025
    persistence: int = 1

    def as_column(self) -> Column:
        """Return the settings as a literal struct with the fields of :func:`parse_settings`."""
        return struct(*[lit(value).alias(name) for name, value in vars(self).items()])


class Macd(VectorizedStrategy):
    """Stateful strategy equivalent of :func:`with_macd_advice`, usable in streaming jobs.

    The EMAs start at the first bar, so the strategy handles its own ``history_size``-bar warm-up.
    """

    window_size = 1
    memory = UNLIMITED

    def __init__(self, settings: MacdSettings = MacdSettings(), history_size: int = 0):
        self.settings = asdict(settings)
        self.history_size = history_size
        self.opening: InitialState = None
        self.marks = [0] * len(STREAK_STATE_FIELDS)

    def configure(self, params: Mapping[str, object]) -> "Macd":
        return Macd(MacdSettings(**params["settings"]), params["history_size"])

    def advise_many(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        closes = windows[:, -1, CLOSE]
        settings = MacdSettings(**self.settings)
        bars = _advance(closes, settings, self.opening) | {"close": closes}
        streak_resets = [
            np.maximum(bars[name], reset)
            for name, reset in zip(STREAK_STATE_FIELDS, self.marks)
        ]
        self.opening = [float(bars[name][-1]) for name in STATE_FIELDS]
        self.marks = [int(reset[-1]) for reset in streak_resets]

        persistence_met = [
            bars["bar_no"] - reset >= settings.persistence for reset in streak_resets
        ]
        advice = np.select(persistence_met, [LONG, SHORT], HOLD)
        macd_line = bars["long_lead"] - bars["short_lead"]
        return {
            "advice": np.where(bars["bar_no"] >= self.history_size, advice, None),
            **dict(
                zip(
                    INDICATOR_COLUMNS,
                    (macd_line, macd_line - bars["hist"], bars["hist"]),
                )
            ),
        }


def parse_settings(params: Column) -> Column:
    """Parse the settings from a request's JSON ``params``; null if any is missing or invalid."""

    def validate_settings(parsed: Column) -> Column:
        fields = {name: parsed[name] for name in ("short", "long", "signal")}
        fields |= {
            name: parsed["thresholds"][name] for name in ("down", "up", "persistence")
        }
        is_valid = fields["down"].isNotNull() & fields["up"].isNotNull()
        for field_name in ("short", "long", "signal", "persistence"):
            is_valid &= fields[field_name] >= 1
        return when(
            is_valid, struct(*[value.alias(name) for name, value in fields.items()])
        )

    return transform(array(decode(params, _PARAMS_SCHEMA)), validate_settings)[0]


def with_macd(bars: DataFrame, series: Series) -> DataFrame:
    """Add ``ema_short``, ``ema_long``, ``macd``, ``signal`` and ``hist`` to each bar.

    ``bars`` must have ``close`` and a ``settings`` struct. Columns other than candle values must be
    constant within a series. Bars are deduplicated, and may already be packed into a ``rows`` array.
    """
    return _unpack_bars(_pack_with_initial_states(bars, series), series).drop(
        *STREAK_STATE_FIELDS
    )


def with_macd_advice(bars: DataFrame, series: Series) -> DataFrame:
    """Add the :func:`with_macd` columns and ``advice`` based on the histogram.

    Advice is long or short once the histogram has stayed beyond a threshold for ``persistence``
    bars. It is null before bar ``history_size``, though those bars count towards a streak.
    """
    blocks = _pack_with_initial_states(bars, series)
    bar_no = col("bar_no")
    reset_folds = {
        f"earlier_{field}": folds.highest(f"ending.{field}").before()
        for field in STREAK_STATE_FIELDS
    }
    if series.long is None:
        blocks = blocks.withColumns(dict.fromkeys(reset_folds, lit(None).cast("long")))
    else:
        final_state = element_at(_compute_readings(col("carried")), -1).alias("ending")
        final_states = blocks.filter(series.long).select(
            *series.keys, series.block, final_state
        )
        prior_resets = (
            series.across_blocks().running(final_states, **reset_folds).drop("ending")
        )
        blocks = series.attach(blocks, materialize(prior_resets))
    persistence_met = [
        bar_no - col(field) >= col("settings.persistence")
        for field in STREAK_STATE_FIELDS
    ]
    return (
        _unpack_bars(blocks, series)
        .withColumns(
            {
                field: greatest(field, f"earlier_{field}")
                for field in STREAK_STATE_FIELDS
            }
        )
        .withColumn(
            "advice",
            when(
                bar_no >= col("history_size"), advice_from_conditions(*persistence_met)
            ),
        )
        .drop(*[f"earlier_{field}" for field in STREAK_STATE_FIELDS])
    )


def deviation_from_ema(
    deltas: np.ndarray, span: np.ndarray | int, initial_deviation: float = 0.0
) -> np.ndarray:
    """Return a value minus its EMA after each of ``deltas``, starting from ``initial_deviation``."""
    decay = _ema_decay(span)
    increments = decay * deltas
    increments[..., :1] += decay * initial_deviation
    return compute_decayed_sums(increments, decay)


def propagate_block_states(
    summaries: np.ndarray, settings: MacdSettings, state: InitialState
) -> list[InitialState]:
    """Return each block's initial state, given its first close and its standalone final state.

    The ``transition`` matrix advances the two EMA deviations and the histogram by one bar with no
    price change. The price gap between consecutive blocks is in neither block's summary, so it is
    added to both deviations.
    """
    short, long, signal = map(
        _ema_decay, (settings.short, settings.long, settings.signal)
    )
    transition = np.array(
        [
            [short, 0, 0],
            [0, long, 0],
            [signal * (1 - short), signal * (long - 1), signal],
        ]
    )
    initial_states = []
    for first_close, bar_count, close, *deviations in summaries.tolist():
        initial_states.append(state)
        if state:
            prev_bar_count, prev_close, *prev_deviations = state
            price_gap = first_close - prev_close
            carryover = np.add(prev_deviations, [price_gap, price_gap, 0])
            deviations = (
                deviations
                + np.linalg.matrix_power(transition, int(bar_count)) @ carryover
            ).tolist()
            bar_count += prev_bar_count
        state = [bar_count, close, *deviations]
    return initial_states


def _pack_with_initial_states(bars: DataFrame, series: Series) -> DataFrame:
    """Pack bars into blocks and add each block's initial state as ``carried``."""
    value_columns = [name for name in CANDLE_VALUE_COLUMNS if name in bars.columns]
    blocks = bars if "rows" in bars.columns else series.pack(bars, value_columns)
    if series.long is None:
        return blocks.withColumn("carried", _null_initial_state())
    return series.attach(
        blocks, materialize(_block_initial_states(blocks.filter(series.long), series))
    )


def _unpack_bars(blocks: DataFrame, series: Series) -> DataFrame:
    macd = col("long_lead") - col("short_lead")
    indicators = {
        "ema_short": col("close") - col("short_lead"),
        "ema_long": col("close") - col("long_lead"),
        "macd": macd,
        "signal": macd - col("hist"),
    }
    with_readings = blocks.withColumn(
        "readings", _compute_readings(col("carried"))
    ).drop("carried")
    bars = unpack(with_readings, "readings").withColumns(indicators)
    return bars if series.tasks else bars.drop(series.block)


def _null_initial_state() -> Column:
    return lit(None).cast("array<double>")


def _compute_readings(initial_state: Column) -> Column:
    @arrow_udf(_READINGS_SCHEMA)
    def advance(
        closes: pa.Array, settings: pa.Array, initial_states: pa.Array
    ) -> pa.Array:
        parsed_settings = [MacdSettings(**values) for values in settings.to_pylist()]
        return build_list_array(
            list(
                map(
                    _advance,
                    split_lists(closes),
                    parsed_settings,
                    initial_states.to_pylist(),
                )
            )
        )

    return advance("rows.close", "settings", initial_state)


def _block_initial_states(blocks: DataFrame, series: Series) -> DataFrame:
    """Derive each block's initial state from the final states of blocks computed in isolation."""

    @arrow_udf("array<array<double>>")
    def propagate_states(summaries: pa.Array, settings: pa.Array) -> pa.Array:
        parsed_settings = [MacdSettings(**values) for values in settings.to_pylist()]
        series_summaries = split_lists(summaries, ["first_close", *STATE_FIELDS])
        states = [
            propagate_block_states(*args, None)
            for args in zip(series_summaries, parsed_settings)
        ]
        return pa.array(states, pa.list_(pa.list_(pa.float64())))

    summary = struct(
        col(series.block).alias("block"),
        col("rows")[0]["close"].alias("first_close"),
        element_at("rows", -1)["close"].alias("close"),
        "ending.*",
    )
    initial_states = arrays_zip(
        col("summaries.block"), propagate_states("summaries", "settings")
    )
    return (
        blocks.withColumn(
            "ending", element_at(_compute_readings(_null_initial_state()), -1)
        )
        .select(*series.keys, "settings", summary.alias("summary"))
        .groupBy(*series.keys, "settings")
        .agg(sort_array(collect_list("summary")).alias("summaries"))
        .select(*series.keys, inline(initial_states).alias(series.block, "carried"))
    )


def _ema_decay(span: np.ndarray | int) -> np.ndarray | float:
    return 1 - 2 / (span + 1)


def _advance(
    closes: np.ndarray, settings: MacdSettings, state: InitialState
) -> dict[str, np.ndarray]:
    """Compute the indicator state after each close. Streak fields cover only the current block."""
    bar_count, prev_close, short_deviation, long_deviation, hist = state or (
        0,
        closes[0],
        0.0,
        0.0,
        0.0,
    )
    bar_no = int(bar_count) + np.arange(1, len(closes) + 1)
    deltas = np.diff(closes, prepend=prev_close)
    short_deviations = deviation_from_ema(deltas, settings.short, short_deviation)
    long_deviations = deviation_from_ema(deltas, settings.long, long_deviation)
    macd_deltas = np.diff(
        long_deviations - short_deviations, prepend=long_deviation - short_deviation
    )
    hists = deviation_from_ema(macd_deltas, settings.signal, hist)
    return {
        "bar_no": bar_no,
        "short_lead": short_deviations,
        "long_lead": long_deviations,
        "hist": hists,
        "last_not_above": np.maximum.accumulate(
            np.where(hists > settings.up, 0, bar_no)
        ),
        "last_not_below": np.maximum.accumulate(
            np.where(hists < settings.down, 0, bar_no)
        ),
    }
