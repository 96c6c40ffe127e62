"""MACD parameter tuning for every market.

Each block of closes is packed into one array, and all settings are scored against it at once, so
the data is never duplicated per setting. A block of a long series depends on earlier blocks in two
ways. The EMAs are linear, so their initial state can be derived from one summary per earlier block.
The opening position is either cash or the asset, so the block is scored for both, and a small
window over the blocks then selects the one that applies.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    arrow_udf,
    asc,
    col,
    collect_list,
    date_from_unix_date,
    exp,
    flatten,
    inline,
    isnotnull,
    lag,
    last,
    last_day,
    lit,
    nullifzero,
    sort_array,
    struct,
    unix_date,
    when,
)

from tickloom.functions.arrays import build_list_array, split_lists
from tickloom.functions.partitions import spread
from tickloom.functions.times import month_end
from tickloom.operators.macd import (
    STATE_FIELDS,
    MacdSettings,
    propagate_block_states,
    deviation_from_ema,
)
from tickloom.operators.ranking import top_n_per_group
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize

Spans = tuple[int, int, int]

SPAN_COLUMNS = ("short", "long", "signal")
DEFAULT_GRID: tuple[Spans, ...] = tuple(product((5, 10, 15), (21, 42), (5, 9)))

# Settings are scored in batches that fit into an array of this size.
_MAX_ARRAY_SIZE = 2**17

# Growth is compared at this precision, so that floating-point noise never decides the best setting.
_DECIMALS = 9

_OUTCOMES_SCHEMA = """array<struct<
    short int, long int, signal int, period int, final_stance bigint,
    trades_from_cash bigint, gain_from_cash double,
    trades_from_asset bigint, gain_from_asset double>>"""


@dataclass(frozen=True)
class TradingRule:
    """Start with 1 in cash, and buy or sell in full when the histogram exits a band around zero."""

    history_size: int = 200
    band_percent: float = 0.025
    keep: float = 0.997

    def stances(
        self, closes: np.ndarray, hist: np.ndarray, bar_offset: int
    ) -> np.ndarray:
        """Return the latest signal in the block per setting and close: 1 buy, -1 sell, 0 none."""
        bar_no = bar_offset + np.arange(1, len(closes) + 1)
        eligible_bar_no = np.where(bar_no >= self.history_size, bar_no, 0)
        band = closes * (self.band_percent / 100)
        last_buy = np.maximum.accumulate(eligible_bar_no * (hist > band), axis=1)
        last_sell = np.maximum.accumulate(eligible_bar_no * (hist < -band), axis=1)
        return np.sign(last_buy - last_sell)


@dataclass(frozen=True)
class SearchSpace:
    """Candidate settings for hill climbing. A move changes the short or long span by one step."""

    shorts: range = range(2, 21, 2)
    longs: range = range(5, 62, 4)
    start: Spans = (MacdSettings.short, MacdSettings.long, MacdSettings.signal)

    def settings(self) -> list[Spans]:
        """Return all valid settings in ascending order of spans."""
        combinations = product(self.shorts, self.longs, self.start[2:])
        return [spans for spans in combinations if spans[0] < spans[1]]

    def climb(self, scores: dict[Spans, float]) -> tuple[Spans, int]:
        """Hill-climb from ``start``, and return the local optimum and the number of moves."""
        current, moves = self.start, 0
        while True:
            short, long, signal = current
            neighbours = [
                (short + sign * self.shorts.step, long, signal) for sign in (-1, 1)
            ]
            neighbours += [
                (short, long + sign * self.longs.step, signal) for sign in (-1, 1)
            ]
            candidates = [current, *sorted(scores.keys() & neighbours)]
            best = max(candidates, key=lambda spans: round(scores[spans], _DECIMALS))
            if best == current:
                return current, moves
            current, moves = best, moves + 1


def grid_search(
    closes: DataFrame,
    series: Series,
    grid: Sequence[Spans] = DEFAULT_GRID,
    rule: TradingRule = TradingRule(),
) -> DataFrame:
    """Return the number of ``trades`` and the final ``growth`` for each series and setting."""
    scored = _simulate_trades(closes, series, grid, rule, period=lit(0))
    return scored.select(
        *series.keys, *SPAN_COLUMNS, "trades", exp("gain").alias("growth")
    )


def walk_forward(
    closes: DataFrame,
    series: Series,
    grid: Sequence[Spans] = DEFAULT_GRID,
    rule: TradingRule = TradingRule(),
) -> DataFrame:
    """For each month, evaluate the setting that had the best growth in the previous month.

    Every setting trades continuously over the whole series; no state resets between months.
    """
    window = Window.partitionBy(*series.keys, *SPAN_COLUMNS).orderBy("month_end")
    is_consecutive = lag("month_end").over(window) == last_day(
        add_months("month_end", -1)
    )
    trials = (
        _simulate_trades(
            closes, series, grid, rule, period=unix_date(month_end("start"))
        )
        .withColumn("month_end", date_from_unix_date("period"))
        .withColumn("train_growth", when(is_consecutive, exp(lag("gain").over(window))))
        .filter(isnotnull("train_growth"))
    )
    rank_order = [F.round("train_growth", _DECIMALS).desc(), *map(asc, SPAN_COLUMNS)]
    return top_n_per_group(trials, [*series.keys, "month_end"], rank_order, 1).select(
        *series.keys,
        "month_end",
        *SPAN_COLUMNS,
        "train_growth",
        exp("gain").alias("test_growth"),
    )


def search(
    closes: DataFrame,
    series: Series,
    space: SearchSpace = SearchSpace(),
    rule: TradingRule = TradingRule(),
) -> DataFrame:
    """Find a locally optimal setting per series by hill climbing, and count the moves taken.

    Scoring the whole space in one pass costs less than one pass over the data per move.
    """
    grid = space.settings()

    @arrow_udf(
        "struct<short int, long int, moves int, start_growth double, growth double>"
    )
    def hill_climb(gains: pa.Array) -> pa.Array:
        results = []
        for scores in (dict(zip(grid, row.tolist())) for row in split_lists(gains)):
            best, moves = space.climb(scores)
            start_growth = math.exp(scores[space.start])
            best_growth = math.exp(scores[best])
            results.append(
                dict(
                    zip(SPAN_COLUMNS[:2], best),
                    moves=moves,
                    start_growth=start_growth,
                    growth=best_growth,
                )
            )
        return pa.array(results)

    gains_in_grid_order = sort_array(collect_list(struct(*SPAN_COLUMNS, "gain")))[
        "gain"
    ]
    return (
        _simulate_trades(closes, series, grid, rule, period=lit(0))
        .groupBy(*series.keys)
        .agg(gains_in_grid_order.alias("gains"))
        .withColumn("end", hill_climb("gains"))
        .select(*series.keys, "end.*")
    )


def _simulate_trades(
    closes: DataFrame,
    series: Series,
    grid: Sequence[Spans],
    rule: TradingRule,
    period: Column,
) -> DataFrame:
    """Compute ``trades`` and log ``gain`` per series, setting and ``period`` (non-decreasing)."""

    @arrow_udf(_OUTCOMES_SCHEMA)
    def simulate_blocks(rows: pa.Array, initial_states: pa.Array) -> pa.Array:
        tables = []
        for block, states in zip(
            split_lists(rows, ["close", "period"]), split_lists(initial_states)
        ):
            batches = _iter_settings_batches(grid, block[:, 0], states)
            parts = [_simulate_block(rule, *batch, *block.T) for batch in batches]
            tables.append(
                {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
            )
        return build_list_array(tables)

    with_period = closes.select(*series.keys, "start", "close", period.alias("period"))
    blocks = _with_initial_states(
        series.pack(with_period, ["close", "period"]), series, grid
    )
    outcomes = spread(blocks, *series.keys, series.block).select(
        *series.keys, series.block, inline(simulate_blocks("rows", "carried"))
    )
    keys = [*series.keys, *SPAN_COLUMNS]
    metrics = ("trades", "gain")
    if series.long is None:
        from_cash = [col(f"{metric}_from_cash").alias(metric) for metric in metrics]
        return outcomes.select(*keys, "period", *from_cash)

    preceding = Window.partitionBy(*keys).orderBy(series.block)
    preceding = preceding.rangeBetween(Window.unboundedPreceding, -1)
    opening_signal = last(nullifzero("final_stance"), ignorenulls=True).over(preceding)

    def sum_for_opening_position(metric: str) -> Column:
        if_invested = when(col("stance") > 0, col(f"{metric}_from_asset"))
        return F.sum(if_invested.otherwise(col(f"{metric}_from_cash"))).alias(metric)

    with_signal = outcomes.withColumn("stance", opening_signal)
    return with_signal.groupBy(*keys, "period").agg(
        *map(sum_for_opening_position, metrics)
    )


def _with_initial_states(
    blocks: DataFrame, series: Series, grid: Sequence[Spans]
) -> DataFrame:
    """Add ``carried``: each setting's ``STATE_FIELDS`` before the block, if it is not the first."""
    if series.long is None:
        return blocks.withColumn("carried", lit(None).cast("array<double>"))

    @arrow_udf("array<double>")
    def compute_end_states(closes: pa.Array) -> pa.Array:
        return pa.array(
            [_block_end_states(grid, block).ravel() for block in split_lists(closes)]
        )

    @arrow_udf("array<array<double>>")
    def propagate_states(end_states: pa.Array) -> pa.Array:
        propagated = []
        for flat in split_lists(end_states):
            by_setting = flat.reshape(-1, len(grid), 1 + len(STATE_FIELDS)).swapaxes(
                0, 1
            )
            states = [
                propagate_block_states(summaries, MacdSettings(*spans), None)[1:]
                for summaries, spans in zip(by_setting, grid)
            ]
            propagated.append([[], *(np.ravel(block) for block in zip(*states))])
        return pa.array(propagated, pa.list_(pa.list_(pa.float64())))

    summary = struct(
        col(series.block).alias("block"),
        compute_end_states("rows.close").alias("ending"),
    )
    states = arrays_zip(
        col("summaries.block"), propagate_states(flatten("summaries.ending"))
    )
    initial_states = (
        blocks.filter(series.long)
        .select(*series.keys, summary.alias("summary"))
        .groupBy(*series.keys)
        .agg(sort_array(collect_list("summary")).alias("summaries"))
        .select(*series.keys, inline(states).alias(series.block, "carried"))
    )
    return blocks.join(
        materialize(initial_states), [*series.keys, series.block], "left"
    )


def _iter_settings_batches(
    grid: Sequence[Spans], closes: np.ndarray, initial_states: Sequence[float] = ()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield settings and their initial states for a block, batched to fit ``_MAX_ARRAY_SIZE``."""
    default_states = np.tile([0.0, closes[0], 0.0, 0.0, 0.0], len(grid))
    states = np.reshape(
        initial_states if len(initial_states) else default_states,
        (len(grid), len(STATE_FIELDS)),
    )
    batch_size = max(1, _MAX_ARRAY_SIZE // len(closes))
    for start in range(0, len(grid), batch_size):
        yield np.array(grid[start : start + batch_size]), states[
            start : start + batch_size
        ]


def _compute_readings(
    grid: np.ndarray, states: np.ndarray, closes: np.ndarray
) -> list[np.ndarray]:
    """Return the short and long EMA deviations and the histogram per setting and close."""
    prev_close = states[0, 1]
    prev_deviations = states[:, 2:4]
    prev_hist = states[:, 4:]
    spans, first_indices, span_indices = np.unique(
        grid[:, :2], return_index=True, return_inverse=True
    )
    price_deltas = np.diff(closes, prepend=prev_close)
    deviations = deviation_from_ema(
        price_deltas,
        spans[:, np.newaxis],
        prev_deviations.reshape(-1, 1)[first_indices],
    )
    short = deviations[span_indices[:, 0]]
    long = deviations[span_indices[:, 1]]
    macd_deltas = np.diff(long - short, prepend=np.diff(prev_deviations))
    return [short, long, deviation_from_ema(macd_deltas, grid[:, 2:], prev_hist)]


def _block_end_states(grid: Sequence[Spans], closes: np.ndarray) -> np.ndarray:
    """Return a block's first close and final state per setting, as if it started the series."""
    final_values = [
        np.column_stack([values[:, -1] for values in _compute_readings(*batch, closes)])
        for batch in _iter_settings_batches(grid, closes)
    ]
    shared_fields = np.tile([closes[0], len(closes), closes[-1]], (len(grid), 1))
    return np.hstack([shared_fields, np.vstack(final_values)])


def _simulate_block(
    rule: TradingRule,
    grid: np.ndarray,
    states: np.ndarray,
    closes: np.ndarray,
    periods: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute a block's trades and gain per setting and period, for both opening positions."""
    signals = rule.stances(
        closes, _compute_readings(grid, states, closes)[-1], int(states[0, 0])
    )
    log_returns = np.diff(np.log(closes / states[0, 1]), prepend=0.0)
    period_ids, period_starts = np.unique(periods.astype(np.int32), return_index=True)
    table = {
        **dict(
            zip(
                SPAN_COLUMNS,
                np.repeat(grid.astype(np.int32), len(period_ids), axis=0).T,
            )
        ),
        "period": np.tile(period_ids, len(grid)),
        "final_stance": np.repeat(signals[:, -1], len(period_ids)),
    }
    for position, starts_invested in (("cash", False), ("asset", True)):
        invested = signals >= 0 if starts_invested else signals > 0
        traded = np.diff(invested, prepend=starts_invested)
        trades = np.add.reduceat(traded, period_starts, axis=1).ravel()
        gross_gain = np.add.reduceat(
            (invested != traded) * log_returns, period_starts, axis=1
        ).ravel()
        table[f"trades_from_{position}"] = trades
        table[f"gain_from_{position}"] = gross_gain + trades * math.log(rule.keep)
    return table
