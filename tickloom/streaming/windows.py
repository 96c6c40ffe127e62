"""Trailing candle windows and strategy evaluation on a stream.

The keyed state for each series holds its candle count and most recent candles. The stateful step
only filters candles and splits them into overlapping blocks, as in a backtest. The blocks are then
repartitioned across tasks, which expand or score their windows.

A live strategy cannot retract input it has already processed, so out-of-order candles are dropped:
a candle must start later than every previously accepted candle in its series.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.partitions import lookup
from tickloom.functions.times import from_micros
from tickloom.operators.advice import score_blocks, adviser_key, state_after_block
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import run_concurrently
from tickloom.strategies import Strategy, StrategyRegistry
from tickloom.streaming.state import (
    ColumnArrays,
    StateUpdateFn,
    apply_ordered_with_state,
    join_static_after_state,
)

BLOCK_CANDLES = 2_048

# State schema for a series. ``buffer`` holds its most recent candles, oldest first.
BUFFER_FIELDS = """
    kept bigint, dropped bigint, last_start bigint, buffer array<array<double>>, memory binary"""

_BLOCKS_SCHEMA = (
    "skipped bigint, borrowed bigint, memory binary, start array<bigint>, "
    + ", ".join(f"{name} array<double>" for name in CANDLE_VALUE_COLUMNS)
)
_SHARED_KEY = ""


def build_full_windows(
    candles: DataFrame, keys: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Return each accepted candle that ends a full window, with its ``matrix``, oldest row first."""

    def emit_blocks(_: dict, rows: ColumnArrays, state: dict) -> Iterator[dict]:
        return (block for block, _ in _iter_blocks(rows, state, size))

    def build_window(candle: Column, index: Column) -> Column:
        matrix = F.slice("matrix", index - size + 2, size).alias("matrix")
        should_emit = index >= greatest("borrowed", lit(size - 1))
        return when(should_emit, struct(candle["start"].alias("start"), matrix))

    matrix = transform(
        "rows", lambda candle: array(*(candle[n] for n in CANDLE_VALUE_COLUMNS))
    )
    blocks = _build_packed_blocks(candles, keys, order, emit_blocks).repartition(
        *keys, "skipped"
    )
    windows = array_compact(transform("rows", build_window))
    return blocks.withColumn("matrix", matrix).select(*keys, inline(windows))


def apply_strategies(
    candles: DataFrame,
    advisers: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    registry: StrategyRegistry,
) -> DataFrame:
    """Return each adviser's advice for every accepted candle, in the ``score_blocks`` format.

    ``advisers`` is a static table with the ``keys``, ``strategy``, ``history_size`` and optionally
    ``params``. Stateless strategies with a fixed window share one buffer per series. Configurable
    and stateful strategies each get their own state, so their cost does not affect the others.
    """
    spark = candles.sparkSession
    isolated_strategies = sorted({*registry.configurable, *registry.remembering})
    max_shared_window = max(
        (
            registry[name].window_size
            for name in registry
            if name not in isolated_strategies
        ),
        default=1,
    )
    adviser_json = to_json(adviser_key(advisers), {"ignoreNullFields": "false"})
    state_owner = when(
        col("strategy").isin(isolated_strategies), adviser_json
    ).otherwise(_SHARED_KEY)
    advisers_with_owner = advisers.withColumn("owner", state_owner)
    state_keys = [*keys, "owner"]
    advisers, state_owners = run_concurrently(
        spark,
        partial(materialize, advisers_with_owner),
        partial(materialize, advisers_with_owner.select(state_keys).distinct()),
    )

    def emit_blocks(key: dict, rows: ColumnArrays, state: dict) -> Iterator[dict]:
        if key["owner"] == _SHARED_KEY:
            return (
                block for block, _ in _iter_blocks(rows, state, max_shared_window - 1)
            )
        adviser = json.loads(key["owner"])
        return _iter_strategy_blocks(
            rows, state, registry.for_adviser(adviser), adviser["history_size"]
        )

    blocks = _build_packed_blocks(
        lookup(candles, state_owners, keys), state_keys, order, emit_blocks, pooled=True
    )
    adviser_blocks = join_static_after_state(blocks, advisers, state_keys).drop("owner")
    repartitioned_blocks = adviser_blocks.repartition(
        *advisers.drop("owner").columns, "skipped"
    )
    return score_blocks(repartitioned_blocks, registry)


def apply_single_strategy(
    candles: DataFrame, keys: Sequence[str], order: Sequence[str], strategy: Strategy
) -> DataFrame:
    """Like :func:`apply_strategies`, but apply one strategy to every series in the stream."""
    blocks = _build_packed_blocks(
        candles, keys, order, lambda _, *args: _iter_strategy_blocks(*args, strategy, 0)
    )
    adviser_blocks = blocks.withColumns(
        {"strategy": lit("only"), "history_size": lit(0)}
    )
    return score_blocks(
        adviser_blocks.repartition(*keys, "skipped"), StrategyRegistry(only=strategy)
    )


def _build_packed_blocks(
    candles: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: StateUpdateFn,
    pooled: bool = False,
) -> DataFrame:
    """Apply ``step`` to the candles and return its blocks in the ``Series.pack`` format."""
    projected_df = candles.select(
        *dict.fromkeys([*keys, *order, "start", *CANDLE_VALUE_COLUMNS])
    )
    return (
        apply_ordered_with_state(
            projected_df, keys, order, step, _BLOCKS_SCHEMA, BUFFER_FIELDS, pooled
        )
        .withColumn("start", transform("start", from_micros))
        .withColumn("rows", arrays_zip("start", *CANDLE_VALUE_COLUMNS))
        .drop("start", *CANDLE_VALUE_COLUMNS)
    )


def _iter_strategy_blocks(
    rows: ColumnArrays, state: dict, strategy: Strategy, history_size: int
) -> Iterator[dict]:
    """Yield the blocks for one strategy, each with the strategy's state at the start of it."""
    for block, candles in _iter_blocks(rows, state, strategy.window_size - 1):
        yield block | {"memory": state.get("memory")}
        if strategy.memory:
            num_unscored = max(block["borrowed"], history_size - block["skipped"] - 1)
            state["memory"] = state_after_block(
                strategy, state.get("memory"), candles, num_unscored
            )


def _iter_blocks(
    rows: ColumnArrays, state: dict, lookback: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Drop out-of-order candles and split the rest into blocks, each prefixed with its lookback.

    Updates ``state`` in place and yields each block as both a single-row table and a matrix.
    """
    incoming_starts = rows["start"]
    prior_count = state.get("kept", 0)
    running_max_start = np.maximum.accumulate(
        np.r_[state.get("last_start", incoming_starts[0] - 1), incoming_starts]
    )
    is_in_order = incoming_starts > running_max_start[:-1]
    buffer = np.reshape(state.get("buffer", ()), (-1, len(CANDLE_VALUE_COLUMNS)))
    matrix = np.vstack(
        [
            buffer,
            np.column_stack([rows[name][is_in_order] for name in CANDLE_VALUE_COLUMNS]),
        ]
    )
    starts = np.r_[
        np.full(len(buffer), running_max_start[0]), incoming_starts[is_in_order]
    ]
    state.update(
        kept=prior_count + is_in_order.sum(),
        dropped=state.get("dropped", 0) + (~is_in_order).sum(),
        last_start=running_max_start[-1],
        buffer=matrix[max(len(matrix) - lookback, 0) :].tolist(),
    )

    block_size = max(BLOCK_CANDLES, lookback)
    for block_start in range(len(buffer), len(matrix), block_size):
        lookback_start = max(block_start - lookback, 0)
        candles = matrix[lookback_start : block_start + block_size]
        block = {
            "skipped": prior_count - len(buffer) + lookback_start,
            "borrowed": block_start - lookback_start,
            "memory": None,
            "start": [starts[lookback_start : block_start + block_size]],
        }
        yield block | {
            name: [column] for name, column in zip(CANDLE_VALUE_COLUMNS, candles.T)
        }, candles
