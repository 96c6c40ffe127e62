"""Ordered stateful stream processing backed by Spark's keyed state store.

Spark sends all rows for a key to one task, in no particular order. State update functions should
therefore be lightweight: they receive a few columns as arrays, update the state, and leave
expensive work to downstream tasks. Memory usage scales with the number of rows per key in a
micro-batch, which :mod:`tickloom.streaming.feeds` limits.

Passing a group and its state to Python costs milliseconds in every batch. When there are many keys
with few rows each, keys can be hashed into buckets (*pools*) that are each processed as one group.
"""

import pickle
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tickloom.functions.partitions import lookup
from tickloom.functions.times import epoch_micros, from_micros

ColumnArrays = dict[str, np.ndarray]

# Maps each column name to an array, a list, or a scalar that applies to all rows.
ColumnarTable = Mapping[str, object]

# Takes the key values, new rows and state for one key. Mutates the state and yields output tables.
StateUpdateFn = Callable[[dict, ColumnArrays, dict], Iterable[ColumnarTable]]

# Number of hash buckets. Changing it makes existing checkpoints incompatible.
POOLS = 512

_MAX_ROWS_PER_FRAME = 10_000


def apply_ordered_with_state(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: StateUpdateFn,
    output_ddl: str,
    state_ddl: str,
    pooled: bool = False,
) -> DataFrame:
    """Apply ``step`` to each key's rows, deduplicated and sorted by ``order``; return its output.

    Rows with equal ``order`` values are duplicates. Rows at or below the key's high-water mark from
    earlier batches are dropped as redeliveries. ``output_ddl`` declares the output columns that
    follow the keys, and ``state_ddl`` declares the state fields, each of which is absent until set.
    Timestamps are epoch microseconds inside ``step``. ``pooled`` produces the same rows with less
    overhead per key, but the checkpointed state cannot be read as a table.
    """
    output_schema = StructType.fromDDL(output_ddl)
    state_schema = StructType.fromDDL(f"{state_ddl}, seen_to array<bigint>")
    value_columns = [name for name in stream.columns if name not in keys]

    def process_key(
        key: tuple, rows: ColumnArrays, states: dict[tuple, tuple]
    ) -> Iterator[ColumnarTable]:
        fields = zip(state_schema.names, states.get(key, ()))
        state = {name: value for name, value in fields if value is not None}
        _deduplicate_and_sort(rows, order, list(state.get("seen_to", ())))
        if not len(rows[order[0]]):
            return
        key_values = dict(zip(keys, key))
        for table in step(key_values, rows, state):
            yield {**key_values, **table}
        state["seen_to"] = [int(rows[name][-1]) for name in order]
        states[key] = tuple(
            _to_python_scalar(state.get(name)) for name in state_schema.names
        )

    def update_key_state(
        key: tuple, chunks: Iterator, group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = {key: group_state.get} if group_state.exists else {}
        yield from _batch_output_tables(
            process_key(key, _concat_columns(chunks, value_columns), states)
        )
        group_state.update(states[key])

    def update_pool_state(
        _: tuple, chunks: Iterator, group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = pickle.loads(group_state.get[0]) if group_state.exists else {}
        key_groups = _group_by_key(
            _concat_columns(chunks, [*keys, *value_columns]), keys
        )
        yield from _batch_output_tables(
            table
            for key, rows in key_groups
            for table in process_key(key, rows, states)
        )
        group_state.update((pickle.dumps(states),))

    pool_id = pmod(xxhash64(*keys), lit(POOLS))
    micros_df = stream.withColumns(
        {name: epoch_micros(name) for name in _get_timestamp_columns(stream.schema)}
    )
    grouped = (
        micros_df.withColumn("_pool", pool_id).groupBy("_pool")
        if pooled
        else micros_df.groupBy(*keys)
    )
    timestamp_columns = _get_timestamp_columns(output_schema)
    udf_fields = [
        StructField(f.name, LongType()) if f.name in timestamp_columns else f
        for f in output_schema
    ]
    return grouped.applyInPandasWithState(
        update_pool_state if pooled else update_key_state,
        StructType([*(stream.schema[key] for key in keys), *udf_fields]).toNullable(),
        "states binary" if pooled else state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    ).withColumns({name: from_micros(name) for name in timestamp_columns})


def join_static_after_state(
    stream: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a static table to the output of a stateful operator using a shuffle hash join.

    Spark estimates the output size from the batch's input, which is empty when a watermark triggers
    the output. Without the hint, it would broadcast all those rows through the driver and join them
    in a single task.
    """
    return lookup(stream, table.hint("shuffle_hash"), keys)


def _concat_columns(
    chunks: Iterator[pd.DataFrame], column_names: Sequence[str]
) -> ColumnArrays:
    """Concatenate chunks column by column, so only one column is duplicated in memory at a time."""
    parts = {name: [] for name in column_names}
    for chunk in chunks:
        for name in column_names:
            parts[name].append(chunk[name].to_numpy(copy=True))
    return {name: np.concatenate(parts.pop(name)) for name in column_names}


def _group_by_key(
    rows: ColumnArrays, keys: Sequence[str]
) -> Iterator[tuple[tuple, ColumnArrays]]:
    """Yield each key with the non-key columns of its rows."""
    codes = np.array([pd.factorize(rows[name])[0] for name in keys], np.int32)
    sort_indices = np.lexsort(codes)
    for group_indices in np.split(
        sort_indices, np.flatnonzero(np.diff(codes[:, sort_indices]).any(axis=0)) + 1
    ):
        key = tuple(_to_python_scalar(rows[name][group_indices[0]]) for name in keys)
        yield key, {
            name: column[group_indices]
            for name, column in rows.items()
            if name not in keys
        }


def _deduplicate_and_sort(
    rows: ColumnArrays, order: Sequence[str], high_water_mark: list[int]
) -> None:
    """Sort and deduplicate ``rows`` in place, keeping only those after ``high_water_mark``."""
    sort_indices = np.lexsort([rows[name] for name in reversed(order)])
    sort_keys = np.column_stack([rows[name][sort_indices] for name in order])
    is_new = np.concatenate([[True], (sort_keys[1:] != sort_keys[:-1]).any(axis=1)])
    is_new[: bisect_right(sort_keys, high_water_mark, key=np.ndarray.tolist)] = False
    new_indices = sort_indices[is_new]
    for name in rows:
        rows[name] = rows[name][new_indices]


def _batch_output_tables(tables: Iterable[ColumnarTable]) -> Iterator[pd.DataFrame]:
    """Yield pandas DataFrames of bounded size, combining small tables to cut per-frame overhead."""
    buffered, row_counts, total_rows = [], [], 0
    for table in tables:
        buffered.append(table)
        row_counts.append(
            next(len(c) for c in table.values() if isinstance(c, np.ndarray | list))
        )
        total_rows += row_counts[-1]
        if total_rows >= _MAX_ROWS_PER_FRAME:
            yield from _to_pandas_chunks(buffered, row_counts)
            buffered, row_counts, total_rows = [], [], 0
    if total_rows:
        yield from _to_pandas_chunks(buffered, row_counts)


def _to_pandas_chunks(
    tables: list[ColumnarTable], row_counts: list[int]
) -> Iterator[pd.DataFrame]:
    def concat_parts(parts: list) -> np.ndarray | list:
        if isinstance(parts[0], np.ndarray):
            return np.concatenate(parts)
        if isinstance(parts[0], list):
            return [value for part in parts for value in part]
        return pd.Series(parts).to_numpy().repeat(row_counts)

    columns = {
        name: concat_parts([table[name] for table in tables]) for name in tables[0]
    }
    pdf = pd.DataFrame(columns, copy=False)
    for offset in range(0, len(pdf), _MAX_ROWS_PER_FRAME):
        yield pdf[offset : offset + _MAX_ROWS_PER_FRAME]


def _to_python_scalar(value: object) -> object:
    return value.item() if isinstance(value, np.generic) else value


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampNTZType()]
