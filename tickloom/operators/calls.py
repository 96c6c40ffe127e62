"""Decode, score and replay logged calls to a strategy service."""

import copy
import json
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    forall,
    isnull,
    lit,
    rtrim,
    size,
    struct,
    substr,
    to_json,
    try_element_at,
    when,
)

from tickloom.functions.arrays import split_lists
from tickloom.functions.columns import prevent_inlining, null_unless
from tickloom.functions.json_text import decode, has_no_nulls
from tickloom.operators.requests import is_accepted
from tickloom.operators.series import LOOKBACK_ROW_COLUMN, Series
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS
from tickloom.strategies import UNLIMITED, StrategyRegistry
from tickloom.strategies.base import Advice, to_advice_sequence, split_advice

_ANSWER_TYPE = pa.struct([("advice", pa.string()), ("extras", pa.string())])
_REPLY_TYPE = pa.struct(
    [
        ("form", pa.string()),
        ("advice", pa.string()),
        ("extra_keys", pa.list_(pa.string())),
        ("extras", pa.string()),
    ]
)


def encode_window(matrix: Column) -> Column:
    """Serialize a window as the top-level JSON array of arrays that a strategy service expects."""
    return to_json(matrix)


def decode_window(body: Column) -> Column:
    """Parse a call body into a window, or null unless it is a JSON array of six-number arrays."""

    def is_candle(row: Column) -> Column:
        return has_no_nulls(row) & (size(row) == len(CANDLE_VALUE_COLUMNS))

    return null_unless(
        decode(body, "array<array<double>>"), lambda rows: forall(rows, is_candle)
    )


def validate_calls(calls: DataFrame, registry: StrategyRegistry) -> DataFrame:
    """Add each call's decoded ``window`` and a ``status`` indicating whether it can be scored."""
    size_entries = [
        lit(item) for name in registry for item in (name, registry[name].window_size)
    ]
    required_size = try_element_at(
        create_map(*size_entries).cast("map<string, int>"), col("strategy")
    )
    status = (
        when(required_size.isNull(), "unknown_strategy")
        .when(isnull("window"), "bad_body")
        .when(size("window") < required_size, "too_short")
        .otherwise("ok")
    )
    decoded = calls.withColumn("window", prevent_inlining(decode_window(col("body"))))
    return decoded.withColumn("status", status)


def score_calls(calls: DataFrame, registry: StrategyRegistry) -> DataFrame:
    """Score each row's ``body`` with its ``strategy``. Oversized windows are not truncated.

    Adds ``status`` and, where it is ``ok``, ``window_rows``, ``advice`` and ``answer``: the
    JSON response that a service would return, including the strategy's extra keys.
    """

    @arrow_udf("struct<advice string, extras string>")
    def score(strategy_names: pa.Array, flat_windows: pa.Array) -> pa.Array:
        windows = _to_window_arrays(flat_windows)
        indices_by_group: dict[tuple[str, int], list[int]] = {}
        for index, (name, window) in enumerate(
            zip(strategy_names.to_pylist(), windows)
        ):
            if len(window):
                indices_by_group.setdefault((name, len(window)), []).append(index)
        results: list[Advice] = [None] * len(windows)
        for (name, _), indices in indices_by_group.items():
            batch = np.stack([windows[index] for index in indices])
            batch_results = to_advice_sequence(registry[name].advise_many(batch))
            for index, result in zip(indices, batch_results, strict=True):
                results[index] = result
        return pa.array([split_advice(result) for result in results], _ANSWER_TYPE)

    window = when(is_accepted(), col("window"))
    return (
        validate_calls(calls, registry)
        .withColumn("scored", score("strategy", flatten(window)))
        .select(
            *calls.columns,
            "status",
            array_size(window).alias("window_rows"),
            "scored.*",
        )
        .withColumn("answer", when(is_accepted(), _answer_json()))
        .drop("extras")
    )


def replay_calls(calls: DataFrame, registry: StrategyRegistry) -> DataFrame:
    """Replay deduplicated calls in arrival order, as if each strategy had a single instance.

    Invalid calls never reach the instance. Calls are streamed in sorted order, so they are never
    all held in memory. A long log is split into blocks, and each block's instance rebuilds its
    state by first replaying the preceding ``memory`` calls. Every strategy must declare ``memory``;
    only ``UNLIMITED`` forces its entire log through a single task.
    """
    if undeclared := [
        name for name, strategy in registry.items() if strategy.memory is None
    ]:
        raise ValueError(
            f"a replay needs the memory of {', '.join(undeclared)}, even if UNLIMITED"
        )
    series = Series.measure(calls, ["strategy"], "called_at", "call_id")
    lookbacks = {
        name: s.memory for name, s in registry.items() if s.memory != UNLIMITED
    }
    if series.long is not None:
        series = replace(
            series, long=series.long & col("strategy").isin(list(lookbacks))
        )
    instance_key = ["strategy", series.block]
    passthrough_cols = [
        "call_id",
        "strategy",
        "called_at",
        "status",
        LOOKBACK_ROW_COLUMN,
    ]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, instance = None, None
        for batch in batches:
            keys = zip(*[batch[name].to_pylist() for name in instance_key])
            results = []
            for key, window in zip(keys, _to_window_arrays(batch["window"])):
                if key != current_key:
                    current_key = key
                    instance = copy.deepcopy(registry[key[0]])
                results.append(split_advice(instance.advice(window.copy())))
            yield batch.select(passthrough_cols).append_column(
                "scored", pa.array(results, _ANSWER_TYPE)
            )

    deduplicated = calls.select("call_id", "strategy", "called_at", "body").distinct()
    validated = validate_calls(deduplicated, registry).drop("body")
    accepted = validated.filter(is_accepted()).withColumn("window", flatten("window"))
    with_lookback = series.with_neighbours(
        accepted, before=max(lookbacks.values(), default=0)
    )
    schema = f"{with_lookback.select(passthrough_cols).schema.toDDL()}, scored struct<advice string, extras string>"
    scored = (
        with_lookback.repartition(*instance_key)
        .sortWithinPartitions(*instance_key, *series.order)
        .mapInArrow(replay_partition, schema)
        .filter(isnull(LOOKBACK_ROW_COLUMN))
        .select(*passthrough_cols, "scored.*")
        .drop(LOOKBACK_ROW_COLUMN)
    )
    rejected = validated.filter(~is_accepted()).drop("window")
    return scored.unionByName(rejected, allowMissingColumns=True)


def normalize_replies(calls: DataFrame) -> DataFrame:
    """Normalize each call's logged ``reply`` into ``form``, ``advice`` and extra keys.

    Replies have no fixed schema. Spark's JSON parsers reject duplicate nested keys or rewrite
    numbers, so this uses Python's parser, once per distinct reply in a batch.
    """

    @arrow_udf(
        "struct<form string, advice string, extra_keys array<string>, extras string>"
    )
    def normalize(replies: pa.Array) -> pa.Array:
        encoded = replies.fill_null("").dictionary_encode()
        normalized = [
            _normalize_reply(reply) for reply in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, _REPLY_TYPE).take(encoded.indices)

    deduplicated = calls.select("call_id", "reply").distinct()
    return deduplicated.withColumn("normal", normalize("reply")).select(
        "call_id", "normal.*"
    )


def _to_window_arrays(flat_windows: pa.Array) -> list[np.ndarray]:
    return [
        flat.reshape(-1, len(CANDLE_VALUE_COLUMNS))
        for flat in split_lists(flat_windows)
    ]


def _answer_json() -> Column:
    """Merge ``advice`` and the fields of ``extras`` into a single JSON object."""
    advice_json = to_json(struct("advice"), {"ignoreNullFields": "false"})
    merged = concat(rtrim(advice_json, lit("}")), lit(","), substr("extras", lit(2)))
    return coalesce(merged, advice_json)


def _normalize_reply(
    reply: str,
) -> tuple[str, str | None, list[str] | None, str | None]:
    invalid = ("invalid", None, None, None)
    try:
        parsed = json.loads(reply, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return invalid
    if not isinstance(parsed, str | dict):
        return invalid
    advice, extras = split_advice(parsed)
    extra_keys = sorted(parsed.keys() - {"advice"}) if isinstance(parsed, dict) else []
    form = "record" if isinstance(parsed, dict) else "word"
    return (
        form,
        advice and _sanitize_surrogates(advice),
        [_sanitize_surrogates(key) for key in extra_keys],
        extras or "{}",
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON can encode but a UTF-8 column cannot store."""
    return text.encode(errors="replace").decode()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
