"""Tests for user-defined strategies in backtests, on exported windows and on logged calls."""

import copy
import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows, at, load_rows, run, run_sql
from tests.raw_answers import try_parse_json
from tickloom.operators import calls
from tickloom.plans import signals
from tickloom.plans.candles_sql import HOURLY_BARS
from tickloom.strategies import (
    UNLIMITED,
    Confirmed,
    Momentum,
    Strategy,
    StrategyRegistry,
    default_registry,
)

WINDOW_SIZES = {"dummy": 5, "momentum": 10, "breakout": 20}


class MutatingEchoStrategy(Strategy):
    """Returns a copy of its input window and overwrites the original in place."""

    window_size = 2

    def advice(self, window):
        response = {
            "advice": "long",
            "seen": window.copy(),
            "last": np.float64(window[-1, 3]),
        }
        window[:] = -1
        return response


class InvalidAdviceStrategy(Strategy):
    window_size = 1

    def advice(self, window):
        return {"action": "long"}


class StatefulStrategy(Strategy):
    """Returns a running count of its calls, so its state depends on the full history."""

    window_size = 1
    memory = UNLIMITED

    def __init__(self):
        self.calls = 0

    def advice(self, window):
        self.calls += 1
        return str(self.calls)


class LaggedCloseStrategy(Strategy):
    """Reports the lagged close price, using the lag from the request parameters."""

    def __init__(self, lag=0):
        self.window_size = lag + 1

    def configure(self, params):
        return LaggedCloseStrategy(params["lag"])

    def advice(self, window):
        return {
            "advice": "hold",
            "old.close": window[0, 3],
            "rows": len(window),
            "note": "text",
        }


def reference_advice(strategy_name: str, rows: list[list[float]]) -> str:
    close = rows[-1][3]
    if strategy_name == "dummy":
        return ("hold", "long", "short")[math.ceil(round(sum(map(sum, rows)), 6)) % 3]
    upper = (
        rows[0][3] if strategy_name == "momentum" else max(row[1] for row in rows[:-1])
    )
    lower = (
        rows[0][3] if strategy_name == "momentum" else min(row[2] for row in rows[:-1])
    )
    return "long" if close > upper else "short" if close < lower else "hold"


def expected_call_status(call: dict) -> str:
    def is_candle(row: object) -> bool:
        return (
            isinstance(row, list)
            and [type(v) in (int, float) for v in row] == [True] * 6
        )

    rows = try_parse_json(call["body"])
    if call["strategy"] not in WINDOW_SIZES:
        return "unknown_strategy"
    if not isinstance(rows, list) or not all(map(is_candle, rows)):
        return "bad_body"
    return "too_short" if len(rows) < WINDOW_SIZES[call["strategy"]] else "ok"


def load_distinct_calls(data_dir: str) -> list[dict]:
    calls_by_id = {
        call["call_id"]: call for call in load_rows(data_dir, "advice_calls")
    }
    return sorted(
        calls_by_id.values(), key=lambda call: (call["called_at"], call["call_id"])
    )


@pytest.fixture(params=["sample", "odd"])
def calls_dir(request, sample_dir, tables) -> str:
    # Synthetic request bodies and replies, deliberately malformed.
    valid_body = json.dumps([[-1, 2.5, 0, 1e-7, 1, 3]] * 5)
    bodies = [
        valid_body,
        valid_body + '],"x":[1',
        valid_body[:-1],
        "[]",
        "[[]]",
        "[null]",
        f'{{"data": {valid_body}}}',
        None,
    ]
    invalid_numbers = ('"2.5"', "true", "null", "NaN", "[2]", "2,2")
    bodies += [valid_body.replace("2.5", token, 1) for token in invalid_numbers]
    replies = [
        '"Long "',
        '""',
        "long",
        "1",
        "null",
        "[]",
        "{}",
        None,
        '{"advice": "a"} x',
    ]
    replies += [
        '{"advice": 1, "b": null}',
        '{"Advice": "x", "é": 1, "z": {"k": 1, "k": [2]}}',
    ]
    replies += [
        '{"advice": "a", "n": 1, "advice": "b", "n": 2}',
        '{"n": NaN}',
        "{'advice': 'a'}",
    ]
    payloads = zip(bodies, replies, strict=True)
    rows = [
        (n, 1, "dummy", at(0), body, reply) for n, (body, reply) in enumerate(payloads)
    ]
    edge_case_rows = [*rows, rows[0], (99, None, "Dummy", at(0), None, None)]
    return (
        sample_dir
        if request.param == "sample"
        else tables.fill(advice_calls=edge_case_rows)
    )


def test_replay_requires_declared_strategy_memory(tables):
    with pytest.raises(ValueError, match="memory of mute"):
        calls.replay_calls(
            tables.frame("advice_calls", []),
            StrategyRegistry(mute=InvalidAdviceStrategy()),
        )


def test_window_size_must_be_positive():
    with pytest.raises(ValueError, match="window_size"):
        StrategyRegistry(none=Momentum(0))


def test_exported_windows_round_trip_and_can_be_scored(spark, sample_dir, cut_series):
    sql = f"""
        SELECT exchange, asset, currency, start,
               list([open, high, low, close, volume, trades]) OVER (
                   PARTITION BY exchange, asset, currency ORDER BY start ROWS 4 PRECEDING) AS matrix
        FROM ({HOURLY_BARS}) QUALIFY len(matrix) = 5"""
    cut_series(50)
    windows = signals.candle_windows(spark, sample_dir)
    assert_rows(windows.drop("payload"), run_sql(sample_dir, sql)[1])

    calls_df = windows.withColumns({"strategy": lit("dummy"), "body": col("payload")})
    for row in calls.score_calls(calls_df, default_registry()).collect():
        assert json.loads(row.payload) == row.matrix
        assert row.advice == reference_advice("dummy", row.matrix)


def test_logged_calls_are_scored(spark, calls_dir, out_dir):
    expected = []
    for call in load_distinct_calls(calls_dir):
        status = expected_call_status(call)
        rows = try_parse_json(call["body"])
        scored = (
            (len(rows), reference_advice(call["strategy"], rows))
            if status == "ok"
            else (None, None)
        )
        expected.append((call["call_id"], status, *scored))
    assert_rows(signals.advice_calls_score(spark, calls_dir, out_dir), expected)
    for row in spark.read.parquet(f"{out_dir}/calls/status=ok").collect():
        assert json.loads(row.answer) == {"advice": row.advice}


def test_response_preserves_extra_strategy_keys(tables):
    calls_df = tables.frame(
        "advice_calls", [(1, 1, "mute", at(0), "[[1, 1, 1, 1, 1, 1]]")]
    )
    response = (
        calls.score_calls(calls_df, StrategyRegistry(mute=InvalidAdviceStrategy()))
        .first()
        .answer
    )
    assert json.loads(response) == {"advice": None, "action": "long"}


def test_replies_are_normalized(spark, calls_dir):
    expected = []
    for call in load_distinct_calls(calls_dir):
        reply = try_parse_json(call["reply"])
        if isinstance(reply, str):
            expected.append((call["call_id"], "word", reply, [], {}))
        elif isinstance(reply, dict):
            advice = reply.pop("advice", None)
            advice = advice if isinstance(advice, str) else None
            expected.append((call["call_id"], "record", advice, sorted(reply), reply))
        else:
            expected.append((call["call_id"], "invalid", None, None, None))
    rows = signals.advice_normalize(spark, calls_dir).collect()
    assert_rows([(*row[:-1], try_parse_json(row.extras)) for row in rows], expected)


@pytest.mark.parametrize("max_rows", [10, 100_000])
def test_replay_matches_sequential_run_with_one_instance_per_strategy(
    spark, calls_dir, cut_series, max_rows
):
    registry = StrategyRegistry(
        **{n: Confirmed(s, 4) for n, s in default_registry().items()}
    )
    stateful_strategy = StatefulStrategy()
    stateful_strategy.window_size = WINDOW_SIZES["momentum"]
    registry.register("momentum", stateful_strategy)

    instances = copy.deepcopy(dict(registry))
    expected = []
    for call in load_distinct_calls(calls_dir):
        response = {"advice": None}
        if expected_call_status(call) == "ok":
            response = instances[call["strategy"]].advice(
                np.array(try_parse_json(call["body"]), dtype=float)
            )
            response = {"advice": response} if isinstance(response, str) else response
        advice = response.pop("advice")
        expected.append(
            (
                call["call_id"],
                expected_call_status(call),
                advice and str(advice),
                response or None,
            )
        )

    cut_series(max_rows)
    rows = signals.stateful_strategy_replay(spark, calls_dir, registry).collect()
    actual = [
        (row.call_id, row.status, row.advice, try_parse_json(row.extras))
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)
