"""Test the timestamp, label formatting, strict JSON parsing and array helpers."""

import json
from datetime import date, datetime

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tickloom.functions import times
from tickloom.functions.arrays import (
    compute_decayed_sums,
    build_list_array,
    split_lists,
)
from tickloom.functions.json_text import decode, members
from tickloom.functions.numbers import percent_label


def evaluate(spark, function, inputs) -> dict:
    df = spark.range(1).select(explode(lit(list(inputs))).alias("value"))
    return dict(
        zip(inputs, (row[0] for row in df.select(function(col("value"))).collect()))
    )


def test_parse_iso_accepts_only_valid_timestamps(spark):
    expected = {
        "2024-02-29": "2024-02-29T00:00:00",
        "2023-10-01 02:15:00": "2023-10-01T02:15:00",
        "2023-10-01T02:15:00.000": "2023-10-01T02:15:00",
        "2023-10-01T02:15:00.5": "2023-10-01T02:15:00.500000",
        "0001-01-01": "0001-01-01T00:00:00",
        **dict.fromkeys(["", "2023-02-29", "0000-01-01", "2023-1-1"]),
        **dict.fromkeys([" 2023-01-01", "2023-01-01\n"]),
        **dict.fromkeys(
            ["2023-01-01T10:00", "2023-01-01T24:00:00", "2023-01-01T10:00:00Z"]
        ),
        "2023-01-01T10:00:00.1234567": None,
    }
    assert (
        evaluate(spark, lambda t: times.format_iso(times.parse_iso(t)), expected)
        == expected
    )


def test_epoch_seconds_round_down_in_any_session_time_zone(spark):
    expected = {
        "1970-01-01 00:00:01.9": 1,
        "1969-12-31 23:59:58.5": -2,
        "2023-10-01 02:15:00": 1_696_126_500,
    }
    assert (
        evaluate(spark, lambda t: times.epoch_seconds(times.parse_iso(t)), expected)
        == expected
    )


def test_from_epoch_returns_null_when_out_of_range(spark):
    expected = {-1: datetime(1969, 12, 31, 23, 59, 59), 2**62: None}
    assert evaluate(spark, times.from_epoch, expected) == expected


def test_month_end_returns_last_day_of_month(spark):
    expected = {
        "2024-02-01": date(2024, 2, 29),
        "2023-12-31 23:59:59": date(2023, 12, 31),
    }
    assert (
        evaluate(spark, lambda t: times.month_end(times.parse_iso(t)), expected)
        == expected
    )


def test_percent_labels(spark):
    expected = {0.125: "12%", 0.375: "38%", -0.0: "0%", -0.001: "-0%", 12.345: "1,234%"}
    assert evaluate(spark, percent_label, expected) == expected


def test_decode_requires_entire_json_to_match_schema(spark):
    # Synthetic inputs that are deliberately malformed or do not match the schema.
    invalid_json = [
        "[1, 2",
        "[1] [2]",
        "[1], [2]",
        "[1]]}",
        '[1, "2"]',
        "[NaN]",
        '{"a": 1}',
        "1",
        "",
    ]
    invalid_json += [
        '[1]],"x":[1',
        '[1]],"closed":true} more',
        '[1],null],"values":[[1]',
        "[1]]} ",
    ]
    expected = {
        " [1, null, 2.5e0] ": [1.0, None, 2.5],
        "[]": [],
        **dict.fromkeys(invalid_json),
    }
    assert (
        evaluate(spark, lambda text: decode(text, "array<double>"), expected)
        == expected
    )


def test_members_preserve_json_for_every_value_type(spark):
    payload = {
        "s": "s",
        "": "",
        'q"\\': '"1"',
        "n": -1.5,
        "o": {"s": ["\\", "s\n"]},
        "t": True,
    }
    (parsed_members,) = evaluate(spark, members, [json.dumps(payload)]).values()
    assert {member.key: json.loads(member.text) for member in parsed_members} == payload


def test_parses_dates_with_custom_pattern(spark):
    expected = {
        "01.10.2023": datetime(2023, 10, 1),
        "31.02.2023": None,
        '"': None,
        "": None,
    }
    assert (
        evaluate(spark, lambda t: times.parse_by_pattern(t, "dd.MM.yyyy"), expected)
        == expected
    )


@given(st.lists(st.floats(-1e3, 1e3), max_size=300), st.floats(0, 1))
def test_decayed_sums_match_recurrence(values, decay):
    expected, decayed_sum = [], 0.0
    for value in values:
        decayed_sum = decay * decayed_sum + value
        expected.append(decayed_sum)
    np.testing.assert_allclose(
        compute_decayed_sums(np.array(values), decay), expected, atol=1e-8
    )


def test_list_array_preserves_values_through_slice_and_split():
    arrays = [np.array([1.0, 2.0]), np.array([]), np.array([3.0])]
    list_array = build_list_array(
        [{"x": values, "y": pa.array(-values)} for values in arrays]
    )
    matrices = split_lists(list_array.slice(1), ["y", "x"])
    assert [matrix.tolist() for matrix in matrices] == [[], [[-3.0, 3.0]]]
