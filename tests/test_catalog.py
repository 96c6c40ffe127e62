"""Tests for loading and merging the catalog, and resolving requests against it."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.helpers import (
    DEFAULT_MARKET,
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    candle,
    to_epoch_seconds,
    load_rows,
    run,
)
from tests.raw_answers import epoch_to_datetime, make_response, load_scanned_ranges
from tickloom.operators.requests import create_runs_table
from tickloom.plans import catalog
from tickloom.sources.schemas import MARKET_KEYS


def span(start: int | None, end: int | None) -> dict:
    return {"from": start, "to": end}


@pytest.fixture
def odd_dir(tables) -> str:
    # Synthetic scans that deliberately include edge cases and malformed bodies.
    edge_case_ranges = [
        span(50, 60),
        None,
        span(0, 10),
        span(10, 20),
        span(9, 3),
        span(21, None),
    ]
    bodies = [
        {
            "datasets": [
                {**DEFAULT_MARKET, "ranges": []},
                {**DEFAULT_MARKET, "ranges": edge_case_ranges},
                DEFAULT_MARKET,
            ],
            "errors": [],
        },
        {
            "datasets": [
                {**DEFAULT_MARKET, "ranges": [span(0, 10), span(21, 100), span(30, 31)]}
            ]
        },
        {"datasets": [{"exchange": " North", "ranges": [span(-5, 5)]}]},
        {"datasets": [{**DEFAULT_MARKET, "asset": 7, "ranges": [span(1, 2)]}]},
        {"datasets": [{**DEFAULT_MARKET, "ranges": [span(1, 2), {"from": "1"}]}]},
        *[{"datasets": {}}, {"error": "busy"}, '{"datasets": [', None],
    ]
    return tables.fill(
        responses=[make_response(n, "scansets", body) for n, body in enumerate(bodies)],
        datasets=[(0, *DEFAULT_MARKET_KEY, [span(100, 101), span(500, 500)])],
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_scanned_ranges_are_loaded_unchanged(spark, data_dir):
    assert_rows(
        catalog.catalog_ranges_load(spark, data_dir), load_scanned_ranges(data_dir)
    )


def test_malformed_scans_are_quarantined(spark, odd_dir, out_dir):
    catalog.catalog_ranges_load(spark, odd_dir, out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_responses").select(
        "response_id", "fault"
    )
    assert_rows(
        rejected_df, [*[(n, "unreadable") for n in range(3, 8)], (8, "no_body")]
    )


def test_scan_includes_markets_without_ranges(spark, odd_dir):
    first_scan_df = catalog.catalog_scan(spark, odd_dir).filter("response_id = 0")
    assert_rows(
        first_scan_df.selectExpr("dataset_idx", "array_size(ranges)"),
        [(0, 0), (1, 6), (2, None)],
    )


def test_scan_skips_null_entries_and_malformed_json(spark, tables):
    # Synthetic scans: one with a null entry, and a copy with unterminated JSON appended.
    valid_body = json.dumps(
        {"datasets": [None, {**DEFAULT_MARKET, "ranges": [span(0, 1)]}]}
    )
    scans = [
        make_response(1, "scansets", valid_body),
        make_response(2, "scansets", valid_body + '],"x":[1'),
    ]
    markets_df = catalog.catalog_scan(spark, tables.fill(responses=scans))
    assert_rows(markets_df.drop("ranges"), [(1, 1, *DEFAULT_MARKET_KEY)])


def test_backfill_requests_each_required_missing_minute_once(spark, tables, out_dir):
    def make_run_for_range(
        run_id: int, start_minute: float, end_minute: float, **overrides: object
    ) -> dict:
        return run(
            run_id,
            date_start=at(start_minute).isoformat(),
            date_end=at(end_minute).isoformat(),
            **overrides,
        )

    runs = [
        make_run_for_range(1, -4.5, 100),
        make_run_for_range(2, 101, 210.5),
        make_run_for_range(3, 212, 212),
        make_run_for_range(4, 300, 299),
    ]
    data_dir = tables.fill(
        candles=[candle(0), candle(60, None), candle(200)],
        runs=[
            *runs,
            make_run_for_range(5, 10, 20),
            make_run_for_range(6, 0, 1, asset="BBB"),
            run(7, date_end=None),
        ],
    )
    assert_rows(
        catalog.candle_backfill_plan(spark, data_dir, out_dir).drop(
            "exchange", "currency"
        ),
        [
            ("AAA", at(-4), at(-1), 4, 1),
            ("AAA", at(61), at(199), 139, 2),
            ("AAA", at(201), at(210), 10, 1),
            ("AAA", at(212), at(212), 1, 1),
            ("BBB", at(0), at(1), 2, 1),
        ],
    )
    fetch_requests = [
        json.loads(row.value)
        for row in spark.read.text(f"{out_dir}/fetch_requests").collect()
    ]
    date_range = {"from": "2023-10-01T01:01:00", "to": "2023-10-01T03:19:00"}
    assert (
        len(fetch_requests) == 5
        and {"watch": DEFAULT_MARKET, "daterange": date_range, "candleSize": 1}
        in fetch_requests
    )
    assert spark.read.parquet(f"{out_dir}/rejected_runs").first().run_id == 7


def test_merges_overlapping_or_touching_ranges(spark, data_dir, cut_series):
    ranges = {row[3:] for row in load_scanned_ranges(data_dir)}
    for row in load_rows(data_dir, "datasets"):
        for entry in filter(None, row["ranges"] or []):
            ranges.add(
                (
                    *map(row.get, MARKET_KEYS),
                    epoch_to_datetime(entry["from"]),
                    epoch_to_datetime(entry["to"]),
                )
            )
    merged_by_market = defaultdict(list)
    for *market, start, end in sorted(
        r for r in ranges if None not in r and r[3] <= r[4]
    ):
        merged = merged_by_market[tuple(market)]
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    expected = [
        (*m, n, *entry)
        for m, entries in merged_by_market.items()
        for n, entry in enumerate(entries)
    ]
    cut_series(4)
    assert_rows(catalog.catalog_merge(spark, data_dir), expected)


def test_rebuild_writes_json_with_epoch_seconds(spark, tables, out_dir):
    data_dir = tables.fill(
        candles=[candle(121), candle(0, None), candle(60), candle(60)]
    )
    catalog.catalog_rebuild(spark, data_dir, out_dir)
    text = "".join(part.read_text() for part in Path(out_dir, "catalog").glob("part-*"))
    assert json.loads(text) == {
        **DEFAULT_MARKET,
        "ranges": [
            {**span(to_epoch_seconds(at(0)), to_epoch_seconds(at(60))), "candles": 2},
            {
                **span(to_epoch_seconds(at(121)), to_epoch_seconds(at(121))),
                "candles": 1,
            },
        ],
    }


def test_missing_dates_default_to_first_valid_range_not_widest(spark, tables):
    day_epochs = [to_epoch_seconds(at(days=n)) for n in range(90)]
    ranges = [
        span(day_epochs[1], None),
        span(day_epochs[4], day_epochs[9]),
        span(day_epochs[0], day_epochs[89]),
    ]
    unmatched_market = {"asset": "BBB"}
    data_dir = tables.fill(
        datasets=[(0, *DEFAULT_MARKET_KEY, ranges)],
        runs=[
            run(1, date_start=None, date_end=None),
            run(2, date_start="2023-12-01", date_end=None),
            run(3, date_end=None, **unmatched_market),
            run(4, **unmatched_market),
            run(5, date_start="", date_end=None, candle_size=0, **unmatched_market),
            run(6, candle_size=0),
        ],
    )
    assert_rows(
        catalog.run_table_build(spark, data_dir).select(
            "run_id", "status", "date_from", "date_to"
        ),
        [
            (1, "ok", "2023-10-05T00:00:00", "2023-10-10T00:00:00"),
            (2, "ok", "2023-12-01T00:00:00", "2023-10-10T00:00:00"),
            (3, "no_range", None, None),
            (4, "ok", "2023-01-01T00:00:00", "2024-12-31T00:00:00"),
            (5, "bad_date", None, None),
            (6, "bad_size", None, None),
        ],
    )


def test_strict_mode_raises_with_unmatched_market_name(spark, tables):
    assert catalog.find_unmatched_markets(
        spark, tables.fill(runs=[run()]), strict=True
    ).isEmpty()
    with pytest.raises(ValueError, match="AAA/ZZZ on north"):
        catalog.find_unmatched_markets(
            spark, tables.fill(runs=[run(date_end=None)]), strict=True
        )


def test_creates_runs_table_from_python_dicts(spark):
    noon = datetime(2023, 5, 1, 12, tzinfo=UTC).astimezone(timezone(timedelta(hours=2)))
    request = {
        **DEFAULT_MARKET,
        "params": {"short": 3},
        "date_start": date(2023, 1, 2),
        "date_end": noon,
    }
    row = create_runs_table(spark, [{**request, "asset0": 2}]).first()
    assert (row.run_id, row.params, row.asset0) == (0, '{"short": 3}', 2.0)
    assert (row.date_start, row.date_end) == ("2023-01-02", "2023-05-01T12:00:00")
    with pytest.raises(ValueError, match="candlesize"):
        create_runs_table(spark, [{"candlesize": 5}])
