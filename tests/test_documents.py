"""Test jobs on raw backtest documents against plain Python reference implementations."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pandas.tseries.offsets import MonthEnd
from pyspark.sql.functions import raise_error

from tests.helpers import (
    DEFAULT_MARKET,
    DEFAULT_MARKET_KEY,
    assert_rows,
    at,
    to_epoch_seconds,
    load_rows,
)
from tests.raw_answers import (
    load_responses,
    document,
    epoch_to_datetime,
    load_latest_documents,
    number,
    make_response,
    load_valid_documents,
)
from tickloom.plans import documents, frames, streams
from tickloom.sources import documents as sources
from tickloom.sources.archive import Archive
from tickloom.sources.batches import BatchTable
from tickloom.sources.documents import REPORT_NUMERIC_FIELDS, SECTIONS, decode_documents


def make_edge_case_documents() -> list[dict]:
    """Build synthetic responses containing edge-case and deliberately malformed documents."""
    days = [to_epoch_seconds(at(days=n)) for n in range(3)]
    updates = [
        {
            "date": days[0],
            "age": 3,
            "rsi": "own",
            "indicators": {"rsi": 1.5, "RSI": -2, "a.b`": 1},
        },
        {
            "date": days[0],
            "note": "7",
            "indicators": {"bands": {"upper": [1, None]}, "gone": None},
        },
        {"date": None, "indicators": None},
        {"flag": True},
    ]
    trades = [
        {"date": days[1], "action": "buy", "amount": 2, "balance": 20},
        {"date": days[1], "action": "sell", "balance": None},
        {"date": days[1] + 1, "action": "buy", "amount": 9},
        {"date": days[2], "action": "SELL", "amount": 3},
    ]
    duplicate_candles = [
        {"close": 1},
        {"start": days[1], "close": 4},
        {"start": days[1], "close": 5},
    ]
    report = {
        "startTime": "2023-10-01 02:15:00",
        "endTime": "2023-10-01T02:15:00",
        "timespan": "a",
    }
    valid_json = json.dumps(document(1.0))
    duplicate_keys = {"k": 1, "again": 2}
    nested = [
        {"date": days[0], "meta": duplicate_keys},
        {"age": 1, "indicators": {"meta": duplicate_keys, **duplicate_keys}},
    ]
    bodies = [
        (5, json.dumps(document(1.0, stratUpdates=nested)).replace("again", "k")),
        *[
            (9, valid_json + suffix)
            for suffix in ('],"x":[1', '],"closed":true} trailing junk')
        ],
        *[
            (9, valid_json + suffix)
            for suffix in (',"x":null', "}} junk", '},"x":{"y":1')
        ],
        (9, 'null},"envelope":{"again":' + valid_json),
        (1, document(5.0)),
        (
            1,
            document(
                None, 10.0, 12.0, stratUpdates=updates, trades=trades, more={"x": 1}
            ),
        ),
        (1, valid_json[:-1]),
        (
            2,
            document(
                stratCandles=duplicate_candles, trades=trades, performanceReport=report
            ),
        ),
        (3, document()),
        (
            4,
            document(
                0.0, 2.0, roundtrips=[{"entryAt": days[0], "exitAt": days[1]}] * 2
            ),
        ),
        (None, document(1.0)),
        (None, None),
        *[
            (9, body)
            for body in (
                None,
                "",
                "[]",
                f"[{valid_json}]",
                valid_json + "x",
                {"error": "busy"},
            )
        ],
        *[
            (9, document(1.0, **{section: None}))
            for section in (*SECTIONS, "performanceReport")
        ],
        (9, valid_json.replace("stratCandles", "stratcandles")),
        (9, valid_json.replace('"', "'")),
        (9, document("1.0")),
        (9, document(float("nan"))),
        (9, document(1.0, trades=[{"action": 1}])),
        (9, document(1.0, trades=[None])),
        *[
            (9, document(1.0, stratUpdates=[invalid]))
            for invalid in (None, "{}", [], {"indicators": [1]})
        ],
        *[
            (9, document(1.0, stratUpdates=[{"date": invalid}]))
            for invalid in (1.0, "1", True, [1])
        ],
        (9, document(1.0, performanceReport={"trades": 1.5})),
        (9, document(1.0, performanceReport={"timespan": 3})),
    ]
    return [
        make_response(n, "backtest", body, run_id=run_id)
        for n, (run_id, body) in enumerate(bodies)
    ]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, tables) -> str:
    if request.param == "sample":
        return sample_dir
    return tables.fill(
        responses=make_edge_case_documents(),
        result_runs=[(3, "north", "AAA", "ZZZ", 60, "MACD", 0, 2.0, 5.0)],
        result_candles=[(3, at(0)), (9, at(0)), (9, at(0)), (9, at(1))],
        result_trades=[(1, 0, at(0), "buy"), (8, 0, at(0), "buy")],
    )


def test_ingest_accounts_for_every_response(spark, data_dir, out_dir):
    valid_ids = {row["response_id"] for row in load_valid_documents(data_dir)}
    loaded_ids = {
        row["response_id"] for row in load_latest_documents(data_dir).values()
    }
    expected = []
    for row in load_responses(data_dir, "backtest"):
        key = (row["response_id"], row["run_id"])
        if row["response_id"] in loaded_ids:
            candles = row["value"]["stratCandles"]
            starts = [
                epoch_to_datetime(c["start"])
                for c in candles
                if c.get("start") is not None
            ]
            period = min(starts, default=None), max(starts, default=None)
            expected.append(
                (*key, "loaded", *[len(row["value"][s]) for s in SECTIONS], *period)
            )
        elif row["response_id"] in valid_ids:
            expected.append((*key, "superseded", *[None] * 6))
        else:
            expected.append(
                (*key, "no_run" if key[1] is None else "unreadable", *[None] * 6)
            )

    documents.result_ingest(spark, data_dir, out_dir)
    assert_rows(documents.result_ingest(spark, data_dir, out_dir), expected)

    def count_output_rows(table: str) -> int:
        return spark.read.parquet(f"{out_dir}/{table}").count()

    for position, table in enumerate(
        ("candles", "indicators", "trades", "roundtrips"), 3
    ):
        assert count_output_rows(table) == sum(row[position] or 0 for row in expected)
    assert count_output_rows("reports") == len(loaded_ids)
    assert count_output_rows("rejected_responses") == len(expected) - len(valid_ids)


def first_close(body: dict) -> float | None:
    return (
        number(body["stratCandles"][0].get("close")) if body["stratCandles"] else None
    )


def test_reports_pass_through_all_fields_except_start_price(spark, data_dir):
    def parse_report_time(text: str | None) -> datetime | None:
        return datetime.fromisoformat(text) if text and " " in text else None

    expected = []
    for run_id, row in load_latest_documents(data_dir).items():
        report = row["value"]["performanceReport"]
        metrics = [number(report.get(name)) for name in REPORT_NUMERIC_FIELDS]
        metrics[REPORT_NUMERIC_FIELDS.index("trades")] = report.get("trades")
        metrics.insert(
            REPORT_NUMERIC_FIELDS.index("startPrice"), first_close(row["value"])
        )
        period = [
            parse_report_time(report.get(name)) for name in ("startTime", "endTime")
        ]
        expected.append(
            (run_id, row["response_id"], *period, report.get("timespan"), *metrics)
        )
    assert_rows(documents.build_result_report(spark, data_dir), expected, tolerance=0)


def test_streaming_reports_keep_latest_version_per_run(spark, data_dir):
    version_counts = Counter(row["run_id"] for row in load_valid_documents(data_dir))
    expected = []
    for run_id, row in load_latest_documents(data_dir).items():
        report = row["value"]["performanceReport"]
        names = ("startBalance", "balance", "relativeProfit", "market")
        metrics = [
            first_close(row["value"]),
            *[number(report.get(name)) for name in names],
        ]
        expected.append((run_id, row["response_id"], version_counts[run_id], *metrics))
    assert_rows(streams.stream_result_reports(spark, data_dir), expected, tolerance=0)


def test_indicators_are_flattened_by_one_level(spark, data_dir, out_dir):
    expected, update_count = [], 0
    for run_id, row in load_latest_documents(data_dir).items():
        update_count += len(row["value"]["stratUpdates"])
        for index, update in enumerate(row["value"]["stratUpdates"]):
            top_level_fields = {
                key: value
                for key, value in update.items()
                if key not in ("date", "indicators")
            }
            for key, value in (
                top_level_fields | (update.get("indicators") or {})
            ).items():
                is_numeric_or_null = value is None or type(value) in (int, float)
                value_columns = (
                    (number(value), None) if is_numeric_or_null else (None, [value])
                )
                expected.append(
                    (
                        run_id,
                        index,
                        f"ind_{key}",
                        epoch_to_datetime(update.get("date")),
                        *value_columns,
                    )
                )

    actual = [
        (*row[:-1], row.nested and [json.loads(row.nested)])
        for row in documents.indicator_flatten(spark, data_dir, out_dir).collect()
    ]
    assert_rows(actual, expected, tolerance=0)
    wide_df = spark.read.parquet(f"{out_dir}/indicators")
    assert wide_df.count() == update_count
    assert {name.rstrip("_") for name in wide_df.columns[3:]} == {
        row[2] for row in expected
    }


def test_indicator_column_count_is_not_capped(spark, tables, out_dir):
    indicators = {f"n{i}": float(i) for i in range(2_500)}
    body = document(
        1.0, stratUpdates=[{"date": to_epoch_seconds(at(0)), "indicators": indicators}]
    )
    data_dir = tables.fill(
        responses=[make_response(1, "backtest", body, run_id=1)],
        result_runs=[(1, "north", "AAA", "ZZZ", 60, "own", 0, 2.0, 5.0)],
        result_candles=[(1, at(0))],
        result_indicators=[
            (1, at(0), indicators),
            (2, at(0), {"of_an_unknown_run": 1.0}),
        ],
    )
    for job, table in [
        (documents.indicator_flatten, "indicators"),
        (documents.result_analysis, "joint_frames"),
        (frames.joint_frame, "joint_frames"),
    ]:
        job(spark, data_dir, out_dir)
        (row,) = pq.read_table(f"{out_dir}/{table}").to_pylist()
        assert {name: row[f"ind_{name}"] for name in indicators} == indicators
        assert "ind_of_an_unknown_run" not in row


def test_analysis_outputs_monthly_profits_frames_and_reports(
    spark, data_dir, out_dir, cut_series
):
    def compute_return(first: float | None, last: float | None) -> float | None:
        return (last - first) / first if first and last is not None else None

    latest_documents = load_latest_documents(data_dir)
    rows_by_month = defaultdict(list)
    for run_id, row in latest_documents.items():
        body, trade_state = row["value"], {}
        dated_candles = [
            candle for candle in body["stratCandles"] if candle.get("start") is not None
        ]
        for candle in sorted(dated_candles, key=lambda candle: candle["start"]):
            close = number(candle.get("close"))
            for trade in [
                t for t in body["trades"] if t.get("date") == candle["start"]
            ] or [{}]:
                trade_state |= {
                    key: value for key, value in trade.items() if value is not None
                }
                if trade_state.get("action") == "sell":
                    equity = trade_state.get("balance")
                else:
                    equity = (
                        None
                        if None in (trade_state.get("amount"), close)
                        else trade_state["amount"] * close
                    )
                equity = (
                    body["performanceReport"].get("startBalance")
                    if equity is None
                    else equity
                )
                month = (epoch_to_datetime(candle["start"]) + MonthEnd(0)).date()
                rows_by_month[run_id, month].append((number(equity), close))
    expected = [
        (
            *key,
            *rows[0],
            *rows[-1],
            compute_return(rows[0][1], rows[-1][1]),
            compute_return(rows[0][0], rows[-1][0]),
        )
        for key, rows in rows_by_month.items()
    ]
    cut_series(100)
    assert_rows(documents.result_analysis(spark, data_dir, out_dir), expected)
    assert spark.read.parquet(f"{out_dir}/reports").count() == len(latest_documents)
    columns = spark.read.parquet(f"{out_dir}/joint_frames").columns
    assert {"ind_rsi", "ind_bands", "entryBalance", "stratDrawdown"} <= set(columns)


def test_merge_replaces_all_existing_rows_of_updated_runs(spark, data_dir):
    table_names = ("candles", "indicators", "trades", "roundtrips")
    archived_tables = [
        {repr(row): row for row in load_rows(data_dir, f"result_{n}")}.values()
        for n in table_names
    ]
    balances = {
        row["run_id"]: row["start_balance"]
        for row in load_rows(data_dir, "result_runs")
    }
    archived_ids = {
        *balances,
        *(row["run_id"] for rows in archived_tables for row in rows),
    }
    latest_documents = load_latest_documents(data_dir)

    expected = []
    for run_id in archived_ids - set(latest_documents):
        retained_rows = [
            [row for row in rows if row["run_id"] == run_id] for rows in archived_tables
        ]
        last_start = max((row["start"] for row in retained_rows[0]), default=None)
        expected.append(
            (run_id, "kept", balances.get(run_id), *map(len, retained_rows), last_start)
        )
    for run_id, row in latest_documents.items():
        body, origin = row["value"], "replaced" if run_id in archived_ids else "added"
        last_start = epoch_to_datetime(
            max(
                (c["start"] for c in body["stratCandles"] if "start" in c), default=None
            )
        )
        balance = number(body["performanceReport"].get("startBalance"))
        expected.append(
            (run_id, origin, balance, *[len(body[s]) for s in SECTIONS], last_start)
        )
    merged_df = documents.result_archive_merge(spark, data_dir)
    assert_rows(merged_df.select(merged_df.columns[:8]), expected)


def test_merge_builds_runs_from_requests_and_quarantines_invalid_runs(
    spark, tables, out_dir
):
    def make_request(**advisor) -> str:
        analyzer = {"riskFreeReturn": advisor.pop("risk_free", None)}
        sections = {
            "watch": DEFAULT_MARKET,
            "tradingAdvisor": advisor,
            "performanceAnalyzer": analyzer,
        }
        return json.dumps(sections)

    requests = [
        make_request(method="new", candleSize=5, historySize=7, risk_free=1),
        make_request(method="new", candleSize=5, historySize="7", risk_free="1"),
        make_request(method="new", candleSize=5.5),
        make_request(method=3, candleSize=5),
        "{",
    ]
    archived_config = ("south", "BBB", "YYY", 60, "old", 0, 9.0)
    data_dir = tables.fill(
        responses=[
            make_response(n, "backtest", document(1.0), run_id=n, request=request)
            for n, request in enumerate(requests)
        ],
        result_runs=[(n, *archived_config, 5.0) for n in (0, 2, 8)],
    )
    merged_df = documents.result_archive_merge(spark, data_dir, out_dir)
    valid_runs = [
        (0, *DEFAULT_MARKET_KEY, 5, "new", 7, 1.0),
        (1, *DEFAULT_MARKET_KEY, 5, "new", 200, 2.0),
        (8, *archived_config),
    ]
    incomplete_runs = [
        (2, *DEFAULT_MARKET_KEY, None, "new"),
        (3, *DEFAULT_MARKET_KEY, 5, None),
        (4, *[None] * 5),
    ]
    assert_rows(
        merged_df.select("run_id", *merged_df.columns[8:]),
        valid_runs + [(*row, 200, 2.0) for row in incomplete_runs],
    )
    assert_rows(Archive.newest(spark, out_dir).runs.drop("start_balance"), valid_runs)
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_runs").select(
        "run_id", "fault"
    )
    assert_rows(rejected_df, [(2, "no_size"), (3, "no_strategy"), (4, "no_market")])


def test_only_updates_with_duplicate_keys_keep_raw_text(tables):
    decoded_df = decode_documents(tables.frame("responses", make_edge_case_documents()))
    updates_df = decoded_df.selectExpr("run_id", "inline(document.stratUpdates)")
    assert_rows(
        updates_df.selectExpr("run_id", "text IS NULL"),
        [(5, False)] * 2 + [(1, True)] * 4,
    )


def test_valid_body_is_parsed_once(tables, monkeypatch):
    monkeypatch.setattr(
        sources, "_with_update_texts", lambda: raise_error("parsed again")
    )
    body = document(
        1.0, stratUpdates=[{"date": 1, "indicators": {"bands": [1, {"a": None}]}}]
    )
    decoded_df = decode_documents(
        tables.frame("responses", [make_response(1, "backtest", body, run_id=1)])
    )
    assert decoded_df.select("fault").collect() == [(None,)]
    assert (
        decoded_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_merge_is_atomic_and_idempotent(spark, tables, out_dir, monkeypatch):
    def snapshot_archive() -> list:
        archive = Archive.newest(spark, out_dir)
        return [sorted(map(repr, table.collect())) for table in vars(archive).values()]

    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = tables.fill(
        responses=make_edge_case_documents(), result_candles=[(1, at(9)), (8, at(9))]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "mark_complete", raise_interrupted)
        documents.result_archive_merge(spark, data_dir, out_dir)
    assert Archive.newest(spark, out_dir) is None

    documents.result_archive_merge(spark, data_dir, out_dir)
    first_snapshot = snapshot_archive()
    documents.result_archive_merge(spark, data_dir, out_dir)
    assert snapshot_archive() == first_snapshot
