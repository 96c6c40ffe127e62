"""Streaming results are unaffected by batch boundaries, redeliveries, restarts and failures."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.awkward import EdgeCaseGenerator
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    candle,
    run,
    run_sql,
    make_tick,
    write_rows,
)
from tests.raw_answers import document, make_response
from tickloom.operators.macd import MacdSettings
from tickloom.operators.ticks import to_candles
from tickloom.plans import streams, streams_sql, trading_sql
from tickloom.sources.batches import BatchTable
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.tables import read_table
from tickloom.sources.upserts import UpsertTable
from tickloom.strategies import (
    Checksum,
    Strategy,
    StrategyRegistry,
    default_registry,
)
from tickloom.streaming import candles, feeds, paper, runs, ticks, windows
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    FeedReplay,
    create_end_marker,
    read_feed,
)
from tickloom.streaming.jobs import StreamJob


class TaskIdStrategy(Strategy):
    """Returns the partition ID of the task that scored the window."""

    window_size = 3

    def advice(self, window):
        return str(TaskContext.get().partitionId())


@dataclass
class StreamingCase:
    start: Callable
    feeds: tuple[str, ...]
    sql: str
    needs_runs: bool = False
    needs_end: bool = False
    upserted: str | None = None


CASES = {
    "candles": StreamingCase(
        partial(ticks.start_candles, minutes=60),
        ("ticks",),
        streams_sql.STREAM_CANDLES,
        needs_end=True,
    ),
    "live_advice": StreamingCase(
        partial(ticks.start_live_advice, strategy=Checksum(), minutes=5),
        ("ticks",),
        streams_sql.LIVE_ADVICE,
        needs_end=True,
    ),
    "ranges": StreamingCase(
        ticks.start_ranges, ("ticks",), streams_sql.STREAM_RANGES, upserted="ranges"
    ),
    "paper_trading": StreamingCase(
        partial(paper.start_paper_trading, registry=default_registry()),
        ("ticks",),
        streams_sql.LIVE_PAPER_TRADING,
        needs_runs=True,
        needs_end=True,
    ),
    "alerts": StreamingCase(
        ticks.start_drawdown_alerts, ("ticks",), streams_sql.STREAM_DRAWDOWN_ALERTS
    ),
    "windows": StreamingCase(
        partial(candles.start_windows, size=5),
        ("candles",),
        streams_sql.STREAM_WINDOW_STATE,
    ),
    "advice": StreamingCase(
        partial(candles.start_advice, registry=default_registry()),
        ("candles",),
        streams_sql.STREAM_ADVICE,
        needs_runs=True,
    ),
    "macd": StreamingCase(candles.start_macd, ("candles",), streams_sql.STREAM_MACD),
    "positions": StreamingCase(
        runs.start_positions,
        ("advice_log",),
        streams_sql.STREAM_POSITIONS,
        needs_runs=True,
        upserted="positions",
    ),
    "joint_rows": StreamingCase(
        runs.start_joint_rows,
        ("result_candles", "result_indicators", "result_trades"),
        streams_sql.STREAM_JOINT_ROWS,
        needs_end=True,
    ),
}

# Split points for a job's first, second and third feed, chosen so that each leads at some point.
SPLIT_FRACTIONS = ((0.4, 0.41), (0.0, 0.9), (0.7, 0.8))


def deliveries(
    table: str, rows: list[tuple], fractions: tuple[float, float]
) -> list[list[dict]]:
    """Split rows into three batches in arrival order; later batches redeliver some earlier rows."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    records = [dict(zip(columns, row)) for row in rows]
    records.sort(key=lambda row: [row[name] for name in ARRIVAL_ORDER[table]])
    bounds = [
        0,
        *(int(fraction * len(records)) for fraction in fractions),
        len(records),
    ]
    return [
        records[lower:upper] + records[:lower][::-7]
        for lower, upper in zip(bounds, bounds[1:])
    ]


def read_upserted_rows(path: str) -> list[tuple]:
    """Read an upsert table as plain Parquet, as an external consumer would."""
    return [
        tuple(row.values()) for row in pq.read_table(path).drop("bucket").to_pylist()
    ]


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_results_match_sql_when_restarted_after_every_batch(
    spark, tables, out_dir, case
):
    rows = EdgeCaseGenerator(seed=4).tables()
    data_dir = tables.fill(**rows)
    landing_dirs = {table: Path(out_dir, "landing", table) for table in case.feeds}

    def run_job():
        job = StreamJob(spark, out_dir)
        inputs = [
            read_feed(spark, str(path), table) for table, path in landing_dirs.items()
        ]
        if case.needs_runs:
            inputs.append(read_table(spark, data_dir, "runs"))
        read_result = case.start(job, *inputs)
        job.wait()
        return read_result()

    for batch_index in range(3):
        for table, fractions in zip(case.feeds, SPLIT_FRACTIONS):
            batch_rows = deliveries(table, rows[table], fractions)[batch_index]
            write_rows(
                landing_dirs[table] / f"{batch_index}.parquet", table, batch_rows
            )
            if batch_index == 2 and case.needs_end:
                create_end_marker(spark, table).write.mode("append").parquet(
                    str(landing_dirs[table])
                )
        result = run_job()
    columns, expected = run_sql(data_dir, case.sql)
    assert_rows(result.select(columns), expected)
    if case.upserted:
        assert_rows(read_upserted_rows(f"{out_dir}/{case.upserted}"), expected)


def test_batch_failing_after_write_is_retried_without_duplicates(
    spark, sample_dir, out_dir, monkeypatch
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, rows, batch):
        original_upsert(table, rows, batch)
        if batch == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        streams.stream_positions(spark, sample_dir, out_dir)

    positions = streams.stream_positions(spark, sample_dir, out_dir)
    assert_matches_sql(positions, sample_dir, streams_sql.STREAM_POSITIONS)
    ledger = BatchTable(spark, f"{out_dir}/ledger").read()
    assert_matches_sql(ledger, sample_dir, trading_sql.TRADE_LEDGER)


def test_invalid_late_and_early_ticks_are_quarantined(spark, tables, out_dir):
    tick_rows = [
        make_tick(1, at(0), received_at=at(10)),
        make_tick(2, at(0), received_at=at(10, microseconds=1)),
        make_tick(3, at(5), received_at=at(4)),
        make_tick(4, at(6), None),
    ]
    finalized_df = streams.stream_candles(spark, tables.fill(ticks=tick_rows), out_dir)
    assert_rows(finalized_df.select("start", "trades"), [(at(0), 1)])
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_ticks").select(
        "tick_id", "fault"
    )
    assert_rows(rejected_df, [(2, "late"), (3, "early"), (4, "missing_price")])


def test_every_full_window_is_appended_once(spark, tables, out_dir):
    candle_rows = [candle(n, n + 1.0) for n in range(12) if n != 3] + [
        candle(3, stored_at=at(99))
    ]
    streams.stream_window_state(
        spark, tables.fill(candles=candle_rows * 2), out_dir, size=3
    )
    emitted = spark.read.parquet(f"{out_dir}/windows").collect()
    closes = [row["close"] for row in candle_rows[:-1]]
    assert sorted([values[3] for values in row.matrix] for row in emitted) == [
        closes[n : n + 3] for n in range(len(closes) - 2)
    ]


def test_late_arriving_older_document_does_not_overwrite_report(spark, tables, out_dir):
    responses = [
        make_response(n, "backtest", document(float(n)), run_id=1, received_at=at(-n))
        for n in range(8)
    ]
    data_dir = tables.fill(
        responses=[*responses, make_response(9, "backtest", "{", run_id=1)]
    )
    reports = streams.stream_result_reports(spark, data_dir, out_dir)
    assert_rows(reports.select("response_id", "versions", "startPrice"), [(7, 8, 7.0)])
    rejected_df = BatchTable(spark, f"{out_dir}/rejected_documents").read()
    assert_rows(
        rejected_df.select("response_id", "fault", "body"), [(9, "unreadable", "{")]
    )
    decoded_df = spark.read.parquet(f"{out_dir}/decoded_documents").select(
        "response_id", "body"
    )
    assert_rows(decoded_df, [*((n, None) for n in range(8)), (9, "{")])


def test_report_table_has_one_row_per_run_after_every_restart(spark, out_dir):
    for batch_index in range(3):
        responses = [
            make_response(2 * batch_index + n, "backtest", document(1.0), run_id=n)
            for n in (0, 1)
        ]
        write_rows(
            Path(out_dir, "landing", f"{batch_index}.parquet"),
            "responses",
            responses[batch_index // 2 :],
        )
        job = StreamJob(spark, out_dir)
        runs.start_reports(job, read_feed(spark, f"{out_dir}/landing", "responses"))
        job.wait()
        expected = [
            (0, min(2 * batch_index, 2), min(batch_index + 1, 2)),
            (1, 2 * batch_index + 1, batch_index + 1),
        ]
        assert_rows(
            [row[:3] for row in read_upserted_rows(f"{out_dir}/reports")], expected
        )
    assert (
        spark.read.format("statestore").load(f"{out_dir}/progress/reports").count() == 2
    )


def test_streaming_candles_match_batch_for_arbitrary_interval(spark, tables):
    tick_rows = [make_tick(n, at(n * 2.5), 1.0 + n % 5) for n in range(40)]
    expected = to_candles(tables.frame("ticks", tick_rows), minutes=13).collect()
    assert_rows(streams.stream_candles(spark, tables.fill(), minutes=13), expected)


def test_replay_is_independent_of_file_modification_times(spark, sample_dir, out_dir):
    assert FeedReplay(spark, sample_dir, f"{out_dir}/feeds", ["candles"]).slices >= 2
    for index, path in enumerate(sorted(Path(out_dir, "feeds").rglob("*.parquet"))):
        os.utime(path, (0, 10**9 - index * 10**7))
    assert_matches_sql(
        streams.stream_macd(spark, sample_dir, out_dir),
        sample_dir,
        streams_sql.STREAM_MACD,
    )


def test_upsert_rewrites_only_affected_buckets_and_is_idempotent(spark, out_dir):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    def open_table(num_buckets):
        paths = f"{out_dir}/table", f"{out_dir}/pending"
        return UpsertTable(spark, *paths, "id long, seen long", ["id"], num_buckets)

    def list_files():
        return set(Path(out_dir, "table").rglob("*.parquet"))

    seen_col = lit(1).cast("long").alias("seen")
    open_table(8).upsert(spark.range(100).select("id", seen_col), 0, sum_by_id)
    files_before = list_files()
    for batch_id in (1, 1, 2):
        open_table(5).upsert(spark.range(1).select("id", seen_col), batch_id, sum_by_id)
    assert_rows(
        read_upserted_rows(f"{out_dir}/table"),
        [(0, 3), *((key, 1) for key in range(1, 100))],
    )
    assert len(files_before - list_files()) == len(list_files() - files_before) == 1


def test_hot_market_is_read_in_bounded_batches_and_scored_across_tasks(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 500)
    monkeypatch.setattr(feeds, "KEY_ROWS_PER_BATCH", 700)
    monkeypatch.setattr(windows, "BLOCK_CANDLES", 16)
    hot_market_rows = [candle(minute) for minute in range(1_000)]
    other_market_rows = [
        candle(1_000 + minute, asset=f"A{minute % 9}") for minute in range(1_000)
    ]
    data_dir = tables.fill(
        candles=hot_market_rows + other_market_rows, runs=[run(strategy="who")]
    )
    advice = streams.stream_advice(
        spark, data_dir, out_dir, StrategyRegistry(who=TaskIdStrategy())
    )

    assert_rows(
        advice.select("start", "candle_no"), [(at(n), n + 1) for n in range(1_000)]
    )
    assert advice.groupBy("advice").count().agg(F.max("count")).first()[0] < 400
    slices = list(Path(out_dir, "feeds/candles/arrived").glob("[0-9]*"))
    assert (
        max(pq.read_table(s)["asset"].to_pylist().count("AAA") for s in slices) <= 700
    )
    assert len(list(Path(out_dir, "progress/advice/commits").glob("[0-9]*"))) == len(
        slices
    )


def test_replay_starts_each_query_once_and_uses_rocksdb_state_store(
    spark, tables, out_dir, monkeypatch
):
    started_queries = []
    original_start = StreamJob._start

    def record_and_start(job, writer, name):
        started_queries.append(name)
        original_start(job, writer, name)

    monkeypatch.setattr(StreamJob, "_start", record_and_start)
    original_conf = spark.conf.getAll
    streams.stream_candles(
        spark, tables.fill(ticks=[make_tick(n, at(n)) for n in range(9)]), out_dir
    )
    assert started_queries == ["rejected_ticks", "candles"]
    assert (
        "RocksDBStateStoreProvider"
        in Path(out_dir, "progress/candles/offsets/1").read_text()
    )
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_alerts_preserve_ids_beyond_float_precision(spark, tables):
    base_id = 2**62 + 1
    drawdown_ticks = [
        make_tick(base_id + n, at(n), price)
        for n, price in enumerate((100.0, 96.0, 90.0))
    ]
    non_alerting_ticks = [make_tick(n, at(n % 3), asset=f"A{n}") for n in range(60)]
    alerts = streams.stream_drawdown_alerts(
        spark, tables.fill(ticks=drawdown_ticks + non_alerting_ticks)
    )
    assert_rows(alerts.select("tick_id", "peak_tick_id"), [(base_id + 1, base_id)])
