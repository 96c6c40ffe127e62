"""Test the joint frame and its downstream jobs against hand-computed results."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.helpers import DEFAULT_MARKET_KEY, assert_rows, at
from tickloom.plans import frames, performance
from tickloom.sources import exports
from tickloom.sources.archive import Archive
from tickloom.sources.tables import read_run

CLOSES = (100.0, 125.0, 150.0, 120.0, 110.0, 80.0, 88.0, 132.0)
DAYS = [at(days=27 + n) for n in range(8)]


def make_archived_run(start_balance: float, history_size: int = 0) -> tuple:
    return (1, *DEFAULT_MARKET_KEY, 1440, "MACD", history_size, 2.0, start_balance)


@pytest.fixture
def data_dir(tables) -> str:
    """Create an eight-day run across a month boundary, with one round trip and an open position."""
    return tables.fill(
        result_runs=[make_archived_run(1000.0)],
        result_candles=[
            (1, day, None, 2.0, 0.1, close) for day, close in zip(DAYS, CLOSES)
        ],
        result_indicators=[
            (1, DAYS[0], {"hist": 0.5, "own": None}),
            (1, DAYS[1], None),
        ],
        result_trades=[
            (1, 0, DAYS[1], "buy", 8.0, 1000.0),
            (1, 1, DAYS[4], "sell", 8.0, 880.0),
            (1, 2, DAYS[6], "buy", 10.0, None),
        ],
        result_roundtrips=[(1, DAYS[1], DAYS[4], 1000.0, 880.0)],
    )


def test_joint_frame(spark, data_dir, out_dir):
    joint_df = frames.joint_frame(spark, data_dir, out_dir, short_ratio=0.5)
    assert_rows(
        joint_df.select(
            "row_no", "profit", "currentBalance", "marketDrawdown", "stratDrawdown"
        ),
        [
            (1, 0.0, 1000.0, 0.0, 0.0),
            (2, 0.125, 1000.0, 0.0, 0.0),
            (3, 0.125, 1200.0, 0.0, 0.0),
            (4, -0.15, 960.0, -0.2, -0.2),
            (5, 0.05, 880.0, -0.266667, -0.266667),
            (6, 0.15, 880.0, -0.466667, -0.266667),
            (7, 0.04, 880.0, -0.413333, -0.266667),
            (8, 0.22, 1320.0, -0.12, 0.0),
        ],
        tolerance=1e-6,
    )
    assert "ind_own" in spark.read.parquet(f"{out_dir}/joint_frames").columns


def test_monthly_profit_excludes_change_across_month_boundary(spark, data_dir):
    assert_rows(
        performance.monthly_profit(spark, data_dir),
        [
            (1, date(2023, 10, 31), 1000.0, 100.0, 960.0, 120.0, 0.2, -0.04),
            (1, date(2023, 11, 30), 880.0, 110.0, 1320.0, 132.0, 0.2, 0.5),
        ],
    )


def test_report_metrics(spark, tables):
    times = datetime(2023, 1, 1), datetime(2023, 1, 2), datetime(2023, 7, 3, 14, 54, 36)
    half_year_dir = tables.fill(
        result_runs=[make_archived_run(500.0, history_size=2)],
        result_candles=[
            (1, t, None, None, None, c) for t, c in zip(times, (7.0, 40.0, 50.0))
        ],
        result_trades=[(1, 0, times[1], "buy", 12.0, 480.0)],
    )
    assert_rows(
        performance.report_profit(spark, half_year_dir),
        [(1, 500.0, 600.0, 100.0, 20.0, 200.0, 40.0, 1, 75.0, -5.0)],
    )


def test_equity_curve_append_is_incremental_and_idempotent(spark, data_dir, out_dir):
    archive = Archive.read(spark, data_dir)
    store = frames.EquityCurveStore(spark, out_dir)

    def append_days(*days: datetime) -> int:
        candles_df = archive.candles.filter(
            archive.candles.start.cast("string").isin(*map(str, days))
        )
        trades_df = archive.trades.filter(
            archive.trades.date.cast("string").isin(*map(str, days))
        )
        return store.append(
            replace(archive, candles=candles_df, trades=trades_df)
        ).count()

    assert [
        append_days(*DAYS[:3]),
        append_days(*DAYS[3:6]),
        append_days(*DAYS[3:6]),
        append_days(*DAYS[5:]),
    ] == [3, 3, 0, 2]
    expected_df = frames.joint_frame(spark, data_dir).select(*store.read().columns)
    assert_rows(store.read(), expected_df.collect())


def test_chart_series_can_be_read_for_single_run(spark, data_dir, out_dir):
    frames.chart_series(spark, data_dir, out_dir)
    bars_df = read_run(spark, f"{out_dir}/series", 1).filter(
        "panel = 'Profit per month'"
    )
    assert_rows(
        bars_df.filter("series = 'strategy'").select("point_no", "label"),
        [(202310, "-4%"), (202311, "50%")],
    )


def test_export_reads_back_unchanged(spark, data_dir, out_dir):
    frames.result_export(spark, data_dir, out_dir)
    for section, records_df in exports.build_section_records(
        Archive.read(spark, data_dir)
    ).items():
        assert_rows(
            exports.read_section(spark, f"{out_dir}/export", section),
            records_df.collect(),
            0,
        )


def test_partial_export_overwrites_previous_export(spark, data_dir, out_dir):
    frames.result_export(spark, data_dir, out_dir)
    summary_df = frames.result_export(
        spark, data_dir, out_dir, ["stratCandles"], ["close"]
    )
    assert_rows(summary_df.select("section", "records"), [("stratCandles", 8)])
    (partition_dir,) = Path(out_dir, "export").glob("section=*")
    lines = [
        line
        for part_file in partition_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert list(json.loads(lines[0])) == ["run_id", "start", "close"]
    with pytest.raises(ValueError, match="sections"):
        frames.result_export(spark, data_dir, out_dir, ["candles"])
