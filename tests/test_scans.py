"""Tests for scan pruning and the number of records that jobs read."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, floor, lit

from tests.helpers import (
    BASE_TIME,
    assert_matches_sql,
    at,
    to_epoch_seconds,
    count_records_read,
    run,
    write_rows,
)
from tickloom.functions.times import from_epoch
from tickloom.plans import candles, frames, frames_sql
from tickloom.sources import candle_store
from tickloom.sources.candle_store import CandleStore, prefilter_candles
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_FIELDS

MARKETS, HOURS = 100, 2_000


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory) -> str:
    """Build a store with nearly three months of hourly candles for 100 markets."""
    row_id = col("id")
    base_dir = str(tmp_path_factory.mktemp("markets"))
    candles_df = spark.range(MARKETS * HOURS).select(
        lit("north").alias("exchange"),
        concat(lit("A"), row_id % MARKETS).alias("asset"),
        lit("ZZZ").alias("currency"),
        from_epoch(to_epoch_seconds(BASE_TIME) + floor(row_id / MARKETS) * 3_600).alias(
            "start"
        ),
        *(lit(1.0).alias(name) for name in CANDLE_VALUE_COLUMNS[:-1]),
        row_id.alias("trades"),
    )
    CandleStore(spark, f"{base_dir}/store").import_feed(candles_df)
    write_rows(Path(base_dir, "datasets.parquet"), "datasets", [])
    return base_dir


def test_single_market_requests_scan_small_fraction_of_store(
    spark, tables, store_dir, out_dir
):
    data_dir = tables.fill(
        runs=[run(n, asset="A7", candle_size=n * 1_440) for n in (1, 2)]
    )
    records_read = count_records_read(
        spark, lambda: candles.candle_pull(spark, data_dir, out_dir, store_dir)
    )
    output_df = spark.read.parquet(f"{out_dir}/candles")
    assert output_df.agg(F.sum("volume")).first()[0] == 2 * HOURS
    assert HOURS <= records_read < MARKETS * HOURS / 10


@pytest.mark.parametrize("named_markets", [1_000, 1])
def test_long_request_does_not_widen_scan_for_other_markets(
    spark, store_dir, monkeypatch, named_markets
):
    monkeypatch.setattr(candle_store, "MAX_NAMED_MARKETS", named_markets)
    time_ranges = spark.createDataFrame(
        [("north", "A0", "ZZZ", -(2**62), 2**62)]
        + [
            (
                "north",
                f"A{n}",
                "ZZZ",
                to_epoch_seconds(at(0)),
                to_epoch_seconds(at(days=31)),
            )
            for n in range(MARKETS)
        ],
        f"{MARKET_FIELDS}, first bigint, end bigint",
    )
    filtered_df = prefilter_candles(
        CandleStore(spark, f"{store_dir}/store").scan(), time_ranges
    )
    bucket_counts = filtered_df.groupBy("month_end").agg(
        count_distinct("market_bucket")
    )
    assert dict(bucket_counts.collect()) == {
        "2023-10-31": 16,
        "2023-11-30": 1,
        "2023-12-31": 1,
    }
    assert filtered_df.filter("asset = 'A0'").count() == HOURS
    assert count_records_read(spark, filtered_df.count) == filtered_df.count()


def test_splitting_joint_frame_into_blocks_at_most_doubles_records_read(
    spark, sample_dir, cut_series
):
    unsplit_records = count_records_read(
        spark, lambda: frames.joint_frame(spark, sample_dir)
    )
    cut_series(100)
    split_records = count_records_read(
        spark, lambda: frames.joint_frame(spark, sample_dir)
    )
    assert unsplit_records < split_records <= 2 * unsplit_records


def test_block_summaries_handle_mixed_signs_and_nulls(spark, tables, cut_series):
    rng = Random(5)

    def random_value() -> float | None:
        return rng.choice([None, 0.0, *(rng.gauss(0, 9) for _ in range(3))])

    candle_keys = [(run_id, minute) for run_id in range(12) for minute in range(70)]
    data_dir = tables.fill(
        result_runs=[
            (n, "north", "AAA", "ZZZ", 1, "own", 0, 2.0, random_value())
            for n in range(12)
        ],
        result_candles=[
            (run_id, at(minute), 1.0, 1.0, 1.0, random_value())
            for run_id, minute in candle_keys
        ],
        result_trades=[
            (
                run_id,
                index,
                at(minute),
                rng.choice(["buy", "sell"]),
                random_value(),
                random_value(),
            )
            for index, (run_id, minute) in enumerate(rng.choices(candle_keys, k=120))
        ],
    )
    cut_series(8)
    assert_matches_sql(
        frames.joint_frame(spark, data_dir), data_dir, frames_sql.JOINT_FRAME
    )
