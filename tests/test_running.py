"""Tests for the CLI and scratch directory cleanup."""

from pathlib import Path

from tests.helpers import assert_rows, at, make_tick
from tickloom.__main__ import main
from tickloom.sources.scratch import materialize, scratch_scope


def test_cli_writes_tables_and_result(spark, tables, out_dir, capsys):
    main(
        [
            "tick_candles",
            tables.fill(ticks=[make_tick(1, at(0.5), 12.5)]),
            "--out",
            out_dir,
        ]
    )
    assert "12.5" in capsys.readouterr().out
    for table in ("candles", "result"):
        output_df = spark.read.parquet(f"{out_dir}/{table}")
        assert_rows(output_df.select("start", "close"), [(at(0), 12.5)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert str(checkpoint_dir) in materialize(spark.range(5)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3
