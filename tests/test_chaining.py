"""End-to-end test in which each job reads the previous job's output."""

from tests.helpers import DEFAULT_MARKET_KEY, at, run, make_tick
from tickloom.plans import candles, catalog, feed
from tickloom.workspace import Workspace


def test_pipeline_from_ticks_through_catalog_to_backtest(spark, tables, out_dir):
    ticks = [make_tick(n, at(n), 100.0 + n) for n in range(12)]
    feed.tick_candles(spark, tables.fill(ticks=ticks), out_dir)
    catalog.catalog_rebuild(spark, out_dir, out_dir)
    report = (
        Workspace(spark, out_dir)
        .backtest(DEFAULT_MARKET_KEY, 1, "momentum", history_size=0)
        .report
    )
    assert (report["startTime"], report["endPrice"], report["trades"]) == (
        at(9),
        111.0,
        1,
    )
