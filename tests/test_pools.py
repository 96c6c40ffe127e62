"""High-cardinality streams pay Spark's per-group overhead only once per key pool."""

from pathlib import Path

from pyspark.sql.functions import count_distinct

from tests.helpers import assert_matches_sql, at, candle, run, make_tick, write_rows
from tickloom.plans import streams, streams_sql
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.streaming import state, ticks
from tickloom.streaming.feeds import read_feed
from tickloom.streaming.jobs import StreamJob

MARKETS, POOLS = 12, 3


def make_high_volume_feed(first_minute: int = 0) -> dict[str, list[dict]]:
    tick_rows = [
        make_tick(
            n,
            at(first_minute + n // MARKETS),
            100.0 + n * 7 % 23,
            asset=f"A{n % MARKETS}",
        )
        for n in range(40 * MARKETS)
    ]
    run_rows = [
        run(n, asset=f"A{n % MARKETS}", slippage=n / 100) for n in range(3 * MARKETS)
    ]
    return {"ticks": tick_rows, "runs": run_rows}


def count_checkpointed_groups(spark, out_dir: str) -> list[int]:
    state_reader = spark.read.format("statestore")
    return [
        state_reader.load(f"{out_dir}/progress/{name}").count()
        for name in ("advice", "balances")
    ]


def test_live_paper_trading_bounds_state_group_count(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(state, "POOLS", POOLS)
    data_dir = tables.fill(**make_high_volume_feed())
    balances = streams.live_paper_trading(spark, data_dir, out_dir)
    assert_matches_sql(balances, data_dir, streams_sql.LIVE_PAPER_TRADING)
    assert count_checkpointed_groups(spark, out_dir) == [POOLS, POOLS]


def test_finalized_minute_candles_are_not_broadcast(spark, tables, out_dir, capsys):
    rows = make_high_volume_feed()
    landing_dir = Path(out_dir, "landing")
    write_rows(landing_dir / "0.parquet", "ticks", rows["ticks"])
    candle_sizes = tables.frame("runs", rows["runs"][:MARKETS]).select(
        *MARKET_KEYS, "candle_size"
    )
    with StreamJob(spark, out_dir, partitions=2) as job:
        tick_stream = read_feed(spark, str(landing_dir), "ticks")
        read_bars = job.append(
            ticks.build_finalized_bars(tick_stream, candle_sizes), "bars"
        )
        job.catch_up()
        spark.streams.active[0].explain()
    assert read_bars().agg(count_distinct("asset")).first()[0] == MARKETS
    assert "Broadcast" not in capsys.readouterr().out


def test_warm_paper_trading_bounds_state_group_count(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(state, "POOLS", POOLS)
    history = [
        candle(n // MARKETS, 90.0 + n % 17, asset=f"A{n % MARKETS}") for n in range(240)
    ]
    data_dir = tables.fill(candles=history, **make_high_volume_feed(first_minute=20))
    balances = streams.warm_paper_trading(spark, data_dir, out_dir)
    assert_matches_sql(balances, data_dir, streams_sql.WARM_PAPER_TRADING)
    assert count_checkpointed_groups(spark, out_dir) == [POOLS, POOLS]
