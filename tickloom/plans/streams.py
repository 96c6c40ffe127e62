"""Streaming jobs that replay the recorded tables until all input is processed.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. To process live data instead,
pass a stream from ``read_feed`` to the functions in :mod:`tickloom.streaming`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tickloom.functions.times import epoch_seconds
from tickloom.operators.ticks import is_usable, timing_error_reason
from tickloom.sources.market_data import load_candles
from tickloom.sources.schemas import MARKET_KEYS, RUN_KEYS
from tickloom.sources.tables import resolve_output_folder, read_table
from tickloom.strategies import Checksum, Strategy, StrategyRegistry, default_registry
from tickloom.streaming import candles, paper, runs, ticks
from tickloom.streaming.feeds import FeedReplay
from tickloom.streaming.jobs import StreamReader, StreamJob
from tickloom.streaming.warm_up import HISTORY_BARS, WarmUpConfig


def stream_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, minutes: int = 60
) -> DataFrame:
    """Aggregate the live trade feed into finalized candles."""
    start_fn = partial(ticks.start_candles, minutes=minutes)
    return _run_replay_job(spark, data_dir, out_dir, start_fn, "ticks", mark_end=True)


def live_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = Checksum(),
    minutes: int = 5,
) -> DataFrame:
    """Aggregate the live trade feed into finalized candles and score each with a strategy."""
    start_fn = partial(ticks.start_live_advice, strategy=strategy, minutes=minutes)
    return _run_replay_job(spark, data_dir, out_dir, start_fn, "ticks", mark_end=True)


def live_paper_trading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry: StrategyRegistry | None = None,
) -> DataFrame:
    """Paper trade each run request on the live feed, with advice, trades and balance per bar."""
    runs_df = read_table(spark, data_dir, "runs")
    registry = registry or default_registry()
    start_fn = partial(paper.start_paper_trading, runs=runs_df, registry=registry)
    return _run_paper_trading(spark, data_dir, out_dir, start_fn)


def warm_paper_trading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry: StrategyRegistry | None = None,
    store_dir: str | None = None,
    history_bars: int = HISTORY_BARS,
) -> DataFrame:
    """Paper trade with strategies warmed up on stored candles, so they can trade immediately.

    Cuts over to the live feed at the minute of its first usable, on-time tick. Writes the same
    tables as :func:`live_paper_trading`, plus the warm-up history to ``stored_bars``.
    """
    runs_df = read_table(spark, data_dir, "runs")
    registry = registry or default_registry()
    on_time_ticks_df = read_table(spark, data_dir, "ticks").filter(
        is_usable() & timing_error_reason().isNull()
    )
    (live_from,) = on_time_ticks_df.agg(zeroifnull(epoch_seconds(F.min("ts")))).first()
    warm_up_config = WarmUpConfig(
        load_candles(spark, store_dir or data_dir), live_from, history_bars
    )
    start_fn = partial(
        paper.start_paper_trading,
        runs=runs_df,
        registry=registry,
        warm_up=warm_up_config,
    )
    return _run_paper_trading(spark, data_dir, out_dir, start_fn)


def stream_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the catalog of recorded time ranges from the live trade feed."""
    return _run_replay_job(spark, data_dir, out_dir, ticks.start_ranges, "ticks")


def stream_drawdown_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a market's live price falls three percent below its running peak."""
    return _run_replay_job(
        spark, data_dir, out_dir, ticks.start_drawdown_alerts, "ticks", keys=MARKET_KEYS
    )


def stream_window_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Emit every full window, then return each market's candle counts and buffered candles."""
    start_fn = partial(candles.start_windows, size=size)
    return _run_replay_job(
        spark, data_dir, out_dir, start_fn, "candles", keys=MARKET_KEYS
    )


def stream_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry: StrategyRegistry | None = None,
) -> DataFrame:
    """Generate advice for each incoming candle using the strategies requested for its market."""
    runs_df = read_table(spark, data_dir, "runs")
    start_fn = partial(
        candles.start_advice, runs=runs_df, registry=registry or default_registry()
    )
    return _run_replay_job(
        spark, data_dir, out_dir, start_fn, "candles", keys=MARKET_KEYS
    ).drop("extras")


def stream_macd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the MACD indicator and its advice as candles arrive."""
    return _run_replay_job(
        spark, data_dir, out_dir, candles.start_macd, "candles", keys=MARKET_KEYS
    )


def stream_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each live run's position and holdings as its advice arrives."""
    start_fn = partial(runs.start_positions, runs=read_table(spark, data_dir, "runs"))
    return _run_replay_job(
        spark, data_dir, out_dir, start_fn, "advice_log", keys=RUN_KEYS
    )


def stream_result_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest backtest documents as they arrive and return the latest report for each run."""
    return _run_replay_job(spark, data_dir, out_dir, runs.start_reports, "responses")


def stream_joint_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the candle, indicator and trade streams of running backtests."""
    tables = ("result_candles", "result_indicators", "result_trades")
    return _run_replay_job(
        spark, data_dir, out_dir, runs.start_joint_rows, *tables, mark_end=True
    )


def _run_paper_trading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    start_fn: Callable[..., StreamReader],
) -> DataFrame:
    """Replay ticks in large micro-batches, since each batch processes every run.

    Each run receives only its aggregated bars, not the raw ticks.
    """
    balances_df = _run_replay_job(
        spark, data_dir, out_dir, start_fn, "ticks", mark_end=True, files_per_core=4
    )
    return balances_df.drop("trade_seq")


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    start_fn: Callable[..., StreamReader],
    *tables: str,
    keys: Sequence[str] = (),
    mark_end: bool = False,
    files_per_core: int = 1,
) -> DataFrame:
    """Start a streaming job once, replay ``tables`` through it and return the result.

    ``keys`` are the grouping keys of the job's stateful operator.
    """
    with StreamJob(spark, resolve_output_folder(spark, out_dir)) as job:
        feeds_dir = f"{job.folder}/feeds"
        replay = FeedReplay(
            spark, data_dir, feeds_dir, tables, keys, mark_end, files_per_core
        )
        read_result = start_fn(job, *replay.streams())
        replay.play(job.catch_up)
    return read_result()
