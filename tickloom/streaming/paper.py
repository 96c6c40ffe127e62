"""Paper trading: run each request against the live feed with its own bars, strategy and costs.

Three queries are chained through intermediate tables. Bars are built once per market and candle
size, advice is computed once per distinct strategy configuration, and only accounts are per run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, md5, struct, to_json, when

from tickloom.functions.partitions import lookup
from tickloom.operators import ledger, macd
from tickloom.operators.backtest import check_strategies
from tickloom.operators.requests import is_accepted, with_defaults
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import run_concurrently, write_table
from tickloom.strategies import StrategyRegistry
from tickloom.streaming import accounts, windows
from tickloom.streaming.jobs import StreamReader, StreamJob
from tickloom.streaming.runs import LEDGER_SCHEMA
from tickloom.streaming.ticks import build_finalized_bars, quarantine_rejected_ticks
from tickloom.streaming.warm_up import WarmUpConfig, build_bars_with_warm_up

BALANCES_SCHEMA = """
    run_id bigint, start timestamp_ntz, close double, advice string, trade_seq bigint,
    action string, amount double, balance double, currentBalance double, stratDrawdown double"""

_SERIES_KEYS = [*MARKET_KEYS, "candle_size"]
_ADVISER_KEYS = [*_SERIES_KEYS, "strategy", "params", "history_size"]


def start_paper_trading(
    job: StreamJob,
    ticks: DataFrame,
    runs: DataFrame,
    registry: StrategyRegistry,
    warm_up: WarmUpConfig | None = None,
) -> StreamReader:
    """Append to ``bars``, ``advice``, ``balances`` and ``trades`` as bars are finalized.

    Invalid requests are written to ``rejected_runs`` and invalid ticks to ``rejected_ticks``.
    Request date ranges are ignored. Returns a reader for ``balances``.

    With ``warm_up``, strategies first process the historical bars, whose advice has ``is_live``
    set to false. Each account still opens on its first live bar, where it takes the position
    that the warm-up advice ended in.
    """
    size_status = when(col("candle_size") < 1, "bad_size").otherwise("ok")
    validated_runs = check_strategies(
        with_defaults(runs).withColumn("status", size_status), registry
    )
    accepted_runs, _ = run_concurrently(
        job.spark,
        lambda: materialize(_with_adviser_id(validated_runs.filter(is_accepted()))),
        lambda: write_table(
            validated_runs.filter(~is_accepted()), f"{job.folder}/rejected_runs"
        ),
    )
    advisers = accepted_runs.select("adviser_id", *_ADVISER_KEYS).distinct()
    candle_sizes = materialize(advisers.select(_SERIES_KEYS).distinct())
    strategies = StrategyRegistry(**{macd.STRATEGY_NAME: macd.Macd(), **registry})
    balances = job.table("balances", BALANCES_SCHEMA)
    trades = job.table("trades", LEDGER_SCHEMA)
    output_columns = balances.read([]).columns

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = balances.write(batch_df.select(output_columns), batch_id)
        trades.write(ledger.select_trades(written_df, "amount", "balance"), batch_id)

    quarantine_rejected_ticks(job, ticks)
    if warm_up is None:
        bars = job.relay(build_finalized_bars(ticks, candle_sizes), "bars")
        is_live = lit(True)
    else:
        bars, is_live = build_bars_with_warm_up(job, ticks, candle_sizes, warm_up)
    scored_bars = windows.apply_strategies(
        bars, advisers, _SERIES_KEYS, ["start"], strategies
    )
    projected_df = scored_bars.select(
        "adviser_id", "start", "close", "advice", is_live.alias("is_live")
    )
    advice = job.relay(projected_df, "advice")
    advice_with_accounts = lookup(
        advice, ledger.initial_accounts(accepted_runs, "adviser_id"), ["adviser_id"]
    )
    job.each_batch(
        accounts.compute_running_balances(advice_with_accounts), "balances", write_batch
    )
    return balances.read


def _with_adviser_id(runs: DataFrame) -> DataFrame:
    """Add ``adviser_id``, a hash of the adviser keys that is stable as the set of requests changes.

    MACD must also process the warm-up bars, so its ``history_size`` is moved into ``params``.
    """
    is_macd = isnotnull("settings")
    macd_params = when(is_macd, to_json(struct("settings", "history_size")))
    adviser_columns = {
        "params": macd_params.otherwise(col("strategy_params")),
        "history_size": when(is_macd, 0).otherwise(col("history_size")),
    }
    return runs.withColumns(adviser_columns).withColumn(
        "adviser_id", md5(to_json(struct(*_ADVISER_KEYS)))
    )
