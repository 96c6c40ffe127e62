"""Streaming jobs for live and recently completed runs: positions, reports and joined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.partitions import lookup
from tickloom.operators import ledger
from tickloom.sources.documents import decode_documents, extract_report_fields
from tickloom.sources.responses import get_rejected_responses
from tickloom.sources.schemas import RUN_KEYS
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import run_concurrently
from tickloom.streaming.accounts import compute_position_updates
from tickloom.streaming.feeds import with_watermark
from tickloom.streaming.jobs import StreamReader, StreamJob

LEDGER_SCHEMA = """
    run_id bigint, trade_seq bigint, date timestamp_ntz, action string, price double,
    amount double, balance double"""
POSITIONS_SCHEMA = """
    run_id bigint, trades bigint, lastAction string, last_trade_at timestamp_ntz,
    last_start timestamp_ntz, asset_held double, currency_held double, worth double"""
REPORT_METRICS = ("startPrice", "startBalance", "balance", "relativeProfit", "market")
REPORTS_SCHEMA = "run_id bigint, response_id bigint, versions bigint, " + ", ".join(
    f"{name} double" for name in REPORT_METRICS
)
REJECTED_DOCUMENTS_SCHEMA = """
    response_id bigint, run_id bigint, received_at timestamp_ntz, fault string, request string,
    body string"""


def start_positions(
    job: StreamJob, advice_log: DataFrame, runs: DataFrame
) -> StreamReader:
    """Append each run's trades to ``ledger`` and upsert its latest holdings into ``positions``."""
    trades = job.table("ledger", LEDGER_SCHEMA)
    positions = job.keyed_table("positions", POSITIONS_SCHEMA, RUN_KEYS)
    output_columns = positions.read().columns

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        latest_positions = updates.filter("is_last").withColumnRenamed(
            "start", "last_start"
        )
        run_concurrently(
            job.spark,
            lambda: trades.write(
                ledger.select_trades(updates, "amount", "balance"), batch_id
            ),
            lambda: positions.upsert(latest_positions.select(output_columns), batch_id),
        )

    advice_with_accounts = lookup(
        ledger.filter_priced_advice(advice_log), ledger.initial_accounts(runs), RUN_KEYS
    )
    job.each_batch(
        compute_position_updates(advice_with_accounts), "positions", write_batch
    )
    return positions.read


def start_reports(job: StreamJob, responses: DataFrame) -> StreamReader:
    """Upsert each run's latest report into ``reports``, regardless of document arrival order.

    Each body is decoded once into the narrow table ``decoded_documents``, which feeds both
    ``reports`` and the quarantine table ``rejected_documents``.
    """
    reports = job.keyed_table("reports", REPORTS_SCHEMA, RUN_KEYS)
    quarantine = job.table("rejected_documents", REJECTED_DOCUMENTS_SCHEMA)
    report_fields = extract_report_fields()

    def quarantine_rejected(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write(get_rejected_responses(batch_df), batch_id)

    def upsert_reports(batch_df: DataFrame, batch_id: int) -> None:
        reports.upsert(materialize(batch_df), batch_id)

    projected_df = decode_documents(responses).select(
        "response_id",
        "run_id",
        "received_at",
        "fault",
        when(isnotnull("fault"), col("request")).alias("request"),
        "body",
        *[report_fields[name].alias(name) for name in REPORT_METRICS],
    )
    decoded_df = job.relay(projected_df, "decoded_documents")
    valid_df = decoded_df.filter(isnull("fault"))
    latest_reports = valid_df.groupBy("run_id").agg(
        F.max("response_id").alias("response_id"),
        count("*").alias("versions"),
        *[max_by(name, "response_id").alias(name) for name in REPORT_METRICS],
    )
    job.each_batch(decoded_df, "rejected_documents", quarantine_rejected)
    job.each_batch(latest_reports, "reports", upsert_reports, mode="update")
    return reports.read


def start_joint_rows(
    job: StreamJob, candles: DataFrame, indicators: DataFrame, trades: DataFrame
) -> StreamReader:
    """Join each candle with its histogram value and trades, and append to ``joint_rows``.

    The three streams are unioned and aggregated by run and timestamp. This also deduplicates them,
    and needs one state store where separate deduplications and outer joins would need eleven. A
    timestamp is emitted once the slowest stream's watermark passes it, so any stream may run ahead.
    """
    trade_struct = struct("trade_seq", "action", "amount", "balance")
    join_keys = ("run_id", col("date").alias("start"))
    events, *other_streams = (
        with_watermark(stream, "start")
        for stream in (
            candles.select("run_id", "start", "close", lit(True).alias("has_candle")),
            indicators.select(*join_keys, col("indicators")["hist"].alias("ind_hist")),
            trades.select(*join_keys, trade_struct.alias("trade")),
        )
    )
    for other_stream in other_streams:
        events = events.unionByName(other_stream, allowMissingColumns=True)
    joined_df = (
        events.groupBy("run_id", "start", "event_time")
        .agg(
            *[F.max(name).alias(name) for name in ("has_candle", "close", "ind_hist")],
            collect_set("trade").alias("trades"),
        )
        .filter("has_candle")
        .withColumn("trade", explode_outer("trades"))
        .select(
            "run_id",
            "start",
            "trade.trade_seq",
            "close",
            "ind_hist",
            "trade.action",
            "trade.amount",
            "trade.balance",
        )
    )
    return job.append(joined_df, "joint_rows")
