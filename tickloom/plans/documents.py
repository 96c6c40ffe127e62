"""Jobs that process raw backtest documents received from a trading server.

Valid documents are deduplicated by run, keeping the one with the highest ``response_id``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tickloom.operators import results
from tickloom.operators.ranking import last_n_per_group
from tickloom.operators.reports import monthly_profits
from tickloom.sources import documents
from tickloom.sources.archive import Archive
from tickloom.sources.responses import get_rejected_responses
from tickloom.sources.schemas import RUN_KEYS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import (
    resolve_output_folder,
    read_table,
    write_table,
    write_tables,
)


def build_result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's performance report, using its first candle's close as the start price."""
    decoded = documents.decode_documents(read_table(spark, data_dir, "responses"))
    return last_n_per_group(documents.reports(decoded), RUN_KEYS, "response_id")


def result_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the documents into tables and return the load status of each response.

    Overwrites ``candles``, ``indicators``, ``trades``, ``roundtrips``, ``reports`` and
    ``rejected_responses``.
    """
    decoded, latest_docs = _load_documents(spark, data_dir)
    sections = documents.split_documents(latest_docs)
    write_tables(
        resolve_output_folder(spark, out_dir),
        candles=sections.candles,
        indicators=sections.indicators,
        trades=sections.trades,
        roundtrips=sections.roundtrips,
        reports=documents.reports(latest_docs),
        rejected_responses=get_rejected_responses(decoded),
    )
    return documents.build_load_summary(decoded, latest_docs.select("response_id"))


def indicator_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the documents to one row per indicator value, for any set of indicator names.

    Also writes the values to ``indicators`` in wide format, with one column per indicator.
    """
    _, latest_docs = _load_documents(spark, data_dir)
    indicators = materialize(documents.split_documents(latest_docs).indicators)
    wide_df = indicators.select(
        "run_id", "update_idx", "date", *results.indicator_columns(indicators)
    )
    write_table(wide_df, f"{resolve_output_folder(spark, out_dir)}/indicators")
    return results.long_indicators(indicators)


@scratch_scope()
def result_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    short_ratio: float = 0.0,
) -> DataFrame:
    """Analyse the documents end to end and return the monthly profits.

    Writes ``reports``, ``joint_frames``, ``monthly_profits`` and ``rejected_responses``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    decoded, latest_docs = _load_documents(spark, data_dir)
    sections = documents.split_documents(latest_docs)
    sections = replace(sections, indicators=materialize(sections.indicators))
    frame = results.joint_frame_layout(
        results.document_frame(sections, short_ratio),
        results.indicator_columns(sections.indicators),
    )
    written = write_tables(
        out_dir,
        joint_frames=frame,
        reports=documents.reports(latest_docs),
        rejected_responses=get_rejected_responses(decoded),
    )
    return write_table(
        monthly_profits(written["joint_frames"]), f"{out_dir}/monthly_profits"
    )


def result_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the documents into the archive and return a summary of each run's source and contents.

    The merged archive is published as a new version under ``out_dir`` and can be read with
    ``Archive.newest``. The first merge starts from the archive in ``data_dir``; later merges start
    from the latest published version. Each incoming run's row is rebuilt from its request. Runs
    whose request is missing the market, candle size or strategy go to ``rejected_runs`` instead.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archive = Archive.newest(spark, out_dir) or Archive.read(spark, data_dir)
    _, latest_docs = _load_documents(spark, data_dir)
    sections = documents.split_documents(latest_docs)
    incoming = replace(sections, runs=materialize(results.incoming_runs(sections)))
    write_table(incoming.runs.filter(isnotnull("fault")), f"{out_dir}/rejected_runs")
    merged = results.merge_archives(archive, incoming).publish(out_dir)
    return results.merge_summary(archive, incoming, merged)


def _load_documents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode the backtest responses once; return all of them and the latest valid one per run."""
    decoded = materialize(
        documents.decode_documents(read_table(spark, data_dir, "responses"))
    )
    latest_ids = materialize(documents.get_latest_response_ids(decoded))
    return decoded, decoded.join(latest_ids, "response_id", "left_semi")
