"""Jobs that analyse archived runs at the candle level."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.partitions import lookup
from tickloom.functions.times import timestamp_literal
from tickloom.operators import charts, equity, results
from tickloom.operators.reports import monthly_profits
from tickloom.sources import exports
from tickloom.sources.archive import Archive
from tickloom.sources.batches import BatchTable
from tickloom.sources.schemas import PRICE_COLUMNS, RUN_KEYS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import resolve_output_folder, write_by_run, write_table

# Indicators used by the common strategies. The joint frame schema always includes these.
DEFAULT_INDICATORS = ("macd", "signal", "hist", "rsi", "upper", "lower")


class EquityCurveStore:
    """Incrementally loaded equity curves, with each run's state checkpointed after every batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._curves = BatchTable(spark, f"{folder}/curves")
        self._states = BatchTable(spark, f"{folder}/states", equity.STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the curves from all committed batches."""
        return self._published(self._curves.read(self._states.batches()))

    def append(self, incoming: Archive) -> DataFrame:
        """Extend the curves using only the latest state and ``incoming``, and return the new rows.

        Candles already processed for a run are skipped, so appends are idempotent. A batch is
        committed once its state is written; an uncommitted batch is overwritten by the next append.
        """
        batch_id = self._states.next_batch()
        state = self._states.read(self._states.batches()[-1:])
        curves = self._curves.write(equity.extend_curves(incoming, state), batch_id)
        self._states.write(equity.compute_final_state(state, curves), batch_id)
        return self._published(curves)

    @staticmethod
    def _published(curves: DataFrame) -> DataFrame:
        return curves.select("run_id", "row_no", "start", *equity.CURVE_COLUMNS)


@scratch_scope()
def joint_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    short_ratio: float = 0.0,
) -> DataFrame:
    """Enrich each archived candle with its indicators, trades, round trips, balance and drawdowns.

    Writes ``joint_frames`` with a column for every indicator found. The returned DataFrame
    includes only the indicators in ``DEFAULT_INDICATORS``.
    """
    archive = Archive.read(spark, data_dir)
    frame = equity.archived_frame_with_indicators(archive, short_ratio)
    indicators = lookup(archive.indicators, archive.runs.select("run_id"), RUN_KEYS)
    indicator_cols = results.indicator_columns(indicators, always=DEFAULT_INDICATORS)
    path = f"{resolve_output_folder(spark, out_dir)}/joint_frames"
    written = write_table(results.joint_frame_layout(frame, indicator_cols), path)
    default_cols = [col(results.INDICATOR_PREFIX + name) for name in DEFAULT_INDICATORS]
    return results.joint_frame_layout(written, default_cols)


def joint_frame_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 21),
    last_day: date = date(2023, 10, 22),
) -> DataFrame:
    """Return the joint frame for an inclusive date range, computed from each run's full history."""
    archive = Archive.read(spark, data_dir)
    in_range = equity.in_date_range(first_day, last_day)
    # Skip later candles and runs with no candles in the range, as they cannot affect the result.
    active_run_ids = materialize(
        archive.candles.filter(in_range).select("run_id").distinct()
    )
    history = lookup(
        archive.candles.filter(equity.on_or_before_day(last_day)),
        active_run_ids,
        RUN_KEYS,
    )
    frame = equity.archived_frame(replace(archive, candles=history))
    event_cols = ("action", "lastAction", "profit")
    return frame.filter(in_range).select(
        "run_id", "row_no", "start", "close", *event_cols, *equity.CURVE_COLUMNS
    )


@scratch_scope()
def joint_frame_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2023, 10, 15),
) -> DataFrame:
    """Load the archive into an :class:`EquityCurveStore` in two batches and return the second."""
    archive = Archive.read(spark, data_dir)
    store = EquityCurveStore(spark, resolve_output_folder(spark, out_dir))
    cutoff = timestamp_literal(second_load_from.isoformat())

    def append_batch(compare: Callable[[Column, Column], Column]) -> DataFrame:
        candles = archive.candles.filter(compare(col("start"), cutoff))
        trades = archive.trades.filter(compare(col("date"), cutoff))
        return store.append(replace(archive, candles=candles, trades=trades))

    append_batch(operator.lt)
    return append_batch(operator.ge)


def short_ratio_profit(
    spark: SparkSession, data_dir: str, short_ratios: tuple[float, ...] = (0.25, 0.5)
) -> DataFrame:
    """Simulate each run's per-candle profit with a fraction of its capital always held short."""
    return equity.profit_by_short_ratio(Archive.read(spark, data_dir), short_ratios)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a run was below its peak balance, with its depth and recovery."""
    return equity.drawdown_episodes(Archive.read(spark, data_dir))


def off_grid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades dropped from the joint frame because their timestamp matches no candle start."""
    return equity.find_unmatched_trades(Archive.read(spark, data_dir))


def trade_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell marker positions for each run's price and profit charts."""
    return charts.trade_markers(equity.archived_frame(Archive.read(spark, data_dir)))


@scratch_scope()
def chart_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the points for each run's four chart panels to ``series``, readable by ``read_run``."""
    archive = Archive.read(spark, data_dir)
    frame = equity.archived_frame(archive)
    chart_df = materialize(
        frame.select(
            "run_id", "row_no", "start", "close", "action", *equity.CURVE_COLUMNS
        )
    )
    points = charts.chart_points(chart_df, monthly_profits(chart_df))
    return write_by_run(
        points, f"{resolve_output_folder(spark, out_dir)}/series", archive.runs.count()
    )


def result_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sections: Sequence[str] = exports.ALL_SECTIONS,
    candle_fields: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Export the archived runs as JSON to ``export`` and return a summary of the exported files."""
    archive = Archive.read(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/export"
    exports.export_archive(archive, path, sections, candle_fields)
    return exports.summarize_export(archive.runs, path, sections)
