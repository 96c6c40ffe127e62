"""Jobs that query and maintain the candle store and screen its markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tickloom.operators import candles, requests, screening
from tickloom.sources import responses
from tickloom.sources.candle_store import CandleStore
from tickloom.sources.market_data import STORE, load_candles, load_catalog
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import (
    resolve_output_folder,
    read_table,
    run_concurrently,
    write_by_run,
    write_table,
)

BAR_SIZES = (15, 60, 360, 1440)


@scratch_scope()
def candle_pull(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Return the candles in each request's date range, resampled to its candle size.

    Writes ``candles`` and ``rejected_runs``. Use ``read_run`` to read one request's output from
    ``candles``, or ``Workspace.candles`` to run a single request. Candles and the catalog are read
    from ``store_dir`` if provided.
    """
    out_dir, store_dir = resolve_output_folder(spark, out_dir), store_dir or data_dir
    runs = read_table(spark, data_dir, "runs")
    resolved_plan = requests.resolve_requests(
        runs, load_catalog(spark, store_dir), date_pattern
    )
    resolved, run_count = run_concurrently(
        spark, lambda: materialize(resolved_plan), runs.count
    )

    def write_requested_bars() -> DataFrame:
        accepted = resolved.filter(requests.is_accepted())
        bars = candles.requested_bars(load_candles(spark, store_dir), accepted)
        return write_by_run(bars, f"{out_dir}/candles", run_count)

    written, _ = run_concurrently(
        spark,
        write_requested_bars,
        lambda: write_table(
            resolved.filter(~requests.is_accepted()), f"{out_dir}/rejected_runs"
        ),
    )
    return written


def candle_resample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = BAR_SIZES,
) -> DataFrame:
    """Resample all usable candles to ``sizes`` and write ``bars``, partitioned by candle size."""
    usable = candles.usable_candles(read_table(spark, data_dir, "candles"))
    path = f"{resolve_output_folder(spark, out_dir)}/bars"
    return write_table(candles.resample_to_sizes(usable, sizes), path, ["candle_size"])


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars, forward-filling gaps of up to one day with flat bars."""
    usable = candles.usable_candles(read_table(spark, data_dir, "candles"))
    hourly_bars = materialize(candles.resample(usable, 60))
    return candles.fill_gaps(
        hourly_bars, candles.market_series(hourly_bars), 60, max_gap_minutes=24 * 60
    )


def candle_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the duplicate, invalid and valid stored candles per market.

    Writes the deduplicated candles to ``candles``, partitioned by ``verdict``. The
    ``verdict=valid`` partition holds the clean data; the others hold quarantined rows.
    """
    validated = candles.validate_candles(read_table(spark, data_dir, "candles"))
    path = f"{resolve_output_folder(spark, out_dir)}/candles"
    return candles.count_validation_results(write_table(validated, path, ["verdict"]))


@scratch_scope()
def candle_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Upsert the fetched one-minute candles and return the updated store.

    Upserts into ``store``, which is initialized from the stored candles, and writes
    ``rejected_responses`` and ``rejected_candles``. If ``feed`` (candles aggregated from trades)
    is provided, it is imported in the same write.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = CandleStore(spark, f"{out_dir}/{STORE}")
    decoded = materialize(
        responses.decode_candle_responses(read_table(spark, data_dir, "responses"))
    )
    fetched = responses.explode_candle_responses(decoded)
    is_valid = isnull("fault")

    def update_store() -> None:
        with store.single_write():
            store.upsert(
                fetched.filter(is_valid), read_table(spark, data_dir, "candles")
            )
            if feed is not None:
                store.import_feed(feed)

    run_concurrently(
        spark,
        update_store,
        lambda: write_table(fetched.filter(~is_valid), f"{out_dir}/rejected_candles"),
        lambda: write_table(
            responses.get_rejected_responses(decoded), f"{out_dir}/rejected_responses"
        ),
    )
    return store.read()


def market_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by buy-and-hold return for each month and currency."""
    usable = candles.usable_candles(read_table(spark, data_dir, "candles"))
    return screening.best_markets_by_month(usable)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of candle-to-candle returns per market, for tuning thresholds and stops."""
    stored_candles = read_table(spark, data_dir, "candles")
    return screening.return_quantiles(*candles.market_history(stored_candles))
