"""Jobs that maintain the market data catalog and resolve requests against it."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import format_iso
from tickloom.operators import backfill, catalog, requests
from tickloom.operators.candles import filter_by_markets
from tickloom.sources import responses
from tickloom.sources.market_data import CATALOG, load_candles, load_catalog
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import (
    resolve_output_folder,
    read_table,
    write_json,
    write_table,
    write_tables,
)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets listed in each raw catalog response, with their ranges still nested."""
    scans = responses.decode_scans(read_table(spark, data_dir, "responses"))
    return responses.explode_scan_datasets(scans)


@scratch_scope()
def catalog_ranges_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the raw catalog responses to one row per market and date range, as received.

    Writes ``ranges`` and ``rejected_responses``.
    """
    scans = materialize(
        responses.decode_scans(read_table(spark, data_dir, "responses"))
    )
    ranges = catalog.flatten_ranges(responses.explode_scan_datasets(scans)).select(
        "response_id",
        "dataset_idx",
        "range_idx",
        *MARKET_KEYS,
        "range_from",
        "range_to",
    )
    return write_tables(
        resolve_output_folder(spark, out_dir),
        ranges=ranges,
        rejected_responses=responses.get_rejected_responses(scans),
    )["ranges"]


def market_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the saved catalog's ranges to the requested markets."""
    ranges = catalog.flatten_ranges(read_table(spark, data_dir, "datasets"))
    return filter_by_markets(ranges, read_table(spark, data_dir, "runs"))


def first_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's first range, which is the default for requests without dates."""
    return catalog.first_ranges(load_catalog(spark, data_dir))


@scratch_scope()
def catalog_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each market's contiguous ranges in the candle store and write ``catalog`` as JSON."""
    ranges = catalog.discover_ranges(load_candles(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir)}/{CATALOG}"
    written = write_json(catalog.nest_ranges(ranges, "candles"), path)
    return catalog.flatten_ranges(written, "candles")


@scratch_scope()
def catalog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the saved catalog and new scans into disjoint ranges. Writes the nested ``catalog``."""
    saved_catalog = read_table(spark, data_dir, "datasets")
    entries = saved_catalog.unionByName(
        catalog_scan(spark, data_dir), allowMissingColumns=True
    )
    merged = catalog.merge_ranges(catalog.flatten_ranges(entries))
    path = f"{resolve_output_folder(spark, out_dir)}/{CATALOG}"
    written = write_table(catalog.nest_ranges(merged, "sources"), path)
    return catalog.flatten_ranges(written, "sources")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each saved catalog range is covered by stored candles."""
    return catalog.range_coverage(
        load_catalog(spark, data_dir), load_candles(spark, data_dir)
    )


def run_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every request with its defaults applied, resolved date bounds and status.

    Writes accepted requests, with all their columns, to ``runs`` and the rest to ``rejected_runs``.
    """
    resolved = requests.resolve_requests(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "datasets")
    )
    accepted, rejected = write_tables(
        resolve_output_folder(spark, out_dir),
        runs=resolved.filter(requests.is_accepted()),
        rejected_runs=resolved.filter(~requests.is_accepted()),
    ).values()
    return accepted.unionByName(rejected).select(
        "run_id",
        "status",
        format_iso("date_from").alias("date_from"),
        format_iso("date_to").alias("date_to"),
        "history_size",
        "fee",
        "slippage",
        "asset0",
        "currency0",
        "risk_free_return",
        "short_ratio",
    )


@scratch_scope()
def candle_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the non-overlapping ranges of requested minutes that are missing from the store.

    Writes the ranges to ``stretches``, one JSON trading server request per range to
    ``fetch_requests``, and rejected requests to ``rejected_runs``. Candles and the catalog are read
    from ``store_dir`` if provided.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store_dir = store_dir or data_dir
    runs = read_table(spark, data_dir, "runs")
    resolved = requests.resolve_requests(runs, load_catalog(spark, store_dir))
    covered_ranges = catalog.discover_ranges(load_candles(spark, store_dir))
    missing_ranges = write_tables(
        out_dir,
        stretches=backfill.find_missing_ranges(
            resolved.filter(requests.is_accepted()), covered_ranges
        ),
        rejected_runs=resolved.filter(~requests.is_accepted()),
    )["stretches"]
    write_json(backfill.fetch_requests(missing_ranges), f"{out_dir}/fetch_requests")
    return missing_ranges


def find_unmatched_markets(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return requests that omit a date and have no catalog range, or raise if ``strict`` is set."""
    return requests.unmatched_requests(
        read_table(spark, data_dir, "runs"),
        read_table(spark, data_dir, "datasets"),
        strict,
    )
