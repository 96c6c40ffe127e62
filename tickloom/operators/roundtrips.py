"""Return statistics, price excursions and trade reconciliation for archived round trips."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.arrays import build_list_array, split_lists
from tickloom.functions.numbers import percent_change
from tickloom.functions.partitions import lookup, spread
from tickloom.operators import folds
from tickloom.operators.intervals import join_points_to_intervals, time_extents
from tickloom.operators.ledger import BUY, SELL, run_series
from tickloom.operators.ranking import exact_median
from tickloom.operators.series import Series
from tickloom.sources.archive import Archive
from tickloom.sources.schemas import RUN_KEYS
from tickloom.sources.scratch import materialize

# A run's trips are hashed into chunks of about this size, solely to distribute the work.
TRIPS_PER_CHUNK = 4_096


def trips_with_returns(trips: DataFrame) -> DataFrame:
    """Select trips with a defined return, with their absolute ``gain`` and percentage ``return``."""
    gain = col("exit_balance") - col("entry_balance")
    return trips.filter((col("entry_balance") > 0) & isnotnull("exit_balance")).select(
        "run_id",
        "entry_at",
        gain.alias("gain"),
        (100 * gain / col("entry_balance")).alias("return"),
    )


def trip_statistics(archive: Archive) -> DataFrame:
    """Compute round-trip statistics per run.

    Includes wins, losses, median, best and worst returns, profit factor and longest losing streak.
    """
    trips = trips_with_returns(archive.distinct().roundtrips)
    gain = col("gain")
    series = Series.measure(archive.roundtrips, RUN_KEYS, "entry_at")
    # Gaps and islands: each non-losing trip starts a new group, so a group's losses are consecutive.
    streaks = (
        series.running(trips, stretch=folds.count(gain >= 0))
        .groupBy("run_id", "stretch")
        .agg(
            count("*").alias("trips"),
            count_if(gain > 0).alias("wins"),
            count_if(gain < 0).alias("losses"),
            F.max("return").alias("best_return"),
            F.min("return").alias("worst_return"),
            F.sum(greatest(gain, lit(0.0))).alias("won"),
            F.sum(greatest(-gain, lit(0.0))).alias("lost"),
        )
    )
    totals = streaks.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in ("trips", "wins", "losses")],
        F.max("best_return").alias("best_return"),
        F.min("worst_return").alias("worst_return"),
        try_divide(F.sum("won"), F.sum("lost")).alias("profit_factor"),
        F.max("losses").alias("longest_losing_streak"),
    )
    return totals.join(exact_median(trips, "run_id", "return"), "run_id").select(
        "run_id",
        "trips",
        "wins",
        "losses",
        col("median").alias("median_return"),
        "best_return",
        "worst_return",
        "profit_factor",
        "longest_losing_streak",
    )


def trip_excursions(archive: Archive, stop_share: float = 0.95) -> DataFrame:
    """Compute each trip's maximum favorable and adverse excursions and trailing stop trigger.

    The stop triggers at the first close below ``stop_share`` times the trip's highest close so far.
    """
    trip_keys = ["run_id", "entry_at"]
    deduped = archive.distinct()
    trips = deduped.roundtrips.select(*trip_keys, "exit_at")
    closes = deduped.candles.filter(col("close") > 0).select("run_id", "start", "close")
    extents = time_extents(archive.candles, RUN_KEYS)
    price_paths = join_points_to_intervals(
        closes, trips, extents, ("entry_at", "exit_at")
    )
    series = run_series(archive.candles).by("entry_at")

    close, peak = col("close"), col("peak")
    stopped_at = when(close < stop_share * peak, col("start"))
    first_close = min_by(close, "start")
    excursions = (
        series.running(price_paths, peak=folds.highest(close).before())
        .groupBy(*trip_keys)
        .agg(
            count("*").alias("candles"),
            percent_change(first_close, F.max(close)).alias("best_pct"),
            percent_change(first_close, F.min(close)).alias("worst_pct"),
            F.max(when(peak.isNull() | (close > peak), col("start"))).alias("best_at"),
            F.min(stopped_at).alias("stop_at"),
            min_by(close, stopped_at).alias("stop_close"),
        )
    )
    return (
        trips.select(*trip_keys)
        .join(excursions, trip_keys, "left")
        .fillna(0, ["candles"])
    )


def audit_trips(archive: Archive) -> DataFrame:
    """Reconcile listed round trips with those implied by the trades and return the mismatches."""
    trip_keys = ["run_id", "entry_at"]
    deduped = archive.distinct()
    series = Series.measure(archive.trades, RUN_KEYS, "trade_seq")
    previous_trade = folds.latest(struct("date", "action", "balance")).before()
    implied_trips = (
        series.running(deduped.trades, entry=previous_trade)
        .filter((col("entry.action") == BUY) & (col("action") == SELL))
        .groupBy("run_id", col("entry.date").alias("entry_at"))
        .agg(
            min_by("date", "trade_seq").alias("implied_exit"),
            min_by("entry.balance", "trade_seq").alias("bought_for"),
            min_by("balance", "trade_seq").alias("sold_for"),
        )
    )
    listed_trips = deduped.roundtrips.withColumnRenamed("exit_at", "listed_exit")
    entry_matches = equal_null("bought_for", "entry_balance")
    exit_matches = equal_null("sold_for", "exit_balance")
    finding = (
        when(isnull("listed_exit"), "not_listed")
        .when(isnull("implied_exit"), "no_trades")
        .when(col("implied_exit") != col("listed_exit"), "exit_differs")
        .when(~(entry_matches & exit_matches), "balance_differs")
    )
    return (
        implied_trips.join(listed_trips, trip_keys, "full")
        .select(*trip_keys, finding.alias("finding"), "implied_exit", "listed_exit")
        .filter(isnotnull("finding"))
    )


def bootstrap_mean_return(
    trips: DataFrame,
    confidence: float = 0.9,
    resamples: int = 1_000,
    min_trips: int = 5,
    part_trips: int = TRIPS_PER_CHUNK,
) -> DataFrame:
    """Bootstrap a confidence interval, ``lower`` to ``upper``, for each run's mean trip return.

    ``trips`` must already be deduplicated. Each resample draws n times with replacement from the
    run's n trips. A single multinomial allocates the draws to chunks, so chunks can be sampled
    independently and summed. Draws are seeded by run and index into sorted returns, so results
    are deterministic regardless of row order or task retries.
    """
    tail_count = round(resamples * (1 - confidence) / 2)
    ranks = [tail_count, resamples - 1 - tail_count]
    trip_returns = trips_with_returns(trips)
    runs = materialize(
        trip_returns.groupBy("run_id")
        .agg(
            count("*").alias("trips"),
            avg("return").alias("mean_return"),
            F.min("return").alias("worst"),
            F.max("return").alias("best"),
        )
        .filter(col("trips") >= min_trips)
        .withColumn("parts", ceil(col("trips") / part_trips))
    )
    chunked = lookup(trip_returns, runs.select("run_id", "parts"), RUN_KEYS).withColumn(
        "part", pmod(xxhash64("entry_at"), "parts")
    )
    layout = sort_array(collect_list(struct("part", "count"))).alias("layout")
    layouts = chunked.groupBy("run_id", "part").count().groupBy("run_id").agg(layout)
    totals = (
        chunked.groupBy("run_id", "part")
        .agg(sort_array(collect_list("return")).alias("returns"))
        .transform(lookup, layouts, RUN_KEYS)
        .transform(spread, "run_id", "part")
        .select("run_id", inline(_resampled_totals(resamples)))
        .groupBy("run_id", "draw")
        .agg(F.sum("total").alias("total"))
        .groupBy("run_id")
        .agg(sort_array(collect_list("total")).alias("totals"))
    )

    def interval_bound(side: int) -> Column:
        total = col("totals")[ranks[side]]
        return greatest("worst", least("best", total / col("trips")))

    return runs.join(totals, "run_id").select(
        "run_id",
        "trips",
        "mean_return",
        interval_bound(0).alias("lower"),
        interval_bound(1).alias("upper"),
    )


def _resampled_totals(resamples: int) -> Column:
    """Sum the returns that each resample draws from the row's chunk."""

    @arrow_udf("array<struct<draw bigint, total double>>")
    def resample(
        returns: pa.Array, sizes: pa.Array, indices: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        tables, resample_ids = [], np.arange(resamples)
        chunks = zip(
            split_lists(returns),
            split_lists(sizes),
            indices.to_pylist(),
            seeds.to_pylist(),
        )
        for values, chunk_sizes, index, seed in chunks:
            counts = _chunk_draw_counts(chunk_sizes, index, abs(seed), resamples)
            samples = np.random.default_rng([abs(seed), index, index]).choice(
                values, counts.sum()
            )
            totals = np.bincount(np.repeat(resample_ids, counts), samples, resamples)
            tables.append({"draw": resample_ids, "total": totals})
        return build_list_array(tables)

    chunk_index = array_position("layout.part", col("part")) - 1
    return resample("returns", "layout.count", chunk_index, xxhash64("run_id"))


def _chunk_draw_counts(
    sizes: np.ndarray, chunk_index: int, seed: int, resamples: int
) -> np.ndarray:
    """Sample one chunk's multinomial counts by binomial bisection, with seeds shared by all chunks."""
    counts = np.full(resamples, sizes.sum())
    low = 0
    high = len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left_probability = sizes[low:middle].sum() / sizes[low:high].sum()
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, left_probability
        )
        if chunk_index < middle:
            counts, high = left_counts, middle
        else:
            counts, low = counts - left_counts, middle
    return counts
