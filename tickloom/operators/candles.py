"""Clean, validate and resample stored one-minute candles."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
)

from tickloom.functions.numbers import is_finite
from tickloom.functions.partitions import lookup, spread
from tickloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MINUTE,
    bucket_start,
    epoch_seconds,
    from_epoch,
    next_bucket_start,
)
from tickloom.operators import folds
from tickloom.operators.intervals import binned_range_join, time_extents
from tickloom.operators.series import Series
from tickloom.sources.candle_store import prefilter_candles
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_KEYS, PRICE_COLUMNS
from tickloom.sources.scratch import materialize

VALIDATION_STATUSES = ("missing", "bad_price", "bad_shape", "negative", "valid")

# Tile size for joining bars to requests: bars per range bin and requests per salt value.
_TILE_BARS, _TILE_REQUESTS = 4_096, 256
_MARKET_WIDTH_KEY = [*MARKET_KEYS, "width"]
_BAR_KEY = [*_MARKET_WIDTH_KEY, "bucket"]

# Resampling splits each market into periods of this length, assigned round-robin to this many slots.
_PERIOD, _SLOTS = 28 * SECONDS_PER_DAY, 256


def is_complete() -> Column:
    """True if all six values of a candle are finite."""
    return reduce(operator.and_, map(is_finite, CANDLE_VALUE_COLUMNS))


def is_usable() -> Column:
    """True if a candle is usable for analytics: complete, with a positive close."""
    return is_complete() & (col("close") > 0)


def usable_candles(candles: DataFrame) -> DataFrame:
    """Return usable candles, deduplicated by market and start. Duplicates are assumed identical."""
    usable = candles.filter(is_usable()).select(
        *MARKET_KEYS, "start", *CANDLE_VALUE_COLUMNS
    )
    return usable.dropDuplicates(["start", *MARKET_KEYS])


def market_series(candles: DataFrame) -> Series:
    """Return a :class:`Series` keyed by market and ordered by ``start``."""
    return Series.measure(candles, MARKET_KEYS, "start")


def market_history(candles: DataFrame) -> tuple[DataFrame, Series]:
    """Return the usable candles and their series, as expected by the time series operators."""
    return usable_candles(candles), market_series(candles)


def matches_market(exchange: str, asset: str, currency: str) -> Column:
    """Match one market exactly, without normalizing case, whitespace or Unicode form."""
    key_values = zip(MARKET_KEYS, (exchange, asset, currency))
    return reduce(operator.and_, (col(key) == value for key, value in key_values))


def filter_by_markets(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep the rows whose market appears in ``markets``."""
    return lookup(df, markets.select(*MARKET_KEYS).distinct(), MARKET_KEYS)


def resample(
    candles: DataFrame, minutes: Column | int, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Resample deduplicated candles into epoch-aligned bars of ``minutes``; gaps are not filled."""
    bucket = bucket_start("start", lit(minutes).cast("long") * MINUTE)
    bars = aggregate_candles(candles.withColumn("bucket", bucket), [*keys, "bucket"])
    return bars.select(
        *keys, from_epoch("bucket").alias("start"), *CANDLE_VALUE_COLUMNS
    )


def aggregate_candles(
    candles: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate deduplicated candles into one bar per group, plus any extra aggregations."""
    return candles.groupBy(*keys).agg(
        min_by("open", "start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "start").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        *extra_aggs,
    )


def resample_to_sizes(candles: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Resample to several bar sizes at once, from base bars of their greatest common divisor.

    The base bars are hash-partitioned by market and period (the least common multiple of the
    sizes), so the rows exploded for each size are never shuffled. This is skipped when the period
    is so long that a single task would receive much of a market.
    """
    base_bars = resample(candles, math.gcd(*sizes))
    keys = [*MARKET_KEYS]
    period = math.lcm(*sizes) * MINUTE
    if 0 < period <= _PERIOD:
        keys.append("period")
        # Partial and final aggregation now run in the same task, so halve the bars per task.
        num_partitions = 2 * int(
            candles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        base_bars = base_bars.withColumn(
            "period", bucket_start("start", period)
        ).repartition(num_partitions, *keys)
    exploded = base_bars.withColumn("candle_size", explode(lit(sorted(set(sizes)))))
    return resample(exploded, col("candle_size"), [*keys, "candle_size"]).drop("period")


def hourly_closes(candles: DataFrame) -> DataFrame:
    """Return each market's last usable close per clock hour.

    Duplicates cannot affect the result, so the input is not deduplicated.
    """
    return (
        candles.filter(is_usable())
        .groupBy(*MARKET_KEYS, bucket_start("start", SECONDS_PER_HOUR).alias("hour"))
        .agg(max_by("close", "start").alias("close"))
        .select(*MARKET_KEYS, from_epoch("hour").alias("start"), "close")
    )


def requested_bars(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Resample each request's market from ``date_from`` to ``date_to`` at its candle size.

    The bounds filter minute candles, so the first and last bars may be partial. A single pass
    builds both complete and partial bars, and requests that clip a bar identically share it.
    """
    spans = _request_spans(requests, MINUTE)
    first, end, bucket, width = map(col, ("first", "end", "bucket", "width"))
    partial_buckets = (
        nullif(bound - pmod(bound, width), bound) for bound in (first, end)
    )
    clipped_bounds = struct(
        greatest(first, bucket).alias("first"), least(end, bucket + width).alias("end")
    )
    edge_buckets = (
        spans.withColumn("bucket", explode(array_distinct(array(*partial_buckets))))
        .filter(bucket.isNotNull() & (first < end))
        .select("run_id", *_BAR_KEY, clipped_bounds.alias("cut"))
    )
    # A null `cut` denotes the complete bar, which other requests may still need.
    bar_variants = edge_buckets.select(
        *_BAR_KEY, explode(array("cut", lit(None))).alias("cut")
    ).distinct()
    minute_candles = lookup(
        _filter_candles_for_spans(candles, spans), bar_variants, _BAR_KEY, "left"
    ).filter("cut IS NULL OR (second >= cut.first AND second < cut.end)")
    bars = materialize(aggregate_candles(minute_candles, [*_BAR_KEY, "lanes", "cut"]))

    aligned_bounds = {
        "first": first + pmod(-first, width),
        "end": end - pmod(end, width),
    }
    complete = _join_bars_to_requests(
        bars.filter("cut IS NULL"), spans.withColumns(aligned_bounds)
    )
    partial = lookup(edge_buckets, bars.filter("cut IS NOT NULL"), [*_BAR_KEY, "cut"])
    return complete.union(_select_run_bars(partial))


def complete_bars(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the complete bars that start within each request's bounds, as used by backtests.

    Each minute is aggregated once per size, regardless of how many requests include it.
    """
    spans = _request_spans(requests, col("width"))
    bars = aggregate_candles(
        _filter_candles_for_spans(candles, spans), [*_BAR_KEY, "lanes"]
    )
    return _join_bars_to_requests(materialize(bars), spans)


def shared_bars(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute :func:`complete_bars` once per market and size, over the outermost requested bounds.

    The bars are tagged with the lowest ``run_id`` among the requests with a non-empty span.
    """
    bars = _aggregate_bars_by_size(candles, _request_spans(requests, col("width")))
    return _select_run_bars(bars.withColumnRenamed("first_run", "run_id"))


def fill_gaps(
    bars: DataFrame, series: Series, minutes: int, max_gap_minutes: int
) -> DataFrame:
    """Forward-fill gaps up to ``max_gap_minutes`` with flat ``filled`` bars at the last close."""
    width = minutes * MINUTE
    with_previous = series.running(
        bars,
        previous_start=folds.latest("start").before(),
        previous_close=folds.latest("close").before(),
    )
    gap = epoch_seconds("start") - epoch_seconds("previous_start")
    num_missing = when(
        gap <= max_gap_minutes * MINUTE, (gap / width).cast("int") - 1
    ).otherwise(0)
    is_filled = col("steps_back") > 0
    return with_previous.withColumn(
        "steps_back", explode(sequence(lit(0), num_missing))
    ).select(
        *series.keys,
        from_epoch(epoch_seconds("start") - col("steps_back") * width).alias("start"),
        *[
            when(is_filled, col("previous_close")).otherwise(col(p)).alias(p)
            for p in PRICE_COLUMNS
        ],
        *[
            when(is_filled, 0).otherwise(col(name)).alias(name)
            for name in ("volume", "trades")
        ],
        is_filled.alias("filled"),
    )


def validate_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, adding a ``copies`` count and the first failed check as ``verdict``."""
    body_top = greatest("open", "close")
    body_bottom = least("open", "close")
    status = (
        when(~is_complete(), "missing")
        .when(least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when((body_top > col("high")) | (body_bottom < col("low")), "bad_shape")
        .when((col("volume") < 0) | (col("trades") < 0), "negative")
        .otherwise("valid")
    )
    deduplicated = candles.groupBy(*candles.columns).agg(count("*").alias("copies"))
    return deduplicated.withColumn("verdict", status)


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Count each market's total rows, duplicates, and distinct candles per validation status."""
    return validated.groupBy(*MARKET_KEYS).agg(
        F.sum("copies").alias("total"),
        F.sum(col("copies") - 1).alias("repeats"),
        *[
            count_if(col("verdict") == status).alias(status)
            for status in VALIDATION_STATUSES
        ],
    )


def _request_spans(requests: DataFrame, bucket_seconds: Column | int) -> DataFrame:
    """Return each request's bar ``width`` and its span ``[first, end)`` in epoch seconds.

    The span covers the buckets of ``bucket_seconds`` that start within the request's bounds.
    """
    # Keep the width positive: Spark may divide by it before invalid sizes are filtered out.
    width = greatest(col("candle_size").cast("long"), lit(1)) * MINUTE
    first = next_bucket_start("date_from", bucket_seconds)
    end = bucket_start("date_to", bucket_seconds) + bucket_seconds
    return requests.withColumn("width", width).select(
        "run_id",
        *_MARKET_WIDTH_KEY,
        inline(array(struct(first, end))).alias("first", "end"),
    )


def _filter_candles_for_spans(candles: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the usable candles the spans may need, once per ``width``, with their ``bucket``.

    The scan is pruned where possible, and unrequested markets are dropped before deduplication.
    """
    spans = spans.filter("first < end")
    sizes = _distinct_bar_sizes(spans)
    prefiltered = prefilter_candles(candles, spans)
    usable = usable_candles(
        lookup(prefiltered, sizes.select(*MARKET_KEYS), MARKET_KEYS, "left_semi")
    )
    return _assign_buckets(lookup(usable, sizes, MARKET_KEYS))


def _aggregate_bars_by_size(candles: DataFrame, spans: DataFrame) -> DataFrame:
    """Build bars for each of the spans' :func:`_distinct_bar_sizes`, shuffling the candles once.

    Deduplication, the join to the sizes and the aggregation all run within a market and period.
    Only widths that do not divide the period leave partial bars, which a second aggregation merges.
    """

    def period_index(epoch_second: Column) -> Column:
        return floor(epoch_second / _PERIOD)

    def partition_key(period: Column) -> Column:
        return struct(*MARKET_KEYS, pmod(period, lit(_SLOTS)).alias("slot")).alias(
            "place"
        )

    spans = spans.filter("first < end")
    first_period = period_index(col("first"))
    last_period = period_index(col("end") - 1)
    periods = explode(
        sequence(first_period, least(last_period, first_period + _SLOTS - 1))
    )
    sizes = (
        _distinct_bar_sizes(spans)
        .withColumn("period", periods)
        .withColumn("place", partition_key(col("period")))
    )

    usable = prefilter_candles(candles, spans).filter(is_usable())
    keyed = usable.select(
        partition_key(period_index(epoch_seconds("start"))),
        "start",
        *CANDLE_VALUE_COLUMNS,
    )
    deduplicated = spread(keyed, "place").dropDuplicates(["place", "start"])
    with_sizes = deduplicated.join(
        sizes.drop(*MARKET_KEYS, "period").hint("shuffle_hash"), "place"
    )

    bar_keys = ["width", "bucket", "lanes", "first_run"]
    period_bars = aggregate_candles(
        _assign_buckets(with_sizes), ["place", *bar_keys], F.min("start").alias("start")
    )
    period_bars = period_bars.select(
        "place.*", *bar_keys, "start", *CANDLE_VALUE_COLUMNS
    ).drop("slot")
    divides_period = _PERIOD % col("width") == 0
    merged = aggregate_candles(
        period_bars.filter(~divides_period), [*MARKET_KEYS, *bar_keys]
    )
    return period_bars.filter(divides_period).drop("start").unionByName(merged)


def _distinct_bar_sizes(spans: DataFrame) -> DataFrame:
    """Return one row per market and ``width``, with outer bounds, ``lanes`` and ``first_run``."""
    outer_bounds = F.min("first").alias("first"), F.max("end").alias("end")
    num_salts = ceil(count("*") / _TILE_REQUESTS).alias("lanes")
    return spans.groupBy(_MARKET_WIDTH_KEY).agg(
        *outer_bounds, num_salts, F.min("run_id").alias("first_run")
    )


def _assign_buckets(candles_with_sizes: DataFrame) -> DataFrame:
    """Filter candles joined to :func:`_distinct_bar_sizes` to their bounds and add ``bucket``."""
    with_epoch = candles_with_sizes.withColumn("second", epoch_seconds("start"))
    bucket = col("second") - pmod("second", "width")
    return (
        with_epoch.filter(_is_within_span("second"))
        .withColumn("bucket", bucket)
        .drop("first", "end")
    )


def _join_bars_to_requests(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each request to the bars of its market and width that start within its span.

    To limit skew in heavily requested markets, requests are salted by ``lane`` and the bars are
    replicated for each salt value.
    """
    extents = time_extents(bars, [*_MARKET_WIDTH_KEY, "lanes"], "bucket")
    candidates = binned_range_join(
        bars.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1))),
        lookup(spans, extents, _MARKET_WIDTH_KEY).withColumn(
            "lane", pmod(F.hash("run_id"), "lanes")
        ),
        [*_MARKET_WIDTH_KEY, "lane"],
        place=col("bucket"),
        lower=greatest("first", "earliest"),
        upper=least(col("end") - 1, "latest"),
        width=col("width") * _TILE_BARS,
    )
    return _select_run_bars(candidates.filter(_is_within_span("bucket")))


def _select_run_bars(bars: DataFrame) -> DataFrame:
    return bars.select(
        "run_id", from_epoch("bucket").alias("start"), *CANDLE_VALUE_COLUMNS
    )


def _is_within_span(epoch_col: str) -> Column:
    return (col(epoch_col) >= col("first")) & (col(epoch_col) < col("end"))
