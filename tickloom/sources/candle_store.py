"""A store of one-minute candles with partition-level reads and upserts.

Each partition holds one month of data for one hash bucket of markets. Within a partition, candles
are sorted by market and time, so Parquet statistics let scans skip the bucket's other markets.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    nanvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from tickloom.functions.times import from_epoch, month_end
from tickloom.sources.batches import BatchTable
from tickloom.sources.schemas import (
    CANDLE_FIELDS,
    CANDLE_VALUE_COLUMNS,
    MARKET_KEYS,
    MARKET_FIELDS,
    PRICE_COLUMNS,
)

MARKET_BUCKETS = 16

# Maximum number of markets to push down to the scan as IN filters.
MAX_NAMED_MARKETS = 1_000

SCHEMA = f"""
    {MARKET_FIELDS}, {CANDLE_FIELDS}, response_id bigint, from_feed boolean,
    month_end string, market_bucket int"""

_KEY_COLUMNS = (*MARKET_KEYS, "start")
_PARTITION_COLUMNS = ("month_end", "market_bucket")

# Number of months since 1970 that partition filters distinguish. Others are clamped to this range.
_MONTH_INDEX_LIMIT = 1_200


class CandleStore:
    """Candles partitioned by month and market bucket. Upserts rewrite only affected partitions.

    Writes are copy-on-write, and new partition versions are committed only after all of them are
    written. An interrupted write therefore leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, path, SCHEMA)
        self._gathered: list[DataFrame] | None = None

    def exists(self) -> bool:
        return bool(self._versions.batches())

    def read(self) -> DataFrame:
        """Read one row per candle, with the ``response_id`` that last set it (null if imported)."""
        return self.scan().drop("from_feed", *_PARTITION_COLUMNS)

    def scan(self) -> DataFrame:
        """Like :meth:`read`, but keep the partition columns :func:`prefilter_candles` prunes on."""
        return self._versions.read_parts(
            self._versions.newest_parts(_PARTITION_COLUMNS)
        )

    def feed_candles(self) -> DataFrame:
        """Return the candles written by :meth:`import_feed`."""
        return self.scan().filter("from_feed")

    def upsert(self, fetched_df: DataFrame, seed_df: DataFrame | None = None) -> None:
        """Upsert candles, keeping the highest ``response_id`` and then the highest ``position``.

        ``seed_df`` holds imported candles that initialize a new store. It is ignored if the store
        already exists.
        """
        incoming_df = fetched_df.groupBy(*_KEY_COLUMNS, "response_id").agg(
            *[max_by(name, "position").alias(name) for name in CANDLE_VALUE_COLUMNS]
        )
        if seed_df is not None and not self.exists():
            nan_to_null = {
                name: nanvl(name, lit(None)) for name in (*PRICE_COLUMNS, "volume")
            }
            cleaned_seed_df = seed_df.withColumns(nan_to_null).select(
                *_KEY_COLUMNS, *CANDLE_VALUE_COLUMNS
            )
            incoming_df = incoming_df.unionByName(
                cleaned_seed_df, allowMissingColumns=True
            )
        self._change(incoming_df.withColumn("from_feed", lit(False)))

    def import_feed(self, candles: DataFrame) -> None:
        """Upsert candles built from trades. They take precedence over imported and fetched ones."""
        self._change(
            candles.select(
                *_KEY_COLUMNS, *CANDLE_VALUE_COLUMNS, lit(True).alias("from_feed")
            )
        )

    @contextmanager
    def single_write(self) -> Iterator[None]:
        """Buffer one :meth:`upsert` and one :meth:`import_feed`, and merge them together on exit.

        This avoids reading, shuffling and rewriting the partitions that the first call just wrote.
        """
        self._gathered = changes = []
        try:
            yield
        finally:
            self._gathered = None
        if changes:
            self._merge(*changes)

    def _change(self, incoming_df: DataFrame) -> None:
        if self._gathered is None:
            self._merge(incoming_df)
        else:
            self._gathered.append(incoming_df)

    def _merge(self, incoming_df: DataFrame, *more: DataFrame) -> None:
        for change_df in more:
            incoming_df = incoming_df.unionByName(change_df, allowMissingColumns=True)
        partition_exprs = dict(
            zip(
                _PARTITION_COLUMNS,
                (month_end("start").cast("string"), _market_bucket()),
            )
        )
        incoming_df = incoming_df.withColumns({**partition_exprs, "is_new": lit(True)})
        partitions = self._versions.newest_parts(_PARTITION_COLUMNS)
        if partitions:
            affected_df = incoming_df.select(
                col("month_end"), col("market_bucket").cast("string")
            )
            partitions = {
                key: partitions[key]
                for key in affected_df.distinct().collect()
                if key in partitions
            }
        candidates_df = self._versions.read_parts(partitions).unionByName(
            incoming_df, allowMissingColumns=True
        )
        # Range partitioning colocates rows with the same key, so a single shuffle serves both
        # deduplication and clustering.
        if more:
            # Scale the partition count with the number of changes to keep task size constant.
            shuffle_partitions = int(
                candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            repartitioned_df = candidates_df.repartitionByRange(
                shuffle_partitions * (1 + len(more)), *_PARTITION_COLUMNS, *_KEY_COLUMNS
            )
        else:
            repartitioned_df = candidates_df.repartitionByRange(
                *_PARTITION_COLUMNS, *_KEY_COLUMNS
            )
        grouped = repartitioned_df.groupBy(*_PARTITION_COLUMNS, *_KEY_COLUMNS)
        precedence = struct("from_feed", "response_id", "is_new", *CANDLE_VALUE_COLUMNS)
        deduplicated_df = grouped.agg(F.max(precedence).alias("winner")).select(
            *_PARTITION_COLUMNS, *_KEY_COLUMNS, "winner.*"
        )
        sorted_df = deduplicated_df.drop("is_new").sortWithinPartitions(
            *_PARTITION_COLUMNS, *_KEY_COLUMNS
        )
        self._versions.write(sorted_df, self._versions.next_batch(), _PARTITION_COLUMNS)


def prefilter_candles(candles: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a superset of the candles within ``spans``, using only pushdown filters.

    A span is a market and a half-open interval [``first``, ``end``) in epoch seconds. Any input is
    filtered by the overall time range, and by market if there are at most ``MAX_NAMED_MARKETS``.
    A :meth:`CandleStore.scan` is also pruned to the partitions that overlap a span.
    """
    bound_aggs = F.min("first").alias("first"), F.max("end").alias("end")
    markets = spans.groupBy(*MARKET_KEYS).agg(*bound_aggs).take(MAX_NAMED_MARKETS + 1)
    if len(markets) > MAX_NAMED_MARKETS:
        markets = spans.agg(*bound_aggs).collect()
    else:
        for name in MARKET_KEYS:
            candles = candles.filter(
                col(name).isin(sorted({row[name] for row in markets}))
            )
    bounds = min((r.first for r in markets), default=0), max(
        (r.end for r in markets), default=0
    )
    first, end = (from_epoch(lit(bound).cast("long")) for bound in bounds)
    start = col("start")
    candles = candles.filter(first.isNull() | (start >= first)).filter(
        end.isNull() | (start < end)
    )
    return (
        _prune_partitions(candles, spans)
        if set(_PARTITION_COLUMNS) <= set(candles.columns)
        else candles
    )


def _prune_partitions(stored_df: DataFrame, spans: DataFrame) -> DataFrame:
    first_month = coalesce(_month_index(from_epoch("first")), lit(0))
    last_month = coalesce(
        _month_index(from_epoch(col("end") - 1)), lit(_MONTH_INDEX_LIMIT - 1)
    )
    span_partitions = sequence(
        *(
            _market_bucket() * _MONTH_INDEX_LIMIT + month
            for month in (first_month, last_month)
        )
    )
    partition_ids = [
        partition_id
        for (partition_id,) in spans.select(explode(span_partitions))
        .distinct()
        .collect()
    ]
    month = _month_index(col("month_end").cast("date"))
    return stored_df.filter(
        (col("market_bucket") * _MONTH_INDEX_LIMIT + month).isin(partition_ids)
    )


def _month_index(timestamp: Column) -> Column:
    index = (year(timestamp) - 1970) * 12 + F.month(timestamp) - 1
    return (
        when(index < 0, 0)
        .when(index >= _MONTH_INDEX_LIMIT, _MONTH_INDEX_LIMIT - 1)
        .otherwise(index)
    )


def _market_bucket() -> Column:
    return pmod(xxhash64(*MARKET_KEYS), lit(MARKET_BUCKETS)).cast("int")
