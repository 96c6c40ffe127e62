"""File-based streaming sources, and replay of recorded tables through them."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.types import StructType, TimestampNTZType

from tickloom.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    from_epoch,
    timestamp_literal,
)
from tickloom.sources.folders import Location
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.tables import read_table, run_concurrently, write_table

# The sort columns that define each table's arrival order.
ARRIVAL_ORDER = {
    "ticks": ("received_at", "tick_id"),
    "candles": ("stored_at", "start"),
    "advice_log": ("start",),
    "responses": ("received_at",),
    "result_candles": ("start",),
    "result_indicators": ("date",),
    "result_trades": ("date",),
}

# Sentinel timestamp marking the end of a feed. It advances the watermark past all open windows.
END_OF_FEED = "10001-01-01"

ROWS_PER_FILE = 500_000

# Maximum rows per key in a replayed batch. A stateful operator holds about 200 bytes per row.
KEY_ROWS_PER_BATCH = 2_000_000

_READY = "_READY"
_MAX_FILE_AGE = "36500d"

# Spark's watermark starts at 1970 and drops older rows, so event time is counted from year 0.
_EVENT_TIME_SHIFT = 719_528 * SECONDS_PER_DAY


def read_feed(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = 64 << 20
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest first, with the table's schema.

    Each micro-batch reads up to ``batch_bytes`` of files, or a single larger file. This bounds the
    memory a stateful operator needs for a hot key. Files are ordered by modification time, so write
    them sequentially, in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder)


def create_end_marker(spark: SparkSession, table: str) -> DataFrame:
    """Create the sentinel row to append to a feed's folder when the feed ends."""
    columns = [
        lit(END_OF_FEED if isinstance(field.dataType, TimestampNTZType) else None)
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[table])
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def is_end_marker(time_column: str) -> Column:
    return col(time_column) == timestamp_literal(END_OF_FEED)


def with_watermark(
    stream_df: DataFrame, time_column: str, max_delay_seconds: int = 0
) -> DataFrame:
    """Add ``event_time`` in whole seconds, with a watermark allowing exactly the given delay."""
    event_time = timestamp_seconds(epoch_seconds(time_column) + _EVENT_TIME_SHIFT)
    timestamped_df = stream_df.withColumn("event_time", event_time)
    return timestamped_df.withWatermark(
        "event_time", f"{max_delay_seconds + 1} seconds"
    )


def event_window(seconds: int) -> Column:
    """Return an epoch-aligned tumbling window of ``seconds`` for grouping a watermarked stream."""
    duration = f"{seconds} seconds"
    return window(
        "event_time", duration, duration, f"{_EVENT_TIME_SHIFT % seconds} seconds"
    )


def window_start() -> Column:
    """Return the start time of an aggregated row's :func:`event_window`."""
    return from_epoch(unix_seconds("window.start") - _EVENT_TIME_SHIFT)


class FeedReplay:
    """Replays recorded tables, slice by slice, into a folder monitored by streaming queries.

    Tables are split by arrival order into at least two slices. A slice is delivered by renaming
    its folder, so ordering depends on slice numbers rather than file timestamps; like Spark's own
    checkpoints, this requires atomic renames. All tables use the slice count of the largest, so
    that none gets far ahead of the others. A restarted job reuses the same slices.

    Each slice has at most ``KEY_ROWS_PER_BATCH`` rows per value of the ``keys`` columns. With
    ``mark_end``, the last slice includes each feed's end marker. A slice has at most
    ``files_per_core`` files per core; jobs that process very many keys in every batch perform
    better with fewer, larger slices.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        tables: Sequence[str],
        keys: Sequence[str] = (),
        mark_end: bool = False,
        files_per_core: int = 1,
    ):
        self._spark = spark
        self._folder = folder
        self._tables = tables
        ready_marker = Location(spark, f"{folder}/{_READY}-*")
        if not ready_marker.matches():
            num_slices = self._cut(data_dir, keys, files_per_core)
            for table in tables:
                Location(spark, self._arrived(table)).make_folder()
                if mark_end:
                    last_slice_path = f"{self._waiting(table)}/slice={num_slices - 1}"
                    create_end_marker(spark, table).write.mode("append").parquet(
                        last_slice_path
                    )
            Location(spark, f"{folder}/{_READY}-{num_slices}").touch()
        self.slices = int(ready_marker.matches()[0].rpartition("-")[2])

    def streams(self) -> list[DataFrame]:
        """Return a streaming DataFrame for each table."""
        return [
            self._spark.readStream.schema(SCHEMAS[table])
            .options(maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True)
            .parquet(self._arrived(table))
            for table in self._tables
        ]

    def play(self, process_available: Callable[[], None]) -> None:
        """Deliver the remaining slices, calling ``process_available`` first and after each one."""
        process_available()
        for slice_id in range(self.slices):
            for table in self._tables:
                pending_slice = Location(
                    self._spark, f"{self._waiting(table)}/slice={slice_id}"
                )
                if pending_slice.exists():
                    pending_slice.move_to(
                        Location(self._spark, f"{self._arrived(table)}/{slice_id}")
                    )
            process_available()

    def _waiting(self, table: str) -> str:
        return f"{self._folder}/{table}/waiting"

    def _arrived(self, table: str) -> str:
        return f"{self._folder}/{table}/arrived"

    def _cut(self, data_dir: str, keys: Sequence[str], files_per_core: int) -> int:
        """Write each table partitioned by slice, and return the number of slices."""
        spark = self._spark
        num_cores = self._spark.sparkContext.defaultParallelism
        source_dfs = [read_table(spark, data_dir, table) for table in self._tables]
        row_counts = run_concurrently(
            spark,
            *(partial(_count_total_and_largest_group, df, keys) for df in source_dfs),
        )
        file_counts = [_choose_file_count(total, num_cores) for total, _ in row_counts]
        max_key_rows = max(largest for _, largest in row_counts) if keys else 0
        slices_by_size = math.ceil(max(file_counts) / (num_cores * files_per_core))
        num_slices = max(
            2, slices_by_size, math.ceil(max_key_rows / KEY_ROWS_PER_BATCH)
        )

        def write_slices(table: str, df: DataFrame, num_partitions: int) -> DataFrame:
            slice_id = floor(
                spark_partition_id().cast("long") * num_slices / num_partitions
            )
            partitioned_df = df.repartitionByRange(
                num_partitions, *ARRIVAL_ORDER[table]
            )
            sliced_df = partitioned_df.withColumn("slice", slice_id)
            return write_table(sliced_df, self._waiting(table), ["slice"])

        write_actions = [
            partial(write_slices, *args)
            for args in zip(self._tables, source_dfs, file_counts)
        ]
        written_dfs = run_concurrently(spark, *write_actions)
        # A key's rows may be clustered in time. That skew is only visible after slicing.
        while max_key_rows > KEY_ROWS_PER_BATCH and num_slices < max(file_counts):
            max_key_rows = max(
                _count_total_and_largest_group(df, ["slice", *keys])[1]
                for df in written_dfs
            )
            if max_key_rows > KEY_ROWS_PER_BATCH:
                num_slices = min(
                    max(file_counts),
                    num_slices * math.ceil(max_key_rows / KEY_ROWS_PER_BATCH),
                )
                written_dfs = run_concurrently(spark, *write_actions)
        return num_slices


def _count_total_and_largest_group(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Return the total row count and the row count of the largest group."""
    total, largest = (
        rows.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total or 0, largest or 0


def _choose_file_count(rows: int, num_cores: int) -> int:
    """Choose a file count that bounds file size and lets two batches use the available cores."""
    max_useful_tasks = rows // (ROWS_PER_FILE // 20)
    return max(4, min(max_useful_tasks, 2 * num_cores), math.ceil(rows / ROWS_PER_FILE))
