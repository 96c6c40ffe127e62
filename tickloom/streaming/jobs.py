"""Lifecycle management for the streaming queries that make up a job."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.batches import BatchTable
from tickloom.sources.folders import Location
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.tables import create_empty_table
from tickloom.sources.upserts import UpsertTable

# Returns a snapshot of a job's output at the time of the call.
StreamReader = Callable[[], DataFrame]

# Store state off-heap in RocksDB, with one memory budget per executor. Changelog checkpointing
# saves only each batch's changes. Row count metrics are disabled as they cost a read per write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit Arrow batches by size in bytes, since a single row may hold a whole block of candles.
ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_POLL_SECONDS = 1
_QUERY_START_LOCK = Lock()


class StreamJob:
    """A group of streaming queries whose output tables and checkpoints share one directory.

    Restarting a job in the same directory resumes it from its checkpoints, and exiting a ``with``
    block stops it. Micro-batches run at ``trigger_interval``, such as ``"1 minute"``, or as soon as
    data is available if it is unset. ``partitions`` sets the shuffle partition count. It defaults
    to one per core because every state store partition writes files in every batch, however little
    data it holds.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = output_dir
        self._every = trigger_interval
        self._partitions = partitions or spark.sparkContext.defaultParallelism
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def append(self, stream: DataFrame, name: str) -> StreamReader:
        """Append a stream to the table ``name`` exactly once and return a reader for that table."""
        path = f"{self.folder}/{name}"
        self._start(stream.writeStream.format("parquet").option("path", path), name)
        return lambda: self.spark.read.schema(stream.schema).parquet(path)

    def relay(self, stream: DataFrame, name: str) -> DataFrame:
        """:meth:`append` a stream to a table and read its committed batches back as a new stream.

        This splits a pipeline into separate queries. Spark allows only one stateful Python operator
        per query, and none after an aggregation.
        """
        self.append(stream, name)
        return self.spark.readStream.schema(stream.schema).parquet(
            f"{self.folder}/{name}"
        )

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        step: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``step`` with each micro-batch and its ID. It should read the batch exactly once.

        After a failure the batch is replayed with the same ID. This is safe for :meth:`table` and
        :meth:`keyed_table`, whose writes are idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                step(batch_df, batch_id)

        self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), name
        )

    def table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        path = f"{self.folder}/{name}"
        staging_path = f"{self.folder}/pending/{name}"
        return UpsertTable(
            self.spark, path, staging_path, schema, keys, self._partitions
        )

    def state(self, name: str, schema: str) -> DataFrame:
        """Read the keys and state of the query ``name`` as of its last committed batch."""
        if not Location(self.spark, f"{self._progress(name)}/commits/[0-9]*").matches():
            return create_empty_table(self.spark, schema)
        state_df = self.spark.read.format("statestore").load(self._progress(name))
        return state_df.select("key.*", "value.groupState.*")

    def catch_up(self) -> None:
        """Block until every query has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the job stops or, without a trigger interval, has processed all its input.

        If any query fails, all queries are stopped.
        """
        with self:
            if self._every is None:
                self.catch_up()
                return
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self._queries]
            ):
                continue

    def stop(self) -> None:
        while self._queries:
            self._queries.pop().stop()

    def _progress(self, name: str) -> str:
        return f"{self.folder}/progress/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", self._progress(name))
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self._partitions)}
        settings = STATE_STORE_CONF | ARROW_CONF | shuffle_conf
        try:
            with _temporary_session_conf(self.spark, settings):
                query = writer.trigger(
                    processingTime=self._every or "0 seconds"
                ).start()
        except Exception:
            self.stop()
            raise
        self._queries.append(query)


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit.

    A query copies the session config when it starts, so the overrides are only needed until then.
    """
    with _QUERY_START_LOCK:
        previous_conf = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
