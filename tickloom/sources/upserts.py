"""Streaming upserts into a plain Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tickloom.functions.partitions import lookup
from tickloom.sources.folders import Location
from tickloom.sources.tables import write_table

_BUCKET_COUNT_MARKER = "_BUCKETS"


class UpsertTable:
    """A table hash-partitioned by ``keys``, where each batch rewrites only the affected buckets.

    The number of ``buckets`` is fixed at table creation. Parquet cannot replace multiple partitions
    atomically, so their new content is first written in full to ``staging_path``. A batch retried
    after a failure republishes the staged data, which makes upserts idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        staging_path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int,
    ):
        self._spark = spark
        self._path = path
        self._pending = staging_path
        self._schema, self._keys = schema, keys
        if markers := Location(spark, f"{path}/{_BUCKET_COUNT_MARKER}-*").matches():
            buckets = int(markers[0].rpartition("-")[2])
        Location(spark, f"{path}/{_BUCKET_COUNT_MARKER}-{buckets}").touch()
        self._bucket = pmod(xxhash64(*keys), lit(buckets)).cast("int").alias("bucket")

    def read(self) -> DataFrame:
        return self._stored().drop("bucket")

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert or replace rows by key. ``updates_df`` is evaluated more than once.

        If given, ``merge`` computes the replacement from the union of matching and new rows.
        """
        staged_marker = Location(self._spark, f"{self._pending}/_BATCH-{batch_id}")
        if not staged_marker.exists():
            (affected_buckets,) = updates_df.agg(collect_set(self._bucket)).first()
            if not affected_buckets:
                return
            existing_df = (
                self._stored()
                .filter(col("bucket").isin(affected_buckets))
                .drop("bucket")
            )
            keys_df = updates_df.select(*self._keys)
            if merge:
                updates_df = merge(
                    lookup(existing_df, keys_df, self._keys, "left_semi").unionByName(
                        updates_df
                    )
                )
            unchanged_df = lookup(existing_df, keys_df, self._keys, "left_anti")
            write_table(unchanged_df.unionByName(updates_df), self._pending)
            staged_marker.touch()

        staged_df = self._spark.read.schema(self._schema).parquet(self._pending)
        rebalanced_df = staged_df.select("*", self._bucket).hint("rebalance", "bucket")
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("bucket").parquet(self._path)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, bucket int").parquet(
            self._path
        )
