"""Helpers for reading input tables and writing result tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickloom.functions.times import SECONDS_PER_HOUR, bucket_start, to_calendar_day
from tickloom.sources.folders import Location
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.scratch import create_scratch_folder

RUNS_PER_BUCKET = 1_000

_BUCKET_COUNT_MARKER = "_BUCKETS"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a scratch folder deleted when the application exits."""
    return out_dir or create_scratch_folder(spark)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but in JSON Lines format."""
    rows.write.mode("overwrite").json(path)
    return (
        rows.sparkSession.read.schema(rows.schema).option("mode", "FAILFAST").json(path)
    )


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>`` and return them read back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def overwrite_day_partitions(
    rows: DataFrame, path: str, time_column: str, days_df: DataFrame
) -> DataFrame:
    """Overwrite the ``day`` partitions in ``days_df`` with ``rows``, clearing days with no rows.

    Returns the full table. Rows are rebalanced by hour, which limits the file count while still
    writing a single day in parallel.
    """
    spark = rows.sparkSession
    rebalanced_df = rows.withColumn(
        "_hour", bucket_start(time_column, SECONDS_PER_HOUR)
    ).hint("rebalance", "_hour")
    output_df = rebalanced_df.drop("_hour").withColumn(
        "day", to_calendar_day(time_column)
    )
    if existing_days := {
        name.rpartition("=")[2] for name in Location(spark, f"{path}/day=*").matches()
    }:
        empty_days_df = days_df.select("day").subtract(
            rows.select(to_calendar_day(time_column))
        )
        for (day,) in empty_days_df.select(col("day").cast("string")).collect():
            if day in existing_days:
                write_table(rows.limit(0), f"{path}/day={day}")
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("day").parquet(path)
    return spark.read.schema(output_df.schema).parquet(path)


def write_by_run(rows: DataFrame, path: str, runs: int) -> DataFrame:
    """Write rows bucketed by run for fast :func:`read_run` lookups, given an estimate of ``runs``.

    Partitioning by run would create millions of small files. Instead, runs are hashed into one
    partition per thousand runs and sorted within each file, so Parquet statistics skip other runs.
    """
    num_buckets = max(1, -(-runs // RUNS_PER_BUCKET))
    bucketed_df = rows.withColumn("run_bucket", _run_bucket(col("run_id"), num_buckets))
    rebalanced_df = (
        bucketed_df.hint("rebalance", "run_bucket") if num_buckets > 1 else bucketed_df
    )
    written_df = write_table(
        rebalanced_df.sortWithinPartitions("run_bucket", "run_id"), path, ["run_bucket"]
    )
    Location(rows.sparkSession, f"{path}/{_BUCKET_COUNT_MARKER}-{num_buckets}").touch()
    return written_df.drop("run_bucket")


def read_run(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read a single run from a table written by :func:`write_by_run`."""
    [marker] = Location(spark, f"{path}/{_BUCKET_COUNT_MARKER}-*").matches()
    target_run_id = lit(run_id).cast("long")
    bucket = _run_bucket(target_run_id, int(marker.rpartition("-")[2]))
    run_filter = (col("run_bucket") == bucket) & (col("run_id") == target_run_id)
    return spark.read.parquet(path).filter(run_filter).drop("run_bucket")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _run_bucket(run_id: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(run_id), lit(num_buckets)).cast("int")
