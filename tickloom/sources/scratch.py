"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is computed once regardless of how often it is read,
and has a known size, which lets Spark decide whether it is small enough to broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for tables where many runs repeat the same bars. Large, plain-encoded pages let
# the codec compress those repeats. Writer version 2 delta-encodes timestamps and counters.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(2 << 20),
    "parquet.page.row.count.limit": str(1 << 18),
}

_scratch_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = f"{_get_shared_root(spark)}/tickloom-{uuid4().hex}"
    folder = Location(spark, path)
    folder.make_folder()
    folder.remove_at_exit()
    return path


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage."""
    spark = rows.sparkSession
    path, folder = _create_scoped_folder(spark)
    # A row may hold an entire block or document, so checking page size every 100 rows is too late.
    writer = rows.write.mode("append").option("parquet.page.size.row.check.min", 1)
    writer.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_bucketed(
    rows: DataFrame, num_buckets: int, key: str, *sort_cols: str
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` to preserve the rows' hash partitioning.

    Joins on that key, and windows and aggregations that include it, then avoid a shuffle. Bucketing
    metadata requires a catalog, so the table is registered just long enough to load it.
    """
    spark = rows.sparkSession
    table_name = f"tickloom_{uuid4().hex}"
    path, folder = _create_scoped_folder(spark)
    writer = (
        rows.write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_cols)
        .options(**COMPACT_PARQUET_OPTIONS)
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=path)
        materialized_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`; ignore any others."""
    for df in dfs:
        if (folder := _materialized_folders.pop(df, None)) is not None:
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block or decorated function when it exits."""
    scoped_folders: list[Location] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _create_scoped_folder(spark: SparkSession) -> tuple[str, Location]:
    path = create_scratch_folder(spark)
    folder = Location(spark, path)
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    return path, folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
