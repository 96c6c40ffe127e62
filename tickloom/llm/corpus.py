"""Corpus table readers and shared helpers for keying, materializing and filtering rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tickloom.sources.folders import Location
from tickloom.sources.scratch import materialize, transient_shuffles

# The typical Parquet row group size (a scan cannot split one), and the minimum input per task.
ROW_GROUP_BYTES, TASK_BYTES = 128 << 20, 256 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if a scan would have too little parallelism.

    A corpus whose files would occupy under half of the cores is first rewritten as one file per
    core. The copy is thus smaller than one row group per core; any other corpus is read in place.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    num_files, total_bytes = Location(spark, f"{data_dir}/documents.parquet").extent()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    if 2 * max(num_files, total_bytes // ROW_GROUP_BYTES) >= num_partitions:
        return docs
    return materialize_stage(docs.repartition(num_partitions))


def materialize_stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a compressed table in shared storage and free upstream shuffles."""
    with transient_shuffles(rows.sparkSession):
        return materialize(rows, compression="zstd")


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and its 0 or 1 ``label``, dropping other values, null ids and conflicts."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    return label_ranges.filter("low = high").select(
        "doc_id", col("low").cast("int").alias("label")
    )


def row_key(*columns: str) -> Column:
    """Build a document's join key for narrow tables from its id, its text hash and ``columns``.

    Ids may be null or duplicated, so they are not enough to join a result back to its text. The key
    is a struct, so it is never null and its null fields compare equal in joins.
    """
    extra_fields = [
        col(name).alias(f"field_{index}") for index, name in enumerate(columns)
    ]
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_fields).alias(
        "row_key"
    )


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``row_key`` and the original ``row``, nested in a struct to avoid name collisions."""
    keyed_docs = docs.select(row_key(*columns), struct("*").alias("row"))
    # Keys read from a table have nullable fields. An implicit cast in a join would add a shuffle.
    nullable_key_type = keyed_docs.schema["row_key"].dataType.toNullable()
    return keyed_docs.withColumn("row_key", col("row_key").cast(nullable_key_type))


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked ``kept``."""
    kept_keys = decisions.filter("kept").select("row_key")
    deduplicated = with_row_key(docs).dropDuplicates(["row_key"])
    return deduplicated.join(kept_keys, "row_key", "left_semi").select("row.*")
