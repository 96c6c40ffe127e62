"""Key salting for exact duplicate rows (id included) that are too numerous for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tickloom.functions.partitions import lookup, spread
from tickloom.llm.corpus import materialize_stage

HOT_KEY_THRESHOLD = 4_096


def salt_hot_keys(df: DataFrame, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Add a salt field ``copy`` to ``row_key``, numbering the rows of keys with over ``crowd`` rows.

    The salt is null in all other rows, so no resulting key has more than ``crowd`` rows, and the
    keys do not depend on row order or partitioning. Rows that share a key are assumed identical: a
    hot key is deduplicated map-side, then its rows are regenerated in batches spread across tasks.
    """

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        salted_key = col("row_key").withField("copy", salt.cast("long"))
        return table.withColumn("row_key", salted_key).select(df.columns)

    num_copies = col("copies")
    batch_start = col("lot")
    key_counts = df.groupBy("row_key").agg(count("*").alias("copies"))
    hot_keys = materialize_stage(key_counts.filter(num_copies > crowd))
    if hot_keys.isEmpty():
        return with_salt(df, lit(None))

    distinct_hot_rows = lookup(df, hot_keys, ["row_key"]).dropDuplicates(["row_key"])
    batches = distinct_hot_rows.withColumn(
        "lot", explode(sequence(lit(0), num_copies - 1, lit(crowd)))
    )
    batch_salts = sequence(batch_start, least(batch_start + crowd, num_copies) - 1)
    hot_rows = spread(batches, "row_key", "lot").withColumn(
        "copy", explode(batch_salts)
    )
    other_rows = lookup(df, hot_keys, ["row_key"], "left_anti")
    return with_salt(other_rows, lit(None)).unionByName(
        with_salt(hot_rows, col("copy"))
    )
