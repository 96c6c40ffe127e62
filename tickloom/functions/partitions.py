"""Join and repartitioning helpers for skewed keys and compute-heavy stages with small inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# Target number of members per salt bucket, which limits the join fan-out within a task.
MEMBERS_PER_SALT = 32


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with roughly one row per key onto ``rows``, whose keys may be skewed.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution (AQE)
    splits the skewed partition, but only if no adjacent operator relies on the join's
    partitioning, as a window or aggregation on the same key would. Joining on a struct of the keys
    prevents that reuse.
    """
    join_key = struct(*keys)
    value_columns = [name for name in table.columns if name not in keys]
    lookup_df = table.select(join_key.alias("_lookup_key"), *value_columns)
    return rows.join(lookup_df, join_key == col("_lookup_key"), how).drop("_lookup_key")


def salted_join(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], distribution_column: str
) -> DataFrame:
    """Run a many-to-many join of ``rows`` and ``members``, salting keys to handle skew.

    A plain join would compute a hot key's Cartesian product in one task, and AQE would not split
    it because it only considers input sizes. Instead, ``rows`` is first repartitioned by the keys
    and ``distribution_column``, which distinguishes rows within a key, and then joined to one
    small salt bucket of members at a time.
    """
    salt_counts = members.groupBy(*keys).agg(
        ceil(count("*") / MEMBERS_PER_SALT).alias("_lanes")
    )
    member_salt = pmod(xxhash64(*members.columns), "_lanes")
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    salted_members = (
        lookup(members, salt_counts, keys)
        .withColumn("_lane", member_salt)
        .drop("_lanes")
    )
    replicated_rows = spread(
        lookup(rows, salt_counts, keys), *keys, distribution_column
    ).withColumn("_lane", all_salts)
    return lookup(replicated_rows, salted_members, [*keys, "_lane"]).drop(
        "_lanes", "_lane"
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores for a compute-heavy stage with a small input.

    AQE coalesces partitions by byte size, which would leave such a stage with only a few tasks.
    An explicit partition count prevents coalescing.
    """
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))
    return rows.repartition(num_partitions, *keys)
