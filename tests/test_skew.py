"""A hot key (one run with a third of all rows) is spread across tasks, even without broadcasts."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.helpers import run
from tickloom.functions.partitions import salted_join, lookup
from tickloom.functions.times import from_epoch
from tickloom.operators import ledger
from tickloom.operators.macd import MacdSettings
from tickloom.operators.series import Series
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, RUN_KEYS

ROWS = 60_000
HOT_RUN_ID = 0


@pytest.fixture(autouse=True)
def as_on_large_tables(spark, cut_series):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    cut_series(1_000)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def rows(spark) -> DataFrame:
    row_id = col("id")
    return spark.range(ROWS, numPartitions=16).select(
        when(row_id % 3 == 0, HOT_RUN_ID).otherwise(1 + row_id % 200).alias("run_id"),
        from_epoch(row_id * 60).alias("start"),
        *[(1.0 + row_id % 7).alias(name) for name in CANDLE_VALUE_COLUMNS],
    )


@pytest.fixture
def runs(tables) -> DataFrame:
    requests = tables.frame("runs", map(run, range(201)))
    return requests.withColumn("settings", MacdSettings().as_column())


def assert_hot_run_is_distributed(df: DataFrame) -> None:
    pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    partition_fractions = pdf[pdf.run_id == HOT_RUN_ID].task.value_counts(
        normalize=True
    )
    assert partition_fractions.max() < 0.4


def test_lookup_against_aggregate_distributes_hot_key(rows):
    assert_hot_run_is_distributed(
        lookup(rows, rows.groupBy("run_id").count(), RUN_KEYS)
    )


def test_high_fanout_salted_join_distributes_hot_key(spark, rows):
    small_df = spark.range(10, numPartitions=1).select(
        lit(HOT_RUN_ID).cast("long").alias("run_id"), "id"
    )
    joined_df = salted_join(small_df, rows.select("run_id", "start"), RUN_KEYS, "id")
    assert joined_df.distinct().count() == joined_df.count() == 10 * ROWS // 3
    assert_hot_run_is_distributed(joined_df)


def test_trade_ledger_distributes_hot_key(rows, runs):
    advice = rows.withColumn(
        "advice", when(col("close") > 3, "long").otherwise("short")
    )
    assert_hot_run_is_distributed(
        ledger.build_trade_ledger(advice, runs, ledger.run_series(advice))
    )
