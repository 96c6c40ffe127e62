"""Python worker memory during scoring does not grow with the number of rows in the task."""

from traceback import walk_stack

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import DEFAULT_MARKET, run
from tickloom.functions.times import from_epoch
from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS
from tickloom.strategies import Momentum, StrategyRegistry
from tickloom.streaming.candles import start_advice
from tickloom.streaming.feeds import read_feed
from tickloom.streaming.jobs import StreamJob


class ArrowSizeProbe(Momentum):
    """Returns, as its advice, the size in bytes of the largest Arrow array on the call stack."""

    def advise_many(self, windows):
        stack_locals = (
            value for frame, _ in walk_stack(None) for value in frame.f_locals.values()
        )
        return [
            str(max(v.nbytes for v in stack_locals if isinstance(v, pa.Array)))
        ] * len(windows)


def minutes(spark, count: int):
    return spark.range(count).select(
        *(lit(value).alias(field) for field, value in DEFAULT_MARKET.items()),
        *(from_epoch(col("id") * 60).alias(name) for name in ("start", "stored_at")),
        *(lit(1.0).alias(name) for name in CANDLE_VALUE_COLUMNS[:-1]),
        col("id").alias("trades"),
    )


def get_max_advice(advice_df) -> int:
    return advice_df.agg(F.max(col("advice").cast("long"))).first()[0]


def test_stream_scoring_bounds_arrow_array_size(spark, tables, out_dir):
    minutes(spark, 200_000).write.parquet(f"{out_dir}/landing")
    runs = tables.frame("runs", [run()])
    registry = StrategyRegistry(dummy=ArrowSizeProbe())
    job = StreamJob(spark, out_dir, partitions=1)
    read_advice = start_advice(
        job, read_feed(spark, f"{out_dir}/landing", "candles"), runs, registry
    )
    job.wait()
    assert read_advice().count() == 200_000
    assert get_max_advice(read_advice()) < 5 << 20


class CopiedRowsProbe(Momentum):
    """Returns, as its advice, the row count of the base array backing its window views."""

    def advise_many(self, windows):
        base_array = windows
        while base_array.base is not None:
            base_array = base_array.base
        return [str(len(base_array))] * len(windows)
