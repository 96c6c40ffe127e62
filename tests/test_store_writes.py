"""Storing fetched and feed candles in a single write gives the same result as separate writes."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import at, candle, count_records_read, run
from tickloom.sources.candle_store import CandleStore
from tickloom.sources.scratch import materialize

NUM_MINUTES = 2_000

EDGE_CASE_CANDLES = [
    *(candle(minute, 1.0 + minute) for minute in range(6)),
    *(candle(minute, 2.0, asset=None) for minute in (0, 1)),
    candle(6, None),
    candle(7, math.nan),
]


def make_candle_changes(tables, candle_rows: list[dict]) -> tuple:
    """Return imported candles, plus fetched and feed candles that overlap some of their minutes."""
    imported = materialize(tables.frame("candles", candle_rows))
    response_columns = {
        "response_id": lit(1).cast("long"),
        "position": lit(0),
        "close": lit(7.0),
    }
    fetched = imported.filter(F.minute("start") % 2 == 0).withColumns(response_columns)
    feed = imported.filter(F.minute("start") % 3 == 0).withColumn("close", lit(9.0))
    return imported, fetched, feed


def test_single_write_does_not_reread_written_rows(spark, tables, out_dir):
    imported = tables.frame("candles", map(candle, range(NUM_MINUTES)))
    fetched = imported.limit(0).withColumns({"response_id": lit(1), "position": lit(0)})
    feed = materialize(imported.limit(1))
    store = CandleStore(spark, out_dir)

    def update_store() -> None:
        with store.single_write():
            store.upsert(fetched, imported)
            store.import_feed(feed)

    assert count_records_read(spark, update_store) < 2.5 * NUM_MINUTES
    assert (store.read().count(), store.feed_candles().count()) == (NUM_MINUTES, 1)


@pytest.mark.parametrize("stored", [EDGE_CASE_CANDLES * 2, []], ids=["odd", "empty"])
def test_single_write_matches_separate_writes(spark, tables, out_dir, stored):
    imported, fetched, feed = make_candle_changes(tables, stored)
    actual_store, expected_store = (
        CandleStore(spark, f"{out_dir}/{name}") for name in ("once", "twice")
    )
    for feed_version in (feed, feed.withColumn("close", lit(8.0))):
        expected_store.upsert(fetched, imported)
        expected_store.import_feed(feed_version)
        with actual_store.single_write():
            actual_store.upsert(fetched, imported)
            actual_store.import_feed(feed_version)
        assert sorted(map(repr, actual_store.scan().collect())) == sorted(
            map(repr, expected_store.scan().collect())
        )


def test_single_write_leaves_store_unchanged_on_error(spark, tables, out_dir):
    imported, fetched, _ = make_candle_changes(tables, EDGE_CASE_CANDLES)
    store = CandleStore(spark, out_dir)
    with pytest.raises(RuntimeError), store.single_write():
        store.upsert(fetched, imported)
        raise RuntimeError
    assert not store.exists()
