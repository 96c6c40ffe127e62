"""Helpers for building small input tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS, MARKET_KEYS, SCHEMAS
from tickloom.sources.tables import read_table

EPOCH = datetime(1970, 1, 1)
BASE_TIME = datetime(2023, 10, 1)
DEFAULT_MARKET = {"exchange": "north", "asset": "AAA", "currency": "ZZZ"}
DEFAULT_MARKET_KEY = tuple(DEFAULT_MARKET.values())


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return an offset from ``BASE_TIME``, a DST transition day in the session time zone."""
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def to_epoch_seconds(time: datetime) -> int:
    return (time - EPOCH) // timedelta(seconds=1)


def candle(minute: int, close: float | None = 100.0, **changes: object) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    timestamps = {"start": at(minute), "stored_at": at(minute + 1)}
    return {
        **DEFAULT_MARKET,
        **timestamps,
        **prices,
        "volume": 1.0,
        "trades": 1,
        **changes,
    }


def make_tick(
    tick_id: int, ts: datetime, price: float | None = 100.0, **changes: object
) -> dict:
    values = {
        "tick_id": tick_id,
        "ts": ts,
        "price": price,
        "size": 1.0,
        "received_at": ts,
    }
    return {**DEFAULT_MARKET, **values, **changes}


def run(run_id: int = 1, **changes: object) -> dict:
    dates = {"date_start": "2023-01-01", "date_end": "2024-12-31"}
    settings = {"candle_size": 1, "strategy": "dummy", "history_size": 0}
    return {"run_id": run_id, **DEFAULT_MARKET, **dates, **settings, **changes}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write dicts, or tuples of leading columns, to one Parquet file with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.replace(path)


class TableFolder:
    """A directory of Parquet tables that a test populates with its own rows."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self._spark = spark
        self._folder = data_dir
        self.fill(**dict.fromkeys(SCHEMAS, ()))

    def fill(self, **tables: Iterable[Mapping | Sequence]) -> str:
        """Overwrite the given tables and return the directory path."""
        for name, rows in tables.items():
            write_rows(self._folder / f"{name}.parquet", name, rows)
        return str(self._folder)

    def frame(self, name: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
        return read_table(self._spark, self.fill(**{name: rows}), name)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_candles_by_market(data_dir: str) -> dict[tuple, list[dict]]:
    """Load each market's valid, deduplicated candles in time order, without using Spark."""
    markets = defaultdict(dict)
    for row in load_rows(data_dir, "candles"):
        values = [row[name] for name in CANDLE_VALUE_COLUMNS]
        if None not in values and all(map(math.isfinite, values)) and row["close"] > 0:
            markets[tuple(row[name] for name in MARKET_KEYS)][row["start"]] = row
    return {
        market: [rows[start] for start in sorted(rows)]
        for market, rows in markets.items()
    }


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each of its Spark stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return list(map(store.lastStageAttempt, stage_ids))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, with floats within an absolute or relative tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, Row) and isinstance(expected, dict):
        return list(actual.asDict()) == list(expected) and _values_match(
            actual, [*expected.values()], tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
