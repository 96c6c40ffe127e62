"""Default values and validation for user-defined candle and backtest requests."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.partitions import lookup
from tickloom.functions.times import parse_by_pattern, parse_iso
from tickloom.operators.catalog import first_ranges
from tickloom.sources.schemas import MARKET_KEYS, SCHEMAS

# Defaults for settings that a request omits. Fees and slippage are in percent per trade, the
# risk-free return is in percent per year, and history_size is the number of warm-up candles.
DEFAULTS = {
    "fee_maker": 0.25,
    "fee_taker": 0.25,
    "fee_using": "maker",
    "slippage": 0.05,
    "asset0": 1.0,
    "currency0": 100.0,
    "history_size": 200,
    "risk_free_return": 2.0,
    "short_ratio": 0.0,
}


def create_runs_table(
    spark: SparkSession, requests: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a ``runs`` DataFrame from dictionaries keyed by column name.

    ``run_id`` defaults to the request's index, ``params`` may be a dictionary, and dates may
    be ``date`` or ``datetime`` objects.
    """
    schema = StructType.fromDDL(SCHEMAS["runs"])
    rows = []
    for index, request in enumerate(requests):
        if unknown_keys := sorted(set(request) - set(schema.names)):
            raise ValueError(f"unknown request settings: {', '.join(unknown_keys)}")
        record = {"run_id": index, **request}
        rows.append(
            [_to_column_value(record.get(field.name), field) for field in schema]
        )
    return spark.createDataFrame(rows, schema)


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill missing settings with defaults and add the applicable maker or taker ``fee``."""
    fee = when(col("fee_using") == "taker", col("fee_taker")).otherwise(
        col("fee_maker")
    )
    return runs.fillna(DEFAULTS).withColumn("fee", fee)


def resolve_requests(
    runs: DataFrame, datasets: DataFrame, date_pattern: str | None = None
) -> DataFrame:
    """Add defaults, the bounds ``date_from`` and ``date_to``, and a ``status`` to each request.

    A missing bound defaults to that of the market's first range in the catalog. If both bounds are
    given, the market is not validated. Inverted bounds are accepted and select no rows. Dates are
    parsed with ``date_pattern``, such as ``dd.MM.yyyy``, falling back to ISO format.
    """

    def parse_date(text: Column) -> Column:
        pattern_results = [parse_by_pattern(text, date_pattern)] if date_pattern else []
        return coalesce(*pattern_results, parse_iso(text))

    raw_bounds = {"date_from": col("date_start"), "date_to": col("date_end")}
    default_bounds = {"date_from": col("range_from"), "date_to": col("range_to")}
    catalog_ranges = first_ranges(datasets).select(
        *MARKET_KEYS, *default_bounds.values()
    )
    with_bounds = lookup(with_defaults(runs), catalog_ranges, MARKET_KEYS, "left")
    with_bounds = with_bounds.withColumns(
        {
            bound: when(text.isNull(), default_bounds[bound]).otherwise(
                parse_date(text)
            )
            for bound, text in raw_bounds.items()
        }
    )
    invalid_from, invalid_to = (
        text.isNotNull() & isnull(bound) for bound, text in raw_bounds.items()
    )
    status = (
        when(invalid_from | invalid_to, "bad_date")
        .when(isnull("date_from") | isnull("date_to"), "no_range")
        .when(col("candle_size") < 1, "bad_size")
        .otherwise("ok")
    )
    return (
        with_bounds.withColumn("status", status)
        .withColumns({bound: when(is_accepted(), col(bound)) for bound in raw_bounds})
        .select(*runs.columns, "fee", "status", *raw_bounds)
    )


def is_accepted() -> Column:
    """Return a predicate matching rows whose ``status`` is ``ok``."""
    return col("status") == "ok"


def unmatched_requests(
    runs: DataFrame, datasets: DataFrame, strict: bool = False
) -> DataFrame:
    """Return requests that omit a date bound and whose market has no range in the catalog.

    With ``strict``, raise a ``ValueError`` naming the market of the first such request, if any.
    """
    no_start = isnull("date_start")
    no_end = isnull("date_end")
    has_range = exists("ranges", lambda r: r["from"].isNotNull() & r["to"].isNotNull())
    markets = datasets.groupBy(*MARKET_KEYS).agg(
        count_if(has_range).alias("useful_entries")
    )
    missing = when(no_start & no_end, "both").when(no_start, "start").otherwise("end")
    unmatched = (
        lookup(runs.filter(no_start | no_end), markets, MARKET_KEYS, "left")
        .filter(coalesce("useful_entries", lit(0)) == 0)
        .select(
            "run_id",
            *MARKET_KEYS,
            missing.alias("missing"),
            isnotnull("useful_entries").alias("listed"),
        )
    )
    if strict and (example := unmatched.orderBy("run_id").first()):
        raise ValueError(
            f"run {example.run_id} needs dates, but the catalog has no range for "
            f"{example.asset}/{example.currency} on {example.exchange}"
        )
    return unmatched


def _to_column_value(value: object, field: StructField) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, Mapping):
        return json.dumps(value)
    if value is not None and isinstance(field.dataType, DoubleType):
        return float(value)
    return value
