"""Parse a trading server's raw responses to catalog scans and candle requests.

Each decoder returns one row per response, with a ``fault`` column that is null for valid responses.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    isnotnull,
    isnull,
    posexplode,
    struct,
    transform,
    when,
)

from tickloom.functions.columns import prevent_inlining, null_unless
from tickloom.functions.json_text import decode, has_no_nulls, is_text
from tickloom.functions.times import MINUTE, from_epoch
from tickloom.sources.schemas import (
    CANDLE_VALUE_COLUMNS,
    MARKET_KEYS,
    PRICE_FIELDS,
    RANGES_FIELD,
)

# The server's names for its three endpoints.
SCAN_ENDPOINT = "scansets"
CANDLES_ENDPOINT = "getCandles"
BACKTEST_ENDPOINT = "backtest"

# String values are declared as variants, because a string field would accept any JSON value.
MARKET_VARIANT_FIELDS = "exchange variant, asset variant, currency variant"
SCAN_SCHEMA = f"struct<datasets array<struct<{MARKET_VARIANT_FIELDS}, {RANGES_FIELD}>>>"
CANDLE_REQUEST_SCHEMA = (
    f"struct<watch struct<{MARKET_VARIANT_FIELDS}>, candleSize double>"
)
CANDLES_RESPONSE_SCHEMA = (
    f"array<struct<start bigint, {PRICE_FIELDS}, volume double, trades bigint>>"
)


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    """Filter responses to one endpoint and repartition them to avoid skew.

    A single input split can hold an arbitrarily large amount of JSON.
    """
    return responses.filter(col("endpoint") == endpoint).repartition("response_id")


def with_fault(decoded: DataFrame, fault: Column) -> DataFrame:
    """Add the ``fault`` column and keep the raw ``body`` only for invalid responses."""
    return decoded.withColumns(
        {"fault": fault, "body": when(fault.isNotNull(), col("body"))}
    )


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the invalid responses with their raw payloads and ``fault``."""
    return decoded.filter(isnotnull("fault")).select(
        "response_id", "run_id", "received_at", "fault", "request", "body"
    )


def extract_market_columns(holder: Column) -> list[Column]:
    """Extract the three market keys from a parsed struct as string columns."""
    return [holder[name].cast("string").alias(name) for name in MARKET_KEYS]


def decode_scans(responses: DataFrame) -> DataFrame:
    """Parse catalog scan responses into a ``datasets`` array."""
    datasets = decode("body", SCAN_SCHEMA)["datasets"]
    valid_datasets = null_unless(
        datasets, lambda entries: forall(entries, _has_string_market_fields)
    )

    def cast_market_fields(entry: Column) -> Column:
        fields = struct(*extract_market_columns(entry), entry["ranges"].alias("ranges"))
        return when(entry.isNotNull(), fields)

    return (
        filter_by_endpoint(responses, SCAN_ENDPOINT)
        .withColumn(
            "datasets", prevent_inlining(transform(valid_datasets, cast_market_fields))
        )
        .transform(with_fault, _classify_body_error("datasets"))
    )


def explode_scan_datasets(scans: DataFrame) -> DataFrame:
    """Explode parsed scans into one row per market, with its array index and nested ``ranges``."""
    exploded_df = scans.select(
        "response_id", posexplode("datasets").alias("dataset_idx", "entry")
    )
    return exploded_df.filter(isnotnull("entry")).select(
        "response_id", "dataset_idx", "entry.*"
    )


def decode_candle_responses(responses: DataFrame) -> DataFrame:
    """Parse responses to one-minute candle requests into market keys and a ``candles`` array."""
    request = null_unless(
        decode("request", CANDLE_REQUEST_SCHEMA),
        lambda r: _has_string_market_fields(r["watch"]),
    )
    candle_size = col("asked.candleSize")
    fault = (
        when(isnull(concat(*MARKET_KEYS)) | candle_size.isNull(), "bad_request")
        .when(candle_size != 1, "other_size")
        .otherwise(_classify_body_error("candles"))
    )
    return (
        filter_by_endpoint(responses, CANDLES_ENDPOINT)
        .withColumn("asked", prevent_inlining(request))
        .withColumn(
            "candles",
            prevent_inlining(
                null_unless(decode("body", CANDLES_RESPONSE_SCHEMA), has_no_nulls)
            ),
        )
        .select("*", *extract_market_columns(col("asked.watch")))
        .transform(with_fault, fault)
        .drop("asked")
    )


def explode_candle_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into candles, each with its array ``position`` and own ``fault``."""
    start = from_epoch("candle.start")
    is_incomplete = reduce(
        operator.or_, (isnull(f"candle.{name}") for name in CANDLE_VALUE_COLUMNS)
    )
    fault = (
        when(start.isNull() | (col("candle.start") % MINUTE != 0), "bad_start")
        .when(is_incomplete, "missing")
        .when(col("candle.close") <= 0, "bad_price")
    )
    return (
        responses.filter(isnull("fault"))
        .select(
            "response_id",
            *MARKET_KEYS,
            posexplode("candles").alias("position", "candle"),
        )
        .select(
            *MARKET_KEYS,
            start.alias("start"),
            *[f"candle.{name}" for name in CANDLE_VALUE_COLUMNS],
            "response_id",
            "position",
            fault.alias("fault"),
        )
    )


def _has_string_market_fields(holder: Column) -> Column:
    return reduce(operator.and_, (is_text(holder[name]) for name in MARKET_KEYS))


def _classify_body_error(decoded: str) -> Column:
    return when(isnull("body"), "no_body").when(isnull(decoded), "unreadable")
