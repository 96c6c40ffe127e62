"""Parse raw backtest documents and split them into tables.

Each body is normally parsed once. Indicator updates have dynamic keys that no fixed schema can
describe, so they are kept as variants. Variants do not allow duplicate keys, so a body that fails
to parse is read again with its updates as raw JSON strings. Only updates with duplicate keys have
their fields extracted from the raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    contains,
    create_map,
    forall,
    from_json,
    get,
    isnull,
    left,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from tickloom.functions.columns import prevent_inlining, null_unless
from tickloom.functions.json_text import (
    decode,
    has_no_nulls,
    is_missing_or_null,
    is_text,
    members,
    get_typed_field,
)
from tickloom.functions.times import from_epoch, parse_report_time
from tickloom.sources.archive import Archive
from tickloom.sources.responses import BACKTEST_ENDPOINT, filter_by_endpoint, with_fault
from tickloom.sources.schemas import MARKET_KEYS, PRICE_FIELDS, PRICE_COLUMNS

# Maps the server's names for a document's four array sections to their internal names.
SECTIONS = {
    "stratCandles": "candles",
    "stratUpdates": "updates",
    "trades": "trades",
    "roundtrips": "roundtrips",
}

# The fields of a performance report as the server sends it.
REPORT_STRING_FIELDS = ("startTime", "endTime", "timespan")
REPORT_NUMERIC_FIELDS = (
    "market",
    "balance",
    "profit",
    "relativeProfit",
    "yearlyProfit",
    "relativeYearlyProfit",
    "startPrice",
    "endPrice",
    "trades",
    "startBalance",
    "exposure",
    "sharpe",
    "downside",
    "alpha",
)

_REPORT_SCHEMA = ", ".join(
    [f"{name} variant" for name in REPORT_STRING_FIELDS]
    + [
        f"{name} {'bigint' if name == 'trades' else 'double'}"
        for name in REPORT_NUMERIC_FIELDS
    ]
)
_DOCUMENT_SCHEMA = f"""struct<
    stratCandles array<struct<start bigint, {PRICE_FIELDS}>>,
    stratUpdates array<{{update}}>,
    trades array<struct<date bigint, action variant, amount double, balance double>>,
    roundtrips array<struct<
        entryAt bigint, exitAt bigint, entryBalance double, exitBalance double>>,
    performanceReport struct<{_REPORT_SCHEMA}>>"""
_MINIMAL_UPDATE_SCHEMA = "struct<date bigint, indicators struct<any_name string>>"
_REQUEST_SCHEMA = (
    "struct<watch variant, tradingAdvisor variant, performanceAnalyzer variant>"
)
_JSON_OBJECT_SCHEMA = "map<string, variant>"

# Maps each run setting to its (section, key, data type) in the request.
_RUN_SETTING_PATHS = {
    **{name: ("watch", name, "string") for name in MARKET_KEYS},
    "candle_size": ("tradingAdvisor", "candleSize", "int"),
    "strategy": ("tradingAdvisor", "method", "string"),
    "history_size": ("tradingAdvisor", "historySize", "int"),
    "risk_free_return": ("performanceAnalyzer", "riskFreeReturn", "double"),
}


def decode_documents(responses: DataFrame) -> DataFrame:
    """Parse backtest responses into a ``document``. Invalid ones keep a ``fault`` and raw ``body``.

    Each update has a ``date`` and either a parsed ``value`` or its raw ``text``.
    """
    fault = when(isnull("run_id"), "no_run").when(isnull("document"), "unreadable")
    document = null_unless(
        coalesce(_parse_body_with_updates(), _with_update_texts()), _is_complete
    )
    return (
        filter_by_endpoint(responses, BACKTEST_ENDPOINT)
        .withColumn("document", prevent_inlining(document))
        .transform(with_fault, fault)
    )


def get_latest_response_ids(documents: DataFrame) -> DataFrame:
    """Return the ``response_id`` of the latest valid document for each run."""
    valid_df = documents.filter(isnull("fault"))
    return (
        valid_df.groupBy("run_id")
        .agg(F.max("response_id").alias("response_id"))
        .drop("run_id")
    )


def build_load_summary(documents: DataFrame, newest: DataFrame) -> DataFrame:
    """Return each response's ``status``, plus its section sizes and time range if it was loaded."""
    starts = col("document.stratCandles.start")
    metrics = {
        **{
            name: size(f"document.{section}").cast("long")
            for section, name in SECTIONS.items()
        },
        "first_start": from_epoch(array_min(starts)),
        "last_start": from_epoch(array_max(starts)),
    }
    is_newest = col("is_newest")
    status = coalesce("fault", when(is_newest, "loaded").otherwise("superseded"))
    return (
        documents.withColumns(metrics)
        .join(newest.withColumn("is_newest", lit(True)), "response_id", "left")
        .select(
            "response_id",
            "run_id",
            status.alias("status"),
            *[when(is_newest, col(name)).alias(name) for name in metrics],
        )
    )


def extract_report_fields() -> dict[str, Column]:
    """Return a document's report columns, with ``startPrice`` set to its first candle's close.

    The server's value, which refers to the end of the warm-up, is kept as ``report_start_price``.
    """
    report = col("document.performanceReport")
    fields = {
        "startTime": parse_report_time(report["startTime"].cast("string")),
        "endTime": parse_report_time(report["endTime"].cast("string")),
        "timespan": report["timespan"].cast("string"),
    }
    for name in REPORT_NUMERIC_FIELDS:
        if name == "startPrice":
            fields[name] = get("document.stratCandles", 0)["close"]
            fields["report_start_price"] = report[name]
        else:
            fields[name] = report[name]
    return fields


def reports(documents: DataFrame) -> DataFrame:
    """Return one performance report per valid document."""
    fields = [column.alias(name) for name, column in extract_report_fields().items()]
    return documents.filter(isnull("fault")).select("run_id", "response_id", *fields)


def split_documents(documents: DataFrame) -> Archive:
    """Split documents (one per run) into archive tables, preserving array positions."""

    def explode_section(name: str, index_column: str) -> DataFrame:
        elements = posexplode(f"document.{name}").alias(index_column, "element")
        return documents.select("run_id", elements).select(
            "run_id", index_column, "element.*"
        )

    requests_df = documents.withColumn(
        "asked", prevent_inlining(decode("request", _REQUEST_SCHEMA))
    )
    return Archive(
        runs=requests_df.select(
            "run_id",
            *(
                get_typed_field(col("asked")[section], key, data_type).alias(name)
                for name, (section, key, data_type) in _RUN_SETTING_PATHS.items()
            ),
            col("document.performanceReport.startBalance").alias("start_balance"),
        ),
        candles=explode_section("stratCandles", "candle_idx").select(
            "run_id", "candle_idx", from_epoch("start").alias("start"), *PRICE_COLUMNS
        ),
        indicators=_explode_updates(documents),
        trades=explode_section("trades", "trade_seq").withColumns(
            {
                "trade_seq": col("trade_seq").cast("long"),
                "date": from_epoch("date"),
                "action": col("action").cast("string"),
            }
        ),
        roundtrips=explode_section("roundtrips", "trip_idx").select(
            "run_id",
            from_epoch("entryAt").alias("entry_at"),
            from_epoch("exitAt").alias("exit_at"),
            col("entryBalance").alias("entry_balance"),
            col("exitBalance").alias("exit_balance"),
        ),
    )


def _parse_body_with_updates() -> Column:
    """Parse the body in one pass. Updates that do not match the documented schema become null."""

    def validate_update(value: Column) -> Column:
        indicators, raw_date = (
            try_variant_get(value, f"$.{k}", "variant") for k in ("indicators", "date")
        )
        date = get_typed_field(value, "date", "bigint")
        has_valid_structure = _is_object(value) & (
            is_missing_or_null(indicators) | _is_object(indicators)
        )
        return when(
            has_valid_structure & (is_missing_or_null(raw_date) | date.isNotNull()),
            _build_update_struct(date, value, lit(None)),
        )

    return transform(
        array(decode("body", _DOCUMENT_SCHEMA.format(update="variant"))),
        lambda doc: doc.withField(
            "stratUpdates", transform(doc["stratUpdates"], validate_update)
        ),
    )[0]


def _with_update_texts() -> Column:
    """Parse the body in three passes, as a fallback for updates with duplicate keys."""

    def parse_update(minimal_update: Column, text: Column) -> Column:
        value = try_parse_json(text)
        update = _build_update_struct(
            minimal_update["date"], value, when(value.isNull(), text)
        )
        return when(minimal_update.isNotNull(), update)

    raw_updates = from_json("body", "stratUpdates array<string>")["stratUpdates"]
    return transform(
        array(decode("body", _DOCUMENT_SCHEMA.format(update=_MINIMAL_UPDATE_SCHEMA))),
        lambda doc: doc.withField(
            "stratUpdates", zip_with(doc.stratUpdates, raw_updates, parse_update)
        ),
    )[0]


def _build_update_struct(date: Column, value: Column, text: Column) -> Column:
    return struct(
        date.alias("date"), value.alias("value"), text.cast("string").alias("text")
    )


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<any_name string>").isNotNull()


def _is_complete(document: Column) -> Column:
    report = document["performanceReport"]
    is_complete = report.isNotNull() & forall(document["trades"]["action"], is_text)
    for section in SECTIONS:
        is_complete &= has_no_nulls(document[section])
    for name in REPORT_STRING_FIELDS:
        is_complete &= is_text(report[name])
    return is_complete


def _explode_updates(documents: DataFrame) -> DataFrame:
    """Return one row per update, merging its indicators and top-level keys into one set of fields.

    ``indicators`` maps each field to its numeric value, or null if it is not numeric. ``nested``
    holds the JSON text of the non-numeric values.
    """

    def is_number(text: Column) -> Column:
        return contains(lit("-0123456789"), left(text, lit(1)))

    text = col("update.text")
    json_fields = when(
        text.isNull(), _extract_parsed_fields(col("update.value"))
    ).otherwise(_extract_raw_fields(text))
    updates = posexplode("document.stratUpdates").alias("update_idx", "update")
    return (
        documents.select("run_id", updates)
        .withColumn("texts", prevent_inlining(json_fields))
        .select(
            "run_id",
            "update_idx",
            from_epoch("update.date").alias("date"),
            transform_values(
                "texts", lambda _, text: when(is_number(text), text.cast("double"))
            ).alias("indicators"),
            map_filter("texts", lambda _, text: ~is_number(text)).alias("nested"),
        )
    )


def _extract_parsed_fields(update: Column) -> Column:
    """Map each field of a parsed update to its JSON text. Indicators override top-level keys."""
    indicators = coalesce(
        try_variant_get(update, "$.indicators", _JSON_OBJECT_SCHEMA), create_map()
    )
    top_level = map_filter(
        update.cast(_JSON_OBJECT_SCHEMA),
        lambda key, _: ~key.isin("date", "indicators")
        & ~map_contains_key(indicators, key),
    )
    return transform_values(
        map_concat(top_level, indicators),
        lambda _, value: when(~is_missing_or_null(value), to_json(value)),
    )


def _extract_raw_fields(update: Column) -> Column:
    """Map each field of a raw JSON update to its JSON text. Duplicate keys keep the last value."""

    def with_sort_key(field: Column, index: Column) -> Column:
        return struct(
            field["key"].alias("key"), index.alias("place"), field.alias("field")
        )

    def keep_last_per_key(fields: Column) -> Column:
        return F.filter(
            fields, lambda f, i: ~f["key"].eqNullSafe(get(fields, i + 1)["key"])
        )

    def merge_and_sort_fields(entries: Column) -> Column:
        top_level = F.filter(
            entries, lambda member: ~member["key"].isin("date", "indicators")
        )
        indicators = try_element_at(
            F.filter(entries, lambda m: m["key"] == "indicators"), lit(-1)
        )
        fields = concat(top_level, coalesce(members(indicators["text"]), array()))
        return sort_array(transform(fields, with_sort_key))["field"]

    sorted_fields = transform(array(members(update)), merge_and_sort_fields)
    return map_from_entries(transform(sorted_fields, keep_last_per_key)[0])
