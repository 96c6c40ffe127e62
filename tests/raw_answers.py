"""Pure-Python reference parsers and test data builders for raw server responses."""

import json
from datetime import datetime, timedelta

from tests.helpers import EPOCH, DEFAULT_MARKET, at, to_epoch_seconds, load_rows
from tickloom.sources.documents import REPORT_NUMERIC_FIELDS, REPORT_STRING_FIELDS
from tickloom.sources.schemas import MARKET_KEYS, PRICE_COLUMNS

NUMBER_TYPES = (int, float)
CANDLE_SCHEMA = {"start": (int,), **dict.fromkeys(PRICE_COLUMNS, NUMBER_TYPES)}
CANDLE_LIST_SCHEMA = [{**CANDLE_SCHEMA, "volume": NUMBER_TYPES, "trades": (int,)}]
DOCUMENT_SCHEMA = {
    "stratCandles": [CANDLE_SCHEMA],
    "stratUpdates": [{"date": (int,), "indicators": (dict,)}],
    "trades": [
        {
            "date": (int,),
            "action": (str,),
            "amount": NUMBER_TYPES,
            "balance": NUMBER_TYPES,
        }
    ],
    "roundtrips": [
        {
            "entryAt": (int,),
            "exitAt": (int,),
            "entryBalance": NUMBER_TYPES,
            "exitBalance": NUMBER_TYPES,
        }
    ],
    "performanceReport": {
        **dict.fromkeys(REPORT_STRING_FIELDS, (str,)),
        **dict.fromkeys(REPORT_NUMERIC_FIELDS, NUMBER_TYPES),
        "trades": (int,),
    },
}


def try_parse_json(text: str | None) -> object:
    """Parse JSON text, returning ``None`` if it is missing or malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def matches_schema(value: object, schema: dict | list | tuple) -> bool:
    """Check a value against a schema. Lists and objects are required; scalars (type tuples) are nullable."""
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            matches_schema(value.get(k), s) for k, s in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(element, schema[0]) for element in value
        )
    return value is None or type(value) in schema


def epoch_to_datetime(seconds: int | None) -> datetime | None:
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def number(value: float | None) -> float | None:
    return None if value is None else float(value)


def load_responses(data_dir: str, endpoint: str) -> list[dict]:
    """Load an endpoint's responses, oldest first, with the body parsed into ``value``."""
    rows = [
        row for row in load_rows(data_dir, "responses") if row["endpoint"] == endpoint
    ]
    rows.sort(key=lambda row: row["response_id"])
    return [{**row, "value": try_parse_json(row["body"])} for row in rows]


def load_valid_documents(data_dir: str) -> list[dict]:
    backtests = load_responses(data_dir, "backtest")
    return [
        row
        for row in backtests
        if row["run_id"] is not None and matches_schema(row["value"], DOCUMENT_SCHEMA)
    ]


def load_latest_documents(data_dir: str) -> dict[int, dict]:
    return {row["run_id"]: row for row in load_valid_documents(data_dir)}


def load_scanned_ranges(data_dir: str) -> list[tuple]:
    """Return the non-null ranges of all valid catalog scans, with their dataset and range indexes."""
    ranges = []
    for row in load_responses(data_dir, "scansets"):
        if not matches_schema(
            row["value"], {"datasets": [dict.fromkeys(MARKET_KEYS, (str,))]}
        ):
            continue
        indexed_entries = [
            (i, j, dataset, entry)
            for i, dataset in enumerate(row["value"]["datasets"])
            for j, entry in enumerate(dataset.get("ranges") or [])
            if entry is not None
        ]
        if all(
            matches_schema(entry, {"from": (int,), "to": (int,)})
            for *_, entry in indexed_entries
        ):
            for i, j, dataset, entry in indexed_entries:
                bounds = epoch_to_datetime(entry.get("from")), epoch_to_datetime(
                    entry.get("to")
                )
                ranges.append(
                    (row["response_id"], i, j, *map(dataset.get, MARKET_KEYS), *bounds)
                )
    return ranges


def make_response(
    response_id: int, endpoint: str, body: object, **overrides: object
) -> dict:
    """Build a test response row, serializing the body to JSON unless it is a string or ``None``."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "received_at": at(response_id),
        "request": json.dumps({"watch": DEFAULT_MARKET, "candleSize": 1}),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def document(*closes: float | None, **sections: object) -> dict:
    """Build a backtest document with one daily candle per close price."""
    return {
        "stratCandles": [
            {"start": to_epoch_seconds(at(days=n)), "close": c}
            for n, c in enumerate(closes)
        ],
        "stratUpdates": [],
        "trades": [],
        "roundtrips": [],
        "performanceReport": {"startBalance": 1000, "startPrice": 7.5},
        **sections,
    }
