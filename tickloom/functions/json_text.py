"""Strict JSON parsing: a document must fully match its declared schema or it is rejected."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tickloom.functions.columns import ColumnLike, as_column, null_unless

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Patterns for the ``schema_of_variant`` type names accepted for each target column type.
_JSON_TYPES = {
    "string": "^STRING",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'


def decode(text: ColumnLike, schema: str) -> Column:
    """Parse a JSON string as the DDL type ``schema``, returning null if any part doesn't match.

    Plain ``from_json`` returns partial results for a malformed document, ignores trailing content
    after the first value, and coerces an object to a single-element array. Wrapping the input in
    an envelope rejects all three cases in a single pass. The envelope is parsed as a map, so any
    injected member is detected. Its two keys are derived from the input's hash, so an input that
    tries to close or reopen the envelope cannot forge them.
    """
    text = as_column(text)
    text_hash = xxhash64(text).cast("string")
    keys = text_hash, concat(text_hash, lit("."))
    parts = '{"envelope":{"', keys[0], '":', text, ',"', keys[1], '":null}}'
    envelope_schema = f"envelope map<string, {schema}>, damage string"

    def is_valid(parsed: Column) -> Column:
        return parsed["damage"].isNull() & (
            map_keys(parsed["envelope"]) == array(*keys)
        )

    validated = null_unless(
        from_json(concat(*map(lit, parts)), envelope_schema, _STRICT_JSON_OPTIONS),
        is_valid,
    )
    return get(map_values(validated["envelope"]), 0)


def members(text: Column) -> Column:
    """Return the ``key`` and JSON ``text`` of each member of a well-formed JSON object.

    Duplicate keys are preserved. Spark returns member values as raw JSON, except for strings,
    which it unquotes. To tell them apart, every string is first prefixed with a letter that no
    other JSON value starts with.
    """

    def parse_member(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        json_array = to_json(array(substr(value, lit(2))))
        quoted = substr(json_array, lit(2), length(json_array) - 2)
        unprefixed = regexp_replace(value, f'"s({_STRING_TAIL_PATTERN})', '"$1')
        json_value = when(value.startswith("s"), quoted).when(
            value.contains('"'), unprefixed
        )
        return struct(
            substr(key, lit(2)).alias("key"), json_value.otherwise(value).alias("text")
        )

    prefixed = regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', '"s$1')
    return transform(
        map_entries(from_json(prefixed, "map<string, string>")), parse_member
    )


def has_no_nulls(elements: Column) -> Column:
    """Return true if the array is non-null and contains no null elements."""
    return elements.isNotNull() & forall(elements, lambda element: element.isNotNull())


def is_missing_or_null(variant: Column) -> Column:
    """Return true if the variant is missing (SQL null) or a JSON null."""
    return variant.isNull() | is_variant_null(variant)


def get_typed_field(variant: Column, field_name: str, data_type: str) -> Column:
    """Extract a JSON object's field as ``data_type``, or null if its JSON type doesn't match."""
    field = try_variant_get(variant, f"$.{field_name}", "variant")
    return when(
        schema_of_variant(field).rlike(_JSON_TYPES[data_type]),
        field.try_cast(data_type),
    )


def is_text(variant: Column) -> Column:
    """Return true if the variant is a string, missing or a JSON null."""
    return is_missing_or_null(variant) | (schema_of_variant(variant) == "STRING")
