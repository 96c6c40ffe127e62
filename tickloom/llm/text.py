"""Column expressions for text processing. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnLike = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def words(text: ColumnLike = "text") -> Column:
    """Tokenize text on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is read per array element."""
    return transform(array(value), lambda bound: func(bound))[0]
