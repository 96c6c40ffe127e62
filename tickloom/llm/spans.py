"""Find and replace text spans using only column expressions.

A span is a struct with ``start`` as its first field and an exclusive ``end``, both in code points.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickloom.llm.text import bind_once

_SCAN_BLOCK = 128
_UTF32_BE_BOM = "\ufeff".encode("utf-32-be")


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start``, ``end`` and ``value``."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            running(strides, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), to_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of the sorted ``spans`` with ``replacement(span, width)``.

    ``width`` is the number of code points not covered by earlier spans; if zero, the span is skipped.
    """

    def splice(utf32: Column, cursors: Column) -> Column:
        # UTF-32 is fixed-width, so substrings are sliced by offset without scanning from the start.
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(_UTF32_BE_BOM), encoded), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            width = span.end - greatest(span.start, cursors[index])
            return when(
                width > 0,
                concat(
                    slice_text(cursors[index], span.start), replacement(span, width)
                ),
            )

        suffix = slice_text(element_at(cursors, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    max_ends = array_prepend(running(spans["end"], greatest), 0)
    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(max_ends, lambda ends: splice(utf32, ends)),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(array: Column, initial: Column) -> Column:
        return aggregate(
            array,
            F.array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def split_blocks(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK))
        return transform(block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda x, y: combine(x, y))
        )
        initial_values = F.slice(scan(totals, lit(0)), 1, size(blocks))
        scanned = zip_with(
            blocks,
            initial_values,
            lambda b, initial: F.slice(scan(b, initial), 2, _SCAN_BLOCK),
        )
        return flatten(scanned)

    return bind_once(bind_once(values, split_blocks), scan_blocks)
