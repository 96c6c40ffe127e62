"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Most suffixes are unique and cheap to rule out, because a repeated substring must have a repeated
minimizer. A prefilter on hashed minimizers discards them with no false negatives. The remaining
candidates are ranked by prefix doubling (:mod:`tickloom.llm.suffix_ranks`), which compares bytes.
Identical passages, detected by SHA-256, are duplicates in their entirety and are ranked only once.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tickloom.functions.partitions import lookup
from tickloom.llm.corpus import row_key, materialize_stage
from tickloom.llm.minimizers import find_minimizer_runs
from tickloom.llm.ragged import split_batches_by_size
from tickloom.llm.suffix_ranks import merge_ranges, find_repeated_starts
from tickloom.llm.text import null_to_empty
from tickloom.sources.scratch import release_materialized

_SPANS_SCHEMA = "array<struct<start: long, stop: long, length: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    piece_starts: int = 16_384,
    cell_positions: int = 500_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; matches never span
    document boundaries. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    ``start`` and ``stop`` in UTF-8 bytes) and the ``remaining`` bytes, which may begin or end
    mid-character. ``reported`` lists the ranges covered by repeated substrings of ``report_bytes``
    (default ``min_bytes``), each with its ``content``. That length is an intermediate result of
    prefix doubling, so shorter repeats can be reported without being removed. ``piece_starts`` and
    ``cell_positions`` only bound per-task memory.

    Null texts are treated as empty. Long texts are ranked in overlapping chunks, which does not
    affect the result. Duplicate rows match each other and are all returned; null ids get no special
    handling. Extra columns are ignored, and empty input produces empty output.
    """
    min_length = min_bytes if report_bytes is None else report_bytes
    if not 0 < min_length <= min_bytes <= 1 << 20:
        raise ValueError(
            "report_bytes and min_bytes must rise from 1 to at most a mebibyte"
        )
    texts = docs.select(row_key(), null_to_empty().cast("binary").alias("content"))
    candidates = _find_candidate_starts(texts, min_length)
    passages = materialize_stage(
        _extract_candidate_passages(_join_spans(texts, candidates), min_length)
    )
    digest_counts = passages.groupBy("digest").agg(
        F.min("serial").alias("original"), count("*").alias("copies")
    )
    flagged = lookup(
        passages,
        materialize_stage(digest_counts.filter("copies > 1")),
        ["digest"],
        "left",
    )
    deduplicated = flagged.filter("original IS NULL OR original = serial")
    chunks = materialize_stage(
        _split_into_chunks(
            deduplicated, min_length, max(piece_starts, min_bytes - min_length)
        )
    )
    lengths = sorted({min_length, min_bytes})
    repeated_starts = find_repeated_starts(chunks, lengths, cell_positions)

    exact_duplicates = flagged.withColumn("length", explode(lit(lengths))).filter(
        "original IS NOT NULL AND stop - start >= length"
    )
    repeated_ranges = repeated_starts.join(
        chunks.select("piece", "row_key", "base"), "piece"
    ).select(
        "row_key",
        (col("base") + col("start")).alias("start"),
        (col("base") + col("stop") + col("length") - 1).alias("stop"),
        "length",
    )
    duplicate_spans = materialize_stage(
        _merge_spans_per_text(
            repeated_ranges.union(exact_duplicates.select(repeated_ranges.columns))
        )
    )
    release_materialized(candidates, passages, chunks)
    annotated = _join_spans(texts, duplicate_spans).withColumns(
        {
            "spans": _spans_for_length(min_bytes),
            "reported": _spans_for_length(min_length),
        }
    )
    return annotated.select(
        "row_key.doc_id",
        octet_length("content").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("content"), col("spans")).alias("remaining"),
        transform("reported", _with_content).alias("reported"),
    )


def _find_candidate_starts(texts: DataFrame, length: int) -> DataFrame:
    """Return each text's ``spans`` of start positions for substrings with a repeated minimizer."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content"):
            row, *runs = find_minimizer_runs(
                batch["content"].to_pylist(), length, -(-length // 2)
            )
            columns = [batch["row_key"].take(row), *runs]
            yield pa.record_batch(columns, ["row_key", "start", "stop", "core"])

    key_type = texts.schema["row_key"].dataType.simpleString()
    runs = materialize_stage(
        texts.mapInArrow(
            extract_minimizers, f"row_key {key_type}, start long, stop long, core long"
        )
    )
    repeated_minimizers = materialize_stage(
        runs.groupBy("core").count().filter("count > 1").select("core")
    )
    candidate_runs = lookup(runs, repeated_minimizers, ["core"], "left_semi").drop(
        "core"
    )
    candidates = materialize_stage(
        _merge_spans_per_text(candidate_runs.withColumn("length", lit(length)))
    )
    release_materialized(runs, repeated_minimizers)
    return candidates


def _merge_spans_per_text(ranges: DataFrame) -> DataFrame:
    """Merge each text's ranges, separately per substring ``length``, into a ``spans`` array."""
    spans = sort_array(collect_list(struct("start", "stop", "length"))).alias("spans")
    return (
        merge_ranges(ranges.distinct(), "row_key", "length")
        .groupBy("row_key")
        .agg(spans)
    )


def _spans_for_length(length: int) -> Column:
    matching = F.filter("spans", lambda span: span["length"] == length)
    return transform(matching, lambda span: span.dropFields("length"))


def _with_content(span: Column) -> Column:
    return span.withField(
        "content", _between(col("content"), span["start"], span["stop"])
    )


def _join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join texts to their spans, which grow with the corpus and so are never broadcast."""
    joined = texts.join(spans.hint("merge"), "row_key", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def _extract_candidate_passages(candidates: DataFrame, length: int) -> DataFrame:
    """Extract the passages covered by candidate substrings, each with an id and a ``digest``."""
    extended_spans = transform(
        "spans", lambda s: s.withField("stop", s["stop"] + length - 1)
    )
    passages = candidates.select(
        "row_key", inline(transform(extended_spans, _with_content))
    )
    return passages.drop("length").withColumns(
        {"digest": unhex(sha2("content", 256)), "serial": monotonically_increasing_id()}
    )


def _split_into_chunks(
    passages: DataFrame, length: int, piece_starts: int
) -> DataFrame:
    """Split passages into numbered, overlapping chunks of up to ``piece_starts`` full substrings."""

    def build_chunk(offset: Column) -> Column:
        return struct(
            (col("start") + offset).alias("base"),
            when(offset > 0, piece_starts).alias("distance"),
            _between(col("content"), offset, offset + piece_starts + length - 1).alias(
                "content"
            ),
        )

    offsets = sequence(lit(0), col("stop") - col("start") - length, lit(piece_starts))
    chunks = passages.select("row_key", inline(transform(offsets, build_chunk)))
    return chunks.withColumn("piece", monotonically_increasing_id())


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], octet_length(content).cast("long"))
    parts = zip_with(
        starts, stops, lambda start, stop: _between(content, start, stop).cast("string")
    )
    return array_join(parts, "").cast("binary")


def _between(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (stop - start).cast("int"))
