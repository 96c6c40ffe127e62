"""Byte-level token alignment between two tokenizers, for cross-vocabulary distillation.

Both token sequences are split at their shared byte boundaries into *groups* that decode to the same
text. Two tokens whose byte ranges overlap form a *link*. Documents are aligned map-side with
vectorized Arrow kernels. Only the counts per id pair are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.functions.columns import named_column
from tickloom.functions.partitions import lookup
from tickloom.llm.corpus import materialize_stage
from tickloom.llm.ragged import from_byte_buffer, to_byte_buffer, split_batches_by_size
from tickloom.llm.text import null_to_empty
from tickloom.llm.tokenizer_pair import TokenizerPair

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = (
    f"doc_id long, {' long, '.join(_COUNT_COLUMNS)} long, groups string, links binary"
)

# Tokenizers deduplicate more words in large batches; small batches keep the join in the CPU cache.
_MAX_ALIGN_BATCH_BYTES = 256 << 10


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and align the two sequences.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the ``groups`` as
    ids in the form ``a1,a2|b1;a3|b2,b3``, and the ``links`` as packed codes of ``pair``.

    A text has no tokens if it is null or empty, or if it does not round-trip exactly through both
    tokenizers. Long texts are not truncated. Duplicate rows and null ids are preserved. Other
    columns are ignored, and empty input produces empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_batch(batch, pair)
            for batch in split_batches_by_size(batches, "content")
        )
        token_ids = pa.array(
            np.arange(max(len(pair.a.spellings), len(pair.b.spellings)))
        )
        id_strings = token_ids.cast(pa.string())
        for batch in split_batches_by_size(encoded, "content", _MAX_ALIGN_BATCH_BYTES):
            yield _align_batch(batch, pair, id_strings)

    content = concat(lit(" "), null_to_empty()).cast("binary").alias("content")
    return docs.select(col("doc_id").cast("long"), content).mapInArrow(
        align_batches, _ALIGNED_SCHEMA
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the links across all rows per ``a_id`` and ``b_id``, with their code in column ``pair``.

    ``is_best`` flags the highest ``count`` for each ``b_id``, including ties.
    """
    code_type = pair.code_type

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "links"):
            codes, _ = _unpack_links(batch["links"], code_type)
            by_pair = pa.table({"pair": codes}).group_by("pair", use_threads=False)
            counts = by_pair.aggregate([([], "count_all")])
            yield from counts.cast(
                pa.schema({"pair": "int64", "count_all": "int64"})
            ).to_batches()

    partial_counts = aligned.select("links").mapInArrow(
        count_batches, "pair long, count_all long"
    )
    counts = materialize_stage(
        partial_counts.groupBy("pair").agg(F.sum("count_all").alias("count"))
    ).withColumns(
        {"a_id": expr(f"pair div {pair.stride}"), "b_id": col("pair") % pair.stride}
    )
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    is_best = (col("count") == col("highest")).alias("is_best")
    return lookup(counts, max_counts, ["b_id"]).select(
        "pair", "a_id", "b_id", "count", is_best
    )


def score_links(
    aligned: DataFrame, pair: TokenizerPair, broadcast_pairs: int = 4_000_000
) -> DataFrame:
    """Replace the ``links`` from :func:`align_tokens` with corpus-wide frequency scores.

    ``n_best`` is the number of a row's links that :func:`count_links` flags as best, and
    ``count_sum`` is the sum of the counts of all its links; both are 0 for a row without links.
    Duplicate rows are each counted. Other columns are materialized and passed through, so drop
    ``groups`` first if it is not needed.

    At most ``broadcast_pairs`` of the most frequent pairs are broadcast, at 17 bytes each. The
    remaining pairs are rare, so their links are scored exactly by a join with no hot keys.
    """
    passthrough_columns = aligned.drop("links").columns
    row = struct(*map(named_column, passthrough_columns)).alias("row")
    rows = materialize_stage(
        aligned.select(monotonically_increasing_id().alias("row_id"), row, "links")
    )
    counts = materialize_stage(count_links(rows, pair).drop("a_id", "b_id"))
    min_count = _frequency_threshold(counts, broadcast_pairs)
    scored = _score_frequent_links(
        rows, counts.filter(col("count") >= min_count), pair.code_type
    )
    if min_count == 1:
        return scored.select("row.*", "n_best", "count_sum")

    scored = materialize_stage(scored)
    rare_links = scored.select("row_id", explode("rare").alias("pair")).join(
        counts, "pair"
    )
    rare_scores = rare_links.groupBy("row_id").agg(
        count_if("is_best").alias("rare_n_best"), F.sum("count").alias("rare_count_sum")
    )
    totals = (
        (col(name) + zeroifnull(f"rare_{name}")).alias(name)
        for name in ("n_best", "count_sum")
    )
    return scored.join(rare_scores, "row_id", "left").select("row.*", *totals)


def _encode_batch(batch: pa.RecordBatch, pair: TokenizerPair) -> pa.RecordBatch:
    ids = {side: getattr(pair, side).encode(batch["content"]) for side in "ab"}
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "content": batch["content"], **ids}
    )


def _align_batch(
    batch: pa.RecordBatch, pair: TokenizerPair, id_strings: pa.Array
) -> pa.RecordBatch:
    sides = [(batch["a"], pair.a.spellings), (batch["b"], pair.b.spellings)]
    is_valid = pc.greater(pc.binary_length(batch["content"]), 1)
    for ids, token_bytes in sides:
        decoded = _join(token_bytes.take(pc.list_flatten(ids)), _list_offsets(ids), b"")
        is_valid = pc.and_(is_valid, pc.equal(decoded, batch["content"]))
    if is_valid.false_count:
        sides = [
            (pc.if_else(is_valid, ids, pa.scalar([], ids.type)), token_bytes)
            for ids, token_bytes in sides
        ]

    a, b = (_build_token_table(*side) for side in sides)
    a_ends, b_ends = (tokens.select(["doc", "end", "token"]) for tokens in (a, b))
    boundaries = a_ends.join(
        b_ends, ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False
    )
    is_group_end_a = _indices_to_mask(boundaries["token"], len(a))
    is_group_end_b = _indices_to_mask(boundaries["token_b"], len(b))
    n_a, n_b = (np.diff(_list_offsets(ids)).astype(np.int64) for ids, _ in sides)
    n_groups = np.bincount(boundaries["doc"].to_numpy(), minlength=len(batch))

    group_strings = (
        _join(
            id_strings.take(tokens["id"].chunk(0)),
            np.r_[0, np.flatnonzero(is_group_end) + 1],
            ",",
        )
        for tokens, is_group_end in ((a, is_group_end_a), (b, is_group_end_b))
    )
    groups = _join(
        pc.binary_join_element_wise(*group_strings, "|"),
        np.r_[0, n_groups.cumsum()],
        ";",
    )

    # Every link ends where one of its two tokens ends; if both end there, attribute it to A only.
    inner_b = b.filter(~is_group_end_b)
    links = (
        _pack_links(a["id"], _token_ids_at_last_byte(a, b), n_a, pair),
        _pack_links(
            _token_ids_at_last_byte(inner_b, a), inner_b["id"], n_b - n_groups, pair
        ),
    )
    columns = [batch["doc_id"], n_a, n_b, n_groups, n_a + n_b - n_groups, groups]
    columns.append(pc.binary_join_element_wise(*links, b""))
    return pa.record_batch(columns, ["doc_id", *_COUNT_COLUMNS, "groups", "links"])


def _build_token_table(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Table:
    """Build one row per token, with its ``end`` byte offset in its ``doc`` and in the batch."""
    flat_ids = pc.list_flatten(ids)
    doc_indices = pc.list_parent_indices(ids)
    end_in_batch = pc.cumulative_sum(pc.binary_length(token_bytes).take(flat_ids))
    doc_starts = pa.concat_arrays(
        [pa.array([0], end_in_batch.type), end_in_batch]
    ).take(_list_offsets(ids))
    return pa.table(
        {
            "token": np.arange(len(flat_ids), dtype=np.int32),
            "id": flat_ids,
            "doc": doc_indices.cast(pa.int32()),
            "end": pc.subtract(end_in_batch, doc_starts.take(doc_indices)),
            "end_in_batch": end_in_batch,
        }
    )


def _token_ids_at_last_byte(
    tokens: pa.Table, other_tokens: pa.Table
) -> pa.ChunkedArray:
    """For each token, return the id of the token in ``other_tokens`` that contains its last byte."""
    offsets = np.r_[0, other_tokens["end_in_batch"].to_numpy()].astype(np.int32)
    byte_to_token = pc.list_parent_indices(
        pa.ListArray.from_arrays(offsets, pa.nulls(offsets[-1]))
    )
    return other_tokens["id"].take(
        byte_to_token.take(pc.subtract(tokens["end_in_batch"], 1))
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _join(parts: pa.Array, offsets: np.ndarray, separator: str | bytes) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), parts), separator
    )


def _indices_to_mask(indices: pa.ChunkedArray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices.to_numpy()] = True
    return mask


def _pack_links(
    a_ids: pa.ChunkedArray,
    b_ids: pa.ChunkedArray,
    links_per_row: np.ndarray,
    pair: TokenizerPair,
) -> pa.Array:
    a_ids, b_ids = (ids.to_numpy().astype(pair.code_type) for ids in (a_ids, b_ids))
    offsets = np.r_[0, links_per_row.cumsum()] * pair.code_type.itemsize
    return from_byte_buffer(a_ids * pair.stride + b_ids, offsets).cast(pa.binary())


def _unpack_links(
    links: pa.Array, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened link codes and their row offsets, including the final end offset."""
    data, offsets = to_byte_buffer(links)
    return data.view(code_type), offsets // code_type.itemsize


def _frequency_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two minimum count that selects at most ``max_pairs`` pairs."""
    histogram = counts.groupBy(length(F.bin("count")).alias("digits")).count()
    total_pairs = 0
    for bit_length, n_pairs in sorted(histogram.collect(), reverse=True):
        total_pairs += n_pairs
        if total_pairs > max_pairs:
            return 2**bit_length
    return 1


def _score_frequent_links(
    rows: DataFrame, frequent_pairs: DataFrame, code_type: np.dtype
) -> DataFrame:
    """Score the links found in ``frequent_pairs`` and list the remaining codes in ``rare``."""
    table = frequent_pairs.toArrow().sort_by("pair")
    # Append a sentinel larger than any code so that every binary search returns a valid index.
    sentinel = {"pair": np.iinfo(np.int64).max, "count": 0, "is_best": False}
    arrays = [
        np.append(table[name].to_numpy(), value) for name, value in sentinel.items()
    ]
    broadcast_arrays = rows.sparkSession.sparkContext.broadcast(arrays)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_codes, counts, is_best = broadcast_arrays.value
        for batch in split_batches_by_size(batches, "links"):
            codes, offsets = _unpack_links(batch["links"], code_type)
            encoded = pa.array(codes).dictionary_encode()
            distinct_codes, code_indices = (
                encoded.dictionary.to_numpy().astype(np.int64),
                encoded.indices.to_numpy(),
            )
            positions = frequent_codes.searchsorted(distinct_codes)
            is_rare = frequent_codes[positions] != distinct_codes
            positions[is_rare] = -1
            cumulative_best, cumulative_counts, rare_offsets = (
                np.r_[0, values[code_indices].cumsum()][offsets]
                for values in (is_best[positions], counts[positions], is_rare)
            )
            rare_codes = codes[is_rare[code_indices]].astype(np.int64)
            scores = {
                "n_best": np.diff(cumulative_best),
                "count_sum": np.diff(cumulative_counts),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32), rare_codes
                ),
            }
            yield pa.record_batch(
                {"row_id": batch["row_id"], "row": batch["row"], **scores}
            )

    score_schema = StructType.fromDDL("n_best long, count_sum long, rare array<long>")
    return rows.mapInArrow(
        score_batches, StructType([*rows.drop("links").schema, *score_schema])
    )
