"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs in at most one bit. They therefore share a *variant*: a segment with one bit as a
wildcard. An equi-join on variants yields candidate pairs, which are verified on full fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.partitions import lookup, spread
from tickloom.llm.corpus import select_kept_rows, row_key, materialize_stage
from tickloom.llm.text import null_to_empty
from tickloom.operators.components import connected_components

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of shingle XXH64s."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    all_hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    while hashes := list(islice(all_hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of every row."""
    texts = docs.select(row_key(), null_to_empty().cast("binary").alias("content"))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                compute_simhash(text.as_py(), shingle_words)
                for text in batch["content"]
            ]
            yield batch.select(["row_key"]).append_column(
                "fingerprint", pa.array(hashes, "int64")
            )

    schema = texts.select("row_key", lit(None).cast("long").alias("fingerprint")).schema
    return texts.mapInArrow(hash_batches, schema)


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 1_000
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low`` < ``high`` within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first. Buckets of equal variants larger than ``bucket_size`` are
    not self-joined. Instead, the bits their members do not already share are recursively split into
    variants until every bucket is small enough. Every pair is found, but may be returned twice.
    """
    n_segments = max_distance // 2 + 1
    if not 0 <= max_distance < BITS or bucket_size < 2 ** (2 * n_segments - 1):
        raise ValueError(
            "max_distance must be under 64, and bucket_size large enough to split"
        )
    zero = lit(0).cast("long")
    distinct = fingerprints.select("fingerprint").distinct()
    pending = materialize_stage(distinct.withColumns({"mask": zero, "flipped": zero}))
    masks, pairs = [0], None
    while masks:
        candidates = _candidate_variants(pending, masks, n_segments)
        new_pairs = _verify_candidate_pairs(
            candidates.filter(col("members") <= bucket_size), max_distance
        )
        pairs = new_pairs if pairs is None else pairs.unionByName(new_pairs)
        pending = candidates.filter(col("members") > bucket_size)
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return pairs


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 1_000,
) -> DataFrame:
    """Group rows into connected components of similar fingerprints.

    Returns ``doc_id``, ``fingerprint`` (signed), ``component_id`` (the group's smallest id),
    ``group_size``, ``kept`` (true for one row with that id) and ``row_key``.

    Only ASCII letters are lowercased, and long texts are not truncated. A text shorter than a
    shingle is treated as a single shingle. Null texts and texts without words have fingerprint zero
    and are matched normally. Duplicate rows are preserved. A null id is kept only if its group has
    no other ids. Extra columns are ignored, and empty input produces empty output.
    """
    with_row_ids = compute_fingerprints(docs, shingle_words).withColumn(
        "row", monotonically_increasing_id()
    )
    fingerprints = materialize_stage(with_row_ids)
    components = connected_components(
        find_similar_fingerprint_pairs(fingerprints, max_distance, bucket_size)
    )
    with_roots = lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = materialize_stage(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )

    sort_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key", "row")
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["root"]).select(
        "row_key.doc_id",
        "fingerprint",
        col("keeper.row_key.doc_id").alias("component_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the row :func:`find_near_duplicates` keeps for each group, with all its columns."""
    return select_kept_rows(docs, find_near_duplicates(docs, **settings))


def _variant_masks(mask: int, n_segments: int) -> Iterator[tuple[int, int]]:
    """Yield (variant mask, bit that must differ) for each variant of the bits outside ``mask``.

    A pair that agrees on a whole segment would match in all of its variants. To avoid duplicates,
    only the first variant accepts such pairs; the others require the wildcard bit to differ.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    for segment in np.array_split(np.left_shift(np.int64(1), free_bits), n_segments):
        for index, wildcard in enumerate(segment):
            yield mask | int(segment.sum() ^ wildcard), int(wildcard) if index else 0


def _candidate_variants(
    fingerprints: DataFrame, masks: list[int], n_segments: int
) -> DataFrame:
    """Return the variants whose bucket may contain a pair, with the bucket size as ``members``."""
    mask_rows = [
        (mask, *variant)
        for mask in masks
        for variant in _variant_masks(mask, n_segments)
    ]
    # Safe to broadcast: the number of ways to split 64 bits is independent of the row count.
    table = pa.table(
        dict(zip(("mask", "finer", "wildcard"), map(list, zip(*mask_rows))))
    )
    mask_lookup = broadcast(fingerprints.sparkSession.createDataFrame(table))
    variants = (
        spread(fingerprints, "fingerprint")
        .join(mask_lookup, "mask")
        .select(
            "fingerprint",
            col("finer").alias("mask"),
            col("flipped").bitwiseOR(col("wildcard")).alias("flipped"),
        )
    )
    # Hash collisions between signatures only cause extra comparisons.
    signature = xxhash64("mask", "flipped", col("fingerprint").bitwiseAND(col("mask")))
    bucketed = variants.withColumn("bucket", signature)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    can_differ = bit_and("flipped").bitwiseAND(bitwise_not(varying_bits)) == 0
    sizes = bucketed.groupBy("bucket").agg(
        when(can_differ, count("*")).alias("members")
    )
    candidate_buckets = sizes.filter("members > 1")
    return materialize_stage(
        lookup(bucketed, materialize_stage(candidate_buckets), ["bucket"]).drop(
            "bucket"
        )
    )


def _verify_candidate_pairs(variants: DataFrame, max_distance: int) -> DataFrame:
    def with_join_key(name: str, bits: Column) -> DataFrame:
        join_key = bits.bitwiseAND(col("mask").bitwiseOR(col("flipped")))
        return variants.select(
            "mask", "flipped", join_key.alias("key"), value.alias(name)
        )

    value = col("fingerprint")
    left = with_join_key("low", value)
    right = with_join_key("high", value.bitwiseXOR(col("flipped")))
    distance = bit_count(col("low").bitwiseXOR(col("high")))
    candidate_pairs = left.join(right, ["mask", "flipped", "key"]).filter("low < high")
    return candidate_pairs.filter(distance <= max_distance).select("low", "high")
