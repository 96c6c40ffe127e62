import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.simhash import find_similar_fingerprint_pairs, drop_near_duplicates
from tickloom.operators.components import connected_components


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            components = [
                components[i] if c == components[j] else c for c in components
            ]
    non_null_ids = [
        (c, row[0]) for c, row in zip(components, rows) if row[0] is not None
    ]
    min_doc_ids = dict(sorted(non_null_ids, reverse=True))
    return Counter(
        (r[0], f"{fp:016x}", min_doc_ids.get(c))
        for r, fp, c in zip(rows, fingerprints, components)
    )


def test_job_matches_brute_force_on_near_duplicates_and_edge_cases(spark, tmp_path):
    near_duplicates = [
        (100 + n, generate_text(1, 600) + " " + generate_text(n, n % 9))
        for n in range(40)
    ]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + [(200, "two words"), (201, "four words split evenly")]
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.near_duplicate_groups(spark, str(tmp_path))
    assert collect_row_counts(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == reference_groups(rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 1_000), (2, 40), (1, 1_000), (5, 1_000)]
)
def test_finds_exact_pairs_within_hamming_distance_despite_bucket_skew(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {
        c ^ sum(1 << b for b in rng.sample(range(64), n % 4))
        for c in centres
        for n in range(30)
    }
    values |= {centres[0] ^ low_bits for low_bits in range(64)}
    signed = sorted(value - 2**64 * (value >> 63) for value in values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed * 2], "fingerprint long"
    )
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            collect_row_counts(
                find_similar_fingerprint_pairs(fingerprints_df, distance, bucket_size)
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 102)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == {node: -20 for node in range(-19, 40)} | {101: 100}


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (i,) for i in (1, 4, 6, 6, None, -7, 2**63 - 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
