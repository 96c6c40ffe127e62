import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.substring_dedup import remove_repeated_passages


def reference_span_removal(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (id, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [memoryview((row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((row[0], len(text), spans, remaining))
    return results


def reference_span_reports(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return each row's duplicate spans of at least `min_bytes` as (start, stop, bytes)."""
    return [
        tuple((start, stop, row[1].encode()[start:stop]) for start, stop in spans)
        for row, (_, _, spans, _) in zip(rows, reference_span_removal(rows, min_bytes))
    ]


def test_job_matches_brute_force_near_length_threshold(spark, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:120]
    passages = [
        random.Random(n).randbytes(500).hex()[:n] for n in (399, 400, 401, 1_000)
    ]
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "<>"
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "ab" * 900,
        "é" + passages[3][:399] + "ä",
        "©" + passages[3][:399],
    ]
    texts += [text[:700] + "!" + text[701:] for text in sample[:20]]
    for n_words in (50, 51):
        passage = " ".join(f"{n_words}{n:03d}" for n in range(n_words))
        texts += [f"<{passage}<", f">{passage}>"]
    rows = make_edge_case_rows() + list(enumerate(sample + texts, 100))
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter()
    for removal, reported in zip(
        reference_span_removal(rows, 400), reference_span_reports(rows, 250)
    ):
        doc_id, size, spans, remaining = removal
        removal_stats = (
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        n_long = sum(len(passage.split()) > 50 for *_, passage in reported)
        extra_fields = (
            n_long,
            removal_stats[0] / (size or 1),
            remaining.decode(errors="replace"),
        )
        expected[doc_id, size, *removal_stats, *extra_fields] += 1
    actual = collect_row_counts(
        jobs.repeated_passages(spark, str(tmp_path)).drop("spans")
    )
    assert actual == expected
    counts_by_id = {row[0]: (row[2], row[5]) for row in actual}
    assert [counts_by_id[doc_id] for doc_id, _ in rows[-4:]] == [
        (0, 0),
        (0, 0),
        (0, 1),
        (0, 1),
    ]


def test_small_chunks_and_skewed_buckets_do_not_change_results(spark):
    rng = random.Random(0)
    phrases = [
        "".join(rng.choices("abcdef", k=rng.randint(5, 45))) for _ in range(25)
    ] + ["a" * 50]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randrange(9)))) for n in range(120)]
    size_options = {"piece_starts": 17, "cell_positions": 400}
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 43, report_bytes=27, **size_options
    )
    actual = Counter(
        ((doc_id, size, tuple(spans), remaining), tuple(reported))
        for doc_id, size, spans, remaining, reported in deduped_df.collect()
    )
    assert actual == Counter(
        zip(reference_span_removal(rows, 43), reference_span_reports(rows, 27))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, []), min_bytes=2).count() == 0
