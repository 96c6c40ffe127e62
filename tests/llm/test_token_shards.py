import hashlib
from collections import Counter
from contextlib import suppress

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_encoding import reference_token_ids
from tickloom.llm import jobs, token_shards
from tickloom.llm.crowds import HOT_KEY_THRESHOLD
from tickloom.llm.token_shards import permute, read_sequences, write_token_shards

END = 50_256


def write(docs, output_dir, **kwargs):
    return write_token_shards(
        docs, jobs.load_named_tokenizer(jobs.BYTE_TOKENIZER), str(output_dir), **kwargs
    )


def reference_shuffle_index(index: int, count: int, key: str) -> int:
    """Permute an index in pure Python: eight Feistel rounds (SplitMix64) with cycle walking."""
    half_bits = 1
    while 4**half_bits < count:
        half_bits += 1
    round_keys = hashlib.shake_128(key.encode()).digest(64)
    left, right = divmod(index, 2**half_bits)
    for offset in range(0, 64, 8):
        mixed = (
            right + int.from_bytes(round_keys[offset : offset + 8], "little")
        ) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        left, right = right, left ^ mixed >> 64 - half_bits
    permuted = left * 2**half_bits + right
    return (
        permuted if permuted < count else reference_shuffle_index(permuted, count, key)
    )


def test_job_orders_sequences_by_reference_feistel_permutation(
    spark, sample_dir, tmp_path
):
    index = (
        jobs.training_shards(spark, sample_dir, str(tmp_path))
        .orderBy("sequence")
        .collect()
    )
    slots = [
        reference_shuffle_index(i, len(index), "epoch-0") for i in range(len(index))
    ]
    assert [row.slot for row in index] == slots != sorted(slots)

    records = list(read_sequences(f"{tmp_path}/shards"))
    stream = np.concatenate(
        [records[slot][: row.n_tokens] for slot, row in zip(slots, index)]
    )
    actual = np.split(stream, np.flatnonzero(stream == END) + 1)[:-1]
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    expected = [
        (*reference_token_ids(jobs.BYTE_TOKENIZER, text), END) for text in texts
    ]
    assert Counter(tuple(ids.tolist()) for ids in actual) == Counter(expected)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    indices = np.arange(10_000)
    first, second = (permute(indices, len(indices), key) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert np.array_equal(permute(indices[::7], len(indices), "a"), first[::7])


def test_shards_contain_all_documents_and_reads_resume_from_any_slot(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    index = sorted(
        write(docs, tmp_path, sequence_length=500, shard_sequences=100).collect()
    )
    records = list(read_sequences(str(tmp_path)))
    assert [row.slot for row in index] == list(range(len(records)))
    for row, record in zip(index, records):
        stored = (tmp_path / f"shard-{row.shard:08d}.bin").read_bytes()[
            row.byte_offset :
        ][:1_000]
        assert (
            stored == record.tobytes()
            and row.sha256 == hashlib.sha256(stored).hexdigest()
        )

    ordered_rows = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate([records[row.slot][: row.n_tokens] for row in ordered_rows])
    *actual, remainder = np.split(stream, np.flatnonzero(stream == END) + 1)
    expected = [
        (*reference_token_ids(jobs.BYTE_TOKENIZER, row[1]), END)
        for row in make_edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected) and len(remainder) == 0
    assert set(records[ordered_rows[-1].slot][ordered_rows[-1].n_tokens :]) == {END}
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in make_edge_case_rows()
    }
    for slot in (1, 100, 257, len(records)):
        assert np.array_equal(list(read_sequences(str(tmp_path), slot)), records[slot:])


def test_output_does_not_depend_on_partitioning_or_wave_count(spark, tmp_path):
    rows = [(n % 7, generate_text(n % 20)) for n in range(30)]
    size_options = {"sequence_length": 64, "shard_sequences": 50}
    write(documents(spark, rows), tmp_path / "a", waves=1, **size_options)
    write(
        documents(spark, rows[::-1]).coalesce(1),
        tmp_path / "b",
        waves=2,
        **size_options,
    )
    assert np.array_equal(
        *(list(read_sequences(str(tmp_path / name))) for name in "ab")
    )


def test_retry_after_mid_shard_failure_leaves_no_partial_files(
    spark, tmp_path, monkeypatch
):
    write_shards = token_shards._write_shards

    def fail_then_retry(batches, **kwargs):
        batches = list(batches)

        def failing_batches():
            yield from batches
            raise ConnectionError

        with suppress(ConnectionError):
            list(write_shards(failing_batches(), **kwargs))
        return write_shards(iter(batches), **kwargs)

    docs = documents(spark, [(n, generate_text(n % 3, 20_000)) for n in range(40)])
    write(docs, tmp_path / "a", waves=1)
    monkeypatch.setattr(token_shards, "_write_shards", fail_then_retry)
    write(docs, tmp_path / "b", waves=1)
    file_names = sorted(path.name for path in (tmp_path / "b").iterdir())
    assert file_names == ["index", "manifest.json", "shard-00000000.bin"]
    assert np.array_equal(
        *(list(read_sequences(str(tmp_path / name))) for name in "ab")
    )


def test_hot_key_rows_are_spread_evenly_across_sequences(spark, tmp_path):
    rows = [(-1, "again")] * (HOT_KEY_THRESHOLD + 1) + [
        (n, "once") for n in range(2 * HOT_KEY_THRESHOLD - 1)
    ]
    index = write(documents(spark, rows), tmp_path).collect()
    written_ids = Counter(doc_id for row in index for doc_id in row.doc_ids)
    assert written_ids == Counter(doc_id for doc_id, _ in rows)
    assert all(0.25 < row.doc_ids.count(-1) / len(row.doc_ids) < 0.42 for row in index)


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).count() == 0
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write(documents(spark, [(1, "text")]), tmp_path)
