import hashlib
import json
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.bpe_merges import NUM_BASE_SYMBOLS, MergeTable
from tickloom.llm.encoding import decode_documents, encode_documents
from tickloom.llm.tokenizer import Tokenizer

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = [
    *"aStTé×÷ßÿİΣ1.!' \n\t\r\x1c\x85\xa0\u0301\u0338\u2028<中",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


@cache
def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer = jobs.load_named_tokenizer(name)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == library(name).decode_batch(
        expected, False
    )


@parametrize_tokenizers
@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_texts(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_matches_reference_on_edge_case_texts_and_long_words(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    texts += [
        "a" * 30_001,
        "".join(rng.choices("etaoinshr", k=30_000)),
        "=" * 999,
        " " * 50,
    ]
    assert_matches_reference_tokenizer(name, texts)


def test_random_merge_tables_match_sequential_merging():
    def merge_in_order(word: list[int], pairs: list[tuple]) -> list[int]:
        for token, pair in enumerate(pairs, NUM_BASE_SYMBOLS):
            merged = []
            for symbol in word:
                merged[-1:] = (
                    [token]
                    if (*merged[-1:], symbol) == pair
                    else [*merged[-1:], symbol]
                )
            word = merged
        return word

    rng = random.Random(1)
    for _ in range(30):
        vocab, pairs = {0: (0,), 1: (1,)}, []
        while len(pairs) < 25:
            left, right = rng.choices(list(vocab), k=2)
            candidate = vocab[left] + vocab[right]
            if candidate not in vocab.values() and len(candidate) < 7:
                vocab[NUM_BASE_SYMBOLS + len(pairs)] = candidate
                pairs.append((left, right))
        words = [rng.choices([0, 1], k=rng.randint(1, 30)) for _ in range(200)]
        tokens, _ = MergeTable(pairs).encode(
            np.concatenate(words), np.cumsum([0, *map(len, words)])
        )
        assert tokens.tolist() == [
            t for word in words for t in merge_in_order(word, pairs)
        ]


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    def reference_digests(row: dict) -> tuple:
        ids = reference_token_ids(jobs.WORD_TOKENIZER, row["text"])
        texts = " ".join(map(str, ids)), library(jobs.WORD_TOKENIZER).decode(ids, False)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert collect_row_counts(jobs.token_digests(spark, sample_dir)) == Counter(
        map(reference_digests, rows)
    )


def test_round_trips_edge_case_rows(spark):
    tokenizer = jobs.load_named_tokenizer(jobs.BYTE_TOKENIZER)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), tokenizer
    )
    assert collect_row_counts(decode_documents(encoded_df, tokenizer)) == Counter(
        (r[0], r[1] or "") for r in make_edge_case_rows()
    )
    assert encode_documents(documents(spark, []), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids():
    ids = pa.array([None, [64, None, -1, 10**6, 65], [], [66]], pa.list_(pa.int32()))
    assert jobs.load_named_tokenizer(jobs.BYTE_TOKENIZER).decode(ids).to_pylist() == [
        "",
        "ab",
        "",
        "c",
    ]


def test_rejects_unsupported_tokenizer_layout():
    spec = json.loads(library(jobs.BYTE_TOKENIZER).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="layout"):
        Tokenizer(json.dumps(spec))
