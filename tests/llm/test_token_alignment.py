import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.token_alignment import align_tokens, count_links, score_links
from tickloom.llm.tokenizer_pair import TokenizerPair


def get_tokenizer_paths() -> list[str]:
    names = jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


@cache
def libraries() -> tuple:
    a_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_paths()[0])
    a_tokenizer.encode_special_tokens = True
    printable = [n for n in range(256) if chr(n).isprintable() and n != 32]
    remapped = [n for n in range(256) if n not in printable]
    char_to_byte = {chr(n): n for n in printable} | {
        chr(256 + i): n for i, n in enumerate(remapped)
    }
    return (
        a_tokenizer,
        sentencepiece.SentencePieceProcessor(model_file=get_tokenizer_paths()[1]),
        char_to_byte,
    )


@cache
def plain_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Tokenize the full text with both libraries; return token counts, aligned groups and links."""
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, a_tokenizer.id_to_token(n))) for n in a_ids]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, [], []

    token_lists = a_bytes, b_bytes
    a_ends, b_ends = (
        {e: n for n, e in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in token_lists
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    groups = [
        ",".join(map(str, a_ids[a0:a1])) + "|" + ",".join(map(str, b_ids[b0:b1]))
        for (a0, b0), (a1, b1) in pairwise(boundaries)
    ]
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token] for tokens in token_lists
    )
    return (
        len(a_ids),
        len(b_ids),
        groups,
        [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token))],
    )


def reference_scores(rows: list[tuple]) -> list[tuple]:
    counts = Counter(link for row in rows for link in plain_alignment(row[1])[-1])
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    results = []
    for doc_id, text, *_ in rows:
        n_a, n_b, groups, links = plain_alignment(text)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        sizes = n_a, n_b, len(groups), len(links)
        results.append(
            (doc_id, *sizes, ";".join(groups), n_best, sum(map(counts.get, links)))
        )
    return results


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load(*get_tokenizer_paths())


def test_job_matches_reference_tokenizers_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert collect_row_counts(jobs.token_alignments(spark, sample_dir)) == Counter(
        (
            *sizes,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *sizes, groups, n_best, count_sum in reference_scores(rows)
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 100, 0])
def test_edge_case_scores_do_not_depend_on_broadcast_limit(
    spark, pair, broadcast_pairs
):
    fragments = [*"   \n\t\r'.7aZéß中  �\x00\U0001f600", "the", "'s", " " * 20]
    fragments += ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)]
    rows = make_edge_case_rows() + list(enumerate([*texts, "a▁b", " ", "end "], 100))
    aligned_df = align_tokens(with_conflicting_columns(documents(spark, rows)), pair)
    assert collect_row_counts(
        score_links(aligned_df, pair, broadcast_pairs)
    ) == Counter(reference_scores(rows))


def test_tied_links_are_all_marked_best(spark, pair):
    counts_df = count_links(
        align_tokens(documents(spark, [(1, "вода")] * 2), pair), pair
    )
    expected = {(*link, 2, True) for link in plain_alignment("вода")[-1]}
    assert len({b_id for _, b_id, *_ in expected}) < len(expected)
    assert (
        set(collect_row_counts(counts_df, "a_id", "b_id", "count", "is_best"))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, pair, rows):
    scored_df = score_links(align_tokens(documents(spark, rows), pair), pair)
    assert collect_row_counts(scored_df) == Counter(
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    )
