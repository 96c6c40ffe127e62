"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import chain, product

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    uses_python_udf,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.personal_data import sanitize

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_entity(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_entities(text: str) -> list[tuple]:
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid_entity(kind, match[0])
    )


def reference_disclosure(
    pair_count: int, entity_count: int, term_count: int, n_docs: int, vocab_size: int
) -> float:
    """Return the entity-term PMI over the entity's self-information, or 0 if not significant."""
    n_trials = min(entity_count, term_count)
    expected_count = entity_count * term_count / n_docs
    if pair_count <= expected_count:
        return 0.0
    outcomes = (pair_count, expected_count), (
        n_trials - pair_count,
        n_trials - expected_count,
    )
    log_likelihood_ratio = sum(
        observed * math.log(observed / expected)
        for observed, expected in outcomes
        if observed
    )
    is_significant = log_likelihood_ratio >= math.log(vocab_size / 0.05)
    return (
        is_significant
        * math.log(pair_count / expected_count)
        / math.log(n_docs / entity_count)
    )


def reference_results(rows: list[tuple]) -> Counter:
    """Compute the expected job output by counting every entity-term pair in every document."""
    spans, entities, words = [], [], []
    for text in (row[1] or "" for row in rows):
        spans.append(reference_entities(text))
        masked, doc_entities = list(text), set()
        for start, _, kind, end in spans[-1]:
            masked[start:end] = " " * (end - start)
            value = text[start:end].lower()
            doc_entities.add(
                (
                    kind,
                    re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value,
                )
            )
        entities.append(doc_entities)
        words.append(list(re.finditer(r"[^\W_]+", "".join(masked))))
    terms = [{word[0].lower() for word in doc_words} or {""} for doc_words in words]
    entity_counts, term_counts = (
        Counter(chain(*doc_sets)) for doc_sets in (entities, terms)
    )
    pair_counts = Counter(
        pair for doc_sets in zip(entities, terms) for pair in product(*doc_sets)
    )

    def max_disclosure(term: str, doc_entities: set) -> float:
        counts = (
            (pair_counts[entity, term], entity_counts[entity])
            for entity in doc_entities
        )
        sizes = term_counts[term], len(rows), len(term_counts)
        return max((reference_disclosure(*pair, *sizes) for pair in counts), default=0)

    def format_spans(doc_spans: list[tuple]) -> str:
        return ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in sorted(doc_spans)
        )

    results = Counter()
    for row, entity_spans, doc_entities, doc_words in zip(rows, spans, entities, words):
        term_spans = [
            (
                word.start(),
                4,
                "removed" if disclosure >= 0.98 else "generalised",
                word.end(),
            )
            for word in doc_words
            if (disclosure := max_disclosure(word[0].lower(), doc_entities)) >= 0.9
        ]
        counts = (
            sum(span[2] == kind for span in entity_spans) for kind in REFERENCE_PATTERNS
        )
        digest = hashlib.sha256(format_spans(entity_spans).encode()).hexdigest()
        results[
            row[0],
            *counts,
            digest,
            format_spans(entity_spans + term_spans),
            len(entity_spans + term_spans),
        ] += 1
    return results


def entry(person: int) -> str:
    return f"Name{person} at p{person}@mail.test"


def test_detected_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"a.@+- (1\U0001f600_",
        "x@y.test",
        "10.0.0.255",
        "256.",
        "0000001.",
        "9" * 12,
    ]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-0100", "+00000000000000"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1_500)]
    texts += ["1 " * 50_000, "a@b" + ".c" * 20_000, "é 10.0.0.1, " * 5_000]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.personal_data_spans(spark, str(tmp_path))
    assert collect_row_counts(result_df) == reference_results(rows)
    assert not uses_python_udf(result_df)


def test_overlapping_contact_lists_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    contact_lists = [
        rng.sample(range(300), size) for size in (250, 120, 110, 60, 40, 5)
    ]
    texts = [
        f"List{n}: " + ", ".join(map(entry, people))
        for n, people in enumerate(contact_lists)
    ]
    texts += texts[3:5] + [entry(rng.randrange(300)) for _ in range(350)]
    texts += [f"Ask Name{rng.randrange(300)}" for _ in range(150)] + [
        "Nothing at all"
    ] * 400
    rows = list(enumerate(texts))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_row_counts(jobs.personal_data_spans(spark, str(tmp_path)))
    assert actual == reference_results(rows)
    spans = {row[0]: row[-2] for row in actual}
    assert "generalised" in spans[0] and spans[3].startswith("removed:0:5")


def test_large_contact_list_avoids_quadratic_pair_explosion(spark):
    entries = list(map(entry, range(20_000)))
    sanitized_df = sanitize(documents(spark, enumerate(["\n".join(entries), *entries])))
    assert collect_row_counts(sanitized_df, "sanitized") == {
        ("\n".join([" at [email]"] * len(entries)),): 1,
        (" at [email]",): len(entries),
    }


def test_terms_are_removed_or_generalised_by_disclosure_score(spark):
    long_gap = " and" * 40
    texts = [
        f"Write to Quillon of Zarnby at q@mail.test, note {word}"
        for word in "abcdefghij"
    ]
    texts += [
        f"\ufeff\U0001f600 QUILLON{long_gap} Q@Mail.test Quillon",
        "Zarnby is a town",
        *["Oddfellow has o@mail.test"] * 5,
        "+00000000000000 twice",
        "a" * 200_000 + " 1",
        *(f"Write to us of it at noon, note {n} and" for n in range(300)),
    ]
    result_rows = sanitize(documents(spark, enumerate(texts))).collect()
    sanitized = {row.doc_id: row.sanitized for row in result_rows}
    assert sanitized[0] == "Write to  of [name] at [email], note a"
    assert sanitized[10] == f"\ufeff\U0001f600 {long_gap} [email] "
    assert sanitized[12] == "  [email]"
    assert sanitized[17] == "[phone] twice"
    assert all(sanitized[n] == texts[n] for n in (11, *range(18, len(texts))))
    spans = next(row.spans for row in result_rows if row.doc_id == 0)
    assert [(span.kind, span.start, span.end) for span in spans] == [
        ("removed", 9, 16),
        ("generalised", 20, 26),
        ("email", 30, 41),
    ]


def sanitize_with_background_docs(spark, texts: list[str]) -> list[str]:
    background_texts = [f"Write to us at noon and note {n}" for n in range(300)]
    result_rows = (
        sanitize(documents(spark, enumerate(texts + background_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitized for row in result_rows[len(texts) :]] == background_texts
    return [row.sanitized for row in result_rows[: len(texts)]]


def test_name_is_removed_regardless_of_distance_from_email(spark):
    long_gap = " and" * 500
    gaps = [long_gap, long_gap, long_gap, " at", " to", " us"]
    texts = [f"Quillon {n}{long_gap} q@mail.test" for n in range(4)]
    texts += [f"Zarnby {n}{gap} z@mail.test" for n, gap in enumerate(gaps)]
    assert sanitize_with_background_docs(spark, texts) == [
        *(f" {n}{long_gap} [email]" for n in range(4)),
        *(f" {n}{gap} [email]" for n, gap in enumerate(gaps)),
    ]


def test_removes_names_of_rare_entities_but_keeps_terms_that_cooccur_once(spark):
    texts = [
        "Quillon at q@mail.test or 10.0.0.1",
        "Quillon to q@mail.test, quickly",
        *["Oddfellow at o@mail.test and 10.0.0.2"] * 2,
        "Marmalade at m@mail.test",
        "Zarnby at y@mail.test",
        "Zarnby at z@mail.test",
    ]
    assert sanitize_with_background_docs(spark, texts) == [
        " at [email] or [ip]",
        " to [email], quickly",
        *[" at [email] and [ip]"] * 2,
        "Marmalade at [email]",
        *["Zarnby at [email]"] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitize(documents(spark, [])).count() == 0
