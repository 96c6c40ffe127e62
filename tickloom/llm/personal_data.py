"""Redact personal data (PII) and the terms that could be used to re-identify it.

Protected entities are detected with regular expressions. Redacting an address is not enough if a
name that only co-occurs with it remains, so each term's *disclosure* of an entity is estimated from
the corpus: their pointwise mutual information (PMI) divided by the entity's information content.
The score is 0 for an unrelated term and 1 for a term that implies the entity. See Sanchez and
Batet, "C-sanitized" (2016).
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    forall,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tickloom.functions.partitions import MEMBERS_PER_SALT, salted_join, lookup
from tickloom.llm.corpus import materialize_stage
from tickloom.llm.spans import matches, replace_spans
from tickloom.llm.text import null_to_empty

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*PII_PATTERNS, GENERALISED, REMOVED)
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_PAIR_COLUMNS = ["text_key", "copies", "entity", "with_entity", "term", "with_term"]
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


@dataclass(frozen=True)
class DisclosureSettings:
    """Disclosure thresholds for generalising (``generalise_from``) and removing (``remove_from``) a term.

    A term and an entity co-occur if they appear in the same document, at any distance. A word that
    occurs only once would seem to imply any entity in its document, so a disclosure must also be
    statistically significant: ``significance`` bounds the probability that any term in the corpus
    co-occurs with the entity that often by chance.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.98
    significance: float = 0.05


def find_entity_spans(text: Column) -> Column:
    """Return the spans of emails, IP addresses, card and phone numbers, sorted by start, then kind."""
    validators = {
        "email": lambda value: lit(True),
        "ip": lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "card": lambda value: when(
            _has_digit_count_between(value, 14, 19),
            _passes_luhn(_extract_digits(value)),
        ),
        "phone": lambda value: _has_digit_count_between(value, 10, 15),
    }

    def find_spans_of_kind(kind: str) -> Column:
        valid_matches = F.filter(
            matches(text, PII_PATTERNS[kind]),
            lambda match: validators[kind](match.value),
        )
        return transform(valid_matches, lambda match: _build_span(match, lit(kind)))

    spans = sort_array(concat(*map(find_spans_of_kind, PII_PATTERNS)))
    return when(text.rlike("[0-9@]"), spans).otherwise(array().cast(_SPANS_SCHEMA))


def sanitize(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Redact each document's PII entities and any of its terms that disclose one of them.

    Returns ``doc_id``, sorted ``spans`` (``start``, ``end``, ``kind`` and ``value``) and the
    ``sanitized`` text. An entity is replaced by its kind, such as ``[email]``, and a generalised term
    by ``[number]``, ``[name]`` or ``[word]``. Frequencies are computed over all rows. Documents
    without entities are returned unchanged, and their text is never shuffled.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows are each counted
    and returned, so a word that only appears in duplicates of one text can disclose its entities.
    An entity present in every document carries no information and has no disclosing terms. Ids,
    including nulls, are passed through. Other columns are ignored, and empty input yields empty
    output.
    """
    text, spans = col("text"), col("spans")
    annotated_docs = docs.select("doc_id", null_to_empty().alias("text")).withColumn(
        "spans", find_entity_spans(text)
    )
    clean_docs = annotated_docs.filter(size(spans) == 0).select("doc_id", "text")
    pii_docs = materialize_stage(
        annotated_docs.filter(size(spans) > 0).withColumn(
            "text_key", unhex(sha2(text, 256))
        )
    )

    term_spans = materialize_stage(
        _find_disclosing_spans(pii_docs, clean_docs, docs.count(), settings)
    )
    all_spans = sort_array(
        concat(spans, coalesce("terms", array().cast(_SPANS_SCHEMA)))
    )
    docs_to_redact = lookup(pii_docs, term_spans, ["text_key"], "left").withColumn(
        "spans", all_spans
    )
    sanitized = replace_spans(text, spans, lambda span, _: _replacement_text(span))
    return docs_to_redact.select("doc_id", "spans", sanitized.alias("sanitized")).union(
        clean_docs.select("doc_id", array().cast(_SPANS_SCHEMA), "text")
    )


def _find_disclosing_spans(
    pii_docs: DataFrame,
    clean_docs: DataFrame,
    n_documents: int,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return, per ``text_key``, the spans of all ``terms`` that disclose an entity in that text."""
    deduplicated = pii_docs.groupBy("text_key").agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first("spans").alias("spans"),
    )
    masked_text = replace_spans(
        col("text"), col("spans"), lambda _, width: repeat(lit(" "), width)
    )
    texts = materialize_stage(deduplicated.withColumn("text", masked_text))
    mentions = _extract_entity_mentions(texts)
    corpus = clean_docs.select("text", lit(1).alias("copies")).union(
        texts.select("text", "copies")
    )
    vocabulary = materialize_stage(_compute_document_frequencies(corpus))
    postings = lookup(texts.select("text_key", _explode_terms()), vocabulary, ["term"])
    min_significance_score = log(max(vocabulary.count(), 1) / settings.significance)

    def is_disclosing(cooccurrences: Column) -> Column:
        meets_threshold = (
            _disclosure_score(cooccurrences, n_documents) >= settings.generalise_from
        )
        return meets_threshold & (
            _significance_score(cooccurrences, n_documents) >= min_significance_score
        )

    candidate_pairs = _generate_candidate_pairs(postings, mentions, is_disclosing)
    pair_counts = candidate_pairs.groupBy(
        "entity", "with_entity", "term", "with_term"
    ).agg(F.sum("copies").alias("with_both"))
    disclosing_pairs = pair_counts.filter(is_disclosing(col("with_both"))).select(
        "entity",
        "term",
        _disclosure_score(col("with_both"), n_documents).alias("share"),
    )
    scored_pairs = lookup(candidate_pairs, disclosing_pairs, ["entity", "term"])
    max_scores = materialize_stage(
        scored_pairs.groupBy("text_key", "term").agg(F.max("share").alias("share"))
    )

    affected_texts = texts.join(max_scores, "text_key", "left_semi")
    term_matches = affected_texts.select(
        "text_key", explode(matches(col("text"), TERM_PATTERN)).alias("match")
    )
    disclosing_matches = term_matches.withColumn("term", lower("match.value")).join(
        max_scores, ["text_key", "term"]
    )
    kind = when(col("share") >= settings.remove_from, REMOVED).otherwise(GENERALISED)
    return disclosing_matches.groupBy("text_key").agg(
        collect_list(_build_span(col("match"), kind)).alias("terms")
    )


def _generate_candidate_pairs(
    postings: DataFrame, mentions: DataFrame, is_disclosing: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per text and potentially disclosing (entity, term) pair in that text.

    A directory page would cross-join thousands of entities with thousands of terms. To avoid this,
    a term generates no candidates from the texts marked by :func:`_mark_prefix_filter_skips`. Those
    texts only add co-occurrences to candidates generated from other texts.
    """

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        """Drop pairs that would not disclose even if they shared every document of the rarer member."""
        return pairs.filter(is_disclosing(least("with_entity", "with_term"))).select(
            _PAIR_COLUMNS
        )

    entity_counts = mentions.groupBy("text_key", "copies").agg(
        count("*").alias("entities")
    )
    skewed_texts = materialize_stage(
        entity_counts.filter(col("entities") > MEMBERS_PER_SALT)
    )
    if skewed_texts.isEmpty():
        return materialize_stage(prune_pairs(lookup(postings, mentions, ["text_key"])))

    skewed_postings = materialize_stage(
        _mark_prefix_filter_skips(
            materialize_stage(lookup(postings, skewed_texts, ["text_key"])),
            is_disclosing,
        )
    )
    skipped_postings, prefix_postings = (
        skewed_postings.filter(col("skips") == flag).select(postings.columns)
        for flag in (True, False)
    )
    unskewed_pairs = lookup(
        postings, mentions.join(skewed_texts, "text_key", "left_anti"), ["text_key"]
    )
    skewed_pairs = salted_join(prefix_postings, mentions, ["text_key"], "term")
    candidates = materialize_stage(
        prune_pairs(unskewed_pairs).union(prune_pairs(skewed_pairs))
    )

    candidate_keys = candidates.select("term", "entity").distinct()
    pairs_to_verify = salted_join(
        skipped_postings, candidate_keys, ["term"], "text_key"
    )
    verified_pairs = pairs_to_verify.join(mentions, ["text_key", "entity"])
    # If a pair co-occurs only in the skipped text, its score depends on the entity only through its
    # document frequency. One placeholder entity per distinct frequency covers all such pairs.
    placeholder_entity = struct(*(xxhash64(lit(seed), "text_key") for seed in (2, 3)))
    placeholder_mentions = mentions.withColumn("entity", placeholder_entity).distinct()
    single_text_pairs = prune_pairs(
        lookup(skipped_postings, placeholder_mentions, ["text_key"])
    )
    return candidates.union(
        materialize_stage(verified_pairs.select(_PAIR_COLUMNS).union(single_text_pairs))
    )


def _mark_prefix_filter_skips(
    postings: DataFrame, is_disclosing: Callable[[Column], Column]
) -> DataFrame:
    """Add a ``skips`` flag to postings by prefix filtering, ordering texts with the most entities last.

    A disclosing pair needs a minimum number of co-occurrences. As long as a term's skipped texts
    total fewer documents than that, every such pair also appears in another text. Texts are bucketed
    by log2 of ``entities`` to keep the window small. The text with the most entities is always
    skipped.
    """
    bucketed_postings = postings.withColumn("level", floor(log2("entities")))
    bucket_stats = bucketed_postings.groupBy("term", "with_term", "level").agg(
        F.sum("copies").alias("held"),
        F.max(struct("entities", "text_key")).alias("richest"),
    )
    level_desc_window = Window.partitionBy("term").orderBy(desc("level"))
    # For a given co-occurrence count, the score is highest if the entity is in no other documents.
    upper_bounds = bucket_stats.withColumn(
        "with_entity", F.sum("held").over(level_desc_window)
    ).select(
        "term",
        "level",
        is_disclosing(col("with_entity")).eqNullSafe(True).alias("enough"),
        first("richest").over(level_desc_window)["text_key"].alias("richest"),
    )
    is_skipped = ~col("enough") | (col("text_key") == col("richest"))
    return lookup(bucketed_postings, upper_bounds, ["term", "level"]).withColumn(
        "skips", is_skipped
    )


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return each text's distinct entities with their document frequencies.

    Entities that occur in exactly the same texts have identical scores. They share one ``entity``
    key, a 128-bit hash of those texts, so a list of addresses is paired with its terms only once.
    """
    kind, value = col("kind"), col("value")
    normalized_value = when(
        kind.isin("card", "phone"), _extract_digits(value)
    ).otherwise(lower(value))
    entity_spans = texts.select("text_key", "copies", inline("spans"))
    mentions = entity_spans.select(
        "text_key", "copies", "kind", normalized_value.alias("value")
    ).distinct()
    hash_parts = [bit_xor(xxhash64(lit(seed), "text_key")) for seed in range(2)]
    entity_frequencies = mentions.groupBy("kind", "value").agg(
        struct(*hash_parts).alias("entity"), F.sum("copies").alias("with_entity")
    )
    return materialize_stage(
        lookup(mentions, entity_frequencies, ["kind", "value"])
        .drop("kind", "value")
        .distinct()
    )


def _disclosure_score(cooccurrences: Column, n_documents: int) -> Column:
    """Return the PMI divided by the entity's information content, or null if the latter is zero."""
    information_content = F.log(n_documents / col("with_entity"))
    return try_divide(
        F.log(cooccurrences / col("with_term")) + information_content,
        information_content,
    )


def _significance_score(cooccurrences: Column, n_documents: int) -> Column:
    """Return a lower bound on the negative log p-value of the co-occurrence count under independence.

    Uses the Chernoff bound on the hypergeometric tail, which is the p-value of Fisher's exact test.
    """
    draws = least("with_entity", "with_term")
    expected_count = draws * (greatest("with_entity", "with_term") / n_documents)

    def kl_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * F.log(try_divide(observed, expected))
        ).otherwise(0.0)

    divergence = kl_term(cooccurrences, expected_count) + kl_term(
        draws - cooccurrences, draws - expected_count
    )
    return when(cooccurrences > expected_count, divergence).otherwise(0.0)


def _compute_document_frequencies(corpus: DataFrame) -> DataFrame:
    document_terms = corpus.select(_explode_terms(), "copies")
    return document_terms.groupBy("term").agg(F.sum("copies").alias("with_term"))


def _explode_terms() -> Column:
    """Explode ``text`` into one row per distinct lowercase ``term``."""
    joined_terms = array_join(regexp_extract_all("text", lit(TERM_PATTERN), 0), " ")
    return explode(array_distinct(split(lower(joined_terms), " "))).alias("term")


def _build_span(match: Column, kind: Column) -> Column:
    return struct(
        match.start.alias("start"),
        array_position(lit(list(SPAN_KINDS)), kind).cast("int").alias("rank"),
        match.end.alias("end"),
        kind.alias("kind"),
        match.value.alias("value"),
    )


def _replacement_text(span: Column) -> Column:
    return (
        when(span.kind == REMOVED, "")
        .when(span.kind != GENERALISED, concat(lit("["), span.kind, lit("]")))
        .when(span.value.rlike(r"^\p{N}"), "[number]")
        .when(span.value.rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(value)).between(min_digits, max_digits)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0
