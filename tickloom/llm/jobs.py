"""Jobs that run the corpus operators with production settings on full tables in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tickloom.functions.columns import ColumnLike
from tickloom.llm import (
    compression_classifier,
    curriculum,
    encoding,
    exact_dedup,
    html_extraction,
    merkle,
    personal_data,
    quality_rules,
    simhash,
    substring_dedup,
    token_alignment,
    token_shards,
    url_rules,
)
from tickloom.llm.corpus import read_corpus_table, read_documents
from tickloom.llm.tokenizer import Tokenizer, load_tokenizer
from tickloom.llm.tokenizer_pair import TokenizerPair
from tickloom.llm.url_rules import ALLOW, BLOCK, SiteRule
from tickloom.sources.tables import resolve_output_folder

EXACT_DEDUP_SETTINGS = {"keep": "largest", "fold_case": True}
NEAR_DEDUP_SETTINGS = {"shingle_words": 3, "max_distance": 2}
# Source weights at the start, middle and end of training, averaging 5, 2 and 1. Over the course of
# training, weights increase for major sources, stay constant for medium ones and decay for the rest.
SCHEDULES = ((4.0, 5.25, 5.5), (2.0, 2.0, 2.0), (2.0, 0.75, 0.5))
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
FOLDS, HELD_OUT_FOLD = 4, 2
QUALITY_SCORE_THRESHOLD = 0.7
# Repeated passages too short to be removed are still flagged if they exceed this many words. The
# minimum search length assumes five bytes per word.
LONG_PASSAGE_WORDS = 50
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with the same text, ignoring ASCII case."""
    docs = read_documents(spark, data_dir)
    groups = exact_dedup.find_exact_duplicates(
        docs, measures={"text_sha256": _sha256}, **EXACT_DEDUP_SETTINGS
    )
    return groups.drop("row_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster, linking at Hamming distance 2 or less."""
    groups = simhash.find_near_duplicates(
        read_documents(spark, data_dir), **NEAR_DEDUP_SETTINGS
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.withColumn("fingerprint", hex_fingerprint).drop("row_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes its language's certified cutoffs."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality_rules.apply_quality_rules(docs, labels)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = read_documents(spark, data_dir)
    plan = curriculum.plan_curriculum(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "row_key").drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    classifier = compression_classifier.fit_classifier(docs, labels.filter(~held_out))
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return compression_classifier.score_documents(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from labelled pages.

    Pages are joined to document labels on ``doc_id``, parsed from the last number in the URL path.
    A page is unwanted if its document is labelled toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    path_numbers = regexp_extract_all(
        url_rules.parse_url_parts()["path"], lit("[0-9]+"), 0
    )
    page_docs = pages.select(
        "url", try_element_at(path_numbers, lit(-1)).try_cast("long").alias("doc_id")
    )
    unwanted = bool_or(greatest(col("quality") == 0, col("toxic") == 1))
    labelled = page_docs.join(
        labels.groupBy("doc_id").agg(unwanted.alias("unwanted")), "doc_id"
    )
    return url_rules.classify_urls(
        pages, SITE_RULES, url_rules.mine_block_rules(labelled)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and return each document's remaining text.

    ``n_long_repeats`` counts its repeated passages of over 50 words, whether removed or not.
    """
    docs = read_documents(spark, data_dir)
    deduplicated = substring_dedup.remove_repeated_passages(
        docs, report_bytes=5 * LONG_PASSAGE_WORDS
    )
    removed_bytes = col("n_bytes") - octet_length("remaining")
    long_pattern = rf"\A\s*+(?:\S++\s++){{{LONG_PASSAGE_WORDS}}}\S"
    long_repeats = F.filter(
        "reported", lambda span: span["content"].cast("string").rlike(long_pattern)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256("remaining").alias("kept_sha256"),
        size(long_repeats).cast("long").alias("n_long_repeats"),
        zeroifnull(try_divide(removed_bytes, "n_bytes")).alias("removed_share"),
        "spans",
        make_valid_utf8(col("remaining").cast("string")).alias("text"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that would disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    pii_kinds = list(personal_data.PII_PATTERNS)
    return personal_data.sanitize(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        _sha256(serialize_spans(filter_spans(*pii_kinds))).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = load_named_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return encoding.encode_documents(docs, tokenizer, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``shards`` as shuffled 2,048-token sequences and return a listing."""
    docs = read_documents(spark, data_dir)
    tokenizer = load_named_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return token_shards.write_token_shards(
        docs, tokenizer, f"{resolve_output_folder(spark, out_dir)}/shards"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of all documents and an inclusion proof for each one."""
    return merkle.build_manifest(read_documents(spark, data_dir)).drop(
        "folded_root", "verified"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_extractor(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    paths = (
        _tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    pair = TokenizerPair.load(*paths)
    aligned = token_alignment.align_tokens(read_documents(spark, data_dir), pair)
    digest = when(col("n_groups") > 0, _sha256("groups")).otherwise("")
    with_digest = aligned.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.score_links(with_digest, pair).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def load_named_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return load_tokenizer(_tokenizer_path(file_name, tokenizer_dir))


def _tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _sha256(content: ColumnLike) -> Column:
    return sha2(content, 256)
