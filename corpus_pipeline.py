"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the ``documents`` schema. Each stage processes long texts without
truncation, returns an empty result for empty input, and tolerates extra columns with any name.
This module is part of the ``tickloom.llm`` workflow.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tickloom.llm import curriculum, encoding, exact_dedup, jobs, quality_rules, simhash
from tickloom.llm.corpus import read_corpus_table, read_documents, materialize_stage
from tickloom.sources.scratch import release_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with thresholds certified on ``labels`` in ``sf_dir``.

    Null and empty texts are dropped, and long texts are evaluated without truncation. A null
    language forms its own stratum. Duplicate rows get the same result. When thresholds perform
    equally well, the most permissive one is used.
    """
    return quality_rules.drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty, and long texts are compared without truncation. Only one row is
    kept when rows are identical or tie on id.
    """
    return exact_dedup.drop_exact_duplicates(docs, **jobs.EXACT_DEDUP_SETTINGS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each SimHash group.

    Null texts, empty texts and texts with no words form a single group. Every shingle is used, even
    for long texts. Only one row is kept when rows are identical or tie on id.
    """
    return simhash.drop_near_duplicates(docs, **jobs.NEAR_DEDUP_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets, and sort them in training order.

    A null source is treated as a separate source, and texts with no words are never selected. Long
    texts are never split or truncated. Duplicate rows count as separate documents, and ties are
    broken by id and text.
    """
    return curriculum.mix_documents(
        docs, curriculum.assign_schedules_round_robin(docs, jobs.SCHEDULES)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id``, ``ids`` and ``n_tokens``.

    Null and empty texts produce no tokens, and long texts are encoded without truncation.
    """
    encoded_df = encoding.encode_documents(
        docs, jobs.load_named_tokenizer(jobs.WORD_TOKENIZER)
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    Extra columns are passed through until the last stage. Empty input produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_stage(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
