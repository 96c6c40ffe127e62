"""Tests for corpus partitioning: single-file inputs and skew from heavily duplicated rows."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import corpus
from tickloom.llm.crowds import salt_hot_keys


def test_single_file_corpus_is_repartitioned_and_multi_file_corpus_is_read_in_place(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "TASK_BYTES", 1_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    docs = with_conflicting_columns(
        documents(
            spark, make_edge_case_rows() + [(n, generate_text(n)) for n in range(40)]
        )
    )
    for n_files, n_files_read in ((1, 8), (4, 4)):
        data_dir = f"{tmp_path}/{n_files}"
        docs.repartition(n_files).write.parquet(f"{data_dir}/documents.parquet")
        loaded_df = corpus.read_documents(spark, data_dir)
        assert collect_row_counts(loaded_df) == collect_row_counts(docs)
        assert [data_dir in path for path in loaded_df.inputFiles()] == [
            n_files == 4
        ] * n_files_read


def test_only_hot_keys_are_salted_and_spread_across_partitions(spark):
    rows = [(1, "crowd")] * 203 + [(None, None)] * 5 + [(1, "few")] * 4 + [(2, "crowd")]
    keyed_df = documents(spark, rows).select(corpus.row_key(), "text")
    salted_df = salt_hot_keys(corpus.materialize_stage(keyed_df), crowd=4)
    assert not uses_python_udf(salted_df)
    assert collect_row_counts(
        salted_df, "row_key.doc_id", "text", "row_key.copy"
    ) == Counter(
        [(1, "crowd", n) for n in range(203)]
        + [(None, None, n) for n in range(5)]
        + [(1, "few", None)] * 4
        + [(2, "crowd", None)]
    )
    partition_sizes = collect_row_counts(salted_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < len(rows) / 3
