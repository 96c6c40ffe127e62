from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs, jobs_sql
from tickloom.llm.corpus import (
    select_kept_rows,
    read_corpus_table,
    row_key,
    materialize_stage,
)
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def run_reference_sql(path: str) -> Counter:
    connection = duckdb.connect()
    connection.read_parquet(path).create_view("documents")
    return Counter(connection.sql(jobs_sql.EXACT_DUPLICATE_GROUPS).fetchall())


def test_keeps_smallest_id_and_is_case_sensitive_by_default(spark):
    docs = documents(spark, [(3, "a"), (1, "a"), (None, "a"), (2, "A")])
    assert collect_row_counts(find_exact_duplicates(docs), *RESULT_COLUMNS) == Counter(
        [(1, 1, 3, True), (3, 1, 3, False), (None, 1, 3, False), (2, 2, 1, True)]
    )


def test_case_folding_is_ascii_only(spark):
    docs = documents(spark, [(1, "Éa"), (2, "ÉA"), (3, "éa")])
    result_df = find_exact_duplicates(docs, keep="largest", fold_case=True)
    assert collect_row_counts(result_df, "doc_id", "keep_id") == Counter(
        [(1, 2), (2, 2), (3, 3)]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")])
    assert collect_row_counts(
        find_exact_duplicates(docs, content_hash=length), *RESULT_COLUMNS
    ) == Counter([(1, 1, 2, True), (3, 1, 2, False), (2, 2, 1, True), (4, 4, 1, True)])


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    actual = collect_row_counts(jobs.exact_duplicate_groups(spark, sample_dir))
    assert actual == run_reference_sql(f"{sample_dir}/documents.parquet")


def test_job_matches_sql_on_edge_case_rows(spark, tmp_path):
    with_conflicting_columns(documents(spark, make_edge_case_rows())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_row_counts(jobs.exact_duplicate_groups(spark, str(tmp_path)))
    assert actual == run_reference_sql(f"{tmp_path}/documents.parquet/*.parquet")


def test_job_matches_python_reference(spark, tmp_path):
    rng = Random(0)
    texts = [
        None,
        *("".join(rng.choices("aAéÉ ", k=rng.randrange(5))) for _ in range(999)),
    ]
    rows = list(zip(rng.sample(range(-2_000, 2_000), len(texts)), texts))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_row_counts(
        jobs.exact_duplicate_groups(spark, str(tmp_path)),
        *RESULT_COLUMNS,
        "text_sha256",
    )
    assert actual == Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs, fold_case=True)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (i,) for i in (1, 3, 4, 6, 6, None, -7, 2**63 - 1)
    )


def test_select_kept_rows_shuffles_texts_once(spark, sample_dir, capsys):
    docs = read_corpus_table(spark, sample_dir, "documents")
    keep_flags_df = materialize_stage(docs.select(row_key(), lit(True).alias("kept")))
    select_kept_rows(docs, keep_flags_df.hint("merge")).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(documents(spark, []), keep="first")
