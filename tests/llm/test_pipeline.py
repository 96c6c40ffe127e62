from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.llm.test_encoding import reference_token_ids
from tickloom.llm import jobs
from tickloom.llm.corpus import materialize_stage


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labels(spark, [(6, 1)]).write.parquet(f"{tmp_path}/labels.parquet")
    text = generate_text(20, 400)
    duplicates = [
        (20, text),
        (21, text.replace("b", "B")),
        (22, text.replace("\n", " ")),
    ]
    rows = [*make_edge_case_rows(), *duplicates, (23, "spam and eggs " * 40)]
    docs = with_conflicting_columns(documents(spark, rows))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_stage(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    max_id = 2**63 - 1
    assert ids_by_stage["quality_rules"] == Counter(
        [6, 6, 6, None, None, max_id, 20, 21, 22]
    )
    assert ids_by_stage["exact_dedup"] == Counter([6, 6, None, max_id, 21, 22])
    assert ids_by_stage["simhash_near_dedup"] == Counter([6, 6, None, max_id, 21])
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["bpe_encoding"]
        == Counter([6, 6, None, 21] * 3 + [max_id])
    )
    assert docs.filter("doc_id = 21").first().ids == reference_token_ids(
        jobs.WORD_TOKENIZER, text
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "ids",
        "n_tokens",
    ] and not collect_row_counts(result_df)
