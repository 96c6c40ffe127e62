import math
import zlib
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.compression_classifier import fit_classifier, score_documents


def generate_low_quality_text(seed: int, n_words: int = 80) -> str:
    """Generate text degraded with uppercase letters and excessive punctuation."""
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = jobs.quality_scores(spark, sample_dir)
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.predicted == row.quality for row in held_out_rows) >= 0.93 * len(
        held_out_rows
    )
    assert sum((row.score - row.quality) ** 2 for row in held_out_rows) <= 0.05 * len(
        held_out_rows
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - is_held_out.cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_row_counts(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_row_counts(scores_df)


def test_scores_full_texts_and_edge_case_rows(spark):
    train_rows = [
        (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
        for n in range(100, 200)
    ]
    label_rows = [(n, n % 2) for n in range(100, 220)] + [
        (None, 1),
        (1, 1),
        (6, 1),
        (6, 1),
        (4, None),
    ]
    rows = [
        *train_rows,
        *make_edge_case_rows(),
        (300, generate_text(0, 500) + generate_low_quality_text(0, 20_000)),
        (301, generate_text(1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    classifier = fit_classifier(
        docs, labels(spark, label_rows), sample_rows=40, sample_bytes=20_000
    )
    scored_rows = score_documents(docs, classifier).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = dict(scored_rows)
    assert scores[300] < 0.2 and scores[301] > 0.8 and scores[1] == scores[2]


def test_trains_on_long_texts_and_matches_zstandard_reference(spark):
    long_negative_rows = [
        (n, (generate_low_quality_text(n, 25_000) * 10)[:2_250_000]) for n in range(3)
    ]
    train_rows = long_negative_rows + [(n, generate_text(n, 400)) for n in range(3, 9)]
    labels_df = labels(spark, [(n, int(n >= 3)) for n, _ in train_rows])
    classifier = fit_classifier(documents(spark, train_rows), labels_df)

    def compressed_size(data: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstd_dict, write_dict_id=False
        )
        return sum(
            len(compressor.compress(data[offset : offset + 1_024]))
            for offset in range(0, len(data), 1_024)
        )

    def reference_score(data: bytes) -> float:
        bad_dict_size, good_dict_size = (
            compressed_size(data, d) for d in vars(classifier.dictionaries).values()
        )
        margin = (bad_dict_size - good_dict_size + 128 * classifier.typical_margin) / (
            len(data) + 128
        )
        return 1 / (1 + math.exp(-classifier.slope * margin - classifier.intercept))

    test_texts = [generate_text(50, 900), generate_low_quality_text(51, 900), "", "x"]
    scored_df = score_documents(documents(spark, enumerate(test_texts)), classifier)
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx(
        [reference_score(text.encode()) for text in test_texts]
    )
    assert scores[0] > 0.7 and scores[1] < 0.4


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(n, n % 2) for n in range(4)], 0.5)],
)
def test_uninformative_labels_fall_back_to_smoothed_base_rate(spark, marks, score):
    docs = documents(spark, [(n, None) for n in range(4)])
    classifier = fit_classifier(docs, labels(spark, marks))
    assert classifier.scores([b"", b"any text"]) == pytest.approx(score)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_documents(docs, fit_classifier(docs, labels(spark, [(1, 1)]))).count()
        == 0
    )
