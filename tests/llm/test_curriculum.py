from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.crowds import HOT_KEY_THRESHOLD
from tickloom.llm.curriculum import (
    assign_schedules_round_robin,
    mix_documents,
    plan_curriculum,
)


def make_schedules_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def reference_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_job_meets_capped_targets_on_edge_case_rows(spark, tmp_path):
    sources = ["Z", "a", "a", "a", "～", "\U0001f600", "\U0001f600", None]
    rows = make_edge_case_rows() + [
        (n, generate_text(n, n % 90), "en", sources[n % 8]) for n in range(100, 900)
    ]
    rows.append((99, "", "en", "wordless"))
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan = jobs.curriculum_mix(spark, str(tmp_path)).collect()

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in reference_source_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )
    assert all(
        row.taken == len(row.positions) * row.size <= 3 * row.size for row in plan
    )
    first_positions = [row.positions[0] for row in plan if row.positions]
    assert (
        first_positions == sorted(first_positions)
        and 0 < first_positions[0]
        and first_positions[-1] < 1
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = documents(
        spark, [(n, "w", "en", ("rising", "late", "flat")[n % 3]) for n in range(300)]
    )
    schedules_df = make_schedules_df(
        spark, rising=[0.0, 2.0], late=[0.0, 0.0, 4.0], flat=[1.0]
    )
    plan = plan_curriculum(docs, schedules_df, buckets=7).collect()
    cdf_by_source = {
        "rising": lambda t: t**2,
        "late": lambda t: (2 * t - 1) ** 2,
        "flat": lambda t: t,
    }
    for source, cdf in cdf_by_source.items():
        positions = sorted(
            t for row in plan if row.source == source for t in row.positions
        )
        assert list(map(cdf, positions)) == pytest.approx(
            [(n + 0.5) / 100 for n in range(100)]
        )
        assert source != "late" or positions[0] > 0.5


def test_excludes_sources_without_valid_schedule(spark):
    docs = documents(
        spark, [(n, "w", "en", source) for n, source in enumerate("abcdef")]
    )
    schedules_df = make_schedules_df(
        spark, a=[1.0], b=[-1.0, 3.0], c=[], d=None, e=[1.0, None]
    )
    taken_by_source = dict(
        plan_curriculum(docs, schedules_df).select("source", "taken").collect()
    )
    assert taken_by_source == {"a": 3, "b": 0, "c": 0, "d": 0, "e": 0, "f": 0}


def test_mix_preserves_columns_and_plan_order_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    schedules_df = assign_schedules_round_robin(docs, jobs.SCHEDULES)
    plan = plan_curriculum(docs.repartition(5), schedules_df).collect()
    expected_order = sorted(
        ((t, row.doc_id) for row in plan for t in row.positions),
        key=lambda pair: pair[0],
    )
    mixed_df = mix_documents(docs, schedules_df)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_hot_key_duplicates_are_interleaved_evenly(spark):
    rows = [(None, "again")] * (HOT_KEY_THRESHOLD + 1) + [
        (n, "once") for n in range(2 * HOT_KEY_THRESHOLD)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_rows = (
        mix_documents(docs, make_schedules_df(spark, web=[1.0]))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, mixed_rows)) == Counter(rows)
    for start in range(0, 3 * HOT_KEY_THRESHOLD, HOT_KEY_THRESHOLD):
        duplicate_count = sum(
            row.text == "again" for row in mixed_rows[start : start + HOT_KEY_THRESHOLD]
        )
        assert duplicate_count == pytest.approx(HOT_KEY_THRESHOLD / 3, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not collect_row_counts(
        mix_documents(docs, assign_schedules_round_robin(docs, jobs.SCHEDULES))
    )
