import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_row_counts, with_conflicting_columns
from tests.llm.framework_pages import framework_pages
from tests.llm.unmarked_pages import LAYOUT_FAMILIES, make_unlabelled_page
from tests.llm.web_pages import hand_written_pages
from tickloom.llm import jobs
from tickloom.llm.boosting import fit_boosted_trees
from tickloom.llm.dom import CUE_FLAGS, parse_page
from tickloom.llm.dom_features import DomForest, compute_node_features
from tickloom.llm.html_extraction import decode_tree, extract_main_text, fit_extractor


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pages(spark, []))


def extract_texts(spark, model, sources) -> list[str]:
    pages_df = pages(spark, ((n, None, source) for n, source in enumerate(sources)))
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


def test_job_extracts_article_text_from_every_sample_page(spark, sample_dir):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " "))
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected[row["page_id"], row["url"], text, len(text)] += 1
    assert collect_row_counts(jobs.main_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize("written_pages", [hand_written_pages, framework_pages])
def test_extracts_main_text_from_hand_written_pages(spark, model, written_pages):
    cases = written_pages()
    texts = extract_texts(spark, model, (source for source, _ in cases.values()))
    assert dict(zip(cases, texts)) == {name: text for name, (_, text) in cases.items()}


@pytest.mark.parametrize("family", LAYOUT_FAMILIES)
def test_exact_match_rate_on_pages_without_semantic_markup(spark, model, family):
    sources, expected = zip(
        *(make_unlabelled_page(family, seed) for seed in range(200))
    )
    assert (
        sum(map(str.__eq__, extract_texts(spark, model, sources), expected))
        >= 0.95 * 200
    )


def test_extractor_learns_site_specific_boilerplate_from_labels(spark):
    def make_page(n: int, label: str = "") -> str:
        quote = f"<blockquote {label}>Printed for reader {n}</blockquote>"
        return f"<article {label and 'data-main=1'}><h1>Story {n}</h1><p>Its text.</p>{quote}"

    labelled_df = pages(
        spark, ((n, None, make_page(n, "data-main=0")) for n in range(150))
    )
    site_model = fit_extractor(labelled_df, layouts=50)
    assert extract_texts(spark, site_model, [make_page(999)]) == [
        "Story 999\n\nIts text."
    ]


def test_handles_edge_case_rows(spark, model):
    paragraph = "Words, and more words."
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<!-- <p>unclosed", ""),
        *[(3, "u", "<p>Twice &amp; &#x41;gain", "Twice & Again")] * 2,
        (4, "u", "No markup at all, 1 < 2.", "No markup at all, 1 < 2."),
        (5, "u", "<article>" + "<div>" * 20_000 + paragraph, paragraph),
        (
            6,
            "u",
            "<article>" + f"<p>{paragraph}" * 50_000,
            "\n\n".join([paragraph] * 50_000),
        ),
        (7, "u", "<nav><a href=/>Home</a></nav><footer>Small print</footer>", ""),
    ]
    pages_df = with_conflicting_columns(pages(spark, (case[:3] for case in cases)))
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert collect_row_counts(extract_main_text(pages_df, model)) == expected
    assert fit_extractor(pages_df, layouts=5).trees
    assert extract_main_text(pages(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ("<p><b>a<br><p>b</b>c</p></p>d", ["a", "bc", "d"]),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        ("<p title='a>b'>\t&lt;i&gt;&nbsp; &amp;amp; &eacute", ["<i> &amp; é"]),
        (
            "<p>a<span hidden>b</span><i style='display: none'><div>c</div></i>",
            ["a", "c"],
        ),
        (
            "<STYLE>p{}</STYLE><svg><text>a</text></svg><select><option>b</select>c<script>d",
            ["c"],
        ),
        ("<h2>C<a>#</a></h2><h2>C#</h2><p>See <a>§</a> 4", ["C", "C#", "See § 4"]),
        (
            "<p class=hidden>a<p class='hidden lg:block'>b<p class=overflow-hidden>c",
            ["b", "c"],
        ),
        ("<p>&#" + "9" * 9_000 + ";&#000000000065;", ["�A"]),
    ],
)
def test_parse_page_splits_text_into_blocks(source, blocks):
    assert [node.text for node in parse_page(source).nodes if node.text] == blocks


@pytest.mark.parametrize(
    ("source", "roles"),
    [
        ("<div class='page-bottom'>a", {"footer"}),
        ("<div class='md:border-bottom text-sm'>a", set()),
        ("<div class='category-menu'>a", {"menu"}),
        ("<div class='post category-menu'>a", {"content"}),
        ("<div id='side-effects'><h2>2. Side effects</h2>a", set()),
        ("<div id='side-effects' class='rail'><h2>Side effects</h2>a", {"sidebar"}),
        ("<div id='side-box'><h2>Weather</h2><h2>Side box</h2>", {"sidebar"}),
        ("<div id='newsletter'><h2>Newsletter</h2>a", {"form"}),
        ("<h2 id='comments'>Comments</h2>", {"comments"}),
    ],
)
def test_only_semantic_classes_and_ids_set_cue_flags(source, roles):
    cues = parse_page(source).nodes[1].cues
    assert {role for role, flag in CUE_FLAGS.items() if cues & flag} == roles


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <b> </b> <br> <svg> <!-- < > =' &# x".split()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30), min_size=1, max_size=3
    )
)
def test_malformed_html_parses_to_valid_tree(fragment_lists):
    forest = DomForest([parse_page("".join(fragments)) for fragments in fragment_lists])
    assert (forest.parent <= forest.number).all() and (forest.number < forest.end).all()
    assert (forest.end <= forest.end[forest.parent]).all()
    assert np.isfinite(compute_node_features(forest)).all()


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_optimal_consistent_labelling(nodes):
    parents = np.array([draw % (n + 1) for n, (draw, _) in enumerate(nodes)])
    log_odds = np.array([float(score) for _, score in nodes])
    masks = map(np.array, product([False, True], repeat=len(nodes)))
    best_score = max(
        log_odds[mask].sum() for mask in masks if (mask <= mask[parents]).all()
    )
    selected = np.array(decode_tree(parents, log_odds))
    assert (selected <= selected[parents]).all() and log_odds[
        selected
    ].sum() == best_score


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((4_000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    booster = fit_boosted_trees(
        features[:3_000], labels[:3_000], trees=30, rows_per_tree=1_000
    )
    assert np.mean((booster.log_odds(features[3_000:]) > 0) == labels[3_000:]) > 0.97
