"""Tests for URL filtering and block-rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tests.llm.corpora import labels, collect_row_counts, with_conflicting_columns
from tickloom.llm import jobs
from tickloom.llm.url_rules import mine_block_rules


def run_url_verdicts(spark, data_dir, page_rows, label_rows):
    pages_df = spark.createDataFrame(page_rows, "page_id long, url string")
    with_conflicting_columns(pages_df).write.parquet(f"{data_dir}/pages.parquet")
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return jobs.url_verdicts(spark, str(data_dir))


def test_site_rules_handle_edge_case_urls(spark, tmp_path):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://Example.NET", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://magnet/x", "magnet", "/x", None, "allow"),
        (
            "http://É.example.net/en/1?a=/b#c",
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.com?/de/", "example.com", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "://a.example.com/de/\n://x",
            "a.example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        (
            "x://a.org/fr/" + "y/" * 50_000,
            "a.org",
            "/fr/" + "y/" * 50_000,
            "org/fr/",
            "allow",
        ),
    ]
    indexed_cases = [*enumerate(cases), (4, cases[4]), (None, cases[4])]
    result_df = run_url_verdicts(
        spark, tmp_path, [(n, case[0]) for n, case in indexed_cases], []
    )
    columns = ("page_id", "host", "path", "rule", "verdict")
    assert collect_row_counts(result_df, *columns) == Counter(
        (n, *case[1:]) for n, case in indexed_cases
    )


def test_mined_rule_blocks_unseen_pages_unless_allowed_by_site_rule(spark, tmp_path):
    url_parts = [
        ("deals", "pills"),
        ("deals", "books"),
        ("clinic", "pills"),
        ("clinic", "books"),
    ]
    page_rows = [
        (n, "http://{}.test/{}/{}".format(*url_parts[n % 4], n)) for n in range(80)
    ]
    label_rows = [(n, 1, int(n % 4 == 0)) for n in range(80)] + [
        (0, None, None),
        (None, 0, 1),
    ]
    page_rows += [
        (100, "http://www.deals.example/new/pills.html"),
        (101, "http://pills.example/deals"),
        (102, "http://deals.org/fr/pills"),
    ]
    unseen_rows = (
        run_url_verdicts(spark, tmp_path, page_rows, label_rows)
        .filter("page_id >= 100")
        .collect()
    )
    assert {row.page_id: (row.verdict, row.tokens) for row in unseen_rows} == {
        100: ("block", ["host:deals", "path:pills"]),
        101: ("allow", None),
        102: ("allow", ["host:deals", "path:pills"]),
    }


def reference_rules(
    labelled_baskets: list[tuple[list[str], bool]], min_support: int
) -> dict[tuple, int]:
    """Mine rules by testing every itemset, of any size, whose subsets are all frequent non-rules."""
    tokens = sorted({token for basket, _ in labelled_baskets for token in basket})
    ids_by_token = {
        t: {n for n, (basket, _) in enumerate(labelled_baskets) if t in basket}
        for t in tokens
    }
    unwanted_ids = {
        n for n, (_, is_unwanted) in enumerate(labelled_baskets) if is_unwanted
    }
    rules = {}
    frontier = {(): set(range(len(labelled_baskets)))}
    while frontier:
        prev_frontier, frontier = frontier, {}
        for itemset in (
            (*prefix, t)
            for prefix in prev_frontier
            for t in tokens
            if (t,) > prefix[-1:]
        ):
            matching_ids = prev_frontier[itemset[:-1]] & ids_by_token[itemset[-1]]
            support = len(matching_ids & unwanted_ids)
            if support < min_support or any(
                s not in prev_frontier for s in combinations(itemset, len(itemset) - 1)
            ):
                continue
            if support / len(matching_ids) >= 0.8:
                rules[itemset] = support
            else:
                frontier[itemset] = matching_ids
    return rules


def test_mining_matches_brute_force_with_long_duplicate_urls(spark):
    rng = random.Random(0)
    vocabulary = [a + b for a in "abcdef" for b in "uvwxy"]
    baskets = [sorted(rng.sample(vocabulary, rng.randint(1, 22))) for _ in range(150)]
    baskets += [vocabulary] * 9
    labelled_baskets = [
        (b, {"au", "cx", "fy"} <= set(b) or {"bv", "ew"} <= set(b)) for b in baskets
    ]
    rows = [
        ("x:///" + "/".join(basket), is_unwanted)
        for basket, is_unwanted in labelled_baskets
    ] + [("x:///au", None)]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean"), min_count=8
    )

    actual = {
        tuple(item[5:] for item in row["items"]): row.support
        for row in rules_df.collect()
    }
    assert actual == reference_rules(labelled_baskets, 8)
    assert ("bv", "ew") in actual
    assert max(map(len, actual)) > 3


def test_finds_long_rules_when_no_subset_is_a_rule(spark):
    rows = []
    for tokens in ("abcd", "efghij"):
        rows += [("x:///" + "/".join(tokens), True)] * 10
        rows += [
            ("x:///" + "/".join(tokens.replace(omitted, "")), False)
            for omitted in tokens
        ] * 5
    # All 2**24 itemsets of this URL's tokens are frequent, but none meets the confidence threshold.
    ambiguous_url = "x:///" + "/".join(f"t{n}" for n in range(24))
    rows += [(ambiguous_url, True), (ambiguous_url, False)] * 10
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )
    assert sorted(map(tuple, rules_df.collect())) == [
        ([f"path:{token}" for token in tokens], 10, 1.0)
        for tokens in ("abcd", "efghij")
    ]


def test_mining_handles_duplicate_thousand_token_urls_and_cooccurring_tokens(spark):
    unwanted_tokens, ambiguous_tokens = (
        [f"{prefix}{n:03d}" for n in range(1_000)] for prefix in "uv"
    )
    cooccurring_baskets = [
        (["a", "b", "c", "d", "e"], True),
        (["a", "b"], False),
        (["c", "d", "e"], False),
    ] * 10
    labelled_baskets = [
        (unwanted_tokens, True),
        (ambiguous_tokens, True),
        (ambiguous_tokens, False),
    ] * 10 + cooccurring_baskets
    rows = [("x:///" + "/".join(basket), label) for basket, label in labelled_baskets]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )
    actual = {
        tuple(item[5:] for item in row["items"]): row.support
        for row in rules_df.collect()
    }
    assert actual == {(token,): 10 for token in unwanted_tokens} | reference_rules(
        cooccurring_baskets, 10
    )
    assert len(actual) == 1_000 + 2 * 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_url_verdicts(spark, tmp_path, [], [(1, 0)]).count() == 0
