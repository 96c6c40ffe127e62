"""URL filtering with hand-written site rules and association rules mined from labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.partitions import lookup, spread
from tickloom.llm.corpus import materialize_stage
from tickloom.llm.text import lower_ascii, null_to_empty

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Maximum tokens per basket passed to FP-growth, which enumerates every subset of a frequent basket.
_SMALL_BASKET_SIZE = 12


@dataclass(frozen=True)
class SiteRule:
    """An allow or block verdict for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_url_parts(url: str = "url") -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query``; empty if null or no ``://``."""
    host, path, query = (
        regexp_extract(null_to_empty(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def tokenize_url(url: str = "url") -> Column:
    """Return a URL's sorted, distinct tokens, such as ``host:shop``, excluding numeric ones."""

    def tokenize_part(part: str, text: Column) -> Column:
        tokens = regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)
        non_numeric = F.filter(tokens, lambda token: token.rlike(r"\p{L}"))
        return transform(non_numeric, lambda token: concat(lit(f"{part}:"), token))

    tokens_by_part = [
        tokenize_part(part, text) for part, text in parse_url_parts(url).items()
    ]
    return sort_array(array_distinct(concat(*tokens_by_part)))


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine token itemsets of any size that predict that a ``url`` is ``unwanted``.

    An itemset is frequent if it occurs in at least ``min_count`` unwanted URLs and in at least a
    ``min_support`` fraction of them. It becomes a rule if at least ``min_confidence`` of the
    labelled URLs containing it are unwanted and no smaller rule subsumes it. Returns ``items``,
    ``support`` (a count) and ``confidence``.

    Tokens that occur in exactly the same URLs are mined as a single item, and tokens that are rules
    on their own are removed, which shrinks even very long URLs to small baskets. FP-growth then
    finds the frequent itemsets and their supports. Baskets that are still large have too many
    subsets to enumerate, so their itemsets are extended level by level, only while no rule subsumes
    them. Rows with a null label are ignored; duplicate rows are each counted.
    """
    valid_urls = labelled.filter(col("unwanted").isNotNull())
    baskets = materialize_stage(
        valid_urls.select(tokenize_url().alias("tokens"), "unwanted")
    )
    support_threshold = max(
        min_count, ceil(min_support * baskets.filter("unwanted").count()), 1
    )
    confidence = col("support") / (col("support") + col("misses"))
    singletons = materialize_stage(_frequent_tokens(baskets, support_threshold))
    levels = [singletons.drop("twins")]

    # Safe to collect: the number of frequent tokens is at most mean basket size / minimum support.
    candidate_tokens = (
        singletons.filter(confidence < min_confidence).select(col("items")[0]).collect()
    )
    filtered_tokens = F.filter(
        "tokens", lambda token: token.isin([name for (name,) in candidate_tokens])
    )
    pruned_baskets = materialize_stage(baskets.withColumn("tokens", filtered_tokens))
    is_large = F.size("tokens") > _SMALL_BASKET_SIZE
    label_counts = count_if("unwanted").alias("hits"), count_if(~col("unwanted")).alias(
        "misses"
    )
    basket_counts = spread(
        materialize_stage(pruned_baskets.groupBy("tokens").agg(*label_counts)), "tokens"
    )
    fp_itemsets = materialize_stage(
        _mine_frequent_itemsets(
            pruned_baskets.filter(col("unwanted") & ~is_large), support_threshold
        )
    )
    remaining_counts = basket_counts.withColumn("hits", when(is_large, col("hits")))
    frequent_itemsets = materialize_stage(
        _filter_by_support(
            support_threshold,
            fp_itemsets,
            join_matching_rules(remaining_counts, fp_itemsets.select("items")),
        )
    )

    large_baskets = remaining_counts.filter("hits > 0")
    has_large_baskets = not large_baskets.isEmpty()
    for size in count(2):
        low_confidence = levels[-1].filter(confidence < min_confidence)
        if low_confidence.isEmpty():
            break
        candidates = frequent_itemsets.filter(F.size("items") == size)
        if has_large_baskets:
            prefixes = materialize_stage(
                join_matching_rules(large_baskets, low_confidence.select("items"))
                .select("items")
                .distinct()
            )
            candidates = candidates.union(
                _filter_by_support(
                    support_threshold, _extend_itemsets(basket_counts, prefixes)
                )
            ).distinct()
        levels.append(
            materialize_stage(_prune_redundant_itemsets(candidates, low_confidence))
        )
    rules = reduce(DataFrame.unionByName, levels).filter(confidence >= min_confidence)
    scored = rules.select("items", "support", confidence.alias("confidence"))
    return materialize_stage(_expand_equivalent_tokens(scored, singletons))


def join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``items`` are all in its ``tokens``, via an inverted index.

    Each rule is indexed once, under the item shared by the fewest rules, which keeps the posting
    lists of very common tokens short.
    """
    postings = rules.select("items", explode("items").alias("token"))
    postings_with_counts = lookup(
        postings, postings.groupBy("token").agg(F.count("*").alias("load")), ["token"]
    )
    index_keys = postings_with_counts.groupBy("items").agg(
        F.min(struct("load", "token")).token.alias("token")
    )
    index = rules.join(index_keys, "items")
    candidates = baskets.withColumn("token", explode("tokens")).join(index, "token")
    return candidates.filter(F.size(array_except("items", "tokens")) == 0).drop("token")


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each page by the longest matching site rule, falling back to the mined rules.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule's name or null), ``verdict``,
    and the ``tokens`` and ``confidence`` of the highest-confidence matching mined rule.
    ``site_rules`` should be a short list; ties in length go to the first rule.

    A null URL, or one without ``://``, has an empty host and path, matches nothing and is allowed.
    Long URLs are not truncated. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    parts = parse_url_parts()
    urls = pages.select(
        "page_id",
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        tokenize_url().alias("tokens"),
    )
    matches = join_matching_rules(
        urls.select("tokens").distinct(), mined_rules.select("items", "confidence")
    )
    best_matches = matches.groupBy("tokens").agg(
        F.max(struct("confidence", "items")).alias("mined")
    )

    site_match = lit(None).cast("struct<name: string, verdict: string>")
    for rule in reversed(sorted(site_rules, key=lambda rule: -len(rule.name))):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        site_match = coalesce(
            when(host_matches & col("path").startswith(rule.path), rule_struct),
            site_match,
        )
    mined_verdict = when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return lookup(
        urls.withColumn("site", site_match),
        materialize_stage(best_matches),
        ["tokens"],
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        col("site.name").alias("rule"),
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        col("mined.items").alias("tokens"),
        "mined.confidence",
    )


def _frequent_tokens(baskets: DataFrame, support_threshold: int) -> DataFrame:
    """Group the frequent tokens that occur in exactly the same URLs into equivalence classes.

    ``twins`` lists a class's tokens and ``items`` holds its representative. URL sets are compared
    by a 128-bit hash. Equivalent tokens share a URL, which bounds the size of each class.
    """
    hash_columns = {f"half_{seed}": xxhash64(lit(seed), "tokens") for seed in range(2)}
    label_counts = count_if("unwanted").alias("support"), count_if(
        ~col("unwanted")
    ).alias("misses")
    distinct_baskets = (
        baskets.groupBy("tokens").agg(*label_counts).withColumns(hash_columns)
    )
    by_token = distinct_baskets.withColumn("token", explode("tokens")).groupBy("token")
    token_counts = by_token.agg(
        *(F.sum(name).alias(name) for name in ("support", "misses")),
        struct(*map(bit_xor, hash_columns)).alias("urls"),
    )
    by_url_set = token_counts.filter(col("support") >= support_threshold).groupBy(
        "urls", "support", "misses"
    )
    token_classes = by_url_set.agg(sort_array(collect_list("token")).alias("twins"))
    return token_classes.select(
        F.slice("twins", 1, 1).alias("items"), "support", "misses", "twins"
    )


def _filter_by_support(support_threshold: int, *partial_counts: DataFrame) -> DataFrame:
    """Return frequent ``items`` with unwanted (``support``) and wanted (``misses``) URL counts."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    totals = combined.groupBy("items").agg(
        F.sum("hits").alias("support"), zeroifnull(F.sum("misses")).alias("misses")
    )
    return totals.filter(col("support") >= support_threshold)


def _extend_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend every itemset in a basket with each basket token that sorts after its last item."""
    later_tokens = F.filter("tokens", lambda token: token > element_at("items", -1))
    extensions = join_matching_rules(baskets, itemsets).withColumn(
        "token", explode(later_tokens)
    )
    return extensions.withColumn("items", array_append("items", col("token")))


def _prune_redundant_itemsets(
    candidates: DataFrame, low_confidence: DataFrame
) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``low_confidence`` with more ``misses``.

    This loses no rules: if a token excludes no wanted URL, any itemset has at least the same
    confidence without it, so a smaller rule would subsume that itemset. Pruning avoids a
    combinatorial explosion from tokens that always co-occur.
    """
    subsets = transform("items", lambda token: array_remove("items", token))
    subset_counts = low_confidence.select(
        col("items").alias("subset"), col("misses").alias("subset_misses")
    )
    joined = lookup(
        candidates.withColumn("subset", explode(subsets)), subset_counts, ["subset"]
    )
    improved = (
        joined.filter("misses < subset_misses").groupBy(candidates.columns).count()
    )
    return improved.filter(col("count") == F.size("items")).drop("count")


def _mine_frequent_itemsets(baskets: DataFrame, support_threshold: int) -> DataFrame:
    """Return the ``items`` in at least ``support_threshold`` baskets, with the count as ``hits``."""
    min_support = min(1.0, (support_threshold - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(itemsCol="tokens", minSupport=min_support).fit(baskets).freqItemsets
    )
    frequent = itemsets.filter(col("freq") >= support_threshold)
    return frequent.select(
        sort_array("items").alias("items"), col("freq").alias("hits")
    )


def _expand_equivalent_tokens(rules: DataFrame, singletons: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""

    def cross_product(itemsets: Column, equivalents: Column) -> Column:
        def append_each_token(items: Column) -> Column:
            return transform(equivalents, lambda token: array_append(items, token))

        return flatten(transform(itemsets, append_each_token))

    token_classes = singletons.select(col("items")[0].alias("token"), "twins")
    rule_tokens = lookup(
        rules.withColumn("token", explode("items")), token_classes, ["token"]
    )
    choices = rule_tokens.groupBy(rules.columns).agg(
        collect_list("twins").alias("choices")
    )
    combinations = aggregate(
        "choices", array(array().cast("array<string>")), cross_product
    )
    expanded = choices.withColumn("items", explode(combinations)).drop("choices")
    return expanded.withColumn("items", sort_array("items"))
