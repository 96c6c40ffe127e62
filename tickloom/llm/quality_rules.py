"""Quality rules with thresholds calibrated to bound the false rejection rate.

Every rule has a nominal threshold. A *step* scales all thresholds by ``2 ** (step / 4)``, giving
nested filters from strict to loose. The filters are tested on each stratum's labelled documents
with an exact binomial test, following Angelopoulos et al., "Learn then Test" (2021).
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    desc,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.partitions import lookup
from tickloom.llm.corpus import get_consistent_labels, row_key, materialize_stage
from tickloom.llm.text import WORD_PATTERN, bind_once, null_to_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
STEPS_PER_DOUBLING = 4
STRICTEST_STEP, LOOSEST_STEP = -8, 40
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_BITS = 32


@dataclass(frozen=True)
class RuleThresholds:
    """Nominal upper threshold for each quality metric."""

    symbols_per_word: float = 0.1
    duplicate_line_share: float = 0.3
    repeated_word_share: float = 0.2
    characters_per_word: float = 10.0
    words_per_character: float = 1 / 3


@dataclass(frozen=True)
class RuleSettings:
    """Rule settings. The base rules, ``min_words`` and ``max_repeat_percent``, are not calibrated.

    With probability ``confidence``, jointly over all values of the ``stratum`` column, the cutoffs
    reject at most ``max_false_rejection`` of the good documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    stratum: str = "lang"
    max_false_rejection: float = 0.03
    confidence: float = 0.95
    limits: RuleThresholds = RuleThresholds()


def compute_quality_metrics(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each ``row`` with counts, ``base_failed`` and ``severity`` (strictest step passed)."""
    lines = F.filter(
        split(null_to_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = docs.select(
        struct("*").alias("row"),
        row_key(),
        col(settings.stratum).alias("stratum"),
        regexp_count(null_to_empty(), lit(SYMBOL_PATTERN)).alias("symbols"),
        words().alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(
            bind_once(col("words"), _candidate_duplicate_windows), _count_repeated_words
        ),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    metrics = tokenized.select("row", "row_key", "stratum", *count_cols)
    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumns(
        {
            "base_failed": (col("n_words") < settings.min_words) | is_repetitive,
            "severity": _severity_level(settings.limits),
        }
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Select a ``step`` for each ``stratum`` using the documents labelled in ``labels.quality``.

    Candidate steps are fixed before any label is seen, so all labels serve as the holdout set.
    Duplicate texts count once because they are not independent samples. The error probability is
    split across strata (Bonferroni correction). Within a stratum the steps are nested, so
    fixed-sequence testing needs no further correction. The selected step is the certified one that
    maximizes bad minus good documents rejected, with ties going to the loosest. Strata with no
    certified step of positive gain are omitted.
    """
    passing = metrics.filter(~col("base_failed")).select(
        "row_key.*", "stratum", "severity"
    )
    labelled = passing.join(get_consistent_labels(labels, "quality"), "doc_id")
    holdout = labelled.select("stratum", "text_hash", "severity", "label").distinct()
    histogram = materialize_stage(
        holdout.groupBy("stratum", "severity").agg(
            F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")
        )
    )
    strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    stratum_alpha = (1 - settings.confidence) / max(strata.count(), 1)

    steps = explode(sequence(lit(STRICTEST_STEP), lit(LOOSEST_STEP)))
    is_rejected = (col("severity") > col("step")).cast("int")
    by_step = histogram.withColumn("step", steps).groupBy("stratum", "step")
    rejections = by_step.agg(
        F.sum(is_rejected * col("good")).alias("good_rejected"),
        F.sum(is_rejected * col("bad")).alias("bad_rejected"),
    )
    allowances = compute_binomial_allowance(
        strata, settings.max_false_rejection, stratum_alpha
    )
    certified = lookup(rejections, allowances, ["stratum"]).filter(
        "good_rejected <= allowance"
    )
    gain = col("bad_rejected") - col("good_rejected")
    rank_window = Window.partitionBy("stratum").orderBy(gain.desc(), desc("step"))
    ranked = certified.filter(gain > 0).withColumn(
        "place", row_number().over(rank_window)
    )
    scale = F.pow(2.0, col("step") / STEPS_PER_DOUBLING)
    cutoffs = {
        f"max_{name}": limit * scale for name, limit in asdict(settings.limits).items()
    }
    return ranked.filter("place = 1").drop("place").withColumns(cutoffs)


def compute_binomial_allowance(
    strata: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """Find each stratum's ``allowance``: the largest k with P(Bin(n_good, rate) <= k) <= alpha.

    Observing at most k rejections puts the Clopper-Pearson upper bound below ``rate``. The PMF is
    computed from ratios of consecutive terms, within 20 * sqrt(n) of the mean. By Hoeffding's
    inequality, the remaining probability mass is below the smallest double.
    """
    n, k = col("n_good"), col("k")
    half_width = 20 * sqrt(n)
    min_k = greatest(floor(n * rate - half_width), lit(0))
    terms = strata.withColumn(
        "k", explode(sequence(min_k, least(ceil(n * rate + half_width), n)))
    )
    by_stratum = Window.partitionBy("stratum")
    cumulative = by_stratum.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log_ratio = when(k > min_k, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(
        0.0
    )
    cdf = (
        terms.withColumn("log_term", F.sum(log_ratio).over(cumulative))
        .withColumn("term", exp(col("log_term") - F.max("log_term").over(by_stratum)))
        .withColumn(
            "tail", F.sum("term").over(cumulative) / F.sum("term").over(by_stratum)
        )
    )
    lower_tail = cdf.filter(col("tail") <= alpha)
    return lower_tail.groupBy("stratum", "n_good").agg(F.max("k").alias("allowance"))


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute metrics and flag the rows that pass the base rules and their stratum's cutoffs.

    Returns ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``, ``severity`` and the
    stratum's ``step``. Texts are read once and never shuffled.

    Null or empty texts have all-zero counts and fail the base rules; long texts are not truncated.
    Null is treated as its own stratum. If a stratum has no labels, or too few to certify a step,
    ``step`` is null and only the base rules apply. Null and conflicting labels are ignored, and
    rows with a null id are evaluated but unlabelled. Duplicate rows are preserved. Extra columns
    are ignored, and empty input produces empty output.
    """
    flagged = _with_kept_flag(
        compute_quality_metrics(docs, settings).drop("row"), labels, settings
    )
    return flagged.select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "severity", "step"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows kept by :func:`apply_quality_rules`, with all columns and no shuffle."""
    flagged = _with_kept_flag(compute_quality_metrics(docs, settings), labels, settings)
    return flagged.filter("kept").select("row.*")


def _with_kept_flag(
    metrics: DataFrame, labels: DataFrame, settings: RuleSettings
) -> DataFrame:
    metrics = materialize_stage(metrics)
    cutoffs = materialize_stage(
        calibrate_cutoffs(metrics, labels, settings).select("stratum", "step")
    )
    within_cutoffs = col("step").isNull() | (col("severity") <= col("step"))
    with_cutoffs = lookup(metrics, cutoffs, ["stratum"], "left")
    return with_cutoffs.withColumn("kept", ~col("base_failed") & within_cutoffs)


def _candidate_duplicate_windows(all_words: Column) -> Column:
    """Return the word n-grams that share a hash, as (words, start position) sorted by words.

    Sorting structs of strings is slow, so n-grams are first sorted as longs, with a hash in the
    high bits and the position in the low bits. Only those with matching hashes are sorted by words.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [get(all_words, position + offset) for offset in range(WINDOW_WORDS)]

    def pack(position: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(position)), _POSITION_BITS) + position

    def unpack(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            array(*ngram_at(position)).alias("words"), position.alias("place")
        )

    def filter_shared_hashes(keys: Column) -> Column:
        def has_same_hash(key: Column, index: Column) -> Column:
            return shiftright(key.bitwiseXOR(get(keys, index)), _POSITION_BITS) == 0

        return F.filter(
            keys, lambda key, i: has_same_hash(key, i - 1) | has_same_hash(key, i + 1)
        )

    n_windows = greatest(size(all_words) - (WINDOW_WORDS - 1), lit(0))
    positions = F.slice(sequence(lit(0), n_windows), 1, n_windows)
    return sort_array(
        transform(
            bind_once(sort_array(transform(positions, pack)), filter_shared_hashes),
            unpack,
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window.words == prev_window.words) | (window.words == next_window.words)

    repeated_positions = transform(
        F.filter(windows, is_repeated),
        lambda window: sequence(window.place, window.place + (WINDOW_WORDS - 1)),
    )
    return size(array_distinct(flatten(repeated_positions)))


def _severity_level(limits: RuleThresholds) -> Column:
    max_ratio = greatest(
        try_divide("n_symbols", "n_words") / limits.symbols_per_word,
        try_divide("n_dup_lines", "n_lines") / limits.duplicate_line_share,
        try_divide("n_repeat_words", "n_words") / limits.repeated_word_share,
        try_divide("word_chars", "n_words") / limits.characters_per_word,
        try_divide("n_words", "word_chars") / limits.words_per_character,
    )
    step = ceil(STEPS_PER_DOUBLING * log2(max_ratio))
    return least(greatest(step, lit(STRICTEST_STEP)), lit(LOOSEST_STEP + 1)).cast("int")
