"""Mix data sources using weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training to the
end, with linear interpolation between them. The area under it sets the source's share of the mix.
The area up to a given point is the source's cumulative demand, and a document is scheduled when
that demand reaches its offset within the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.partitions import lookup
from tickloom.llm.corpus import with_row_key, row_key, materialize_stage
from tickloom.llm.crowds import salt_hot_keys
from tickloom.llm.text import words


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", schedule_array[source_index % len(schedules)])
    )


def compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``weights``, their cumulative ``areas`` and its ``target`` word count.

    Targets are proportional to the total areas, capped at ``max_epochs`` times ``source_size``. The
    excess is redistributed to the other sources by area. The windows hold only one row per source.
    """
    weights = col("weights")
    is_valid = (size(weights) > 0) & forall(weights, lambda w: w.between(0, 1e100))
    valid_by_source = schedules.filter(is_valid).groupBy("source")
    source_schedules = valid_by_source.agg(
        F.max(weights.cast("array<double>")).alias("weights")
    ).withColumn(
        "weights", when(size(weights) > 1, weights).otherwise(concat(weights, weights))
    )
    sources = lookup(
        source_sizes,
        source_schedules.withColumn("areas", _cumulative_areas(weights)),
        ["source"],
        "left",
    )

    area = coalesce(element_at("areas", -1), lit(0.0))
    capacity = when(area > 0, col("source_size") * max_epochs).otherwise(0)
    scarcity_window = Window.orderBy(try_divide(capacity, area), "source")
    full_window = scarcity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Words per unit of area if only the scarcer sources hit their cap; the true rate is the maximum.
    capped_words = F.sum(capacity).over(scarcity_window) - capacity
    remaining_area = F.sum(area).over(full_window) - (
        F.sum(area).over(scarcity_window) - area
    )
    rate = try_divide(
        budget_share * F.sum("source_size").over(full_window) - capped_words,
        remaining_area,
    )
    sources_with_rate = sources.withColumn("rate", rate)
    target = least(capacity.cast("double"), area * F.max("rate").over(full_window))
    return sources_with_rate.withColumn("target", target).drop("rate")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    buckets: int = 4_096,
) -> DataFrame:
    """Compute how often and when each document appears in training.

    ``schedules`` has ``source`` and ``weights``. The mix holds ``budget_share`` times the corpus
    word count. Each source is cycled through in a seeded random order, and a document is included
    in full if its midpoint falls within the target, so a source misses its target by at most half a
    document. Running totals use ``buckets`` window partitions per source to split up large sources.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words,
    including repeats), ``positions`` (training progress from 0 to 1 per repeat) and ``row_key``.

    A null or empty text has size 0 and is never selected; long texts are never truncated. Null
    sources and null ids are treated as ordinary values. A source gets target 0 if its schedule is
    missing, empty, or has a null or negative weight; if it has several schedules, the greatest is
    used. Duplicate rows count as separate documents, and hot keys are salted across the buckets.
    The result does not depend on row order or partitioning. Other columns are ignored, and empty
    input gives an empty result.
    """
    word_count = size(words()).cast("long").alias("size")
    doc_sizes = materialize_stage(docs.select(row_key("source"), "source", word_count))
    hashed_docs = salt_hot_keys(doc_sizes).withColumn(
        "draw", xxhash64(lit(seed), "row_key")
    )
    bucketed_docs = hashed_docs.withColumn("bucket", pmod("draw", lit(buckets)))

    bucket_totals = bucketed_docs.groupBy("source", "bucket").agg(
        F.sum("size").alias("words")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize_stage(
        compute_source_targets(source_sizes, schedules, budget_share, max_epochs)
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("words")
    bucket_offsets = bucket_totals.select(
        "source", "bucket", preceding_words.alias("bucket_start")
    )

    bucket_window = Window.partitionBy("source", "bucket").orderBy("draw", "row_key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    docs_with_offsets = lookup(
        bucketed_docs.withColumn("so_far", running_total),
        bucket_offsets,
        ["source", "bucket"],
    )
    midpoint = col("bucket_start") + col("so_far") - col("size") / 2
    word_offsets = F.filter(
        array(*(midpoint + epoch * col("source_size") for epoch in range(max_epochs))),
        lambda offset: (offset < col("target")) & (col("size") > 0),
    )
    positions = transform(
        word_offsets, lambda offset: _training_progress_at(offset / col("target"))
    )
    return lookup(docs_with_offsets, targets, ["source"]).select(
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (size(word_offsets) * col("size")).alias("taken"),
        positions.alias("positions"),
        "row_key",
    )


def mix_documents(docs: DataFrame, schedules: DataFrame, **settings) -> DataFrame:
    """Apply :func:`plan_curriculum` and return rows of ``docs``, with repeats, in training order."""
    plan = plan_curriculum(docs, schedules, **settings)
    doc_positions = materialize_stage(
        plan.select("row_key", explode("positions").alias("position"))
    )
    keyed_docs = salt_hot_keys(with_row_key(docs, "source")).dropDuplicates(["row_key"])
    return (
        keyed_docs.join(doc_positions, "row_key")
        .orderBy("position", "row_key")
        .select("row.*")
    )


def _cumulative_areas(weights: Column) -> Column:
    """Integrate a schedule from the start of training to each of its points."""
    num_phases = size(weights) - 1

    def append_area(acc: Column, phase: Column) -> Column:
        trapezoid = (weights[phase] + weights[phase + 1]) / (2 * num_phases)
        return concat(acc, array(acc[phase] + trapezoid))

    return aggregate(sequence(lit(0), num_phases - 1), array(lit(0.0)), append_area)


def _training_progress_at(fraction: Column) -> Column:
    """Return the training progress at which a source reaches ``fraction`` (> 0) of its target."""
    weights, areas = col("weights"), col("areas")
    num_phases = size(weights) - 1
    target_area = fraction * element_at(areas, -1)
    phase = size(F.filter(areas, lambda area: area < target_area)) - 1
    # Solve weight * t + slope * t**2 / 2 = remainder within the phase, in a form valid for slope 0.
    weight = weights[phase]
    slope = weights[phase + 1] - weights[phase]
    remainder = (target_area - areas[phase]) * num_phases
    sqrt_discriminant = sqrt(
        greatest(weight * weight + 2 * slope * remainder, lit(0.0))
    )
    return (phase + 2 * remainder / (weight + sqrt_discriminant)) / num_phases
