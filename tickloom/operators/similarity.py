"""Similarity between runs on the same market, measured by the correlation of daily returns.

There is no pairwise self-join of runs. A market's runs are hashed into *tiles* of bounded size,
and one task compares two tiles as matrices, so the work stays balanced even if a single market has
most of the runs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tickloom.functions.arrays import build_list_array
from tickloom.functions.partitions import lookup, spread
from tickloom.operators.components import connected_components
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize

RUNS_PER_TILE = 128
MIN_SHARED_DAYS = 10

# Returns with a standard deviation below this are treated as constant and have no correlation.
MIN_DEVIATION = 1e-9

Pairs = dict[str, np.ndarray]


def run_correlations(
    daily: DataFrame, runs: DataFrame, tile_runs: int = RUNS_PER_TILE
) -> DataFrame:
    """Correlate each pair of runs on a market over the ``days`` on which both have a return.

    The output is quadratic in the number of runs per market. To find similar runs without
    listing every pair, use :func:`redundant_groups`.
    """
    schema = "run_a bigint, run_b bigint, days bigint, correlation double"
    return _correlate_tiles(daily, runs, tile_runs, schema, lambda pairs: pairs)


def redundant_groups(
    daily: DataFrame,
    runs: DataFrame,
    threshold: float = 0.8,
    tile_runs: int = RUNS_PER_TILE,
) -> DataFrame:
    """Group runs into connected components linked by a correlation of at least ``threshold``.

    Each task reduces its edges to at most one per run, so the full pair list is never shuffled.
    """

    def build_edges(pairs: Pairs) -> Pairs:
        is_correlated = np.round(pairs["correlation"], 9) >= threshold
        return _spanning_forest_edges(
            pairs["run_a"][is_correlated], pairs["run_b"][is_correlated]
        )

    edges = _correlate_tiles(
        daily, runs, tile_runs, "run_id bigint, group_id bigint", build_edges
    )
    members = (
        runs.select("run_id")
        .join(
            connected_components(edges.distinct()).toDF("run_id", "group_id"),
            "run_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "run_id"))
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(members, sizes, ["group_id"])


def _correlate_tiles(
    daily: DataFrame,
    runs: DataFrame,
    tile_runs: int,
    schema: str,
    postprocess: Callable[[Pairs], Pairs],
) -> DataFrame:
    """Correlate each pair of tiles in a market, and apply ``postprocess`` to the run pairs."""
    histories = materialize(
        daily.filter(isnotnull("strat_return"))
        .groupBy("run_id")
        .agg(
            collect_list(
                struct("run_id", unix_date("day").alias("day"), "strat_return")
            ).alias("returns")
        )
        .filter(size("returns") >= MIN_SHARED_DAYS)
        .join(runs.select("run_id", *MARKET_KEYS), "run_id")
    )
    tile_counts = (
        histories.groupBy(*MARKET_KEYS)
        .count()
        .filter(col("count") > 1)
        .select(*MARKET_KEYS, ceil(col("count") / tile_runs).alias("tiles"))
    )
    tile, other_tile = col("tile"), col("partner")

    def collect_returns(condition: Column) -> Column:
        return flatten(collect_list(when(condition, col("returns"))))

    tile_pairs = (
        lookup(histories, tile_counts, MARKET_KEYS)
        .withColumn("tile", pmod(xxhash64("run_id"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn(
            "meeting", array(least(tile, other_tile), greatest(tile, other_tile))
        )
        .transform(spread, *MARKET_KEYS, "meeting")
        .groupBy(*MARKET_KEYS, "meeting")
        .agg(
            collect_returns(tile <= other_tile).alias("left"),
            collect_returns(tile >= other_tile).alias("right"),
        )
        .filter((size("left") > 0) & (size("right") > 0))
    )

    @arrow_udf(f"array<struct<{schema}>>")
    def compare_tiles(left_tiles: pa.Array, right_tiles: pa.Array) -> pa.Array:
        return build_list_array(
            [
                postprocess(_correlate(a.values, b.values))
                for a, b in zip(left_tiles, right_tiles)
            ]
        )

    return tile_pairs.select(inline(compare_tiles("left", "right")))


def _correlate(left: pa.StructArray, right: pa.StructArray) -> Pairs:
    """Compute the Pearson correlation of each left run with each right run over shared days."""
    days = np.union1d(left.field("day").to_numpy(), right.field("day").to_numpy())
    left_ids, left_returns = _to_returns_matrix(left, days)
    right_ids, right_returns = _to_returns_matrix(right, days)
    same_tile = left_ids[0] == right_ids[0]
    results = []
    for index, (run_id, returns) in enumerate(zip(left_ids, left_returns)):
        others = slice(index + 1 if same_tile else 0, None)
        has_return = ~np.isnan(returns)
        other_returns = right_returns[others][:, has_return]
        shared_mask = ~np.isnan(other_returns)
        counts = shared_mask.sum(axis=1)
        x, y = _center_on_shared_days(
            returns[has_return], shared_mask, counts
        ), _center_on_shared_days(other_returns, shared_mask, counts)
        xx, yy, xy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, x), (y, y), (x, y)))
        is_valid = (counts >= MIN_SHARED_DAYS) & (
            np.minimum(xx, yy) > counts * MIN_DEVIATION**2
        )
        other_ids = right_ids[others][is_valid]
        correlation = np.clip(
            xy[is_valid] / np.sqrt(xx[is_valid] * yy[is_valid]), -1, 1
        )
        results.append(
            (
                np.minimum(run_id, other_ids),
                np.maximum(run_id, other_ids),
                counts[is_valid],
                correlation,
            )
        )
    return dict(
        zip(
            ("run_a", "run_b", "days", "correlation"),
            map(np.concatenate, zip(*results)),
        )
    )


def _to_returns_matrix(
    tile: pa.StructArray, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_ids, row_indices = np.unique(
        tile.field("run_id").to_numpy(), return_inverse=True
    )
    returns = np.full((len(run_ids), len(days)), np.nan)
    col_indices = np.searchsorted(days, tile.field("day").to_numpy())
    returns[row_indices, col_indices] = tile.field("strat_return").to_numpy()
    return run_ids, returns


def _center_on_shared_days(
    values: np.ndarray, shared_mask: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    masked = np.where(shared_mask, values, 0.0)
    means = masked.sum(axis=1) / np.maximum(counts, 1)
    return (masked - means[:, np.newaxis]) * shared_mask


def _spanning_forest_edges(run_a: np.ndarray, run_b: np.ndarray) -> Pairs:
    """Reduce the edges to at most one per run while preserving the connected components."""
    run_ids, endpoints = np.unique(np.stack([run_a, run_b]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(run_a))
    labels = np.arange(len(run_ids))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints, labels[endpoints[::-1]])
    has_parent = labels != np.arange(len(run_ids))
    return {"run_id": run_ids[has_parent], "group_id": run_ids[labels[has_parent]]}
