"""Fit a GARCH(1, 1) volatility model per market by grid search.

With ``v`` the mean squared return, the variance is ``(1 - a - b) * v + a * r**2 + b * h``, where
``r`` and ``h`` are the previous return and variance. That equals ``v * (1 + a * shock)``, where the
shock is a sum of earlier ``r**2 / v - 1`` terms with decay factor ``b``. For a fixed ``b``, a
histogram of the shocks therefore gives the loss for every ``a``, which makes an exhaustive search
in steps of 0.01 cheap. Losses are additive over the blocks of a long series, and one shock per
``b`` is carried over between blocks. A second pass evaluates the selected parameters exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    log,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from tickloom.functions.arrays import (
    compute_decayed_sums,
    build_list_array,
    split_lists,
)
from tickloom.functions.columns import prevent_inlining
from tickloom.functions.partitions import lookup, spread
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize

# a and b are multiples of 1 / GRID_STEPS, subject to a + b < 1.
GRID_STEPS = 100
_DECAYS = np.arange(GRID_STEPS) / GRID_STEPS

# Spacing of the histogram nodes in log variance. The interpolation error in the mean loss is at
# most spacing**2 / 8, times a factor close to one.
_NODE_SPACING = 0.08

# Shocks are computed in batches of as many decay factors as fit in an array of this size.
_MAX_ARRAY_SIZE = 2**17


def fit_volatility(
    candles: DataFrame, series: Series, min_returns: int = 100
) -> DataFrame:
    """Return the best ``a`` and ``b``, their mean ``loss`` and ``next_volatility`` per series."""
    keys = list(series.keys)
    blocks = materialize(_compute_squared_returns(candles, series))
    num_returns = F.sum(size("squares"))
    sum_squares = F.sum(aggregate("squares", lit(0.0), lambda acc, x: acc + x))
    series_stats = (
        blocks.groupBy(*keys)
        .agg(
            num_returns.alias("returns"),
            try_divide(sum_squares, num_returns).alias("v"),
            (count("*") == 1).alias("is_whole"),
        )
        .filter((col("returns") >= min_returns) & (col("v") > 0))
    )

    @arrow_udf("array<struct<a double, b double, loss double>>")
    def search_grid(
        squares: pa.Array, carried: pa.Array, v: pa.Array, is_whole: pa.Array
    ) -> pa.Array:
        ratios = [
            block / variance
            for block, variance in zip(split_lists(squares), v.to_pylist())
        ]
        grid = _LossGrid(max(block.max() for block in ratios))
        return build_list_array(
            list(
                map(
                    grid.losses,
                    ratios,
                    _get_initial_shocks(carried),
                    is_whole.to_pylist(),
                )
            )
        )

    @arrow_udf("struct<loss double, variance double>")
    def evaluate_fit(
        squares: pa.Array, carried: pa.Array, garch_params: pa.Array
    ) -> pa.Array:
        blocks = zip(
            split_lists(squares), _get_initial_shocks(carried), garch_params.to_pylist()
        )
        return pa.array(
            [
                _evaluate_garch(block, shocks, **params)
                for block, shocks, params in blocks
            ]
        )

    blocks = _with_carried_shocks(blocks, series_stats, series)
    group_cols = [*keys, "returns", "v"]
    best_params = (
        spread(lookup(blocks, series_stats, keys), *keys, "block")
        .select(*group_cols, inline(search_grid("squares", "carried", "v", "is_whole")))
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("loss").alias("loss"))
        .groupBy(*group_cols)
        .agg(F.min(struct("loss", "a", "b")).alias("best"))
        .select(*group_cols, "best.a", "best.b")
    )
    return (
        lookup(blocks, best_params, keys)
        .withColumn("fit", evaluate_fit("squares", "carried", struct("v", "a", "b")))
        .groupBy(*group_cols, "a", "b")
        .agg(
            (F.sum("fit.loss") / col("returns")).alias("loss"),
            sqrt(max_by("fit.variance", "block")).alias("next_volatility"),
        )
    )


class _LossGrid:
    """Both loss terms for every ``(a, b)`` pair, precomputed at the histogram nodes.

    A node represents a variance under the largest ``a`` allowed for a given ``b``. The variance
    under a smaller ``a`` is derived from it, and varies less between nodes.
    """

    def __init__(self, max_ratio: float):
        steps = np.arange(GRID_STEPS)
        max_a_steps = (GRID_STEPS - 1 - steps)[:, np.newaxis]
        self.allowed = steps <= max_a_steps
        self.largest_a = max_a_steps / GRID_STEPS
        self.floor = -math.log(GRID_STEPS) - _NODE_SPACING
        ceiling = math.log1p(max_ratio) + 2 * _NODE_SPACING
        nodes = np.arange(self.floor, ceiling, _NODE_SPACING)
        a_fraction = self.allowed * steps / np.maximum(max_a_steps, 1)
        variances = 1 + a_fraction[:, :, np.newaxis] * np.expm1(nodes)
        self.logs = np.log(variances)
        self.inverses = 1 / variances

    def losses(
        self, ratios: np.ndarray, opening: np.ndarray, is_whole: bool
    ) -> dict[str, np.ndarray]:
        """Sum the loss per ``(a, b)`` on a block of ``r**2 / v``; only the best if ``is_whole``."""
        losses = np.empty(self.allowed.shape)
        batch_size = max(1, _MAX_ARRAY_SIZE // len(ratios))
        for rows in (
            slice(b, b + batch_size) for b in range(0, GRID_STEPS, batch_size)
        ):
            shocks = _compute_shocks(ratios, opening, rows)[:, :-1]
            positions = (
                np.log(1 + self.largest_a[rows] * shocks) - self.floor
            ) / _NODE_SPACING
            counts, weights = self._histograms(positions, ratios)
            losses[rows] = (self.logs[rows] @ counts + self.inverses[rows] @ weights)[
                :, :, 0
            ]
        b, a = np.nonzero(self.allowed)
        selected = [losses[b, a].argmin()] if is_whole else slice(None)
        return {
            "a": a[selected] / GRID_STEPS,
            "b": b[selected] / GRID_STEPS,
            "loss": losses[b, a][selected],
        }

    def _histograms(
        self, positions: np.ndarray, ratios: np.ndarray
    ) -> list[np.ndarray]:
        """Return the count and the sum of ratios per row and node, using linear binning."""
        shape = (len(positions), self.logs.shape[-1], 1)
        lower_nodes = positions.astype(int)
        flat_indices = (
            lower_nodes + shape[1] * np.arange(shape[0])[:, np.newaxis]
        ).ravel()
        histograms = []
        for weights in (
            np.ones(positions.shape),
            np.broadcast_to(ratios, positions.shape),
        ):
            totals = np.bincount(flat_indices, weights.ravel(), math.prod(shape))
            upper_share = np.bincount(
                flat_indices,
                (weights * (positions - lower_nodes)).ravel(),
                math.prod(shape),
            )
            histograms.append(
                (totals - upper_share + np.roll(upper_share, 1)).reshape(shape)
            )
        return histograms


def _compute_squared_returns(candles: DataFrame, series: Series) -> DataFrame:
    """Compute the squared percentage log returns of each block."""
    log_returns = transform(
        F.slice("closes", 2, size("closes")),
        lambda close, index: 100 * log(close / col("closes")[index]),
    )
    closes = candles.select(*series.keys, "start", "close")
    return (
        series.pack(closes, ["close"], lookback=1)
        .filter(size("rows") > 1)
        .withColumn("closes", prevent_inlining(col("rows.close")))
        .select(
            *series.keys,
            col(series.block).alias("block"),
            transform(log_returns, lambda value: value * value).alias("squares"),
        )
    )


def _with_carried_shocks(
    blocks: DataFrame, series_stats: DataFrame, series: Series
) -> DataFrame:
    """Add ``carried``: the block's initial shock per decay factor, or null for unsplit series."""
    if series.long is None:
        return blocks.withColumn("carried", lit(None).cast("array<double>"))

    @arrow_udf("array<double>")
    def compute_local_shocks(squares: pa.Array, v: pa.Array) -> pa.Array:
        pairs = zip(split_lists(squares), v.to_pylist())
        return pa.array(
            [np.polyval(block / variance - 1, _DECAYS) for block, variance in pairs]
        )

    def append_next_shocks(acc: Column, block: Column) -> Column:
        decayed = transform(
            element_at(acc, -1),
            lambda shock, b: shock * F.pow(b / GRID_STEPS, block.returns),
        )
        return array_append(
            acc, zip_with(decayed, block.ending, lambda old, new: old + new)
        )

    keys = list(series.keys)
    summary = struct(
        "block",
        size("squares").alias("returns"),
        compute_local_shocks("squares", "v").alias("ending"),
    )
    initial_shocks = aggregate(
        "summaries", array(array_repeat(lit(0.0), GRID_STEPS)), append_next_shocks
    )
    carried_shocks = (
        lookup(blocks.filter(series.long), series_stats, keys)
        .select(*keys, summary.alias("summary"))
        .groupBy(keys)
        .agg(sort_array(collect_list("summary")).alias("summaries"))
        .select(
            *keys,
            inline(arrays_zip("summaries.block", initial_shocks)).alias(
                "block", "carried"
            ),
        )
    )
    return blocks.join(materialize(carried_shocks), [*keys, "block"], "left")


def _get_initial_shocks(carried: pa.Array) -> list[np.ndarray]:
    return [
        shocks if len(shocks) else np.zeros(GRID_STEPS)
        for shocks in split_lists(carried)
    ]


def _compute_shocks(
    ratios: np.ndarray, opening: np.ndarray, decay_indices: slice | list[int]
) -> np.ndarray:
    """Compute the shock before each return and after the last, for the selected decay factors."""
    innovations = np.tile(np.append(0.0, ratios - 1), (len(opening[decay_indices]), 1))
    innovations[:, 0] = opening[decay_indices]
    return compute_decayed_sums(innovations, _DECAYS[decay_indices, np.newaxis])


def _evaluate_garch(
    squares: np.ndarray, opening: np.ndarray, v: float, a: float, b: float
) -> dict[str, float]:
    variances = v * (
        1 + a * _compute_shocks(squares / v, opening, [round(b * GRID_STEPS)])[0]
    )
    loss = np.log(variances[:-1]) + squares / variances[:-1]
    return {"loss": loss.sum(), "variance": variances[-1]}
