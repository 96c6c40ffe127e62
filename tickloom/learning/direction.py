"""A logistic regression, shared by all markets, that predicts whether the next close is higher."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from tickloom.functions.arrays import build_list_array, split_lists
from tickloom.sources.tables import write_table
from tickloom.strategies import HOLD, LONG, SHORT
from tickloom.strategies.builtin import CLOSE, VectorizedStrategy

WINDOW_SIZE = 10
FEATURES = ("third_last", "second_last", "last", "mean", "last_direction", "flat_share")
LONG_THRESHOLD = 0.55
SHORT_THRESHOLD = 0.45

_MODEL_SCHEMA = "intercept double, weights array<double>, rise_share double"

# Clip log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0

# L2 regularization strength in pseudo-examples, so its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 20.0


def compute_window_features(closes: np.ndarray) -> np.ndarray:
    """Compute ``FEATURES`` for each row of closes.

    The features are scale-invariant so that one model fits every market: the last three returns
    and the mean return (normalized by the window's mean absolute return), the sign of the last
    return, and the fraction of returns that are zero.
    """
    returns = np.diff(np.log(closes), axis=1)
    mean_abs_return = np.abs(returns).mean(axis=1, keepdims=True)
    scaled = returns / np.where(mean_abs_return > 0, mean_abs_return, 1.0)
    flat_share = (returns == 0).mean(axis=1)
    last_direction = np.sign(returns[:, -1])
    return np.column_stack(
        [scaled[:, -3:], scaled.mean(axis=1), last_direction, flat_share]
    )


class DirectionStrategy(VectorizedStrategy):
    """Generate advice from the predicted probability of a price rise, also returned as ``p_up``.

    ``rise_share`` is the positive-class rate in the training set, used as the baseline forecast.
    """

    window_size = WINDOW_SIZE

    def __init__(
        self, intercept: float, weights: Sequence[float], rise_share: float | None
    ):
        self.intercept = intercept
        self.weights = np.array(weights)
        self.rise_share = rise_share

    def advise_many(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        features = compute_window_features(windows[:, -WINDOW_SIZE:, CLOSE])
        log_odds = (features * self.weights).sum(axis=1) + self.intercept
        p_up = 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        advice = np.select(
            [p_up > LONG_THRESHOLD, p_up < SHORT_THRESHOLD], [LONG, SHORT], HOLD
        )
        return {"advice": advice, "p_up": p_up}

    def save(self, spark: SparkSession, path: str) -> None:
        values = map(lit, (self.intercept, self.weights.tolist(), self.rise_share))
        row = struct(*values).cast(f"struct<{_MODEL_SCHEMA}>")
        write_table(spark.range(1, numPartitions=1).select(inline(array(row))), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionStrategy":
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def build_labelled_windows(blocks: DataFrame) -> DataFrame:
    """Return ``FEATURES`` and a ``label`` for each window that is followed by another candle.

    The label is 1 if that candle closed higher. ``blocks`` holds candles packed with a lookback of
    ``WINDOW_SIZE``, so each candle follows a full window in exactly one block. ``start`` is the
    start time of the window's last candle.
    """
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)

    @arrow_udf(f"array<struct<{feature_schema}, label double>>")
    def build_examples(closes: pa.Array) -> pa.Array:
        tables = []
        for block in split_lists(closes):
            windows = sliding_window_view(block, WINDOW_SIZE + 1)
            labels = (windows[:, -1] > windows[:, -2]).astype(float)
            tables.append(
                dict(
                    zip(FEATURES, compute_window_features(windows[:, :-1]).T),
                    label=labels,
                )
            )
        return build_list_array(tables)

    num_windows = size("rows") - WINDOW_SIZE
    return (
        blocks.filter(num_windows > 0)
        .select(
            F.slice("rows.start", WINDOW_SIZE, num_windows).alias("start"),
            F.slice("rows.start", WINDOW_SIZE + 1, num_windows).alias("next_start"),
            build_examples("rows.close").alias("example"),
        )
        .select(inline(arrays_zip("start", "next_start", "example")))
        .select("start", "next_start", "example.*")
    )


def train(examples: DataFrame) -> DirectionStrategy:
    """Fit the model on labelled windows. If either class is missing, it always predicts 0.5."""
    num_examples, rise_share = examples.agg(count("*"), avg("label")).first()
    if rise_share in (None, 0, 1):
        return DirectionStrategy(0.0, [0.0] * len(FEATURES), rise_share)
    estimator = LogisticRegression(regParam=_PRIOR_EXAMPLES / num_examples, tol=1e-5)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    return DirectionStrategy(model.intercept, model.coefficients.toArray(), rise_share)


def holdout_report(examples: DataFrame, strategy: DirectionStrategy) -> DataFrame:
    """Compute log loss on labelled windows for the model and a constant ``rise_share`` baseline."""
    terms = (
        col(name) * weight for name, weight in zip(FEATURES, strategy.weights.tolist())
    )
    probabilities = {
        "log_loss": 1 / (1 + exp(-sum(terms, lit(strategy.intercept)))),
        "baseline_log_loss": lit(strategy.rise_share).cast("double"),
    }
    losses = [
        avg(-log(when(col("label") == 1, p_up).otherwise(1 - p_up))).alias(name)
        for name, p_up in probabilities.items()
    ]
    return examples.agg(count("*").alias("windows"), *losses)
