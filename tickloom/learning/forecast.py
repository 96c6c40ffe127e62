"""Per-series ridge regression that forecasts the next return from the previous three.

The sufficient statistics for a ridge fit are sums of products, which are additive across tasks and
months. A single aggregation can therefore fit millions of models, and a monthly refit only needs a
cumulative sum.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    lit,
    log,
    map_from_entries,
    sqrt,
    struct,
    timestamp_add,
    try_element_at,
    when,
)

from tickloom.functions.partitions import lookup
from tickloom.functions.times import month_end
from tickloom.operators.advice import advice_from_conditions
from tickloom.operators.backtest import Bars
from tickloom.operators.series import Series
from tickloom.sources.schemas import PRICE_COLUMNS
from tickloom.sources.scratch import materialize

NUM_LAGS = 3
RIDGE_PENALTY = 0.001
COEFFICIENTS = ("intercept", *(f"lag{lag}" for lag in range(1, NUM_LAGS + 1)))

# Term order: the constant 1 for the intercept, the lagged returns, then the target return.
_TERM_PAIRS = list(combinations_with_replacement(range(NUM_LAGS + 2), 2))
_MOMENT_COLUMNS = [f"moment_{row}_{column}" for row, column in _TERM_PAIRS]


def with_returns(bars: DataFrame, series: Series) -> DataFrame:
    """Add ``row_no`` and ``return_N``, the log return in percent lagged by ``N`` bars."""
    return series.sliding(bars, _lagged_return_columns, before=NUM_LAGS + 1)


def fit_and_evaluate(
    candles: DataFrame, series: Series, train_percent: int = 80, min_examples: int = 50
) -> DataFrame:
    """Fit and evaluate one model per series using a chronological train/test split."""
    keys = list(series.keys)
    examples = materialize(
        with_returns(candles.select(*keys, "start", "close"), series)
        .withColumn("example_no", col("row_no") - NUM_LAGS - 1)
        .filter(col("example_no") >= 1)
        .drop("start", "close", "row_no")
    )
    train_sizes = materialize(
        examples.groupBy(*keys)
        .count()
        .filter(col("count") >= min_examples)
        .select(*keys, floor(col("count") * train_percent / 100).alias("train_rows"))
    )
    is_train = col("example_no") <= col("train_rows")
    train_df = lookup(examples, train_sizes, keys).filter(is_train)
    moments = train_df.groupBy(*keys, "train_rows").agg(*_moment_aggregates())
    models = materialize(_solve_normal_equations(moments).drop(*_MOMENT_COLUMNS))

    def root_mean_square(value: Column) -> Column:
        return sqrt(avg(value * value))

    actual = col("return_0")
    return (
        lookup(examples, models, keys)
        .filter(~is_train)
        .groupBy(*keys, "train_rows", *COEFFICIENTS)
        .agg(
            count("*").alias("test_rows"),
            root_mean_square(actual - _predict_next_return(newest=1)).alias(
                "test_rmse"
            ),
            root_mean_square(actual).alias("baseline_rmse"),
        )
        .select(
            *keys,
            "train_rows",
            "test_rows",
            *COEFFICIENTS,
            "test_rmse",
            "baseline_rmse",
        )
    )


def build_monthly_examples(bars: Bars) -> DataFrame:
    """Return each lead run's bars with lagged returns, ``history_size`` and their closing month."""
    last_minute = timestamp_add("MINUTE", col("candle_size") - 1, "start")
    blocks = bars.blocks(
        bars.leads, PRICE_COLUMNS, NUM_LAGS + 1, "candle_size", "history_size"
    )
    return with_returns(blocks, bars.dealt).withColumn(
        "month_end", month_end(last_minute)
    )


def fit_monthly_models(examples: DataFrame, min_examples: int = 20) -> DataFrame:
    """Fit one model per run and month on all bars that closed before the start of that month.

    ``typical_return`` is the root mean square of the training returns.
    """
    has_all_lags = isnotnull(f"return_{NUM_LAGS}")
    prior_months = (
        Window.partitionBy("run_id")
        .orderBy("month_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    train_rows = col(_MOMENT_COLUMNS[0])
    sum_of_squares = col(_MOMENT_COLUMNS[-1])
    cumulative_moments = (
        examples.groupBy("run_id", "month_end")
        .agg(*_moment_aggregates(has_all_lags))
        .withColumns({name: F.sum(name).over(prior_months) for name in _MOMENT_COLUMNS})
        .filter(train_rows >= min_examples)
    )
    return _solve_normal_equations(cumulative_moments).select(
        "run_id",
        "month_end",
        train_rows.cast("long").alias("train_rows"),
        *COEFFICIENTS,
        sqrt(sum_of_squares / train_rows).alias("typical_return"),
    )


def forecast_advice(
    examples: DataFrame, models: DataFrame, series: Series, threshold_ratio: float = 0.1
) -> DataFrame:
    """Generate advice from each month's forecast model.

    Advice follows the forecast when its magnitude exceeds ``threshold_ratio`` times the typical
    return. It is null during a run's warm-up period and until the run has a model.
    """
    forecast = col("ind_forecast")
    threshold = threshold_ratio * col("typical_return")
    is_ready = forecast.isNotNull() & (col("row_no") >= col("history_size"))
    model = struct(*COEFFICIENTS, "typical_return")
    models_by_month = map_from_entries(collect_list(struct("month_end", model))).alias(
        "models"
    )
    block_months = examples.select(*series.keys, series.block, "month_end").distinct()
    models_by_block = block_months.join(models, ["run_id", "month_end"]).groupBy(
        *series.keys, series.block
    )
    return (
        series.attach(examples, materialize(models_by_block.agg(models_by_month)))
        .withColumn("model", try_element_at("models", col("month_end")))
        .select("*", "model.*")
        .withColumn("ind_forecast", _predict_next_return(newest=0))
        .withColumn(
            "advice",
            when(
                is_ready,
                advice_from_conditions(forecast > threshold, forecast < -threshold),
            ),
        )
        .select(
            *series.keys,
            series.block,
            "start",
            *PRICE_COLUMNS,
            "ind_forecast",
            "advice",
        )
    )


def _lagged_return_columns(window: WindowSpec) -> dict[str, Column]:
    closes = [
        col("close"),
        *(F.lag("close", n).over(window) for n in range(1, NUM_LAGS + 2)),
    ]
    return {
        f"return_{n}": 100 * log(closes[n] / closes[n + 1]) for n in range(NUM_LAGS + 1)
    }


def _predict_next_return(newest: int) -> Column:
    """Predict the return that follows ``return_<newest>``."""
    terms = (col(f"lag{n + 1}") * col(f"return_{newest + n}") for n in range(NUM_LAGS))
    return sum(terms, col("intercept"))


def _moment_aggregates(condition: Column | None = None) -> list[Column]:
    mask = lit(1.0) if condition is None else when(condition, 1.0)
    terms = [lit(1.0), *(col(f"return_{n}") for n in (*range(1, NUM_LAGS + 1), 0))]
    products = (mask * terms[row] * terms[column] for row, column in _TERM_PAIRS)
    return [
        F.sum(product).alias(name) for product, name in zip(products, _MOMENT_COLUMNS)
    ]


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve each row's regularized normal equations and add the ``COEFFICIENTS`` columns."""
    num_coefs = len(COEFFICIENTS)
    row_idx, col_idx = np.array(_TERM_PAIRS).T

    @arrow_udf(f"struct<{', '.join(f'{name} double' for name in COEFFICIENTS)}>")
    def solve(sums: pa.Array) -> pa.Array:
        gram = np.empty((len(sums), num_coefs + 1, num_coefs + 1))
        values = sums.flatten().to_numpy().reshape(len(sums), -1)
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = values
        regularized = gram[:, :num_coefs, :num_coefs] + RIDGE_PENALTY * np.eye(
            num_coefs
        )
        solutions = np.linalg.solve(regularized, gram[:, :num_coefs, num_coefs:])[
            :, :, 0
        ]
        return pa.StructArray.from_arrays(list(solutions.T), COEFFICIENTS)

    return moments.withColumn("fit", solve(array(*_MOMENT_COLUMNS))).select(
        *moments.columns, "fit.*"
    )
