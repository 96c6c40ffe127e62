"""Test trained models against reference fits and on held-out candles."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests.helpers import assert_rows, at, candle, load_candles_by_market, run
from tickloom.learning import direction, regimes
from tickloom.plans import models

CUTOFF = datetime(2023, 11, 1)


def make_trending_candles(
    count: int, step: int, seed: int = 0, **market: str
) -> list[dict]:
    """Generate candles with positively autocorrelated returns and volatility clustering."""
    rng = np.random.default_rng(seed)
    close = 100.0
    scaled_return = 0.0
    variance = 1.0
    rows = []
    for n in range(count):
        shock = rng.normal(0, math.sqrt(variance))
        scaled_return = 0.4 * scaled_return + shock
        variance = 0.05 + 0.1 * shock**2 + 0.85 * variance
        close *= math.exp(scaled_return / 500)
        rows.append(candle(n * step, round(close, 2), **market))
    return rows


def compute_log_returns(rows: list[dict]) -> np.ndarray:
    closes = np.array([row["close"] for row in rows])
    return 100 * np.log(closes[1:] / closes[:-1])


def reference_ridge(
    returns: np.ndarray, train_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the first `train_size` examples and return the coefficients and all residuals."""
    x = np.column_stack(
        [np.ones(len(returns) - 3), returns[2:-1], returns[1:-2], returns[:-3]]
    )
    y = returns[3:]
    augmented_x = np.vstack([x[:train_size], math.sqrt(0.001) * np.eye(4)])
    coefficients = np.linalg.lstsq(augmented_x, np.append(y[:train_size], np.zeros(4)))[
        0
    ]
    return coefficients, y - x @ coefficients


@pytest.fixture(params=["sample", "long"])
def data_dir(request, sample_dir, tables, cut_series) -> str:
    if request.param == "sample":
        return sample_dir
    cut_series(1_500)
    flat_series = [candle(n, asset="FLAT") for n in range(120)]
    edge_cases = [
        candle(0, asset="ONE"),
        candle(-1, None),
        candle(-2, 0.0),
        candle(-3, math.nan),
    ]
    long_series = make_trending_candles(8_000, step=11)
    return tables.fill(
        candles=[*long_series, *long_series[:50], *flat_series, *edge_cases]
    )


def test_return_forecast(spark, data_dir):
    expected = []
    for market, rows in load_candles_by_market(data_dir).items():
        returns, example_count = compute_log_returns(rows), len(rows) - 4
        if example_count >= 50:
            train_size = example_count * 4 // 5
            coefficients, residuals = reference_ridge(returns, train_size)
            rmse = [
                math.sqrt(np.mean(e[train_size:] ** 2))
                for e in (residuals, returns[3:])
            ]
            expected.append(
                (
                    *market,
                    train_size,
                    example_count - train_size,
                    *coefficients.tolist(),
                    *rmse,
                )
            )
    assert_rows(models.learned_return_forecast(spark, data_dir), expected)


def reference_garch(
    returns: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    long_run_variance = np.mean(returns**2)
    variance = np.full(np.shape(a), long_run_variance)
    loss = 0.0
    for squared_return in returns**2:
        loss = loss + np.log(variance) + squared_return / variance
        variance = (1 - a - b) * long_run_variance + a * squared_return + b * variance
    return loss / len(returns), np.sqrt(variance)


def test_volatility_model(spark, data_dir):
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    returns = {
        market: compute_log_returns(rows)
        for market, rows in load_candles_by_market(data_dir).items()
    }
    rows = models.learned_volatility_model(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        m for m, r in returns.items() if len(r) >= 100 and r.any()
    }
    for row in rows:
        market_returns = returns[row[:3]]
        loss, volatility = reference_garch(market_returns, row.a, row.b)
        assert min(row.a, row.b) >= 0 and row.a + row.b <= 0.99 + 1e-12
        assert (row.returns, row.v) == (
            len(market_returns),
            pytest.approx(np.mean(market_returns**2)),
        )
        assert (row.loss, row.next_volatility) == pytest.approx(
            (loss, volatility), rel=1e-9
        )
        assert row.loss <= reference_garch(market_returns, *grid)[0].min() + 0.005


def test_direction_model_beats_base_rate_on_holdout(spark, data_dir, out_dir):
    scored_rows = models.learned_direction_strategy(spark, data_dir, out_dir).collect()
    predictions = {row[:4]: row for row in scored_rows}
    strategy = direction.DirectionStrategy.load(spark, f"{out_dir}/model")

    train_labels = []
    holdout_results = []
    scored_keys = set()
    for market, rows in load_candles_by_market(data_dir).items():
        for end in range(9, len(rows)):
            current_candle = rows[end]
            next_candle = rows[end + 1] if end + 1 < len(rows) else None
            if next_candle and next_candle["start"] < CUTOFF:
                train_labels.append(next_candle["close"] > current_candle["close"])
            if current_candle["start"] >= CUTOFF:
                row = predictions[*market, current_candle["start"]]
                scored_keys.add(row[:4])
                window = np.array([[r["close"]] * 6 for r in rows[end - 9 : end + 1]])
                expected_advice = (
                    "long"
                    if row.p_up > 0.55
                    else "short" if row.p_up < 0.45 else "hold"
                )
                assert row.advice == expected_advice
                assert strategy.advice(window) == {
                    "advice": expected_advice,
                    "p_up": pytest.approx(row.p_up),
                }
                if next_candle:
                    holdout_results.append(
                        (next_candle["close"] > current_candle["close"], row.p_up)
                    )
    assert len(scored_keys) == len(scored_rows)

    is_up, p_up = np.array(holdout_results).T
    loss, baseline_loss = (
        -np.log(np.where(is_up, p, 1 - p)).mean() for p in (p_up, np.mean(train_labels))
    )
    assert (
        min(len(train_labels), len(holdout_results)) >= 3_000 and loss < baseline_loss
    )
    assert_rows(
        spark.read.parquet(f"{out_dir}/holdout_report"),
        [(len(holdout_results), loss, baseline_loss)],
    )


def test_direction_model_is_neutral_with_single_class_training_data(spark, tables):
    rising_candles = [candle(n * 24 * 60, 1.0 + n) for n in range(40)]
    scored_df = models.learned_direction_strategy(
        spark, tables.fill(candles=rising_candles)
    )
    assert_rows(scored_df.select("p_up", "advice"), [(0.5, "hold")] * 9)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)


def assert_near_optimal_clusters(rows: list) -> None:
    features = np.array([(row.trend, row.swing) for row in rows])
    labels = np.array([row.regime for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = squared_distances(points, labels)
    mean_swings = [features[labels == regime, 1].mean() for regime in range(4)]
    assert mean_swings == sorted(mean_swings)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98

    rng = np.random.default_rng(5)
    best_inertia = math.inf
    weights = (points**2).sum(axis=1)
    for _ in range(60):
        initial_centroids = rng.choice(
            points, 4, replace=False, p=weights / weights.sum()
        )
        trial_distances = ((points[:, np.newaxis] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(30):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        best_inertia = min(best_inertia, trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_inertia


def test_regime_clusters_on_sample_markets(spark, sample_dir, out_dir):
    expected = []
    for market, rows in load_candles_by_market(sample_dir).items():
        for day in {row["start"].date() for row in rows}:
            closes = [row["close"] for row in rows if row["start"].date() == day]
            if len(closes) >= 5:
                price_ratios = closes[-1] / closes[0], max(closes) / min(closes)
                expected.append((*market, day, *map(math.log, price_ratios)))
    days_df = models.market_regime_clusters(spark, sample_dir, out_dir)
    assert_rows(days_df.drop("regime"), expected)
    assert_near_optimal_clusters(days_df.collect())
    assert spark.read.parquet(f"{out_dir}/model").count() == 4 * len(regimes.FEATURES)


def test_regime_clusters_on_heavy_tailed_data(spark):
    samples = np.random.default_rng(1).standard_t(2, (4_000, 2))
    points = [(x, abs(x) + abs(y)) for x, y in samples.tolist()]
    days_df = spark.createDataFrame(points, ["trend", "swing"])
    assert_near_optimal_clusters(
        days_df.withColumn("regime", regimes.fit_regimes(days_df).regime()).collect()
    )


@pytest.mark.parametrize(
    ("swings", "expected"),
    [
        ([0.1] * 3, [0] * 3),
        ([0.0, 0.0, 0.3, 0.1], [0, 0, 2, 1]),
        ([0.0, 1e-6, 2e-6, 9.0], [0, 1, 2, 3]),
    ],
)
def test_regime_count_equals_distinct_points_up_to_four(spark, swings, expected):
    days_df = spark.createDataFrame(
        [(0.5, swing) for swing in swings], ["trend", "swing"]
    )
    assert [
        row[0]
        for row in days_df.select(regimes.fit_regimes(days_df).regime()).collect()
    ] == expected
