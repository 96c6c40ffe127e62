"""Tests for run correlation and grouping when one market's runs span many tiles."""

from random import Random

import numpy as np
import pytest

from tests.helpers import DEFAULT_MARKET_KEY, assert_matches_sql, assert_rows, at
from tickloom.operators import similarity
from tickloom.operators.components import connected_components
from tickloom.plans import performance, performance_sql
from tickloom.sources.tables import read_table


@pytest.fixture
def crowded_dir(tables) -> str:
    """Write 40 runs on one market, each correlated with the previous; one has constant growth."""
    rng, candles = np.random.default_rng(0), []
    returns = rng.normal(0, 0.02, 40)
    for run_id in rng.permutation(40).tolist():
        returns = 0.85 * returns + 0.53 * rng.normal(0, 0.02, 40)
        closes = np.cumprod(1 + returns) if run_id else 1.5 ** np.arange(40)
        days = np.flatnonzero(rng.random(40) < 0.85).tolist()
        candles += [
            (run_id, at(days=day), None, None, None, closes[day]) for day in {0, *days}
        ]
    return tables.fill(
        result_runs=[
            (n, *DEFAULT_MARKET_KEY, 1440, "MACD", 0, 2.0, 1.0) for n in range(41)
        ],
        result_candles=candles,
        result_trades=[(n, 0, at(0), "buy", 1.0, 1.0) for n in range(40)],
    )


@pytest.mark.parametrize(
    ("compare", "sql"),
    [
        (similarity.run_correlations, performance_sql.RUN_CORRELATION),
        (similarity.redundant_groups, performance_sql.REDUNDANT_RUN_GROUPS),
    ],
    ids=["correlations", "groups"],
)
def test_small_tile_size_does_not_change_results(spark, crowded_dir, compare, sql):
    daily_returns = performance.run_daily_returns(spark, crowded_dir)
    result = compare(
        daily_returns, read_table(spark, crowded_dir, "result_runs"), tile_runs=3
    )
    assert_matches_sql(result, crowded_dir, sql)


def test_each_long_chain_forms_one_connected_component(spark):
    ids = Random(0).sample(range(-200, 200), 400)
    chains = [ids[:300], ids[300:398], ids[398:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (run_id, min(chain)) for chain in chains for run_id in sorted(chain)[1:]
    ]
    components = connected_components(
        spark.createDataFrame(edges, ["run_id", "group_id"])
    )
    assert_rows(components, expected)
