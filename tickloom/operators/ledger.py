"""Convert advice to trades and compute their returns at different transaction costs.

Every trade converts the entire holding, so the post-trade holding is a running product of one
factor per trade. This avoids a sequential loop and lets a long run be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnan,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
)

from tickloom.functions.numbers import percent_change
from tickloom.functions.partitions import lookup
from tickloom.functions.times import seconds_between
from tickloom.operators import folds
from tickloom.operators.requests import with_defaults
from tickloom.operators.series import Series
from tickloom.sources.schemas import RUN_KEYS
from tickloom.strategies import LONG, SHORT

BUY = "buy"
SELL = "sell"

# Enough bisection steps to reach the limit of double precision.
_BISECTION_ITERATIONS = 64


def run_series(df: DataFrame) -> Series:
    """Return a series keyed by run and ordered by ``start``."""
    return Series.measure(df, RUN_KEYS, "start")


def filter_priced_advice(advice_log: DataFrame) -> DataFrame:
    """Keep the advice rows with a positive, non-NaN close price.

    Deduplication is unnecessary: duplicates repeat the same advice, which never triggers a trade.
    """
    return advice_log.filter((col("close") > 0) & ~isnan("close"))


def signals(advice_log: DataFrame) -> DataFrame:
    """Return the rows with a valid price whose advice is exactly long or short."""
    return filter_priced_advice(advice_log).filter(col("advice").isin(LONG, SHORT))


def initial_accounts(runs: DataFrame, *setting_cols: str) -> DataFrame:
    """Return each run's initial holdings and ``keep``, the fraction retained after trade costs."""
    retention_rate = 1 - (col("fee") + col("slippage")) / 100
    holding_cols = ("asset0", "currency0")
    return with_defaults(runs).select(
        "run_id", *holding_cols, retention_rate.alias("keep"), *setting_cols
    )


def with_actions(
    advice: DataFrame, series: Series, state: Column | None = None
) -> DataFrame:
    """Add the ``action`` each row triggers, if any, and the previous action as ``action_before``.

    Only long or short advice that changes the position triggers a trade.
    """
    advised_action = when(col("advice") == LONG, BUY).when(col("advice") == SHORT, SELL)
    previous_action = folds.latest(advised_action).before().resume(state, "lastAction")
    with_previous = series.running(advice, action_before=previous_action)
    return with_previous.withColumn(
        "action", when(~advised_action.eqNullSafe(col("action_before")), advised_action)
    )


def position_changes(advice: DataFrame, series: Series) -> DataFrame:
    """Return the alternating buys and sells triggered by each run's advice, numbered from 0."""
    changes = with_actions(series.blocked(advice), series).filter(isnotnull("action"))
    numbered = series.running(changes, trades=folds.count())
    return select_trades(numbered.withColumn("trade_seq", col("trades") - 1))


def with_trades(
    advice: DataFrame,
    series: Series,
    state: Column | None = None,
    **extra_folds: folds.Fold
) -> DataFrame:
    """Add ``trade_seq``, ``action``, ``amount`` and ``balance`` to the rows that trigger a trade.

    ``advice`` must have ``close``, ``advice`` and the columns of :func:`initial_accounts`. Every row
    also gets ``trades``, the running trade count, and ``holding``: the asset held after a buy, or
    the currency held after a sell. ``state`` is a struct of those two fields and ``lastAction`` to
    resume from. ``extra_folds`` are additional running aggregates to compute in the same pass.
    """
    action, price = col("action"), col("close")
    factor = trade_factor(action, col("action_before"), price)
    holding = folds.product("_factor").resume(state, "holding")
    with_holdings = series.running(
        with_actions(series.blocked(advice), series, state).withColumn(
            "_factor", factor
        ),
        trades=folds.count(action.isNotNull()).resume(state, "trades"),
        holding=holding,
        _holding_before=holding.before(),
        **extra_folds,
    )
    with_sizes = with_holdings.withColumns(
        {
            "trade_seq": when(action.isNotNull(), col("trades") - 1),
            **trade_sizes(action, price, col("_holding_before"), col("holding")),
        }
    )
    return series.unblocked_like(advice, with_sizes.drop("_factor", "_holding_before"))


def trade_factor(action: Column, previous_action: Column, price: Column) -> Column:
    """Return a trade's multiplier on the holding, which is taken as 1 before a run's first trade."""
    retention_rate = col("keep")
    return when(
        action.isNotNull(),
        when(
            previous_action.isNull(),
            _holding_after_first_trade(action, price, retention_rate),
        )
        .when(action == BUY, retention_rate / price)
        .otherwise(retention_rate * price),
    )


def trade_sizes(
    action: Column, price: Column, holding_before: Column, holding_after: Column
) -> dict[str, Column]:
    """Return expressions for a trade's asset ``amount`` and its resulting ``balance``."""
    return {
        "amount": when(action == BUY, holding_after).when(
            action == SELL, coalesce(holding_before, "asset0")
        ),
        "balance": when(action == BUY, holding_after * price).when(
            action == SELL, holding_after
        ),
    }


def holds_asset() -> Column:
    """Return whether a :func:`with_trades` row holds the asset; null before the first trade."""
    return coalesce("action", "action_before") == BUY


def select_trades(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to the rows with an action and select the trade columns."""
    return df.filter(isnotnull("action")).select(
        "run_id",
        "trade_seq",
        col("start").alias("date"),
        "action",
        col("close").alias("price"),
        *extra_cols,
    )


def build_trade_ledger(advice: DataFrame, runs: DataFrame, series: Series) -> DataFrame:
    """Return each run's trades with ``amount`` and ``balance``, net of fees and slippage."""
    advice_with_trades = with_trades(
        lookup(advice, initial_accounts(runs), RUN_KEYS), series
    )
    return select_trades(advice_with_trades, "amount", "balance")


def pair_trades(trades: DataFrame) -> DataFrame:
    """Build round trips from alternating trades by pairing each buy with the next sell."""
    is_buy = col("action") == BUY
    buy_seq = col("trade_seq") - when(is_buy, 0).otherwise(1)
    return (
        trades.groupBy("run_id", buy_seq.alias("buy_seq"))
        .agg(
            F.max(when(is_buy, col("date"))).alias("entryAt"),
            F.max(when(~is_buy, col("date"))).alias("exitAt"),
            F.max(when(is_buy, col("balance"))).alias("entryBalance"),
            F.max(when(~is_buy, col("balance"))).alias("exitBalance"),
        )
        .dropna(subset=["entryAt", "exitAt"])
        .drop("buy_seq")
        .withColumns(
            {
                "duration": seconds_between("entryAt", "exitAt"),
                "pnl": col("exitBalance") - col("entryBalance"),
                "return_pct": percent_change("entryBalance", "exitBalance"),
            }
        )
    )


def growth_by_cost(
    advice: DataFrame, runs: DataFrame, series: Series, costs: Sequence[float]
) -> DataFrame:
    """Compute each run's final ``balance`` and ``growth`` at each cost, given in percent per trade."""
    return (
        _summarize_trading(advice, runs, series)
        .withColumn("cost", explode(lit([float(cost) for cost in costs])))
        .withColumn("balance", _final_balance(col("cost")))
        .select("run_id", "cost", "trades", "startBalance", "balance")
        .withColumn("growth", try_divide("balance", "startBalance"))
    )


def breakeven_costs(
    advice: DataFrame, runs: DataFrame, series: Series, max_cost: float = 10.0
) -> DataFrame:
    """Find each run's break-even ``cost`` per trade by bisection.

    ``status`` is ``never`` for a run that makes no profit even at zero cost, and ``always`` for one
    that still breaks even or better at ``max_cost``.
    """

    def growth_at(cost: Column) -> Column:
        return _final_balance(cost) / col("startBalance")

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + max_cost * F.pow(0.5, iteration)
        return when(growth_at(midpoint) >= 1, midpoint).otherwise(lower_bound)

    status = (
        when(col("free_growth") <= 1 + 1e-9, "never")
        .when(growth_at(lit(max_cost)) >= 1, "always")
        .otherwise("found")
    )
    breakeven_cost = aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisect_step
    )
    is_funded = (least("asset0", "currency0") >= 0) & (col("startBalance") > 0)
    return (
        _summarize_trading(advice, runs, series)
        .filter((col("trades") > 0) & is_funded)
        .withColumn("free_growth", growth_at(lit(0.0)))
        .withColumn("status", status)
        .withColumn("cost", when(col("status") == "found", breakeven_cost))
        .select("run_id", "trades", "free_growth", "status", "cost")
    )


def _holding_after_first_trade(
    action: Column, price: Column, retention_rate: Column
) -> Column:
    """Return the holding after a run's first trade: its proceeds plus the initial holding."""
    asset = col("asset0")
    currency = col("currency0")
    after_buy = asset + currency * retention_rate / price
    after_sell = currency + asset * price * retention_rate
    return when(action == BUY, after_buy).otherwise(after_sell)


def _summarize_trading(advice: DataFrame, runs: DataFrame, series: Series) -> DataFrame:
    """Aggregate to one row per run with every input to its final balance except the cost."""
    action, close = col("action"), col("close")
    traded_at = when(action.isNotNull(), col("start"))
    log_rate = when(action == BUY, -log(close)).when(action == SELL, log(close))
    return (
        with_actions(advice, series)
        .groupBy("run_id")
        .agg(
            count(action).alias("trades"),
            min_by(close, "start").alias("first_close"),
            max_by(close, "start").alias("last_close"),
            min_by(close, traded_at).alias("first_price"),
            min_by(action == BUY, traded_at).alias("first_buys"),
            max_by(action == BUY, traded_at).alias("last_buys"),
            F.sum(when(isnotnull("action_before"), log_rate)).alias("later_log_rates"),
        )
        .join(initial_accounts(runs), "run_id")
        .withColumn(
            "startBalance", col("asset0") * col("first_close") + col("currency0")
        )
    )


def _final_balance(cost: Column) -> Column:
    retention_rate = 1 - cost / 100
    first_action = when(col("first_buys"), BUY).otherwise(SELL)
    subsequent_factor = exp(
        col("later_log_rates") + (col("trades") - 1) * log(retention_rate)
    )
    balance = (
        _holding_after_first_trade(first_action, col("first_price"), retention_rate)
        * when(col("trades") > 1, subsequent_factor).otherwise(1.0)
        * when(col("last_buys"), col("last_close")).otherwise(1.0)
    )
    return when(col("trades") > 0, balance).otherwise(col("startBalance"))
