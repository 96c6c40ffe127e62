"""Trade simulation on an advice stream, with each run's holdings in Spark's keyed state store.

The rules match :mod:`tickloom.operators.ledger`: every switch between long and short converts the
entire holding, so the holdings after a batch's trades are a single cumulative product.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, try_divide, when

from tickloom.functions.numbers import change
from tickloom.operators.ledger import BUY, SELL
from tickloom.sources.schemas import RUN_KEYS
from tickloom.strategies import LONG, SHORT
from tickloom.streaming.state import (
    ColumnArrays,
    StateUpdateFn,
    apply_ordered_with_state,
)

# ``side`` is 1 after a buy, -1 after a sell and 0 before the first trade.
_ACCOUNT_STATE_SCHEMA = (
    "trades bigint, side bigint, asset_held double, currency_held double"
)
_OUTPUT_SCHEMA = f"start timestamp_ntz, close double, is_trade boolean, amount double, {_ACCOUNT_STATE_SCHEMA}"


def compute_position_updates(advice_df: DataFrame) -> DataFrame:
    """Return the rows that trigger a trade, plus each run's last row per batch (``is_last``).

    ``advice_df`` must have the columns of ``ledger.initial_accounts``. Each output row includes
    the account state after that row.
    """

    def update_state(
        _: dict, batch: ColumnArrays, account: dict
    ) -> Iterator[ColumnArrays]:
        result = _apply_trades(batch, account)
        trade_times = np.r_[
            account.get("last_trade_at", 0), batch["start"][result["is_trade"]]
        ]
        account["last_trade_at"] = trade_times[-1]
        result["last_trade_at"] = trade_times[np.cumsum(result["is_trade"])]
        result["is_last"] = batch["start"] == batch["start"][-1]
        should_emit = result["is_trade"] | result["is_last"]
        yield {name: column[should_emit] for name, column in result.items()}

    output_fields = "last_trade_at timestamp_ntz, is_last boolean"
    updates_df = _follow(advice_df, update_state, output_fields, "last_trade_at bigint")
    return updates_df.withColumn(
        "last_trade_at", when(col("trades") > 0, col("last_trade_at"))
    )


def compute_running_balances(advice_df: DataFrame) -> DataFrame:
    """Return each live advice row with its trade, ``currentBalance`` and ``stratDrawdown``.

    The initial holdings are valued at the first close that has advice. That price is unknown during
    the warm-up, so rows without advice have a null balance and drawdown.

    A run may begin with rows where ``is_live`` is false. They are too old to trade on, but a
    strategy that tracks its position will not repeat their signals. The first live row therefore
    inherits their final position, unless it has a long or short signal of its own.
    """

    def update_state(
        _: dict, batch: ColumnArrays, account: dict
    ) -> Iterator[ColumnArrays]:
        batch = _select_live_rows(batch, account)
        if not len(batch["start"]):
            return
        advised_closes = batch["close"][np.not_equal(batch["advice"], None)]
        if account.get("start_balance") is None and len(advised_closes):
            account["start_balance"] = (
                batch["asset0"][0] * advised_closes[0] + batch["currency0"][0]
            )
        start_balance = account.get("start_balance") or 0.0
        result = _apply_trades(batch, account)
        equity = result["asset_held"] * batch["close"] + result["currency_held"]
        growth = np.where(result["trades"] > 0, equity / (start_balance or 1.0), 1.0)
        peaks = np.maximum.accumulate(np.r_[account.get("peak", -np.inf), growth])
        account["peak"] = peaks[-1]
        yield result | {
            "advice": batch["advice"],
            "start_balance": start_balance,
            "peak": peaks[1:],
        }

    equity_fields = "start_balance double, peak double"
    balance = when(col("trades") > 0, col("worth")).otherwise(col("start_balance"))
    growth = try_divide("currentBalance", "start_balance")
    output_fields = f"advice string, {equity_fields}"
    state_fields = f"{equity_fields}, owed_side bigint"
    return (
        _follow(
            advice_df, update_state, output_fields, state_fields, "advice", "is_live"
        )
        .withColumn("currentBalance", when(isnotnull("advice"), balance))
        .withColumn("stratDrawdown", change("peak", growth))
    )


def _follow(
    advice_df: DataFrame,
    step: StateUpdateFn,
    output_fields: str,
    state_fields: str,
    *extra_cols: str,
) -> DataFrame:
    """Apply a stateful ``step`` that emits :func:`_apply_trades` rows, then add ledger columns."""

    def if_traded(value: Column) -> Column:
        return when(col("is_trade"), value)

    side = when(col("advice") == LONG, 1).when(col("advice") == SHORT, -1).otherwise(0)
    input_df = advice_df.select(
        "run_id",
        "start",
        "close",
        side.alias("side"),
        "asset0",
        "currency0",
        "keep",
        *extra_cols,
    )
    last_action = when(col("side") > 0, BUY).when(col("side") < 0, SELL)
    equity = col("asset_held") * col("close") + col("currency_held")
    output_fields = f"{_OUTPUT_SCHEMA}, {output_fields}"
    state_fields = f"{_ACCOUNT_STATE_SCHEMA}, {state_fields}"
    result_df = apply_ordered_with_state(
        input_df, RUN_KEYS, ["start"], step, output_fields, state_fields, pooled=True
    )
    return result_df.withColumns(
        {
            "lastAction": last_action,
            "worth": equity,
            "trade_seq": if_traded(col("trades") - 1),
            "action": if_traded(last_action),
            "amount": if_traded(col("amount")),
            "balance": if_traded(equity),
        }
    )


def _select_live_rows(batch: ColumnArrays, account: dict) -> ColumnArrays:
    """Return the live rows, carrying the last non-live signal forward to the first live row."""
    is_live = batch["is_live"]
    historical_sides = batch["side"][~is_live & (batch["side"] != 0)]
    if len(historical_sides):
        account["owed_side"] = historical_sides[-1]
    live_rows = {name: column[is_live] for name, column in batch.items()}
    if is_live.any():
        pending_side = account.pop("owed_side", 0)
        live_rows["side"][0] = live_rows["side"][0] or pending_side
    return live_rows


def _apply_trades(batch: ColumnArrays, account: dict) -> ColumnArrays:
    """Return the account state after each row, and update ``account`` in place to the last one."""
    fee_multiplier = batch["keep"][0]
    side = account.get("side", 0)
    asset = account.get("asset_held", batch["asset0"][0])
    currency = account.get("currency_held", batch["currency0"][0])

    is_trade = batch["side"] != 0
    is_trade[is_trade] = np.diff(batch["side"][is_trade], prepend=side) != 0
    is_buy = batch["side"][is_trade] > 0
    prices = batch["close"][is_trade]
    factors = np.where(is_buy, fee_multiplier / prices, fee_multiplier * prices)
    factors[:1] = np.where(
        is_buy, asset + currency * factors, currency + asset * factors
    )[:1]
    holdings = np.cumprod(factors)

    assets = np.r_[asset, np.where(is_buy, holdings, 0.0)]
    trade_counts = np.cumsum(is_trade)
    states = {
        "trades": account.get("trades", 0) + trade_counts,
        "side": np.r_[side, np.where(is_buy, 1, -1)][trade_counts],
        "asset_held": assets[trade_counts],
        "currency_held": np.r_[currency, np.where(is_buy, 0.0, holdings)][trade_counts],
    }
    account.update({name: column[-1] for name, column in states.items()})
    amounts = np.where(
        states["side"] > 0, assets[trade_counts], assets[trade_counts - 1]
    )
    passthrough = {"start": batch["start"], "close": batch["close"]}
    return passthrough | states | {"is_trade": is_trade, "amount": amounts}
