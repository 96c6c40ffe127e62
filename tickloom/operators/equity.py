"""The joint frame: a run's candles with its trades, balance, relative performance and drawdowns.

Events join to candles on an exact match with the candle start time. Multiple matches duplicate the
candle row, and unmatched events are dropped; :func:`find_unmatched_trades` lists such trades.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    flatten,
    isnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.numbers import change
from tickloom.functions.partitions import lookup
from tickloom.functions.times import timestamp_literal, seconds_between
from tickloom.operators import folds
from tickloom.operators.ledger import BUY, SELL
from tickloom.operators.ranking import last_n_per_group
from tickloom.operators.series import Series
from tickloom.sources.archive import Archive
from tickloom.sources.schemas import RUN_KEYS
from tickloom.sources.scratch import materialize

CANDLE_KEY = ["run_id", "start"]
CURVE_COLUMNS = (
    "currentBalance",
    "marketP",
    "stratP",
    "marketDrawdown",
    "stratDrawdown",
)
EVENT_COLUMNS = (
    "trade_seq",
    "action",
    "amount",
    "balance",
    "entryBalance",
    "exitBalance",
)
DERIVED_COLUMNS = (
    "lastAction",
    "lastAmount",
    "lastBalance",
    "profit",
    "currentBalance",
    "marketP",
    "stratP",
    "marketMax",
    "stratMax",
    "marketDrawdown",
    "stratDrawdown",
    "date",
)

# State saved from a run's last row so that its equity curve can be extended incrementally.
STATE_SCHEMA = """
    run_id bigint, row_no bigint, start timestamp_ntz, close double, startPrice double,
    lastAction string, lastAmount double, lastBalance double, market_peak double,
    strat_peak double"""


def attach_trades(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Left-join trades to candles on run and candle start time."""
    return candles.join(trades.withColumnRenamed("date", "start"), CANDLE_KEY, "left")


def attach_indicators(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left-join indicator values on run and candle start time."""
    return df.join(indicators.withColumnRenamed("date", "start"), CANDLE_KEY, "left")


def attach_roundtrips(df: DataFrame, roundtrips: DataFrame) -> DataFrame:
    """Add ``entryBalance`` to round-trip entry rows, and ``exitBalance`` and ``entry_at`` to exits."""
    entries = roundtrips.select(
        "run_id",
        col("entry_at").alias("start"),
        col("entry_balance").alias("entryBalance"),
    )
    exits = roundtrips.select(
        "run_id",
        col("exit_at").alias("start"),
        col("exit_balance").alias("exitBalance"),
        "entry_at",
    )
    return df.join(entries, CANDLE_KEY, "left").join(exits, CANDLE_KEY, "left")


def attach_runs(df: DataFrame, runs: DataFrame, *setting_cols: str) -> DataFrame:
    """Inner-join to ``runs``, adding ``start_balance`` and the given setting columns."""
    return lookup(df, runs.select("run_id", "start_balance", *setting_cols), RUN_KEYS)


def archive_series(archive: Archive) -> Series:
    """Return the per-run series that orders archived candles joined with their trades."""
    return Series.measure(archive.candles, RUN_KEYS, "start").ordered_by(
        "start", "trade_seq"
    )


def price_folds(state: Column | None = None) -> dict[str, folds.Fold]:
    """Return folds for the row number, the run's first close and the previous close.

    Here and below, a ``state`` column is a ``STATE_SCHEMA`` struct from which to resume a run.
    """
    return {
        "row_no": folds.count().resume(state, "row_no"),
        "startPrice": folds.first("close").resume(state, "startPrice"),
        "previous_close": folds.previous("close").resume(state, "close"),
    }


def trade_folds(state: Column | None = None) -> dict[str, folds.Fold]:
    """Return folds that forward-fill the last trade's action, amount and balance.

    Fields are filled independently, so a trade with a null amount inherits the previous amount.
    """
    source_cols = {
        "lastAction": "action",
        "lastAmount": "amount",
        "lastBalance": "balance",
    }
    return {
        name: folds.latest(field).resume(state, name)
        for name, field in source_cols.items()
    }


def with_current_balance(
    df: DataFrame,
    series: Series,
    state: Column | None = None,
    **extra_folds: folds.Fold,
) -> DataFrame:
    """Add the price and trade folds, any ``extra_folds``, and the holding's ``currentBalance``."""
    current_balance = _holding_value(
        col("lastAction"), col("lastBalance"), col("lastAmount") * col("close")
    )
    positions = series.running(
        df, **price_folds(state), **trade_folds(state), **extra_folds
    )
    return positions.withColumn("currentBalance", current_balance)


def position_profit(short_ratio: Column | float) -> Column:
    """Return the position's per-row profit as a fraction of the start price.

    ``short_ratio`` is the fraction of the budget held short throughout. A row with a trade uses
    the post-trade position.
    """
    price_change = try_divide(col("close") - col("previous_close"), "startPrice")
    return (
        when(col("lastAction") == BUY, price_change * (1 - short_ratio))
        .when(col("lastAction") == SELL, 0.0 - price_change * short_ratio)
        .otherwise(0.0)
    )


def with_performance(
    df: DataFrame,
    series: Series,
    short_ratio: Column | float = 0.0,
    state: Column | None = None,
    **extra_folds: folds.Fold,
) -> DataFrame:
    """Add profit, relative performance and drawdowns to rows with price folds and a balance."""
    market_growth = try_divide("close", "startPrice")
    strategy_growth = try_divide("currentBalance", "start_balance")
    with_peaks = series.running(
        df,
        market_peak=folds.highest(market_growth).resume(state, "market_peak"),
        strat_peak=folds.highest(strategy_growth).resume(state, "strat_peak"),
        **extra_folds,
    )
    return with_peaks.withColumns(
        {
            "profit": position_profit(short_ratio),
            "marketP": market_growth,
            "stratP": strategy_growth,
            "marketMax": when(market_growth.isNotNull(), col("market_peak")),
            "stratMax": when(strategy_growth.isNotNull(), col("strat_peak")),
            "marketDrawdown": change("market_peak", market_growth),
            "stratDrawdown": change("strat_peak", strategy_growth),
            "date": col("start"),
        }
    )


def equity_curve(
    df: DataFrame,
    series: Series,
    short_ratio: float = 0.0,
    state: Column | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the ``DERIVED_COLUMNS`` to candles joined with their trades and ``start_balance``.

    Long runs need an extra scan for :func:`block_initial_states`. To make that scan cheaper, pass
    the same rows without the pass-through columns as ``outline``.
    """
    df = series.blocked(df)
    block_series = series.within_blocks()
    if series.long is not None:
        long_runs = (df if outline is None else series.blocked(outline)).filter(
            series.long
        )
        df = df.join(
            materialize(block_initial_states(long_runs, series, state)),
            [*block_series.keys],
            "left",
        )
        state = col("opening") if state is None else coalesce("opening", state)
    balances = with_current_balance(df, block_series, state)
    return with_performance(balances, block_series, short_ratio, state).drop(
        series.block, "opening"
    )


def block_initial_states(
    df: DataFrame, series: Series, state: Column | None = None
) -> DataFrame:
    """Compute each block's initial state, the ``STATE_SCHEMA`` struct ``opening``, from summaries.

    A block's peak balance depends on the trade fields inherited from earlier blocks. Among rows
    that inherit the same fields, the balance is monotonic in one known value, so a block summary
    only needs the minimum and maximum (``extremes``) of each such group. These are converted to
    balances once the inherited fields are known.
    """
    block_series = series.within_blocks()
    cross_block_series = series.across_blocks()
    group_cols = [*block_series.keys, "start_balance"]
    if state is not None:
        df, state = df.withColumn("saved", state), col("saved")
        group_cols.append("saved")

    row_state = struct("row_no", "start", "close", *trade_folds())
    metrics = {"close": col("close"), "in_currency": col("lastBalance")}
    metrics["in_asset"] = col("lastAmount") * col("close")
    is_sold = (col("lastAction") == SELL).alias("sold")
    extremes = (
        struct(
            first(is_sold).alias("sold"),
            *(agg_fn(metric).alias(name) for name, metric in metrics.items()),
        )
        for agg_fn in (F.min, F.max)
    )
    summaries = (
        block_series.running(
            df, row_no=folds.count(), opens_at=folds.first("close"), **trade_folds()
        )
        .groupBy(
            *group_cols,
            "opens_at",
            is_sold,
            *map(isnull, ("close", "lastAmount", "lastBalance")),
        )
        .agg(F.max(row_state).alias("closing"), array(*extremes).alias("extremes"))
        .groupBy(*group_cols, "opens_at")
        .agg(F.max("closing").alias("last"), collect_list("extremes").alias("extremes"))
    )

    with_prior_state = cross_block_series.running(
        summaries,
        row_no=folds.total("last.row_no").before().resume(state, "row_no"),
        startPrice=folds.first("opens_at").resume(state, "startPrice"),
        **{
            name: folds.previous(f"last.{name}").resume(state, name)
            for name in ("start", "close")
        },
        **{
            name: folds.latest(f"last.{name}").before().resume(state, name)
            for name in trade_folds()
        },
    )

    def market_growth(row: Column) -> Column:
        return try_divide(row["close"], "startPrice")

    def strategy_growth(row: Column) -> Column:
        action = when(row["sold"], SELL).when(row["sold"].isNull(), col("lastAction"))
        asset_value = coalesce(row["in_asset"], col("lastAmount") * row["close"])
        balance = _holding_value(
            action, coalesce(row["in_currency"], "lastBalance"), asset_value
        )
        return try_divide(balance, "start_balance")

    peak_folds = {}
    for name, growth_fn in (
        ("market_peak", market_growth),
        ("strat_peak", strategy_growth),
    ):
        block_peak = array_max(transform(flatten("extremes"), growth_fn))
        peak_folds[name] = folds.highest(block_peak).before().resume(state, name)
    initial_states = cross_block_series.running(with_prior_state, **peak_folds)
    state_fields = StructType.fromDDL(STATE_SCHEMA).names
    return initial_states.select(
        *block_series.keys, struct(state_fields).alias("opening")
    )


def candles_with_trades(archive: Archive) -> DataFrame:
    """Deduplicate the archive's candles and trades, then join them."""
    deduplicated = archive.distinct()
    return attach_trades(deduplicated.candles, deduplicated.trades)


def archived_balances(archive: Archive) -> DataFrame:
    """Return every candle of the archived runs with its ``row_no`` and ``currentBalance``."""
    return with_current_balance(
        attach_runs(candles_with_trades(archive), archive.runs), archive_series(archive)
    )


def archived_frame(archive: Archive, short_ratio: float = 0.0) -> DataFrame:
    """Build the archived runs' joint frame, with trades and round trips but no indicators."""
    return _build_joint_frame(archive, short_ratio)


def archived_frame_with_indicators(
    archive: Archive, short_ratio: float = 0.0
) -> DataFrame:
    """Build :func:`archived_frame` with each candle's indicator values in an ``indicators`` map."""
    return _build_joint_frame(archive, short_ratio, archive.indicators)


def in_date_range(first_day: date, last_day: date) -> Column:
    """Return a predicate for rows from ``first_day`` through the end of ``last_day``."""
    return (
        col("start") >= timestamp_literal(first_day.isoformat())
    ) & on_or_before_day(last_day)


def on_or_before_day(last_day: date) -> Column:
    """Return a predicate for rows up to the end of ``last_day``."""
    return col("start") < timestamp_literal((last_day + timedelta(days=1)).isoformat())


def extend_curves(batch: Archive, state: DataFrame) -> DataFrame:
    """Compute equity curve rows for candles newer than each run's saved ``state``."""
    saved_state = state.select("run_id", struct("*").alias("state"))
    df = lookup(
        attach_runs(candles_with_trades(batch), batch.runs),
        saved_state,
        RUN_KEYS,
        "left",
    )
    new_rows = df.filter(isnull("state") | (col("start") > col("state.start")))
    curve = equity_curve(new_rows, archive_series(batch), state=col("state"))
    return curve.select(*state.columns, *CURVE_COLUMNS)


def compute_final_state(state: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each run's latest state after applying the new rows from :func:`extend_curves`."""
    return last_n_per_group(
        state.unionByName(curves.select(*state.columns)), RUN_KEYS, "row_no"
    )


def profit_by_short_ratio(
    archive: Archive, short_ratios: tuple[float, ...]
) -> DataFrame:
    """Compute each row's ``profit`` and ``cumulative_profit`` for each short ratio.

    Profit is linear in the ratio, so two running totals are enough for any number of ratios.
    """
    series = archive_series(archive)
    df = series.settled(candles_with_trades(archive))
    totals = series.running(
        series.running(df, **price_folds(), **trade_folds()),
        all_long=folds.total(coalesce(position_profit(0.0), lit(0.0))),
        all_short=folds.total(coalesce(position_profit(1.0), lit(0.0))),
    )
    ratio = col("short_ratio")
    return totals.withColumn("short_ratio", explode(lit(list(short_ratios)))).select(
        "run_id",
        "short_ratio",
        "row_no",
        "start",
        "lastAction",
        position_profit(ratio).alias("profit"),
        (col("all_long") * (1 - ratio) + col("all_short") * ratio).alias(
            "cumulative_profit"
        ),
    )


def drawdown_episodes(archive: Archive) -> DataFrame:
    """Find each period spent below the peak balance, for runs with a positive start balance.

    All rows of an episode, including its recovery row, share the same preceding peak row, so that
    row serves as the grouping key.
    """
    series = archive_series(archive)
    funded_runs = archive.runs.filter(col("start_balance") > 0)
    balances = with_current_balance(
        series.settled(attach_runs(candles_with_trades(archive), funded_runs)), series
    )
    peak = folds.highest(struct("currentBalance", "row_no", "start")).before()
    in_drawdown = col("currentBalance") < col("peak.currentBalance")
    follows_drawdown = col("row_no") > col("peak.row_no") + 1
    episodes = (
        series.running(balances, peak=peak)
        .filter(in_drawdown | follows_drawdown)
        .groupBy("run_id", col("peak.row_no").alias("peak_row"))
        .agg(
            count_if(in_drawdown).alias("length"),
            F.max("peak.start").alias("peak_at"),
            F.min(struct("currentBalance", "start"))["start"].alias("trough_at"),
            F.max(when(~in_drawdown, col("start"))).alias("recovered_at"),
            change(F.max("peak.currentBalance"), F.min("currentBalance")).alias(
                "depth"
            ),
        )
    )
    numbered = series.ordered_by("peak_at", "peak_row").running(
        episodes, episode_no=folds.count()
    )
    return numbered.select(
        "run_id",
        "episode_no",
        "length",
        "peak_at",
        "trough_at",
        "recovered_at",
        "depth",
    )


def find_unmatched_trades(archive: Archive) -> DataFrame:
    """Return trades that match no candle start, each with the latest preceding candle."""
    series = archive_series(archive)
    trades = archive.distinct().trades.select(
        "run_id", col("date").alias("start"), "trade_seq", "action"
    )
    candles = archive.candles.select("run_id", "start", "close")
    # Candles have a null trade_seq, so they sort before trades with the same timestamp.
    is_candle = isnull("trade_seq")
    timeline = series.running(
        candles.unionByName(trades, allowMissingColumns=True),
        candle=folds.latest(when(is_candle, struct("start", "close"))),
    )
    return timeline.filter(~col("start").eqNullSafe(col("candle.start"))).select(
        "run_id",
        "trade_seq",
        col("start").alias("date"),
        "action",
        col("candle.start").alias("candle_start"),
        "candle.close",
        seconds_between("candle.start", "start").alias("offset_seconds"),
    )


def _holding_value(
    action: Column, currency_value: Column, asset_value: Column
) -> Column:
    """Return the holding's value after the last ``action``, falling back to the start balance."""
    return coalesce(
        when(action == SELL, currency_value).otherwise(asset_value), "start_balance"
    )


def _build_joint_frame(
    archive: Archive, short_ratio: float, indicators: DataFrame | None = None
) -> DataFrame:
    def attach_roundtrips_and_runs(df: DataFrame) -> DataFrame:
        return attach_runs(
            attach_roundtrips(df, archive.distinct().roundtrips), archive.runs
        )

    candle_trades = candles_with_trades(archive)
    df = (
        candle_trades
        if indicators is None
        else attach_indicators(candle_trades, indicators)
    )
    series = archive_series(archive).ordered_by("start", "trade_seq", "entry_at")
    return equity_curve(
        attach_roundtrips_and_runs(df),
        series,
        short_ratio,
        outline=attach_roundtrips_and_runs(candle_trades),
    )
