"""Per-run and monthly performance reports, built from rows with ``row_no`` and ``currentBalance``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.functions.numbers import change, percent_change
from tickloom.functions.times import (
    SECONDS_PER_DAY,
    to_calendar_day,
    month_end,
    seconds_between,
)
from tickloom.operators import folds
from tickloom.operators.equity import (
    archive_series,
    attach_runs,
    attach_trades,
    with_current_balance,
)
from tickloom.sources.archive import Archive

SECONDS_PER_YEAR = 365.2425 * SECONDS_PER_DAY

# Performance report columns, in the order users expect.
REPORT_COLUMNS = (
    "startTime",
    "endTime",
    "timespan",
    "market",
    "balance",
    "profit",
    "relativeProfit",
    "yearlyProfit",
    "relativeYearlyProfit",
    "startPrice",
    "report_start_price",
    "endPrice",
    "trades",
    "startBalance",
    "exposure",
    "sharpe",
    "downside",
    "alpha",
)


def monthly_profits(df: DataFrame) -> DataFrame:
    """Compute the first and last balance and close, and their returns, per run and month.

    Each month is measured from its own first row, so a change across a month boundary is counted
    in neither month.
    """

    def monthly_return(name: str) -> Column:
        return try_divide(col(f"l{name}") - col(f"f{name}"), f"f{name}")

    value_columns = ("currentBalance", "close")
    return (
        df.groupBy("run_id", month_end("start").alias("month_end"))
        .agg(
            *[min_by(name, "row_no").alias(f"f{name}") for name in value_columns],
            *[max_by(name, "row_no").alias(f"l{name}") for name in value_columns],
        )
        .withColumns(
            {
                "marketProfit": monthly_return("close"),
                "stratProfit": monthly_return("currentBalance"),
            }
        )
    )


def daily_returns(df: DataFrame) -> DataFrame:
    """Compute the closing balance and price, and their day-over-day returns, per run and day."""
    day_window = Window.partitionBy("run_id").orderBy("day")
    is_consecutive_day = datediff("day", lag("day").over(day_window)) == 1

    def daily_return(name: str) -> Column:
        return when(is_consecutive_day, change(lag(name).over(day_window), name))

    return (
        df.filter(col("close") > 0)
        .groupBy("run_id", to_calendar_day("start").alias("day"))
        .agg(
            max_by("currentBalance", "row_no").alias("balance"),
            max_by("close", "row_no").alias("close"),
        )
        .withColumns(
            {
                "strat_return": daily_return("balance"),
                "market_return": daily_return("close"),
            }
        )
    )


def first_value_after_warmup(value: str, is_warmed_up: Column) -> Column:
    """Aggregate to a run's first ``value`` after warm-up, falling back to its first overall."""
    first_after_warmup = min_by(value, when(is_warmed_up, col("start")))
    return when(bool_or(is_warmed_up), first_after_warmup).otherwise(
        min_by(value, "start")
    )


def market_report(
    df: DataFrame, is_warmed_up: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each run's post-warm-up period, the market return over it, and any ``extra_aggs``.

    ``report_start_price`` is the first close of that period; ``startPrice`` is the first of the run.
    """
    return (
        df.groupBy("run_id")
        .agg(
            first_value_after_warmup("start", is_warmed_up).alias("startTime"),
            F.max("start").alias("endTime"),
            seconds_between(
                first_value_after_warmup("start", is_warmed_up), F.max("start")
            ).alias("timespan"),
            min_by("close", "start").alias("startPrice"),
            first_value_after_warmup("close", is_warmed_up).alias("report_start_price"),
            max_by("close", "start").alias("endPrice"),
            *extra_aggs,
        )
        .withColumn("market", percent_change("report_start_price", "endPrice"))
    )


def profit_report(
    df: DataFrame,
    is_warmed_up: Column,
    *extra_aggs: Column,
    trades: Column | None = None,
) -> DataFrame:
    """Extend :func:`market_report` with absolute, relative, annualized and excess profit.

    ``alpha`` mixes units for compatibility with existing trading reports: it subtracts the market's
    percentage return from the absolute profit. ``excess_return`` uses percentages for both. If
    ``df`` does not contain every ``action``, pass an aggregate for the trade count as ``trades``.
    """
    profit = col("balance") - col("startBalance")
    relative_profit = 100 * try_divide(profit, "startBalance")
    years = col("timespan") / SECONDS_PER_YEAR
    return market_report(
        df,
        is_warmed_up,
        F.max("start_balance").alias("startBalance"),
        max_by("currentBalance", "row_no").alias("balance"),
        (count("action") if trades is None else trades).alias("trades"),
        *extra_aggs,
    ).withColumns(
        {
            "profit": profit,
            "relativeProfit": relative_profit,
            "yearlyProfit": try_divide(profit, years),
            "relativeYearlyProfit": try_divide(relative_profit, years),
            "alpha": profit - col("market"),
            "excess_return": relative_profit - col("market"),
        }
    )


def with_risk_metrics(
    report: DataFrame, trips: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``roundtrips``, ``exposure``, ``sharpe`` and ``downside`` to a :func:`profit_report`."""
    trip_return = percent_change("entry_balance", "exit_balance")
    loss = when(trip_return < 0, trip_return).when(trip_return >= 0, 0.0)
    duration = (col("exit_at") - col("entry_at")).cast("decimal(20, 6)")
    trip_stats = trips.groupBy("run_id").agg(
        count("*").alias("roundtrips"),
        F.sum(duration).cast("double").alias("seconds_exposed"),
        stddev_pop(trip_return).alias("deviation"),
        (0.0 - sqrt(avg(loss * loss))).alias("downside"),
    )
    risk_premium = col("relativeYearlyProfit") - col("risk_free_return")
    return (
        report.join(trip_stats, "run_id", "left")
        .join(runs.select("run_id", "risk_free_return"), "run_id")
        .fillna(0, ["roundtrips", "seconds_exposed"])
        .select(
            *report.columns,
            "roundtrips",
            try_divide("seconds_exposed", "timespan").alias("exposure"),
            try_divide(risk_premium, "deviation").alias("sharpe"),
            "downside",
        )
    )


def archived_market_report(archive: Archive) -> DataFrame:
    """Build the :func:`market_report` for archived runs. Their trades are not required."""
    candles = attach_runs(archive.distinct().candles, archive.runs, "history_size")
    series = archive_series(archive).ordered_by("start")
    return market_report(
        series.running(candles, candle_no=folds.count()), _is_warmed_up()
    )


def archived_profit_report(archive: Archive, with_drawdown: bool = False) -> DataFrame:
    """Build the :func:`profit_report` for archived runs, optionally with ``max_drawdown``."""
    deduped = archive.distinct()
    series = archive_series(archive)
    timestamp_window = Window.partitionBy("run_id", "date").orderBy("trade_seq")
    trades = deduped.trades.withColumn(
        "repeats_candle", row_number().over(timestamp_window) > 1
    )
    df = attach_runs(
        attach_trades(deduped.candles, trades), archive.runs, "history_size"
    )
    is_new_candle = ~coalesce("repeats_candle", lit(False))
    df = with_current_balance(
        series.blocked(df), series, candle_no=folds.count(is_new_candle)
    )
    if not with_drawdown:
        return profit_report(df, _is_warmed_up())
    relative_balance = try_divide("currentBalance", "start_balance")
    max_drawdown = F.min(change("peak", relative_balance)).alias("max_drawdown")
    with_peak = series.running(df, peak=folds.highest(relative_balance))
    return profit_report(with_peak, _is_warmed_up(), max_drawdown)


def _is_warmed_up() -> Column:
    return col("candle_no") >= col("history_size")
