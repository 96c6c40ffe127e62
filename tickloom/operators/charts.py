"""Build the data points for the four backtest chart panels, for use with any plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
)

from tickloom.functions.numbers import percent_label

# Panel titles, from top to bottom.
MARKET_PANEL = "market"
MONTHLY_PANEL = "Profit per month"
RELATIVE_PANEL = "relative profit"
DRAWDOWN_PANEL = "drawdown"


def trade_markers(joint_frame: DataFrame) -> DataFrame:
    """Return the buy and sell rows of a joint frame, with price and relative balance."""
    trades = joint_frame.filter(isnotnull("action"))
    return trades.select("run_id", "row_no", "date", "action", "close", "stratP")


def chart_points(joint_frame: DataFrame, monthly_profits: DataFrame) -> DataFrame:
    """Return one row per chart point from a joint frame and its monthly profits.

    Points in the two panels with a percent axis have a ``label``.
    """
    candle_points = _to_chart_points(
        joint_frame,
        col("row_no"),
        col("start"),
        (MARKET_PANEL, lit("close"), "close"),
        (MARKET_PANEL, col("action"), "close"),
        (RELATIVE_PANEL, lit("market"), "marketP"),
        (RELATIVE_PANEL, lit("strategy"), "stratP"),
        (RELATIVE_PANEL, col("action"), "stratP"),
        (DRAWDOWN_PANEL, lit("market"), "marketDrawdown"),
        (DRAWDOWN_PANEL, lit("strategy"), "stratDrawdown"),
    )
    monthly_points = _to_chart_points(
        monthly_profits,
        (100 * year("month_end") + month("month_end")).cast("long"),
        col("month_end").cast("timestamp_ntz"),
        (MONTHLY_PANEL, lit("market"), "marketProfit"),
        (MONTHLY_PANEL, lit("strategy"), "stratProfit"),
    )
    label = when(col("panel").isin(MONTHLY_PANEL, DRAWDOWN_PANEL), percent_label("y"))
    return candle_points.unionByName(monthly_points).withColumn("label", label)


def _to_chart_points(
    df: DataFrame, point_no: Column, x: Column, *series_specs: tuple[str, Column, str]
) -> DataFrame:
    """Unpivot rows into a point per (panel, series, value column); drop null series or values."""
    points = [
        struct(
            lit(panel).alias("panel"), series.alias("series"), col(value_col).alias("y")
        )
        for panel, series, value_col in series_specs
    ]
    return (
        df.select(
            "run_id", point_no.alias("point_no"), x.alias("x"), inline(array(*points))
        )
        .filter(isnotnull("series") & isnotnull("y"))
        .select("run_id", "panel", "series", "point_no", "x", "y")
    )
