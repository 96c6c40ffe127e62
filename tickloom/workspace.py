"""Interactive API for exploring a single market or running a single backtest, e.g. in a notebook."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.backtest import all_advice, check_requests
from tickloom.operators.candles import matches_market, requested_bars
from tickloom.operators.catalog import flatten_ranges
from tickloom.operators.charts import chart_points
from tickloom.operators.requests import create_runs_table, resolve_requests
from tickloom.plans.backtests import BacktestTables
from tickloom.sources.market_data import load_candles, load_catalog
from tickloom.sources.schemas import MARKET_KEYS
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.strategies import default_registry

Market = tuple[str, str, str]
DateBound = str | date | None


class BacktestResult(NamedTuple):
    """Result of a single backtest: its report, ``joint_frames`` rows and monthly profits."""

    report: dict[str, object]
    frame: DataFrame
    monthly_profits: DataFrame

    def chart_points(self) -> DataFrame:
        """Return data points for the price, monthly profit, relative profit and drawdown charts."""
        return chart_points(self.frame, self.monthly_profits)


class Workspace:
    """Run ad hoc requests against a directory containing candles and a catalog.

    The data can be supplied externally or written by jobs. A market is an
    ``(exchange, asset, currency)`` tuple. Dates can be Python dates or datetimes, ISO strings or
    strings matching ``date_pattern``; omitted dates default to the bounds of the market's first
    date range. Invalid requests raise ``ValueError``. Register custom strategies in ``strategies``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, date_pattern: str | None = None
    ):
        self.strategies = default_registry()
        self._spark = spark
        self._datasets = load_catalog(spark, data_dir)
        self._candles = load_candles(spark, data_dir)
        self._date_pattern = date_pattern

    def ranges(self) -> DataFrame:
        """Return the available date ranges in the catalog, one row per market and range."""
        return flatten_ranges(self._datasets)

    def candles(
        self,
        market: Market,
        candle_size: int,
        date_start: DateBound = None,
        date_end: DateBound = None,
    ) -> DataFrame:
        """Return a market's candles at ``candle_size``-minute intervals, sorted by start time."""
        request_df = self._request(
            market, candle_size, date_start=date_start, date_end=date_end
        )
        catalog_df = self._datasets.filter(matches_market(*market))
        resolved_df = _validate_request(
            resolve_requests(request_df, catalog_df, self._date_pattern), market
        )
        return (
            requested_bars(self._candles, resolved_df).drop("run_id").orderBy("start")
        )

    def backtest(
        self,
        market: Market,
        candle_size: int,
        strategy: str,
        params: Mapping[str, object] | None = None,
        **settings: object,
    ) -> BacktestResult:
        """Backtest a strategy. Use ``settings`` for additional ``runs`` columns, such as dates."""
        request_df = self._request(
            market, candle_size, strategy=strategy, params=params, **settings
        )
        catalog_df = self._datasets.filter(matches_market(*market))
        checked_df = check_requests(
            request_df, catalog_df, self.strategies, self._date_pattern
        )
        valid_df = _validate_request(checked_df, market)
        tables = BacktestTables(self._spark, create_scratch_folder(self._spark))
        tables.complete(
            valid_df,
            self._candles,
            lambda bars_df: all_advice(bars_df, self.strategies),
        )
        report = tables.read("reports").drop("run_id").first()
        if report is None:
            raise ValueError(f"there are no candles for {market} in that period")
        return BacktestResult(
            report.asDict(),
            tables.read("joint_frames").orderBy("start"),
            tables.read("monthly_profits").orderBy("month_end"),
        )

    def _request(
        self, market: Market, candle_size: int, **settings: object
    ) -> DataFrame:
        market_fields = dict(zip(MARKET_KEYS, market, strict=True))
        return create_runs_table(
            self._spark, [{**market_fields, "candle_size": candle_size, **settings}]
        )


def _validate_request(request_df: DataFrame, market: Market) -> DataFrame:
    request_df = materialize(request_df)
    (status,) = request_df.select("status").first()
    if status != "ok":
        raise ValueError(f"the request for {market} cannot be served: {status}")
    return request_df
