"""Jobs that report on archived runs and compare them."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import comparison, reports, roundtrips, similarity
from tickloom.operators.equity import archived_balances
from tickloom.sources.archive import Archive
from tickloom.sources.tables import read_table


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's monthly return with buy-and-hold."""
    return reports.monthly_profits(archived_balances(Archive.read(spark, data_dir)))


def run_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for each run, regardless of its candle size."""
    return reports.daily_returns(archived_balances(Archive.read(spark, data_dir)))


def report_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's trading period and the market return over that period."""
    return reports.archived_market_report(Archive.read(spark, data_dir))


def report_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's final balance and its absolute, percent, annualized and excess profit."""
    return reports.archived_profit_report(Archive.read(spark, data_dir)).select(
        "run_id",
        "startBalance",
        "balance",
        "profit",
        "relativeProfit",
        "yearlyProfit",
        "relativeYearlyProfit",
        "trades",
        "alpha",
        "excess_return",
    )


def report_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's round-trip count, market exposure, Sharpe ratio and downside risk."""
    archive = Archive.read(spark, data_dir)
    profits_df = reports.archived_profit_report(archive)
    report_df = reports.with_risk_metrics(
        profits_df, archive.distinct().roundtrips, archive.runs
    )
    return report_df.select("run_id", "roundtrips", "exposure", "sharpe", "downside")


def roundtrip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's wins, losses, median return, profit factor and longest losing streak."""
    return roundtrips.trip_statistics(Archive.read(spark, data_dir))


def roundtrip_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each round trip's maximum favourable/adverse excursion and trailing stop trigger."""
    return roundtrips.trip_excursions(Archive.read(spark, data_dir))


def roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived round trips against archived trades and return the mismatches."""
    return roundtrips.audit_trips(Archive.read(spark, data_dir))


def roundtrip_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each run's mean round-trip return."""
    return roundtrips.bootstrap_mean_return(
        Archive.read(spark, data_dir).distinct().roundtrips
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three runs per market by excess return over buy-and-hold."""
    archive = Archive.read(spark, data_dir)
    profits_df = reports.archived_profit_report(archive, with_drawdown=True)
    return comparison.leaderboard(profits_df, archive.runs)


def strategy_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often runs beat the market by strategy and month, with subtotals for both."""
    runs_df = read_table(spark, data_dir, "result_runs")
    return comparison.summarize_months(monthly_profit(spark, data_dir), runs_df)


def portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth and drawdown for an equal-weight portfolio of each strategy's runs."""
    runs_df = read_table(spark, data_dir, "result_runs")
    return comparison.strategy_portfolios(run_daily_returns(spark, data_dir), runs_df)


def run_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily returns between runs on the same market."""
    runs_df = read_table(spark, data_dir, "result_runs")
    return similarity.run_correlations(run_daily_returns(spark, data_dir), runs_df)


def redundant_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated runs so that only one per group needs to keep running."""
    runs_df = read_table(spark, data_dir, "result_runs")
    return similarity.redundant_groups(run_daily_returns(spark, data_dir), runs_df)
