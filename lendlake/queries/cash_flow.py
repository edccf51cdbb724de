"""Reports on each applicant's cash flow."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import decimals_to_doubles
from lendlake.operators import cash_flow, counterparties, series
from lendlake.queries.inputs import Inputs
from lendlake.sources.lake import Lake


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflows and outflows by application and transaction date."""
    return cash_flow.daily_cash_flow(Inputs(spark, data_dir).days())


def lookback_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity over the last 30, 60, 90, 180 and 365 days."""
    return cash_flow.lookback_period_totals(Inputs(spark, data_dir).days())


def balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered time series for each application's balance chart."""
    points = series.balance_series(Inputs(spark, data_dir).days())
    return Lake.scratch(spark).report("balance_series").replace(points)


def daily_balance_across_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum end-of-day balances across each application's accounts."""
    return cash_flow.daily_balance_across_accounts(Inputs(spark, data_dir).anchored())


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing revenue and net cash flow for each day."""
    return cash_flow.rolling_revenue(Inputs(spark, data_dir).days())


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly cash flow, including growth and the top spending category."""
    return decimals_to_doubles(
        cash_flow.monthly_cash_flow(Inputs(spark, data_dir).typed())
    )


def month_end_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main metrics as of each past month end, for backtesting credit rules."""
    return decimals_to_doubles(
        cash_flow.month_end_metrics_history(Inputs(spark, data_dir).typed())
    )


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with a negative balance."""
    return cash_flow.overdraft_spells(Inputs(spark, data_dir).days())


def revenue_net_of_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue excluding transfers between the applicant's own accounts."""
    transactions = Inputs(spark, data_dir).typed()
    return decimals_to_doubles(counterparties.revenue_net_of_transfers(transactions))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring payments, such as rent and payroll, from withdrawal intervals."""
    return decimals_to_doubles(
        counterparties.recurring_payments(Inputs(spark, data_dir).typed())
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three payers and revenue concentration metrics."""
    transactions = Inputs(spark, data_dir).typed()
    return decimals_to_doubles(counterparties.revenue_concentration(transactions))
