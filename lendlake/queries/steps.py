"""Individual steps of the standard model, for tracing a metric back to its transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles
from lendlake.operators import amounts, cleaning, enrich, metrics, series
from lendlake.operators.days import summarize_days
from lendlake.operators.series import Calendar
from lendlake.queries.inputs import Inputs
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY


def fill_missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in bronze with '' for strings and 0 for numbers."""
    return cleaning.fill_missing_by_type(Inputs(spark, data_dir).bronze())


def parse_signed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a signed amount from each bronze row's deposits and withdrawals."""
    amount = amounts.parse_signed_amount(F.col("deposits"), F.col("withdrawals"))
    transactions = (
        Inputs(spark, data_dir).bronze().select("seq", "deposits", "withdrawals")
    )
    return transactions.withColumn("amount", amount.cast("double"))


def classify_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bronze row as a credit or a debit based on its signed amount."""
    txn_type = amounts.classify_transaction_type(F.col("amount"))
    return parse_signed_amount(spark, data_dir).select(
        "seq", "amount", txn_type.alias("type")
    )


def cast_statement_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions with typed dates and amounts."""
    return decimals_to_doubles(Inputs(spark, data_dir).typed())


def flag_revenue_debit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue and debit flags to each transaction."""
    transactions = (
        Inputs(spark, data_dir).typed().select("seq", "deposits", "withdrawals")
    )
    return decimals_to_doubles(enrich.flag_revenue_debit(transactions))


def statement_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its anchor date, the latest transaction date for its login."""
    return (
        Inputs(spark, data_dir)
        .anchored()
        .select("seq", "login_id", "date", ANCHOR_DATE_COLUMN)
    )


def lookback_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundary dates of each transaction's lookback periods."""
    return enrich.lookback_markers(
        Inputs(spark, data_dir).anchored().select("seq", ANCHOR_DATE_COLUMN)
    )


def period_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the lookback periods that each transaction falls in."""
    transactions = (
        Inputs(spark, data_dir)
        .anchored()
        .select("seq", *APPLICATION_KEY, "date", ANCHOR_DATE_COLUMN)
    )
    return enrich.period_flags(transactions)


def application_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's transaction dates with the series range set by their anchor."""
    return series.application_date_range(Inputs(spark, data_dir).days())


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per day of each application's time series."""
    anchors = (
        Inputs(spark, data_dir)
        .days()
        .select(*APPLICATION_KEY, ANCHOR_DATE_COLUMN)
        .distinct()
    )
    timeline = series.build_timeline(
        anchors.withColumn("date", F.col(ANCHOR_DATE_COLUMN)), Calendar(), {}
    )
    return series.date_spine(series.date_runs(timeline)).select(
        *APPLICATION_KEY, "date"
    )


def _build_balance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.balance_timeline(Inputs(spark, data_dir).days(), Calendar())


def _per_series_day(date_ranges: DataFrame, value_expr: str) -> DataFrame:
    return series.date_spine(date_ranges).selectExpr(
        *APPLICATION_KEY, "date", value_expr
    )


def daily_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean balance for each day in the series, or null if it has no transactions."""
    date_ranges = series.date_runs(_build_balance_timeline(spark, data_dir))
    return _per_series_day(
        date_ranges, "if(days_since = 0, balance_cents / 100, NULL) AS average_balance"
    )


def forward_fill_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance for each day in the series, forward-filling missing values."""
    date_ranges = series.balance_runs(_build_balance_timeline(spark, data_dir))
    return _per_series_day(
        date_ranges, "balance_cents / 100 AS revised_average_balance"
    )


def propagate_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a single anchor date to every day in each application's series."""
    return _per_series_day(
        series.balance_runs(_build_balance_timeline(spark, data_dir)),
        ANCHOR_DATE_COLUMN,
    )


def _per_revenue_date(spark: SparkSession, data_dir: str, revenue: Column) -> DataFrame:
    revenue_days = _build_balance_timeline(spark, data_dir).filter("revenue_cents > 0")
    return revenue_days.select(*APPLICATION_KEY, "date", revenue)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date with revenue, sum revenue over all dates with the same day of year."""
    return _per_revenue_date(
        spark, data_dir, series.daily_revenue().alias("daily_revenue")
    )


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date with revenue, sum revenue over all weeks with the same ISO week number."""
    return _per_revenue_date(
        spark, data_dir, series.weekly_revenue().alias("weekly_revenue")
    )


def _aggregate_by_application(
    spark: SparkSession, data_dir: str, *agg_exprs: Column
) -> DataFrame:
    timeline = metrics.metric_timeline(Inputs(spark, data_dir).days(), Calendar())
    return decimals_to_doubles(timeline.groupBy(APPLICATION_KEY).agg(*agg_exprs))


def _aggregate_without_anchors(
    spark: SparkSession, data_dir: str, agg_expr: Column
) -> DataFrame:
    daily_summary = summarize_days(Inputs(spark, data_dir).typed(), APPLICATION_KEY)
    daily_summary = daily_summary.withColumnRenamed("date", "active_date")
    return decimals_to_doubles(daily_summary.groupBy(APPLICATION_KEY).agg(agg_expr))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each application's revenue overall and for the latest and previous quarters."""
    return _aggregate_by_application(spark, data_dir, *metrics.revenue_by_period())


def debits_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each application's debits overall and for the latest and previous quarters."""
    return _aggregate_by_application(spark, data_dir, *metrics.debits_by_period())


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's average balance over the last 180 days of its series."""
    avg_balance = metrics.average_daily_balance()
    return _aggregate_by_application(
        spark, data_dir, avg_balance.alias("average_daily_balance")
    )


def average_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's average daily revenue over its transaction history."""
    avg_revenue = metrics.average_daily_revenue()
    return _aggregate_without_anchors(
        spark, data_dir, avg_revenue.alias("average_daily_revenue")
    )


def average_daily_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's average daily expense over its transaction history."""
    avg_expense = metrics.average_daily_expense()
    return _aggregate_without_anchors(
        spark, data_dir, avg_expense.alias("average_daily_expense")
    )


def average_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's average weekly revenue, excluding weeks without revenue."""
    avg_revenue = metrics.average_weekly_revenue()
    return _aggregate_by_application(
        spark, data_dir, avg_revenue.alias("average_weekly_revenue")
    )


def most_recent_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance on each application's last transaction."""
    latest_balance = metrics.most_recent_balance()
    return _aggregate_without_anchors(
        spark, data_dir, latest_balance.alias("most_recent_balance")
    )


def revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each application's annual revenue and the revenue used to set its credit limit."""
    total_revenue, *_ = metrics.revenue_by_period()
    annual, smart = metrics.revenue_estimates(
        total_revenue, metrics.most_recent_balance()
    )
    estimates = annual.alias("estimated_annual_revenue"), smart.alias("smart_revenue")
    return _aggregate_by_application(spark, data_dir, *estimates)
