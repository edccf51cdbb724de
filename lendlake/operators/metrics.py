"""Compute the metrics used in credit decisions, with one row per application.

Each metric is an aggregate expression over the application's timeline, so all of them are computed
in a single aggregation that reuses its partitioning. The two averages over the daily series are
derived from the timeline's date ranges, so the series itself is never materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import days_between_inclusive
from lendlake.functions.money import (
    divide_cents,
    from_cents,
    greatest_or_null,
    positive_or_null,
    safe_divide,
    to_cents,
    total,
)
from lendlake.operators.days import summarize_days
from lendlake.operators.series import (
    Calendar,
    unbounded_date_window,
    balance_runs,
    balance_timeline,
)
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY

# Days before the anchor date. Bounds are inclusive, so the recent quarter is 91 days long.
RECENT_QUARTER = (0, 90)
PRIOR_QUARTER = (91, 180)
BALANCE_AVERAGE_DAYS = 180

# The standard model assumes statements cover half a year, regardless of their actual span.
ANNUALIZATION_FACTOR = 2


def _age_between(min_days: int, max_days: int) -> Column:
    return F.expr(
        f"date <= date_sub({ANCHOR_DATE_COLUMN}, {min_days}) AND date >= date_sub({ANCHOR_DATE_COLUMN}, {max_days})"
    )


def _quarter_sums(cents: Column, prefix: str) -> dict[str, Column]:
    """Build sums in cents for the recent and prior quarters, relative to each row's anchor date."""
    return {
        f"{prefix}_recent_90d": total(cents, _age_between(*RECENT_QUARTER)),
        f"{prefix}_91_to_180d": total(cents, _age_between(*PRIOR_QUARTER)),
    }


def metric_timeline(daily_summary: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the per-application timeline that the metrics below aggregate over."""
    timeline = balance_timeline(
        daily_summary,
        calendar,
        **_quarter_sums(F.col("revenue_cents"), "revenue"),
        **_quarter_sums(F.col("debits_cents"), "debits"),
        debits_cents=F.sum("debits_cents"),
        last_balance=F.max_by("last_balance", "last_seq"),
        active_date=F.expr("if(count(transaction_count) > 0, date, NULL)"),
    )
    # Build a bitmask of the ISO week numbers that have revenue on any day in the series.
    week_bit = (
        "if(in_series AND revenue_cents > 0, shiftleft(1L, weekofyear(date)), 0L)"
    )
    return balance_runs(
        timeline,
        revenue_weeks=F.expr(f"bit_or({week_bit})").over(unbounded_date_window()),
    )


def _by_period(prefix: str) -> list[Column]:
    quarter_cols = (f"{prefix}_recent_90d", f"{prefix}_91_to_180d")
    overall_total = from_cents(F.sum(f"{prefix}_cents")).alias(f"{prefix}_total")
    return [
        overall_total,
        *(from_cents(F.sum(col_name)).alias(col_name) for col_name in quarter_cols),
    ]


def revenue_by_period() -> list[Column]:
    """Sum revenue over the full history, the recent quarter and the prior quarter."""
    return _by_period("revenue")


def debits_by_period() -> list[Column]:
    """Sum debits over the full history, the recent quarter and the prior quarter."""
    return _by_period("debits")


def _history_days(date_col: str = "active_date") -> Column:
    return days_between_inclusive(F.min(date_col), F.max(date_col))


def _mean(cents: Column, count: Column) -> Column:
    return from_cents(divide_cents(cents, count))


def average_daily_revenue() -> Column:
    """Return the mean daily revenue from the first transaction to the last."""
    return _mean(F.sum("revenue_cents"), _history_days())


def average_daily_expense() -> Column:
    """Return the mean daily debits from the first transaction to the last."""
    return _mean(F.sum("debits_cents"), _history_days())


def most_recent_balance() -> Column:
    """Return the balance on the application's last transaction, even if it is null."""
    return F.max_by("last_balance", "active_date")


def average_daily_balance() -> Column:
    """Return the time-weighted mean balance over the last 180 days of the series."""
    start_date = f"greatest(date, {ANCHOR_DATE_COLUMN} - {BALANCE_AVERAGE_DAYS - 1})"
    is_included = f"in_series AND balance_cents IS NOT NULL AND {start_date} <= run_end"
    duration = F.expr(f"if({is_included}, datediff(run_end, {start_date}) + 1, 0)")
    return _mean(F.sum(duration * F.col("balance_cents")), F.sum(duration))


def average_weekly_revenue() -> Column:
    """Return the mean revenue per ISO week number with revenue in the series, pooling all years."""
    is_included = F.expr(
        "revenue_cents > 0 AND bit_get(revenue_weeks, weekofyear(date)) = 1"
    )
    return _mean(
        total("revenue_cents", is_included), F.bit_count(F.max("revenue_weeks"))
    )


def revenue_estimates(
    revenue: Column,
    latest_balance: Column,
    annualization_factor: int = ANNUALIZATION_FACTOR,
) -> tuple[Column, Column]:
    """Return annualized revenue and "smart" revenue, the greater of that and the latest balance."""
    annual_revenue = revenue * annualization_factor
    return annual_revenue, greatest_or_null(annual_revenue, latest_balance)


def credit_metrics(
    daily_summary: DataFrame,
    calendar: Calendar = Calendar(),
    annualization_factor: int = ANNUALIZATION_FACTOR,
) -> DataFrame:
    """Compute the standard model's credit metrics from `application_days`.

    The model counts every deposit as revenue, annualizes by doubling by default, and sets card
    and debt payments to 0. See `corrected_metrics` and `debt_payment_metrics` for alternatives.
    """
    metrics = (
        metric_timeline(daily_summary, calendar)
        .groupBy(APPLICATION_KEY)
        .agg(
            *revenue_by_period(),
            *debits_by_period(),
            most_recent_balance().alias("latest_balance"),
            average_daily_balance().alias("average_daily_balance"),
            average_daily_revenue().alias("average_daily_revenue"),
            average_daily_expense().alias("average_daily_expense"),
            average_weekly_revenue().alias("average_weekly_revenue"),
        )
    )
    annual_revenue, smart_revenue = revenue_estimates(
        F.col("revenue_total"), F.col("latest_balance"), annualization_factor
    )
    estimates = {
        "estimated_annual_revenue": annual_revenue,
        "smart_revenue": smart_revenue,
    }
    return metrics.withColumns(estimates).selectExpr(
        "request_id",
        "email",
        "revenue_total AS revenue_total_credit",
        "revenue_total",
        "revenue_recent_90d",
        "revenue_91_to_180d",
        "debits_total",
        "debits_recent_90d",
        "debits_91_to_180d",
        "0 AS credit_card_payments",
        "0 AS credit_card_recent_90d",
        "0 AS credit_card_91_to_180d",
        "average_daily_balance AS average_daily_balance_across_bank_accounts",
        "latest_balance AS most_recent_balance_across_bank_accounts",
        "estimated_annual_revenue",
        "average_daily_balance",
        "average_daily_revenue",
        "average_daily_expense",
        "smart_revenue",
        "0 AS existing_debt_payments_consideration",
        "average_weekly_revenue",
    )


def corrected_metrics(transactions: DataFrame) -> DataFrame:
    """Compute revenue metrics that correct the standard model's known limitations.

    Emails are case-insensitive, periods have equal length and are anchored on the application's
    last transaction date, weeks are distinct across years, and annualization uses the actual span.
    """
    daily_summary = summarize_days(
        transactions.withColumn("email", F.lower("email")), APPLICATION_KEY
    )
    revenue = F.col("revenue_cents")
    span_days = _history_days("date")
    is_past_year_revenue = _age_between(0, 364) & (revenue > 0)
    # There are at most 53 weeks, so a bitmask counts them without a distinct aggregation.
    week_offset = (
        f"datediff(trunc({ANCHOR_DATE_COLUMN}, 'week'), trunc(date, 'week')) div 7"
    )
    week_count = F.bit_count(
        F.bit_or(F.when(is_past_year_revenue, F.expr(f"shiftleft(1L, {week_offset})")))
    )
    scaled_revenue = F.sum(revenue).cast("decimal(19)") * 365
    return (
        daily_summary.withColumn(
            ANCHOR_DATE_COLUMN, F.max("date").over(Window.partitionBy(APPLICATION_KEY))
        )
        .groupBy(APPLICATION_KEY)
        .agg(
            F.max("date").alias("anchor_date"),
            span_days.alias("span_days"),
            from_cents(total(revenue)).alias("revenue_total"),
            from_cents(total(revenue, _age_between(0, 89))).alias("revenue_recent_90d"),
            from_cents(total(revenue, _age_between(90, 179))).alias(
                "revenue_91_to_180d"
            ),
            _mean(scaled_revenue, span_days).alias("estimated_annual_revenue"),
            _mean(total(revenue, is_past_year_revenue), week_count).alias(
                "average_weekly_revenue"
            ),
        )
    )


def debt_payment_metrics(anchored_transactions: DataFrame) -> DataFrame:
    """Sum card and loan payments by bank subcategory and compute their ratio to revenue."""

    def payment_amount(subcategory: str) -> Column:
        return F.when(
            F.col("subcategory") == subcategory, positive_or_null("withdrawals")
        )

    card_payments = payment_amount("credit_card_payment")
    loan_payments = payment_amount("loan_payment")
    card_quarter_sums = _quarter_sums(to_cents(card_payments), "credit_card")
    return anchored_transactions.groupBy(APPLICATION_KEY).agg(
        total(card_payments).alias("credit_card_payments"),
        *(from_cents(cents).alias(name) for name, cents in card_quarter_sums.items()),
        total(loan_payments).alias("existing_debt_payments_consideration"),
        safe_divide(
            total(card_payments) + total(loan_payments),
            total(positive_or_null("deposits")),
        ).alias("debt_service_ratio"),
    )


def with_observed_debt(metrics: DataFrame, debt_metrics: DataFrame) -> DataFrame:
    """Replace the placeholder zeros in credit metrics with values from `debt_payment_metrics`."""
    debt_cols = [name for name in debt_metrics.columns if name not in APPLICATION_KEY]
    return (
        metrics.drop(*debt_cols)
        .join(debt_metrics, APPLICATION_KEY)
        .selectExpr(*metrics.columns)
    )
