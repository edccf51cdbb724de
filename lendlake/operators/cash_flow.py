"""Cash flow per application: daily, per lookback period, monthly and as rolling sums.

Trailing sums are computed from deltas. A day's amount is added on the date it enters a period
and subtracted on the date it leaves, so a running total gives every period at constant cost per
row, whereas a sliding window would re-aggregate the whole period for each row.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.functions.dates import days_between_inclusive, month_start, month_sequence
from lendlake.functions.money import (
    from_cents,
    positive_or_null,
    safe_divide,
    to_cents,
    total,
)
from lendlake.operators.days import summarize_days
from lendlake.operators.enrich import period_flags
from lendlake.operators.metrics import PRIOR_QUARTER, RECENT_QUARTER, revenue_estimates
from lendlake.operators.series import (
    Calendar,
    balance_runs,
    balance_timeline,
    running_date_window,
    date_runs,
    date_spine,
    series_end,
    build_timeline,
)
from lendlake.plans.sizes import spread
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY, LOOKBACK_DAYS


class _TrailingSum(NamedTuple):
    """A column's sum over rows within an age range in days, unbounded if `greatest_age` is None."""

    amount: str
    least_age: int = 0
    greatest_age: int | None = None

    def changes(self) -> dict[int, str]:
        """Return a row's deltas to the sum as SQL, keyed by day offset from the row's date."""
        expiry_delta = (
            {}
            if self.greatest_age is None
            else {self.greatest_age + 1: f"-{self.amount}"}
        )
        return {self.least_age: self.amount} | expiry_delta


def _trailing_sum_deltas(sums: Mapping[str, _TrailingSum]) -> Column:
    """Explode a daily row into its deltas to each trailing sum, effective `delay` days later."""
    deltas_by_sum = {name: spec.changes() for name, spec in sums.items()}

    def build_delta_struct(delay: int) -> str:
        fields = (
            f"{deltas.get(delay, 'NULL')} AS {name}"
            for name, deltas in deltas_by_sum.items()
        )
        return f"struct({delay} AS delay, {', '.join(fields)})"

    delays = sorted(set().union(*deltas_by_sum.values()))
    return F.expr(f"inline(array({', '.join(map(build_delta_struct, delays))}))")


def daily_cash_flow(days: DataFrame) -> DataFrame:
    """Return revenue and debits for each transaction day, given `application_days` output."""
    return days.selectExpr(
        *APPLICATION_KEY,
        "date",
        f"CAST({ANCHOR_DATE_COLUMN} AS timestamp_ntz) AS {ANCHOR_DATE_COLUMN}",
        "revenue_cents / 100 AS daily_revenue",
        "debits_cents / 100 AS daily_debits",
        "transaction_count",
    )


def lookback_period_totals(
    days: DataFrame, periods: tuple[int, ...] = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate each application's activity over each lookback period ending on its anchor date."""
    # Group by date first so that a date with multiple anchors is only counted once.
    measures = ["transaction_count", "revenue_cents", "debits_cents"]
    daily_aggs = (
        F.expr(f"sum(if(is_{period:d}d_period, {measure}, 0)) AS {measure}_{period}")
        for period in periods
        for measure in measures
    )
    period_structs = (f"""struct(
            {period} AS period_days,
            sum(transaction_count_{period}) AS transaction_count,
            count_if(transaction_count_{period} > 0) AS active_days,
            sum(revenue_cents_{period}) / 100 AS revenue,
            sum(debits_cents_{period}) / 100 AS debits
        )""" for period in periods)
    return (
        period_flags(days.repartition(*APPLICATION_KEY), periods)
        .groupBy(*APPLICATION_KEY, "date")
        .agg(*daily_aggs)
        .groupBy(APPLICATION_KEY)
        .agg(F.array(*map(F.expr, period_structs)).alias("periods"))
        .select(*APPLICATION_KEY, F.inline("periods"))
    )


def rolling_revenue(days: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Compute trailing 7-, 30- and 90-day revenue and 30-day net flow for each series date."""
    sums = {
        f"revenue_{n}d": _TrailingSum("revenue_cents", 0, n - 1) for n in (7, 30, 90)
    }
    sums["net_flow_30d"] = _TrailingSum("net_cents", 0, 29)
    daily_aggs = {
        "revenue_cents": F.sum("revenue_cents"),
        "net_cents": F.expr("sum(revenue_cents - debits_cents)"),
    }
    # Extend the timeline with the dates when amounts leave a period, preserving its boundaries.
    tracked_sums = sums | {"opened": _TrailingSum("opened")}
    deltas = (
        build_timeline(days, calendar, daily_aggs)
        .select(*APPLICATION_KEY, "date", _trailing_sum_deltas(tracked_sums))
        .filter(" OR ".join(f"{name} != 0" for name in tracked_sums))
        .groupBy(*APPLICATION_KEY, F.date_add("date", "delay").alias("date"))
        .agg(*(total(name).alias(name) for name in tracked_sums))
    )
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(running_date_window()) for name in sums}
    )
    return date_spine(date_runs(running_totals)).selectExpr(
        *APPLICATION_KEY, "date", *(f"{name} / 100 AS {name}" for name in sums)
    )


def daily_balance_across_accounts(
    anchored: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Sum closing balances across an application's accounts for each series date.

    Instead of forward-filling each account, convert each closing balance to a delta from
    the account's previous one and take a running total of the deltas per application.
    """
    account_key = [*APPLICATION_KEY, "account_number"]
    closing = F.col("closing")
    seq_with_balance = F.when(F.col("balance").isNotNull(), F.col("seq"))
    preceding_window = Window.partitionBy(account_key).orderBy("date", "seq")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    closing_balances = (
        anchored.groupBy(*account_key, ANCHOR_DATE_COLUMN, "date")
        .agg(
            to_cents(F.max_by("balance", seq_with_balance)).alias("closing"),
            F.max(seq_with_balance).alias("seq"),
        )
        .transform(spread, account_key)
        .withColumn(
            "before",
            F.when(closing.isNotNull(), F.last(closing, True).over(preceding_window)),
        )
    )
    delta_exprs = {
        "cents": "closing - zeroifnull(before)",
        "known": "int(closing IS NOT NULL) - int(before IS NOT NULL)",
        "overdrawn": "if(closing < 0, 1, 0) - if(before < 0, 1, 0)",
    }
    deltas = closing_balances.groupBy(*APPLICATION_KEY, ANCHOR_DATE_COLUMN, "date").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in delta_exprs.items())
    )
    running_totals = build_timeline(
        deltas, calendar, {name: F.sum(name) for name in delta_exprs}
    ).withColumns(
        {name: F.sum(name).over(running_date_window()) for name in delta_exprs}
    )
    return date_spine(date_runs(running_totals)).selectExpr(
        *APPLICATION_KEY,
        "date",
        "cents / 100 AS total_balance",
        "zeroifnull(known) AS known_accounts",
        "zeroifnull(overdrawn) AS overdrawn_accounts",
    )


def overdraft_spells(days: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Return each period of consecutive days with a negative balance in the daily series."""
    runs = balance_runs(balance_timeline(days, calendar), series_end=series_end())
    is_overdrawn = F.expr("(in_series AND balance_cents < 0) IS TRUE")
    start, end = F.min("date"), F.max("run_end")
    lowest = F.min(F.struct("balance_cents", "date"))
    return (
        # Gaps and islands: runs in one spell share the same count of preceding non-overdrawn runs.
        runs.withColumn("spell", F.count_if(~is_overdrawn).over(running_date_window()))
        .filter(is_overdrawn)
        .groupBy(*APPLICATION_KEY, "spell")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            days_between_inclusive(start, end).alias("days"),
            (lowest["balance_cents"] / 100).alias("lowest_balance"),
            lowest["date"].alias("lowest_date"),
            (end == F.max("series_end")).alias("is_open"),
        )
        .drop("spell")
    )


def _month_window() -> WindowSpec:
    return Window.partitionBy(APPLICATION_KEY).orderBy("month")


def _month_before_next() -> Column:
    return F.add_months(F.lead("month").over(_month_window()), -1)


def monthly_cash_flow(typed: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Build a cash flow statement for every month from an application's first to its last."""
    is_labelled_spending = (F.col("subcategory") != "") & (F.col("debits") > 0)
    spend_sort_key = F.struct(-F.col("debits"), "subcategory")
    top_subcategory = F.min(F.when(is_labelled_spending, spend_sort_key))["subcategory"]
    monthly_totals = (
        typed.filter(calendar.holds(F.col("date")))
        .groupBy(*APPLICATION_KEY, month_start("date").alias("month"), "subcategory")
        .agg(
            total(positive_or_null("deposits")).alias("revenue"),
            total(positive_or_null("withdrawals")).alias("debits"),
        )
        .groupBy(*APPLICATION_KEY, "month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("debits").alias("debits"),
            top_subcategory.alias("top"),
        )
        .withColumn("until", F.coalesce(_month_before_next(), "month"))
    )
    is_active = F.col("months_later") == 0
    month_spine = F.posexplode(month_sequence(F.col("month"), F.col("until")))
    gap_filled = monthly_totals.select(
        "*", month_spine.alias("months_later", "each_month")
    ).withColumns(
        {
            "month": F.col("each_month"),
            "revenue": F.when(is_active, F.col("revenue")).otherwise(0),
            "debits": F.when(is_active, F.col("debits")).otherwise(0),
        }
    )
    revenue = F.col("revenue")
    previous_revenue = F.lag("revenue").over(_month_window())
    return gap_filled.select(
        *APPLICATION_KEY,
        "month",
        "revenue",
        "debits",
        (revenue - F.col("debits")).alias("net_flow"),
        safe_divide(revenue - previous_revenue, previous_revenue).alias(
            "revenue_growth"
        ),
        F.when(is_active, F.col("top")).alias("top_spend_subcategory"),
    )


def month_end_metrics_history(
    typed: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute the main metrics as of each month end, excluding transactions dated after it."""
    sums = {
        "revenue_total": _TrailingSum("revenue_cents"),
        "revenue_recent_90d": _TrailingSum("revenue_cents", *RECENT_QUARTER),
        "revenue_91_to_180d": _TrailingSum("revenue_cents", *PRIOR_QUARTER),
        "debits_total": _TrailingSum("debits_cents"),
        "debits_recent_90d": _TrailingSum("debits_cents", *RECENT_QUARTER),
    }
    transaction_date = F.when(F.col("delay") == 0, F.col("date"))
    monthly_deltas = (
        summarize_days(typed, APPLICATION_KEY)
        .repartition(*APPLICATION_KEY)
        .select(*APPLICATION_KEY, "date", "last_balance", _trailing_sum_deltas(sums))
        .groupBy(
            *APPLICATION_KEY, month_start(F.date_add("date", "delay")).alias("month")
        )
        .agg(
            *(total(name).alias(name) for name in sums),
            F.max(transaction_date).alias("last_date"),
            F.max_by("last_balance", transaction_date).alias("last_balance"),
        )
    )
    full_window = _month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = monthly_deltas.withColumns(
        {name: from_cents(F.sum(name).over(_month_window())) for name in sums}
        | {
            "most_recent_balance": F.max_by("last_balance", "last_date").over(
                _month_window()
            ),
            "since": F.greatest("month", month_start(F.lit(calendar.first_day))),
            "until": F.least(
                _month_before_next(),
                F.max("last_date").over(full_window),
                F.lit(calendar.last_day),
            ),
        }
    )
    _, smart_revenue = revenue_estimates(
        F.col("revenue_total"), F.col("most_recent_balance")
    )
    month_spine = F.explode(month_sequence(F.col("since"), F.col("until")))
    return running_totals.withColumn("month", month_spine).select(
        *APPLICATION_KEY,
        F.last_day("month").alias("as_of"),
        *sums,
        "most_recent_balance",
        smart_revenue.alias("smart_revenue"),
    )
