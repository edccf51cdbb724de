"""Gap-free daily series per application.

A series is built without a calendar join or windows over the daily rows. Values are computed on a
sparse *timeline*: the dates on which an application has transactions or its series starts or ends.
Values are constant between these dates, so the last step expands each row to fill the gap that
follows it. All steps partition by application and share one shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.functions.dates import days_between_inclusive, month_start
from lendlake.functions.money import divide_cents, format_dollars
from lendlake.operators.enrich import lookback_markers
from lendlake.plans.sizes import spread
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY


@dataclass(frozen=True)
class Calendar:
    """Date bounds for a series, which covers the `series_days` ending on each anchor date."""

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2025, 12, 31)
    series_days: int = 365

    def holds(self, day: Column) -> Column:
        return day.between(F.lit(self.first_day), F.lit(self.last_day))


def calendar_dimension(
    spark: SparkSession, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build a date dimension with one row per day and the attributes that reports group by."""
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    num_days = (calendar.last_day - calendar.first_day).days + 1
    return spark.range(num_days, numPartitions=1).select(
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        month_start(day).alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.weekofyear(day).alias("iso_week"),
        (F.weekday(day) + 1).alias("iso_weekday"),
        F.dayofyear(day).alias("day_of_year"),
    )


def application_date_range(
    day_summaries: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return each day summary's anchor period, from `start_date` (exclusive) through `end_date`."""
    bounds = {
        "start_date": F.date_sub(ANCHOR_DATE_COLUMN, calendar.series_days),
        "end_date": F.col(ANCHOR_DATE_COLUMN),
    }
    return lookback_markers(
        day_summaries.select(*APPLICATION_KEY, "date", ANCHOR_DATE_COLUMN)
    ).withColumns(bounds)


def running_date_window() -> WindowSpec:
    """Return a per-application window ordered by date, up to and including the current date."""
    return Window.partitionBy(APPLICATION_KEY).orderBy("date")


def unbounded_date_window() -> WindowSpec:
    """Return an unbounded `running_date_window`. The shared ordering lets Spark make one pass."""
    return running_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def build_timeline(
    day_summaries: DataFrame, calendar: Calendar, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows per application, anchor and date into one row per application and date.

    `aggs` are evaluated over each date's rows. Each row also emits boundary markers, summed in
    `opened`: +1 on the first day of its anchor's period and -1 on the day after the last. Dates
    with only boundary markers have only nulls to aggregate.
    """
    lower_bound = f"DATE '{calendar.first_day}'"
    upper_bound = f"DATE '{calendar.last_day}' + 1"
    start, stop = (
        f"least(greatest({ANCHOR_DATE_COLUMN} + {offset:d}, {lower_bound}), {upper_bound})"
        for offset in (1 - calendar.series_days, 1)
    )
    measures = (
        name for name in day_summaries.columns if name not in (*APPLICATION_KEY, "date")
    )
    return (
        spread(day_summaries.repartition(*APPLICATION_KEY), APPLICATION_KEY)
        .selectExpr("*", "explode(array(0, 1, -1)) AS opened")
        .selectExpr(
            *APPLICATION_KEY,
            f"CASE opened WHEN 0 THEN date WHEN 1 THEN {start} ELSE {stop} END AS date",
            "opened",
            *(f"if(opened = 0, {name}, NULL) AS {name}" for name in measures),
        )
        .groupBy(*APPLICATION_KEY, "date")
        .agg(
            F.sum("opened").alias("opened"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
    )


def date_runs(timeline: DataFrame) -> DataFrame:
    """Convert each timeline date into a run: a date range ending the day before the next date.

    Adds `run_end`, the run's last day, and `in_series`, whether the run is part of the series.
    """
    window = running_date_window()
    return timeline.withColumns(
        {
            "run_end": F.date_sub(F.lead("date").over(window), 1),
            "in_series": F.sum("opened").over(window) > 0,
        }
    )


def date_spine(runs: DataFrame) -> DataFrame:
    """Explode the output of `date_runs` into one row per application and series day.

    `date` becomes the series day, and `days_since` is its offset from the start of the run.
    """
    return (
        runs.filter("in_series")
        .selectExpr("*", "explode(sequence(0, datediff(run_end, date))) AS days_since")
        .withColumn("date", F.date_add("date", "days_since"))
    )


def daily_average_balance() -> Column:
    """Aggregate day summaries into the mean balance of their lines, in cents."""
    return divide_cents(F.sum("balances_cents"), F.sum("balance_count"))


def forward_fill_balance() -> Column:
    """Forward-fill the mean balance in cents, ignoring balances dated outside the series."""
    return F.expr("last(if(in_series, balance_cents, NULL), true)").over(
        running_date_window()
    )


def propagate_anchor() -> Column:
    """Return the latest anchor date of the application's in-series rows, or null if none exist."""
    return F.expr(f"max(if(in_series, {ANCHOR_DATE_COLUMN}, NULL))").over(
        unbounded_date_window()
    )


def series_end() -> Column:
    """Return the last day of the application's series."""
    return F.expr("max(if(in_series, run_end, NULL))").over(unbounded_date_window())


def balance_timeline(
    day_summaries: DataFrame, calendar: Calendar, **extra_aggs: Column
) -> DataFrame:
    """Build a timeline with each date's mean balance, revenue and latest anchor date."""
    default_aggs = {
        "balance_cents": daily_average_balance(),
        "revenue_cents": F.sum("revenue_cents"),
        ANCHOR_DATE_COLUMN: F.max(ANCHOR_DATE_COLUMN),
    }
    return build_timeline(day_summaries, calendar, default_aggs | extra_aggs)


def balance_runs(timeline: DataFrame, **window_exprs: Column) -> DataFrame:
    """Convert a `balance_timeline` into runs, each with its forward-filled balance and anchor date.

    Additional `window_exprs` can reference `in_series` and need no extra pass.
    """
    return date_runs(timeline).withColumns(
        {
            "balance_cents": forward_fill_balance(),
            ANCHOR_DATE_COLUMN: propagate_anchor(),
            **window_exprs,
        }
    )


def _period_revenue(period: Column) -> Column:
    period_total = F.sum("revenue_cents").over(
        Window.partitionBy(*APPLICATION_KEY, period)
    )
    return F.when(F.expr("revenue_cents > 0"), period_total / 100)


def daily_revenue(year_aware: bool = False) -> Column:
    """Sum revenue by day of year, or by date if `year_aware`. Null on dates without revenue."""
    return _period_revenue(F.col("date") if year_aware else F.dayofyear("date"))


def weekly_revenue(year_aware: bool = False) -> Column:
    """Sum revenue by ISO week number, per year if `year_aware`. Null on dates without revenue."""
    return _period_revenue(
        F.trunc("date", "week") if year_aware else F.weekofyear("date")
    )


def daily_transactions(
    day_summaries: DataFrame, calendar: Calendar = Calendar(), year_aware: bool = False
) -> DataFrame:
    """Build the published daily table: balance for every series day, and revenue where present.

    By default, days and weeks with the same number are summed across years, following the standard
    credit model. Set `year_aware` to keep years separate.
    """
    timeline = balance_timeline(day_summaries, calendar).withColumns(
        {"daily": daily_revenue(year_aware), "weekly": weekly_revenue(year_aware)}
    )
    daily = date_spine(balance_runs(timeline)).selectExpr(
        *APPLICATION_KEY,
        "date",
        "balance_cents / 100 AS revised_average_balance",
        "if(days_since = 0, daily, NULL) AS daily_revenue",
        "if(days_since = 0, weekly, NULL) AS weekly_revenue",
        ANCHOR_DATE_COLUMN,
    )
    return lookback_markers(daily).withColumn(
        ANCHOR_DATE_COLUMN, F.col(ANCHOR_DATE_COLUMN).cast("timestamp_ntz")
    )


def balance_series(
    day_summaries: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return balance chart points, grouped by application and ordered by date."""
    runs = balance_runs(balance_timeline(day_summaries, calendar)).filter("in_series")
    run_length = days_between_inclusive("date", "run_end")
    balance = F.expr("balance_cents / 100")
    labelled = runs.withColumns(
        {
            "points_before": (
                F.sum(run_length).over(running_date_window()) - run_length
            ).cast("int"),
            "revised_average_balance": balance,
            "balance_text": format_dollars(balance),
        }
    )
    # The window already sorted each application's runs by date, and exploding preserves that order.
    return date_spine(labelled).selectExpr(
        *APPLICATION_KEY,
        "points_before + days_since + 1 AS point_no",
        "date",
        "revised_average_balance",
        "balance_text",
    )
