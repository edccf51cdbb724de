"""Format the decision report for analysts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import format_dollars
from lendlake.schemas import APPLICATION_KEY, DEFAULT_YEARS_IN_BUSINESS

NOT_AVAILABLE = "N/A"


def _format_money(field: Column) -> Column:
    return format_dollars(F.zeroifnull(field))


def _format_percent(field: Column) -> Column:
    return F.format_string("%.2f%%", F.zeroifnull(field).cast("double") * 100)


def _format_integer(field: Column) -> Column:
    return F.zeroifnull(field).cast("string")


def _format_text(field: Column) -> Column:
    return F.coalesce(field, F.lit(NOT_AVAILABLE))


def _format_months(field: Column) -> Column:
    return _format_text(F.format_number(field, 2))


def _score(field: Column) -> Column:
    """Format a score with as few decimals as needed (at least one) and no scientific notation."""
    return _format_text(
        F.call_function("format_number", field, F.lit("0.0" + "#" * 24))
    )


# Maps each report section to its fields and their formatters, in display order.
REPORT_LAYOUT = {
    "risk": {
        "average_risk_score": _score,
        "average_daily_balance_to_estimated_monthly_revenue": _format_percent,
        "debt_revenue_ratio": _format_percent,
        "change_in_estimated_bank_revenue_qoq": _format_percent,
        "current_balance_to_avg_balance_in_last_6_months": _format_percent,
        "years_in_business": _format_text,
        "monthly_burn": _format_money,
        "runway_months": _format_months,
    },
    "line": {
        "debt_maximum_capacity": _format_money,
        "debt_used": _format_money,
        "debt_remaining_capacity": _format_money,
        "debt_guardrail": _format_money,
        "credit_limit": _format_money,
    },
    "approval": {"credit_approval_amount": _format_money},
    "card": {
        "average_weekly_revenue": _format_money,
        "average_calculated_daily_revenue": _format_money,
        "daily_withdrawal": _format_money,
        "card_max_approval_amount": _format_money,
        "card_approval_amount": _format_money,
    },
    "capital": {
        "risk_tier": _format_text,
        "length_multiplier_in_weeks": _format_integer,
        "repayment_frequency": _format_text,
        "capital_max_approval_amount": _format_money,
        "capital_mca_approval_amount": _format_money,
        "capital_approval_amount": _format_money,
    },
}


def decision_report(
    responses: DataFrame, years_in_business: str = DEFAULT_YEARS_IN_BUSINESS
) -> DataFrame:
    """Return one row per report line for each decision from `parse_decision_responses`.

    The service doesn't echo the years in business, so the report shows the value that was sent.
    """
    lines = [
        (section, *field)
        for section, fields in REPORT_LAYOUT.items()
        for field in fields.items()
    ]
    sections, metrics, _ = map(list, zip(*lines))
    values = F.array(*(formatter(F.col(metric)) for _, metric, formatter in lines))
    index = F.col("index")
    return (
        responses.filter(~F.col("unexpected"))
        .withColumn("years_in_business", F.lit(years_in_business))
        .select(
            "reply_id", *APPLICATION_KEY, F.posexplode(values).alias("index", "value")
        )
        .select(
            "reply_id",
            (index + 1).alias("line_no"),
            *APPLICATION_KEY,
            F.lit(sections)[index].alias("section"),
            F.lit(metrics)[index].alias("metric"),
            "value",
        )
    )
