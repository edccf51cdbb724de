"""Derive a risk tier, a credit line and two cash-advance offers from credit metrics.

Each stage takes one row per application and adds columns, so the final output has every value
behind a decision. Nulls propagate: a missing value is never replaced by a cap or default.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import (
    greatest_or_null,
    least_or_null,
    safe_divide,
    round_down,
)
from lendlake.operators.policy import Policy
from lendlake.plans.barriers import with_computed_once
from lendlake.plans.ordering import top_n_per_group
from lendlake.schemas import APPLICATION_KEY, DEFAULT_YEARS_IN_BUSINESS, RISK_FACTORS

YEARS_IN_BUSINESS = "years_in_business"
SCORED_FACTORS = [*RISK_FACTORS, YEARS_IN_BUSINESS]

# Factors are ratios of doubles. Round them so floating-point error can't cross a band boundary.
_BAND_DECIMALS = 6


def _as_decimal(metric: str) -> Column:
    """Cast a metric to decimal, whether it was just computed or read from the published table."""
    return F.col(metric).cast("decimal(22,2)")


def risk_factors(metrics: DataFrame) -> DataFrame:
    """Add the six risk factors. A null operand or a zero divisor gives null."""
    annual_revenue = F.col("estimated_annual_revenue")
    average_balance = _as_decimal("average_daily_balance")
    latest_balance = _as_decimal("most_recent_balance_across_bank_accounts")
    recent = _as_decimal("revenue_recent_90d")
    prior = _as_decimal("revenue_91_to_180d")
    quarterly_burn = _as_decimal("debits_recent_90d") - recent
    return metrics.withColumns(
        {
            "average_daily_balance_to_estimated_monthly_revenue": safe_divide(
                average_balance * 12, annual_revenue
            ),
            "debt_revenue_ratio": safe_divide(
                F.col("existing_debt_payments_consideration"), annual_revenue
            ),
            "change_in_estimated_bank_revenue_qoq": safe_divide(recent - prior, prior),
            "current_balance_to_avg_balance_in_last_6_months": safe_divide(
                latest_balance, average_balance
            ),
            "monthly_burn": safe_divide(quarterly_burn, F.lit(3)),
            "runway_months": F.when(
                quarterly_burn > 0, safe_divide(latest_balance * 3, quarterly_burn)
            ),
        }
    )


def score_risk_factors(factors: DataFrame, policy: Policy) -> DataFrame:
    """Add the `bands` struct with the `band_id` and `score` of each factor.

    Uses the `years_in_business` column if present, and the default value otherwise.
    """
    if YEARS_IN_BUSINESS not in factors.columns:
        factors = factors.withColumn(
            YEARS_IN_BUSINESS, F.lit(DEFAULT_YEARS_IN_BUSINESS)
        )
    stack_rows = [
        f"'{name}', round({name}, {_BAND_DECIMALS}), NULL" for name in RISK_FACTORS
    ]
    stack_rows.append(f"'{YEARS_IN_BUSINESS}', NULL, {YEARS_IN_BUSINESS}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (_factor, _value, _label)"

    def get_first_band(factor: str) -> Column:
        band_id = F.when(F.col("_factor") == factor, F.col("rule.band_id"))
        score = F.min_by("rule.score", band_id)
        return F.struct(F.min(band_id).alias("band_id"), score.alias("score")).alias(
            factor
        )

    return (
        policy.with_bands(factors.selectExpr("*", stack_expr))
        .groupBy(factors.columns)
        .agg(F.struct(*map(get_first_band, SCORED_FACTORS)).alias("bands"))
    )


def factor_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the output of `score_risk_factors` to one row per application and factor."""

    def build_struct_expr(factor: str, value: str, label: str) -> str:
        return (
            f"struct('{factor}' AS factor, double({value}) AS value, string({label}) AS label, "
            f"bands.{factor}.band_id AS band_id, bands.{factor}.score AS score)"
        )

    struct_exprs = [build_struct_expr(name, name, "NULL") for name in RISK_FACTORS]
    struct_exprs.append(build_struct_expr(YEARS_IN_BUSINESS, "NULL", YEARS_IN_BUSINESS))
    return scored.selectExpr(
        *APPLICATION_KEY, f"inline(array({', '.join(struct_exprs)}))"
    )


def assign_risk_tier(scored: DataFrame, policy: Policy) -> DataFrame:
    """Add the mean of the non-null scores, and the name and terms of the matching tier."""
    scores = [f"bands.{name}.score" for name in SCORED_FACTORS]
    score_count = F.expr(" + ".join(f"int({score} IS NOT NULL)" for score in scores))
    score_sum = F.expr(" + ".join(f"coalesce({score}, 0L)" for score in scores))
    averaged = with_computed_once(
        scored,
        scored_factors=score_count,
        average_risk_score=safe_divide(score_sum, score_count),
    )
    tiered = policy.with_tiers(averaged, "average_risk_score")
    first_match = top_n_per_group(tiered, APPLICATION_KEY, ["rule.tier_id"], 1, "_rank")
    return first_match.select(*averaged.columns, "rule.*")


def credit_approval(amount: Column) -> Column:
    """Round an amount down to a multiple of the tier's rounding unit."""
    return round_down(amount, F.col("rounding_unit"))


def assign_credit_line(tiered: DataFrame) -> DataFrame:
    """Add the maximum, used and remaining debt capacity, the credit limit and the approval."""
    capacity = _as_decimal("smart_revenue") * F.col("capacity_pct")
    debt_used = _as_decimal("existing_debt_payments_consideration")
    return (
        tiered.withColumns(
            {
                "debt_maximum_capacity": capacity,
                "debt_used": debt_used,
                "debt_remaining_capacity": greatest_or_null(
                    capacity - debt_used, F.lit(0)
                ),
            }
        )
        .withColumn(
            "credit_limit",
            least_or_null(F.col("debt_remaining_capacity"), F.col("debt_guardrail")),
        )
        .withColumn("credit_approval_amount", credit_approval(F.col("credit_limit")))
    )


def _weekly_holdback() -> Column:
    return _as_decimal("average_weekly_revenue") * F.col("holdback_pct")


def card_offer(tiered: DataFrame) -> DataFrame:
    """Add the card advance: the amount the daily revenue holdback repays over the tier's term."""
    days_per_week = F.lit(7).cast("bigint")
    # Divide by 7 last so a maximum that is an exact multiple of the unit isn't rounded down.
    scaled_maximum = _weekly_holdback() * F.col("card_term_days")
    scaled_approval = round_down(scaled_maximum, F.col("rounding_unit") * days_per_week)
    return tiered.withColumns(
        {
            "average_calculated_daily_revenue": safe_divide(
                F.col("average_weekly_revenue"), days_per_week
            ),
            "daily_withdrawal": safe_divide(_weekly_holdback(), days_per_week),
            "card_max_approval_amount": safe_divide(scaled_maximum, days_per_week),
            "card_approval_amount": scaled_approval / days_per_week,
        }
    )


def capital_offer(tiered: DataFrame) -> DataFrame:
    """Add the capital advance: the amount the weekly holdback repays, capped at the guardrail."""
    maximum = _weekly_holdback() * F.col("length_multiplier_in_weeks")
    capped = least_or_null(
        F.col("capital_mca_approval_amount"), F.col("debt_guardrail")
    )
    return tiered.withColumns(
        {
            "capital_max_approval_amount": maximum,
            "capital_mca_approval_amount": credit_approval(maximum),
        }
    ).withColumn("capital_approval_amount", capped)


def decide(metrics: DataFrame, policy: Policy) -> DataFrame:
    """Run all stages. The result has the metrics, factors, bands, tier terms and offers."""
    return (
        metrics.withColumn("policy", F.lit(policy.name))
        .transform(risk_factors)
        .transform(score_risk_factors, policy)
        .transform(assign_risk_tier, policy)
        .transform(assign_credit_line)
        .transform(card_offer)
        .transform(capital_offer)
    )
