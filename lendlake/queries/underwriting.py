"""Queries for in-house credit decisions, both per stage and end to end."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import decimals_to_doubles
from lendlake.jobs import underwriting
from lendlake.operators import review, scorecard
from lendlake.operators.ledger import with_previous_status
from lendlake.operators.metrics import (
    credit_metrics,
    debt_payment_metrics,
    with_observed_debt,
)
from lendlake.operators.policy import Policy
from lendlake.plans.staging import new_staging_path, staged
from lendlake.queries.inputs import Inputs
from lendlake.schemas import APPLICATION_KEY, DECISION_FIELDS, RISK_FACTORS
from lendlake.sources import results_csv
from lendlake.sources.lake import Lake


def _select_decision_columns(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return decimals_to_doubles(
        Inputs(spark, data_dir).decisions().select(*APPLICATION_KEY, *columns)
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six risk factors for each application."""
    factors = scorecard.risk_factors(Inputs(spark, data_dir).metrics())
    return factors.select(*APPLICATION_KEY, *RISK_FACTORS)


def score_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a band and score to each risk factor under the current policy."""
    inputs = Inputs(spark, data_dir)
    policy = Policy.load(underwriting.CURRENT_POLICY, inputs.bands())
    factors = scorecard.risk_factors(inputs.metrics())
    return scorecard.factor_scores(scorecard.score_risk_factors(factors, policy))


def assign_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's average score and risk tier."""
    columns = ["scored_factors", "average_risk_score", "tier_id", "risk_tier"]
    return _select_decision_columns(spark, data_dir, columns)


def assign_credit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's debt capacity, credit limit and approved amount."""
    columns = [
        "risk_tier",
        "debt_maximum_capacity",
        "debt_used",
        "debt_remaining_capacity",
        "debt_guardrail",
        "credit_limit",
        "credit_approval_amount",
    ]
    return _select_decision_columns(spark, data_dir, columns)


def credit_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit limit with its rounding unit and the rounded-down approval amount."""
    columns = ["credit_limit", "rounding_unit", "credit_approval_amount"]
    return _select_decision_columns(spark, data_dir, columns)


def card_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's card cash advance offer."""
    columns = [
        "risk_tier",
        "average_weekly_revenue",
        "average_calculated_daily_revenue",
        "daily_withdrawal",
        "card_max_approval_amount",
        "card_approval_amount",
    ]
    return _select_decision_columns(spark, data_dir, columns)


def capital_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's capital cash advance offer, term and repayment frequency."""
    columns = [
        "risk_tier",
        "length_multiplier_in_weeks",
        "repayment_frequency",
        "capital_max_approval_amount",
        "capital_mca_approval_amount",
        "capital_approval_amount",
    ]
    return _select_decision_columns(spark, data_dir, columns)


def underwrite_applications(
    spark: SparkSession, data_dir: str, policy_name: str = underwriting.CURRENT_POLICY
) -> DataFrame:
    """Compute each application's risk tier, credit limit and two offers from raw transactions."""
    inputs = Inputs(spark, data_dir)
    decisions = underwriting.underwrite_applications(
        Lake.scratch(spark),
        inputs.bronze(),
        inputs.bands(),
        inputs.tiers(),
        policy_name,
    )
    return decisions.selectExpr(*APPLICATION_KEY, *DECISION_FIELDS)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics and in-house decisions to CSV and read them back."""
    inputs = Inputs(spark, data_dir)
    metrics = inputs.metrics()
    columns = dict.fromkeys([*metrics.columns, *DECISION_FIELDS])
    results = decimals_to_doubles(
        scorecard.decide(metrics, inputs.policy()).selectExpr(*columns)
    )
    return results_csv.export_results_csv(
        results, new_staging_path(spark, "results")
    ).read(spark)


def underwrite_with_observed_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underwrite applications, counting labelled loan payments as existing debt."""
    inputs = Inputs(spark, data_dir)
    metrics = with_observed_debt(
        inputs.metrics(), debt_payment_metrics(inputs.anchored())
    )
    decisions = scorecard.decide(metrics, inputs.policy())
    return decimals_to_doubles(decisions.selectExpr(*APPLICATION_KEY, *DECISION_FIELDS))


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top adverse risk factors, up to four per application."""
    inputs = Inputs(spark, data_dir)
    policy = Policy.load(underwriting.CURRENT_POLICY, inputs.bands())
    scored_factors = scorecard.score_risk_factors(
        scorecard.risk_factors(inputs.metrics()), policy
    )
    return review.decision_reasons(scored_factors, policy)


def advance_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether card advance repayments would have overdrawn each applicant."""
    inputs = Inputs(spark, data_dir)
    daily_summary = staged(inputs.days(), "days")
    decisions = scorecard.decide(credit_metrics(daily_summary), inputs.policy())
    offers = staged(
        decisions.select(*APPLICATION_KEY, "card_approval_amount", "card_term_days"),
        "offers",
    )
    return decimals_to_doubles(review.advance_affordability(daily_summary, offers))


def decide_pending_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underwrite all PENDING applications and return the updated ledger with their decisions."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    previous_ledger = underwriting.decide_pending_applications(
        lake, inputs.bronze(), inputs.policy()
    )
    return (
        with_previous_status(previous_ledger, lake.ledger.read())
        .join(lake.table(underwriting.DECISIONS).read(), APPLICATION_KEY, "left")
        .select(
            *APPLICATION_KEY,
            "previous_status",
            "status",
            "risk_tier",
            "credit_approval_amount"
        )
    )
