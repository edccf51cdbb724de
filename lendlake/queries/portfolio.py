"""Portfolio-level reports."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import decimals_to_doubles
from lendlake.operators import counterparties, links, portfolio
from lendlake.operators.service import latest_decisions
from lendlake.queries.inputs import Inputs


def repeat_applicant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each returning customer's application with their previous one."""
    inputs = Inputs(spark, data_dir)
    profiles = portfolio.application_profiles(inputs.typed())
    return decimals_to_doubles(
        portfolio.repeat_applicant_changes(inputs.decisions(), profiles)
    )


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tier migrations and approval changes under the proposed policy."""
    inputs = Inputs(spark, data_dir)
    current = inputs.policy()
    proposed = inputs.policy("proposed")
    return decimals_to_doubles(
        portfolio.policy_change_impact(inputs.metrics(), current, proposed)
    )


def decision_service_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile in-house scorecard decisions with the service's decisions by tier."""
    inputs = Inputs(spark, data_dir)
    service_decisions = latest_decisions(inputs.replies())
    return decimals_to_doubles(
        portfolio.decision_agreement(inputs.decisions(), service_decisions)
    )


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved credit by bank and tier, with subtotals, counting each customer once."""
    inputs = Inputs(spark, data_dir)
    profiles = portfolio.application_profiles(inputs.typed())
    return decimals_to_doubles(
        portfolio.portfolio_exposure(inputs.decisions(), profiles)
    )


def linked_applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared accounts or logins to avoid funding a business twice."""
    return links.linked_applicant_groups(Inputs(spark, data_dir).bronze())


def circular_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts whose transfers form a cycle."""
    return decimals_to_doubles(
        links.circular_transfer_groups(Inputs(spark, data_dir).typed())
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction amounts per bank."""
    return portfolio.approx_amount_quantiles(Inputs(spark, data_dir).typed())


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active customers and accounts per month, per year and overall."""
    return portfolio.approx_active_accounts(Inputs(spark, data_dir).typed())


def frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent counterparties, to prioritize them for categorization."""
    return counterparties.frequent_counterparties(Inputs(spark, data_dir).bronze())
