"""Portfolio-level reports for risk analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import total
from lendlake.functions.text import is_non_empty, or_empty
from lendlake.operators.policy import Policy
from lendlake.operators.scorecard import decide
from lendlake.plans.ordering import top_n_per_group, number_rows_within_groups
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY

# Sort order for a customer's applications, oldest first.
_APPLICATION_ORDER = ["requested_at", "request_id", "email"]

# 2^14 registers give a standard error of 0.8 percent in a sketch of at most 16 kB.
_SKETCH_SIZE_LOG2 = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def application_profiles(transactions: DataFrame) -> DataFrame:
    """Return the customer, request time and most used bank per application with a complete key."""
    frequency_order = F.struct(-F.col("lines"), "financial_institution")
    return (
        transactions.filter(is_non_empty("email") & is_non_empty("request_id"))
        .groupBy(*APPLICATION_KEY, "financial_institution", "request_datetime")
        .count()
        .groupBy(*APPLICATION_KEY, "financial_institution")
        .agg(
            F.sum("count").alias("lines"),
            F.max("request_datetime").alias("requested_at"),
        )
        .groupBy(APPLICATION_KEY)
        .agg(
            F.lower("email").alias("holder_email"),
            F.max("requested_at").alias("requested_at"),
            F.min(frequency_order)["financial_institution"].alias(
                "financial_institution"
            ),
        )
    )


def repeat_applicant_changes(decisions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each repeat application with the same customer's previous application."""
    change_metrics = {
        "revenue_change": "revenue_recent_90d",
        "balance_change": "average_daily_balance",
        "approval_change": "credit_approval_amount",
    }
    applications = profiles.join(decisions, APPLICATION_KEY).select(
        "holder_email", *_APPLICATION_ORDER, "risk_tier", *change_metrics.values()
    )
    applications = staged(applications, "applications")
    numbered = number_rows_within_groups(
        applications, ["holder_email"], _APPLICATION_ORDER, "application_no"
    )
    previous = numbered.select(
        "holder_email",
        (F.col("application_no") + 1).alias("application_no"),
        F.struct("request_id", "risk_tier", *change_metrics.values()).alias("previous"),
    )
    return numbered.join(previous, ["holder_email", "application_no"]).selectExpr(
        *APPLICATION_KEY,
        "holder_email",
        "int(application_no) AS application_no",
        "previous.request_id AS previous_request_id",
        "previous.risk_tier AS previous_risk_tier",
        "risk_tier",
        *(
            f"{metric} - previous.{metric} AS {change_col}"
            for change_col, metric in change_metrics.items()
        ),
    )


def policy_change_impact(
    metrics: DataFrame, current: Policy, proposed: Policy
) -> DataFrame:
    """Summarize tier migrations and changes in approved amounts under a proposed policy."""

    def with_outcome(df: DataFrame, policy: Policy, prefix: str) -> DataFrame:
        return decide(df, policy).select(
            *df.columns,
            or_empty("risk_tier").alias(f"{prefix}_tier"),
            F.zeroifnull("credit_approval_amount").alias(f"{prefix}_amount"),
        )

    current_amount = F.col("current_amount")
    proposed_amount = F.col("proposed_amount")
    return (
        metrics.transform(with_outcome, current, "current")
        .transform(with_outcome, proposed, "proposed")
        .groupBy("current_tier", "proposed_tier")
        .agg(
            F.count("*").alias("application_count"),
            F.sum(current_amount).alias("current_approved"),
            F.sum(proposed_amount).alias("proposed_approved"),
            F.count_if(proposed_amount > current_amount).alias("raised_count"),
            F.count_if(proposed_amount < current_amount).alias("lowered_count"),
        )
    )


def decision_agreement(local: DataFrame, service: DataFrame) -> DataFrame:
    """Reconcile local and service decisions by tier pair, labeling missing decisions `absent`."""

    def select_with_prefix(decisions: DataFrame, prefix: str) -> DataFrame:
        return decisions.select(
            *APPLICATION_KEY,
            or_empty("risk_tier").alias(f"{prefix}_tier"),
            F.col("credit_limit").alias(f"{prefix}_limit"),
        )

    local_limit = F.col("local_limit")
    service_limit = F.col("service_limit")
    has_both_limits = local_limit.isNotNull() & service_limit.isNotNull()
    return (
        select_with_prefix(local, "local")
        .join(select_with_prefix(service, "service"), APPLICATION_KEY, "full")
        .na.fill("absent", ["local_tier", "service_tier"])
        .groupBy("local_tier", "service_tier")
        .agg(
            F.count("*").alias("application_count"),
            F.count_if(has_both_limits).alias("compared_count"),
            F.sum(F.when(has_both_limits, local_limit)).alias("local_limit_total"),
            F.sum(F.when(has_both_limits, service_limit)).alias("service_limit_total"),
            F.avg(F.abs(local_limit - service_limit).cast("double")).alias(
                "mean_absolute_gap"
            ),
        )
    )


def portfolio_exposure(decisions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum approved credit by bank and tier, with subtotals, from customers' latest applications."""
    latest_first = [F.desc(name) for name in _APPLICATION_ORDER]
    latest = top_n_per_group(profiles, ["holder_email"], latest_first, 1, "_rank")
    group_cols = ["financial_institution", "risk_tier"]
    level = F.lit(["bank_tier", "bank", "tier", "all"])[F.grouping_id().cast("int")]
    totals = (
        decisions.join(latest, APPLICATION_KEY)
        .na.fill("", ["risk_tier"])
        .cube(*group_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("holder_count"),
            F.count_if(F.col("credit_approval_amount") > 0).alias("approved_count"),
            total("credit_approval_amount").alias("credit_total"),
            total("card_approval_amount").alias("card_total"),
            total("capital_approval_amount").alias("capital_total"),
        )
        .na.fill("*", group_cols)
    )
    return totals.select("level", *totals.drop("level").columns)


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate deposit and withdrawal quantiles per bank using mergeable quantile summaries."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        transactions.selectExpr(
            "financial_institution",
            "stack(2, 'deposit', double(deposits), 'withdrawal', double(withdrawals))"
            " AS (direction, amount)",
        )
        .filter(F.col("amount") > 0)
        .groupBy("financial_institution", "direction")
        .agg(
            F.count("*").alias("amount_count"),
            F.min("amount").alias("min_amount"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
            F.max("amount").alias("max_amount"),
        )
    )


def approx_active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customer and account counts per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    id_cols = {"holders": F.lower("email"), "accounts": F.col("account_number")}
    monthly_sketches = transactions.groupBy(
        F.trunc("date", "month").alias("month")
    ).agg(
        F.count("*").alias("transaction_count"),
        *(
            F.hll_sketch_agg(F.nullif(id_col, F.lit("")), _SKETCH_SIZE_LOG2).alias(name)
            for name, id_col in id_cols.items()
        ),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(month, 7), left(month, 4), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )
