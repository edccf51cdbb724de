"""Post-decision review: decision reasons, affordability backtests and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import positive_or_null, total
from lendlake.operators.policy import Policy
from lendlake.operators.scorecard import factor_scores
from lendlake.operators.series import (
    Calendar,
    balance_runs,
    balance_timeline,
    date_spine,
    series_end,
)
from lendlake.plans.joins import lookup_join, salted_join
from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY


def decision_reasons(scored: DataFrame, policy: Policy, top_n: int = 4) -> DataFrame:
    """Return each application's top factors by points lost, as reasons to give the applicant.

    Points lost is the factor's score minus the policy's best (lowest) score for that factor.
    """
    factors = lookup_join(factor_scores(scored), policy.best_scores(), ["factor"])
    losses = factors.withColumn("points_lost", F.col("score") - F.col("best_score"))
    sort_order = [F.desc("points_lost"), "factor"]
    reasons = top_n_per_group(
        losses.filter("points_lost > 0"), APPLICATION_KEY, sort_order, top_n, "rank"
    )
    return reasons.select(
        *APPLICATION_KEY, "rank", "factor", "value", "label", "score", "points_lost"
    )


def advance_affordability(
    day_summaries: DataFrame, decisions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Backtest each approved card advance against the end of the applicant's balance series.

    Assumes the advance is spent immediately and repaid in equal daily installments over its term,
    ending on the last day of the series. Counts the days with a known balance, the days already
    overdrawn, and the days that would have been overdrawn with the repayments.
    """
    offers = decisions.filter("card_approval_amount > 0 AND card_term_days > 0").select(
        *APPLICATION_KEY, "card_approval_amount", "card_term_days"
    )
    runs = balance_runs(
        balance_timeline(day_summaries, calendar), series_end=series_end()
    )
    runs_in_term = runs.join(offers, APPLICATION_KEY).filter(
        "datediff(series_end, run_end) < card_term_days"
    )
    repaid_cents = F.expr(
        "bigint(card_approval_amount * 100) * repayments div card_term_days"
    )
    return (
        date_spine(runs_in_term)
        .withColumn("repayments", F.expr("card_term_days - datediff(series_end, date)"))
        .filter("repayments > 0")
        .withColumn("repaid_cents", repaid_cents)
        .groupBy(offers.columns)
        .agg(
            F.count("balance_cents").alias("known_days"),
            F.expr("count_if(balance_cents < 0) AS overdrawn_days"),
            F.expr(
                "count_if(balance_cents < repaid_cents) AS overdrawn_days_with_advance"
            ),
            F.expr(
                "min(balance_cents - repaid_cents) / 100 AS lowest_balance_with_advance"
            ),
        )
    )


def stale_decisions(typed_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return applications with lines ingested after their decision, with totals for those lines.

    `typed_lines` must have `ingested_at`, and `decisions` must have `decided_at`. A re-ingested
    line keeps its earliest ingestion time, but a corrected amount counts as a new line.
    """
    dedup_key = [
        *APPLICATION_KEY,
        "account_number",
        "date",
        "description",
        "withdrawals",
        "deposits",
    ]
    first_seen_aggs = F.min("ingested_at").alias("landed_at"), F.min("seq").alias("seq")
    lines = typed_lines.groupBy(dedup_key).agg(*first_seen_aggs)
    joined = salted_join(
        lines, staged(decisions, "decisions"), APPLICATION_KEY, sampled_from=typed_lines
    )
    is_late = F.col("landed_at") > F.col("decided_at")
    accounts = joined.groupBy(*decisions.columns, "account_number").agg(
        F.count_if(~is_late).alias("known_lines"),
        F.count_if(is_late).alias("late_lines"),
        F.min(F.when(is_late, F.col("landed_at"))).alias("first_late_at"),
        total(positive_or_null("deposits"), ~is_late).alias("known_revenue"),
        total(positive_or_null("deposits"), is_late).alias("late_revenue"),
        total(positive_or_null("withdrawals"), is_late).alias("late_debits"),
    )
    applications = accounts.groupBy(decisions.columns).agg(
        *(F.sum(name).alias(name) for name in ("known_lines", "late_lines")),
        F.min("first_late_at").alias("first_late_at"),
        F.count_if(F.col("known_lines") == 0).alias("late_accounts"),
        *(
            F.sum(name).alias(name)
            for name in ("known_revenue", "late_revenue", "late_debits")
        ),
    )
    return applications.filter("late_lines > 0")
