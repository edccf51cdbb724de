"""In-house credit decisions based on a policy from the policy tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles
from lendlake.jobs.marts import quarantine_invalid_rows
from lendlake.jobs.transform import merge_into_ledger
from lendlake.operators.days import application_days
from lendlake.operators.metrics import credit_metrics
from lendlake.operators.policy import Policy, range_problems
from lendlake.operators.scorecard import decide
from lendlake.operators.series import Calendar
from lendlake.plans.staging import run_concurrently
from lendlake.schemas import APPLICATION_KEY, PENDING, SCORED
from lendlake.sources.lake import Lake

CURRENT_POLICY = "current"
UNDERWRITING = "underwriting"
DECISIONS = "decisions"


def _compute_decisions(
    day_summaries: DataFrame, policy: Policy, calendar: Calendar
) -> DataFrame:
    return decimals_to_doubles(decide(credit_metrics(day_summaries, calendar), policy))


def underwrite_applications(
    lake: Lake,
    bronze: DataFrame,
    bands: DataFrame,
    tiers: DataFrame,
    policy_name: str = CURRENT_POLICY,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Underwrite every application and write metrics, scores, terms and offers to one table.

    Unparseable rows are quarantined, and gaps and overlaps in the policy's ranges are reported.
    An unknown policy raises an error before any write.
    """
    policy = Policy.load(policy_name, bands, tiers)
    policy.require_rules(bronze)

    def write_decisions() -> DataFrame:
        day_summaries = application_days(bronze)
        return lake.table(UNDERWRITING).replace(
            _compute_decisions(day_summaries, policy, calendar)
        )

    def write_range_report() -> DataFrame:
        problems = range_problems(bands, tiers).filter(F.col("policy") == policy_name)
        return lake.report("policy_ranges").replace(problems)

    decisions, *_ = run_concurrently(
        lake.spark,
        write_decisions,
        write_range_report,
        lambda: quarantine_invalid_rows(lake, bronze),
    )
    return decisions


def decide_pending_applications(
    lake: Lake, bronze: DataFrame, policy: Policy, calendar: Calendar = Calendar()
) -> DataFrame:
    """Underwrite each PENDING application once and mark it SCORED.

    Returns the ledger snapshot from before the status update. Decisions are written first, so if
    the job fails before updating the ledger, the next run reuses them and only updates statuses.
    An unknown policy raises an error before any write.
    """
    policy.require_rules(bronze)
    merge_into_ledger(lake, bronze)
    ledger = lake.ledger.read()
    decisions = lake.table(DECISIONS)
    pending = ledger.filter(F.col("status") == PENDING)
    undecided = pending
    if decisions.exists():
        undecided = pending.join(decisions.read(), APPLICATION_KEY, "left_anti")

    # Anchor dates use all rows, since a decided application may share a login with a pending one.
    day_summaries = application_days(bronze).join(
        undecided, APPLICATION_KEY, "left_semi"
    )
    decisions.append(_compute_decisions(day_summaries, policy, calendar))
    scored = pending.join(decisions.read(), APPLICATION_KEY, "left_semi")
    lake.ledger.upsert(scored.withColumn("status", F.lit(SCORED)))
    return ledger
