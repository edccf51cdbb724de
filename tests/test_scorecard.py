from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from lendlake.errors import InvalidInput
from lendlake.jobs import underwriting
from lendlake.operators import scorecard
from lendlake.operators.policy import Policy, range_problems
from lendlake.queries.inputs import Inputs
from lendlake.queries.underwriting import underwrite_with_observed_debt
from lendlake.schemas import RISK_FACTORS
from tests.support import (
    LARGE_DATA_SETTINGS,
    bronze,
    make_df,
    collect_rows,
    settings,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")

INFINITY = float("inf")
DEFAULT_METRICS = {
    "estimated_annual_revenue": 120_000.0,
    "smart_revenue": 120_000.0,
    "average_daily_balance": 5_000.0,
    "most_recent_balance_across_bank_accounts": 4_000.0,
    "revenue_recent_90d": 30_000.0,
    "revenue_91_to_180d": 25_000.0,
    "debits_recent_90d": 33_000.0,
    "existing_debt_payments_consideration": 0.0,
    "average_weekly_revenue": 1_000.0,
}


def metrics(*cases):
    schema = "email string, request_id int, " + ", ".join(
        f"{name} double" for name in DEFAULT_METRICS
    )
    return make_df(
        schema,
        [DEFAULT_METRICS | {"request_id": n} | case for n, case in enumerate(cases)],
    )


def bands(*rules):
    defaults = {
        "policy": "current",
        "factor": "monthly_burn",
        "is_null_default": False,
        "score": 1,
    }
    return make_df(
        "score_bands",
        [defaults | {"band_id": n} | rule for n, rule in enumerate(rules)],
    )


def tiers(*rules):
    defaults = {
        "policy": "current",
        "risk_tier": "Low",
        "capacity_pct": Decimal("0.1"),
        "debt_guardrail": Decimal(10_250),
        "holdback_pct": Decimal("0.1"),
        "card_term_days": 35,
        "length_multiplier_in_weeks": 12,
        "rounding_unit": 500,
    }
    return make_df(
        "risk_tiers", [defaults | {"tier_id": n} | rule for n, rule in enumerate(rules)]
    )


def collect_in_request_order(df, *columns):
    return [row[1:] for row in collect_sorted_values(df, "request_id", *columns)]


def test_risk_factors_are_null_on_zero_denominator_or_null_input():
    factors = scorecard.risk_factors(
        metrics({}, dict.fromkeys(DEFAULT_METRICS, 0.0), dict.fromkeys(DEFAULT_METRICS))
    )
    assert collect_in_request_order(factors, *RISK_FACTORS) == [
        (0.5, 0, 0.2, 0.8, 1000, 4),
        (None, None, None, None, 0, None),
        (None,) * 6,
    ]


def test_band_matching_handles_boundaries_overlaps_gaps_and_defaults():
    rules = bands(
        {"policy": "proposed"},
        {"lo": 0.0, "hi": 0.1},
        {"lo": 0.05, "hi": 1.0},
        {"is_null_default": True},
        {"factor": "years_in_business", "label": "more than 5 years"},
        {"factor": "years_in_business", "label": "More than 5 years"},
    )
    recent_debits = [30_000.0, 30_000.29, 30_000.3, 30_003.0, None]
    factors = scorecard.risk_factors(
        metrics(*({"debits_recent_90d": amount} for amount in recent_debits))
    )
    scored = scorecard.score_risk_factors(factors, Policy.load("current", rules))
    assert collect_in_request_order(scored, "bands.monthly_burn.band_id") == [
        (1,),
        (1,),
        (2,),
        (None,),
        (3,),
    ]
    assert set(collect_in_request_order(scored, "bands.years_in_business.band_id")) == {
        (5,)
    }


def test_computes_credit_limits_and_offer_amounts():
    cases = metrics(
        {},
        {"smart_revenue": 99_999.99, "average_weekly_revenue": 999.99},
        {
            "existing_debt_payments_consideration": 50_000.0,
            "average_weekly_revenue": 20_000.0,
        },
        {"smart_revenue": None, "average_weekly_revenue": None},
        {"debits_recent_90d": None},
    )
    decisions = scorecard.decide(cases, Policy.load("current", bands({}), tiers({})))
    amount_columns = [
        f"{offer}_approval_amount" for offer in ("credit", "card", "capital")
    ]
    assert collect_in_request_order(
        decisions, "risk_tier", "credit_limit", *amount_columns
    ) == [
        ("Low", 10_250, 10_000, 500, 1_000),
        ("Low", 9_999.999, 9_500, 0, 1_000),
        ("Low", 0, 0, 10_000, 10_250),
        ("Low", None, None, None, None),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        ({"rounding_unit": 0}, (10_250, None, None, None)),
        ({"rounding_unit": 2**31 - 1}, (10_250, 0, 0, 0)),
        ({"debt_guardrail": None}, (None, None, 500, None)),
    ],
)
def test_tier_term_edge_cases(terms, expected):
    decisions = scorecard.decide(
        metrics({}), Policy.load("current", bands({}), tiers({"hi": 1.0}, terms, {}))
    )
    amount_columns = [
        f"{offer}_approval_amount" for offer in ("credit", "card", "capital")
    ]
    assert collect_in_request_order(
        decisions, "tier_id", "credit_limit", *amount_columns
    ) == [(1, *expected)]


def test_filtering_offers_does_not_duplicate_policy_expressions(spark, landed):
    approved = (
        Inputs(spark, landed.path).decisions().filter("capital_approval_amount > 0")
    )
    plan = approved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("round(") <= len(RISK_FACTORS)


def test_detects_range_gaps_and_overlaps():
    rules = bands(
        {"lo": 0.0, "hi": 5.0},
        {"lo": 1.0, "hi": 2.0},
        {"lo": 6.0, "hi": 7.0},
        {"is_null_default": True},
        {"factor": "years_in_business", "label": "New"},
    )
    problems = range_problems(rules, tiers({"hi": 2.0}, {"lo": 2.0}))
    assert collect_sorted_values(problems, "factor", "lo", "hi", "problem") == [
        ("monthly_burn", -INFINITY, 0, "gap"),
        ("monthly_burn", 1, 2, "overlap"),
        ("monthly_burn", 5, 6, "gap"),
        ("monthly_burn", 7, INFINITY, "gap"),
    ]


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_SETTINGS])
def test_policy_supports_thousands_of_rules(spark, plan):
    bands_df = bands(
        *({"lo": float(n), "hi": n + 2.0, "score": n} for n in range(2500))
    )
    tiers_df = tiers(*({"lo": float(n), "hi": n + 1.0} for n in range(2500)))
    cases = metrics(
        {}, {"debits_recent_90d": 37_500.0}, {"debits_recent_90d": 40_000.0}
    )
    with settings(spark, plan):
        decisions = scorecard.decide(cases, Policy.load("current", bands_df, tiers_df))
        actual = collect_in_request_order(
            decisions, "bands.monthly_burn.band_id", "tier_id"
        )
    assert actual == [(999, 999), (2499, 2499), (None, None)]


def test_unknown_policy_raises_before_writing_to_lake(lake):
    rules = bands({}), tiers({})
    with pytest.raises(InvalidInput, match="curent"):
        underwriting.decide_pending_applications(
            lake, bronze({}), Policy.load("curent", *rules)
        )
    with pytest.raises(InvalidInput, match="curent"):
        underwriting.underwrite_applications(lake, bronze({}), *rules, "curent")
    assert not Path(lake.root).exists()


def test_underwriting_writes_audit_trail(lake):
    bronze_df = bronze({"deposits": "9,000", "balance": "10"}, {"deposits": "lots"})
    rules = bands({"policy": "trial"}), tiers({"policy": "trial", "lo": 0.0})
    underwriting.underwrite_applications(lake, bronze_df, *rules, "trial")

    (decision,) = collect_rows(lake.table(underwriting.UNDERWRITING).read())
    assert (decision["policy"], decision["revenue_total"]) == ("trial", 9_000)
    assert decision["bands"]["monthly_burn"] == {"band_id": 0, "score": 1}
    assert decision["credit_approval_amount"] == 1_500
    assert collect_sorted_values(
        lake.report("policy_ranges").read(), "factor", "hi"
    ) == [("average_risk_score", 0)]
    assert collect_sorted_values(
        lake.quarantine("transactions").read(), "deposits"
    ) == [("lots",)]


def test_observed_debt_reduces_remaining_capacity(spark, landed):
    def index_by_application(rows):
        return {(row["email"], row["request_id"]): row for row in rows}

    debts = index_by_application(landed.defined("debt_payment_metrics"))
    baseline = index_by_application(landed.defined("underwrite_applications"))
    decisions = index_by_application(
        collect_rows(underwrite_with_observed_debt(spark, landed.path))
    )
    assert decisions.keys() == baseline.keys()
    for application, decision in decisions.items():
        debt_payments = debts[application]["existing_debt_payments_consideration"]
        assert decision["debt_used"] == debt_payments
        if not debt_payments:
            assert decision == pytest.approx(baseline[application])
        elif (capacity := decision["debt_maximum_capacity"]) is not None:
            assert decision["debt_remaining_capacity"] == pytest.approx(
                max(capacity - debt_payments, 0)
            )


def test_retry_after_ledger_failure_does_not_duplicate_decisions(lake):
    policy = Policy.load("current", bands({}), tiers({}))
    lake.ledger.replace(
        make_df("application_ledger", [("ada@shop.example", "sent", "SENT")])
    )
    bronze_df = bronze(
        {"deposits": "100"},
        {"request_id": "sent", "date": "2024-05-01"},
        {"request_id": "unreadable", "date": ""},
    )
    with mock.patch.object(lake.ledger, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        underwriting.decide_pending_applications(lake, bronze_df, policy)

    underwriting.decide_pending_applications(lake, bronze_df, policy)
    decisions = lake.table(underwriting.DECISIONS).read()
    assert collect_sorted_values(decisions, "request_id", "revenue_91_to_180d") == [
        ("R1", 100)
    ]
    assert collect_sorted_values(lake.ledger.read(), "request_id", "status") == [
        ("R1", "SCORED"),
        ("sent", "SENT"),
        ("unreadable", "PENDING"),
    ]
