"""Small test cases whose expected results were calculated by hand, without any SQL."""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from lendlake.operators import links
from lendlake.plans.graph import strong_components
from lendlake.queries import (
    accounts,
    cash_flow,
    portfolio,
    quality,
    service,
    statements,
    underwriting,
)
from tests.support import (
    NOON,
    DataFolder,
    make_bronze_rows,
    seconds_later,
    collect_sorted_values,
)


def make_reply(reply_id, email, request_id, **data):
    return (
        reply_id,
        reply_id,
        0,
        email,
        request_id,
        NOON,
        200,
        json.dumps({"data": data}),
    )


@pytest.fixture
def run(spark, own_data):
    def run_query(query, *lines):
        own_data.land("bronze_transactions", make_bronze_rows(*lines))
        return collect_sorted_values(query(spark, own_data.path), "*")

    return run_query


@pytest.fixture(scope="module")
def decided(spark, tmp_path_factory):
    """Return a query runner over three single-day applications and two monthly-burn-only policies.

    | application | in     | out    | burn  | annual revenue | current     | proposed    |
    | ada, R1     | 10,000 |        | < 0   | 20,000         | Low, 2,000  | Low, 4,000  |
    | Ada, R2     |  7,000 | 10,000 | 1,000 | 14,000         | High, 700   | Low, 2,800  |
    | bo, R3      | 14,000 | 23,000 | 3,000 | 28,000         | High, 1,400 | no tier     |
    """
    data = DataFolder(tmp_path_factory.mktemp("decided"))
    columns = "email request_id request_date_time financial_institution deposits withdrawals balance"
    lines = [
        ("ada", "R1", "2024-02-01 09:00:00", "North", "10,000", "", "500"),
        ("Ada", "R2", "2024-03-01 09:00:00", "North", "7,000", "10,000", "800"),
        ("bo", "R3", "2024-02-01 09:00:00", "South", "14,000", "23,000", "900"),
    ]
    data.land(
        "bronze_transactions",
        make_bronze_rows(*(dict(zip(columns.split(), v)) for v in lines)),
    )
    bands = [
        ("current", None, 0.0, 1),
        ("current", 0.0, None, 3),
        ("proposed", None, 2000.0, 1),
    ]
    data.land(
        "score_bands",
        [
            (n, p, "monthly_burn", lo, hi, None, False, s)
            for n, (p, lo, hi, s) in enumerate(bands)
        ],
    )
    # A guardrail of 50,000, a 10% holdback, terms of 7 days and 4 weeks, and a unit of 100.
    terms = (Decimal(50_000), Decimal("0.1"), 7, 4, "weekly", 100)
    tiers = [
        (1, "current", "Low", None, 2.0, Decimal("0.1"), *terms),
        (2, "current", "High", 2.0, None, Decimal("0.05"), *terms),
        (3, "proposed", "Low", None, None, Decimal("0.2"), *terms),
    ]
    data.land("risk_tiers", tiers)
    replies = [
        make_reply(1, "Ada", "R2", risk_tier="High", credit_limit=9),
        make_reply(2, "Ada", "R2", risk_tier="Low", credit_limit=1000),
        make_reply(3, "bo", "R3", risk_tier="Low", credit_limit=1300),
        make_reply(4, "cy", "R4", credit_limit=5),
    ]
    data.land("decision_responses", replies)
    return lambda query: collect_sorted_values(query(spark, data.path), "*")


def test_exposure_uses_latest_application_per_customer(decided):
    total = (2, 2, 2100, 2100, 8400)
    north = (1, 1, 700, 700, 2800)
    south = (1, 1, 1400, 1400, 5600)
    assert decided(portfolio.portfolio_exposure) == [
        ("all", "*", "*", *total),
        ("bank", "North", "*", *north),
        ("bank", "South", "*", *south),
        ("bank_tier", "North", "High", *north),
        ("bank_tier", "South", "High", *south),
        ("tier", "*", "High", *total),
    ]


def test_repeat_applicant_is_compared_with_previous_application(decided):
    assert decided(portfolio.repeat_applicant_changes) == [
        ("Ada", "R2", "ada", 2, "R1", "Low", "High", -3000, 300, -1300)
    ]


def test_policy_change_moves_applications_between_tiers(decided):
    assert decided(portfolio.policy_change_impact) == [
        ("High", "", 1, 1400, 0, 0, 1),
        ("High", "Low", 1, 700, 2800, 1, 0),
        ("Low", "Low", 1, 2000, 4000, 1, 0),
    ]


def test_decision_service_agreement(decided):
    assert decided(portfolio.decision_service_agreement) == [
        ("High", "Low", 2, 2, 2100, 2300, 200),
        ("Low", "absent", 1, 0, None, None, None),
        ("absent", "", 1, 0, None, None, None),
    ]


def test_decision_reasons_list_adverse_score_factors(decided):
    assert decided(underwriting.decision_reasons) == [
        ("Ada", "R2", 1, "monthly_burn", 1000, None, 3, 2),
        ("bo", "R3", 1, "monthly_burn", 3000, None, 3, 2),
    ]


def test_advance_is_fully_repaid_on_last_day(decided):
    assert decided(underwriting.advance_affordability) == [
        ("Ada", "R2", 700, 7, 1, 0, 0, 100),
        ("ada", "R1", 1000, 7, 1, 0, 1, -500),
        ("bo", "R3", 1400, 7, 1, 0, 1, -500),
    ]


def test_batch_quality_monitor(run):
    batch_1 = [{"description": str(n)} for n in range(19)] + [{"login_id": None}]
    batch_2 = [
        {"description": "0"},
        {"date": "soon"},
        {"deposits": "1", "withdrawals": "0.00"},
    ]
    lines = batch_1 + [
        line | {"batch_no": 2, "financial_institution": "North"} for line in batch_2
    ]
    assert run(quality.batch_quality_monitor, *lines) == [
        (1, "", 20, 1, 0, 0, 0, False),
        (2, "North", 3, 0, 1, 1, 1, True),
    ]


def test_request_tags(run):
    tags = [" user = 1,note=a=b,bare,=5,empty=", "user=2,User=1", "user=2", None]
    assert [
        row[2:]
        for row in run(statements.parse_request_tags, *({"tag": t} for t in tags))
    ] == [
        ("User", "1", False),
        ("empty", "", False),
        ("note", "a=b", False),
        ("user", "1", True),
        ("user", "2", True),
    ]


def test_deduplication_compares_raw_amount_strings(run):
    rent = {"email": "ada", "description": "Rent", "withdrawals": "1,200.00"}
    duplicate = rent | {
        "email": "ADA",
        "request_id": "R2",
        "account_number": "7",
        "deposits": "",
    }
    lines = [rent, duplicate, rent | {"withdrawals": "1200.00"}, rent | {"email": ""}]
    assert run(statements.dedupe_transactions, *lines) == [
        (1, "ada", "R1", "100", "2024-01-15", "Rent", "", "1,200.00", "", 2),
        (3, "ada", "R1", "100", "2024-01-15", "Rent", "", "1200.00", "", 1),
    ]


def test_valid_accounts(run, own_data):
    files = [("a", None), ("a", ""), ("b", None), ("", "x.csv")]
    own_data.land(
        "bank_accounts", [{"account_id": a, "statement_file": f} for a, f in files]
    )
    assert run(
        accounts.flag_valid_accounts, *({"account_id": a} for a in [*"aabA", "", None])
    ) == [
        ("", 2, False, False),
        ("A", 1, False, False),
        ("a", 2, True, True),
        ("b", 1, True, False),
    ]


def test_frequent_counterparties(run):
    descriptions = [f" Corner\tshop #{n}" for n in range(1496)]
    descriptions += ["Rent", "Rent", "Rent", "Once", "#1", None]
    assert run(
        portfolio.frequent_counterparties, *({"description": d} for d in descriptions)
    ) == [
        ("CORNER SHOP", 1496, 1500),
        ("RENT", 3, 1500),
    ]


def test_balance_series_starts_on_first_calendar_date(run):
    lines = {"date": "2023-01-02", "balance": "1234.5"}, {
        "date": "2023-01-04",
        "balance": "-7",
    }
    assert [row[2:] for row in run(cash_flow.balance_series, *lines)] == [
        (1, date(2023, 1, 1), None, None),
        (2, date(2023, 1, 2), 1234.5, "$1,234.50"),
        (3, date(2023, 1, 3), 1234.5, "$1,234.50"),
        (4, date(2023, 1, 4), -7, "$-7.00"),
    ]


def test_only_new_transactions_make_decision_stale(run, own_data):
    own_data.land(
        "decision_responses",
        [make_reply(5, "ada@shop.example", "R1"), make_reply(6, "bo", "R1")],
    )
    after_decision = {"ingested_at": seconds_later(1)}
    lines = [
        {"deposits": "1,000"},
        {"deposits": "1000.00"} | after_decision,
        {"deposits": "1000.50"} | after_decision,
        {"withdrawals": "30", "account_number": None} | after_decision,
        {"email": "bo"},
    ]
    assert run(service.stale_decisions, *lines) == [
        (
            "ada@shop.example",
            "R1",
            5,
            NOON,
            None,
            1,
            2,
            seconds_later(1),
            1,
            1000,
            1000.5,
            30,
        )
    ]


def test_distributed_search_detects_transfer_cycles(run, monkeypatch):
    monkeypatch.setattr(
        links, "strong_components", partial(strong_components, max_task_edges=1)
    )
    transfers = zip("12333", "23114", ["ada", "Ada", "bo", "bo", "bo"])
    lines = (
        dict(
            account_number=src,
            description=f"TRANSFER TO {dst}",
            email=email,
            withdrawals="5",
        )
        for src, dst, email in transfers
    )
    assert run(portfolio.circular_transfer_groups, *lines) == [
        ("1", "1", 3, 2, 5),
        ("2", "1", 3, 2, 5),
        ("3", "1", 3, 2, 10),
    ]
