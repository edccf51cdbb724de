import random
from datetime import date, timedelta

import pytest

from lendlake.operators import enrich, series
from lendlake.operators.days import application_days
from lendlake.operators.metrics import credit_metrics
from lendlake.queries import cash_flow, models, quality
from tests.support import (
    DataFolder,
    assert_same_rows,
    bronze,
    make_bronze_rows,
    collect_rows,
    settings,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def line(application_id, day, deposits="", withdrawals="", balance="", **overrides):
    keys = dict.fromkeys(("email", "request_id", "login_id"), application_id)
    return (
        keys
        | {
            "date": day,
            "deposits": deposits,
            "withdrawals": withdrawals,
            "balance": balance,
        }
        | overrides
    )


def build_application_days(*lines):
    return application_days(bronze(*lines))


# Application "a" has transactions exactly 365, 180, 91 and 90 days before its anchor date,
# and two on the anchor date itself.
WORKED_EXAMPLE = [
    line("a", "2023-02-09", "50", "", "50"),
    line("a", "2023-08-13", "100", "", "150"),
    line("a", "2023-11-10", "", "30", "120"),
    line("a", "2023-11-11", "200", "", "320"),
    line("a", "2024-02-08", "400", "", "400", account_number="200"),
    line("a", "2024-02-09", "10", "", "330"),
    line("a", "2024-02-09", "", "25", "305"),
    line("b", "2024-01-15", "", "20", "980"),
    line("c", "2024-01-10", "100", "", "100"),
    line("c", "2024-01-11", "5", "", ""),
]


def test_credit_metrics_match_worked_example():
    expected = {
        "email": ["a", "b", "c"],
        "revenue_total": [760, 0, 105],
        "revenue_recent_90d": [610, 0, 105],
        "revenue_91_to_180d": [100, 0, 0],
        "debits_total": [55, 20, 0],
        "debits_recent_90d": [25, 20, 0],
        "debits_91_to_180d": [30, 0, 0],
        "average_daily_balance": [236.21, 980, 100],
        "most_recent_balance_across_bank_accounts": [305, 980, None],
        "estimated_annual_revenue": [1520, 0, 210],
        "average_daily_revenue": [2.08, 0, 52.5],
        "average_daily_expense": [0.15, 20, 0],
        "smart_revenue": [1520, 980, None],
        "average_weekly_revenue": [253.33, None, 105],
    }
    metrics = credit_metrics(build_application_days(*WORKED_EXAMPLE))
    assert collect_sorted_values(metrics, *expected) == list(zip(*expected.values()))


@pytest.mark.parametrize(
    ("year_aware", "revenues"), [(False, (60, 460)), (True, (10, 410))]
)
def test_daily_series_matches_worked_example(year_aware, revenues):
    daily = series.daily_transactions(
        build_application_days(*WORKED_EXAMPLE), year_aware=year_aware
    )
    rows = collect_sorted_values(
        daily,
        "email",
        "date",
        "revised_average_balance",
        "daily_revenue",
        "weekly_revenue",
    )
    assert len(rows) == 3 * 365
    assert [
        sum(row[0] == email and row[2] is None for row in rows) for email in "abc"
    ] == [184, 364, 363]
    assert ("a", date(2024, 2, 9), 317.5, *revenues) in rows
    assert ("a", date(2023, 11, 10), 120, None, None) in rows


def test_series_length_and_bounds_are_configurable():
    days = build_application_days(
        line("a", "2030-01-01", balance="1"),
        line("a", "2030-01-03", balance="2"),
        line("a", "2030-01-11", balance="3", login_id="other"),
    )
    calendar = series.Calendar(date(2030, 1, 2), date(2030, 1, 10), series_days=3)
    daily = series.daily_transactions(days, calendar)
    assert collect_sorted_values(daily, "date", "revised_average_balance") == [
        (date(2030, 1, 2), None),
        (date(2030, 1, 3), 2),
        (date(2030, 1, 9), 2),
        (date(2030, 1, 10), 2),
    ]
    assert collect_sorted_values(
        credit_metrics(days), "average_daily_balance", "smart_revenue"
    ) == [(None, 3)]


def test_annualization_factor_is_configurable():
    metrics = credit_metrics(
        build_application_days(line("a", "2024-01-15", "10.01")), annualization_factor=4
    )
    assert collect_sorted_values(metrics, "estimated_annual_revenue") == [(40.04,)]


def test_half_cents_round_away_from_zero():
    balances = {
        "up": ["1.00", "1.01"],
        "down": ["-1.00", "-1.01"],
        "big": ["999999999999.99"] * 3,
    }
    days = build_application_days(
        *(
            line(name, "2024-01-15", balance=b)
            for name, values in balances.items()
            for b in values
        )
    )
    assert collect_sorted_values(credit_metrics(days), "average_daily_balance") == [
        (-1.01,),
        (1.01,),
        (999999999999.99,),
    ]


def test_casts_valid_values_and_rejects_malformed_values():
    valid_dates = ["2024-02-29", "2024-02-29 25:61", "2024-02-29T\n"]
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        " 2024-02-29",
        "0000-01-01",
    ]
    valid_amounts = {
        None: None,
        "": None,
        "-0": 0,
        ",1,2.5": 12.5,
        "000000000007.05": 7.05,
    }
    invalid_amounts = [
        ",",
        "1.",
        ".5",
        "+1",
        "1.234",
        "1e3",
        " 1",
        "1\n",
        "1234567890123",
        "٣",
    ]
    bronze_df = bronze(
        *({"date": text} for text in valid_dates + invalid_dates),
        *({"balance": text} for text in [*valid_amounts, *invalid_amounts]),
    )
    typed_rows = collect_sorted_values(
        enrich.cast_statement_types(bronze_df), "seq", "date", "balance"
    )
    assert [day for _, day, _ in typed_rows[:3]] == [date(2024, 2, 29)] * 3
    assert [balance for _, _, balance in typed_rows[3:]] == list(valid_amounts.values())
    rejected_rows = collect_sorted_values(
        enrich.unreadable_values(enrich.unreadable_rows(bronze_df)), "seq", "raw_value"
    )
    assert [text for _, text in rejected_rows] == [
        text or "" for text in invalid_dates + invalid_amounts
    ]


def test_anchor_and_lookback_dates_ignore_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        anchored = enrich.anchored_transactions(bronze({"date": "2024-02-09 23:30:00"}))
        (row,) = collect_rows(enrich.transactions_enriched(anchored))
    assert [
        str(value) for name, value in row.items() if name.startswith("most_recent")
    ] == [
        "2024-02-09 00:00:00",
        "2024-01-10",
        "2023-12-11",
        "2023-11-11",
        "2023-08-13",
        "2023-02-09",
    ]


def test_calendar_dimension(spark):
    days = collect_sorted_values(
        series.calendar_dimension(spark), "date_day", "iso_week", "iso_weekday"
    )
    assert (len(days), days[0], days[-1]) == (
        1096,
        (date(2023, 1, 1), 52, 7),
        (date(2025, 12, 31), 1, 3),
    )


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Generate random transactions covering period boundaries, shared logins and calendar bounds."""
    choice = random.Random(7).choice
    anchor_dates = [
        "1900-01-01",
        "2022-12-31",
        "2023-01-20",
        "2024-01-20",
        "2024-01-21",
        "2025-01-20",
    ]
    anchor_dates += ["2025-12-31", "2026-03-01", "2099-12-31"]
    day_offsets = [
        0,
        0,
        1,
        2,
        6,
        7,
        14,
        21,
        29,
        30,
        60,
        89,
        90,
        91,
        179,
        180,
        181,
        364,
        365,
        366,
        371,
        730,
    ]
    amounts = [None, "", "0.00", "-3.10", "0.01", "7.77", "1,200.05", "999999999.99"]
    lines = []
    for applicant_id in range(60):
        logins = [choice(anchor_dates) for _ in range(choice([1, 1, 2, 3]))]
        for _ in range(choice([1, 2, 5, 40])):
            login = choice(logins)
            lines.append(
                {
                    "email": choice(
                        [f"{applicant_id}@shop.example"] * 8
                        + [f"{applicant_id}@SHOP.example", None]
                    ),
                    "login_id": login,
                    "account_number": choice(["1", "1", "2", "", None]),
                    "batch_no": choice([1, 2, 3]),
                    "date": str(
                        date.fromisoformat(login) - timedelta(choice(day_offsets))
                    ),
                    "description": choice(
                        [None, "Rent #12", " RENT\t#7", "rent\N{NO-BREAK SPACE}"]
                    ),
                    "subcategory": choice(
                        [None, "rent", "Rent", "loan_payment", "credit_card_payment"]
                    ),
                    **{
                        name: choice(amounts)
                        for name in ("deposits", "withdrawals", "balance")
                    },
                }
            )
    data = DataFolder(tmp_path_factory.mktemp("tangled"))
    data.land("bronze_transactions", make_bronze_rows(*lines))
    return data


@pytest.mark.parametrize(
    "query",
    [
        models.daily_transactions,
        models.credit_metrics,
        models.credit_metrics_corrected,
        models.debt_payment_metrics,
        models.incremental_metrics_refresh,
        cash_flow.daily_balance_across_accounts,
        cash_flow.lookback_period_totals,
        cash_flow.month_end_metrics_history,
        cash_flow.monthly_cash_flow,
        cash_flow.overdraft_spells,
        cash_flow.recurring_payments,
        cash_flow.revenue_concentration,
        cash_flow.revenue_net_of_transfers,
        cash_flow.rolling_revenue,
        quality.running_balance_breaks,
        quality.statement_coverage,
    ],
)
def test_query_matches_reference_on_edge_cases(spark, tangled, query):
    assert_same_rows(query(spark, tangled.path), tangled.defined(query.__name__))
