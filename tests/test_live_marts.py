"""Check that lazily built marts shuffle each daily summary once and still return the same rows."""

import re

import pytest

from lendlake.jobs import marts
from lendlake.operators import days
from lendlake.plans import joins
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    bronze,
    make_bronze_rows,
    get_final_plan,
    make_df,
    settings,
    collect_sorted_values,
)


def make_edge_case_lines() -> list[dict]:
    """Build bronze rows with unique, shared, multiple or missing logins, plus unparseable rows."""
    request_logins = [
        *((f"R{n}", f"L{n % 30}") for n in range(60)),
        *((f"R{n}", f"second-{n}") for n in range(20)),
        *(
            (request_id, login_id)
            for request_id in (None, "")
            for login_id in (None, "", "L1")
        ),
        ("no login", None),
    ]
    transactions = [
        {
            "request_id": request_id,
            "login_id": login_id,
            "date": day,
            "deposits": "5",
            "balance": str(n),
        }
        for n, (request_id, login_id) in enumerate(request_logins)
        for day in ("2023-01-03", "2023-01-03", f"2023-01-{10 + n % 3}", None)
    ]
    return make_bronze_rows(*transactions, {"email": None, "date": "2023-01-20"})


@pytest.mark.parametrize("name", [marts.DAILY, marts.METRICS])
def test_mart_shuffles_daily_summaries_once(spark, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(
            marts.build_lazy_marts(
                make_df("bronze_transactions", make_edge_case_lines())
            )[name]
        )
    plan_above_scan = plan.partition("FileScan")[0]
    shuffle_keys = re.findall(
        r" Exchange hashpartitioning\((.*?), \d+\)", plan_above_scan
    )
    assert [re.sub(r"#\d+", "", keys) for keys in shuffle_keys] == ["email, request_id"]


def test_marts_match_sql_definitions_for_edge_case_rows(spark, own_data):
    own_data.land("bronze_transactions", make_edge_case_lines())
    with settings(spark, LARGE_DATA_SETTINGS):
        tables = marts.build_lazy_marts(
            make_df("bronze_transactions", make_edge_case_lines())
        )
        assert_same_rows(tables[marts.DAILY], own_data.defined("daily_transactions"))
        assert_same_rows(tables[marts.METRICS], own_data.defined("credit_metrics"))
        assert_same_rows(
            tables[marts.ENRICHED], own_data.defined("transactions_enriched")
        )


@pytest.mark.parametrize(
    "rows", [make_edge_case_lines() * 2, []], ids=["twice", "none"]
)
def test_anchor_days_is_exact_when_bloom_filter_is_saturated(spark, monkeypatch, rows):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 1)
    summaries_df = days.login_days(make_df("bronze_transactions", rows))
    with settings(spark, LARGE_DATA_SETTINGS):
        anchored_df = days.anchor_days(summaries_df, days.login_uses(summaries_df))
        assert anchored_df.dtypes == days.anchor_days(summaries_df).dtypes
        assert collect_sorted_values(anchored_df, "*") == collect_sorted_values(
            days.anchor_days(summaries_df), "*"
        )


def test_anchor_days_aggregates_all_logins_of_an_application(spark):
    summaries_df = days.login_days(bronze(*({"login_id": f"L{n}"} for n in range(500))))
    with settings(spark, LARGE_DATA_SETTINGS):
        anchored_df = days.anchor_days(summaries_df, days.login_uses(summaries_df))
        assert collect_sorted_values(anchored_df, "transaction_count") == [(500,)]
