import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.jobs import transform
from lendlake.jobs.ingest import (
    ingest_statements,
    ingest_with_registry,
    verify_registered_accounts,
)
from lendlake.operators import cleaning
from lendlake.operators.ingestion import account_transactions
from lendlake.operators.quality import check_idempotency
from lendlake.queries import loading
from lendlake.sources.lake import Lake
from tests import plain
from tests.support import (
    LARGE_DATA_SETTINGS,
    NOON,
    assert_same_rows,
    bronze,
    make_bronze_rows,
    failing_writes_to,
    make_df,
    collect_rows,
    count_rows_per_partition,
    settings,
    collect_sorted_values,
)


def response(response_id, account_number, *transactions):
    body = json.dumps({"Statements": [{"Transactions": transactions}]})
    return make_df(
        "statement_responses", [(response_id, account_number, NOON, 200, body)]
    )


def test_ingest_appends_and_reports_skipped_entries(lake):
    accounts_df = make_df(
        "bank_accounts", [(1, "id-1", "123"), (2, "", "123"), (3, "id-3", None)]
    )
    ingest_statements(lake, accounts_df, response(1, "123"))
    assert not lake.bronze.exists()

    for response_id in (2, 3):
        ingest_statements(
            lake,
            accounts_df,
            response(response_id, "123", {"Date": "d", "Till No": "4"}),
        )
    rows = collect_rows(lake.bronze.read().select("account_id", "date", "extras"))
    assert rows == 2 * [{"account_id": "id-1", "date": "d", "extras": {"till_no": "4"}}]
    assert collect_sorted_values(
        lake.report("skipped_accounts").read(), "entry_no"
    ) == [(2,), (3,)]


def test_hot_account_responses_are_parsed_once_and_joined_without_skew(spark):
    accounts_df = make_df(
        "bank_accounts", [(n, f"id{n}", "hot" if n else "1") for n in range(1001)]
    )
    body = json.dumps({"Statements": [{"Transactions": [{"Date": "d"}]}]})
    response_rows = [(n, "hot" if n else "1", NOON, 200, body) for n in range(301)]
    with settings(spark, LARGE_DATA_SETTINGS):
        transactions_df = account_transactions(
            accounts_df, make_df("statement_responses", response_rows)
        )
        partition_sizes = count_rows_per_partition(transactions_df)
        assert (
            sum(partition_sizes)
            == transactions_df.select("seq").distinct().count()
            == 300_001
        )
    assert max(partition_sizes) < sum(partition_sizes) / 4
    plan_above_join = (
        transactions_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .split("Join")[0]
    )
    assert "from_json" not in plan_above_join


def test_ingest_accepts_valid_json_registry_and_rejects_invalid(lake, tmp_path):
    path = tmp_path / "registry.json"
    response_df = response(
        1, "123", {"Email": "ADA"}, {"Email": "eve"}, {"Email": "Bo"}, {}
    )
    for expected_error in ("missing", "malformed"):
        with pytest.raises(InvalidInput, match=expected_error):
            ingest_with_registry(lake, str(path), response_df)
        path.write_text('{"accounts": [')
    assert not Path(lake.root).exists()

    holder = {"Email": "Ada"}
    entries = [
        {"Id": "a", "AccountNumber": n, "Holder": holder} for n in ("123", "9", "")
    ]
    path.write_text(
        json.dumps({"accounts": [*entries, {"Id": "b", "AccountNumber": "123"}]})
    )
    verification_df = verify_registered_accounts(
        lake, ingest_with_registry(lake, str(path), response_df)
    )
    assert collect_sorted_values(
        verification_df, "position", "row_count", "own_rows", "foreign_email", "verdict"
    ) == [
        (1, 4, 1, "bo", "other_holder"),
        (2, 0, 0, None, "no_rows"),
        (4, 4, 0, None, "unverified"),
    ]


def test_requested_extra_key_is_promoted_to_silver_column(lake):
    response_df = response(1, "123", {"Till No": "4", "Memo": "x"}, {})
    accounts_df = make_df("bank_accounts", [(1, "a", "123")])
    ingest_statements(lake, accounts_df, response_df, extra_columns=["Till No"])
    transform.transform_statements(lake)
    assert collect_rows(
        lake.silver.read().orderBy("seq").select("till_no", "extras")
    ) == [
        {"till_no": "4", "extras": {"memo": "x"}},
        {"till_no": "", "extras": {}},
    ]


def test_overwrite_fills_extra_columns_by_type_and_resets_the_ledger(lake):
    lake.silver.replace(make_df("old string", [("gone",)]))
    lake.ledger.replace(
        make_df("application_ledger", [("b", "r2", "SENT"), ("z", "r9", "SENT")])
    )
    schema = (
        "email string, request_id string, amount double, `memo.text` string, points int"
    )
    lake.bronze.append(
        make_df(
            schema, [(None, "r1", float("nan"), "x", 1), ("b", "r2", None, None, None)]
        )
    )
    transform.transform_statements(lake, "overwrite")
    assert collect_sorted_values(lake.silver.read(), "*") == [
        ("", "r1", 0, "x", 1),
        ("b", "r2", 0, "", 0),
    ]
    assert collect_sorted_values(lake.ledger.read(), "*") == [
        ("", "r1", "PENDING"),
        ("b", "r2", "PENDING"),
    ]


@pytest.mark.parametrize("write_mode", transform.WRITE_MODES)
def test_missing_or_invalid_bronze_fails_before_any_write(lake, write_mode):
    with pytest.raises(InvalidInput, match="no bronze"):
        transform.transform_statements(lake, write_mode)
    lake.bronze.append(bronze({}).drop("request_id"))
    with pytest.raises(InvalidInput, match="request_id"):
        transform.transform_statements(lake, write_mode)
    assert not lake.silver.exists() and not lake.ledger.exists()


def test_merge_recovers_from_failure_between_writes(spark, lake):
    lake.bronze.append(bronze({"description": "rent"}, {"description": "rent"}))
    transform.transform_statements(lake)
    lake.ledger.upsert(lake.ledger.read().withColumn("status", F.lit("SENT")))

    lake.bronze.append(
        bronze({"description": "rent", "deposits": "9"}, {"request_id": "R2"})
    )
    with failing_writes_to(lake.ledger), pytest.raises(OSError):
        transform.transform_statements(lake)
    lake.bronze.append(bronze({"request_id": "R3"}))

    reopened_lake = Lake(spark, lake.root)
    for _ in range(2):
        transform.transform_statements(reopened_lake)
        silver_rows = collect_sorted_values(
            reopened_lake.silver.read(), "request_id", "deposits"
        )
        assert silver_rows == [("R1", ""), ("R1", ""), ("R2", ""), ("R3", "")]
        ledger_rows = collect_sorted_values(
            reopened_lake.ledger.read(), "request_id", "status"
        )
        assert ledger_rows == [("R1", "SENT"), ("R2", "PENDING"), ("R3", "PENDING")]


def test_upsert_corrections_is_idempotent(lake):
    transform.upsert_corrections(
        lake, bronze({"deposits": "1"}, {"description": "other"})
    )
    for _ in range(2):
        transform.upsert_corrections(lake, bronze({"deposits": "2", "batch_no": 5}))
        silver_rows = collect_sorted_values(
            lake.silver.read(), "deposits", "batch_no", "first_batch_no"
        )
        assert silver_rows == [("", 1, 1), ("2", 5, 1)]


@pytest.mark.parametrize(
    "query",
    [
        loading.transform_statements_merge,
        loading.upsert_silver_corrections,
        loading.merge_loss_audit,
    ],
)
def test_edge_case_keys_across_batches(spark, own_data, query):
    transactions = [
        {"batch_no": 9, "email": None, "description": "", "deposits": "1"},
        {"batch_no": -1, "email": "", "description": None, "deposits": "2"},
        {"batch_no": -1, "description": "caf\N{LATIN SMALL LETTER E WITH ACUTE}"},
        {"batch_no": 9, "description": "cafe\N{COMBINING ACUTE ACCENT}"},
        *(
            {"batch_no": batch_no, "date": None, "account_number": account_number}
            for batch_no in (-1, 9)
            for account_number in ("1", "1", str(batch_no))
        ),
    ]
    own_data.land("bronze_transactions", make_bronze_rows(*transactions))
    own_data.land("application_ledger", [("", "R1", "FAILED")])
    assert_same_rows(query(spark, own_data.path), own_data.defined(query.__name__))


def test_merging_ingested_responses_is_idempotent(spark, landed):
    transactions = plain.build_ingested_lines(
        landed.rows("bank_accounts"), landed.rows("statement_responses")
    )
    applications = {
        (row["email"] or "", row["request_id"] or "") for row in transactions
    }
    assert collect_sorted_values(
        loading.check_idempotency(spark, landed.path), "*"
    ) == [
        ("ledger", len(applications), len(applications), True),
        ("silver", len(transactions), len(transactions), True),
    ]


def test_idempotency_check_detects_row_count_mismatch(spark):
    report_df = check_idempotency(
        {"silver": spark.range(2)}, {"silver": spark.range(3)}
    )
    assert collect_sorted_values(report_df, "*") == [("silver", 2, 3, False)]


def test_statements_are_unioned_by_normalized_column_name(spark):
    first_df = make_df("`Request Date/Time` string, Email string", [("noon", "a")])
    second_df = make_df("EMAIL string, ` Deposits` string", [("b", "5")])
    unioned_df = cleaning.union_statements(first_df, second_df)
    assert unioned_df.columns == ["request_date_time", "email", "_deposits"]
    assert collect_sorted_values(unioned_df, "*") == [
        (None, "b", "5"),
        ("noon", "a", None),
    ]
