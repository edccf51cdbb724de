"""End-to-end tests that compare pipeline output with the SQL definition run on Python-parsed rows."""

import json
from unittest import mock

import pytest

from lendlake.errors import InvalidInput
from lendlake.jobs import ad_hoc, marts, refresh
from lendlake.jobs.refresh import refresh_metrics
from lendlake.queries import models, quality
from lendlake.queries.inputs import Inputs
from lendlake.schemas import BRONZE_SCHEMA, STATEMENT_COLUMNS, TRANSACTION_KEY
from lendlake.streaming.metrics import stream_credit_metrics
from tests import plain
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    bronze,
    make_bronze_rows,
    failing_writes_to,
    collect_rows,
    settings,
    collect_sorted_values,
)


def compute_metrics(lines, own_data):
    own_data.land(
        "bronze_transactions", [line | {"seq": seq} for seq, line in enumerate(lines)]
    )
    return own_data.defined("credit_metrics")


def test_csv_upload_metrics_match_sql_definition(spark, landed, own_data):
    files = sorted(landed.rows("statement_files"), key=lambda file: file["file_name"])
    lines = [line for file in files for line in plain.parse_csv_lines(file["content"])]
    assert_same_rows(
        models.run_analysis_csv_upload(spark, landed.path),
        compute_metrics(lines, own_data),
    )


def test_latest_feed_metrics_match_sql_definition(spark, landed, own_data):
    feeds = sorted(
        landed.rows("transaction_feeds"),
        key=lambda feed: (feed["fetched_at"], feed["feed_id"]),
    )
    latest_by_email = {
        feed["email"].lower(): feed for feed in feeds if plain.parse_feed_lines(feed)
    }
    lines = [
        line
        for feed in latest_by_email.values()
        for line in plain.parse_feed_lines(feed)
    ]
    lines.sort(key=lambda line: (line["feed_id"], line["position"]))
    assert_same_rows(
        models.run_analysis_api_feed(spark, landed.path),
        compute_metrics(lines, own_data),
    )


def test_yearly_ingest_metrics_match_sql_definition(spark, landed, own_data):
    accounts = landed.rows("bank_accounts")
    responses = landed.rows("statement_responses")
    first_year_by_key, silver_rows = {}, []
    for year in sorted({response["fetched_at"].year for response in responses}):
        year_responses = [
            response for response in responses if response["fetched_at"].year == year
        ]
        for line in plain.build_ingested_lines(accounts, year_responses):
            if (
                first_year_by_key.setdefault(
                    tuple(line[name] or "" for name in TRANSACTION_KEY), year
                )
                == year
            ):
                silver_rows.append(line)
    silver_rows.sort(
        key=lambda line: (line["response_id"], line["entry_no"], line["position"])
    )
    assert_same_rows(
        models.scheduled_ingest_to_metrics(spark, landed.path),
        compute_metrics(silver_rows, own_data),
    )


def test_incremental_refresh_rewrites_only_affected_applications(lake):
    initial_logins = [("shared", "L1"), ("busy", "L2"), ("quiet", "L3")]
    incremental_logins = [("newcomer", "L1"), ("busy", "L2")]

    def make_batch(email_logins, day):
        return bronze(
            *(
                {"email": e, "login_id": login, "date": day, "deposits": "5"}
                for e, login in email_logins
            )
        )

    refresh_metrics(lake, make_batch(initial_logins, "2024-01-01"), 1)
    metrics_table = marts.get_mart_table(lake, marts.METRICS)
    for _ in range(2):
        reasons_df = refresh_metrics(
            lake, make_batch(incremental_logins, "2024-05-01"), 2
        )
        assert dict(collect_sorted_values(reasons_df, "email", "refresh_reason")) == {
            "newcomer": "new",
            "busy": "new_rows",
            "shared": "anchor_moved",
        }
        rewritten_df = metrics_table.written_after(1)
        assert collect_sorted_values(
            rewritten_df, "email", "revenue_total", "revenue_recent_90d"
        ) == [
            ("busy", 10, 5),
            ("newcomer", 5, 5),
            ("shared", 5, 0),
        ]


def test_metrics_without_history_require_full_refresh(lake):
    marts.get_mart_table(lake, marts.METRICS).replace(bronze({}))
    with pytest.raises(InvalidInput, match="full refresh"):
        refresh_metrics(lake, bronze({}), 1)


@pytest.mark.parametrize(
    "steps",
    [
        ("load", "full", "load"),
        ("stream", "load", "stream"),
        ("full", "load", "stream"),
        ("stream", "full stream", "full load load"),
    ],
)
def test_mixed_refresh_modes_count_each_row_exactly_once(spark, lake, own_data, steps):
    for batch_no, (step, deposit) in enumerate(zip(steps, ("1", "10", "100"))):
        rows = make_bronze_rows({"deposits": deposit})
        lake.silver.append(batch_df := spark.createDataFrame(rows, BRONZE_SCHEMA))
        for mode in step.split():
            if mode == "full":
                marts.materialize_marts(lake)
            elif mode == "load":
                refresh_metrics(lake, batch_df, batch_no)
            else:
                own_data.land("bronze_transactions", rows)
                stream_df = Inputs(spark, own_data.path).bronze_stream()
                stream_credit_metrics(lake, stream_df).awaitTermination()
    assert collect_sorted_values(
        marts.get_mart_table(lake, marts.METRICS).read(), "revenue_total"
    ) == [(111,)]


def test_rejects_incremental_refresh_after_interrupted_full_refresh(lake):
    lake.silver.append(bronze({"deposits": "1"}))
    with failing_writes_to(marts.get_day_summaries_table(lake)), pytest.raises(OSError):
        marts.materialize_marts(lake)
    with pytest.raises(InvalidInput, match="full refresh"):
        refresh_metrics(lake, bronze({"deposits": "1"}), 1)


def test_incremental_refresh_does_not_shuffle_unaffected_applications(spark, lake):
    email_logins = [(str(n), str(n)) for n in range(500)] + [("1", "0")]
    refresh_metrics(
        lake, bronze(*({"email": e, "login_id": login} for e, login in email_logins)), 1
    )
    batch_df = bronze({"email": "0", "login_id": "0", "date": "2024-05-01"})
    patcher = mock.patch.object(
        refresh, "_affected_logins", wraps=refresh._affected_logins
    )
    with settings(spark, LARGE_DATA_SETTINGS), patcher as affected_logins_spy:
        assert collect_sorted_values(refresh_metrics(lake, batch_df, 2), "email") == [
            ("0",),
            ("1",),
        ]
        assert affected_logins_spy.call_args.args[0].count() == 4


def test_stages_source_columns_with_arbitrary_names(spark, own_data):
    edge_case_csv = (
        "Email,Request ID,Seq,Extras,File Name,a.b`c,Debit,,DEBIT\ne,R,1,2,3,4,5,6, 7\n"
    )
    own_data.land(
        "statement_files", [("a", edge_case_csv), ("b", "Date\nd\n"), ("c", "Amount\n")]
    )
    expected_values = {
        "a.b`c": "4",
        "amount": "",
        "debit": " 7",
        "extras": "2",
        "file_name": "3",
        "seq": "1",
    }
    assert collect_sorted_values(
        models.stage_source_columns(spark, own_data.path), "*"
    ) == [
        (file, 1, name, value if file == "a" else "")
        for file in "ab"
        for name, value in expected_values.items()
    ]
    assert collect_sorted_values(
        spark.sql("SELECT debit FROM stg_transactions"), "*"
    ) == [("",), (" 7",)]


def test_staged_source_columns_match_reference_parser(spark, landed):
    files = landed.rows("statement_files")
    headers = (name for file in files for name in plain.csv_table(file["content"])[0])
    extra_columns = sorted(
        set(map(plain.normalized, headers)) - {"", *STATEMENT_COLUMNS}
    )
    assert collect_sorted_values(
        models.stage_source_columns(spark, landed.path), "*"
    ) == sorted(
        (file["file_name"], line["record_no"], name, line[name] or "")
        for file in files
        for line in plain.parse_csv_lines(file["content"], extra_columns)
        for name in extra_columns
    )


def test_upload_without_extra_columns_stages_no_source_columns(spark, own_data):
    own_data.land("statement_files", [("a", "Email,Request ID\ne,R\n")])
    assert models.stage_source_columns(spark, own_data.path).collect() == []


def test_builds_models_from_external_folder(spark, lake, tmp_path):
    source_df = bronze(
        {"deposits": "5"}, {"date": "never"}, {"email": "bo", "date": ""}
    ).drop("seq")
    source_df.write.orc(folder := str(tmp_path / "theirs"))
    marts.adopt_silver(lake, folder, "orc")
    assert collect_sorted_values(marts.trace_applications(lake), "*") == [
        ("ada@shop.example", "R1", 2, 1, 1, 365, 5, 0, None, 5),
        ("bo", "R1", 1, 0, 1, 0, None, None, None, None),
    ]


def test_ad_hoc_query_reports_invalid_sql(spark, landed):
    (report,) = models.query_marts(
        spark, landed.path, "SELECT * FROM nowhere"
    ).collect()
    assert "nowhere" in report.error and report.tables == list(marts.MARTS)


def test_profile_marts(spark, landed):
    definition_by_table = {
        marts.ENRICHED: "transactions_enriched",
        marts.DAILY: "daily_transactions",
        marts.METRICS: "credit_metrics",
    }
    expected = []
    for table, definition_name in definition_by_table.items():
        rows = landed.defined(definition_name)
        expected += [
            (table, column, len(rows), sum(row[column] is not None for row in rows))
            for column in rows[0].keys() - {"seq"}
        ]
    profile_df = models.profile_marts(spark, landed.path).drop("data_type")
    assert collect_sorted_values(profile_df, "*") == sorted(expected)


def test_profile_source_table(spark, landed):
    rows = landed.rows("bronze_transactions")
    non_null_counts = {
        name: sum(row[name] is not None for row in rows) for name in rows[0]
    }
    profile_df = quality.profile_table(spark, landed.path)
    assert (
        dict(collect_sorted_values(profile_df, "column_name", "non_null_count"))
        == non_null_counts
    )


def test_ad_hoc_query_preview_is_ordered_and_read_only(spark, lake):
    tables = {
        marts.STAGING: marts.get_mart_table(lake, marts.STAGING).replace(
            bronze({}, {}, {})
        )
    }
    invalid_statements = [
        "SELEC seq",
        "SELECT nothing FROM nowhere",
        f"SELECT int(email) FROM {marts.STAGING}",
        f"DROP VIEW {marts.STAGING}",
        f"INSERT INTO {marts.STAGING} SELECT * FROM {marts.STAGING}",
    ]
    for statement in invalid_statements:
        preview = ad_hoc.query_marts(spark, tables, statement)
        assert (
            preview.error and preview.rows is None and preview.tables == [marts.STAGING]
        )

    statement = (
        f"SELECT seq, seq FROM {marts.STAGING} ORDER BY 1 DESC -- newest first\n;"
    )
    preview = ad_hoc.query_marts(spark, tables, statement, size=2)
    assert preview.rows.collect() == [(1, 3, 3), (2, 2, 2)]
    assert marts.get_mart_table(lake, marts.STAGING).read().count() == 3
