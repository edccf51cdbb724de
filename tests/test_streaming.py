"""Each stream receives its input in three batches, with a write failure injected in the second."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.jobs import marts
from lendlake.operators.service import match_answers
from lendlake.queries.inputs import Inputs
from lendlake.queries.loading import read_ingested_rows, silver_with_status
from lendlake.schemas import BRONZE_SCHEMA
from lendlake.sources.lake import Lake
from lendlake.streaming import decisions, metrics, runtime, statements
from tests import plain
from tests.support import (
    assert_same_rows,
    bronze,
    failing_writes_to,
    make_df,
    seconds_later,
    collect_sorted_values,
)


@pytest.fixture
def inputs(spark, own_data):
    return Inputs(spark, own_data.path)


@pytest.fixture
def deliver(lake, own_data):
    def run_batches(start_query, failing_table, **batches_by_table):
        for batch_index in range(3):
            for table_name, batches in batches_by_table.items():
                own_data.land(table_name, batches[batch_index])
            if batch_index == 1:
                with failing_writes_to(failing_table), pytest.raises(
                    StreamingQueryException, match="outage"
                ):
                    start_query(lake).awaitTermination()
            start_query(Lake(lake.spark, lake.root)).awaitTermination()

    return run_batches


def split_into_random_batches(rows):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[n::3] for n in range(3)]


def test_ingest(landed, own_data, inputs, lake, deliver):
    accounts = landed.rows("bank_accounts")
    responses = landed.rows("statement_responses")
    own_data.land("bank_accounts", accounts)
    deliver(
        lambda lake: statements.stream_ingest_statements(
            lake, inputs.response_stream(), inputs.accounts()
        ),
        lake.quarantine("statement_responses"),
        statement_responses=split_into_random_batches(responses),
    )
    assert_same_rows(
        read_ingested_rows(lake, inputs),
        plain.build_ingested_lines(accounts, responses),
    )

    registered_numbers = {
        row["account_number"] for row in accounts if row["account_id"]
    } - {""}
    reasons = {}
    for response in responses:
        violations = {
            "unregistered": response["account_number"] not in registered_numbers,
            "malformed": not isinstance(plain.parse_json(response["body"]), dict),
            "failed": response["http_status"] != 200,
        }
        reasons |= {
            response["response_id"]: reason
            for reason, applies in violations.items()
            if applies
        }
    quarantined_df = lake.quarantine("statement_responses").read()
    assert collect_sorted_values(quarantined_df, "response_id", "reason") == sorted(
        reasons.items()
    )


def test_transform(landed, inputs, lake, deliver):
    lake.ledger.replace(
        make_df("application_ledger", landed.rows("application_ledger"))
    )
    rows = landed.rows("bronze_transactions")
    batch_numbers = sorted({row["batch_no"] for row in rows})
    deliver(
        lambda lake: statements.incremental_transform(
            lake, inputs.bronze_stream(whole_backlog=True)
        ),
        lake.ledger,
        bronze_transactions=[
            [row for row in rows if row["batch_no"] in batch_group]
            for batch_group in (
                batch_numbers[:1],
                batch_numbers[1:4],
                batch_numbers[4:],
            )
        ],
    )
    expected = landed.defined("transform_statements_merge")
    assert_same_rows(silver_with_status(lake, "seq", "batch_no"), expected)


def test_credit_metrics(landed, inputs, lake, deliver):
    # Split by date so that later batches shift the anchor dates of applications absent from them.
    rows = sorted(landed.rows("bronze_transactions"), key=lambda row: row["date"] or "")
    batch_size = len(rows) // 3
    table = marts.get_mart_table(lake, marts.METRICS)
    deliver(
        lambda lake: metrics.stream_credit_metrics(lake, inputs.bronze_stream()),
        table,
        bronze_transactions=[
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
            rows[:batch_size],
        ],
    )
    assert_same_rows(table.read(), landed.defined("credit_metrics"))
    invalid_seqs = {(row["seq"],) for row in landed.defined("quarantine_transactions")}
    assert collect_sorted_values(
        lake.quarantine("transactions").read(), "seq"
    ) == sorted(invalid_seqs)


@pytest.mark.parametrize(
    ("stream", "table_of"),
    [
        (metrics.stream_daily_cash_flow, metrics.cash_flow_table),
        (metrics.stream_account_balances, metrics.balances_table),
    ],
)
def test_stateful_aggregates(landed, inputs, lake, deliver, stream, table_of):
    deliver(
        lambda lake: stream(lake, inputs.bronze_stream()),
        table_of(lake),
        bronze_transactions=split_into_random_batches(
            landed.rows("bronze_transactions")
        ),
    )
    assert_same_rows(table_of(lake).read(), landed.defined(stream.__name__))


def test_ledger(landed, inputs, lake, deliver):
    lake.ledger.replace(
        make_df("application_ledger", landed.rows("application_ledger"))
    )
    events = landed.rows("status_events")
    deliver(
        lambda lake: decisions.stream_ledger_status(lake, inputs.event_stream()),
        lake.quarantine("status_events"),
        status_events=split_into_random_batches(events),
    )
    ledger_df = lake.ledger.read().drop("event_id").na.fill(0)
    expected = landed.defined("stream_ledger_status")
    assert_same_rows(
        ledger_df, [{name: row[name] for name in ledger_df.columns} for row in expected]
    )

    valid_statuses = {"PENDING", "SENT", "SCORED", "COMPLETED", "FAILED"}
    invalid_ids = {
        (event["event_id"],)
        for event in events
        if event["status"] not in valid_statuses
    }
    assert collect_sorted_values(
        lake.quarantine("status_events").read(), "event_id"
    ) == sorted(invalid_ids)


def test_decision_matching(landed, inputs, lake, deliver):
    deliver(
        lambda lake: decisions.stream_decision_matching(
            lake, inputs.event_stream(), inputs.reply_stream()
        ),
        decisions.get_matches_table(lake),
        status_events=split_into_random_batches(landed.rows("status_events")),
        decision_responses=split_into_random_batches(landed.rows("decision_responses")),
    )
    assert_same_rows(
        decisions.get_matches_table(lake).read(),
        landed.defined("stream_decision_matching"),
    )


def test_matching_prunes_message_log_to_dates_near_batch(
    own_data, inputs, lake, monkeypatch
):
    rows_read = []
    original_read = decisions._logged_around

    def read_and_count(*args):
        rows_read.append((log_df := original_read(*args)).count())
        return log_df

    monkeypatch.setattr(decisions, "_logged_around", read_and_count)
    # One SENT event per day at 23:59:50. The late-arriving reply is timestamped just past midnight.
    sent_events = [
        (n, "e", "R", "SENT", seconds_later(n * 86_400 + 43_190)) for n in range(50)
    ]
    reply = (7, 1, 0, "e", "R", seconds_later(20 * 86_400 + 43_205), 200)
    for events, replies in (
        (sent_events, []),
        ([], [reply]),
        (sent_events[20:21], [reply]),
    ):
        own_data.land("status_events", events)
        own_data.land("decision_responses", replies)
        streams = inputs.event_stream(), inputs.reply_stream()
        decisions.stream_decision_matching(lake, *streams).awaitTermination()
    assert rows_read == [0, 2, 3]
    assert lake.spark.read.parquet(f"{lake.root}/state/decision_messages").count() == 51
    answered_df = decisions.get_matches_table(lake).read().filter("answered")
    assert collect_sorted_values(
        answered_df, "event_id", "reply_id", "wait_seconds"
    ) == [(20, 7, 15)]


def test_file_stream_reads_partition_columns_and_backdated_files(spark, lake, tmp_path):
    landing_dir, processed = tmp_path / "landing", []
    for batch_no in (1, 2):
        bronze({"batch_no": batch_no}).write.partitionBy("batch_no").parquet(
            str(landing_dir), "append"
        )
        for late_file in landing_dir.glob("batch_no=2/*"):
            os.utime(late_file, (10**9, 10**9))
        stream = runtime.read_file_stream(spark, str(landing_dir), BRONZE_SCHEMA)
        runtime.start(
            lake,
            "probe",
            stream,
            lambda batch_df, _: processed.extend(
                collect_sorted_values(batch_df, "batch_no")
            ),
            None,
        ).awaitTermination()
    assert processed == [(1,), (2,)]


def test_reply_matching_at_timeout_boundaries(spark):
    reply_offsets = [60, 60, 120.5, 300]
    sent_offsets = [-0.001, 0, 30, 60, 60.4, 60.5, 119.9, 121, 240, 300.001]
    key_schema = "email string, request_id string"
    matches_df = match_answers(
        make_df(
            f"{key_schema}, event_id int, sent_at timestamp_ntz",
            [
                ("e", "R", n, seconds_later(offset))
                for n, offset in enumerate(sent_offsets)
            ],
        ),
        make_df(
            f"{key_schema}, reply_id int, received_at timestamp_ntz",
            [
                ("e", "R", n, seconds_later(offset))
                for n, offset in enumerate(reply_offsets)
            ],
        ),
    )

    def find_first_reply(sent_at):
        in_window = (
            (n, int(t - sent_at))
            for n, t in enumerate(reply_offsets)
            if 0 <= t - sent_at <= 60
        )
        return next(in_window, (None, None))

    expected = [(n, *find_first_reply(offset)) for n, offset in enumerate(sent_offsets)]
    assert (
        collect_sorted_values(matches_df, "event_id", "reply_id", "wait_seconds")
        == expected
    )
