import io
import json
import re
import urllib.error
from unittest import mock

import pytest

from lendlake.jobs import service as jobs
from lendlake.operators import report, service
from lendlake.queries import service as queries
from lendlake.sources.decision_service import DecisionService, http_transport
from lendlake.sources.results_csv import ResultsExport, export_results_csv
from tests.support import (
    NOON,
    assert_same_rows,
    failing_writes_to,
    make_df,
    collect_rows,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")

# Dummy endpoint and API key; no test opens a network connection.
URL = "https://decisions.invalid/decide"
KEY = "made-up-key"


def replies(*bodies):
    return make_df(
        "decision_responses",
        [(n, n, 0, None, "R", NOON, 200, b) for n, b in enumerate(bodies)],
    )


def test_payloads_contain_credit_metrics(spark, landed):
    payloads_df = queries.decision_payloads(spark, landed.path)
    expected = {}
    for row in landed.defined("credit_metrics"):
        del row["average_daily_expense"]
        expected[row["email"], row["request_id"]] = row | {
            "years_in_business": "More than 5 years"
        }
    assert_same_rows(
        payloads_df.drop("payload", "entity_id", "execution_mode"), expected.values()
    )
    for email, request_id, payload in collect_sorted_values(
        payloads_df, "email", "request_id", "payload"
    ):
        assert json.loads(payload) == {
            "data": expected[email, request_id],
            "metadata": {"entity_id": request_id},
            "control": {"execution_mode": "sync"},
        }


def test_payload_uses_zero_for_missing_columns_and_null_for_nan_or_null():
    schema = "email string, request_id string, "
    schema += "revenue_total bigint, smart_revenue double, debits_total double"
    metrics = make_df(schema, [('"é"\n🧾', "R", 5000, float("nan"), None)])
    ((payload,),) = collect_sorted_values(service.decision_payloads(metrics), "payload")
    data = json.loads(payload)["data"]
    field_names = [
        "email",
        "revenue_total",
        "smart_revenue",
        "debits_total",
        "average_weekly_revenue",
    ]
    assert [data[name] for name in field_names] == ['"é"\n🧾', 5000, None, None, 0]


def test_type_mismatch_does_not_affect_other_fields():
    invalid_records = [
        {"credit_limit": "5", "risk_tier": 3, "length_multiplier_in_weeks": 2.0},
        {"credit_limit": "NaN", "risk_tier": ["x"], "length_multiplier_in_weeks": "2"},
        {
            "credit_limit": {"a": [1]},
            "risk_tier": True,
            "length_multiplier_in_weeks": 2**40,
        },
        {"credit_limit": "", "risk_tier": None, "Length_Multiplier_In_Weeks": 2},
    ]
    valid_record = {"credit_limit": 5, "risk_tier": "", "length_multiplier_in_weeks": 2}
    bodies = [
        json.dumps({"data": data | {"debt_used": 1.5}})
        for data in [*invalid_records, valid_record]
    ]
    parsed = service.parse_decision_responses(replies(*bodies))
    assert collect_sorted_values(parsed, "unexpected", "debt_used", *valid_record) == [
        *[(False, 1.5, None, None, None)] * 4,
        (False, 1.5, 5, "", 2),
    ]


def test_malformed_responses_are_flagged_and_quarantined_once(lake):
    # Deliberately malformed response bodies.
    bodies = [
        None,
        "",
        "{}",
        '{"data": null}',
        '{"data": []}',
        '{"data": [{}]}',
        '{"data": "{}"}',
    ]
    bodies += [
        '[{"data": {}}]',
        '{"data": {"debt_used": 1}',
        '{"data": {"debt_used": 1}} junk',
    ]
    duplicated_df = replies(*bodies, '{"data": {}}').union(replies(*bodies))
    parsed = jobs.parse_replies(lake, duplicated_df)
    assert collect_sorted_values(parsed, "unexpected", "debt_used") == [
        (False, None)
    ] + [(True, None)] * len(bodies)
    assert collect_sorted_values(
        lake.quarantine(jobs.RESPONSES_TABLE).read(), "reply_id", "body"
    ) == list(enumerate(bodies))


def test_resolves_call_outcomes_and_poll_counts():
    expected_by_statuses = {
        (200, 500): ("decided", 0),
        (None, 200): ("failed", 0),
        (202, 500, None, 200, 200): ("decided", 3),
        (202, 202, 503): ("failed", 2),
        (202,) * 15 + (200,): ("decided", 15),
        (202,) * 16 + (200,): ("timed_out", 15),
    }
    rows = [
        (
            100 * call_id - poll_no,
            call_id,
            poll_no,
            "e",
            None,
            NOON,
            status,
            '{"data": {}}',
        )
        for call_id, statuses in enumerate(expected_by_statuses)
        for poll_no, status in enumerate(statuses)
    ]
    resolved = service.resolve_decision_calls(make_df("decision_responses", rows * 2))
    assert [
        row[1:]
        for row in collect_sorted_values(resolved, "call_id", "outcome", "polls")
    ] == list(expected_by_statuses.values())


def test_decision_report_formats_values():
    data = {
        "average_risk_score": 2,
        "debt_revenue_ratio": 12.345,
        "monthly_burn": -7,
        "runway_months": 1234.5,
        "credit_limit": 1234567.891,
        "length_multiplier_in_weeks": 1200,
        "risk_tier": " Low ",
    }
    parsed = service.parse_decision_responses(
        replies(json.dumps({"data": data}), '{"data": {}}', "{}")
    )
    lines = collect_sorted_values(
        report.decision_report(parsed),
        "reply_id",
        "line_no",
        "section",
        "metric",
        "value",
    )
    formatted = {(reply_id, metric): value for reply_id, _, _, metric, value in lines}
    expected = [
        "2.0",
        "1234.50%",
        "$-7.00",
        "1,234.50",
        "$1,234,567.89",
        "1200",
        " Low ",
    ]
    assert [formatted[0, name] for name in data] == expected
    assert [formatted[1, name] for name in data] == [
        "N/A",
        "0.00%",
        "$0.00",
        "N/A",
        "$0.00",
        "0",
        "N/A",
    ]
    assert len(lines) == 50
    assert lines[5] == (0, 6, "risk", "years_in_business", "More than 5 years")
    assert lines[13] == (0, 14, "approval", "credit_approval_amount", "$0.00")


def test_report_numbers_match_source_fields(spark, landed):
    decisions = {
        row["reply_id"]: row for row in landed.defined("parse_decision_responses")
    }
    lines = collect_sorted_values(
        queries.decision_report(spark, landed.path), "reply_id", "metric", "value"
    )
    assert len(lines) == 25 * sum(
        not decision["unexpected"] for decision in decisions.values()
    )
    for reply_id, metric, text in lines:
        if isinstance(source_value := decisions[reply_id].get(metric), float):
            scale = 100 if text.endswith("%") else 1
            assert float(re.sub("[$,%]", "", text)) == pytest.approx(
                source_value * scale, abs=0.00501
            )


def test_csv_export_round_trips_text_and_numbers(spark, tmp_path):
    emails = [
        "",
        " padded ",
        'a,"b"',
        "x\r\ny\nz\r",
        "back\\slash\\",
        "#é🧾",
        "null",
        "\ttab",
        '"',
    ]
    rows = [(email, "", 0.1 + n * 1e15, email) for n, email in enumerate(emails)]
    results = make_df(
        "email string, request_id string, amount double, tier string", rows
    )
    export_results_csv(results, str(tmp_path / "out"), buckets=3)
    export = ResultsExport.open(spark, str(tmp_path / "out"))

    assert_same_rows(
        export.read(spark), collect_rows(results.replace("", None, "tier"))
    )
    for email in emails[:3]:
        assert collect_sorted_values(export.read(spark, email), "email") == [(email,)]


def make_stub_transport(statuses_by_email):
    """Return a service config whose stub transport returns each application's statuses in order."""
    status_iterators = {}

    def transport(url, headers, body, timeout):
        assert headers["X-Api-Key"] == KEY
        email = (
            json.loads(body)["data"]["email"] if body else url.removeprefix(f"{URL}/")
        )
        status = next(
            status_iterators.setdefault(email, iter(statuses_by_email[email]))
        )
        return status, json.dumps({"data": {}, "metadata": {"decision_id": email}})

    return DecisionService(URL, KEY, tasks=2, poll_interval=0, transport=transport)


def test_dispatch_polls_persists_responses_and_retries_only_failures(lake):
    statuses_by_email = {
        "at-once": [200],
        "polled": [202, None, 500, 200],
        "slow": [202] * 20,
        "down": [None],
    }
    metrics = make_df(
        "email string, request_id string",
        [(email, "R") for email in [*statuses_by_email, "done"]],
    )
    lake.ledger.replace(
        make_df(
            "application_ledger", [("done", "R", "COMPLETED"), ("down", "R", "PENDING")]
        )
    )
    with failing_writes_to(lake.ledger), pytest.raises(OSError):
        jobs.dispatch_requests(lake, metrics, make_stub_transport(statuses_by_email))

    responses_df = jobs.dispatch_requests(
        lake, metrics, make_stub_transport({"down": [429]})
    )
    assert collect_sorted_values(
        service.resolve_decision_calls(responses_df), "email", "outcome", "polls"
    ) == [
        ("at-once", "decided", 0),
        ("down", "failed", 0),
        ("down", "failed", 0),
        ("polled", "decided", 3),
        ("slow", "timed_out", 15),
    ]
    assert dict(collect_sorted_values(lake.ledger.read(), "email", "status")) == {
        **dict.fromkeys(["at-once", "polled", "slow"], "SENT"),
        "done": "COMPLETED",
        "down": "PENDING",
    }


def test_http_transport_returns_errors_as_responses():
    http_error = urllib.error.HTTPError(
        URL, 503, "busy", None, io.BytesIO(b"try later")
    )
    ok_response = mock.MagicMock()
    ok_response.__enter__.return_value = mock.Mock(
        status=200, read=lambda: "é".encode()
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=[ok_response, http_error, TimeoutError()]
    ) as urlopen:
        outcomes = [
            http_transport(URL, {"X-Api-Key": KEY}, body, 1)
            for body in ("{}", None, None)
        ]
    assert outcomes == [(200, "é"), (503, "try later"), (None, None)]
    assert [call.args[0].get_method() for call in urlopen.call_args_list] == [
        "POST",
        "GET",
        "GET",
    ]
    assert KEY not in repr(DecisionService(URL, KEY))
