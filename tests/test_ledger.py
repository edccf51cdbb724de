import pytest

from lendlake.jobs.ledger import close_ledger, update_ledger_status
from lendlake.queries import ledger as queries
from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_rows,
    make_df,
    seconds_later,
    collect_sorted_values,
)


def events(*rows):
    return make_df(
        "status_events",
        [
            (event_id, email, None, status, seconds_later(offset))
            for event_id, email, status, offset in rows
        ],
    )


def test_late_event_does_not_overwrite_newer_status(lake):
    lake.ledger.replace(
        make_df("application_ledger", [(email, "", "PENDING") for email in "abc"])
    )
    first_batch_df = events(
        (1, "a", "SCORED", 5),
        (2, "a", "SENT", 5),
        (3, "a", "failed", 9),
        (4, "A", "FAILED", 9),
    )
    update_ledger_status(lake, first_batch_df)
    update_ledger_status(
        lake,
        first_batch_df.filter("event_id > 2").union(
            events((5, "a", "FAILED", 1), (6, "b", "SENT", 1))
        ),
    )

    assert collect_sorted_values(lake.ledger.read(), "email", "status", "event_id") == [
        ("a", "SENT", 2),
        ("b", "SENT", 6),
        ("c", "PENDING", None),
    ]
    assert collect_sorted_values(
        lake.quarantine("status_events").read(), "event_id", "reason"
    ) == [
        (3, "unknown_status"),
        (4, "unknown_application"),
    ]


def test_replayed_event_does_not_reopen_closed_application(lake):
    lake.ledger.replace(make_df("application_ledger", [("a", "", "PENDING")]))
    sent_event_df = events((1, "a", "SENT", 0))
    update_ledger_status(lake, sent_event_df)
    close_ledger(
        lake,
        make_df("decision_responses", [(1, 1, 0, "a", "", NOON, 200, '{"data": {}}')]),
    )
    update_ledger_status(lake, sent_event_df)
    assert collect_sorted_values(lake.ledger.read(), "status") == [("COMPLETED",)]


def test_close_ledger_is_idempotent_and_quarantines_unknown_applications(lake):
    lake.ledger.replace(
        make_df("application_ledger", [(email, "R", "SENT") for email in "abc"])
    )
    calls = [("a", 500), ("a", 200), ("b", 200), ("b", 202), ("stranger", 200)]
    rows = [
        (n, n, 0, email, "R", NOON, status, '{"data": {}}')
        for n, (email, status) in enumerate(calls)
    ]
    for _ in range(2):
        close_ledger(lake, make_df("decision_responses", rows))
        statuses = collect_sorted_values(lake.ledger.read(), "email", "status")
        assert statuses == [("a", "COMPLETED"), ("b", "FAILED"), ("c", "SENT")]
    assert collect_sorted_values(lake.quarantine("decision_calls").read(), "email") == [
        ("stranger",)
    ]


@pytest.mark.parametrize(
    "query", [queries.ledger_turnaround, queries.pending_application_queue]
)
def test_query_matches_sql_definition_for_edge_case_events(spark, own_data, query):
    transitions = [
        ("SCORED", -1),
        ("SENT", 0.6),
        ("SENT", 2),
        ("FAILED", 0.6),
        ("sent", -5),
        (None, 0),
    ]
    rows = [
        (str(n), status, offset)
        for n in range(11)
        for status, offset in [*transitions, ("SCORED", n // 2 + 1.5)]
    ]
    rows += [
        (None, "SENT", 0),
        ("", "PENDING", 0),
        ("3", "PENDING", 99),
        ("next month", "SENT", 3e6),
    ]
    own_data.land(
        "status_events",
        2
        * [
            (n, email, None, status, seconds_later(offset))
            for n, (email, status, offset) in enumerate(rows)
        ],
    )
    own_data.land(
        "application_ledger",
        [("", "", "FAILED"), ("é", "", "PENDING"), ("z", "", "PENDING")],
    )
    own_data.land(
        "bronze_transactions",
        make_bronze_rows({"email": "3", "request_id": None}, {}, {"date": None}),
    )
    assert_same_rows(query(spark, own_data.path), own_data.defined(query.__name__))
