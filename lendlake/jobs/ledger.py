"""Jobs that update application statuses in the ledger. Each upserts only the changed rows."""

from pyspark.sql import DataFrame

from lendlake.operators.ledger import (
    statuses_from_calls,
    build_ledger_updates,
    get_status_updates,
    get_rejected_events,
)
from lendlake.operators.service import resolve_decision_calls
from lendlake.plans.staging import run_concurrently
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake


def update_ledger_status(lake: Lake, events: DataFrame) -> None:
    """Update each application's status from its latest event and quarantine rejected events.

    The ledger tracks the last applied event, so late-arriving events can't revert a newer status.
    """
    ledger = lake.ledger.read()
    run_concurrently(
        lake.spark,
        lambda: lake.ledger.upsert(get_status_updates(ledger, events)),
        lambda: lake.quarantine("status_events").upsert(
            get_rejected_events(ledger, events)
        ),
    )


def close_ledger(lake: Lake, responses: DataFrame) -> DataFrame:
    """Mark applications COMPLETED or FAILED based on their latest call and return the results.

    `responses` must contain the full history. Calls for unknown applications are quarantined.
    """
    ledger = lake.ledger.read()
    calls = lake.table("decision_calls").replace(resolve_decision_calls(responses))
    results = statuses_from_calls(calls)
    previous_statuses = ledger.selectExpr(*APPLICATION_KEY, "status AS previous_status")
    changes = results.join(previous_statuses, APPLICATION_KEY).filter(
        "status != previous_status"
    )
    unmatched_calls = calls.join(ledger, APPLICATION_KEY, "left_anti")
    run_concurrently(
        lake.spark,
        lambda: lake.ledger.upsert(build_ledger_updates(ledger, changes)),
        lambda: lake.quarantine("decision_calls").replace(unmatched_calls),
    )
    return results
