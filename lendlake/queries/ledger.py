"""Queries that update and report application statuses in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import ledger as jobs
from lendlake.operators import ledger
from lendlake.queries.inputs import Inputs
from lendlake.schemas import APPLICATION_KEY


def update_ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each application's latest status event and return its previous and new status."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    previous_ledger = lake.ledger.read()
    jobs.update_ledger_status(lake, inputs.events())
    return ledger.with_previous_status(previous_ledger, lake.ledger.read()).select(
        *APPLICATION_KEY, "previous_status", "status", "event_id", "updated_at"
    )


def close_ledger_from_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close applications from their latest service call and return previous and new statuses."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    previous_ledger = lake.ledger.read()
    calls = jobs.close_ledger(lake, inputs.replies()).drop("status")
    return (
        ledger.with_previous_status(previous_ledger, lake.ledger.read())
        .join(calls, APPLICATION_KEY, "left")
        .na.fill(0, ["call_count"])
        .select(*APPLICATION_KEY, "previous_status", "status", "call_id", "call_count")
    )


def pending_application_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications awaiting a decision, oldest first."""
    inputs = Inputs(spark, data_dir)
    return ledger.pending_queue(inputs.bronze(), inputs.ledger(), inputs.events())


def ledger_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly scored, completed and failed counts and turnaround for sent applications."""
    return ledger.turnaround(Inputs(spark, data_dir).events())
