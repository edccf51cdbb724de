"""Track application statuses and turnaround times in the application ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import month_start, seconds_between
from lendlake.plans.joins import salted_join
from lendlake.plans.ordering import number_rows, number_rows_within_groups
from lendlake.schemas import (
    APPLICATION_KEY,
    COMPLETED,
    FAILED,
    PENDING,
    SCORED,
    SENT,
    STATUSES,
)


def has_known_status() -> Column:
    return F.col("status").isin(STATUSES).eqNullSafe(True)


def filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(has_known_status()).na.fill("", APPLICATION_KEY)


def latest_event() -> Column:
    """Aggregate to the latest event by event time, regardless of delivery order or duplicates."""
    return F.max(
        F.struct(F.col("occurred_at").alias("updated_at"), "event_id", "status")
    )


def latest_statuses(events: DataFrame) -> DataFrame:
    """Return `status`, `event_id` and `updated_at` from each application's latest valid event."""
    latest = (
        filter_valid_events(events)
        .groupBy(APPLICATION_KEY)
        .agg(latest_event().alias("latest"))
    )
    return latest.select(
        *APPLICATION_KEY, "latest.status", "latest.event_id", "latest.updated_at"
    )


def get_status_updates(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return updates for ledger rows whose latest event is newer than the last one applied."""
    if "updated_at" not in ledger.columns:
        return latest_statuses(events).join(ledger, APPLICATION_KEY, "left_semi")
    version = F.struct("updated_at", "event_id")
    applied_versions = ledger.select(*APPLICATION_KEY, version.alias("applied"))
    updates = (
        latest_statuses(events)
        .join(applied_versions, APPLICATION_KEY)
        .filter(version > F.col("applied"))
    )
    return updates.drop("applied")


def get_rejected_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return events with an unknown status or application, with the rejection `reason`."""
    ledger_keys = ledger.select(*APPLICATION_KEY, F.lit(True).alias("known"))
    reason = F.when(~has_known_status(), "unknown_status").when(
        F.col("known").isNull(), "unknown_application"
    )
    return (
        salted_join(
            events.na.fill("", APPLICATION_KEY),
            ledger_keys,
            APPLICATION_KEY,
            "left",
            "event_id",
        )
        .select(*events.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def statuses_from_calls(calls: DataFrame) -> DataFrame:
    """Derive each application's status from its latest call to the decision service."""
    latest_call = F.max(F.struct("closed_at", "call_id", "outcome")).alias("last")
    status = F.when(F.col("last.outcome") == "decided", COMPLETED).otherwise(FAILED)
    return (
        calls.groupBy(APPLICATION_KEY)
        .agg(latest_call, F.count("*").alias("call_count"))
        .select(*APPLICATION_KEY, status.alias("status"), "last.call_id", "call_count")
    )


def build_ledger_updates(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build the ledger rows to upsert for new statuses, preserving their last-event metadata."""
    return ledger.drop("status").join(
        statuses.select(*APPLICATION_KEY, "status"), APPLICATION_KEY, "right"
    )


def with_previous_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add `previous_status` to the updated ledger. It is null for new rows."""
    previous = before.select(*APPLICATION_KEY, F.col("status").alias("previous_status"))
    return previous.join(after, APPLICATION_KEY, "right")


def pending_queue(bronze: DataFrame, ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return pending applications, numbered by first ingestion time, oldest first."""
    ingestion_stats = (
        bronze.na.fill("", APPLICATION_KEY)
        .groupBy(APPLICATION_KEY)
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            F.count("*").alias("row_count"),
        )
    )
    event_statuses = latest_statuses(events).select(
        *APPLICATION_KEY, F.col("status").alias("reported")
    )
    pending = (
        ingestion_stats.join(
            ledger.select(*APPLICATION_KEY, "status"), APPLICATION_KEY, "full"
        )
        .join(event_statuses, APPLICATION_KEY, "left")
        .filter(F.coalesce("reported", "status", F.lit(PENDING)) == PENDING)
        .select(*ingestion_stats.columns)
        .na.fill(0, ["row_count"])
    )
    order_by = [F.asc_nulls_last("first_ingested_at"), *APPLICATION_KEY]
    return number_rows(pending, order_by, "queue_position")


def turnaround(events: DataFrame) -> DataFrame:
    """Compute application funnel counts and exact time-to-score percentiles by month sent."""
    events = filter_valid_events(events)
    status = F.col("status")
    occurred_at = F.col("occurred_at")
    sent_events = events.filter(status == SENT)
    first_sent = sent_events.groupBy(APPLICATION_KEY).agg(
        F.min(occurred_at).alias("sent_at")
    )
    wait_seconds = seconds_between(
        F.col("sent_at"), F.min(F.when(status == SCORED, occurred_at))
    )
    applications = (
        salted_join(events, first_sent, APPLICATION_KEY, row_id="event_id")
        .filter(occurred_at >= F.col("sent_at"))
        .groupBy(*APPLICATION_KEY, "sent_at")
        .agg(
            month_start(F.col("sent_at").cast("date")).alias("month"),
            wait_seconds.alias("wait"),
            *(
                F.bool_or(status == outcome).alias(outcome.lower())
                for outcome in (SCORED, COMPLETED, FAILED)
            ),
        )
        .withColumn("tie", F.hash(*APPLICATION_KEY))
        .drop(*APPLICATION_KEY, "sent_at")
    )

    # Ranking with a distributed sort gives exact percentiles without collecting a month's wait
    # times in one task. The `tie` column spreads heavily skewed wait times across partitions.
    def percentile(percent: int) -> Column:
        at_or_above_percentile = F.col("rank") * 100 >= F.col("group_size") * percent
        return F.min(F.when(at_or_above_percentile, F.col("wait")))

    return (
        number_rows_within_groups(
            applications, ["month", "scored"], ["wait", "tie"], "rank"
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("sent_count"),
            F.count_if("scored").alias("scored_count"),
            F.count_if("completed").alias("completed_count"),
            F.count_if("failed").alias("failed_count"),
            percentile(50).alias("median_wait_seconds"),
            percentile(90).alias("p90_wait_seconds"),
        )
    )
