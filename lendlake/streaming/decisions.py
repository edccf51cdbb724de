"""Streaming queries that track applications through the decision process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.operators.ledger import has_known_status, latest_event
from lendlake.operators.service import match_answers
from lendlake.plans.joins import prefilter_by_keys, salted_join
from lendlake.plans.staging import run_concurrently, staged
from lendlake.schemas import APPLICATION_KEY, HTTP_OK, SENT
from lendlake.sources.folders import exists
from lendlake.sources.lake import Lake, Table
from lendlake.streaming.repeats import deduplicate_stream
from lendlake.streaming.runtime import start


def get_matches_table(lake: Lake) -> Table:
    return lake.table("live/decision_matches")


def stream_ledger_status(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ledger from status events that may be late, duplicated or out of order.

    An event that arrives before its application inserts a ledger row. Invalid ones are quarantined.
    """
    # Give each invalid event its own group so one aggregation handles valid and invalid events.
    invalid_event_id = F.when(~has_known_status(), F.col("event_id")).alias(
        "unusable_id"
    )
    latest_statuses = (
        deduplicate_stream(events.na.fill("", APPLICATION_KEY), ["event_id"])
        .groupBy(*APPLICATION_KEY, invalid_event_id)
        .agg(latest_event().alias("latest"), F.count("*").alias("event_count"))
        .select(*APPLICATION_KEY, "latest.*", "event_count", "unusable_id")
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        updates = staged(updates, "ledger-changes")
        valid_updates = updates.filter("unusable_id IS NULL").drop("unusable_id")
        invalid_events = updates.filter("unusable_id IS NOT NULL").selectExpr(
            "event_id",
            *APPLICATION_KEY,
            "status",
            "updated_at AS occurred_at",
            "'unknown_status' AS reason",
        )
        run_concurrently(
            lake.spark,
            lambda: lake.ledger.upsert(valid_updates),
            lambda: lake.quarantine("status_events").upsert(invalid_events),
        )

    return start(lake, "ledger_status", latest_statuses, upsert_batch, every)


def _logged_around(log: str, messages: DataFrame, limit: Column) -> DataFrame:
    """Read only the log's day partitions that fall within `limit` of the given messages."""
    spark = messages.sparkSession
    event_time = F.col("at")
    days = messages.select(
        F.explode(
            F.sequence(F.to_date(event_time - limit), F.to_date(event_time + limit))
        )
    )
    # Safe to collect: there is at most one row per calendar day.
    partition_paths = [f"{log}/day={day}" for (day,) in days.distinct().collect()]
    existing_paths = (
        [path for path in partition_paths if exists(spark, path)]
        if exists(spark, log)
        else []
    )
    return (
        spark.read.schema(messages.schema).parquet(*existing_paths)
        if existing_paths
        else messages.limit(0)
    )


def stream_decision_matching(
    lake: Lake,
    events: DataFrame,
    responses: DataFrame,
    every: str | None = None,
    within_seconds: int = 60,
) -> StreamingQuery:
    """Match each application submission to its response within `within_seconds`, if any.

    A stream-stream outer join needs a watermark and would drop late rows. Instead, both streams are
    logged in day partitions, and each micro-batch rematches the submissions it could affect.
    """
    submissions = events.filter(F.col("status") == SENT).selectExpr(
        *APPLICATION_KEY, "occurred_at AS at", "event_id"
    )
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK).selectExpr(
        *APPLICATION_KEY, "received_at AS at", "reply_id"
    )
    messages = submissions.unionByName(ok_responses, allowMissingColumns=True).na.fill(
        "", APPLICATION_KEY
    )
    log_path = f"{lake.root}/state/decision_messages"
    event_time = F.col("at")
    max_delay = F.expr(f"interval {within_seconds:d} seconds")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        batch = staged(batch.distinct(), "messages")
        logged_messages = _logged_around(log_path, batch, max_delay)
        new_messages = batch.subtract(
            prefilter_by_keys(logged_messages, batch, APPLICATION_KEY)
        )
        new_messages = new_messages.withColumn("day", F.to_date(event_time)).hint(
            "rebalance", "day"
        )
        new_messages.write.parquet(log_path, mode="append", partitionBy="day")

        # A message affects submissions up to `max_delay` earlier. Group by application and day.
        submission_day = F.explode(
            F.sequence(F.to_date(event_time - max_delay), F.to_date(event_time))
        )
        affected_ranges = (
            batch.withColumn("day", submission_day)
            .groupBy(*APPLICATION_KEY, "day")
            .agg(
                (F.min(event_time) - max_delay).alias("since"),
                F.max(event_time).alias("until"),
            )
        )
        since, until = F.col("since"), F.col("until")
        combined_messages = logged_messages.union(batch).withColumn(
            "day", submission_day
        )
        candidates = salted_join(
            combined_messages, affected_ranges, [*APPLICATION_KEY, "day"], row_id="at"
        )
        candidates = candidates.filter(event_time.between(since, until + max_delay))
        affected_submissions = candidates.filter(
            "event_id IS NOT NULL AND at <= until AND date(at) = day"
        )
        matches = match_answers(
            affected_submissions.selectExpr(
                "event_id", *APPLICATION_KEY, "at AS sent_at"
            ).distinct(),
            candidates.filter(F.col("reply_id").isNotNull()).withColumnRenamed(
                "at", "received_at"
            ),
            within_seconds,
        )
        get_matches_table(lake).upsert(matches, f"stream-{batch_id}")

    return start(lake, "decision_matching", messages, match_batch, every)
