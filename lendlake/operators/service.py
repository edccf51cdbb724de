"""Build requests for the external decision service and process its replies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import json_text
from lendlake.functions.dates import seconds_between
from lendlake.plans.barriers import with_computed_once
from lendlake.plans.ordering import top_n_per_group
from lendlake.schemas import (
    APPLICATION_KEY,
    DECISION_FIELDS,
    DEFAULT_YEARS_IN_BUSINESS,
    HTTP_ACCEPTED,
    HTTP_OK,
)
from lendlake.sources.decision_service import MAX_POLLS

# The metrics that the service expects, and their types.
REQUEST_METRICS = {
    "revenue_total_credit": "double",
    "revenue_total": "double",
    "revenue_recent_90d": "double",
    "revenue_91_to_180d": "double",
    "debits_total": "double",
    "debits_recent_90d": "double",
    "debits_91_to_180d": "double",
    "credit_card_payments": "int",
    "credit_card_recent_90d": "int",
    "credit_card_91_to_180d": "int",
    "average_daily_balance_across_bank_accounts": "double",
    "most_recent_balance_across_bank_accounts": "double",
    "estimated_annual_revenue": "double",
    "average_daily_balance": "double",
    "average_daily_revenue": "double",
    "smart_revenue": "double",
    "existing_debt_payments_consideration": "int",
    "average_weekly_revenue": "double",
}


def _struct_ddl(fields: dict[str, str]) -> str:
    return (
        "struct<" + ", ".join(f"{name} {dtype}" for name, dtype in fields.items()) + ">"
    )


def decision_payloads(
    metrics: DataFrame, years_in_business: str = DEFAULT_YEARS_IN_BUSINESS
) -> DataFrame:
    """Build the JSON request `payload` for each application.

    Null and NaN metrics are sent as null. Metrics with no input column are sent as 0.
    """
    dtypes = dict(metrics.dtypes)

    def build_metric_field(name: str) -> Column:
        value = {None: "0", "double": f"nanvl({name}, NULL)"}.get(
            dtypes.get(name), name
        )
        return F.expr(f"{value} AS {name}")

    years = F.lit(years_in_business).alias("years_in_business")
    request = F.struct(
        F.struct(
            "request_id", "email", *map(build_metric_field, REQUEST_METRICS), years
        ).alias("data"),
        F.struct(F.col("request_id").alias("entity_id")).alias("metadata"),
        F.struct(F.lit("sync").alias("execution_mode")).alias("control"),
    )
    payload = F.to_json(request, {"ignoreNullFields": "false"})
    return metrics.select(*APPLICATION_KEY, payload.alias("payload"))


def unpack_payloads(requests: DataFrame) -> DataFrame:
    """Parse each `payload` into columns to show the values that the service will receive."""
    data_fields = {
        "request_id": "string",
        "email": "string",
        **REQUEST_METRICS,
        "years_in_business": "string",
    }
    schema = (
        f"data {_struct_ddl(data_fields)}, "
        "metadata struct<entity_id string>, control struct<execution_mode string>"
    )
    return requests.withColumn("request", F.from_json("payload", schema)).select(
        "request.data.*", "request.metadata.*", "request.control.*", "payload"
    )


def _parse_decision_data(fields: dict[str, str]) -> Column:
    """Parse the `data` object from a reply body. Return null if the format is unexpected."""
    parsed = F.from_json(
        "body", f"data {_struct_ddl(fields)}", json_text.STRICT_JSON_OPTIONS
    )
    return F.when(json_text.is_json_object(F.col("body")), parsed["data"])


def _has_decision() -> Column:
    return _parse_decision_data({"risk_tier": "string"}).isNotNull()


def _successful_replies(replies: DataFrame) -> DataFrame:
    return replies.filter(F.col("http_status") == HTTP_OK).na.fill("", APPLICATION_KEY)


def _deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies by `reply_id`. Redeliveries are exact copies."""
    return top_n_per_group(replies, ["reply_id"], ["received_at"], 1, "_copy").drop(
        "_copy"
    )


def unexpected_replies(replies: DataFrame) -> DataFrame:
    """Return the successful replies that contain no decision, with all their columns."""
    return _deduplicate_replies(_successful_replies(replies).filter(~_has_decision()))


def _with_decision_fields(replies: DataFrame) -> DataFrame:
    # A string field would accept any JSON value. A variant preserves the type so it can be checked.
    field_types = {
        name: "variant" if dtype == "string" else dtype
        for name, dtype in DECISION_FIELDS.items()
    }
    field_exprs = [
        (
            f"if(schema_of_variant(data.{name}) = 'STRING', string(data.{name}), NULL) AS {name}"
            if dtype == "variant"
            else f"data.{name}"
        )
        for name, dtype in field_types.items()
    ]
    return with_computed_once(
        replies, data=_parse_decision_data(field_types)
    ).selectExpr(
        "reply_id",
        *APPLICATION_KEY,
        "received_at",
        "data IS NULL AS unexpected",
        *field_exprs,
    )


def parse_decision_responses(replies: DataFrame) -> DataFrame:
    """Parse successful replies into typed decision fields. A type mismatch nulls only its field."""
    return _deduplicate_replies(_with_decision_fields(_successful_replies(replies)))


def latest_decisions(
    replies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest decision for each application, with `extra_columns` from its reply."""
    decisions = _with_decision_fields(_successful_replies(replies)).filter(
        ~F.col("unexpected")
    )
    latest_first = [F.desc("received_at"), F.desc("reply_id")]
    latest = top_n_per_group(decisions, APPLICATION_KEY, latest_first, 1, "_rank")
    return latest.select(*APPLICATION_KEY, *extra_columns, *DECISION_FIELDS)


def combine_decisions(metrics: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join decisions onto metrics, keeping the metrics column when names overlap."""
    metric_columns = set(metrics.columns) - set(APPLICATION_KEY)
    combined = metrics.join(decisions.drop(*metric_columns), APPLICATION_KEY, "left")
    return combined.select(*dict.fromkeys(metrics.columns + combined.columns))


def resolve_decision_calls(replies: DataFrame) -> DataFrame:
    """Resolve each call's outcome: `decided`, `unexpected`, `timed_out` or `failed`.

    The first reply is final unless it is HTTP 202 Accepted. In that case, use the first successful
    poll regardless of earlier errors, falling back to the last poll within `MAX_POLLS`.
    """
    status = F.col("http_status")
    outcome = (
        F.when(
            status == HTTP_OK,
            F.when(_has_decision(), "decided").otherwise("unexpected"),
        )
        .when(status == HTTP_ACCEPTED, "timed_out")
        .otherwise("failed")
    )
    classified = (
        replies.na.fill("", APPLICATION_KEY)
        .withColumn("outcome", outcome)
        .drop("body")
        .distinct()
    )
    ranked = top_n_per_group(
        classified, ["call_id"], ["poll_no", "reply_id"], 1 + MAX_POLLS, "place"
    )

    reply = F.struct(
        "place", "http_status", *APPLICATION_KEY, "outcome", "reply_id", "received_at"
    )
    calls = ranked.groupBy("call_id").agg(
        F.min(reply).alias("first"),
        F.min(F.when(status == HTTP_OK, reply)).alias("first_done"),
        F.max(reply).alias("last"),
    )
    was_polled = F.col("first.http_status") == HTTP_ACCEPTED
    final_reply = F.when(was_polled, F.coalesce("first_done", "last")).otherwise(
        F.col("first")
    )
    return calls.withColumn("closing", final_reply).selectExpr(
        "call_id",
        "closing.email",
        "closing.request_id",
        "closing.outcome",
        "closing.reply_id",
        "closing.place - 1 AS polls",
        "closing.received_at AS closed_at",
    )


def match_answers(
    requests: DataFrame, replies: DataFrame, timeout_seconds: int = 60
) -> DataFrame:
    """Match each request to the application's first reply within the timeout, if any.

    `requests` has `event_id` and `sent_at`, and `replies` has `reply_id` and `received_at`.

    A range join would pair every request of a hot key with every reply. Instead, time is split into
    buckets as wide as the timeout, and each reply is also copied into the preceding bucket. One
    descending window over a bucket's distinct timestamps then finds the next reply for each.
    """

    def get_time_bucket(timestamp_col: str) -> Column:
        epoch = F.expr("timestamp_ntz '0001-01-01 00:00:00'")
        return F.floor(seconds_between(epoch, F.col(timestamp_col)) / timeout_seconds)

    reply_bucket = get_time_bucket("received_at")
    events = requests.select(
        *APPLICATION_KEY, get_time_bucket("sent_at").alias("slot"), "sent_at"
    ).unionByName(
        replies.select(
            *APPLICATION_KEY,
            F.explode(F.array(reply_bucket - 1, reply_bucket)).alias("slot"),
            F.col("received_at").alias("sent_at"),
            "reply_id",
        ),
        allowMissingColumns=True,
    )
    reply = F.expr("nvl2(reply_id, struct(sent_at AS at, reply_id), NULL)")
    lookahead_window = Window.partitionBy(*APPLICATION_KEY, "slot").orderBy(
        F.desc("sent_at")
    )
    is_within_timeout = F.expr(
        f"next.at <= sent_at + interval {timeout_seconds:d} seconds"
    )
    next_replies = (
        events.groupBy(*APPLICATION_KEY, "slot", "sent_at")
        .agg(F.min("reply_id").alias("reply_id"))
        .withColumn("next", F.min(reply).over(lookahead_window))
        .filter((F.col("slot") == get_time_bucket("sent_at")) & is_within_timeout)
        .select(*APPLICATION_KEY, "sent_at", "next")
    )
    return requests.join(next_replies, [*APPLICATION_KEY, "sent_at"], "left").select(
        "event_id",
        *APPLICATION_KEY,
        "sent_at",
        F.col("next").isNotNull().alias("answered"),
        "next.reply_id",
        seconds_between(F.col("sent_at"), F.col("next.at")).alias("wait_seconds"),
    )
