"""Incrementally refresh the metrics table without re-aggregating historical transactions.

The job appends to the daily summaries written by a full refresh, and tracks the last transaction
date per application and login. A load affects the applications it contains rows for, and those
sharing a login whose anchor date it advances. Only these are shuffled and recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.functions.money import decimals_to_doubles
from lendlake.functions.text import or_empty
from lendlake.jobs.marts import (
    METRICS,
    STAGING,
    get_day_summaries_table,
    get_mart_table,
)
from lendlake.operators.days import APPLICATION_LOGIN_KEY, login_days, merge_days
from lendlake.operators.enrich import unreadable_rows
from lendlake.operators.metrics import credit_metrics
from lendlake.operators.series import Calendar
from lendlake.plans.joins import lookup_join, prefilter_by_keys, salted_join
from lendlake.plans.staging import run_concurrently, staged
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY, MONEY_COLUMNS
from lendlake.sources.lake import Lake

# Reasons for recomputing an application. The first that applies is reported.
NEW = "new"
NEW_ROWS = "new_rows"
ANCHOR_MOVED = "anchor_moved"


def _get_last_dates(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*APPLICATION_LOGIN_KEY, "load").agg(
        F.max("date").alias("date")
    )


def _select_related_logins(last_dates: DataFrame, tag: str) -> DataFrame:
    """Select all rows for the load's logins and for other logins of the applications using them."""
    load_logins = prefilter_by_keys(
        last_dates, last_dates.filter(F.col("load") == tag), ["login_id"]
    )
    related_applications = prefilter_by_keys(last_dates, load_logins, APPLICATION_KEY)
    return prefilter_by_keys(last_dates, related_applications, ["login_id"])


def _affected_logins(last_dates: DataFrame, tag: str) -> DataFrame:
    """Return every login of each affected application with its anchor date and `refresh_reason`."""
    is_prior_load = F.col("load") != tag
    date = F.col("date")
    anchors = last_dates.groupBy("login_id").agg(
        F.max(date).alias(ANCHOR_DATE_COLUMN),
        (F.max(date) > F.max(F.when(is_prior_load, date))).alias("moved"),
    )
    logins = lookup_join(last_dates, anchors, ["login_id"])
    reason = (
        F.when(~F.bool_or(is_prior_load), NEW)
        .when(~F.bool_and(is_prior_load), NEW_ROWS)
        .when(F.bool_or("moved"), ANCHOR_MOVED)
    )
    affected = (
        logins.groupBy(APPLICATION_KEY).agg(reason.alias("refresh_reason")).na.drop()
    )
    return lookup_join(
        logins.select(*APPLICATION_LOGIN_KEY, ANCHOR_DATE_COLUMN).distinct(),
        affected,
        APPLICATION_KEY,
    )


def _get_last_full_refresh_id(lake: Lake) -> str:
    """Return the last full refresh ID, or '' if there was none.

    Raises InvalidInput if that refresh is incomplete, since appending to it could lose rows.
    """
    summaries = get_day_summaries_table(lake)
    metrics = get_mart_table(lake, METRICS)
    refresh_id = summaries.origin()
    is_complete = get_mart_table(
        lake, STAGING
    ).origin() == refresh_id and refresh_id in ["", *metrics.tags()]
    if not is_complete or (metrics.exists() and not summaries.exists()):
        raise InvalidInput(
            "It is unknown which rows these metrics count; run a full refresh"
        )
    return refresh_id


def _exclude_processed_rows(lake: Lake, load: DataFrame) -> DataFrame:
    """Drop rows that exactly match silver rows processed by the last full refresh."""
    if not get_mart_table(lake, STAGING).exists():
        return load
    values = map(or_empty, [*APPLICATION_LOGIN_KEY, "date", *MONEY_COLUMNS])
    row_key = F.to_json(F.struct("seq", *values))
    keys = [*APPLICATION_KEY, "date"]
    candidates = prefilter_by_keys(
        get_mart_table(lake, STAGING).read().na.fill("", keys),
        load.na.fill("", keys),
        keys,
    )
    processed_keys = staged(
        candidates.select(row_key.alias("_line")).distinct(), "counted"
    )
    unprocessed = salted_join(
        load.withColumn("_line", row_key), processed_keys, ["_line"], "left_anti"
    )
    return unprocessed.drop("_line")


def refresh_metrics(
    lake: Lake,
    load: DataFrame,
    load_no: int,
    calendar: Calendar = Calendar(),
    writer: str = "load",
) -> DataFrame:
    """Apply a load of bronze rows and return the recomputed applications with refresh reasons.

    The metrics cover the last full refresh, if any, and all subsequent loads. Each `writer`
    numbers its own loads, in any order. Replayed loads and rows included in the full refresh
    are never double-counted, so a failed refresh is safe to retry.
    """
    summaries_table = get_day_summaries_table(lake)
    last_dates = lake.table("state/login_last_dates")
    refresh_id = _get_last_full_refresh_id(lake)
    if last_dates.origin() != refresh_id:
        last_dates.replace(_get_last_dates(summaries_table.read()), refresh_id)
    tag = f"{writer}-{load_no}-after-{refresh_id or 'start'}"
    load = _exclude_processed_rows(lake, load)
    run_concurrently(
        lake.spark,
        lambda: summaries_table.append(
            login_days(load).withColumn("load", F.lit(tag)), tag
        ),
        lambda: lake.quarantine("transactions").append(unreadable_rows(load), tag),
    )
    summaries = summaries_table.read()
    last_dates.append(_get_last_dates(summaries.filter(F.col("load") == tag)), tag)

    affected = staged(
        _affected_logins(_select_related_logins(last_dates.read(), tag), tag),
        "affected",
    )
    affected_summaries = prefilter_by_keys(summaries, affected, APPLICATION_KEY).join(
        affected, APPLICATION_LOGIN_KEY
    )
    affected_days = merge_days(
        affected_summaries, [*APPLICATION_KEY, ANCHOR_DATE_COLUMN]
    )
    get_mart_table(lake, METRICS).upsert(
        decimals_to_doubles(credit_metrics(affected_days, calendar)), tag
    )
    return affected.select(*APPLICATION_KEY, "refresh_reason").distinct()
