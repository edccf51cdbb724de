"""Daily summaries: the base aggregate for the time series and all credit metrics.

An application has few distinct dates regardless of its transaction volume. Pre-aggregating by day,
with map-side aggregation, keeps downstream windows partitioned by application safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import positive_or_null, to_cents, total
from lendlake.operators.enrich import cast_statement_types, statement_anchor
from lendlake.plans.barriers import with_pruning_barrier
from lendlake.plans.joins import bloom_filter_rows
from lendlake.plans.sizes import (
    fits_broadcast,
    shuffle_partitions,
    spread,
    with_known_size,
)
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY

APPLICATION_LOGIN_KEY = [*APPLICATION_KEY, "login_id"]

_ADDITIVE_COLUMNS = [
    "revenue_cents",
    "debits_cents",
    "transaction_count",
    "balances_cents",
    "balance_count",
]


def summarize_days(typed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize revenue, debits, balances and the last transaction for each group and date."""
    return typed.groupBy(*by, "date").agg(
        total(to_cents(positive_or_null("deposits"))).alias("revenue_cents"),
        total(to_cents(positive_or_null("withdrawals"))).alias("debits_cents"),
        F.count("*").alias("transaction_count"),
        F.sum(to_cents(F.col("balance"))).alias("balances_cents"),
        F.count("balance").alias("balance_count"),
        F.max("seq").alias("last_seq"),
        F.max_by("balance", "seq").alias("last_balance"),
    )


def merge_days(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial summaries. Equivalent to `summarize_days` over all of their transactions."""
    return summaries.groupBy(*by, "date").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_balance", "last_seq").alias("last_balance"),
    )


def login_days(rows: DataFrame) -> DataFrame:
    """Summarize bronze or silver by application, login and date. New loads can be merged in."""
    return summarize_days(cast_statement_types(rows), APPLICATION_LOGIN_KEY)


def login_uses(summaries: DataFrame) -> DataFrame:
    """Aggregate `login_days` to the latest date and `last_seq` per application and login."""
    max_aggs = (F.max(name).alias(name) for name in ("date", "last_seq"))
    return summaries.groupBy(APPLICATION_LOGIN_KEY).agg(*max_aggs)


def _anchor_by_application(summaries: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute `anchor_days`, partitioned by application for the downstream series and metrics.

    Single-login applications have one anchor and no days to merge, so this is their only shuffle.
    Multi-login applications are merged first, which keeps tasks small regardless of login count.
    """
    anchors = statement_anchor(logins).select(
        *APPLICATION_LOGIN_KEY, ANCHOR_DATE_COLUMN
    )
    multi_login_apps = logins.groupBy(APPLICATION_KEY).count().filter("count > 1")
    multi_login_days = (
        spread(
            bloom_filter_rows(summaries, multi_login_apps, APPLICATION_KEY),
            APPLICATION_LOGIN_KEY,
        )
        .join(
            bloom_filter_rows(anchors, multi_login_apps, APPLICATION_KEY),
            APPLICATION_LOGIN_KEY,
            "left",
        )
        .transform(merge_days, [*APPLICATION_KEY, ANCHOR_DATE_COLUMN])
        .transform(with_known_size, "merged-days")
    )
    single_login_days = bloom_filter_rows(
        summaries, multi_login_apps, APPLICATION_KEY, "left_anti"
    ).drop("login_id")
    days = multi_login_days.unionByName(single_login_days, allowMissingColumns=True)
    if not fits_broadcast(summaries):
        # An explicit count stops AQE from coalescing well-compressed partitions into larger tasks.
        days = days.repartition(shuffle_partitions(days), *APPLICATION_KEY)

    single_login_anchors = bloom_filter_rows(
        anchors, multi_login_apps, APPLICATION_KEY, "left_anti"
    ).withColumnRenamed(ANCHOR_DATE_COLUMN, "_sole")
    # A shuffle hash join hashes one date per application instead of sorting all the daily rows.
    return (
        spread(days, APPLICATION_KEY)
        .join(single_login_anchors.hint("shuffle_hash"), APPLICATION_KEY, "left")
        .withColumn(ANCHOR_DATE_COLUMN, F.coalesce(ANCHOR_DATE_COLUMN, "_sole"))
        .select(multi_login_days.columns)
    )


def anchor_days(summaries: DataFrame, logins: DataFrame | None = None) -> DataFrame:
    """Aggregate `login_days` to one summary per application, anchor and date.

    An application with multiple logins can have multiple anchors, and so multiple rows per date.
    For stored summaries, passing their `login_uses` as `logins` avoids two shuffles for most rows.
    """
    if logins is not None:
        return _anchor_by_application(summaries, logins)
    return merge_days(
        statement_anchor(summaries), [*APPLICATION_KEY, ANCHOR_DATE_COLUMN]
    )


def application_days(rows: DataFrame) -> DataFrame:
    """Compute `anchor_days` from bronze or silver in one scan, without shuffling the input rows."""
    return anchor_days(with_pruning_barrier(login_days(rows)))
