"""Streaming queries that update metrics as bronze rows arrive, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.money import (
    decimals_to_doubles,
    positive_or_null,
    to_cents,
    total,
)
from lendlake.jobs.refresh import refresh_metrics
from lendlake.operators.enrich import cast_statement_types
from lendlake.operators.series import Calendar
from lendlake.schemas import APPLICATION_KEY, TRANSACTION_KEY
from lendlake.sources.lake import Lake, Table
from lendlake.streaming.repeats import deduplicate_stream
from lendlake.streaming.runtime import start


def cash_flow_table(lake: Lake) -> Table:
    return lake.table("live/daily_cash_flow")


def balances_table(lake: Lake) -> Table:
    return lake.table("live/account_balances")


def stream_credit_metrics(
    lake: Lake,
    bronze: DataFrame,
    every: str | None = None,
    calendar: Calendar = Calendar(),
) -> StreamingQuery:
    """Maintain the metrics table by running an incremental refresh for each micro-batch."""

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_metrics(lake, batch, batch_id, calendar, writer="stream")

    return start(lake, "credit_metrics", bronze, refresh_batch, every)


def stream_daily_cash_flow(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily revenue and debit totals, deduplicating refetched transactions."""
    dedup_key = F.struct(
        *TRANSACTION_KEY, "account_number", "withdrawals", "deposits", "balance"
    )
    # Keep a 32-byte digest per transaction in state, rather than descriptions of unbounded length.
    digest = F.unhex(F.sha2(F.to_json(dedup_key), 256))
    transactions = cast_statement_types(bronze).select(
        *APPLICATION_KEY,
        "date",
        to_cents(positive_or_null("deposits")).alias("revenue_cents"),
        to_cents(positive_or_null("withdrawals")).alias("debits_cents"),
        digest.alias("digest"),
    )
    daily_totals = (
        deduplicate_stream(transactions, ["digest"])
        .groupBy(*APPLICATION_KEY, "date")
        .agg(
            F.count("*").alias("transaction_count"),
            (total("revenue_cents") / 100).alias("daily_revenue"),
            (total("debits_cents") / 100).alias("daily_debits"),
        )
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        cash_flow_table(lake).upsert(updates)

    return start(lake, "daily_cash_flow", daily_totals, upsert_batch, every)


def stream_account_balances(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each account's latest balance, lowest balance and last overdraft date."""
    balance = F.col("balance")
    account_balances = (
        cast_statement_types(bronze)
        .filter((F.col("account_number") != "") & balance.isNotNull())
        .groupBy("account_number")
        .agg(
            F.max(F.struct("date", "seq", balance)).alias("latest"),
            F.min(balance).alias("lowest_balance"),
            F.max(F.when(balance < 0, F.col("date"))).alias("last_overdrawn_date"),
        )
        .selectExpr(
            "account_number",
            "latest.seq",
            "latest.date AS balance_date",
            "latest.balance",
            "latest.balance < 0 AS is_overdrawn",
            "lowest_balance",
            "last_overdrawn_date",
        )
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        balances_table(lake).upsert(decimals_to_doubles(updates))

    return start(lake, "account_balances", account_balances, upsert_batch, every)
