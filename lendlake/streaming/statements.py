"""Streaming jobs that populate the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendlake.jobs.ingest import append_bronze
from lendlake.jobs.transform import merge_backlog
from lendlake.operators.ingestion import account_transactions, rejected_responses
from lendlake.plans.staging import run_concurrently
from lendlake.sources.lake import Lake
from lendlake.streaming.runtime import start


def stream_ingest_statements(
    lake: Lake,
    responses_df: DataFrame,
    accounts_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each response's transactions to bronze once and quarantine invalid responses."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_tag = f"stream-{batch_id}"
        quarantine_table = lake.quarantine("statement_responses")
        run_concurrently(
            lake.spark,
            lambda: append_bronze(
                lake, account_transactions(accounts_df, batch_df), batch_tag
            ),
            lambda: quarantine_table.append_if_any(
                rejected_responses(accounts_df, batch_df), batch_tag
            ),
        )

    return start(lake, "ingest", responses_df, ingest_batch, trigger_interval)


def incremental_transform(
    lake: Lake, bronze_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally merge new bronze files into silver and the ledger.

    Loads must arrive complete and in order because the merge keeps the first load for each key.
    A micro-batch may contain any number of loads.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_backlog(lake, batch_df, f"stream-{batch_id}")

    return start(lake, "transform", bronze_df, merge_batch, trigger_interval)
