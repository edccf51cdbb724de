"""Ingest landed statement responses into the bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendlake.errors import InvalidInput
from lendlake.operators.accounts import is_ingestable
from lendlake.operators.cleaning import with_source_columns
from lendlake.operators.ingestion import account_transactions, verify_holders
from lendlake.plans.staging import run_concurrently
from lendlake.sources import registry
from lendlake.sources.lake import Lake


def append_bronze(lake: Lake, df: DataFrame, run_id: str = "") -> None:
    """Append rows to bronze unchanged. No-op for empty input or an already processed run ID."""
    lake.bronze.append_if_any(df, run_id)


def ingest_statements(
    lake: Lake,
    accounts: DataFrame,
    responses: DataFrame,
    run_id: str = "",
    extra_columns: Sequence[str] = (),
) -> None:
    """Append the registered accounts' transactions to bronze and report skipped accounts.

    Keys in `extra_columns` become string columns. Other unknown keys stay in the `extras` map.
    """

    def append_transactions() -> None:
        transactions = account_transactions(accounts, responses)
        append_bronze(lake, with_source_columns(transactions, extra_columns), run_id)

    skipped = accounts.filter(~is_ingestable())
    run_concurrently(
        lake.spark,
        append_transactions,
        lambda: lake.report("skipped_accounts").replace(skipped),
    )


def load_registry(lake: Lake, path: str) -> DataFrame:
    """Load accounts from a JSON registry file or directory, and report invalid documents.

    Raises before any write if the registry is missing or contains only invalid documents.
    """
    documents = registry.read_registry_documents(lake.spark, [path])
    errors = {error for (error,) in documents.select("problem").distinct().collect()}
    if errors and None not in errors:
        raise InvalidInput(f"The registry at {path} is {errors.pop()}")
    lake.report("registry_documents").replace(registry.get_registry_errors(documents))
    return registry.read_account_registry(documents)


def ingest_with_registry(
    lake: Lake, path: str, responses: DataFrame, run_id: str = ""
) -> DataFrame:
    """Ingest statements for the accounts in a JSON registry and return those accounts."""
    accounts = load_registry(lake, path)
    ingest_statements(lake, accounts, responses, run_id)
    return accounts


def verify_registered_accounts(lake: Lake, accounts: DataFrame) -> DataFrame:
    """Check whether each ingestable account's bronze statements match its registered holder."""
    if lake.bronze.exists():
        return verify_holders(accounts, lake.bronze.read())
    empty_df = lake.spark.createDataFrame(
        [], "seq struct<entry_no bigint>, email string"
    )
    return verify_holders(accounts, empty_df)
