"""Statement lookup queries against the account registry."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import accounts
from lendlake.queries.inputs import Inputs
from lendlake.sources.bundles import write_bundles
from lendlake.sources.lake import Lake


def filter_ingestable_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries eligible for statement ingestion."""
    entries = accounts.filter_ingestable_accounts(Inputs(spark, data_dir).accounts())
    return entries.select("entry_no", "account_id", "account_number")


def accounts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered accounts for each requested email."""
    inputs = Inputs(spark, data_dir)
    return accounts.accounts_by_email(inputs.lookups(), inputs.accounts())


def account_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry account ID for each requested account number."""
    inputs = Inputs(spark, data_dir)
    return accounts.account_by_number(inputs.lookups(), inputs.accounts())


def flag_valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bronze account IDs that have a registry entry with a statement file."""
    inputs = Inputs(spark, data_dir)
    return accounts.flag_valid_accounts(inputs.bronze(), inputs.accounts())


def combined_statements_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested customer's deduplicated transactions across all accounts."""
    inputs = Inputs(spark, data_dir)
    return accounts.combined_statements_by_email(
        inputs.lookups(), inputs.accounts(), inputs.files()
    )


def unresolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reject table of unresolved lookups and their failure reasons."""
    inputs = Inputs(spark, data_dir)
    rejects = accounts.unresolved_requests(
        inputs.lookups(), inputs.accounts(), inputs.files()
    )
    return Lake.scratch(spark).report("unresolved_requests").replace(rejects)


def export_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's statement as base64-encoded CSV and write one bundle per customer."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    files = accounts.export_account_statements(inputs.accounts(), inputs.files())
    files = lake.table("account_statements").replace(files)
    write_bundles(files, f"{lake.root}/exports/bundles")
    return files
