"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import decimals_to_doubles
from lendlake.jobs.marts import quarantine_invalid_rows
from lendlake.operators import quality
from lendlake.operators.enrich import cast_statement_types, unreadable_values
from lendlake.queries.inputs import Inputs
from lendlake.sources.lake import Lake
from lendlake.sources.tables import read_table


def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the required input checks on bronze and on every uploaded file."""
    inputs = Inputs(spark, data_dir)
    checks = quality.validate_statements(inputs.bronze())
    checks = checks.union(quality.validate_files(inputs.files()))
    return Lake.scratch(spark).report("validation").replace(checks)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail to parse and return each invalid value."""
    bronze = Inputs(spark, data_dir).bronze()
    return unreadable_values(quarantine_invalid_rows(Lake.scratch(spark), bronze))


def batch_quality_monitor(
    spark: SparkSession, data_dir: str, **thresholds: float
) -> DataFrame:
    """Report data quality per batch and bank, with alerts at the `batch_quality` thresholds."""
    batch_metrics = quality.batch_quality(
        Inputs(spark, data_dir).bronze(), **thresholds
    )
    return Lake.scratch(spark).report("load_quality").replace(batch_metrics)


def profile_table(
    spark: SparkSession, data_dir: str, table_name: str = "bronze_transactions"
) -> DataFrame:
    """Profile the data type and completeness of each column in a landed table."""
    return quality.profile_table(read_table(spark, data_dir, table_name), table_name)


def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines whose running balance doesn't reconcile with the previous line."""
    transactions = cast_statement_types(
        Inputs(spark, data_dir).bronze(), carry=["ingested_at"]
    )
    return decimals_to_doubles(quality.running_balance_breaks(transactions))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction history coverage per application and account."""
    return quality.statement_coverage(Inputs(spark, data_dir).anchored())
