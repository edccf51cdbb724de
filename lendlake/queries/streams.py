"""Queries that run the streaming jobs until all available landed data is processed."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.ledger import with_previous_status
from lendlake.queries.inputs import Inputs
from lendlake.queries.loading import read_ingested_rows, silver_with_status
from lendlake.queries.models import read_stored_metrics
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake
from lendlake.streaming import decisions, metrics, statements


def stream_ingest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statement responses into bronze and return the ingested rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    responses = inputs.response_stream()
    statements.stream_ingest_statements(
        lake, responses, inputs.accounts()
    ).awaitTermination()
    return read_ingested_rows(lake, inputs, "fetched_at")


def incremental_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze loads into silver and the ledger, and return silver with ledger statuses."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    bronze = inputs.bronze_stream(whole_backlog=True)
    statements.incremental_transform(lake, bronze).awaitTermination()
    return silver_with_status(lake, "seq", "batch_no")


def stream_credit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the metrics table from the transaction stream and return it."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream()
    metrics.stream_credit_metrics(lake, bronze).awaitTermination()
    return read_stored_metrics(lake)


def stream_daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflows and outflows from a stream that includes refetched statements."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream()
    metrics.stream_daily_cash_flow(lake, bronze).awaitTermination()
    return metrics.cash_flow_table(lake).read()


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's latest balance and overdraft state from the transaction stream."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream()
    metrics.stream_account_balances(lake, bronze).awaitTermination()
    return metrics.balances_table(lake).read()


def stream_ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ledger from the status event stream and return it."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    previous_ledger = lake.ledger.read()
    events = inputs.event_stream()
    decisions.stream_ledger_status(lake, events).awaitTermination()
    return with_previous_status(previous_ledger, lake.ledger.read()).selectExpr(
        *APPLICATION_KEY,
        "status",
        "updated_at",
        "zeroifnull(event_count) AS event_count",
        "previous_status IS NULL AS is_new",
    )


def stream_decision_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each application submission to the response received within a minute, if any."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    events = inputs.event_stream()
    responses = inputs.reply_stream()
    decisions.stream_decision_matching(lake, events, responses).awaitTermination()
    return decisions.get_matches_table(lake).read()
