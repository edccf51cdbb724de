"""Queries for the external decision service's requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.money import decimals_to_doubles
from lendlake.jobs import service as jobs
from lendlake.operators import report, review, service
from lendlake.operators.enrich import cast_statement_types
from lendlake.plans.staging import new_staging_path
from lendlake.queries.inputs import Inputs
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake


def decision_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each application's JSON request and return it alongside its parsed fields."""
    payloads = jobs.write_requests(
        Inputs(spark, data_dir).metrics(), new_staging_path(spark, "requests")
    )
    return service.unpack_payloads(payloads)


def parse_decision_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful service responses into typed columns, flagging unexpected formats."""
    return jobs.parse_replies(Lake.scratch(spark), Inputs(spark, data_dir).replies())


def resolve_decision_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each call, whether synchronous or polled."""
    return service.resolve_decision_calls(Inputs(spark, data_dir).replies())


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each decision as an analyst report."""
    responses = Inputs(spark, data_dir).replies()
    return report.decision_report(service.parse_decision_responses(responses))


def combine_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application's metrics with the service's latest decision."""
    inputs = Inputs(spark, data_dir)
    decisions = service.latest_decisions(inputs.replies())
    return decimals_to_doubles(service.combine_decisions(inputs.metrics(), decisions))


def export_decision_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics and decisions to CSV and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_staging_path(spark, "results")
    return jobs.export_decision_results(
        inputs.metrics(), inputs.replies(), output_dir
    ).read(spark)


def stale_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that the service decided before all their transactions were ingested."""
    inputs = Inputs(spark, data_dir)
    decisions = service.latest_decisions(
        inputs.replies(), ["reply_id", "received_at"]
    ).selectExpr(
        *APPLICATION_KEY, "reply_id", "received_at AS decided_at", "credit_limit"
    )
    transactions = cast_statement_types(inputs.bronze(), carry=["ingested_at"])
    return decimals_to_doubles(review.stale_decisions(transactions, decisions))
