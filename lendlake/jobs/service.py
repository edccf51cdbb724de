"""Jobs that integrate with the external decision service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles
from lendlake.operators import service
from lendlake.operators.ledger import build_ledger_updates
from lendlake.plans.ordering import number_rows
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY, HTTP_ACCEPTED, HTTP_OK, PENDING, SENT
from lendlake.sources.decision_service import MAX_POLLS, DecisionService, call_service
from lendlake.sources.lake import Lake
from lendlake.sources.results_csv import ResultsExport, export_results_csv

RESPONSES_TABLE = "decision_responses"


def write_requests(metrics: DataFrame, output_dir: str) -> DataFrame:
    """Write one request per application as JSON Lines to a new directory and read them back."""
    service.decision_payloads(metrics).select("payload").write.text(output_dir)
    return metrics.sparkSession.read.text(output_dir).toDF("payload")


def _get_accepted_applications(responses: DataFrame) -> DataFrame:
    """Return the keys of applications whose request the service accepted."""
    is_accepted = (F.col("poll_no") == 0) & F.col("http_status").isin(
        HTTP_OK, HTTP_ACCEPTED
    )
    return responses.filter(is_accepted).select(APPLICATION_KEY).distinct()


def dispatch_requests(
    lake: Lake, metrics: DataFrame, config: DecisionService
) -> DataFrame:
    """Submit pending applications and return all responses stored so far.

    Accepted applications are marked SENT. The rest are left unchanged for the next run.
    Responses are stored before the ledger is updated, so a failure between the two writes
    causes no duplicate requests.
    """
    responses_table = lake.table(RESPONSES_TABLE)

    def filter_pending(applications: DataFrame) -> DataFrame:
        if not lake.ledger.exists():
            return applications
        non_pending = lake.ledger.read().filter(F.col("status") != PENDING)
        return applications.join(non_pending, APPLICATION_KEY, "left_anti")

    unsent, last_call_id = filter_pending(metrics), 0
    if responses_table.exists():
        unsent = unsent.join(
            _get_accepted_applications(responses_table.read()),
            APPLICATION_KEY,
            "left_anti",
        )
        last_call_id = responses_table.read().agg(F.max("call_id")).first()[0] or 0

    payloads = staged(service.decision_payloads(unsent), "payloads")
    requests = number_rows(payloads, APPLICATION_KEY, "call_id")
    requests = requests.withColumn("call_id", F.col("call_id") + last_call_id)
    reply_id = F.col("call_id") * (1 + MAX_POLLS) + F.col("poll_no")
    responses_table.append(
        call_service(requests, config).select(reply_id.alias("reply_id"), "*")
    )

    responses = responses_table.read()
    sent = filter_pending(_get_accepted_applications(responses)).withColumn(
        "status", F.lit(SENT)
    )
    lake.ledger.upsert(
        build_ledger_updates(lake.ledger.read(), sent) if lake.ledger.exists() else sent
    )
    return responses


def parse_replies(lake: Lake, responses: DataFrame) -> DataFrame:
    """Parse stored responses and quarantine those in an unexpected format."""
    lake.quarantine(RESPONSES_TABLE).replace(service.unexpected_replies(responses))
    return service.parse_decision_responses(responses)


def export_decision_results(
    metrics: DataFrame, responses: DataFrame, output_dir: str
) -> ResultsExport:
    """Export each application's metrics and latest decision as CSV for lookup by email."""
    results = service.combine_decisions(metrics, service.latest_decisions(responses))
    return export_results_csv(decimals_to_doubles(results), output_dir)
