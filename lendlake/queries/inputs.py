"""Readers for the raw input tables and shared transformations on them."""

from pyspark.sql import Column, DataFrame, SparkSession

from lendlake import schemas
from lendlake.jobs.underwriting import CURRENT_POLICY
from lendlake.operators.days import application_days
from lendlake.operators.enrich import anchored_transactions, cast_statement_types
from lendlake.operators.metrics import credit_metrics
from lendlake.operators.policy import Policy
from lendlake.operators.scorecard import decide
from lendlake.sources.lake import Lake
from lendlake.sources.tables import read_documents, read_table, table_path
from lendlake.streaming.runtime import read_file_stream


class Inputs:
    """Accessors for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _documents(self, name: str) -> DataFrame:
        return read_documents(self.spark, self.data_dir, name)

    def bronze(self) -> DataFrame:
        return self._table("bronze_transactions")

    def accounts(self) -> DataFrame:
        return self._table("bank_accounts")

    def lookups(self) -> DataFrame:
        return self._table("lookup_requests")

    def files(self) -> DataFrame:
        return self._documents("statement_files")

    def responses(self) -> DataFrame:
        return self._documents("statement_responses")

    def feeds(self) -> DataFrame:
        return self._documents("transaction_feeds")

    def bundles(self) -> DataFrame:
        return self._documents("statement_bundles")

    def ledger(self) -> DataFrame:
        return self._table("application_ledger")

    def events(self) -> DataFrame:
        return self._table("status_events")

    def replies(self) -> DataFrame:
        return self._documents("decision_responses")

    def bands(self) -> DataFrame:
        return self._table("score_bands")

    def tiers(self) -> DataFrame:
        return self._table("risk_tiers")

    def _stream(self, name: str, schema: str, whole_backlog: bool = False) -> DataFrame:
        return read_file_stream(
            self.spark, table_path(self.data_dir, name), schema, whole_backlog
        )

    def bronze_stream(self, whole_backlog: bool = False) -> DataFrame:
        return self._stream("bronze_transactions", schemas.BRONZE_SCHEMA, whole_backlog)

    def response_stream(self) -> DataFrame:
        return self._stream("statement_responses", schemas.STATEMENT_RESPONSE_SCHEMA)

    def event_stream(self) -> DataFrame:
        return self._stream("status_events", schemas.STATUS_EVENT_SCHEMA)

    def reply_stream(self) -> DataFrame:
        return self._stream("decision_responses", schemas.DECISION_REPLY_SCHEMA)

    def typed(self) -> DataFrame:
        return cast_statement_types(self.bronze())

    def anchored(self) -> DataFrame:
        return anchored_transactions(self.bronze())

    def days(self) -> DataFrame:
        return application_days(self.bronze())

    def metrics(self) -> DataFrame:
        return credit_metrics(self.days())

    def policy(self, name: str = CURRENT_POLICY) -> Policy:
        return Policy.load(name, self.bands(), self.tiers())

    def decisions(self) -> DataFrame:
        return decide(self.metrics(), self.policy())

    def lake_with_ledger(self) -> Lake:
        """Create a scratch lake seeded with the input ledger."""
        lake = Lake.scratch(self.spark)
        lake.ledger.replace(self.ledger())
        return lake


def run_numbers(df: DataFrame, run_col: Column | str) -> list[int]:
    """Return the distinct batch numbers or years in `run_col`, ascending, one per job run."""
    return sorted(number for (number,) in df.select(run_col).distinct().collect())
