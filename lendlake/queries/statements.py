"""Queries that read statements from CSV files, JSON responses and bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles, parse_money
from lendlake.jobs.analysis import report_feeds
from lendlake.operators import amounts, cleaning, reconcile
from lendlake.queries.inputs import Inputs
from lendlake.schemas import EXTRAS, STATEMENT_COLUMNS
from lendlake.sources import bundles, statement_csv, statement_json
from lendlake.sources.lake import Lake


def read_statement_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all statement files into one DataFrame, aligning columns by name."""
    records = statement_csv.read_statement_csvs(Inputs(spark, data_dir).files())
    return records.selectExpr("file_name", "record_no", *STATEMENT_COLUMNS)


def normalize_statement_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw headers in statement files to their normalized column names."""
    return statement_csv.build_header_inventory(Inputs(spark, data_dir).files())


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement file record with a signed amount and a credit or debit type."""
    transactions = amounts.standardize_transactions(Inputs(spark, data_dir).files())
    return transactions.select(
        "file_name", "record_no", "date", "description", "amount", "type", "balance"
    )


def flatten_statement_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten statement responses into transactions, including those of unregistered accounts."""
    transactions = statement_json.flatten_statement_responses(
        Inputs(spark, data_dir).responses()
    )
    return transactions.selectExpr(
        "response_id",
        "position",
        "requested_number",
        *STATEMENT_COLUMNS,
        "amount",
        "type",
    )


def parse_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transactions from all per-email feeds and report feeds that have none."""
    feeds = Inputs(spark, data_dir).feeds()
    report_feeds(Lake.scratch(spark), feeds)
    transactions = statement_json.parse_transaction_feed(feeds)
    return transactions.selectExpr(
        "feed_id", "position", "requested_email", *STATEMENT_COLUMNS
    )


def decode_statement_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all bundled files into records, quarantining files that can't be decoded."""
    downloads = Inputs(spark, data_dir).bundles()
    Lake.scratch(spark).quarantine("bundled_files").replace(
        bundles.find_undecodable_files(downloads)
    )
    return bundles.decode_statement_bundles(downloads).selectExpr(
        "bundle_id",
        "file_no",
        "record_no",
        "bundle_email",
        "file_name",
        *STATEMENT_COLUMNS,
    )


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the statement lines from all four channels by column name.

    Each row is identified by `channel`, `document` and `line_no`. Columns outside the shared schema
    are stored in `other_columns` as a JSON object.
    """
    inputs = Inputs(spark, data_dir)
    file_id_expr = "concat(bundle_id, '/', file_no)"
    channels = [
        (
            "file",
            "file_name",
            "record_no",
            statement_csv.read_statement_csvs(inputs.files()),
        ),
        (
            "bundle",
            file_id_expr,
            "record_no",
            bundles.decode_statement_bundles(inputs.bundles()),
        ),
        (
            "feed",
            "feed_id",
            "position",
            statement_json.parse_transaction_feed(inputs.feeds()),
        ),
        (
            "response",
            "response_id",
            "position",
            statement_json.flatten_statement_responses(inputs.responses()),
        ),
    ]

    def align_schema(
        channel: str, doc_id_expr: str, line_no_col: str, df: DataFrame
    ) -> DataFrame:
        has_amount = "amount" in df.columns
        df = cleaning.with_source_columns(df, ["amount", "type", "debit", "credit"])
        return df.select(
            F.lit(channel).alias("channel"),
            F.expr(doc_id_expr).cast("string").alias("document"),
            F.col(line_no_col).alias("line_no"),
            *STATEMENT_COLUMNS,
            (
                "amount"
                if has_amount
                else parse_money(F.col("amount")).cast("double").alias("amount")
            ),
            "type",
            "debit",
            "credit",
            F.to_json(EXTRAS).alias("other_columns"),
        )

    return cleaning.union_statements(*(align_schema(*channel) for channel in channels))


def reconcile_statement_balances(
    spark: SparkSession, data_dir: str, line_order: str = reconcile.PER_FILE
) -> DataFrame:
    """Reconcile each statement file's opening and closing balances with its transaction amounts."""
    files = Inputs(spark, data_dir).files()
    return decimals_to_doubles(
        reconcile.reconcile_statement_balances(files, line_order)
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each customer's bronze transactions across accounts, requests and fetches."""
    return cleaning.dedupe_transactions(Inputs(spark, data_dir).bronze())


def parse_request_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each application's statement tags into key-value pairs."""
    return cleaning.parse_request_tags(Inputs(spark, data_dir).bronze())
