"""Queries for the model tables, from enriched transactions to credit metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles
from lendlake.functions.text import quoted
from lendlake.jobs import ad_hoc, analysis, marts
from lendlake.jobs.refresh import refresh_metrics
from lendlake.operators import metrics, series
from lendlake.operators.cleaning import fill_missing_by_type, to_stored_column_name
from lendlake.queries.inputs import Inputs, run_numbers
from lendlake.queries.loading import split_off_last_load
from lendlake.schemas import APPLICATION_KEY, BRONZE_SCHEMA
from lendlake.sources.lake import Lake
from lendlake.sources.statement_csv import get_extra_columns

OVERDRAWN_BY_REVENUE = f"""
    SELECT email, request_id, revenue_total, overdrawn_days, lowest_balance
    FROM {marts.METRICS}
    JOIN (
        SELECT
            email,
            request_id,
            count(*) AS overdrawn_days,
            min(revised_average_balance) AS lowest_balance
        FROM {marts.DAILY}
        WHERE revised_average_balance < 0
        GROUP BY email, request_id
    ) USING (email, request_id)
    ORDER BY revenue_total DESC, email, request_id
"""


def read_stored_metrics(lake: Lake) -> DataFrame:
    """Read the metrics table, or return an empty DataFrame if nothing has been ingested yet."""
    table = marts.get_mart_table(lake, marts.METRICS)
    if table.exists():
        return table.read()
    return marts.build_lazy_marts(lake.spark.createDataFrame([], BRONZE_SCHEMA))[
        marts.METRICS
    ]


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions, typed and flagged, with the latest date for their login."""
    return marts.refresh_enriched(Lake.scratch(spark), Inputs(spark, data_dir).bronze())


def daily_transactions(
    spark: SparkSession, data_dir: str, calendar: series.Calendar = series.Calendar()
) -> DataFrame:
    """Return gap-filled daily balance and revenue per application for the year up to its anchor."""
    return marts.write_daily(
        Lake.scratch(spark), Inputs(spark, data_dir).days(), calendar
    )


def credit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, debit and balance metrics for each application."""
    return marts.write_metrics(Lake.scratch(spark), Inputs(spark, data_dir).days())


def credit_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue metrics with the standard model's known issues corrected."""
    return decimals_to_doubles(
        metrics.corrected_metrics(Inputs(spark, data_dir).typed())
    )


def debt_payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card and loan payment metrics that the standard model sets to zero."""
    return decimals_to_doubles(
        metrics.debt_payment_metrics(Inputs(spark, data_dir).anchored())
    )


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_by_type(Inputs(spark, data_dir).bronze())


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.silver.replace(_build_silver(spark, data_dir))
    return lake


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored silver table as input to the models."""
    return marts.stage_transactions(_lake_with_silver(spark, data_dir))


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five model tables and return a summary of each."""
    return marts.summarize_marts(
        marts.materialize_marts(_lake_with_silver(spark, data_dir))
    )


def profile_marts(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[str, ...] = (marts.ENRICHED, marts.DAILY, marts.METRICS),
) -> DataFrame:
    """Profile the data type and completeness of each column in the given model tables."""
    tables = marts.build_lazy_marts(_build_silver(spark, data_dir))
    return marts.profile_marts({name: tables[name] for name in table_names})


def query_marts(
    spark: SparkSession,
    data_dir: str,
    query: str = OVERDRAWN_BY_REVENUE,
    size: int = 10,
) -> DataFrame:
    """Run an ad hoc SQL query against the marts and return the first `size` rows.

    The default query ranks overdrawn applicants by revenue. An invalid query returns a single row
    with the `error` and the available `tables`.
    """
    tables = marts.build_lazy_marts(_build_silver(spark, data_dir))
    return ad_hoc.query_marts(spark, tables, query, size).rows_or_report(spark)


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit metrics from landed statement lines via bronze, silver and the models."""
    return analysis.run_analysis(Lake.scratch(spark), Inputs(spark, data_dir).bronze())


def run_analysis_csv_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit metrics from uploaded statement files via bronze, silver and the models."""
    return analysis.analyze_upload(Lake.scratch(spark), Inputs(spark, data_dir).files())


def stage_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage an upload and unpivot its bank-specific columns to one row per record and column."""
    files = Inputs(spark, data_dir).files()
    lake = Lake.scratch(spark)
    extra_columns = get_extra_columns(files)
    analysis.analyze_upload(lake, files, extra_columns=extra_columns)
    values = F.array(*(quoted(to_stored_column_name(name)) for name in extra_columns))
    pair_type = "struct<column_name string, value string>"
    pairs = F.arrays_zip(F.lit(extra_columns), values).cast(f"array<{pair_type}>")
    return (
        marts.get_mart_table(lake, marts.STAGING)
        .read()
        .select("seq.*", F.inline(pairs))
    )


def run_analysis_api_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit metrics from each customer's latest feed via bronze, silver and the models."""
    return analysis.analyze_feeds(Lake.scratch(spark), Inputs(spark, data_dir).feeds())


def scheduled_ingest_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, merge and refresh once per year of responses and return the credit metrics."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    accounts = inputs.accounts()
    responses = inputs.responses()
    fetch_year = F.year("fetched_at")
    for year in run_numbers(responses, fetch_year):
        analysis.scheduled_run(
            lake, accounts, responses.filter(fetch_year == year), f"year-{year}"
        )
    return read_stored_metrics(lake)


def incremental_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last load incrementally; return each application's metrics and refresh reason."""
    lake = Lake.scratch(spark)
    earlier_loads, last_load = split_off_last_load(Inputs(spark, data_dir).bronze())
    refresh_metrics(lake, earlier_loads, load_no=1)
    refresh_reasons = refresh_metrics(lake, last_load, load_no=2)
    stored_metrics = read_stored_metrics(lake)
    return stored_metrics.join(refresh_reasons, APPLICATION_KEY, "left").selectExpr(
        *stored_metrics.columns,
        "coalesce(refresh_reason, 'untouched') AS refresh_reason",
    )
