"""Data quality checks: required inputs, batch health, balance mismatches and coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import csv_text
from lendlake.functions.dates import days_between_inclusive
from lendlake.functions.text import is_non_empty, or_empty, quoted
from lendlake.operators.cleaning import normalize_column_names
from lendlake.operators.enrich import is_parseable
from lendlake.plans.barriers import with_computed_once
from lendlake.plans.ordering import compare_with_previous
from lendlake.plans.sizes import spread
from lendlake.schemas import ANCHOR_DATE_COLUMN, APPLICATION_KEY, TRANSACTION_KEY
from lendlake.sources.records import build_column_layout
from lendlake.sources.statement_csv import column_names


def _to_check_results(input_stats: DataFrame) -> DataFrame:
    violations = """map(
        'not_empty', bigint(row_count = 0),
        'has_email', bigint(has_email IS NOT TRUE),
        'has_request_id', bigint(has_request_id IS NOT TRUE),
        'request_id_not_null', row_count - request_ids
    )"""
    return input_stats.selectExpr(
        "source", "file_name", f"explode({violations}) AS (check_name, violations)"
    ).withColumn("passed", F.col("violations") == 0)


def validate_statements(df: DataFrame, source: str = "bronze") -> DataFrame:
    """Run the four required checks on a raw table. Call this before filling nulls."""
    df = normalize_column_names(df)
    has_request_id = "request_id" in df.columns
    return _to_check_results(
        df.agg(
            F.count("*").alias("row_count"),
            F.count("request_id" if has_request_id else F.lit(None)).alias(
                "request_ids"
            ),
        ).withColumns(
            {
                "source": F.lit(source),
                "file_name": F.lit(""),
                "has_email": F.lit("email" in df.columns),
                "has_request_id": F.lit(has_request_id),
            }
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Run the four required checks on each uploaded file, including files with no records."""
    files = with_computed_once(
        files,
        names=column_names(),
        lines=csv_text.records(or_empty("content")),
        place=build_column_layout(column_names(), ["request_id"])["places"][0],
    )

    def has_request_id(line: Column, line_no: Column) -> Column:
        return (line_no > 0) & csv_text.has_value(
            F.get(csv_text.raw_fields(line), "place")
        )

    return _to_check_results(
        files.select(
            F.lit("upload").alias("source"),
            "file_name",
            F.expr("greatest(array_size(lines) - 1, 0) AS row_count"),
            F.array_size(F.filter("lines", has_request_id)).alias("request_ids"),
            F.array_contains("names", "email").alias("has_email"),
            F.array_contains("names", "request_id").alias("has_request_id"),
        )
    )


def batch_quality(
    bronze: DataFrame,
    max_missing_key_percent: float = 5,
    max_unreadable_percent: float = 1,
) -> DataFrame:
    """Count quality issues per batch and bank, setting `alert` when a threshold is exceeded."""
    group_cols = ["batch_no", "financial_institution"]
    transactions = bronze.na.fill("")
    has_keys = (
        is_non_empty("email") & is_non_empty("request_id") & is_non_empty("login_id")
    )
    counts = transactions.groupBy(group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_keys).alias("missing_key_rows"),
        F.count_if(~is_parseable()).alias("unreadable_rows"),
        F.count_if(is_non_empty("withdrawals") & is_non_empty("deposits")).alias(
            "two_sided_rows"
        ),
    )
    # Count duplicates as total rows minus first occurrences, which are cheaper to count.
    first_occurrence_counts = (
        transactions.groupBy(
            *TRANSACTION_KEY, "account_number", "withdrawals", "deposits", "balance"
        )
        .agg(F.min(F.struct("seq", *group_cols)).alias("first"))
        .select("first.*")
        .groupBy(group_cols)
        .agg(F.count("*").alias("originals"))
    )
    row_count = F.col("row_count")
    too_many_missing = (
        F.col("missing_key_rows") * 100 > row_count * max_missing_key_percent
    )
    too_many_unreadable = (
        F.col("unreadable_rows") * 100 > row_count * max_unreadable_percent
    )
    return counts.join(first_occurrence_counts, group_cols, "left").select(
        *counts.columns,
        (row_count - F.zeroifnull("originals")).alias("repeated_rows"),
        (too_many_missing | too_many_unreadable).alias("alert"),
    )


def running_balance_breaks(transactions: DataFrame) -> DataFrame:
    """Find running balance mismatches, which suggest missing or altered transactions.

    `transactions` must be typed and include `ingested_at`, which distinguishes repeated ingestions
    of the same statement.
    """
    statement_key = [*APPLICATION_KEY, "account_number", "ingested_at"]
    net_change = F.zeroifnull("deposits") - F.zeroifnull("withdrawals")
    balance_changes = transactions.filter(F.col("account_number") != "").select(
        "seq", *statement_key, "date", "balance", net_change.alias("change")
    )
    expected = F.col("previous.balance") + F.col("change")
    is_mismatch = F.col("balance") != expected
    return compare_with_previous(
        balance_changes, statement_key, "seq", ["balance"], is_mismatch
    ).select(
        "seq",
        F.col("previous.seq").alias("previous_seq"),
        *APPLICATION_KEY,
        "account_number",
        "date",
        "balance",
        expected.alias("expected_balance"),
        (F.col("balance") - expected).alias("difference"),
    )


def statement_coverage(anchored_transactions: DataFrame) -> DataFrame:
    """Compute the date coverage, longest gap and staleness of each account in an application."""
    account_key = [*APPLICATION_KEY, "account_number"]
    previous_date = F.lag("date").over(Window.partitionBy(account_key).orderBy("date"))
    first_date = F.min("date")
    last_date = F.max("date")
    anchor_date = F.max(ANCHOR_DATE_COLUMN)
    return (
        anchored_transactions.groupBy(*account_key, "date")
        .agg(anchor_date.alias(ANCHOR_DATE_COLUMN))
        .transform(spread, account_key)
        .withColumn("gap", F.zeroifnull(F.datediff("date", previous_date) - 1))
        .groupBy(account_key)
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            days_between_inclusive(first_date, last_date).alias("span_days"),
            F.count("*").alias("active_days"),
            F.max("gap").alias("longest_gap_days"),
            F.datediff(anchor_date, last_date).alias("stale_days"),
            (F.datediff(anchor_date, first_date) >= 180).alias("covers_180_days"),
        )
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its data type and non-null count, in a single pass."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({quoted(column)}) AS non_null_count"),
            F.lit(data_type).alias("data_type"),
        )
        for column, data_type in df.dtypes
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def check_idempotency(
    first_run: Mapping[str, DataFrame], second_run: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare tables between a run and a rerun. A table passes if its row count is unchanged."""

    def count_rows_by_run(table_name: str) -> DataFrame:
        runs = (
            first_run[table_name]
            .selectExpr("1 AS run")
            .union(second_run[table_name].selectExpr("2 AS run"))
        )
        return runs.select(
            F.lit(table_name).alias("table_name"),
            F.expr("count_if(run = 1) AS rows_first"),
            F.expr("count_if(run = 2) AS rows_second"),
        )

    counts = reduce(DataFrame.union, map(count_rows_by_run, first_run))
    return counts.withColumn("passed", F.col("rows_first") == F.col("rows_second"))
