"""Match bank statement responses to the accounts they were fetched for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import total
from lendlake.functions.text import is_non_empty
from lendlake.operators.accounts import filter_ingestable_accounts, is_ingestable
from lendlake.plans.joins import fan_out_join, lookup_join
from lendlake.schemas import EXTRAS, INGESTED_COLUMNS
from lendlake.sources.statement_json import (
    flatten_statement_responses,
    with_response_outcomes,
    classify_response_error,
)


def account_transactions(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one bronze row per transaction and registry entry with the requested account number.

    The account id comes from the registry because the one in the response body isn't trusted.
    Each response is parsed once, even if multiple entries share its account number.
    """
    join_key_expr = "account_number AS requested_number"
    entries = filter_ingestable_accounts(accounts).selectExpr(
        "entry_no", "account_id", join_key_expr
    )
    transactions = fan_out_join(
        flatten_statement_responses(responses),
        entries,
        ["requested_number"],
        row_ids=("response_id", "entry_no"),
        left_source=responses.selectExpr(join_key_expr),
    )
    return transactions.select(
        F.struct("response_id", "entry_no", "position").alias("seq"),
        "fetched_at",
        *INGESTED_COLUMNS,
        EXTRAS,
    )


def rejected_responses(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return failed, malformed and unregistered-account responses in full, with a `reason`."""
    registered_numbers = filter_ingestable_accounts(accounts).selectExpr(
        "account_number", "true AS known"
    )
    reason = F.coalesce(
        classify_response_error(), F.when(F.col("known").isNull(), "unregistered")
    )
    return (
        lookup_join(
            responses, registered_numbers.distinct(), ["account_number"], "left"
        )
        .select(*responses.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def account_outcomes(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each registry entry's ingestion outcome: `loaded`, or the reason it wasn't."""
    count_cols = ["response_count", "failed_count", "transaction_count"]
    fetch_stats = (
        with_response_outcomes(responses)
        .groupBy(F.col("account_number").alias("fetched_number"))
        .agg(
            F.count("*").alias("response_count"),
            F.count_if(F.col("outcome").isin("failed", "malformed")).alias(
                "failed_count"
            ),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )
    entries = accounts.withColumn(
        "fetched_number", F.when(is_ingestable(), F.col("account_number"))
    )
    outcome = (
        F.when(~is_ingestable(), "skipped")
        .when(F.col("response_count") == 0, "not_fetched")
        .when(F.col("failed_count") == F.col("response_count"), "failed")
        .when(F.col("transaction_count") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        lookup_join(entries, fetch_stats, ["fetched_number"], "left")
        .na.fill(0, count_cols)
        .select(
            "entry_no",
            "account_id",
            "account_number",
            outcome.alias("outcome"),
            *count_cols,
        )
    )


def verify_holders(accounts: DataFrame, ingested: DataFrame) -> DataFrame:
    """Check that each registry entry's ingested rows match its holder's email, ignoring case.

    A mismatch suggests the use of someone else's account or a mistyped account number.
    """
    email_counts = ingested.groupBy(
        "seq.entry_no", F.lower("email").alias("email")
    ).count()
    entries = filter_ingestable_accounts(accounts).selectExpr(
        "entry_no", "account_id", "account_number", "holder.email AS holder_email"
    )
    can_compare = is_non_empty("email") & is_non_empty("holder_email")
    matches_holder = F.when(can_compare, F.col("email") == F.lower("holder_email"))
    verdict = (
        F.when(F.col("row_count") == 0, "no_rows")
        .when(F.col("foreign_rows") > 0, "other_holder")
        .when(F.col("own_rows") > 0, "verified")
        .otherwise("unverified")
    )
    return (
        entries.join(email_counts, "entry_no", "left")
        .groupBy(entries.columns)
        .agg(
            total("count").alias("row_count"),
            total("count", matches_holder).alias("own_rows"),
            total("count", ~matches_holder).alias("foreign_rows"),
            F.min(F.when(~matches_holder, F.col("email"))).alias("foreign_email"),
        )
        .withColumn("verdict", verdict)
        .withColumnRenamed("entry_no", "position")
    )
