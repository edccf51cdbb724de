"""Account registry lookups, resolved in bulk with joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import is_non_empty, or_empty
from lendlake.operators.cleaning import DEDUP_KEY
from lendlake.plans.joins import fan_out_join, lookup_join, salted_join
from lendlake.plans.ordering import top_n_per_group, number_rows_within_groups
from lendlake.plans.staging import staged
from lendlake.schemas import STATEMENT_COLUMNS
from lendlake.sources.bundles import encode_content
from lendlake.sources.statement_csv import (
    has_data,
    read_statement_csvs,
    normalize_statement_csvs,
)

BY_EMAIL, BY_NUMBER = "email", "account_number"


def is_ingestable() -> Column:
    """Check that an entry has the account number and id required to fetch and tag it."""
    return is_non_empty("account_id") & is_non_empty("account_number")


def filter_ingestable_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(is_ingestable())


def flatten_accounts(accounts: DataFrame) -> DataFrame:
    """Flatten the registry's nested fields for manual review and spreadsheet export."""
    return accounts.selectExpr(
        "entry_no AS position",
        "account_id",
        "account_number",
        "account_type",
        "balance.current AS current_balance",
        "holder.name AS holder_name",
        "holder.email AS holder_email",
        "institution",
        "statement_file",
    ).withColumn("is_ingestable", is_ingestable())


def _accounts_with_holder(accounts: DataFrame) -> DataFrame:
    return accounts.filter(is_non_empty("holder.email")).select(
        F.lower("holder.email").alias("holder_email"),
        "entry_no",
        "account_id",
        "account_number",
    )


def _filter_by_kind(lookups: DataFrame, kind: str) -> DataFrame:
    return lookups.filter(F.col("kind") == kind)


def _first_entry_per_key(accounts: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `entry_no` and `columns` from the first entry for each non-empty key."""
    first_entry = F.min(F.struct("entry_no", *columns)).alias("first")
    return (
        accounts.filter(is_non_empty(key))
        .groupBy(key)
        .agg(first_entry)
        .select(key, "first.*")
    )


def _entries_with_files(accounts: DataFrame) -> DataFrame:
    """Join entries that have a holder to the latest `file_name` registered for their account id."""
    latest_files = (
        accounts.filter(
            is_non_empty("account_id") & F.col("statement_file").isNotNull()
        )
        .groupBy("account_id")
        .agg(F.max_by("statement_file", "entry_no").alias("file_name"))
    )
    return lookup_join(
        _accounts_with_holder(accounts).drop("account_number"),
        latest_files,
        ["account_id"],
    )


def _join_to_entries(
    file_rows: DataFrame, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Join the rows derived from each file to every entry that references it, at any fan-out."""
    row_ids = "file_name", "entry_no"
    return fan_out_join(file_rows, entries, ["file_name"], row_ids, left_source=files)


def accounts_by_email(lookups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the entries for each requested email, ignoring case, numbered in registry order."""
    requested_emails = (
        _filter_by_kind(lookups, BY_EMAIL)
        .groupBy(F.col("lookup_key").alias("requested_email"))
        .agg(F.count("*").alias("request_count"))
        .withColumn("holder_email", F.lower("requested_email"))
    )
    row_ids = "entry_no", "requested_email"
    matched = fan_out_join(
        _accounts_with_holder(accounts), requested_emails, ["holder_email"], row_ids
    )
    return number_rows_within_groups(
        matched, ["requested_email"], ["entry_no"], "position"
    ).select(
        "requested_email",
        "entry_no",
        F.col("position").cast("int"),
        "account_id",
        "account_number",
        "request_count",
    )


def account_by_number(lookups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join each account number lookup to the first entry that matches it exactly."""
    requests = _filter_by_kind(lookups, BY_NUMBER).selectExpr(
        "lookup_id", "lookup_key AS account_number"
    )
    entries = _first_entry_per_key(accounts, "account_number", "account_id")
    return salted_join(
        requests, entries, ["account_number"], "left", "lookup_id"
    ).select("lookup_id", "account_number", "entry_no", "account_id")


def flag_valid_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag whether each account id in `rows` is registered and whether it has a statement file."""
    row_counts = rows.groupBy(or_empty("account_id").alias("account_id")).agg(
        F.count("*").alias("row_count")
    )
    registered = (
        accounts.filter(is_non_empty("account_id"))
        .groupBy("account_id")
        .agg(F.count("statement_file").alias("files"))
    )
    return row_counts.join(registered, "account_id", "left").selectExpr(
        "account_id",
        "row_count",
        "files IS NOT NULL AS is_registered",
        "coalesce(files, 0) > 0 AS is_valid",
    )


def combined_statements_by_email(
    lookups: DataFrame, accounts: DataFrame, files: DataFrame
) -> DataFrame:
    """Combine each requested customer's lines across accounts, keeping the first of duplicates."""
    requested_emails = _filter_by_kind(lookups, BY_EMAIL).select(
        F.lower("lookup_key").alias("holder_email")
    )
    entries = lookup_join(
        _entries_with_files(accounts),
        requested_emails.distinct(),
        ["holder_email"],
        "left_semi",
    )
    # Read each file once per customer, since later entries for it would only produce duplicates.
    entries = top_n_per_group(
        entries, ["holder_email", "file_name"], ["entry_no"], 1, "_copy"
    )
    entries = staged(entries.drop("_copy"), "entries")
    parsed = read_statement_csvs(
        files.join(entries.select("file_name").distinct(), "file_name")
    )
    lines = _join_to_entries(parsed, entries, files).select(
        "holder_email", "entry_no", "record_no", "account_id", *STATEMENT_COLUMNS
    )
    order_by = ["entry_no", "record_no"]
    deduped = top_n_per_group(
        lines, ["holder_email", *DEDUP_KEY], order_by, 1, "_copy"
    ).drop("_copy")
    return number_rows_within_groups(
        deduped, ["holder_email"], order_by, "position"
    ).select("holder_email", "position", *order_by, "account_id", *STATEMENT_COLUMNS)


def unresolved_requests(
    lookups: DataFrame, accounts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the lookups that cannot be resolved, each with a reason and an HTTP status code."""
    non_empty_files = files.filter(has_data()).select("file_name")
    entries_with_data = _entries_with_files(accounts).join(
        non_empty_files, "file_name", "left_semi"
    )
    email_keys = (
        _accounts_with_holder(accounts)
        .selectExpr("holder_email AS match_key", "false AS is_served")
        .union(entries_with_data.selectExpr("holder_email", "true"))
        .groupBy("match_key")
        .agg(F.bool_or("is_served").alias("is_served"))
        .withColumn("kind", F.lit(BY_EMAIL))
    )
    number_keys = _first_entry_per_key(accounts, "account_number", "account_id").select(
        "account_number", is_non_empty("account_id"), F.lit(BY_NUMBER)
    )

    is_email_lookup = F.col("kind") == BY_EMAIL
    requests = lookups.filter(F.col("kind").isin(BY_EMAIL, BY_NUMBER)).withColumn(
        "match_key",
        F.when(is_email_lookup, F.lower("lookup_key")).otherwise(F.col("lookup_key")),
    )
    has_key = is_non_empty("lookup_key")
    reason = (
        F.when(~has_key, "key_missing")
        .when(~is_email_lookup, "account_not_found")
        .when(F.col("is_served").isNull(), "email_not_found")
        .otherwise("no_transactions")
    )
    return (
        salted_join(
            requests,
            email_keys.union(number_keys),
            ["kind", "match_key"],
            "left",
            "lookup_id",
        )
        .filter(~F.col("is_served").eqNullSafe(True))
        .select(
            "lookup_id",
            "kind",
            "lookup_key",
            reason.alias("reason"),
            F.when(has_key, 404).otherwise(400).alias("http_status"),
        )
    )


def export_account_statements(accounts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one base64-encoded CSV for each entry with a holder and a non-empty statement."""
    details = _first_entry_per_key(
        accounts, "account_id", "account_number", "account_type"
    )
    entries = lookup_join(
        _entries_with_files(accounts), details.drop("entry_no"), ["account_id"]
    )
    encoded = normalize_statement_csvs(files).select(
        "file_name", "record_count", encode_content("content").alias("content_base64")
    )
    return _join_to_entries(encoded, staged(entries, "entries"), files).select(
        "entry_no",
        "holder_email",
        "account_number",
        "account_type",
        F.format_string("statement_%s.csv", or_empty("account_number")).alias(
            "file_name"
        ),
        "record_count",
        "content_base64",
    )
