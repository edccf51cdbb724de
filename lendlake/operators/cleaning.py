"""Normalize raw statement rows without interpreting their values."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.functions.text import is_non_empty
from lendlake.plans.joins import lookup_join
from lendlake.schemas import APPLICATION_KEY, EXTRAS

# A customer's lines that match on these columns are duplicates, even across accounts.
DEDUP_KEY = ["date", "description", "deposits", "withdrawals"]


def _normalize_column_name(name: str) -> str:
    return name.translate(str.maketrans(" /", "__")).lower()


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Lowercase column names and replace each space and slash with `_`."""
    return rows.toDF(*map(_normalize_column_name, rows.columns))


def to_stored_column_name(source_column: str) -> str:
    """Return a source column's name in the lake, escaping the two reserved names."""
    name = _normalize_column_name(source_column)
    return f"{name}_" if name.rstrip("_") in ("seq", EXTRAS) else name


def with_source_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move values from a reader's `extras` map to string columns, skipping existing columns."""
    keys = [
        key
        for key in map(_normalize_column_name, columns)
        if to_stored_column_name(key) not in lines.columns
    ]
    if not keys:
        return lines
    extracted = {to_stored_column_name(key): F.col(EXTRAS)[key] for key in keys}
    return lines.withColumns(
        extracted | {EXTRAS: F.map_filter(EXTRAS, lambda key, _: ~key.isin(keys))}
    )


def union_statements(*statements: DataFrame) -> DataFrame:
    """Union DataFrames by normalized column name, filling missing columns with null."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(normalize_column_names, statements))


def fill_missing_by_type(rows: DataFrame) -> DataFrame:
    """Fill null strings with '' and null or NaN numbers with 0, including in unknown columns."""
    return rows.na.fill("").na.fill(0)


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise InvalidInput(f"The statements have no {' or '.join(missing)} column")


def dedupe_transactions(bronze: DataFrame) -> DataFrame:
    """Deduplicate each customer's transactions, keeping the first ingested and counting `copies`.

    `DEDUP_KEY` strings are compared verbatim. Rows with no email have no customer and are dropped.
    """
    first_record = F.min(F.struct("seq", "request_id", "account_number", "balance"))
    return (
        bronze.filter(is_non_empty("email"))
        .na.fill("")
        .groupBy(F.lower("email").alias("holder_email"), *DEDUP_KEY)
        .agg(first_record.alias("first"), F.count("*").alias("copies"))
        .select(
            "first.seq",
            "holder_email",
            "first.request_id",
            "first.account_number",
            *DEDUP_KEY,
            "first.balance",
            "copies",
        )
    )


def parse_request_tags(bronze: DataFrame) -> DataFrame:
    """Parse each application's distinct `key=value` tags and flag keys with conflicting values."""
    # The tag repeats on every line of a statement, so deduplicate before splitting it.
    tags = bronze.select(*APPLICATION_KEY, "tag").na.fill("").distinct()
    key_value = F.split("piece", "=", 2)
    pairs = (
        tags.select(*APPLICATION_KEY, F.explode(F.split("tag", ",")).alias("piece"))
        .select(
            *APPLICATION_KEY,
            F.trim(F.get(key_value, 0)).alias("tag_key"),
            F.trim(F.get(key_value, 1)).alias("tag_value"),
        )
        .filter(is_non_empty("tag_key") & F.col("tag_value").isNotNull())
        .distinct()
    )
    group_keys = [*APPLICATION_KEY, "tag_key"]
    conflicts = pairs.groupBy(group_keys).agg(
        (F.count("*") > 1).alias("is_conflicting")
    )
    return lookup_join(pairs, conflicts, group_keys)
