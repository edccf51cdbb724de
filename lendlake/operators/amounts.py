"""Normalize bank-specific columns to a signed amount and transaction type per statement line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.csv_text import value_or_null
from lendlake.functions.money import parse_money
from lendlake.functions.text import or_empty
from lendlake.schemas import STATEMENT_COLUMNS
from lendlake.sources.records import align_columns, build_column_layout, value_at
from lendlake.sources.statement_csv import header, split_records

# Headers that banks use for inflows and outflows, in order of precedence.
MONEY_IN_COLUMNS = ("deposits", "credit")
MONEY_OUT_COLUMNS = ("withdrawals", "debit")

# Columns that a source file can provide directly. Headers must match exactly.
STANDARD_COLUMNS = ("Date", "Description", "Amount", "Type", "Balance")


def parse_signed_amount(money_in: Column, money_out: Column) -> Column:
    """Parse `money_in` if non-empty, else negated `money_out`, else return 0. Null if unparseable.

    A deposit of `0.00` is non-empty, so it takes precedence over a withdrawal on the same line.
    """
    return (
        F.when(money_in != "", parse_money(money_in))
        .when(money_out != "", -parse_money(money_out))
        .otherwise(0)
    )


def classify_transaction_type(amount: Column) -> Column:
    return F.when(amount > 0, "credit").when(amount <= 0, "debit")


def _normalize_header(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def _first_non_empty(positions_column: str, count: int) -> Column:
    return F.coalesce(
        *(value_or_null(value_at(F.get(positions_column, i))) for i in range(count))
    )


def _source_value(place: Column) -> Column:
    """Return the value at position `place`. Null only if the file has no such column."""
    return F.when(place.isNotNull(), or_empty(value_or_null(value_at(place))))


def _standardize_records(files: DataFrame, *columns: str) -> DataFrame:
    """Split files into records and standardize the given columns."""
    normalized_headers = F.transform(header(), _normalize_header)
    positions = {
        "_in": build_column_layout(normalized_headers, MONEY_IN_COLUMNS)["places"],
        "_out": build_column_layout(normalized_headers, MONEY_OUT_COLUMNS)["places"],
        "_own": build_column_layout(header(), STANDARD_COLUMNS)["places"],
    }
    raw_values = {
        "_in": _first_non_empty("_in", len(MONEY_IN_COLUMNS)),
        "_out": _first_non_empty("_out", len(MONEY_OUT_COLUMNS)),
        "_own": F.transform("_own", _source_value),
    }
    derived_amount = F.col("_derived")
    date, description, amount, txn_type, balance = (
        F.get("_own", i) for i in range(len(STANDARD_COLUMNS))
    )
    standardized = {
        "date": or_empty(date),
        "description": or_empty(description),
        "amount": F.when(amount.isNull(), derived_amount).otherwise(
            parse_money(amount)
        ),
        "type": F.coalesce(txn_type, classify_transaction_type(derived_amount)),
        "balance": F.coalesce(balance, F.lit("0")),
    }
    records = (
        split_records(files.withColumns(positions))
        .withColumns(raw_values)
        .withColumn("_derived", parse_signed_amount(F.col("_in"), F.col("_out")))
        .withColumns({name: standardized[name] for name in columns})
        .drop(*raw_values, "_derived")
    )
    return align_columns(records, STATEMENT_COLUMNS, value_or_null)


def standardize_transactions(files: DataFrame) -> DataFrame:
    """Parse statement files into records with `amount` and `type` alongside the source columns.

    A source `Amount` or `Type` column takes precedence over the derived value.
    """
    lines = _standardize_records(files, *map(str.lower, STANDARD_COLUMNS))
    return lines.withColumn("amount", F.col("amount").cast("double"))


def parse_signed_lines(files: DataFrame) -> DataFrame:
    """Return the same records as `read_statement_csvs`, plus the signed `amount` as a decimal."""
    return _standardize_records(files, "amount")
