"""Column expressions for free-text statement fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Bank column names can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether text is neither null nor empty. Never null."""
    return or_empty(text) != ""


def column_name(header: Column) -> Column:
    """Normalize a header to a column name: `Request Date/Time` becomes `request_date_time`."""
    underscore = F.lit("_")
    return F.lower(
        F.replace(F.replace(header, F.lit(" "), underscore), F.lit("/"), underscore)
    )


def counterparty(description: Column | str) -> Column:
    """Derive the counterparty by removing receipt numbers and normalizing case and whitespace."""
    without_receipts = F.regexp_replace(or_empty(description), "#[0-9]+", "")
    # Single spaces are by far the most common whitespace, so the regex skips them.
    normalized = F.regexp_replace(without_receipts, r"\s\s+|[^\S ]", " ")
    return F.upper(F.trim(normalized))
