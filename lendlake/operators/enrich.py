"""Cast statement rows to typed columns and add each bank login's latest date as the anchor.

Other operators take their input at one of two stages:

* *typed* rows, from `cast_statement_types`: parseable rows with a `date` and decimal amounts;
* *anchored* rows, from `statement_anchor`: typed rows with their login's anchor date.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.functions.dates import is_day, to_day
from lendlake.functions.money import decimals_to_doubles, is_money, to_money
from lendlake.functions.text import is_non_empty
from lendlake.plans.joins import salted_join
from lendlake.plans.sizes import spread, with_known_size
from lendlake.schemas import (
    ANCHOR_DATE_COLUMN,
    APPLICATION_KEY,
    LOOKBACK_DAYS,
    MONEY_COLUMNS,
    STATEMENT_COLUMNS,
)

# Each block of 2^12 ingestion sequence numbers shares a salt, with at most 2^16 salts per login.
_SALT_BLOCK_BITS = 12
_MAX_SALTS = 1 << 16


def _parse_checks() -> dict[str, Column]:
    """Map each column to be cast to a check that its text is parseable. Checks are never null."""
    money_checks = {
        name: ~is_non_empty(name) | is_money(name) for name in MONEY_COLUMNS
    }
    return {"date": is_day(F.col("date")), **money_checks}


def is_parseable() -> Column:
    """Check that a raw row has a valid date and that each money column is valid or empty."""
    return reduce(and_, _parse_checks().values())


def unreadable_rows(rows: DataFrame) -> DataFrame:
    """Return the raw rows that `cast_statement_types` rejects, with all of their columns."""
    return rows.filter(~is_parseable())


def unreadable_values(rows: DataFrame) -> DataFrame:
    """Return one row per unparseable date or amount, with its raw value and the failure reason."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            is_valid.alias("ok"),
        )
        for name, is_valid in _parse_checks().items()
    ]
    reason = F.when(F.col("raw_value") == "", "missing").otherwise("unreadable")
    return (
        rows.na.fill("")
        .select("seq", "batch_no", *APPLICATION_KEY, F.inline(F.array(*checks)))
        .filter(~F.col("ok"))
        .select(
            "seq",
            "column_name",
            "batch_no",
            *APPLICATION_KEY,
            "raw_value",
            reason.alias("reason"),
        )
    )


def cast_statement_types(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast parseable bronze or silver rows, keeping `seq`, the statement columns and `carry`.

    `seq` orders the lines within a day. It is either an ingestion sequence number or a struct
    of the line's source document and its position in that document.
    """
    casts = {"date": to_day(F.col("date"))} | {
        name: to_money(F.col(name)) for name in MONEY_COLUMNS
    }
    return (
        rows.filter(is_parseable())
        .selectExpr("seq", *STATEMENT_COLUMNS, *carry)
        .withColumns(casts)
        .na.fill("")
        .withColumnRenamed("request_date_time", "request_datetime")
    )


def _with_salt(rows: DataFrame) -> DataFrame:
    """Salt by ingestion order, so typical logins get one or two salts and skewed ones thousands."""
    seq_column = "seq" if "seq" in rows.columns else "last_seq"
    seq_type = rows.schema[seq_column].dataType
    if isinstance(seq_type, StructType):
        ingestion_block = F.col(seq_column).dropFields(seq_type.names[-1])
    else:
        ingestion_block = F.shiftright(seq_column, _SALT_BLOCK_BITS)
    return rows.withColumn("_salt", F.pmod(F.hash(ingestion_block), F.lit(_MAX_SALTS)))


def _salted_anchors(rows: DataFrame) -> DataFrame:
    """Return each login's latest date, replicated for each of its salt values."""
    return (
        _with_salt(rows)
        .groupBy("login_id", "_salt")
        .agg(F.max("date").alias(ANCHOR_DATE_COLUMN))
        .withColumn(
            ANCHOR_DATE_COLUMN,
            F.max(ANCHOR_DATE_COLUMN).over(Window.partitionBy("login_id")),
        )
    )


def statement_anchor(rows: DataFrame) -> DataFrame:
    """Add the login's latest date as the anchor date of each typed row or daily summary.

    A window partitioned by login would send all of a large customer's rows to one task. To avoid
    that skew, dates are aggregated and joined back on login and salt, spreading the rows evenly.
    """
    join_keys = ["login_id", "_salt"]
    anchored = spread(_with_salt(rows), join_keys).join(
        _salted_anchors(rows), join_keys, "left"
    )
    return anchored.selectExpr(*rows.columns, ANCHOR_DATE_COLUMN)


def latest_date_by_login(rows: DataFrame) -> DataFrame:
    """Return each login's latest date (its anchor) from typed rows or daily summaries."""
    return rows.groupBy("login_id").agg(F.max("date").alias(ANCHOR_DATE_COLUMN))


def with_anchors(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Cast bronze or silver rows and join them to their `anchors` from `latest_date_by_login`.

    If `anchors` is small, no rows are shuffled. Otherwise the most frequent logins are salted.
    """
    anchors = with_known_size(anchors, "anchors")
    logins = rows.select("login_id").na.fill("")
    typed = cast_statement_types(rows)
    return salted_join(
        typed, anchors, ["login_id"], "left", sampled_from=logins, wide=True
    )


def anchored_transactions(rows: DataFrame) -> DataFrame:
    """Cast bronze or silver rows and add their anchor dates."""
    return statement_anchor(cast_statement_types(rows))


def flag_revenue_debit(typed: DataFrame) -> DataFrame:
    """Flag all deposits as revenue and withdrawals as debits. A null amount gives a null flag."""
    return typed.withColumns(
        {"is_revenue": F.col("deposits") > 0, "is_debit": F.col("withdrawals") > 0}
    )


def lookback_markers(
    anchored: DataFrame, periods: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Add a cutoff date for each lookback period: the anchor date minus the period's length."""
    return anchored.withColumns(
        {
            f"{ANCHOR_DATE_COLUMN}_minus_{n}d": F.date_sub(ANCHOR_DATE_COLUMN, n)
            for n in periods
        }
    )


def period_flags(
    anchored: DataFrame, periods: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Add `is_<n>d_period` flags marking rows within the n days ending on their anchor date."""
    age_days = F.datediff(ANCHOR_DATE_COLUMN, "date")
    return anchored.withColumns({f"is_{n}d_period": age_days < n for n in periods})


def transactions_enriched(anchored: DataFrame) -> DataFrame:
    """Build the published transaction table with flags, cutoffs, timestamps and double amounts."""
    statement_columns = [
        name for name in anchored.columns if name != ANCHOR_DATE_COLUMN
    ]
    flagged = flag_revenue_debit(anchored).select(
        *statement_columns, "is_revenue", "is_debit", ANCHOR_DATE_COLUMN
    )
    timestamp_casts = {
        name: F.col(name).cast("timestamp_ntz") for name in ("date", ANCHOR_DATE_COLUMN)
    }
    return decimals_to_doubles(lookback_markers(flagged).withColumns(timestamp_casts))
