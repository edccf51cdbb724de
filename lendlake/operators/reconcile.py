"""Detect the line order of statement files and reconcile their amounts against their balances.

Each file is stored as a single value, so a window over its lines is no larger than one input row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.functions.dates import to_day
from lendlake.functions.money import to_money
from lendlake.operators.amounts import parse_signed_lines
from lendlake.operators.enrich import is_parseable
from lendlake.plans.barriers import with_computed_once

OLDEST_FIRST = "oldest_first"
NEWEST_FIRST = "newest_first"
PER_FILE = "per_file"
LINE_ORDERS = (OLDEST_FIRST, NEWEST_FIRST, PER_FILE)


def parsed_day() -> Column:
    return F.when(is_parseable(), to_day(F.col("date")))


def with_time_order(lines: DataFrame, line_order: str, day: Column) -> DataFrame:
    """Add `_time_order`, a chronological sort key for lines within the same file and day.

    The key is `record_no`, negated for newest-first files. With `per_file`, a file is newest-first
    if its non-null `day` values decrease from line to line more often than they increase.
    """
    if line_order not in LINE_ORDERS:
        raise InvalidInput(
            f"The line order must be one of {LINE_ORDERS}, not {line_order!r}"
        )
    is_descending = F.lit(line_order == NEWEST_FIRST)
    if line_order == PER_FILE:
        file_window = Window.partitionBy("file_name")
        preceding_window = file_window.orderBy("record_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        step = F.sign(
            F.datediff(day, F.last(day, ignorenulls=True).over(preceding_window))
        )
        lines = lines.withColumn("_step", step)
        is_descending = F.sum("_step").over(file_window) < 0
    direction = F.when(is_descending, -1).otherwise(1)
    return lines.withColumn("_time_order", F.col("record_no") * direction).drop("_step")


def reconcile_statement_balances(
    files: DataFrame, line_order: str = PER_FILE
) -> DataFrame:
    """Return each file's opening and closing balances and compare the change to its net amount.

    Unparseable lines are ignored. The period runs from the first line with a balance (before its
    amount is applied) to the last such line. The amounts are null for a file with no balances.
    """
    # Compute once so that filter pushdown doesn't parse every line a second time.
    typed = with_computed_once(
        parse_signed_lines(files.select("file_name", "content")),
        day=parsed_day(),
        change=F.zeroifnull("amount"),
        standing=to_money(F.col("balance")),
    ).select("file_name", "record_no", "day", "change", "standing")
    lines = with_time_order(typed.filter("day IS NOT NULL"), line_order, F.col("day"))

    time_window = Window.partitionBy("file_name").orderBy("day", "_time_order")
    balance_entry = F.expr(
        "nvl2(standing, struct(day, _time_order, standing, change, so_far), NULL)"
    )
    detected_order = F.when(F.min("_time_order") < 0, NEWEST_FIRST).otherwise(
        OLDEST_FIRST
    )
    file_summaries = (
        lines.withColumn("so_far", F.sum("change").over(time_window))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            detected_order.alias("line_order"),
            F.min(balance_entry).alias("first"),
            F.max(balance_entry).alias("last"),
        )
    )
    return file_summaries.selectExpr(
        "file_name",
        "line_count",
        "line_order",
        "first.day AS opening_date",
        "first.standing - first.change AS opening_balance",
        "last.day AS closing_date",
        "last.standing AS closing_balance",
        "last.so_far - first.so_far + first.change AS net_amount",
        "closing_balance - opening_balance - net_amount AS difference",
        "difference = 0 AS reconciled",
    )
