"""Optimizer barriers that stop Spark from re-evaluating an expensive expression or plan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer can't inline into downstream expressions.

    A regular column is inlined into filters and into lambda bodies, where it is re-evaluated for
    every element. Generator output is not inlined.
    """
    struct_array = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return rows.select("*", F.inline(struct_array))


def with_pruning_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier to column pruning and predicate pushdown.

    Spark reuses a shuffle only between identical plans. Without the barrier, it optimizes each
    consumer's plan separately and scans the input once per consumer.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))
