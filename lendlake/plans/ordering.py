"""Scalable `row_number` and `lag` for window partitions that are too large for one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.plans.joins import lookup_join
from lendlake.plans.staging import staged

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_BLOCK_BITS = 15


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` limit before the shuffle, so a skewed group shuffles at
    most `n` rows from each task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in the given order, using a distributed sort.

    Rows are numbered within each range partition; only partition sizes are collected, to compute
    offsets. The partitions are staged because their boundaries are sampled and would change on
    recomputation. Sampling evaluates the input an extra time, so stage expensive inputs first.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = staged(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(output_col, offset_array[partition_id] + row_index)


def number_rows_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 and add `group_size`. Group keys must not be null.

    A large group spans several range partitions of a global sort, so no task holds all of it.
    """
    numbered = number_rows(df, [*group, *order], output_col)
    # Global row numbers are consecutive, so this splits every group into blocks of bounded size.
    numbered = numbered.withColumn("_block", F.shiftright(output_col, _BLOCK_BITS))
    group_window = Window.partitionBy(*group)
    blocks = numbered.groupBy(*group, "_block").agg(
        F.min(F.min(output_col)).over(group_window).alias("_group_start"),
        F.sum(F.count("*")).over(group_window).alias("group_size"),
    )
    return (
        lookup_join(numbered, blocks, [*group, "_block"])
        .withColumn(output_col, F.col(output_col) - F.col("_group_start") + 1)
        .drop("_block", "_group_start")
    )


def compare_with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    carry: Sequence[str],
    keep: Column,
    block_bits: Sequence[int] = (16, 32, 48),
) -> DataFrame:
    """Filter rows by `keep`, a predicate on the current row and the `previous` struct.

    `previous` holds the `order` and `carry` columns of the preceding row in the group. `order`
    must be a unique integer. Groups are split into blocks of consecutive `order` values, and
    interior rows are resolved with a `lag` within their block. Only each block's first and last
    rows are compared in the next pass, which uses wider blocks, so window partitions hold at most
    about 2^17 rows and nearly all rows are shuffled only once.
    """
    current_row = F.struct(order, *carry)
    df = df.withColumns(
        {"previous": F.lit(None), "_settled": F.lit(None).cast("bigint")}
    )
    for block_key in [*([F.shiftright(order, bits)] for bits in block_bits), []]:
        # Resolved rows store their `order` in `_settled`, so each gets its own window partition.
        window = Window.partitionBy(*group, *block_key, "_settled").orderBy(order)
        previous_row = F.lag(current_row).over(window)
        is_interior = previous_row.isNotNull() & F.lead(order).over(window).isNotNull()
        df = df.withColumns(
            {
                "previous": F.coalesce("previous", previous_row),
                "_settled": F.coalesce("_settled", F.when(is_interior, F.col(order))),
            }
        ).filter(F.col("_settled").isNull() | keep)
    return df.filter(keep).drop("_settled")
