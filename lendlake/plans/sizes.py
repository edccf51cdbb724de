"""DataFrame size estimates from query plan statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendlake.plans.staging import staged

# Rows use about 10x their on-disk size in each sort or aggregate, and a task chains several.
_STORED_BYTES_PER_TASK = 6 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Estimate size from the source files, scaled to the selected columns. Filters are ignored."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_known_size(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage a likely overestimated result so that join planning uses its actual size."""
    return rows if fits_broadcast(rows) else staged(rows, purpose)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables, where known. Joins don't inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    }
    return sum(sizes - {rows.sparkSession._jconf.defaultSizeInBytes()})


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` for a join or window, scaling the partition count with input size.

    AQE sizes partitions by compressed bytes. Rows shuffled by application or login compress so
    well that each task would get millions of them. Repartitioning is skipped if the source tables
    hold no more than one task's worth of data per core.
    """
    num_partitions = _stored_bytes(rows) // _STORED_BYTES_PER_TASK
    is_small = num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    return rows if is_small else rows.repartition(num_partitions, *keys)
