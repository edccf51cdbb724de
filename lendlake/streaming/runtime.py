"""Shared file source, checkpoint and state store setup for the streaming jobs.

These streams have no watermark: banks deliver records months late, and none may be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.session import default_settings
from lendlake.sources.folders import is_file
from lendlake.sources.lake import Lake

# Limit micro-batches to about one full file split per core to process a backlog incrementally.
_BYTES_PER_CORE = 128 << 20

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: str, read_all_available: bool = False
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream, processing each file once.

    With `read_all_available`, each micro-batch reads all pending files, so a load is never split.
    """
    # By default the source ignores files that are a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if not read_all_available:
        max_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_file(spark, path):
        # The file source only accepts a single file as a glob pattern.
        directory, separator, filename = path.rpartition("/")
        path = directory + separator + "{" + filename + "}"
    return reader.parquet(path)


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the lake so it can resume after a restart.

    The query runs at `trigger_interval` (e.g. `5 minutes`) or, if unset, processes all available
    data and stops. Spark replays the last batch after a failure, so `write_batch` must be
    idempotent. Jobs detect replays by batch ID, so never reset a checkpoint without its tables.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(lake.spark, _STATE_SETTINGS):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
