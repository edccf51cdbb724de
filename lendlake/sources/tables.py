"""Read landed input tables from a folder with one `<name>.parquet` file or subfolder per table."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.sizes import estimated_bytes

# Below this size, parsing a table is faster than shuffling it.
_REPARTITION_THRESHOLD_BYTES = 256 << 10
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are whole files or responses, repartitioning to use all cores.

    These tables compress so well that size-based splits can leave most cores idle during
    parsing. A table that already has enough splits isn't shuffled.
    """
    documents = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        _REPARTITION_THRESHOLD_BYTES
        < estimated_bytes(documents)
        < _MIN_SPLIT_BYTES * parallelism
    ):
        return documents.repartition(parallelism)
    return documents
