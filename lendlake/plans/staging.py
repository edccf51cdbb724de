"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.memory import release_freed_memory
from lendlake.session import default_settings

# Without this, a completed query's shuffle files stay on disk until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under the cluster's shared `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark)}/lendlake/{purpose}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write rows to the shared checkpoint directory and read them back.

    This truncates lineage, lets several consumers reuse one computation, and gives the planner the
    actual size of the result, so it is broadcast only if it is small.
    """
    path = new_staging_path(rows.sparkSession, purpose)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    release_freed_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
