"""SparkSession setup and helpers for persisting intermediate results across executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crosscurrent.files import TempDirectory

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One micro-batch of the live job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("crosscurrent")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with shuffle and file listing parallelism set to ``cores``."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(settings or {}),
        }
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crosscurrent-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the checkpoint directory, removed on application exit."""
    temp_dir = TempDirectory(spark, shared_folder(spark), purpose)
    temp_dir.remove_on_exit()
    return temp_dir.path


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitions and row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage for the lifetime of the application.

    Unlike a cached DataFrame, the result is never recomputed, supports column pruning, and gives
    the planner accurate size statistics.
    """
    return _write_and_reload(frame, scratch_folder(frame.sparkSession, "table"))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` as ``materialize`` does, but delete the files when the context exits."""
    staging_dir = TempDirectory(
        frame.sparkSession, shared_folder(frame.sparkSession), "staged"
    )
    try:
        yield _write_and_reload(frame, staging_dir.path)
    finally:
        staging_dir.remove()


def cache_capacity(spark: SparkSession) -> int:
    """Return a lower bound on the executors' total storage memory, in bytes.

    On a cluster, Spark lists the driver as an unmarked executor, so the largest entry is excluded.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    return sum(storage_bytes[:-1] or storage_bytes)


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently to keep executors busy while one commits.

    Returns the results keyed by action name. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in actions.values()
        ]
    return {name: future.result() for name, future in zip(actions, futures)}
