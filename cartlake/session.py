"""SparkSession helpers and default job configuration."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

JOB_SETTINGS = {
    # Split skewed join partitions sooner, even if a downstream aggregation then needs a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile larger methods, which parsing many string columns can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

CLUSTER_SETTINGS = {
    # Use RocksDB because streaming state retains every key seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark defaults to one listing task per path, whose result overhead exceeds the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

LOCAL_SETTINGS = {
    # Scale partition sizes down to single-machine data volumes to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # The local file system already writes checksums, and its FileContext API forks on each rename.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# In local mode these default to the core count; more tasks would only add overhead.
PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    app_name: str = "cartlake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Iterative and streaming jobs rerun the same plans, so keep the generated code cached.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the default job settings without overriding explicitly configured values."""
    defaults = CLUSTER_SETTINGS
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = LOCAL_SETTINGS | dict.fromkeys(PER_CORE_SETTINGS, cores)
    for key, value in (JOB_SETTINGS | defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Returns results in input order. An exception propagates only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
