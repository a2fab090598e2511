"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import is_local
from cartlake.sources import files

# This application's scratch folders, keyed by checkpoint root.
_app_scratch_folders: dict[str, str] = {}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in this application's own folder under ``spark.checkpoint.dir``."""
    root = _get_checkpoint_root(spark)
    if root not in _app_scratch_folders:
        _app_scratch_folders[root] = files.make_temporary_folder(
            spark, root, "cartlake"
        )
    return f"{_app_scratch_folders[root]}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch table and read it back.

    This truncates the lineage like a checkpoint. Downstream steps also get column pruning and
    accurate size statistics, which Spark uses to choose broadcast joins. The result is read back
    in the ``reader`` session, which defaults to the DataFrame's own.
    """
    path = scratch_path(df.sparkSession, "table")
    if (cleanup_paths := _scoped_scratch_paths.get()) is not None:
        cleanup_paths.append(path)
    writer = df.write.option("compression", compression) if compression else df.write
    writer.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so streams do not accumulate files."""
    cleanup_paths: list[str] = []
    token = _scoped_scratch_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in cleanup_paths:
            files.remove_own_folder(spark, path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()
