"""Helpers for small control files and folder listings on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder in ``parent``. Only that folder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in a folder, skipping those Spark hides; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern such as ``*/part-*``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join([folder, *path.split("/")[-depth:]]) for path in matches)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if the file is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or "{}")
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file. Raise :class:`FileExistsError` if it already exists."""
    folder, name = path.rsplit("/", 1)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/.{name}.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
