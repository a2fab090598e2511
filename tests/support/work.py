"""Helpers for collecting task metrics, tracking partition reads and injecting write failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.sources import files
from cartlake.sources.versioned import VersionedTable


@dataclass
class ExecutionMetrics:
    """Record counts for total input, total shuffle write and the largest per-task shuffle read."""

    n_read: int = 0
    n_shuffled: int = 0
    most_in_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Aggregate task metrics for the jobs run in the block; values are populated only on exit."""
    sc = spark.sparkContext._jsc.sc()
    totals = ExecutionMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
        ):
            totals.n_read += metrics.inputMetrics().recordsRead()
            totals.n_shuffled += metrics.shuffleWriteMetrics().recordsWritten()
            totals.most_in_a_task = max(
                totals.most_in_a_task, metrics.shuffleReadMetrics().recordsRead()
            )


def track_partition_reads(monkeypatch) -> set[str]:
    """Return a set that records the name of every versioned table partition read after this call."""
    partitions_read = set()
    original_folders = VersionedTable.folders

    def folders_spy(table, partitions=None):
        paths = original_folders(table, partitions)
        partitions_read.update(path.rsplit("=", 1)[1] for path in paths)
        return paths

    monkeypatch.setattr(VersionedTable, "folders", folders_spy)
    return partitions_read


def inject_create_failure(monkeypatch, path_substring: str = "/_commits/") -> None:
    """Simulate a crash just before a matching control file is created; other writes succeed."""
    original_create_json = files.create_json

    def create_json_or_fail(spark, path, content):
        if path_substring in path:
            raise OSError("lost by the test")
        original_create_json(spark, path, content)

    monkeypatch.setattr(files, "create_json", create_json_or_fail)
