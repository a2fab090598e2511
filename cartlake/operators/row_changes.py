"""Change data feed for versioned tables, used to update derived tables incrementally."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartlake.operators.frames import union_all
from cartlake.sources.versioned import CODEC, VersionedTable

# Changelog columns: the change type (-1 for removed, 1 for added) and the commit number.
STEP = "_step"
COMMIT = "_commit"


def build_changelog(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Union the removed and added rows, with the change type in ``_step``."""
    return union_all(
        [added.withColumn(STEP, lit(1)), removed.withColumn(STEP, lit(-1))]
    )


def store_changes(table: VersionedTable, changes: DataFrame) -> dict:
    """Write the changelog for the table's next commit, and return the notes it must include."""
    next_commit = table.commit.number + 1
    changelog_dir = f"_changes/{next_commit:010d}-{uuid4().hex[:8]}"
    changes.write.parquet(f"{table.path}/{changelog_dir}", compression=CODEC)
    return {"changes": {str(next_commit): changelog_dir}}


def read_changes_since(table: VersionedTable, commit_number: int) -> DataFrame:
    """Read the rows removed and added after ``commit_number``, with ``_step`` and ``_commit``.

    A commit without a changelog is treated as having removed and added all rows of the
    partitions that it replaced.
    """
    empty_df = table.read([]).withColumns({STEP: lit(0), COMMIT: lit(0)})
    commits = range(commit_number + 1, table.commit.number + 1)
    changes = (
        _read_last_commit_changes(table.as_of(n)).withColumn(COMMIT, lit(n))
        for n in commits
    )
    return union_all([empty_df, *changes])


def _read_last_commit_changes(table: VersionedTable) -> DataFrame:
    commit = table.commit
    if changelog_dir := commit.notes.get("changes", {}).get(str(commit.number)):
        schema = StructType.fromJson(commit.schema).add(STEP, "integer")
        return table.spark.read.schema(schema).parquet(f"{table.path}/{changelog_dir}")
    previous = table.as_of(commit.number - 1)
    changed_partitions = table.partitions_changed_since(previous)
    removed = previous.read(changed_partitions) if previous.exists else table.read([])
    return build_changelog(removed, table.read(changed_partitions))
