"""Versioned Parquet tables with atomic partition overwrites for incremental loads.

Overwriting partitions in place is not atomic, skips partitions that became empty, and is not
supported by object store committers. Instead, a load writes its partitions to a new folder
and then commits a small manifest that maps every partition to its current folder::

    <table>/version=0000000007-3f9a.../month=2022-11-01/part-....parquet
    <table>/_commits/0000000007.json

Readers see the complete previous snapshot until the commit. Files are never modified or deleted.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from cartlake.errors import IncompleteOutputError, SchemaMismatchError
from cartlake.sources import files

# The placeholder Spark uses for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# IDs make up most of these tables' size and compress poorly with Spark's default codec.
CODEC = "zstd"

# A partition is compacted once it exceeds one file per SMALL_FILE_BYTES plus MAX_EXCESS_FILES.
MAX_EXCESS_FILES = 24
SMALL_FILE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Commit:
    """The manifest of a table snapshot. Loaders record their progress in ``notes``."""

    number: int = 0
    partition_by: str | None = None
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table with one partition column, as of its latest commit or of commit ``number``.

    For an existing table, the partition column is read from the commit. Partitions are
    identified by their value as a string; see :meth:`partition_name`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        number: int | None = None,
    ):
        self.spark = spark
        self.path = path
        number = self._latest_number() if number is None else number
        self.commit = Commit(
            **files.read_json(spark, self._commit_path(number)) if number else {}
        )
        self.partition_by = self.commit.partition_by or partition_by
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{path} is partitioned by {self.partition_by}, not {partition_by}"
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.commit.number > 0

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self.commit.folders)

    def as_of(self, number: int) -> "VersionedTable":
        """Return the table snapshot at commit ``number``."""
        return VersionedTable(self.spark, self.path, self.partition_by, number)

    def partition_name(self) -> Column:
        """Return an expression for a row's partition name."""
        return coalesce(col(self.partition_by).cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names in ``df``."""
        return {row[0] for row in df.select(self.partition_name()).distinct().collect()}

    def partitions_changed_since(self, snapshot: "VersionedTable") -> set[str]:
        """Return the partitions written or emptied since an earlier snapshot."""
        return {
            name
            for name, _ in self.commit.folders.items() ^ snapshot.commit.folders.items()
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current folders of the given partitions (default: all)."""
        selected = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        return [f"{self.path}/{self.commit.folders[name]}" for name in sorted(selected)]

    def superseded_folders(self) -> list[str]:
        """Return unreferenced partition folders, excluding those of an in-progress load."""
        all_folders = files.glob(self.spark, self.path, "version=*/*=*")
        unused = set(all_folders) - set(self.folders())
        return sorted(
            folder
            for folder in unused
            if folder < f"{self.path}/{self._next_version()}"
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        if not self.exists:
            raise IncompleteOutputError(f"nothing has been committed to {self.path}")
        return self._scan(
            self.folders(partitions), StructType.fromJson(self.commit.schema)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        *,
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` and empty any others listed in ``partitions``.

        ``check`` receives the newly written rows and can raise to abort the commit. ``notes``
        are committed with the data. Disable ``rebalance`` if ``df`` is already partitioned to
        match the desired file layout.

        The schema is merged: columns missing from ``df`` are kept and new ones are added.
        Column types cannot change.
        """
        schema = self._widened(df.schema)
        version = f"{self._next_version()}-{uuid4().hex[:8]}"
        output_df = df.hint("rebalance", self.partition_by) if rebalance else df
        writer = output_df.write.partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/{version}", compression=CODEC)
        new_folders = {
            unquote(name.split("=", 1)[1]): f"{version}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{version}")
        }
        if check is not None:
            check(self._scan([f"{self.path}/{version}"], df.schema))
        retained_folders = {
            name: self.commit.folders[name]
            for name in self.partitions - set(partitions)
        }
        commit = Commit(
            number=self.commit.number + 1,
            partition_by=self.partition_by,
            schema=schema.jsonValue(),
            folders=dict(sorted((retained_folders | new_folders).items())),
            notes=self.commit.notes | (notes or {}),
        )
        files.create_json(self.spark, self._commit_path(commit.number), asdict(commit))
        self.commit = commit

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], *, notes: dict
    ) -> None:
        """Like :meth:`replace`, for partitions whose rows mostly come directly from existing files.

        Each task writes the rows it reads. Existing partitions are shuffled only when they have
        accumulated enough small files to need compaction.
        """
        if fragmented_partitions := self._scattered(partitions):
            is_fragmented = self.partition_name().isin(fragmented_partitions)
            compacted_df = df.filter(is_fragmented).hint("rebalance", self.partition_by)
            df = df.filter(~is_fragmented).union(compacted_df)
        all_partitions_new = self.partitions.isdisjoint(partitions)
        self.replace(df, partitions, notes=notes, rebalance=all_partitions_new)

    def _scattered(self, partitions: Collection[str]) -> list[str]:
        def is_fragmented(name: str) -> bool:
            n_files, n_bytes = files.get_file_count_and_size(
                self.spark, *self.folders([name])
            )
            return n_files > MAX_EXCESS_FILES + n_bytes // SMALL_FILE_BYTES

        return sorted(filter(is_fragmented, self.partitions & set(partitions)))

    def _widened(self, new_schema: StructType) -> StructType:
        old_schema = (
            StructType.fromJson(self.commit.schema) if self.exists else StructType()
        )
        for name in set(old_schema.names) & set(new_schema.names):
            old_type, new_type = (
                schema[name].dataType.simpleString()
                for schema in (old_schema, new_schema)
            )
            if old_type != new_type:
                raise SchemaMismatchError(
                    f"{self.path}: {name} is {old_type}, not {new_type}"
                )
        return StructType(
            [
                *old_schema,
                *(
                    column
                    for column in new_schema
                    if column.name not in old_schema.names
                ),
            ]
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType(list(schema)).add("version", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _next_version(self) -> str:
        return f"version={self.commit.number + 1:010d}"

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search.

        Commit numbers are contiguous, so no directory listing is needed.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
