"""Data lake zone layout and I/O for the Parquet tables passed between pipeline stages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources import editions, files
from cartlake.sources.scratch import scratch_path

# Maps each delivery table's path to the latest edition published by this application.
_app_published_editions: dict[str, str] = {}


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at any Hadoop URI, with a catalog database for its delivery tables.

    Each zone method returns the path of the named table, or the zone root if no name is given.
    Only one run at a time may write a given table.
    """

    root: str
    database: str = "cartlake"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or a temporary application-scoped lake if it is ``None``."""
        if root is not None:
            return cls(root.rstrip("/"))
        return cls(scratch_path(spark, "lake"), f"cartlake_{uuid4().hex[:12]}")

    @property
    def landing(self) -> str:
        """The path of the landing zone, where source systems drop their files."""
        return f"{self.root}/landing"

    def staged(self, table: str = "") -> str:
        """Return the path of a table converted to Parquet but otherwise unchanged."""
        return self._path("staged", table)

    def clean(self, table: str = "") -> str:
        """Return the path of a typed, validated and deduplicated table."""
        return self._path("clean", table)

    def quarantine(self, table: str = "") -> str:
        """Return the path of a table of rejected rows and their rejection reasons."""
        return self._path("quarantine", table)

    def delivery(self, table: str = "") -> str:
        """Return the path of a table published for analysts and downstream systems."""
        return self._path("delivery", table)

    def model(self, name: str = "") -> str:
        """Return the path of a fitted model."""
        return self._path("models", name)

    def checkpoint(self, table: str) -> str:
        """Return a table's streaming checkpoint path. Keep or delete it together with the table."""
        return self.control(f"checkpoints/{table}")

    def control(self, name: str) -> str:
        """Return a path for operational metadata: audits, run records and streaming checkpoints."""
        return self._path("control", name)

    def _path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}".rstrip("/")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with a new edition and return the written rows.

    The edition becomes visible to readers only after all files are written and ``check`` has
    run on the written rows without raising.
    """
    return write_edition(
        df, editions.new_edition_path(df.sparkSession, path), partition_by, check
    )


def publish_delivery(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new edition of a table that fully replaces the previous one.

    The previous edition published by this application is deleted, unless it was registered in the
    catalog and may still have readers. All others are left to the operators' retention policy.
    """
    folder = editions.new_edition_path(df.sparkSession, path)
    written_df = write_edition(df, folder, partition_by)
    previous_folder, _app_published_editions[path] = (
        _app_published_editions.get(path, folder),
        folder,
    )
    if previous_folder != folder and not editions.is_catalogued(
        df.sparkSession, previous_folder
    ):
        files.remove_own_folder(df.sparkSession, previous_folder)
    return written_df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current edition of a table, ignoring incomplete writes."""
    folder = editions.current_edition(spark, path)
    schema = editions.read_edition_metadata(spark, folder).get("schema")
    reader = spark.read.schema(StructType.fromJson(schema)) if schema else spark.read
    return reader.parquet(folder)


def scan_zone(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a table from a zone with predicate pushdown and column pruning."""
    df = read_table(spark, f"{root}/{table}")
    if where is not None:
        df = df.filter(where)
    return df.select(*columns) if columns else df


def write_edition(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write ``df`` to a new edition folder, validate the output and mark the edition complete."""
    # Rebalancing splits large partitions across tasks and writes each small one as a single file.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy(*partition_by).parquet(folder)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    if check is not None:
        check(written_df)
    # Save the schema: the files lack partition column types, and an empty output has no types at all.
    editions.mark_complete(
        df.sparkSession, folder, {"schema": written_df.schema.jsonValue()}
    )
    return written_df
