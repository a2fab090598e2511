"""Register delivered folders in the catalog so they can be queried by name in SQL.

Each registered name is a view over a *backing table*: an external table over one edition. A new
backing table is fully built before the view is repointed in a single catalog operation, so readers
never see a missing or empty table, or a mix of editions.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from cartlake.functions.columns import quoted
from cartlake.operators.profiling import propose_types
from cartlake.sources import editions, files
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable

DISCOVERY_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "csv": {"header": "true", "multiLine": "true", "escape": '"'},
}

ENTRY_SUFFIX = re.compile(r"__[0-9a-f]{16}")


def discover_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Infer a folder's schema from its files and return one row per column.

    Parquet schemas are merged across files, and partition columns come last. Each CSV column gets
    the narrowest type that fits all its values, but postal prefixes remain strings.
    ``n_filled`` is the column's non-null count across the whole folder.
    """
    folder = editions.current_edition(spark, path, marked=False)
    partition_types = _resolve_partition_types(
        spark, folder, _list_partition_folders(spark, folder)
    )
    types = _append_partition_columns(
        _infer_column_types(spark, [folder], fmt), partition_types
    )
    df = spark.read.load(folder, fmt, _to_ddl(types), **DISCOVERY_OPTIONS[fmt])
    if fmt == "csv":
        data_cols = [quoted(name) for name in types if name not in partition_types]
        unpivoted_df = df.unpivot([], data_cols, "column_name", "value")
        proposed_types_df = propose_types(unpivoted_df, [], min_percent=100)
        types |= dict(
            proposed_types_df.select("column_name", "proposed_type").collect()
        )
    column_summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit(name in partition_types).alias("is_partition"),
            count(quoted(name)).alias("n_filled"),
        )
        for position, (name, data_type) in enumerate(types.items(), start=1)
    ]
    return df.agg(array(*column_summaries).alias("columns")).select(inline("columns"))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )


def register_table(
    spark: SparkSession, name: str, path: str, *, marked: bool = True
) -> None:
    """Register a Parquet folder in the catalog, or refresh an existing registration.

    On return, the folder's current edition, columns and partitions are queryable. A refresh reads
    only the files of new partitions. Incomplete writes are rejected; pass ``marked=False`` for
    data from systems that do not write a success marker.
    """
    folder = editions.current_edition(spark, path, marked)
    partitions = _list_partition_folders(spark, folder)
    partition_types = _resolve_partition_types(spark, folder, partitions)
    backing_table = _entry_name(spark, name, folder, partition_types)
    if folder != path:
        editions.mark_catalogued(spark, folder)
    if spark.catalog.tableExists(backing_table):
        _refresh_entry(spark, backing_table, folder, partitions, list(partition_types))
    else:
        types = _append_partition_columns(
            _infer_column_types(spark, [folder]), partition_types
        )
        _create_entry(spark, backing_table, folder, types, list(partition_types))
        _add_partitions(
            spark,
            backing_table,
            [f"{folder}/{p}" for p in partitions],
            list(partition_types),
        )
    _repoint_view(spark, name, backing_table)


def register_versioned(table: VersionedTable, name: str) -> None:
    """Register a snapshot of a versioned table in the catalog, as of its current commit."""
    spark = table.spark
    types = dict(table.read([]).dtypes)
    backing_table = _entry_name(spark, name, table.path, (table.commit.folders, types))
    if not spark.catalog.tableExists(backing_table):
        _create_entry(spark, backing_table, table.path, types, [table.partition_by])
    _add_partitions(spark, backing_table, table.folders(), [table.partition_by])
    _repoint_view(spark, name, backing_table)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a registered view and its backing tables without deleting the data files."""
    _require_view(spark, name)
    spark.sql("DROP VIEW IDENTIFIER(:name)", {"name": name})
    _drop_entries(spark, name, keep=())


def query_sql(
    spark: SparkSession, sql: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query. ``args`` are bound to ``:name`` markers, never interpolated."""
    return spark.sql(sql, args=args)


def _infer_column_types(
    spark: SparkSession, folders: list[str], fmt: str = "parquet"
) -> dict[str, str]:
    """Infer column types from the folders' files, or use an empty edition's recorded schema."""
    if not files.list_names(spark, folders[0]):
        return _read_recorded_types(spark, folders[0])
    df = spark.read.load(
        folders, fmt, recursiveFileLookup=True, **DISCOVERY_OPTIONS[fmt]
    )
    return dict(df.dtypes)


def _read_recorded_types(spark: SparkSession, folder: str) -> dict[str, str]:
    metadata = (
        editions.read_edition_metadata(spark, folder)
        if editions.is_complete(spark, folder)
        else {}
    )
    fields = StructType.fromJson(metadata["schema"]) if "schema" in metadata else ()
    return {field.name: field.dataType.simpleString() for field in fields}


def _list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the leaf partition paths (``column=value/...``), relative to the folder."""
    partitions, pattern = [], "*=*"
    while matches := files.glob(spark, folder, pattern):
        partitions = [path.removeprefix(f"{folder}/") for path in matches]
        if not any("=" in name for name in files.list_names(spark, matches[0])):
            break
        pattern += "/*=*"
    return partitions


def _parse_partition_values(partition: str) -> dict[str, str | None]:
    pairs = (
        map(unquote, part.split("=", 1)) for part in partition.split("/") if "=" in part
    )
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}


def _resolve_partition_types(
    spark: SparkSession, folder: str, partitions: list[str]
) -> dict[str, str]:
    """Return the partition types recorded at write time, falling back to lossless inference."""
    specs = list(map(_parse_partition_values, partitions))
    recorded_types = _read_recorded_types(spark, folder)
    return {
        name: recorded_types.get(name)
        or _infer_lossless_type({spec[name] for spec in specs} - {None})
        for name in (specs[0] if specs else ())
    }


def _infer_lossless_type(values: set[str]) -> str:
    def all_round_trip(parse) -> bool:
        try:
            return bool(values) and all(str(parse(value)) == value for value in values)
        except ValueError:
            return False

    if all_round_trip(int) and max(map(len, values)) <= 18:
        return "int" if max(map(len, values)) <= 9 else "bigint"
    return "date" if all_round_trip(date.fromisoformat) else "string"


def _append_partition_columns(
    types: dict[str, str], partition_types: dict[str, str]
) -> dict[str, str]:
    return {
        name: types[name] for name in types if name not in partition_types
    } | partition_types


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def _entry_name(spark: SparkSession, name: str, folder: str, layout: object) -> str:
    """Derive the backing table name from the folder and layout, so registration is idempotent."""
    digest = hashlib.sha256(repr((files.qualify_path(spark, folder), layout)).encode())
    return f"{name}__{digest.hexdigest()[:16]}"


def _create_entry(
    spark: SparkSession,
    backing_table: str,
    folder: str,
    types: dict[str, str],
    partition_by: list[str],
) -> None:
    column_list = ", ".join(map(quoted, partition_by))
    partition_clause = f"PARTITIONED BY ({column_list})" if column_list else ""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({_to_ddl(types)}) "
        f"USING parquet {partition_clause} LOCATION :location",
        {"name": backing_table, "location": files.qualify_path(spark, folder)},
    )


def _refresh_entry(
    spark: SparkSession,
    backing_table: str,
    folder: str,
    partitions: list[str],
    partition_by: list[str],
) -> None:
    """Add new partitions and columns to the backing table, and drop deleted partitions."""
    args = {"name": backing_table}
    new_folders = [folder]
    if partition_by:
        registered = {
            row[0]
            for row in spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args).collect()
        }
        new_folders = [
            f"{folder}/{partition}"
            for partition in partitions
            if partition not in registered
        ]
        if registered.difference(partitions):
            spark.sql("REPAIR TABLE IDENTIFIER(:name) DROP PARTITIONS", args)
    types = _infer_column_types(spark, new_folders) if new_folders else {}
    existing_cols = spark.table(backing_table).columns
    if new_cols := {name: types[name] for name in types if name not in existing_cols}:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({_to_ddl(new_cols)})", args
        )
    _add_partitions(spark, backing_table, new_folders, partition_by)
    spark.catalog.refreshTable(backing_table)


def _add_partitions(
    spark: SparkSession,
    backing_table: str,
    folders: Sequence[str],
    partition_by: list[str],
) -> None:
    if not (folders and partition_by):
        return
    clauses, args = [], {"name": backing_table}
    for i, folder in enumerate(folders):
        values = _parse_partition_values(folder)
        markers = {name: f"value{i}_{level}" for level, name in enumerate(partition_by)}
        spec = ", ".join(
            f"{quoted(name)} = :{marker}" for name, marker in markers.items()
        )
        clauses.append(f"PARTITION ({spec}) LOCATION :folder{i}")
        args |= {marker: values[name] for name, marker in markers.items()}
        args[f"folder{i}"] = files.qualify_path(spark, folder)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(clauses)}", args
    )


def _repoint_view(spark: SparkSession, name: str, backing_table: str) -> None:
    """Point the view at a fully built table, keeping the previous one for in-flight queries."""
    args = {"name": name}
    query = f"SELECT * FROM {'.'.join(map(quoted, backing_table.split('.')))}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW IDENTIFIER(:name) AS {query}", args)
        return
    _require_view(spark, name)
    view_ddl = spark.sql("SHOW CREATE TABLE IDENTIFIER(:name)", args).first()[0]
    previous_tables = {name + suffix for suffix in ENTRY_SUFFIX.findall(view_ddl)}
    spark.sql(f"ALTER VIEW IDENTIFIER(:name) AS {query}", args)
    if backing_table not in previous_tables:
        _drop_entries(spark, name, keep=previous_tables | {backing_table})


def _drop_entries(spark: SparkSession, name: str, keep: Iterable[str]) -> None:
    database, _, view_name = name.rpartition(".")
    for table in spark.catalog.listTables(database or None, f"{view_name}__*"):
        suffix = table.name[len(view_name) :]
        is_backing_table = (
            ENTRY_SUFFIX.fullmatch(suffix) and table.tableType == "EXTERNAL"
        )
        if is_backing_table and name + suffix not in keep:
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name + suffix})


def _require_view(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(
            f"{name} is a table of its own, not an external table's registered name"
        )
