"""Write and read lossless full-table CSV exports.

Exports use the same dialect as landed files. Null is written as an empty field and the empty string
as a quoted empty field, so no null sentinel is needed.
"""

import shutil
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    size,
    when,
)

from cartlake.functions.formats import parse_exported_value
from cartlake.sources import csv_records, files
from cartlake.sources.landing import read_records
from cartlake.sources.scratch import scratch_path
from cartlake.sources.tables import Table

# Distinguish nulls from empty strings, and preserve whitespace, quotes and microseconds.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_export(df: DataFrame, path: str, header: bool = True) -> None:
    """Write the DataFrame as CSV to a new folder, optionally with a ``header`` in each file."""
    df.write.options(**EXPORT_CSV_OPTIONS).csv(path, header=header)


def export_single_file(df: DataFrame) -> str:
    """Export the DataFrame to a single scratch file and return its path.

    On a mounted file system, tasks write part files in parallel, then copy each to its offset in
    the output file. Other stores allow only one writer per file, so a single task writes all rows.
    """
    spark = df.sparkSession
    folder = files.qualify_path(spark, scratch_path(spark, "export"))
    if not folder.startswith("file:"):
        write_export(df.repartition(1), folder)
        [name] = files.list_names(spark, folder)
        return f"{folder}/{name}"

    write_export(df.limit(0), f"{folder}/parts/0")
    write_export(df, f"{folder}/parts/1", header=False)
    local_path = Path(folder.removeprefix("file:"))
    _concatenate(
        spark, sorted(local_path.glob("parts/*/part-*")), local_path / "export.csv"
    )
    files.remove_own_folder(spark, f"{folder}/parts")
    return f"{folder}/export.csv"


def read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an export with the table's schema, failing on an invalid header, record or value.

    Large files are split across tasks, even if their values contain line breaks.
    """
    has_required_cols = size(array_except(lit(list(table.columns)), "header")) == 0
    error = raise_error(
        concat("path", lit(f" is no export of {table.name}: "), "record")
    )

    def parse_column(name: str, data_type: str) -> Column:
        raw_value = col(name)
        text = when(raw_value == '""', "").otherwise(csv_records.unquote(raw_value))
        parsed = when(
            raw_value != "", coalesce(parse_exported_value(text, data_type), error)
        )
        return when(col("is_sound"), parsed).otherwise(error).alias(name)

    raw_df = (
        read_records(spark, [path])
        .filter(col("record").isNotNull())
        .select(
            "path",
            "record",
            (csv_records.is_well_formed() & has_required_cols).alias("is_sound"),
            *(csv_records.raw_field(name).alias(name) for name in table.columns),
        )
    )
    return raw_df.select(*(parse_column(*column) for column in table.columns.items()))


def _concatenate(spark: SparkSession, parts: list[Path], target: Path) -> None:
    """Concatenate part files, one task each. Byte ranges are disjoint and retries idempotent."""

    # Nested so it is pickled by value and executors do not need this package installed.
    def copy_part(part_and_offset):
        part, offset = part_and_offset
        with open(part, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)

    *offsets, total_bytes = accumulate(
        (part.stat().st_size for part in parts), initial=0
    )
    with open(target, "xb") as output_file:
        output_file.truncate(total_bytes)
    spark.sparkContext.parallelize(list(zip(parts, offsets)), len(parts)).foreach(
        copy_part
    )
