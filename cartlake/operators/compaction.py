"""Compaction of the small files produced by frequent loads."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)

from cartlake.errors import AuditError
from cartlake.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Shuffle consecutive rows together to preserve the ordering that helps compression.
ROWS_PER_RUN = 1024


def file_statistics(table: VersionedTable) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per table ``partition``, without opening any files."""
    listing = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table.folders())
    )
    encoded_partition = regexp_extract("path", r"=([^=/]*)/[^/]*\z", 1)
    partition = url_decode(replace(encoded_partition, lit("+"), lit("%2B")))
    return listing.groupBy(partition.alias("partition")).agg(
        count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
    """Compact partitions that have more files than their size requires, and return their names.

    The new files replace the old in one commit, after their row counts have been verified.
    """
    target_count = ceil(col("n_bytes") / target_bytes)
    fragmented = file_statistics(table).filter(col("n_files") > target_count)
    file_counts = dict(fragmented.select("partition", target_count).collect())
    if not file_counts:
        return set()

    source_df = table.read(file_counts)
    file_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    # Distribute rows by source file position rather than by value, so duplicates cause no skew.
    run_id = xxhash64("_metadata.file_path") % 2**32 + floor(
        col("_metadata.row_index") / ROWS_PER_RUN
    )
    file_index = _lookup_by_partition(table, file_offsets) + pmod(
        run_id, _lookup_by_partition(table, file_counts)
    )
    output_df = source_df.withColumn("_file_no", file_index.cast("int"))
    output_df = output_df.repartitionById(sum(file_counts.values()), "_file_no").drop(
        "_file_no"
    )

    def verify_row_counts(compacted_df: DataFrame) -> None:
        if _count_rows_by_partition(table, compacted_df) != _count_rows_by_partition(
            table, source_df
        ):
            raise AuditError(f"compacting {table.path} changed its row counts")

    table.replace(output_df, file_counts, check=verify_row_counts, rebalance=False)
    return set(file_counts)


def _lookup_by_partition(
    table: VersionedTable, per_partition: dict[str, int]
) -> Column:
    lookup = map_from_arrays(
        lit(list(per_partition)), lit(list(per_partition.values()))
    )
    return lookup[table.partition_name()]


def _count_rows_by_partition(table: VersionedTable, df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(table.partition_name()).count().collect())
