"""First stage: inspect landed CSV files and convert them to Parquet.

The ``landing_files`` table archives the landing zone, one row per file. Jobs that read a folder
first restore the files they need from this archive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    when,
)

from cartlake.functions.times import (
    TimestampLike,
    timestamp_literal,
    slice_start_from_number,
    slice_number,
)
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe, zero_filled
from cartlake.operators.profiling import profile_columns, propose_types
from cartlake.sources import csv_records, landing, staging
from cartlake.sources.landing import DATASETS, LANDED_REVIEWS
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import LANDING_FILES, Table, Tables
from cartlake.sources.zones import Lake, write_table

# Each archived file is one row. Above this size, parsing it in one task would create a straggler.
LARGE_FILE_BYTES = 8 * 1024 * 1024


def filter_archived_files(tables: Tables, datasets: Sequence[Table]) -> DataFrame:
    """Return the ``landing_files`` rows for the given datasets."""
    dataset_names = [dataset.name for dataset in datasets]
    return tables.raw(LANDING_FILES).filter(col("dataset").isin(dataset_names))


def restore_landing(
    tables: Tables, lake: Lake, datasets: Sequence[Table] = DATASETS
) -> None:
    """Restore the archived files of the given datasets to the lake's landing zone."""
    landing.restore_archived_files(
        filter_archived_files(tables, datasets), lake.landing
    )


def convert_landing(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    expected: Sequence[Table] = DATASETS,
) -> dict[str, DataFrame]:
    """Convert each landing zone folder to a table in the lake's staged zone.

    A table is created for each ``expected`` dataset even if it has no files yet.
    """
    sources = {d.name: landing.dataset_folder(spark, landing_root, d) for d in expected}
    sources |= landing.dataset_folders(spark, landing_root)
    return staging.convert_to_parquet(spark, sources, lake.staged(), lake.quarantine())


def convert_to_parquet(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Convert all landed CSV files to one Parquet table of string columns per dataset.

    Returns a profile of each written column to help detect data loss: its row, non-null,
    distinct value and character counts.
    """
    lake = Lake.at(spark, lake_root)
    restore_landing(Tables.for_job(spark, data_dir), lake)
    profiles = union_all(
        profile_columns(df, df.drop("file_id").columns).withColumn("dataset", lit(name))
        for name, df in convert_landing(spark, lake.landing, lake).items()
    )
    source_names = {
        staged: source for source, staged in staging.RESERVED_COLUMN_RENAMES.items()
    }
    return profiles.replace(source_names, subset="column_name").select(
        "dataset",
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_null")).alias("n_filled"),
        "n_distinct",
        "n_chars",
    )


def scan_landing_csv(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Read the landed review files as strings, preserving embedded quotes and line breaks.

    Returns one row per record whose field count matches its file's header, including duplicates.
    """
    lake = Lake.at(spark, lake_root)
    restore_landing(Tables.for_job(spark, data_dir), lake, [LANDED_REVIEWS])
    folder = landing.dataset_folder(spark, lake.landing, LANDED_REVIEWS)
    return landing.scan_landing_csv(spark, folder, LANDED_REVIEWS.columns)


def validate_landing_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Check every landed file for schema drift, malformed records and duplicate delivery.

    Returns one row per file with its record count, the number of records with too few or too many
    fields, missing and extra columns, whether the declared columns are reordered, and, for a
    duplicate, the first file with the same content.
    """
    archive = Tables.for_job(spark, data_dir).raw(LANDING_FILES)
    hashed_files = archive.select(
        "file_id", "dataset", sha2("content", 256).alias("digest"), "content"
    )
    file_stats = (
        _parse_archived_records(hashed_files)
        .groupBy("file_id", "dataset", "digest", "header")
        .agg(
            count("record").alias("n_records"),
            count_if(csv_records.extra_field_count() < 0).alias("n_short"),
            count_if(csv_records.extra_field_count() > 0).alias("n_long"),
        )
    )
    original_files = hashed_files.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("original")
    )
    declared_cols = _declared_columns()
    header = col("header")
    is_reordered = array_intersect(header, declared_cols) != array_intersect(
        declared_cols, header
    )
    report = join_null_safe(file_stats, original_files, ["dataset", "digest"]).select(
        "file_id",
        "dataset",
        "n_records",
        "n_short",
        "n_long",
        _sort_and_join(array_except(declared_cols, header)).alias("missing_columns"),
        _sort_and_join(array_except(header, declared_cols)).alias("extra_columns"),
        is_reordered.alias("reordered"),
        nullif("original", "file_id").alias("duplicate_of"),
    )
    return write_table(report, Lake.at(spark, lake_root).control("landing_validation"))


def infer_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a catalog data type for each column of the landed files, without sampling."""
    archive = (
        Tables.for_job(spark, data_dir).raw(LANDING_FILES).select("dataset", "content")
    )
    records = _parse_archived_records(archive)
    records = records.filter(col("usable") & csv_records.record_error().isNull())
    column_values = records.select(
        "dataset", "fields", posexplode("header").alias("position", "column_name")
    ).withColumn("value", csv_records.unquote(get("fields", "position")))
    return propose_types(column_values, ["dataset"])


def landing_freshness(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2023-01-04"
) -> DataFrame:
    """Report file and byte counts per dataset and six-hour slice to detect stale sources.

    Covers every slice from the first landed file through the last slice completed by ``as_of``,
    or through the last file if that is later, so an outage of all sources is also visible.
    ``silent_slices`` counts consecutive empty slices up to and including the current one.
    """
    slice_stats = materialize(
        filter_archived_files(Tables.for_job(spark, data_dir), DATASETS)
        .groupBy("dataset", slice_number("landed_at").alias("slice"))
        .agg(
            count("*").alias("n_files"), F.sum(octet_length("content")).alias("n_bytes")
        )
    )
    end_slice = greatest(F.max("slice") + 1, slice_number(timestamp_literal(as_of)))
    expected_slices = spark.range(
        *slice_stats.agg(coalesce(F.min("slice"), end_slice), end_slice).first()
    ).select(
        col("id").alias("slice"),
        explode(lit([d.name for d in DATASETS])).alias("dataset"),
    )
    running_window = Window.partitionBy("dataset").orderBy("slice")
    last_active_slice = coalesce(
        F.max(when(col("n_files") > 0, col("slice"))).over(running_window),
        F.min("slice").over(running_window) - 1,
    )
    return (
        expected_slices.join(slice_stats, ["dataset", "slice"], "left")
        .transform(zero_filled, "n_files", "n_bytes")
        .select(
            "dataset",
            slice_start_from_number("slice").alias("slice_start"),
            "n_files",
            "n_bytes",
            (col("slice") - last_active_slice).alias("silent_slices"),
        )
    )


def _parse_archived_records(archive: DataFrame) -> DataFrame:
    """Parse archived files into CSV records, shuffling only the records of large files."""
    is_large = octet_length("content") > LARGE_FILE_BYTES
    large_file_records = csv_records.parse_records_from_files(
        archive.filter(is_large), spread=True
    )
    return csv_records.parse_records_from_files(archive.filter(~is_large)).union(
        large_file_records
    )


def _declared_columns() -> Column:
    """Return the declared columns of the row's dataset in order, or an empty array if unknown."""
    dataset_cases = [
        when(col("dataset") == d.name, lit(list(d.columns))) for d in DATASETS
    ]
    return coalesce(*dataset_cases, array())


def _sort_and_join(names: Column) -> Column:
    return array_join(sort_array(names), ",")
