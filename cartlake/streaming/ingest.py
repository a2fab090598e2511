"""Streaming ingestion of item files from the landing zone into typed Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.operators.cleaning import REASONS, split_rejects
from cartlake.operators.frames import union_all
from cartlake.plans.conversion import filter_archived_files
from cartlake.sources import csv_records, files, landing
from cartlake.sources.landing import LANDED_ITEMS
from cartlake.sources.scratch import materialize
from cartlake.sources.staging import validate_records
from cartlake.sources.tables import Tables
from cartlake.sources.zones import Lake
from cartlake.streaming.feeds import (
    FILE_STREAM_OPTIONS,
    append_batch,
    drain,
    read_batches,
    start_query,
)

TABLE = "ingested_items"
LOADED_SCHEMA = f"file_id bigint, {LANDED_ITEMS.ddl}"
QUARANTINE_SCHEMA = (
    f"file_id bigint, record string, malformed boolean, {REASONS} array<string>"
)


def start_item_ingest(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    max_files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Append each landed item file's records to the clean zone or quarantine exactly once.

    Small, uncompressed CSV files are read directly by the streaming tasks. For large or compressed
    files, only the paths are collected and passed to the batch reader, which splits a file across
    multiple tasks.
    """
    source_dir = landing.dataset_folder(spark, landing_root, LANDED_ITEMS)
    files.make_folder(spark, source_dir)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(**FILE_STREAM_OPTIONS, maxFilesPerTrigger=max_files_per_batch)
        .load(source_dir)
    )
    files_df = files_df.withColumn("file_id", landing.export_number())
    is_small_csv = (col("length") <= landing.WHOLE_FILE_BYTES) & col("path").endswith(
        ".csv"
    )
    small_files_df = files_df.filter(is_small_csv).select(
        "file_id", col("content").cast("string")
    )
    deferred_paths_df = files_df.filter(~is_small_csv).select(
        col("path").alias("unread")
    )
    stream_df = union_all(
        [
            validate_records(
                csv_records.parse_records_from_files(small_files_df), LANDED_ITEMS
            ),
            deferred_paths_df,
        ]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.filter(col("unread").isNull()).drop("unread")
        if paths := [
            row.unread for row in batch_df.select("unread").dropna().collect()
        ]:
            records_df = landing.read_records(spark, paths)
            validated_df = validated_df.unionByName(
                materialize(validate_records(records_df, LANDED_ITEMS))
            )
        valid_df, rejected_df = split_rejects(validated_df)
        append_batch(
            valid_df.select("file_id", *LANDED_ITEMS.columns),
            lake.clean(TABLE),
            batch_id,
        )
        rejected_df = rejected_df.select("file_id", "record", "malformed", REASONS)
        append_batch(rejected_df, lake.quarantine(TABLE), batch_id)

    return start_query(stream_df, lake.checkpoint(TABLE), write_batch, every=every)


def ingest_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return revenue and record counts by status per non-empty file, from the output tables."""
    loaded_df = read_batches(spark, lake.clean(TABLE), LOADED_SCHEMA)
    rejected_df = read_batches(spark, lake.quarantine(TABLE), QUARANTINE_SCHEMA)
    is_malformed = col("malformed")
    return (
        union_all([loaded_df, rejected_df])
        .groupBy("file_id")
        .agg(
            count_if(is_malformed.isNull()).alias("n_loaded"),
            count_if(~is_malformed).alias("n_rejected"),
            count_if(is_malformed).alias("n_malformed"),
            total("price").alias("revenue"),
        )
    )


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Restore archived item files to the landing zone and stream them in, restarting halfway.

    Returns the loaded, rejected and malformed record counts for each file.
    """
    lake = Lake.at(spark, lake_root)
    archive_df = filter_archived_files(Tables.for_job(spark, data_dir), [LANDED_ITEMS])
    median_landed_at = archive_df.agg(
        percentile_approx("landed_at", 0.5).cast("string")
    ).first()[0]
    is_first_half = col("landed_at") <= lit(median_landed_at).cast("timestamp_ntz")
    for predicate in (is_first_half, ~is_first_half):
        landing.restore_archived_files(archive_df.filter(predicate), lake.landing)
        drain(start_item_ingest(spark, lake.landing, lake))
    return cast_decimals_to_double(ingest_report(spark, lake))
