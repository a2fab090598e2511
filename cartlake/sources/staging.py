"""Stage raw CSV records as string-typed tables and cast them to their declared schemas."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, explode, lit, when

from cartlake.operators.audit import COPY_COUNT
from cartlake.operators.cleaning import REASONS, cast_columns, handle_nulls, has_reasons
from cartlake.session import run_concurrently
from cartlake.sources import csv_records
from cartlake.sources.landing import export_number, read_records
from cartlake.sources.scratch import materialize, short_lived_tables
from cartlake.sources.tables import Table
from cartlake.sources.zones import write_table

# Source columns that collide with the lake's metadata columns are renamed during staging.
RESERVED_COLUMN_RENAMES = {
    name: f"{name}_as_sent" for name in ("file_id", REASONS, COPY_COUNT)
}


def convert_to_parquet(
    spark: SparkSession,
    sources: Mapping[str, str],
    staged_root: str,
    quarantine_root: str,
    file_id: Callable[[], Column] = export_number,
) -> dict[str, DataFrame]:
    """Convert each dataset's CSV folder to a Parquet table and return the written tables.

    Each table contains ``file_id`` and the union of its files' header columns, as strings.
    Duplicates are kept. Records that do not match their header are quarantined in
    ``<dataset>_malformed`` rather than dropped. A rerun replaces both outputs.
    """

    def convert_dataset(name: str) -> DataFrame:
        records = read_records(spark, sources[name], file_id=file_id)
        return _convert(
            records, f"{staged_root}/{name}", f"{quarantine_root}/{name}_malformed"
        )

    with short_lived_tables(spark):
        return dict(
            zip(
                sources,
                run_concurrently(
                    spark, [partial(convert_dataset, name) for name in sources]
                ),
            )
        )


def cast_records(
    raw_df: DataFrame,
    dataset: Table,
    lenient_columns: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns to the dataset's schema, recording rejection reasons.

    Failed casts and null keys each add a reason. Declared columns missing from ``raw_df`` are
    null. A failed cast in ``lenient_columns`` yields null without rejecting the record.
    """
    missing_columns = {
        name: lit(None).cast("string")
        for name in dataset.columns.keys() - raw_df.columns
    }
    typed_df = cast_columns(
        raw_df.withColumns(missing_columns), dataset.columns, keep=keep
    )
    for name in dataset.columns.keys() & lenient_columns:
        typed_df = typed_df.withColumn(REASONS, array_remove(REASONS, f"bad_{name}"))
    return handle_nulls(typed_df, required=dataset.key)


def validate_records(
    records: DataFrame, dataset: Table, lenient_columns: Sequence[str] = ()
) -> DataFrame:
    """Return every CSV record with its ``file_id``, typed columns and rejection reasons.

    Only rejected records retain their raw ``record`` text. A record that does not match its
    header is flagged ``malformed``, with the parse error as its only reason.
    """
    raw_df = records.filter(col("record").isNotNull()).select(
        "file_id",
        "record",
        csv_records.record_error().alias("fault"),
        *csv_records.field_columns(dataset.columns),
    )
    typed_df = cast_records(
        raw_df, dataset, lenient_columns, keep=["file_id", "record", "fault"]
    )
    is_malformed = col("fault").isNotNull()
    reasons = when(is_malformed, array("fault")).otherwise(col(REASONS))
    validated_df = typed_df.withColumns(
        {"malformed": is_malformed, REASONS: reasons}
    ).drop("fault")
    return validated_df.withColumn("record", when(has_reasons(), col("record")))


def _convert(records: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Stage well-formed records and quarantine malformed ones.

    The first pass materializes only headers and malformed records, so the data is written once.
    """
    validated_df = records.withColumn("reason", csv_records.record_error())
    headers_and_errors = validated_df.filter(
        col("record").isNull() | col("reason").isNotNull()
    )
    headers_and_errors = materialize(
        headers_and_errors.select("file_id", "header", "usable", "record", "reason")
    )
    write_table(
        headers_and_errors.filter(col("reason").isNotNull()).drop("usable"),
        quarantine_path,
    )

    headers = (
        headers_and_errors.filter("usable")
        .select(explode("header").alias("name"))
        .distinct()
    )
    names = sorted(row.name for row in headers.collect())
    columns = [
        csv_records.field_value(name).alias(RESERVED_COLUMN_RENAMES.get(name, name))
        for name in names
    ]
    well_formed_df = records.filter(csv_records.is_well_formed())
    return write_table(well_formed_df.select("file_id", *columns), table_path)
