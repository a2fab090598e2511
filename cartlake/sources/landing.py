"""The landing zone: raw CSV files from the source systems.

Files are stored at ``<landing>/<dataset>/<slice>/<name>.csv``, where the slice (``yyyyMMddHH``) is
the one in which the file landed. The name ends with the file ID, which increases with export time.
If the name has no number, the landing time is used as the ID.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    left,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    unix_micros,
    unix_seconds,
    url_encode,
)

from cartlake.functions.times import timestamp_literal, slice_label
from cartlake.sources import csv_records, files
from cartlake.sources.line_breaks import MAX_RECORD_BYTES
from cartlake.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)

LANDED_ORDERS = ORDERS.exported_as("orders", without="updated_at")
LANDED_ITEMS = ORDER_ITEMS.exported_as("order_items", without="landed_at")
LANDED_CUSTOMERS = CUSTOMERS.exported_as("customers")
LANDED_REVIEWS = REVIEWS.exported_as("order_reviews")
DATASETS = (LANDED_ORDERS, LANDED_ITEMS, LANDED_CUSTOMERS, LANDED_REVIEWS)

# Lookup tables can arrive as landed files or be provided as source tables.
LOOKUPS = (SELLERS, PRODUCTS)

# Files up to this size are read whole by one task; larger files are split by line across tasks.
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def restore_archived_files(archive_df: DataFrame, landing: str) -> None:
    """Restore archived files to a landing folder byte for byte, skipping existing files.

    ``archive_df`` has one row per file, with ``file_id``, ``dataset``, ``landed_at`` and
    ``content``. Tasks write each file to a hidden temporary path and then rename it, so retries
    never expose partial files.
    """
    files.make_folder(archive_df.sparkSession, landing)
    root = files.qualify_path(archive_df.sparkSession, landing)

    # Nested so it is pickled by value and executors do not need this package installed.
    def write_files(batches):
        from urllib.parse import quote
        from uuid import uuid4

        from pyarrow import fs

        uri = quote(root, safe=":/@").replace("s3a://", "s3://", 1)
        arrow_fs, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder, name, content in zip(*batch.columns):
                target = f"{base}/{folder}/{name}"
                temp_path = f"{base}/{folder}/.{uuid4().hex}"
                if arrow_fs.get_file_info(target).type == fs.FileType.NotFound:
                    arrow_fs.create_dir(f"{base}/{folder}")
                    with arrow_fs.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    arrow_fs.move(temp_path, target)
            yield batch.select(["name"])

    # Escape the dataset name to prevent path traversal out of the landing folder.
    dataset = replace(url_encode(left("dataset", lit(20))), lit("."), lit("%2E"))
    files_df = archive_df.select(
        concat_ws("/", nullif(dataset, lit("")), slice_label("landed_at")).alias(
            "folder"
        ),
        format_string("%d.csv", "file_id").alias("name"),
        "content",
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def dataset_folder(spark: SparkSession, landing: str, dataset: Table) -> str:
    """Return a dataset's landing folder. It may not exist yet, but the landing zone must."""
    _require_landing(spark, landing)
    return f"{landing}/{dataset.name}"


def dataset_folders(spark: SparkSession, landing: str) -> dict[str, str]:
    """Map each dataset name in the landing zone to its folder."""
    _require_landing(spark, landing)
    return {name: f"{landing}/{name}" for name in files.list_names(spark, landing)}


def landing_time() -> Column:
    """Return the input file's modification time in microseconds since the Unix epoch."""
    return unix_micros("_metadata.file_modification_time")


def export_number() -> Column:
    """Return the numeric suffix of the input file's name, falling back to its landing time."""
    suffix = regexp_extract(
        "_metadata.file_path", r"((?<=/)-[0-9]+|[0-9]+)\.csv[^/]*\z", 1
    )
    return coalesce(suffix.try_cast("bigint"), landing_time())


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``path``, ``folder``, ``file_id`` and landing ``slice`` without opening it.

    For files outside a slice folder, the slice is derived from the modification time in UTC.
    """
    files_df = (
        _recursive_reader(spark)
        .format("binaryFile")
        .load(_existing_paths(spark, folder))
    )
    path = col("_metadata.file_path")
    slice_from_path = regexp_substr(path, lit(r"(?<=/)[0-9]{10}(?=/[^/]*\z)"))
    modified_at = timestamp_literal("1970-01-01") + make_dt_interval(
        secs=unix_seconds("modificationTime")
    )
    return files_df.select(
        path.alias("path"),
        regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        export_number().alias("file_id"),
        coalesce(slice_from_path, slice_label(modified_at)).alias("slice"),
    )


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    file_id: Callable[[], Column] = export_number,
) -> DataFrame:
    """Read the records of all files under ``paths``, with each file's ``path`` and ``file_id``.

    See :mod:`cartlake.sources.csv_records` for the other columns. A single folder that does not
    exist yet yields no records. ``whole_file_bytes`` affects only parallelism, not the result.
    """
    paths = _existing_paths(spark, paths) if isinstance(paths, str) else list(paths)
    file_cols = (col("_metadata.file_path").alias("path"), file_id().alias("file_id"))
    is_large = col("_metadata.file_size") > min(whole_file_bytes, MAX_RECORD_BYTES)

    small_files_df = (
        _recursive_reader(spark).text(paths, wholetext=True).filter(~is_large)
    )
    records_df = csv_records.parse_records_from_files(
        small_files_df.select(*file_cols, col("value").alias("content"))
    )
    large_files_df = _recursive_reader(spark).text(paths, lineSep="\n").filter(is_large)
    if large_files_df.isEmpty():
        return records_df
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    lines_df = large_files_df.select(
        *file_cols, position.alias("place"), col("value").alias("text")
    )
    return records_df.unionByName(csv_records.parse_records_from_lines(lines_df))


def scan_landing_csv(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read well-formed records under ``path``, returning ``file_id`` and the string ``columns``.

    Columns are resolved by name from each file's header, and source values are preserved exactly.
    """
    valid_df = read_records(spark, path).filter(csv_records.is_well_formed())
    return valid_df.select("file_id", *csv_records.field_columns(columns))


def _recursive_reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true")


def _existing_paths(spark: SparkSession, folder: str) -> list[str]:
    return [folder] if files.exists(spark, folder) else []


def _require_landing(spark: SparkSession, landing: str) -> None:
    if not files.exists(spark, landing):
        raise FileNotFoundError(f"there is no landing folder {landing}")
