"""Split documents into contiguous, size-balanced shards using a distributed prefix sum."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    crc32,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from cartlake.llm.expressions import binary_search_floor, long_array, text_or_empty
from cartlake.llm.tasks import get_shuffle_partitions
from cartlake.sources.scratch import materialize

SORT_COLUMNS = ("doc_id", "size", "text_crc32", "arrival")


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Assign each document to a shard and compute its position within that shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``byte_offset``. ``size``
    is the UTF-8 byte length plus one separator byte. Documents are ordered by ``doc_id``, the total
    byte range is split evenly, and each document goes to the shard containing its midpoint. A shard
    therefore deviates from its target size by at most the size of the largest document. ``slot``
    and ``byte_offset`` are the zero-based row and byte offsets within the shard.

    No text is shuffled and no task processes a whole shard: each range partition computes a local
    running sum and adds the totals of the preceding partitions. Only one row per partition is
    collected, and one row per shard is broadcast.

    Null text is treated as empty. Every row gets its own slot, including duplicate texts and rows;
    null ids sort first. Some shards may be empty if documents are few or very large.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    text = text_or_empty().cast("binary")
    doc_sizes = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        monotonically_increasing_id().alias("arrival"),
    )
    # Materialize both: range partitioning scans its input twice, and its bounds can vary per run.
    partitioned = materialize(doc_sizes).repartitionByRange(n_partitions, *SORT_COLUMNS)
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))

    totals = [(0, 0)] * n_partitions
    for partition_id, *sums in (
        partitioned.groupBy("range").agg(count("*"), F.sum("size")).collect()
    ):
        totals[partition_id] = sums
    row_offsets, byte_offsets = (
        list(accumulate(sums, initial=0)) for sums in zip(*totals)
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        get(long_array(byte_offsets), "range")
        + F.sum("size").over(window)
        - col("size")
    )
    row_number = get(long_array(row_offsets), "range") + F.row_number().over(window)
    assignments = materialize(
        partitioned.repartitionById(n_partitions, "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            start.alias("start"),
            row_number.alias("row"),
        )
        .withColumn("shard", _shard_by_midpoint(n_shards, max(byte_offsets[-1], 1)))
    )

    shard_starts = assignments.groupBy("shard").agg(
        F.min("row").alias("first_row"), F.min("start").alias("first_byte")
    )
    return assignments.join(broadcast(shard_starts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("row") - col("first_row")).alias("slot"),
        (col("start") - col("first_byte")).alias("byte_offset"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 16) -> None:
    """Write documents as Parquet to a new directory, partitioned by ``shard``.

    Any existing ``shard`` column is replaced. Shards are id ranges, so one range shuffle places all
    rows and multiple tasks can write each shard. Reading a shard's files in name order yields its
    documents in id order. Rows with the same id stay together.
    """
    assignments = assign_shards(docs, n_shards).filter(col("doc_id").isNotNull())
    min_ids = dict(
        sorted(assignments.groupBy("shard").agg(F.min("doc_id")).collect())
    ) or {0: 0}
    shard = get(
        lit(list(min_ids)), binary_search_floor(list(min_ids.values()), col("doc_id"))
    )
    sharded_docs = docs.repartitionByRange("doc_id").withColumn("shard", shard)
    sharded_docs.sortWithinPartitions("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)


def _shard_by_midpoint(n_shards: int, total_bytes: int) -> Column:
    """Return the shard containing a document's midpoint, using decimals to avoid 64-bit overflow."""
    doubled_midpoint = (2 * col("start") + col("size")).cast("decimal(20,0)")
    return call_function("div", doubled_midpoint * n_shards, lit(2 * total_bytes)).cast(
        "int"
    )
