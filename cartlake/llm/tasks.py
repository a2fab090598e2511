"""Helpers for passing size-bounded text batches and broadcast data to Python tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

T = TypeVar("T")

BATCH_BYTES = 2 << 20


def encode_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded ``text``, replacing null text with empty bytes."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each Arrow batch of ``df``.

    A batch holds less than ``batch_bytes`` of ``text`` plus one document, which bounds the
    memory that ``func`` needs regardless of the distribution of document lengths.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                yield pa.record_batch(func(batch[start:end]))
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split ``sizes`` into balanced index ranges, each under ``limit`` excluding its last item."""
    total = int(sizes.sum())
    target_size = total // (total // limit + 1) + 1
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a task-side getter that evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data whose size the caller has bounded.
    The cached result is released together with the broadcast variable.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
            _release_freed_memory()
        return cache["built"]

    return get_or_create


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _release_freed_memory() -> None:
    """Return unused pool memory to the OS.

    Workers are reused across stages, whose peak allocations would otherwise accumulate. The
    system pool also covers NumPy's allocations.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
