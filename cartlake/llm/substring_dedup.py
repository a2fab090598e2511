"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its word n-grams. Identical windows have the
same minimiser, and adjacent windows usually share one. Each run of windows with the same
minimiser (a super-k-mer) is therefore shuffled to that minimiser's bucket as a single string.
This shuffles each text about three times instead of once per word of a window (Deorowicz et
al., "KMC 2", 2015).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, desc

from cartlake.llm.arrays import (
    from_binary_array,
    to_binary_array,
    range_coverage_mask,
    distinct,
    gram_hashes,
    mix,
    lengths_to_offsets,
    run_start_mask,
    extract_substrings,
)
from cartlake.llm.tasks import (
    BATCH_BYTES,
    encode_texts,
    map_text_batches,
    split_by_size,
    get_shuffle_partitions,
)
from cartlake.llm.words import WHITESPACE, Words, build_word_translation
from cartlake.operators.joins import join_null_safe

WORD_TRANSLATION = build_word_translation(WHITESPACE)

# Larger batches allow more map-side deduplication and compress better.
SHUFFLE_BATCH_BYTES = 8 << 20

# Compressing smaller payloads individually costs more than it saves over Spark's shuffle codec.
MIN_COMPRESSED_PARCEL_BYTES = 1000

# Size of a run header: document ID, start position, word count and byte count, 64 bits each.
HEAD_BYTES = 32

# Caps the broadcast list of hot minimisers at 8 MB. Affects load balancing only, never results.
MAX_HOT_MINIMISERS = 1 << 20


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows.

    ``places`` holds each run's ``(doc_id, start, end)`` word span, and ``packed`` holds its text.
    """

    places: np.ndarray
    packed: pa.LargeBinaryArray

    @classmethod
    def joined(cls, parts: list["Runs"]) -> "Runs":
        """Concatenate the runs of all parts."""
        spans = np.concatenate([part.places for part in parts])
        return cls(spans, pa.concat_arrays([part.packed for part in parts]))

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(self.places[indices], self.packed.take(indices))

    def without_repeats(self) -> "Runs":
        """Deduplicate runs by span and text, since duplicate input rows emit identical runs."""
        return self.take(_first_occurrence_indices(*self.places.T, self.packed))

    def are_later_copies(self) -> np.ndarray:
        """Return a mask of the runs whose text equals that of a run with a smaller ``doc_id``."""
        return _has_earlier_document(
            pc.dictionary_encode(self.packed).indices.to_numpy(), self.places[:, 0]
        )


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, **tuning: int
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each input row.

    Texts are split into words on ASCII whitespace. A word is removed if it lies in a window of
    ``window`` words that also occurs in a document with a smaller ``doc_id``; the remaining words
    are joined by single spaces. Windows are matched against the original input, so one removal
    never causes or prevents another. ``tuning`` is passed to :func:`find_repeated_spans`.

    A null or empty text has no words, and a text shorter than a window keeps all its words.
    Repeats within a document are kept. Rows that share a ``doc_id`` are treated as duplicates:
    none counts as earlier, and the same positions are removed from each. A row with a null ID
    keeps all its words and causes no removals from other rows.
    """
    spans = find_repeated_spans(docs, window, **tuning)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("cut")
    )
    return map_text_batches(
        join_null_safe(encode_texts(docs), spans_by_doc, ["doc_id"], "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, kept_text binary",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def find_repeated_spans(
    docs: DataFrame,
    window: int = 13,
    minimiser_words: int = 3,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the word spans (``doc_id``, ``start``, ``end``) repeated from earlier documents.

    Spans are zero-based, end-exclusive and may overlap. The bucket count scales with the corpus
    so that each bucket receives about ``bucket_bytes``. Runs are deduplicated map-side before the
    shuffle. To limit skew, the windows of a minimiser that would still fill much of a bucket are
    partitioned by their own hash instead. Within a bucket, windows are sorted by hash and then
    by their bytes, so the result is exact.
    """
    if min(window, minimiser_words) < 1:
        raise ValueError("windows and minimisers need at least one word")
    spark = docs.sparkSession
    ngram_size = min(minimiser_words, window)
    texts = encode_texts(docs).filter(col("doc_id").isNotNull())
    total_bytes, hot_minimisers = _estimate_shuffle_load(
        texts, window, ngram_size, bucket_bytes // 4
    )
    n_buckets = max(total_bytes // bucket_bytes + 1, 4 * get_shuffle_partitions(spark))
    hot_broadcast = spark.sparkContext.broadcast(hot_minimisers)

    def build_payloads(batch: pa.RecordBatch) -> dict:
        return _pack_bucket_payloads(
            *_extract_super_kmers(batch, window, ngram_size, hot_broadcast.value),
            n_buckets
        )

    def find_bucket_spans(
        payloads: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _search_bucket(payloads, window, 2 * bucket_bytes):
            yield pa.record_batch(list(spans.T), ["doc_id", "start", "end"])

    schema = "bucket long, heads binary, words binary, is_compressed boolean"
    payloads = map_text_batches(texts, build_payloads, schema, SHUFFLE_BATCH_BYTES)
    return payloads.groupBy("bucket").applyInArrow(
        find_bucket_spans, "doc_id long, start long, end long"
    )


def _estimate_shuffle_load(
    texts: DataFrame, window: int, ngram_size: int, limit: int
) -> tuple[int, np.ndarray]:
    """Return the estimated shuffle size in bytes and the minimisers exceeding ``limit`` bytes.

    Each batch reports its total size under a null key, plus the sizes of only those minimisers
    that occur in it more than once. A minimiser that causes skew is frequent enough to recur
    within batches.
    """

    def measure_batch_load(batch: pa.RecordBatch) -> dict:
        runs, minimisers = _extract_super_kmers(
            batch, window, ngram_size, np.empty(0, np.uint64)
        )
        earliest_indices = np.flatnonzero(~runs.are_later_copies())
        sizes = pc.binary_length(runs.packed).take(earliest_indices)
        loads = pa.table(
            {"minimiser": minimisers[earliest_indices].view(np.int64), "size": sizes}
        )
        loads = loads.group_by("minimiser", False).aggregate(
            [("size", "sum"), ("size", "count")]
        )
        loads = loads.filter(pc.greater(loads["size_count"], 1))
        return {
            "minimiser": pa.array([None, *loads["minimiser"].to_pylist()], pa.int64()),
            "load": np.append(sizes.to_numpy().sum(), loads["size_sum"].to_numpy()),
        }

    top_loads = (
        map_text_batches(
            texts, measure_batch_load, "minimiser long, load long", SHUFFLE_BATCH_BYTES
        )
        .groupBy("minimiser")
        .agg(F.sum("load").alias("load"))
        .filter(col("minimiser").isNull() | (col("load") > limit))
        .orderBy(desc("load"))
        .limit(MAX_HOT_MINIMISERS)
        .toArrow()
    )
    hot_minimisers = top_loads["minimiser"].drop_null().to_numpy().view(np.uint64)
    return pc.max(top_loads["load"]).as_py() or 0, np.sort(hot_minimisers)


def _extract_super_kmers(
    batch: pa.RecordBatch, window: int, ngram_size: int, hot_minimisers: np.ndarray
) -> tuple[Runs, np.ndarray]:
    """Return the batch's runs of windows and the partition key of each run."""
    if len(distinct(batch["doc_id"].to_numpy())) < len(batch):
        batch = batch.take(_first_occurrence_indices(batch["doc_id"], batch["text"]))
    words = Words.split(batch["text"], WORD_TRANSLATION)
    hashes = words.hashes()
    starts, doc_indices = words.windows(window)
    partition_keys = _sliding_minimum(
        gram_hashes(hashes, ngram_size), window - ngram_size + 1
    )[starts]
    if hot_minimisers.size:
        is_hot = (
            hot_minimisers.take(
                np.searchsorted(hot_minimisers, partition_keys), mode="clip"
            )
            == partition_keys
        )
        partition_keys[is_hot] = gram_hashes(hashes, window)[starts[is_hot]]
    run_starts = np.flatnonzero(
        run_start_mask(partition_keys) | run_start_mask(doc_indices)
    )
    starts = starts[run_starts]
    doc_indices = doc_indices[run_starts]
    ends = starts + np.diff(run_starts, append=len(partition_keys)) + window - 1
    doc_offsets = words.firsts[doc_indices]
    spans = np.column_stack(
        [
            batch["doc_id"].to_numpy()[doc_indices],
            starts - doc_offsets,
            ends - doc_offsets,
        ]
    )
    return Runs(spans, words.phrases(starts, ends)), partition_keys[run_starts]


def _first_occurrence_indices(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Return the index of the first row for each distinct combination of column values."""
    keys = [str(i) for i in range(len(columns))]
    table = pa.table([*columns, np.arange(len(columns[0]))], [*keys, "row"])
    return table.group_by(keys, False).aggregate([("row", "min")])["row_min"].to_numpy()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_bucket_payloads(
    runs: Runs, partition_keys: np.ndarray, n_buckets: int
) -> dict:
    """Serialize a batch's runs into one payload row per destination bucket.

    A run that also occurs in an earlier document of the batch is a known duplicate. It is
    shuffled without its text and partitioned by document ID, so common passages cause no skew.
    """
    is_duplicate = runs.are_later_copies()
    partition_keys = np.where(
        is_duplicate, mix(runs.places[:, 0].astype(np.uint64)), partition_keys
    )
    buckets = (partition_keys % n_buckets).view(np.int64)
    order = np.argsort(buckets, kind="stable")
    data, offsets = from_binary_array(
        runs.packed.take(pa.array(order, mask=is_duplicate[order]))
    )
    doc_ids, starts, ends = runs.places[order].T
    header_fields = np.column_stack(
        [doc_ids, starts, ends - starts, np.diff(offsets)]
    ).ravel()

    bounds = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
    headers = to_binary_array(header_fields, bounds * HEAD_BYTES)
    words = to_binary_array(data, offsets[bounds])
    is_compressed = len(data) >= MIN_COMPRESSED_PARCEL_BYTES * len(words)
    if is_compressed:
        headers = _compress_values(headers, HEAD_BYTES)
        words = _compress_values(words)
    return {
        "bucket": buckets[order[bounds[:-1]]],
        "heads": headers.cast(pa.binary()),
        "words": words.cast(pa.binary()),
        "is_compressed": np.full(len(words), is_compressed),
    }


def _compress_values(values: pa.Array, width: int = 1) -> pa.Array:
    """Compress each value with zstd, transposing its ``width``-byte records to group zero bytes."""
    compress = zstandard.ZstdCompressor().compress
    matrices = (
        np.frombuffer(value, np.uint8).reshape(-1, width)
        for value in values.to_pylist()
    )
    return pa.array([compress(matrix.T.tobytes()) for matrix in matrices], pa.binary())


def _decompress_values(
    values: pa.Array, is_compressed: pa.Array, width: int = 1
) -> bytes:
    """Concatenate the uncompressed values, followed by the decompressed bytes of the rest."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = (
        np.frombuffer(decompress(value), np.uint8).reshape(width, -1).T.tobytes()
        for value in values.filter(is_compressed).to_pylist()
    )
    return b"".join(
        [from_binary_array(values.filter(pc.invert(is_compressed)))[0], *decompressed]
    )


def _unpack_payloads(payloads: Iterable[pa.RecordBatch]) -> Iterator[Runs]:
    """Deserialize payloads into runs, a few megabytes at a time."""
    for batch in payloads:
        for start, end in split_by_size(
            pc.binary_length(batch["words"]).to_numpy(), BATCH_BYTES
        ):
            chunk = batch[start:end]
            headers = _decompress_values(
                chunk["heads"], chunk["is_compressed"], HEAD_BYTES
            )
            doc_ids, starts, n_words, n_bytes = (
                np.frombuffer(headers, np.int64).reshape(-1, 4).T
            )
            words = to_binary_array(
                _decompress_values(chunk["words"], chunk["is_compressed"]),
                lengths_to_offsets(n_bytes),
            )
            yield Runs(np.column_stack([doc_ids, starts, starts + n_words]), words)


def _search_bucket(
    payloads: Iterable[pa.RecordBatch], window: int, room: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's repeated spans, deduplicating the buffer when it exceeds ``room`` bytes."""
    buffer, buffer_bytes = [], 0
    for runs in _unpack_payloads(payloads):
        is_duplicate = pc.binary_length(runs.packed).to_numpy() == 0
        yield runs.places[is_duplicate]
        buffer.append(runs.take(np.flatnonzero(~is_duplicate)))
        buffer_bytes += buffer[-1].packed.nbytes
        if buffer_bytes > room:
            runs = Runs.joined(buffer).without_repeats()
            is_duplicate = runs.are_later_copies()
            yield runs.places[is_duplicate]
            buffer = [runs.take(np.flatnonzero(~is_duplicate))]
            buffer_bytes = buffer[0].packed.nbytes
            room = max(room, 2 * buffer_bytes)
    if buffer:
        yield _repeated_windows(Runs.joined(buffer), window)


def _repeated_windows(runs: Runs, window: int) -> np.ndarray:
    """Return the spans of windows that also occur in an earlier document's run, merged per run."""
    doc_ids, run_starts, run_ends = runs.places.T
    words = Words.of_spaced(
        from_binary_array(runs.packed)[0], lengths_to_offsets(run_ends - run_starts)
    )
    starts, run_indices = words.windows(window)
    hashes = gram_hashes(words.hashes(), window)[starts]
    order = np.argsort(hashes)
    group_ids = np.cumsum(run_start_mask(hashes[order]))
    candidates = np.sort(order[np.bincount(group_ids)[group_ids] > 1])
    starts = starts[candidates]
    run_indices = run_indices[candidates]

    ranks = pc.rank(
        words.phrases(starts, starts + window), tiebreaker="dense"
    ).to_numpy()
    is_duplicate = _has_earlier_document(ranks.astype(np.int64), doc_ids[run_indices])
    starts = starts[is_duplicate]
    run_indices = run_indices[is_duplicate]

    span_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(run_indices)
    )
    lengths = np.diff(span_starts, append=len(starts)) + window - 1
    starts = starts[span_starts]
    run_indices = run_indices[span_starts]
    starts += run_starts[run_indices] - words.firsts[run_indices]
    return np.column_stack([doc_ids[run_indices], starts, starts + lengths])


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller document ID."""
    min_doc_ids = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"], WORD_TRANSLATION)
    n_spans = pc.list_value_length(batch["cut"]).fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), n_spans)
    spans = batch["cut"].flatten().flatten().to_numpy().reshape(-1, 2).T
    keep_mask = ~range_coverage_mask(
        *np.minimum(spans + words.firsts[doc_indices], words.firsts[doc_indices + 1]),
        len(words)
    )
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(lengths * keep_mask)[words.firsts]
    data = words.data[np.repeat(keep_mask, lengths)]
    texts = extract_substrings(
        data, offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1])
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.firsts]),
        "kept_text": texts.cast(pa.binary()),
    }
