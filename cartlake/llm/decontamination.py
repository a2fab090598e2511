"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import string
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    flatten,
    size,
    sort_array,
    xxhash64,
)

from cartlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    range_coverage_mask,
    distinct,
    mix,
    lengths_to_offsets,
    expand_ranges,
)
from cartlake.llm.expressions import text_or_empty
from cartlake.llm.tasks import (
    BATCH_BYTES,
    encode_texts,
    map_text_batches,
    cache_per_worker,
    split_by_size,
)
from cartlake.llm.words import Words, build_word_translation
from cartlake.operators.frames import union_all
from cartlake.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(range(0x80)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
WORD_TRANSLATION = build_word_translation(SEPARATORS, lower_case=True)

BLOCK_WORDS = 2
CURSOR_WORDS = 256
ITEM_OVERHEAD_BYTES = 64
PASS_BYTES = 4 << 20

# One batch of benchmark items as (item ID, UTF-8 text) pairs.
BenchmarkItems = list[tuple[str | None, bytes]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric
    or non-ASCII characters, with A-Z lowercased. Every n-gram of ``window`` words in an item is a
    search pattern; shorter items are matched in full. ``n_hit`` counts the words covered by any
    match, and ``item_ids`` lists the matched items, sorted as strings. A document is contaminated
    if it has a match and matches cover at least ``min_share`` of its words.

    The benchmark is broadcast in batches of about ``pass_bytes``, with one corpus scan per batch.
    Matches for all but the first batch are materialized, so at most two batches are in use at a
    time. No text is shuffled.

    Null or empty document and item texts have no words. Items with a null ID count towards
    ``n_hit`` but are omitted from ``item_ids``. Rows are deduplicated on ``doc_id`` and text,
    including when the ID is null.
    """
    item_batches = _iter_item_batches(benchmark, pass_bytes)
    matches = _aggregate_matches(docs, next(item_batches), item_batches, window)
    contaminated = _is_contaminated(col("n_hit"), col("n_words"), min_share)
    return matches.drop("text_hash").withColumn("contaminated", contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns.

    Each row is evaluated on its own text, even if its ``doc_id`` is duplicated or null. If the
    benchmark fits in one batch, rows are filtered map-side without a shuffle. Otherwise the corpus
    is anti-joined against the contaminated documents, with the same result.
    """
    item_batches = _iter_item_batches(benchmark, pass_bytes)
    first_batch = next(item_batches)
    second_batch = next(item_batches, None)
    if second_batch is None:
        return docs.filter(~_contamination_flag(docs, first_batch, window, min_share))
    matches = _aggregate_matches(
        docs, first_batch, chain([second_batch], item_batches), window
    )
    matches = matches.filter(_is_contaminated(col("n_hit"), col("n_words"), min_share))
    flagged = materialize(matches.select("doc_id", "text_hash"))
    same_id = docs["doc_id"].eqNullSafe(flagged["doc_id"])
    same_text = (
        xxhash64(text_or_empty(docs["text"]).cast("binary")) == flagged["text_hash"]
    )
    return docs.join(flagged, same_id & same_text, "left_anti")


class PatternIndex:
    """Wu-Manber shift table and suffix buckets for distinct patterns of a single length.

    A *block* is a short run of consecutive words. The shift table maps the block at the cursor to
    the minimum distance to the next possible pattern end. A shift of 0 means the block is a
    pattern suffix; its bucket holds those patterns, sorted by prefix hash.
    """

    def __init__(
        self, items: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        encoded = pc.dictionary_encode(items.phrases(starts, starts + length))
        self.strings = encoded.dictionary
        pattern_ids = encoded.indices.to_numpy().astype(np.int64)
        pairs = distinct(pattern_ids << 32 | items.owners(starts))
        self.items = pairs & 0xFFFFFFFF
        self.item_offsets = lengths_to_offsets(np.bincount(pairs >> 32))
        ends = np.empty(len(self.strings), np.int64)
        ends[pattern_ids] = starts + length

        self.table_bits = min(max(len(ends).bit_length() + 5, 16), 24)
        max_shift = min(length - self.block + 1, 255)
        self.shifts = np.full(1 << self.table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_slots(hashes, ends - shift)] = shift
        keys = self._bucket_keys(hashes, ends)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and pattern ID of every match."""
        ends = self._possible_ends(hashes)
        ends = ends[words.firsts[words.owners(ends - 1)] <= ends - self.length]
        keys = self._bucket_keys(hashes, ends)
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - starts
        ends = np.repeat(ends, counts)
        candidates = self.bucketed[expand_ranges(starts, counts)]
        is_match = pc.equal(
            words.phrases(ends - self.length, ends), self.strings.take(candidates)
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        return ends[is_match] - self.length, candidates[is_match]

    def sources(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``text_index << 32 | item_index`` for each item containing a matched pattern."""
        pairs = distinct(text_indices << 32 | pattern_ids)
        text_indices = pairs >> 32
        pattern_ids = pairs & 0xFFFFFFFF
        starts = self.item_offsets[pattern_ids]
        n_items = self.item_offsets[pattern_ids + 1] - starts
        return (
            np.repeat(text_indices, n_items) << 32
            | self.items[expand_ranges(starts, n_items)]
        )

    def _possible_ends(self, hashes: np.ndarray) -> np.ndarray:
        """Find zero-shift positions, advancing one cursor per chunk of words in lockstep."""
        cursors = np.arange(self.length, len(hashes) + 1, CURSOR_WORDS)
        stops = np.minimum(cursors + CURSOR_WORDS, len(hashes) + 1)
        ends = [cursors[:0]]
        while cursors.size:
            shifts = self.shifts[self._block_slots(hashes, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(ends)

    def _block_slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            _hash_preceding_words(hashes, ends, self.block) >> 64 - self.table_bits
        ).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_preceding_words(
            hashes, ends - self.block, self.length - self.block
        )
        return self._block_slots(hashes, ends) << 32 | (prefix_hashes >> 32).view(
            np.int64
        )


def _hash_preceding_words(
    hashes: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` words preceding each position in ``ends``."""
    combined = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        combined = combined * GOLDEN_RATIO_64 + hashes[ends - offset]
    return mix(combined)


def _iter_item_batches(benchmark: DataFrame, limit: int) -> Iterator[BenchmarkItems]:
    """Yield at least one batch, each within ``limit`` bytes unless it holds a single item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    batch, batch_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if batch and batch_bytes + len(text) > limit:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, bytes(text)))
        batch_bytes += len(text) + ITEM_OVERHEAD_BYTES
    yield batch


def _compile(items: BenchmarkItems, window: int) -> tuple[pa.Array, list[PatternIndex]]:
    """Return item IDs and one index per length, so short patterns do not cap every shift."""
    words = Words.split(
        pa.array([text for _, text in items], pa.binary()), WORD_TRANSLATION
    )
    hashes, counts = words.hashes(), words.counts
    starts = {
        length: words.firsts[:-1][counts == length] for length in range(1, window)
    }
    starts[window] = words.windows(window)[0]
    indexes = [
        PatternIndex(words, hashes, pos, length)
        for length, pos in starts.items()
        if pos.size
    ]
    return pa.array([item_id for item_id, _ in items], pa.string()), indexes


def _broadcast_patterns(
    docs: DataFrame, items: BenchmarkItems, window: int
) -> Callable[[], tuple]:
    """Return a loader for the compiled patterns, which are cached per worker."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    return cache_per_worker(docs.sparkSession, _compile, items, window)


def _find_matches(
    words: Words, indexes: list[PatternIndex]
) -> tuple[np.ndarray, np.ndarray]:
    """Return matched word positions and packed ``text_index << 32 | item_index`` pairs."""
    hashes = words.hashes()
    is_matched = np.zeros(len(words), bool)
    text_item_pairs = [np.empty(0, np.int64)]
    for index in indexes:
        starts, pattern_ids = index.search(words, hashes)
        is_matched |= range_coverage_mask(starts, starts + index.length, len(words))
        text_item_pairs.append(index.sources(words.owners(starts), pattern_ids))
    return np.flatnonzero(is_matched), distinct(np.concatenate(text_item_pairs))


def _is_contaminated(
    n_matched: np.ndarray | Column, n_words: np.ndarray | Column, min_share: float
) -> np.ndarray | Column:
    threshold = Fraction(min_share).limit_denominator(10**6)
    return (n_matched > 0) & (
        n_matched * threshold.denominator >= n_words * threshold.numerator
    )


def _contamination_flag(
    docs: DataFrame, items: BenchmarkItems, window: int, min_share: float
) -> Column:
    """Return a boolean column flagging rows contaminated by this batch of items alone."""
    load_patterns = _broadcast_patterns(docs, items, window)

    @arrow_udf("boolean")
    def flag_contaminated(texts: pa.Array) -> pa.Array:
        (_, indexes), flags = load_patterns(), np.zeros(len(texts), bool)
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            words = Words.split(texts[start:end], WORD_TRANSLATION)
            hits, _ = _find_matches(words, indexes)
            n_matched = np.diff(hits.searchsorted(words.firsts))
            flags[start:end] = _is_contaminated(n_matched, words.counts, min_share)
        return pa.array(flags)

    return flag_contaminated(text_or_empty().cast("binary"))


def _aggregate_matches(
    docs: DataFrame,
    first_batch: BenchmarkItems,
    other_batches: Iterator[BenchmarkItems],
    window: int,
) -> DataFrame:
    """Aggregate matches from all benchmark batches by ``doc_id`` and ``text_hash``."""
    texts = encode_texts(docs).withColumn("text_hash", xxhash64("text"))
    other_scans = [
        materialize(_scan(texts, items, window).filter(size("hit") > 0))
        for items in other_batches
    ]
    scans = union_all([_scan(texts, first_batch, window), *other_scans])
    return scans.groupBy("doc_id", "text_hash", "n_words").agg(
        size(array_distinct(flatten(collect_set("hit")))).cast("long").alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )


def _scan(texts: DataFrame, items: BenchmarkItems, window: int) -> DataFrame:
    """Return each row's matched word positions (``hit``) and ``item_ids`` for one item batch."""
    load_patterns = _broadcast_patterns(texts, items, window)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        item_ids, indexes = load_patterns()
        words = Words.split(batch["text"], WORD_TRANSLATION)
        hits, text_item_pairs = _find_matches(words, indexes)
        item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(batch) + 1))
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "hit": to_list_array(
                hits - words.firsts[words.owners(hits)], hits.searchsorted(words.firsts)
            ),
            "item_ids": to_list_array(
                item_ids.take(text_item_pairs & 0xFFFFFFFF), item_offsets
            ),
        }

    schema = "doc_id long, text_hash long, n_words long, hit array<long>, item_ids array<string>"
    return map_text_batches(texts, scan_batch, schema).withColumn(
        "item_ids", array_compact("item_ids")
    )
