"""Pack tokenized documents into training sequences while minimizing padding and splits."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cartlake.llm.arrays import to_binary_array, lengths_to_offsets, expand_ranges
from cartlake.llm.bin_slack import BinPattern, plan_bins
from cartlake.llm.tasks import encode_texts, map_text_batches, cache_per_worker
from cartlake.llm.token_ids import Encoder
from cartlake.llm.tokenizer_files import read_definition
from cartlake.sources.scratch import materialize

ID_BYTES = 4

# Minimum number of hash buckets, and target pieces per bucket, for ranking pieces of one length.
MIN_GROUPS = 256
GROUP_PIECES = 100_000


class PiecePlacement(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    ``position`` is a token offset into the concatenation of all sequences. Starting there,
    ``in_a_row`` pieces are placed contiguously, repeating at the same offset in later sequences.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    in_a_row: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 4,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens``. A
    piece holds ``length`` tokens from index ``start``, stored as little-endian 32-bit ``token_ids``
    with checksum ``ids_crc32``. Its location is given by ``sequence_id`` and ``offset``, both
    zero-based and without gaps.

    Long documents are split into full sequences and a remainder. Only the histogram of piece
    lengths is collected to the driver, where the minimum bin slack heuristic plans all sequences.
    Pieces that are not packed with at most ``max_slack`` unused tokens are concatenated and split
    at sequence boundaries; ``max_slack=capacity`` disables these splits. Each piece is placed by
    its rank among pieces of the same length, so the result is independent of partitioning.

    Null or empty text yields only ``end_id``. All rows are packed, including those with a duplicate
    or null ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = materialize(
        _tokenize_and_split(docs, read_definition(tokenizer_path), capacity, end_id)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    bin_patterns, leftover_counts = plan_bins(histogram, capacity, max_slack)
    plan = [
        placement._asdict()
        for placement in _plan_placements(bin_patterns, leftover_counts, capacity)
    ]
    schema = pa.schema(dict.fromkeys(PiecePlacement._fields, pa.int64()))
    placements = docs.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))

    # Separate columns let queries for only positions and checksums shuffle just the splittable ids.
    is_splittable = col("length").isin(list(leftover_counts))
    pieces = pieces.withColumns(
        {
            "uncut_ids": when(is_splittable, col("token_ids")),
            "token_ids": when(~is_splittable, col("token_ids")),
        }
    )
    n_buckets = max(MIN_GROUPS, max(histogram.values(), default=0) // GROUP_PIECES)
    relative_rank = col("rank") - col("first_rank")
    position = (
        col("position")
        + _integer_divide(relative_rank, col("in_a_row")) * capacity
        + relative_rank % col("in_a_row") * col("length")
    )
    placed_pieces = (
        _rank_within_length(pieces, n_buckets)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("position", position)
    )
    return _split_at_sequence_boundaries(placed_pieces, capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and ``token_ids``.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded = rpad(ids, lit(capacity * ID_BYTES), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids"),
    )


def _tokenize_and_split(
    docs: DataFrame, definition: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens."""
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, definition)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder().encode(batch["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = expand_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": to_binary_array(
                ids, lengths_to_offsets(lengths) * ID_BYTES
            ).cast(pa.binary()),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    utf8_docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    pieces = map_text_batches(encode_texts(utf8_docs), tokenize_batch, schema)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def _plan_placements(
    bin_patterns: list[BinPattern], leftover_counts: Mapping[int, int], capacity: int
) -> Iterator[PiecePlacement]:
    """Yield the packing plan as rank ranges. Their count is bounded by capacity, not corpus size."""
    next_rank: dict[int, int] = {}

    def allocate(
        length: int, n_pieces: int, position: int, n_contiguous: int
    ) -> PiecePlacement:
        first_rank = next_rank.get(length, 0)
        next_rank[length] = first_rank + n_pieces
        return PiecePlacement(
            length, first_rank, next_rank[length], position, n_contiguous
        )

    n_sequences = 0
    for pattern in bin_patterns:
        position = n_sequences * capacity
        for length, count in sorted(pattern.counts.items(), reverse=True):
            yield allocate(length, count * pattern.n_bins, position, count)
            position += length * count
        n_sequences += pattern.n_bins
    position = n_sequences * capacity
    for length, count in leftover_counts.items():
        yield allocate(length, count, position, count)
        position += length * count


def _rank_within_length(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based rank per piece length, using hash buckets because lengths can be skewed."""
    key_columns = ("doc_id", "start", "ids_crc32", "doc_tokens")
    bucketed = pieces.withColumn("group", pmod(xxhash64(*key_columns), n_buckets))
    length_window = Window.partitionBy("length").orderBy("group")
    bucket_offsets = (
        bucketed.groupBy("length", "group")
        .count()
        .select(
            "length",
            "group",
            (F.sum("count").over(length_window) - col("count")).alias("before"),
        )
    )
    bucket_window = Window.partitionBy("length", "group").orderBy(*key_columns)
    rank = col("before") + row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "group"]).withColumn("rank", rank)


def _split_at_sequence_boundaries(placed_pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    head_length = least("length", capacity - col("position") % capacity)
    segments = array(
        struct(lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        struct(
            head_length.alias("skipped"), (col("length") - head_length).alias("taken")
        ),
    )
    first_token = col("skipped")
    n_tokens = col("taken")
    position = col("position") + first_token
    first_byte = (first_token * ID_BYTES + 1).cast("int")
    n_bytes = (n_tokens * ID_BYTES).cast("int")
    segment_ids = substring("uncut_ids", first_byte, n_bytes)
    return (
        placed_pieces.select("*", inline(segments))
        .filter(n_tokens > 0)
        .select(
            "doc_id",
            (col("start") + first_token).alias("start"),
            n_tokens.alias("length"),
            coalesce(crc32(segment_ids), "ids_crc32").alias("ids_crc32"),
            "doc_tokens",
            _integer_divide(position, lit(capacity)).alias("sequence_id"),
            (position % capacity).alias("offset"),
            coalesce(segment_ids, "token_ids").alias("token_ids"),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
