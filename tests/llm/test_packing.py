import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import jobs
from cartlake.llm.bin_slack import find_best_fill, plan_bins
from cartlake.llm.packing import assemble_sequences, pack_documents
from cartlake.llm.token_ids import Encoder
from cartlake.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    make_corpus_with_ids,
)
from tests.support.work import measured

EDGE_CASE_FRAGMENTS = [
    *"a1.'é \n\t\r\x1c\u0085    　😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]

histograms = st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(jobs.PACKING_TOKENIZER)


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def assert_round_trip(
    pieces: list, texts: dict[int, str | None], capacity: int
) -> list[int]:
    """Assert that the pieces reconstruct the documents and are packed without gaps or overlaps.

    Returns the number of tokens in each sequence.
    """
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    expected = {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for doc_id, text in texts.items()
    }
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert (4 * piece.length, piece.ids_crc32) == (
            len(piece.token_ids),
            zlib.crc32(piece.token_ids),
        )
        reconstructed[piece.doc_id] += unpack_token_ids(piece.token_ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            < piece.offset + piece.length
            <= capacity
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert reconstructed == expected
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@pytest.fixture(
    scope="module", params=[jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER]
)
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(available=histograms, room=st.integers(0, 80))
def test_best_fill_matches_brute_force_optimum(available, room):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    fill = find_best_fill(available, room)
    assert fill <= Counter(available)
    assert sum(fill.elements()) == max(
        total for total in map(sum, candidates) if total <= room
    )


@settings(deadline=None, database=None)
@given(
    histogram=histograms,
    factor=st.sampled_from([1, 10**12]),
    max_slack=st.integers(0, 30),
)
def test_plan_bins_accounts_for_all_pieces_at_any_scale(histogram, factor, max_slack):
    histogram = Counter({length: count * factor for length, count in histogram.items()})
    bin_patterns, remaining = plan_bins(histogram, 30, max_slack)
    total_counts = Counter(remaining)
    for pattern in bin_patterns:
        assert 0 <= 30 - sum(pattern.counts.elements()) <= max_slack
        total_counts.update(
            {length: count * pattern.n_bins for length, count in pattern.counts.items()}
        )
    assert total_counts == histogram


def test_edge_case_texts_round_trip(spark, path):
    pieces = pack_documents(make_corpus(spark, EDGE_CASE_TEXTS), path).collect()
    assert_round_trip(pieces, dict(enumerate(EDGE_CASE_TEXTS)), 1024)


@pytest.mark.parametrize(("max_slack", "n_sequences"), [(0, 125), (64, 200)])
def test_max_slack_controls_splitting_of_poorly_fitting_documents(
    spark, path, max_slack, n_sequences
):
    texts = [" a" * 39] * 200
    pieces = pack_documents(
        make_corpus(spark, texts), path, 64, max_slack=max_slack
    ).collect()
    assert len(assert_round_trip(pieces, dict(enumerate(texts)), 64)) == n_sequences


def test_packing_is_independent_of_partitioning(spark, path):
    docs = make_corpus(spark, [generate_text(seed % 30, seed) for seed in range(300)])
    first, second = (
        sorted(pack_documents(docs.repartition(n), path, 64).collect()) for n in (1, 5)
    )
    assert first == second


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    pieces = pack_documents(
        make_corpus_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")]), path
    ).collect()
    assert sorted(piece.offset for piece in pieces) == [0, 2, 4]
    assert pack_documents(make_corpus(spark, []), path).collect() == []


def test_ranking_equal_length_pieces_with_null_ids_avoids_skew(
    spark, path, many_partitions
):
    rows = [
        (None, " ".join(letters)) for letters in product("abcdefghijklmnop", repeat=3)
    ]
    pieces_df = pack_documents(make_corpus_with_ids(spark, rows), path)
    with measured(spark) as metrics:
        positions = {(piece.sequence_id, piece.offset) for piece in pieces_df.collect()}
    assert len(positions) == len(rows) > 3 * metrics.most_in_a_task


@pytest.mark.parametrize(("n_words", "n_padding"), [(2, 5), (3, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, path, n_words, n_padding
):
    pieces_df = pack_documents(
        make_corpus(spark, [" a" * (8 + n_words)]), path, capacity=8
    )
    full_sequence, last_sequence = sorted(
        assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    )
    token_id = unpack_token_ids(full_sequence.token_ids)[0]
    assert unpack_token_ids(full_sequence.token_ids) == [token_id] * 8
    assert (
        unpack_token_ids(last_sequence.token_ids)
        == [token_id] * n_words + [0] + [9] * n_padding
    )


def test_sample_corpus_packs_with_minimal_padding_and_few_splits(
    spark, sample_dir, path
):
    docs = jobs.read_table(spark, sample_dir, "documents")
    pieces = pack_documents(docs, path).collect()
    sequence_lengths = assert_round_trip(
        pieces, dict(docs.select("doc_id", "text").collect()), 1024
    )
    assert sum(sequence_lengths) / (1024 * len(sequence_lengths)) > 0.997
    assert sum(piece.start % 1024 > 0 for piece in pieces) < 0.05 * len(pieces)
    assert sorted(jobs.packed_pieces(spark, sample_dir).collect()) == sorted(
        p[:-1] for p in pieces
    )
