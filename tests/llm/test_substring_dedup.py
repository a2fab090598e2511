import random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import substring_dedup
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.tasks import encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    make_corpus_with_ids,
)


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), kept_text.decode())
        )
    return expected


def make_overlapping_texts(n_texts: int, vocabulary: str) -> list[str]:
    """Generate small-vocabulary texts that share substrings of varying offset and length."""
    rng, texts = random.Random(0), [[]]
    for _ in range(n_texts):
        shared_span = rng.choice(texts)[rng.randrange(20) :][: rng.randrange(40)]
        texts.append(
            [
                *rng.choices(vocabulary, k=rng.randrange(30)),
                *shared_span,
                rng.choice(vocabulary),
            ]
        )
    return [rng.choice([" ", "\n", " \t "]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("window", "vocabulary", "bucket_bytes"),
    [
        (13, "abcdefgh", 1 << 20),
        (13, "ab", 300),
        (4, "abcdé", 300),
        (1, "abcdefgh", 300),
    ],
)
def test_matches_brute_force_including_hot_minimizers(
    spark, window, vocabulary, bucket_bytes
):
    texts = make_overlapping_texts(300, vocabulary)
    result = remove_repeated_windows(
        make_corpus(spark, texts), window, bucket_bytes=bucket_bytes
    )
    assert collect_sorted_by_id(result) == brute_force(texts, window)


def test_minimum_duplicate_length_is_thirteen_words(spark):
    words = generate_text(60, seed=3).split()
    texts = [words, ["new", *words[5:17], "end"], ["new", *words[20:33], "end"]]
    rows = collect_sorted_by_id(
        remove_repeated_windows(make_corpus(spark, map(" ".join, texts)))
    )
    assert [(row.n_removed, len(row.kept_text.split())) for row in rows] == [
        (0, 60),
        (0, 14),
        (13, 2),
    ]


@pytest.mark.parametrize("compressed_from", [0, 1 << 30])
def test_edge_case_texts_with_and_without_payload_compression(
    spark, monkeypatch, compressed_from
):
    monkeypatch.setattr(substring_dedup, "MIN_COMPRESSED_PARCEL_BYTES", compressed_from)
    texts = EDGE_CASE_TEXTS * 2
    assert collect_sorted_by_id(
        remove_repeated_windows(make_corpus(spark, texts))
    ) == brute_force(texts, 13)


def test_duplicate_rows_get_same_result_and_null_ids_skip_dedup(spark):
    text = generate_text(20, seed=4)
    docs = make_corpus_with_ids(
        spark, [(doc_id, text) for doc_id in (None, -5, -5, 7, 7)]
    )
    removed_counts = [
        (row.doc_id, row.n_removed)
        for row in collect_sorted_by_id(remove_repeated_windows(docs))
    ]
    assert removed_counts == [(None, 0), (-5, 0), (-5, 0), (7, 20), (7, 20)]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_corpus_without_windows(spark, texts):
    assert collect_sorted_by_id(
        remove_repeated_windows(make_corpus(spark, texts))
    ) == brute_force(texts, 13)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def constant_gram_hashes(hashes, length):
        return hashes[length - 1 :] * 0

    monkeypatch.setattr(substring_dedup, "gram_hashes", constant_gram_hashes)
    texts = make_overlapping_texts(60, "abcdefgh")
    assert collect_sorted_by_id(
        remove_repeated_windows(make_corpus(spark, texts))
    ) == brute_force(texts, 13)


def test_phrase_in_every_document_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(4, seed)} {generate_text(9, -1)} {generate_text(4, seed + 5000)}"
        for seed in range(2000)
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )

    def max_bucket_fraction(hot_minimizers: np.ndarray) -> float:
        _, routing_keys = substring_dedup._extract_super_kmers(
            batch, 13, 3, hot_minimizers
        )
        return np.unique(routing_keys % 100, return_counts=True)[1].max() / len(
            routing_keys
        )

    _, hot_minimizers = substring_dedup._estimate_shuffle_load(
        encode_texts(make_corpus(spark, texts)), 13, 3, limit=3000
    )
    assert max_bucket_fraction(hot_minimizers[:0]) > 0.1
    assert max_bucket_fraction(hot_minimizers) < 0.03


def test_heavily_duplicated_row_is_deduplicated_before_and_after_shuffle(monkeypatch):
    def extract_runs(n_copies: int) -> tuple:
        rows = {
            "doc_id": [3] * n_copies,
            "text": [generate_text(200, seed=3).encode()] * n_copies,
        }
        return substring_dedup._extract_super_kmers(
            pa.record_batch(rows), 13, 3, np.empty(0, np.uint64)
        )

    baseline_runs, routing_keys = extract_runs(1)
    assert extract_runs(50)[0].packed == baseline_runs.packed

    payload = pa.record_batch(
        substring_dedup._pack_bucket_payloads(baseline_runs, routing_keys, n_buckets=1)
    )
    monkeypatch.setattr(
        substring_dedup, "_repeated_windows", lambda runs, window: runs.places
    )
    *spans, searched_runs = substring_dedup._search_bucket(
        [payload] * 200, 13, 2 * baseline_runs.packed.nbytes
    )
    assert not sum(map(len, spans))
    assert (
        len(baseline_runs.places) <= len(searched_runs) <= 3 * len(baseline_runs.places)
    )
