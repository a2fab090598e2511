import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cartlake.llm import decontamination
from cartlake.llm.decontamination import (
    WORD_TRANSLATION,
    drop_contaminated,
    find_contamination,
)
from cartlake.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    generate_text,
    make_corpus_with_ids,
)


def brute_force(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    def get_ngrams(words: tuple, length: int) -> list[tuple]:
        return [
            words[start : start + length] for start in range(len(words) - length + 1)
        ]

    item_ids_by_ngram, expected = {}, []
    for item_id, text in items:
        for ngram in get_ngrams(tokenize(text), min(len(tokenize(text)), 13) or 1):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, words in enumerate(map(tokenize, texts)):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids_by_ngram[ngram] - {None}
                    )
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                20 * len(matched_positions) >= max(len(words), 1),
            )
        )
    return expected


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(2)


def make_contaminated_corpus() -> tuple[list[str], list[tuple]]:
    """Generate texts and benchmark items of varying lengths from a small vocabulary.

    Each text contains excerpts of the items with different casing and separators.
    """
    rng = random.Random(0)
    vocabulary = [*"abcdefgh", "é", "É", "42", "longerthaneight"]
    items = [rng.choices(vocabulary, k=length) for length in [*range(30), 13, 13, 40]]
    items.append(items[-1][5:])
    texts = []
    for _ in range(300):
        excerpts = [
            rng.choice(items)[rng.randrange(3) :][: rng.randrange(10, 30)]
            for _ in range(2)
        ]
        words = [
            *excerpts[0],
            *rng.choices(["x", "y", "a"], k=rng.randrange(400)),
            *excerpts[1],
        ]
        texts.append(
            "".join(word.replace("a", "A") + rng.choice(" _,\n") for word in words)
        )
    return texts, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]


@pytest.mark.parametrize("pass_bytes", [1500, 1 << 20])
def test_single_and_multi_pass_match_brute_force(spark, pass_bytes):
    texts, items = make_contaminated_corpus()
    result_df = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, items), pass_bytes=pass_bytes
    )
    assert collect_sorted_by_id(result_df) == brute_force(texts, items)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "mix", lambda hashes: hashes >> 62 << 62)
    texts, items = make_contaminated_corpus()
    result_df = find_contamination(
        make_corpus(spark, texts[:50]), make_benchmark(spark, items)
    )
    assert collect_sorted_by_id(result_df) == brute_force(texts[:50], items)


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    _, (patterns,) = decontamination._compile(
        [("1", generate_text(500, seed=1).encode())], 13
    )
    visited = []
    original_block_slots = patterns._block_slots
    monkeypatch.setattr(
        patterns,
        "_block_slots",
        lambda hashes, ends: visited.extend(ends) or original_block_slots(hashes, ends),
    )
    words = Words.split(
        pa.array([generate_text(50_000, seed=2).encode()]), WORD_TRANSLATION
    )
    assert not patterns.search(words, words.hashes())[0].size
    assert len(visited) < len(words) / 10


def test_threshold_is_five_percent_and_ngrams_do_not_span_documents(spark):
    item_words = generate_text(13, seed=1).split()
    texts = [
        item_words + ["x"] * 247,
        item_words + ["x"] * 248,
        item_words[:6],
        item_words[6:],
    ]
    docs = make_corpus(spark, map(" ".join, texts)).coalesce(1)
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [1, 2, 3]


def test_edge_case_texts_as_documents_and_benchmark_items(spark):
    items = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "see 1234")]
    result_df = find_contamination(
        make_corpus(spark, EDGE_CASE_TEXTS), make_benchmark(spark, items)
    )
    assert collect_sorted_by_id(result_df) == brute_force(EDGE_CASE_TEXTS, items)


def test_deduplicates_rows_and_keeps_null_ids(spark):
    docs = make_corpus_with_ids(spark, [(None, "a b"), (1, "a"), (1, "a")])
    rows = collect_sorted_by_id(
        find_contamination(docs, make_benchmark(spark, [(5, "A!")]))
    )
    assert rows == [(None, 2, 1, ["5"], True), (1, 1, 1, ["5"], True)]


def test_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(make_corpus(spark, ["a"]), make_benchmark(spark, []))
    assert result_df.collect() == [(0, 1, 0, [], False)]


@pytest.mark.parametrize("pass_bytes", [1500, 1 << 20])
def test_drop_contaminated_filters_rows_by_text_regardless_of_id(spark, pass_bytes):
    texts, items = make_contaminated_corpus()
    texts += [None, ""]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)]
    expected = [
        row for row, overlap in zip(rows, brute_force(texts, items)) if not overlap[-1]
    ]
    clean_df = drop_contaminated(
        make_corpus_with_ids(spark, rows),
        make_benchmark(spark, items),
        pass_bytes=pass_bytes,
    )
    assert 2 < len(expected) < len(rows)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_drop_contaminated_avoids_join_and_shuffle_for_small_benchmark(spark):
    plan = get_executed_plan(
        drop_contaminated(
            make_corpus(spark, ["a", "b"]), make_benchmark(spark, [(1, "a")])
        )
    )
    assert "Exchange" not in plan and "Join" not in plan
