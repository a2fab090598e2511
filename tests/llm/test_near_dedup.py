import random
from fractions import Fraction
from itertools import combinations

import pytest

from cartlake.llm import near_dedup
from cartlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_words,
    generate_text,
    make_corpus_with_ids,
)


def brute_force(texts: list[str | None], threshold: str) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    groups = list(range(len(texts)))
    for a, b in combinations(groups, 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and Fraction(
            n_common, len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ) >= Fraction(threshold):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture
def seats_per_round(monkeypatch) -> list[int]:
    """Record the number of shingle sets assigned to tiles in each verification round."""
    counts, original_links = [], near_dedup._links

    def links_spy(tile_assignments_df, *args):
        counts.append(tile_assignments_df.count())
        return original_links(tile_assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return counts


@pytest.mark.parametrize(("threshold", "tile_documents"), [("0.85", 4), ("0.8", 128)])
def test_variants_near_threshold_match_brute_force(spark, threshold, tile_documents):
    rng = random.Random(0)
    variants = [
        generate_words(n_words, seed) for seed, n_words in enumerate((60, 130, 200))
    ]
    for _ in range(400):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(0, 3), rng)[
                rng.randrange(3) :
            ]
        )
    texts = [" ".join(words) for words in rng.sample(variants, 300)]
    config = SimilarityConfig(float(threshold), tile_documents=tile_documents)
    rows = collect_sorted_by_id(
        near_duplicate_groups(make_corpus(spark, texts), config)
    )
    assert rows == brute_force(texts, threshold)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(400)]
    at_threshold = [words[:24], words[:21]]
    below_threshold = [words[30:134], words[30:118]]
    chain = [words[start : start + 100] for start in range(200, 300, 5)]
    texts = [
        " ".join(doc_words) for doc_words in (*at_threshold, *below_threshold, *chain)
    ]
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            make_corpus(spark, texts), SimilarityConfig(0.85, tile_documents=2)
        )
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, *[4] * len(chain)]


def test_verification_is_linear_for_near_duplicates_near_misses_and_shared_passages(
    spark, seats_per_round
):
    rng = random.Random(0)
    original = generate_words(100, seed=0)
    variants = [" ".join(apply_random_edits(original, n % 3, rng)) for n in range(900)]
    texts = [
        *variants,
        *(
            f"{generate_text(100, seed=-1)} {generate_text(12, seed)}"
            for seed in range(2, 402)
        ),
    ]
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            make_corpus(spark, texts), SimilarityConfig(0.85, tile_documents=16)
        )
    )
    assert rows == brute_force(texts, "0.85")
    assert sum(seats_per_round) < 1.2 * len(rows)


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ü",
        "ü",
        generate_text(59_000, seed=1),
        "again " * 5,
    ]
    assert collect_sorted_by_id(
        near_duplicate_groups(make_corpus(spark, texts))
    ) == brute_force(texts, "0.8")


def test_drop_near_duplicates_deduplicates_rows_and_keeps_null_ids(spark):
    text = generate_text(100, seed=4)
    longer_text = generate_text(101, seed=4)
    docs = make_corpus_with_ids(
        spark,
        [
            (None, text),
            (3, text),
            (3, text),
            (8, longer_text),
            (8, longer_text),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [None, 3, 9]


def test_different_texts_with_same_id_merge_components(spark):
    first_text = generate_text(100, seed=1)
    second_text = generate_text(120, seed=2)
    rows = [
        (1, f"{first_text} x"),
        (5, first_text),
        (5, second_text),
        (9, f"{second_text} x"),
    ]
    assert [
        row.component_id
        for row in near_duplicate_groups(make_corpus_with_ids(spark, rows)).collect()
    ] == [1] * 4


def test_empty_corpus(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
