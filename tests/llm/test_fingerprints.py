import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from cartlake.llm import jobs
from cartlake.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    make_corpus_with_ids,
)

TOPIC_TERMS = [f"term{n}" for n in range(3000)]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate texts with one term common to all, one unique term and 150 topic terms.

    Each topic term appears in about 20 other texts.
    """
    rng = random.Random(0)
    return [
        " ".join(["the", f"own{n}", *rng.sample(TOPIC_TERMS, 150)]) for n in range(400)
    ]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(make_corpus(spark, texts), min_idf=1.0, max_idf=5.0)


def compute_fingerprints(spark, texts, lexicon, **options) -> list[str]:
    return [
        row.fingerprint
        for row in collect_sorted_by_id(
            with_fingerprint(make_corpus(spark, texts), lexicon, **options)
        )
    ]


def test_lexicon_contains_terms_within_idf_range(spark, texts):
    doc_frequencies = Counter(term for text in texts for term in set(text.split()))
    expected_terms = [
        term
        for term, n in doc_frequencies.items()
        if 2.9 <= math.log(len(texts) / n) <= 3.2
    ]
    expected_df = make_corpus(spark, expected_terms).select(xxhash64("text"))
    lexicon = build_lexicon(make_corpus(spark, texts), min_idf=2.9, max_idf=3.2)
    assert collect_sorted_by_id(lexicon.terms) == collect_sorted_by_id(expected_df)
    assert 0 < lexicon.n_terms == len(expected_terms) < len(TOPIC_TERMS)


def test_fingerprint_ignores_order_case_counts_and_terms_outside_idf_range(
    spark, texts, lexicon
):
    terms = texts[0].split()[2:]
    variants = [
        texts[0],
        ", ".join(reversed(terms * 2)).upper(),
        f"unheard {texts[0]} own7",
    ]
    assert len(set(compute_fingerprints(spark, variants, lexicon))) == 1
    assert len(set(compute_fingerprints(spark, texts, lexicon))) == len(texts)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    variants = [
        " ".join(TOPIC_TERMS[n_replaced : n_replaced + 200])
        for n_replaced in (0, 1, 20, 80, 200)
    ]
    baseline, *_ = fingerprints = compute_fingerprints(spark, variants, lexicon)
    scores = [
        row[1]
        for row in collect_sorted_by_id(
            make_corpus(spark, fingerprints).select(
                "doc_id", fingerprint_similarity("text", lit(baseline))
            )
        )
    ]
    assert scores[0] == 1 > scores[1] > 0.9 > scores[2] > scores[3] > scores[4] == 0


def test_lexicon_join_fallback_produces_same_fingerprints(spark, texts, lexicon):
    mixed_texts = [*texts[:50], *EDGE_CASE_TEXTS]
    expected = compute_fingerprints(spark, mixed_texts, lexicon)
    assert (
        compute_fingerprints(spark, mixed_texts, lexicon, max_shared_terms=0)
        == expected
    )


def test_edge_case_fingerprints_differ_unless_terms_match(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    result_df = with_fingerprint(docs, build_lexicon(docs))
    assert result_df.columns == docs.columns
    rows = collect_sorted_by_id(
        result_df.select(
            "doc_id",
            "fingerprint",
            fingerprint_similarity("fingerprint", "fingerprint"),
        )
    )
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]
    assert {row[2] for row in rows} == {1}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    empty_lexicon = build_lexicon(make_corpus(spark, []))
    assert compute_fingerprints(spark, [], empty_lexicon) == []
    rows = with_fingerprint(
        make_corpus_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")]), empty_lexicon
    ).collect()
    assert len(rows) == 3 and len({row.fingerprint for row in rows}) == 1


def test_shared_lexicon_plan_has_no_helper_columns_udfs_or_joins(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    result_df = with_fingerprint(docs, build_lexicon(docs))
    assert not re.search("helper_|Python|Arrow|Join", get_executed_plan(result_df))
