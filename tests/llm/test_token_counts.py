from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import jobs, token_counts
from cartlake.llm.token_counts import count_tokens, count_tokens_per_text
from cartlake.llm.tokenizer_files import tokenizer_path
from cartlake.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    make_corpus_with_ids,
)

# Contractions, special tokens, combining marks, case mappings, unusual whitespace and repetitions.
EDGE_CASE_FRAGMENTS = [
    *"'lrevt \n1²!İΣẞé̸́ \u0085\x1c\x00😀中",
    *"'s 're 'l <|endoftext|> <|startoftext|> <| |> </w> ... aaaaaaaaaaa ha the ing".split(),
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def machine(path) -> Transducer:
    return Transducer(Path(path).read_text())


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    ),
    chunk_length=st.integers(1, 12),
)
def test_counts_match_reference_tokenizer_for_any_text_and_chunk_length(
    machine, library_counts, texts, chunk_length
):
    assert count_tokens_per_text(
        machine, texts, chunk_length
    ).tolist() == library_counts(texts)


def test_counts_repeated_patterns_across_chunk_boundaries(machine, library_counts):
    texts = [
        "so " + "a" * 20_001,
        "b" + "ha" * 9_999,
        "x" + "!" * 7_777,
        "'" * 5_000 + "s",
    ]
    assert count_tokens_per_text(machine, texts, 97).tolist() == library_counts(texts)


def test_counts_edge_case_texts_without_shuffle(spark, path, library_counts):
    result = count_tokens(make_corpus(spark, EDGE_CASE_TEXTS), path)
    assert [row.n_tokens for row in collect_sorted_by_id(result)] == library_counts(
        EDGE_CASE_TEXTS
    )
    assert [row.n_bytes for row in collect_sorted_by_id(result)] == [
        len((t or "").encode()) for t in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_counts_duplicate_rows_and_null_ids(spark, path):
    docs = make_corpus_with_ids(spark, [(None, "a b"), (1, "a"), (1, "a")])
    assert collect_sorted_by_id(count_tokens(docs, path)) == [
        (None, 3, 2),
        (1, 1, 1),
        (1, 1, 1),
    ]


def test_empty_corpus(spark, path):
    assert count_tokens(make_corpus(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(make_corpus(spark, []), tokenizer_path(jobs.PACKING_TOKENIZER))


def test_job_counts_sample_correctly_despite_transition_cache_eviction(
    spark, sample_dir, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 0)
    expected = library_counts(
        row.text
        for row in collect_sorted_by_id(jobs.read_table(spark, sample_dir, "documents"))
    )
    rows = collect_sorted_by_id(jobs.token_counts(spark, sample_dir))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (n, n > 2048) for n in expected
    ]
