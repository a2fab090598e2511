import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartlake.llm import jobs
from cartlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    make_corpus_with_ids,
)


def brute_force(texts: list[str | None], n_shards: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    total_bytes = sum(map(len, encoded)) + len(texts)
    offset = 0
    row_counts = Counter()
    shard_sizes = Counter()
    expected = []
    for doc_id, text in enumerate(encoded):
        size = len(text) + 1
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text),
                shard,
                row_counts[shard],
                shard_sizes[shard],
            )
        )
        offset, row_counts[shard], shard_sizes[shard] = (
            offset + size,
            row_counts[shard] + 1,
            shard_sizes[shard] + size,
        )
    return expected


@pytest.mark.parametrize("n_shards", [1, 16, 1000])
def test_shard_assignment_matches_global_running_sum(spark, n_shards):
    texts = [generate_text(seed % 50, seed) for seed in range(400)]
    docs = make_corpus(spark, texts).repartition(5)
    assert collect_sorted_by_id(assign_shards(docs, n_shards)) == brute_force(
        texts, n_shards
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []], ids=len)
def test_edge_case_texts_and_empty_corpus(spark, texts):
    assert collect_sorted_by_id(
        assign_shards(make_corpus(spark, texts))
    ) == brute_force(texts, 16)


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    rows = assign_shards(
        make_corpus_with_ids(spark, [(None, "a")] * 10 + [(7, "a")] * 30), 4
    ).collect()
    assignments = sorted((row.shard, row.slot, row.doc_id) for row in rows)
    assert assignments == [
        (shard, slot, 7 if shard else None) for shard in range(4) for slot in range(10)
    ]


def test_written_shards_read_back_in_order(spark, tmp_path, many_partitions):
    texts = [generate_text(10, seed) for seed in range(100)]
    write_shards(
        make_corpus(spark, texts).repartition(4), str(tmp_path / "shards"), n_shards=3
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) > 3
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts


def test_job_produces_balanced_shards_on_sample_data(spark, sample_dir):
    rows = collect_sorted_by_id(jobs.balanced_shards(spark, sample_dir))
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) <= max_doc_size
        for shard in range(16)
    )
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
