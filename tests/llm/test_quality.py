import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from cartlake.llm import jobs, quality
from cartlake.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_words,
    generate_text,
    make_corpus_with_ids,
)

SMALL_TRAINING_CONFIG = TrainingConfig(shard_examples=100, feature_bits=16)


def labelled_text(seed: int) -> tuple[str, int]:
    """Prose, or the same corrupted for the test by shouting, symbols or repetition."""
    words = generate_words(30 + seed % 40, seed)
    corrupted_texts = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join([words[0]] * len(words)),
    ]
    return (corrupted_texts[seed % 9], 0) if seed % 9 < 3 else (" ".join(words), 1)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = zip(*map(labelled_text, range(300)))
    return make_corpus(spark, texts), make_labels(spark, enumerate(labels))


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, training=SMALL_TRAINING_CONFIG)


def test_quality_filter_generalizes_to_unseen_texts(spark, model):
    texts, labels = zip(*map(labelled_text, range(1000, 1200)))
    docs = make_corpus(spark, texts)
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_docs)] == [
        n for n, label in enumerate(labels) if label
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = generate_text(3000, seed=1)
    rows = collect_sorted_by_id(
        score_quality(make_corpus(spark, [prefix, prefix + " junk$$$" * 60_000]), model)
    )
    assert rows[0].score > 0.9 and rows[1].score < 0.3


def test_training_is_independent_of_partitioning_and_row_order(examples, model):
    docs, labels = examples
    retrained_model = train_quality_model(
        docs.repartition(7),
        labels.orderBy(desc("doc_id")),
        training=SMALL_TRAINING_CONFIG,
    )
    assert (retrained_model.weights == model.weights).all()


def test_weight_updates_match_ftrl_proximal_reference():
    texts, labels = zip(*map(labelled_text, range(20)))
    texts, config = pa.array([text.encode() for text in texts]), TrainingConfig(
        feature_bits=8, epochs=1
    )
    offsets, features, values = quality._vectorize_texts(texts, config.ngram, 256)
    z, n = [0.0] * 257, [0.0] * 257

    def compute_weight(i: int) -> float:
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for row in np.random.default_rng(0).permutation(20):
        row_slice = slice(offsets[row], offsets[row + 1])
        vector = dict(zip(features[row_slice].tolist(), values[row_slice].tolist()))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - labels[row]
        )
        for i, x in vector.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )

    fitted_weights = quality._fit_shard(
        pa.table({"text": texts, "target": labels}), config
    )
    assert fitted_weights == pytest.approx([compute_weight(i) for i in range(257)])


def test_scores_edge_case_texts_duplicate_rows_and_null_ids(spark, model):
    docs = make_corpus_with_ids(
        spark, [(None, "one"), *enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS)]
    )
    null_id_score, *scores = (
        row.score for row in collect_sorted_by_id(score_quality(docs, model))
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[::2] == scores[1::2] and null_id_score == scores[6]
    assert (
        scores[0] == scores[2] == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))
    )


def test_trains_on_edge_case_texts_and_conflicting_labels(spark):
    labels = make_labels(
        spark,
        [(n, label) for n in range(len(EDGE_CASE_TEXTS)) for label in (0, 1, 1, 1)],
    )
    model = train_quality_model(
        make_corpus(spark, EDGE_CASE_TEXTS), labels, training=SMALL_TRAINING_CONFIG
    )
    assert all(
        0.5 < row.score < 1
        for row in score_quality(make_corpus(spark, EDGE_CASE_TEXTS), model).collect()
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = make_corpus(spark, ["a", "b"])
    model = train_quality_model(
        docs, make_labels(spark, [(0, None), (1, 7), (None, 1), (9, 0)])
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert score_quality(make_corpus(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect_sorted_by_id(jobs.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    labels = dict(
        jobs.read_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean([held_out[n] == label for n in held_out if labels[n] == label])
            >= 0.9
        )

    flipped_labels = [
        (n, 1 - label if n in held_out else label) for n, label in labels.items()
    ]
    make_labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_by_id(jobs.quality_scores(spark, str(tmp_path))) == rows
