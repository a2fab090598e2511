from collections import Counter

import pytest

import corpus_pipeline
from cartlake.llm import jobs
from cartlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_corpus_with_ids,
)
from tests.llm.test_packing import assert_round_trip

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(30, seed=-1)

# Synthetic test data: the low-quality texts are deliberately corrupted and the password is fake.
CLEAN_TEXTS = {n: generate_text(120, seed=n) for n in range(2, 42)}
LOW_QUALITY_TEXTS = {
    n: generate_text(120, seed=n).replace(" ", "$$$ ") for n in range(100, 120)
}
DUPLICATE_TEXTS = {200: CLEAN_TEXTS[2], 201: CLEAN_TEXTS[3] + " and a little more"}
CONTAMINATED_TEXTS = {300: f"{generate_text(100, seed=300)} {BENCHMARK_ITEM}"}
TEXTS_WITH_SECRETS = {
    400: f"{generate_text(100, seed=400)} password = hunter22 {generate_text(20, seed=401)}"
}
TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | DUPLICATE_TEXTS
    | CONTAMINATED_TEXTS
    | TEXTS_WITH_SECRETS
)
EXPECTED_TEXTS = CLEAN_TEXTS | {
    400: TEXTS_WITH_SECRETS[400].replace("hunter22", "[REDACTED]")
}


def write_input_tables(
    spark, data_dir, texts: dict, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": (
            [(n, text, None, "web", len(text)) for n, text in texts.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        spark.createDataFrame(*rows_and_schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    labels = [
        (n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS if n % 4
    ]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("planted"), TEXTS, labels, [(0, BENCHMARK_ITEM)]
    )


def test_each_stage_removes_only_targeted_documents(spark, planted_dir):
    docs, remaining_ids = jobs.read_table(spark, planted_dir, "documents"), set(TEXTS)
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_texts in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_TEXTS, DUPLICATE_TEXTS, CONTAMINATED_TEXTS, {}],
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, planted_dir)
        ), remaining_ids - set(dropped_texts)
        assert docs.dtypes == expected_dtypes
        assert [row.doc_id for row in collect_sorted_by_id(docs)] == sorted(
            remaining_ids
        )
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(docs)] == [
        (t, len(t)) for t in EXPECTED_TEXTS.values()
    ]


def test_pipeline_packs_exactly_the_retained_documents(spark, planted_dir):
    assert_round_trip(
        corpus_pipeline.run(spark, planted_dir).collect(), EXPECTED_TEXTS, 1024
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_only_dedup_removes_duplicate_rows(
    spark, planted_dir, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, CLEAN_TEXTS[2])] * 2
    docs = make_corpus_with_ids(spark, rows).selectExpr(
        "CAST(NULL AS long) AS n_chars", "*"
    )
    result = stage(spark, docs, planted_dir)
    id_counts = Counter(row.doc_id for row in result.select("doc_id").collect())
    assert result.dtypes == docs.dtypes
    assert id_counts.pop(None) == 2 and {6, 9} <= set(id_counts)
    assert set(id_counts.values()) == {
        1 if stage is corpus_pipeline.keep_one_per_group else 2
    }


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, {}, [], [])
        ).collect()
        == []
    )
