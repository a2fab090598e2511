import pytest
from pyspark.sql.functions import col, concat, lit

from cartlake.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus
from tests.support.compare import assert_matches_sql

JOBS = [
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.url_verdicts,
    jobs.benchmark_overlap,
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd corpus")
    docs = make_corpus(spark, [text and text[:2000] for text in EDGE_CASE_TEXTS * 2])
    url = concat(lit("http://example.com/en/"), "text")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.select(col("doc_id").alias("item_id"), "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs.select(col("doc_id").alias("page_id"), url.alias("url")).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), job, data_dir)
