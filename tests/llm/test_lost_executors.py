"""Tests that operators recover from executor loss without relying on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cartlake.llm import jobs
from cartlake.llm.near_dedup import near_duplicate_groups
from cartlake.llm.packing import pack_documents
from cartlake.llm.sharding import assign_shards
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.tokenizer_files import tokenizer_path
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.corpus import collect_sorted_by_id, make_corpus, generate_text
from tests.llm.test_packing import assert_round_trip

TEXTS = [generate_text(100 + n % 7, seed=n % 20) for n in range(60)]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture
def through_losses(spark, monkeypatch, configure):
    """Return a function that runs an operator, simulating executor loss after each Parquet write.

    The function also checks that the result is unchanged when collected after another loss.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = DataFrameWriter.parquet

    def write_then_simulate_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    def run_operator(operator, *args) -> list:
        result_df = operator(make_corpus(spark, TEXTS), *args)
        rows = collect_sorted_by_id(result_df)
        simulate_executor_loss(spark)
        assert sorted(result_df.collect()) == sorted(rows)
        return rows

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_loss)
    return run_operator


def test_substring_dedup_recovers(through_losses):
    assert through_losses(remove_repeated_windows) == test_substring_dedup.brute_force(
        TEXTS, 13
    )


def test_near_dedup_recovers(through_losses):
    assert through_losses(near_duplicate_groups) == test_near_dedup.brute_force(
        TEXTS, "0.8"
    )


def test_packing_recovers(through_losses):
    pieces = through_losses(pack_documents, tokenizer_path(jobs.PACKING_TOKENIZER))
    assert_round_trip(pieces, dict(enumerate(TEXTS)), 1024)


def test_sharding_recovers(through_losses):
    assignments = [(row.shard, row.slot) for row in through_losses(assign_shards, 4)]
    shards = [shard for shard, _ in assignments]
    assert len(assignments) == len(TEXTS)
    assert assignments == [
        (shard, slot) for shard in range(4) for slot in range(shards.count(shard))
    ]
