"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren sto tha ver ing ü ção".split()

# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMN_NAMES = """
    n_bytes n_tokens n_words n_removed kept_text cut start end length bucket digest registers
    n_shingles component component_id kept node tile host path rule verdict page hash_prefix
    secrets size shard slot range row score target order text_hash hit item_ids contaminated term
    terms count fingerprint rank group position offset token_ids sequence_id
""".split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random words. Different seeds rarely produce the same word trigram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


# Nulls, blanks, unusual characters, a very long text, a very long word, and duplicate texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "﻿ two words \u0085 \x00 \x1c İß ΣΑΣ é 中文 😀\n",
    "it's <|endoftext|> we'll  \n\n see 1234",
    generate_text(60_000, seed=1),
    "x" * 50_001,
    "again " * 3000,
    generate_text(40, seed=2),
    generate_text(40, seed=2),
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus DataFrame with sequential document IDs starting at 0."""
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build an (ID, text) corpus in a few partitions, with extra columns to test name conflicts."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the ID in the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0] or 0))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
