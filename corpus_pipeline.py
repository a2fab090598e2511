"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty, and every stage accepts an empty table. The near-deduplication stage
keeps one row from each set of rows with the same ID and text; the other stages process such
duplicates identically.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cartlake.llm import jobs
from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from cartlake.llm.packing import pack_documents
from cartlake.llm.quality import drop_low_quality
from cartlake.llm.secret_scan import redact_secrets
from cartlake.llm.tokenizer_files import tokenizer_path
from cartlake.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(
        docs, jobs.fit_quality_model(spark, sf_dir), jobs.MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the modified documents."""
    original_text_col = f"text_{uuid4().hex}"
    redacted_df = redact_secrets(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a training sequence and offset."""
    return pack_documents(
        docs, tokenizer_path(jobs.PACKING_TOKENIZER), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
