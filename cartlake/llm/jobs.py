"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Each job reports on every input row. Texts and lists are replaced with digests to keep the output
small and comparable across runs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.fingerprints import build_lexicon, with_fingerprint
from cartlake.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from cartlake.llm.packing import pack_documents
from cartlake.llm.quality import QualityModel, score_quality, train_quality_model
from cartlake.llm.secret_scan import PATTERNS, DetectorConfig, scan_secrets
from cartlake.llm.sharding import assign_shards
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.tokenizer_files import tokenizer_path
from cartlake.llm.url_filter import ALLOW, BLOCK, classify_urls
from cartlake.session import apply_job_settings

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
MIN_QUALITY = 0.3
N_FOLDS = 5

# Each Arrow batch (64 MB by default) is held in memory by both the JVM and the Python worker.
# Buffers grow by doubling, so keep the limit just under 8 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "7500k"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Also applies the job settings, since every job calls this first."""
    apply_job_settings(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the model's context length."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in earlier ones and hash the remaining text."""
    cleaned = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl policy and report the matching rule."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, plus all spans.

    Pattern spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    detectors = DetectorConfig(
        [replace(pattern, whole_match=True) for pattern in PATTERNS]
    )
    return scan_secrets(read_table(spark, data_dir, "documents"), detectors).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards balanced by byte size.

    Adding a shard would move every shard boundary, so ``grown_shard`` is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    model = fit_quality_model(spark, data_dir)
    return score_quality(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, min_share=0.05).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using a lexicon built from the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprint(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS).drop("token_ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
