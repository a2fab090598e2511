"""URL allowlist and blocklist filtering, using an equi-join on hash prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from cartlake.llm.expressions import ascii_lower, let, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Captures the host (group 1) and path (group 2) of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

# Rule sets up to this size use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 << 20
RULE_OVERHEAD_BYTES = 128


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return the ``key``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches pages on that host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    going to the longer host and then to a blocking rule. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    Each URL is expanded into combinations of host suffix and path prefix, limited to the lengths
    that occur in the rules. These are joined to the rules on the first ``prefix_bytes`` of their
    SHA-256, and each match is verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A port or
    username is treated as part of the host. Rows are deduplicated by key, host and path, including
    rows with a null key. A null rule path is treated as empty; rules without a host or verdict
    are ignored.
    """
    rule_lookup = _normalize_rules(rules)
    rule_stats = rule_lookup.agg(
        collect_set(F.size(_split_host_labels(col("rule_host")))).alias("label_counts"),
        collect_set(F.length("rule_path")).alias("path_lengths"),
        F.sum(octet_length("rule") + RULE_OVERHEAD_BYTES).alias("n_bytes"),
    ).first()
    precedence = struct(
        F.length("rule"),
        F.length("rule_host"),
        col("verdict") == BLOCK,
        "rule",
        "verdict",
    )
    digest = _digest(col("rule_host"), col("rule_path"))
    rule_lookup = rule_lookup.select(
        substring(digest, 1, prefix_bytes).alias("hash_prefix"),
        digest.alias("rule_digest"),
        precedence.alias("precedence"),
    )
    if (rule_stats.n_bytes or 0) <= MAX_BROADCAST_BYTES:
        rule_lookup = broadcast(rule_lookup)

    url = text_or_empty("url")
    parsed = pages.select(
        col(key).alias("page"),
        ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1)).alias("host"),
        regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
    )
    digests = _expression_digests(rule_stats.label_counts, rule_stats.path_lengths)
    exploded = parsed.withColumn("digest", explode_outer(digests))
    exploded = exploded.withColumn("hash_prefix", substring("digest", 1, prefix_bytes))
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    return (
        exploded.join(rule_lookup, "hash_prefix", "left")
        .groupBy("page", "host", "path")
        .agg(F.max(match_precedence).alias("winner"))
        .select(
            col("page").alias(key),
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    return rules.filter((host != "") & col("verdict").isNotNull()).select(
        host.alias("rule_host"),
        path.alias("rule_path"),
        concat(host, path).alias("rule"),
        "verdict",
    )


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return the digest of each combination of a row's host suffixes and path prefixes."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    def hash_with_path_prefixes(host_suffix: Column) -> Column:
        lengths = filter_sizes(path_lengths, F.length("path"))
        return transform(
            lengths, lambda length: _digest(host_suffix, left("path", length))
        )

    def build_digests(labels: Column) -> Column:
        counts = filter_sizes(label_counts, F.size(labels))
        suffixes = transform(counts, lambda n: array_join(F.slice(labels, -n, n), "."))
        return flatten(transform(suffixes, hash_with_path_prefixes))

    return let(_split_host_labels(col("host")), build_digests)


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of a URL's host and path, delimited by ``?``, which neither can contain."""
    return unhex(sha2(concat_ws("?", host, path), 256))
