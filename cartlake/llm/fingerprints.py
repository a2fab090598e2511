"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

The most frequent terms appear in every document and the rarest are mostly noise, so a fingerprint
covers only the *lexicon*: the terms within an inverse document frequency (IDF) range. A fingerprint
is a list of signatures. The first hashes all of the document's lexicon terms. Each of the others
hashes its terms from a random subset of the lexicon, so an edit changes only the signatures that
cover the edited terms.
See Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization" (2004).
"""

import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    call_function,
    col,
    collate,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    flatten,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.functions.columns import ColumnOrName
from cartlake.llm.expressions import let, text_or_empty
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

SEPARATOR = "-"

# Terms are hash-partitioned into lanes. Each lane is sampled at rates of 1/2, 1/4, 1/8, ... so that
# documents of any length have some subsets small enough to stay unchanged under heavy edits.
N_LANES = 8
N_LEVELS = 10
SIGNATURE_BITS = 24

# Documents with fewer lexicon terms than this fall back to using all their terms.
MIN_TERMS = 5

# Lexicons up to this size (about 25 MB) are broadcast to every task. Larger ones are joined.
MAX_BROADCAST_TERMS = 2_000_000
TERMS_PER_BUCKET = 4


@dataclass(frozen=True)
class Lexicon:
    """The 64-bit ``term`` hashes within the IDF range, and their count."""

    terms: DataFrame
    n_terms: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(document count / document frequency)``. Terms are lowercased runs of letters and
    digits. Every row counts as a document, including duplicates and rows with null text. Lexicon
    size is bounded regardless of corpus size: at most ``exp(max_idf)`` times the average number of
    terms per document.
    """
    n_docs = docs.count()
    in_idf_range = col("count").between(
        n_docs / math.exp(max_idf), n_docs / math.exp(min_idf)
    )
    terms = docs.select(explode_outer(_hash_terms(text_or_empty())).alias("term"))
    terms = materialize(
        terms.groupBy("term").agg(count("term").alias("count")).filter(in_idf_range)
    )
    terms = terms.filter(col("term").isNotNull()).select("term")
    return Lexicon(terms, terms.count())


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    name: str = "fingerprint",
    max_shared_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add or replace column ``name`` with the fingerprint of column ``text``.

    Texts with the same lexicon terms get the same fingerprint, regardless of term order, case or
    frequency. Texts with very few lexicon terms fall back to all their terms so that they do not
    all collide. Null and empty texts both get the fingerprint of the empty term set.

    A lexicon of up to ``max_shared_terms`` terms is looked up map-side without a shuffle. A larger
    one is joined to the terms of the distinct texts, with the same result.
    """
    terms = _hash_terms(text_or_empty(text))
    temp_col = f"helper_{uuid4().hex}"
    if lexicon.n_terms <= max_shared_terms:
        n_buckets = lexicon.n_terms // TERMS_PER_BUCKET + 1

        def in_lexicon(term: Column) -> Column:
            return array_contains(
                get(temp_col, pmod(term, n_buckets).cast("int")), term
            )

        fingerprint = let(
            terms,
            lambda hashes: _compute_fingerprint(hashes, F.filter(hashes, in_lexicon)),
        )
        with_lookup = df.withColumn(
            temp_col, _build_hash_table(lexicon, n_buckets).scalar()
        )
        return with_lookup.withColumn(name, fingerprint).drop(temp_col)

    digest = sha2(text_or_empty(text), 256)
    join_key = f"digest_{uuid4().hex}"
    doc_terms = df.select(digest.alias(join_key), terms.alias("terms"))
    doc_terms = doc_terms.select(
        join_key, explode_outer("terms").alias("term")
    ).distinct()
    lexicon_terms = join_null_safe(doc_terms, lexicon.terms, ["term"], "left_semi")
    lexicon_terms = lexicon_terms.groupBy(join_key).agg(
        collect_list("term").alias(temp_col)
    )
    joined = join_null_safe(
        df.withColumn(join_key, digest), lexicon_terms, [join_key], "left"
    )
    return joined.withColumn(name, _compute_fingerprint(terms, col(temp_col))).drop(
        temp_col, join_key
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return when((left_sig != "") | (right_sig != ""), left_sig == right_sig)

    matches = zip_with(
        split(left, SEPARATOR), split(right, SEPARATOR), compare_signatures
    )
    return let(
        array_compact(matches),
        lambda flags: size(array_remove(flags, False)) / size(flags),
    )


def _hash_terms(text: Column) -> Column:
    """Tokenize the text and return its distinct term hashes."""
    # Use an explicit collation because plain lower() depends on the JVM locale.
    lowercased = lower(collate(text, "UNICODE")).cast("string")
    words = regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _build_hash_table(lexicon: Lexicon, n_buckets: int) -> DataFrame:
    """Return one row holding an array of term buckets, indexed by ``pmod(term, n_buckets)``."""
    terms = lexicon.terms.select(pmod("term", n_buckets).alias("id"), "term")
    bucket_ids = lexicon.terms.sparkSession.range(n_buckets)
    buckets = terms.unionByName(bucket_ids, allowMissingColumns=True).groupBy("id")
    buckets = buckets.agg(collect_list("term").alias("terms"))
    return buckets.agg(sort_array(collect_list(struct("id", "terms")))["terms"])


def _compute_fingerprint(all_terms: Column, lexicon_terms: Column) -> Column:
    """Build a fingerprint from uniform hashes: low bits select the lane, high bits the subset."""

    def hash_subset(terms: Column) -> Column:
        short_hash = shiftrightunsigned(xxhash64(terms), 64 - SIGNATURE_BITS)
        return when(size(terms) > 0, F.hex(short_hash)).otherwise("")

    def build_lane_signatures(terms: Column) -> Column:
        def select_subset(shift: Column) -> Column:
            return F.filter(
                terms, lambda t: call_function("shiftrightunsigned", t, shift) == 1
            )

        shifts = lit([64 - level for level in range(1, N_LEVELS + 1)])
        return transform(transform(shifts, select_subset), hash_subset)

    def build_signatures(terms: Column) -> Column:
        lanes = transform(
            lit(list(range(N_LANES))),
            lambda lane: F.filter(
                terms, lambda term: term.bitwiseAND(N_LANES - 1) == lane
            ),
        )
        subset_signatures = flatten(transform(lanes, build_lane_signatures))
        return concat_ws(SEPARATOR, F.hex(xxhash64(terms)), subset_signatures)

    selected = let(
        lexicon_terms, lambda t: when(size(t) >= MIN_TERMS, t).otherwise(all_terms)
    )
    return let(sort_array(selected), build_signatures)
