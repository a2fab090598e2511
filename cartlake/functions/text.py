"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collate,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    trim,
    when,
    zip_with,
)

from cartlake.functions.columns import ColumnOrName

# Accented Latin letters and their ASCII replacements, matched by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalized(text: ColumnOrName) -> Column:
    """Lowercase, strip accents, collapse whitespace and trim; return null for an empty result."""
    # A plain lower() uses the JVM locale, and the Turkish locale maps "I" to a dotless i.
    lowercased = lower(collate(text, "UNICODE")).cast("string")
    without_combining_marks = regexp_replace(lowercased, r"[\x{0300}-\x{036F}]+", "")
    is_ascii = length(text) == octet_length(text)
    unaccented = when(is_ascii, lowercased).otherwise(
        translate(without_combining_marks, ACCENTED, UNACCENTED)
    )
    return trim_to_null(regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))


def extract_words(text: ColumnOrName) -> Column:
    """Normalize text and extract its alphabetic tokens in order; return an empty array for null."""
    return regexp_extract_all(coalesce(normalized(text), lit("")), lit("[a-z]+"), 0)


def terms(tokens: ColumnOrName) -> Column:
    """Return the distinct unigrams and bigrams of a token array."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    bigrams = zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda first, second: concat_ws(" ", first, second),
    )
    return array_union(tokens, bigrams)
