"""Detect and redact credentials using regex patterns and sliding-window Shannon entropy.

All logic is expressed per row with built-in Spark functions, so no shuffle is needed.
"""

import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.functions.columns import ColumnOrName
from cartlake.llm.expressions import let, prefix_scan, text_or_empty

SPANS_SCHEMA = "array<struct<start:int, rank:int, end:int, kind:string>>"


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule for a known secret format.

    The secret is capture ``group``, which must end the match and have at least ``min_length``
    characters. The reported span covers that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flags a run of ``alphabet`` characters if any ``window`` reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        """Regex matching maximal runs of at least ``window`` alphabet characters."""
        char_regex = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_regex}){char_regex}{{{self.window},}}+"


# Password or token assignments, AWS access key ids, and long hexadecimal keys.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# A random 20-character window has about 4.0 bits of entropy per character in Base64, 3.4 in hex.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
)

# Common false positives for entropy detection.
ALLOW_LIST = (
    r"^[^A-Z0-9]+$|^[^a-z0-9]+$",  # all-lowercase or all-uppercase words
    r"^[^A-Za-z]+$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|v?[0-9]++(?![A-Za-z])|[+/_-])++$",  # identifiers and paths
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class DetectorConfig:
    """Secret detection rules. The allow list applies to entropy findings, not pattern matches."""

    patterns: Sequence[SecretPattern] = PATTERNS
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def scan_secrets(
    docs: DataFrame, detectors: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` found by :func:`secret_spans`.

    Every input row yields one output row, even with a duplicate or null ``doc_id``.
    """
    return docs.select("doc_id", secret_spans("text", detectors).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    detectors: DetectorConfig = DetectorConfig(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping or adjacent secrets are replaced by a single marker. Null text and text without
    secrets are left unchanged.
    """

    def redact(spans: Column) -> Column:
        redacted_text = _replace_spans(make_valid_utf8("text"), spans, marker)
        return when(size(spans) > 0, redacted_text).otherwise(col("text"))

    return docs.withColumn("text", let(secret_spans("text", detectors), redact))


def secret_spans(
    text: ColumnOrName, detectors: DetectorConfig = DetectorConfig()
) -> Column:
    """Return an array with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code points with an exclusive end. Matches of one kind are leftmost and
    non-overlapping, but different kinds may overlap. Spans are sorted by start, then by detector
    order. Null or empty text yields an empty array.
    """

    def find_spans(utf8_text: Column) -> Column:
        pattern_spans = [
            _pattern_spans(utf8_text, rule, rank)
            for rank, rule in enumerate(detectors.patterns)
        ]
        entropy_spans = [
            _entropy_spans(utf8_text, rule, rank, detectors.allow_list)
            for rank, rule in enumerate(detectors.character_classes, len(pattern_spans))
        ]
        return sort_array(
            concat(array().cast(SPANS_SCHEMA), *pattern_spans, *entropy_spans)
        )

    return transform(
        let(make_valid_utf8(text_or_empty(text)), find_spans),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy of ``text``, in bits per character.

    The text must contain only ``alphabet`` characters. The result is null if it is shorter than
    ``window``.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``count * log2(count)`` over its characters. Each step changes two counts, so only two terms
    need updating.
    """

    def mass_increment(count: Column) -> Column:
        return (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        decrement = when(
            outgoing >= 0, mass_increment(get(counts, outgoing) - 1)
        ).otherwise(0)
        delta = when(incoming == outgoing, 0).otherwise(
            mass_increment(get(counts, incoming)) - decrement
        )
        new_counts = transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return let(
            state["mass"] + delta,
            lambda mass: struct(
                new_counts.alias("counts"),
                mass.alias("mass"),
                when(step["is_full"], least(state["least"], mass)).alias("least"),
            ),
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    codes = transform(split(text, ""), lambda char: position(char, lit(alphabet)) - 1)
    initial = struct(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None))
    initial = initial.cast("struct<counts:array<int>, mass:double, least:double>")
    return (
        log2(lit(window))
        - aggregate(let(codes, build_steps), initial, slide_window)["least"] / window
    )


def _pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def extract_secret(match: Column) -> Column:
        match_text = match["text"]
        return (
            regexp_extract(match_text, pattern.regex, pattern.group)
            if pattern.group
            else match_text
        )

    def meets_min_length(match: Column) -> Column:
        return F.length(extract_secret(match)) >= pattern.min_length

    def to_span(match: Column) -> Column:
        span_text = match["text"] if pattern.whole_match else extract_secret(match)
        return _build_span(span_text, match["end"], pattern.kind, rank)

    return transform(
        F.filter(_find_matches(text, pattern.regex), meets_min_length), to_span
    )


def _entropy_spans(
    text: Column, rule: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def is_secret(match: Column) -> Column:
        entropy = peak_entropy(match["text"], rule.alphabet, rule.window)
        return when(match["text"].rlike(allow_regex), False).otherwise(
            entropy >= rule.min_bits - 1e-9
        )

    secrets = F.filter(_find_matches(text, rule.regex), is_secret)
    return transform(
        secrets, lambda match: _build_span(match["text"], match["end"], rule.kind, rank)
    )


def _build_span(secret: Column, end: Column, kind: str, rank: int) -> Column:
    start = (end - F.length(secret)).alias("start")
    return struct(
        start, lit(rank).alias("rank"), end.alias("end"), lit(kind).alias("kind")
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``text`` and ``end`` offset, a prefix sum of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = when(size(matches) > 0, prefix_scan(lengths, operator.add)).otherwise(
            array()
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(regex), 0), add_end_offsets)


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace the sorted spans by joining the text segments outside them with ``marker``.

    Segments are sliced from UTF-32, whose fixed width allows constant-time indexing.
    """

    def extract_segments(utf32_bytes: Column) -> Column:
        starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
        ends = array_append(spans["start"], F.length(text))
        gaps = zip_with(
            starts, ends, lambda a, b: struct(a.alias("at"), (b - a).alias("size"))
        )
        gaps = F.filter(
            gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == size(spans))
        )
        return transform(
            gaps, lambda gap: _decode_utf32_slice(utf32_bytes, gap["at"], gap["size"])
        )

    return array_join(let(encode(text, "UTF-32"), extract_segments), marker)


def _decode_utf32_slice(utf32_bytes: Column, start: Column, length: Column) -> Column:
    """Decode a UTF-32 slice, prepending a BOM so the decoder does not strip one from the text."""
    bom = lit(bytes.fromhex("0000FEFF"))
    return decode(
        concat(bom, substring(utf32_bytes, 4 * start + 1, 4 * length)), "UTF-32"
    )
