"""Near-duplicate detection using SetSketch LSH banding with exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives with an identical band of registers share an LSH *bucket*.
3. Each is assigned to one *tile*, a task of bounded size, along with the most central document in
   its buckets. A tile estimates and verifies similarities and emits only the edges needed to
   connect its components. This resolves a near-duplicate cluster of any size in linear time.
4. Buckets that still span multiple components are resolved exactly. Prefix filtering prunes most
   of their documents, and the rest are compared with their remaining candidates.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from cartlake.llm.arrays import (
    to_list_array,
    to_binary_array,
    distinct,
    gram_hashes,
    lengths_to_offsets,
    expand_ranges,
)
from cartlake.llm.set_sketch import (
    REGISTER_DTYPE,
    Comparison,
    required_band_count,
    compute_sketches,
)
from cartlake.llm.tasks import encode_texts, map_text_batches
from cartlake.llm.words import WHITESPACE, Words, build_word_translation
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

WORD_TRANSLATION = build_word_translation(WHITESPACE, lower_case=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and tile sizes for near-duplicate detection.

    The band count is derived from ``miss_chance``: the false negative rate of banding, or of the
    similarity estimate, for a pair exactly at ``threshold``. The rate drops sharply for more
    similar pairs. A tile holds about ``tile_documents`` documents, or fewer if their total shingle
    count exceeds ``tile_shingles``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 5
    miss_chance: float = 1e-6
    tile_documents: int = 128
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def n_bands(self) -> int:
        """The number of LSH bands, and therefore of buckets per document."""
        return required_band_count(
            self.threshold, self.band_registers, self.miss_chance
        )

    def reached(
        self, count: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``count / total`` meets the threshold, using exact integer arithmetic."""
        fraction = Fraction(self.threshold).limit_denominator(10**6)
        return count * fraction.denominator >= total * fraction.numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, as 64-bit
    hashes; a shorter text is one shingle. Words are split on ASCII whitespace, with A-Z lowercased.
    Two documents share an edge if their Jaccard similarity meets the threshold. ``component_id``
    is the smallest ID in the connected component, and the document with that ID is kept.

    Null or blank texts have no shingles and match nothing. Duplicate rows all get the same result.
    Rows with a null ID have no component and are kept.
    """
    texts = encode_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity))
    first = F.min(struct("doc_id", "n_shingles", "registers")).alias("first")
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        eligible.groupBy("digest").agg(first).select("digest", "first.*")
    )
    components = _find_duplicate_components(texts, representatives, similarity)

    nodes = representatives.select("digest", col("doc_id").alias("node"))
    groups = nodes.join(components, "node", "left")
    members = join_null_safe(sketches.drop("registers"), groups, ["digest"], "left")
    component = when(col("doc_id").isNotNull(), coalesce("component", "node", "doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each group, preserving all columns.

    Rows with the same ID and text are also deduplicated, keeping an arbitrary one. Rows with a
    null ID are always kept.
    """
    groups = near_duplicate_groups(docs, similarity).filter(col("doc_id").isNotNull())
    stats = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(stats.filter("NOT kept OR n > 1").drop("n"))
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    retained_ids = duplicate_ids.filter("kept")
    if retained_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(
        retained_ids, docs["doc_id"] == retained_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _find_duplicate_components(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node``, a representative with a candidate match."""
    memberships = materialize(_find_candidate_buckets(representatives, similarity))
    anchors = materialize(_select_anchors(memberships))
    candidates = texts.join(anchors.select("doc_id"), "doc_id", "left_semi").distinct()
    sets = materialize(
        _compute_sketches(candidates, similarity, with_sets=True).drop("digest")
    )

    tiled_docs = _assign_tiles(anchors, ["anchor"], similarity)
    assignments = tiled_docs.select(
        "tile", explode(array("doc_id", "anchor")).alias("doc_id")
    )
    singletons = assignments.distinct().withColumns(
        {"component": "doc_id", "side": lit(0)}
    )
    components = connected_components(_links(singletons, sets, similarity)).toDF(
        "doc_id", "component"
    )

    labelled = anchors.join(components, "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    unresolved = _filter_cross_component_keys(
        memberships["doc_id", "bucket"].join(labelled, "doc_id"), "bucket"
    )
    unresolved_docs = materialize(unresolved.select(labelled.columns).distinct())
    assignments = _plan_remaining_comparisons(unresolved_docs, sets, similarity)
    merged = connected_components(_links(assignments, sets, similarity)).toDF(
        "component", "merged"
    )
    relabelled = join_null_safe(labelled, merged, ["component"], "left")
    component = coalesce("merged", "component").alias("component")
    return relabelled.select(col("doc_id").alias("node"), component).distinct()


def _find_candidate_buckets(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document and non-singleton ``bucket``, with the document's ``centrality``.

    Centrality is the total size of those buckets. The source of many near-duplicates appears in
    more of their buckets than any one duplicate does.
    """
    width = similarity.band_registers * REGISTER_DTYPE.itemsize
    bands = [
        xxhash64(lit(band), substring("registers", band * width + 1, width))
        for band in range(similarity.n_bands)
    ]
    bucketed = representatives.select(
        "doc_id", "n_shingles", explode(array(bands)).alias("bucket")
    )
    sizes = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return (
        join_null_safe(bucketed, sizes, ["bucket"])
        .withColumn("centrality", centrality)
        .drop("size")
    )


def _select_anchors(memberships: DataFrame) -> DataFrame:
    """Select each document's ``anchor``: the most central document across its buckets."""
    most_central = F.max(struct("centrality", "doc_id")).alias("leader")
    return (
        join_null_safe(
            memberships, memberships.groupBy("bucket").agg(most_central), ["bucket"]
        )
        .groupBy("doc_id", "n_shingles", "centrality")
        .agg(F.max("leader")["doc_id"].alias("anchor"))
    )


def _assign_tiles(
    documents: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into tiles, scaling the tile count with the group's size."""
    n_tiles = greatest(
        F.count("*") / similarity.tile_documents,
        F.sum("n_shingles") / similarity.tile_shingles,
    )
    with_counts = join_null_safe(
        documents, documents.groupBy(*keys).agg(ceil(n_tiles).alias("n")), keys
    )
    return with_counts.withColumn(
        "tile", xxhash64(*keys, pmod(xxhash64("doc_id"), "n"))
    )


def _plan_remaining_comparisons(
    unresolved_docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tile assignments that co-locate every pair that could still merge two components.

    An *outlier* (``is_stray``) is outside the main component of the documents sharing a prefix
    shingle. Each pair of tiles forms one task, which receives only outliers and the documents they
    must be compared with.
    """
    members = _select_prefix_shingles(unresolved_docs, sets, similarity)
    main_component = max_by("component", struct("centrality", "doc_id")).alias("main")
    main_components = (
        members.groupBy("shingle")
        .agg(main_component, _has_multiple_components())
        .filter("is_mixed")
    )
    members = join_null_safe(members, main_components, ["shingle"])
    members = materialize(
        members.withColumn("is_stray", col("component") != col("main"))
    )

    # Put outliers in separate tiles so that other documents are compared against only a few tiles.
    docs = members.groupBy("doc_id", "anchor", "n_shingles").agg(
        bool_or("is_stray").alias("any")
    )
    members = members.join(
        _assign_tiles(docs, ["anchor", "any"], similarity)["doc_id", "tile"], "doc_id"
    )
    outliers = members.filter("is_stray")

    def assign_tile_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        right_tiles = right.select("shingle", col("tile").alias("other")).distinct()
        return join_null_safe(left, right_tiles, ["shingle"]).select(
            xxhash64(least("tile", "other"), greatest("tile", "other")).alias("tile"),
            "doc_id",
            "component",
            (col("tile") > col("other")).cast("int").alias("side"),
        )

    return (
        assign_tile_pairs(outliers, members)
        .union(assign_tile_pairs(members, outliers))
        .distinct()
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple components, and add the key's ``frequency``."""
    key_stats = df.groupBy(key).agg(
        _has_multiple_components(), F.count("*").alias("frequency")
    )
    return join_null_safe(df, key_stats.filter("is_mixed").drop("is_mixed"), [key])


def _select_prefix_shingles(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest shared with a near-duplicate.

    Two documents share at most their rarest common shingle and those ranked as more frequent
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Shared
    boilerplate, or a common source from which all documents have diverged too far, therefore
    produces no candidate pairs.
    """
    shingles = sets.join(docs.select("doc_id", "component"), "doc_id").select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    size = col("n_shingles")
    max_overlap = col("most_shared")
    prefixes = materialize(
        _filter_cross_component_keys(shingles, "shingle")
        .withColumn("most_shared", row_number().over(frequency_window).cast("long"))
        .filter(similarity.reached(max_overlap, size))
        .select("doc_id", "shingle", "most_shared")
        .join(docs, "doc_id")
    )
    min_sizes = prefixes.groupBy("shingle").agg(F.min(size).alias("smallest"))
    can_meet_threshold = similarity.reached(
        max_overlap, size + col("smallest") - max_overlap
    )
    return join_null_safe(prefixes, min_sizes, ["shingle"]).filter(can_meet_threshold)


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool = False
) -> DataFrame:
    """Compute each shingle set's size, ``digest``, ``registers`` and optionally ``shingles``."""
    n_registers = similarity.n_bands * similarity.band_registers

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        registers = compute_sketches(shingles, sizes, n_registers)
        row_offsets = np.arange(len(sets) + 1) * registers.strides[0]
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(
                [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
            ),
            "registers": to_binary_array(registers, row_offsets).cast(pa.binary()),
        }
        if with_sets:
            columns["shingles"] = to_list_array(
                shingles.view(np.int64), lengths_to_offsets(sizes)
            )
        return columns

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return map_text_batches(
        texts, sketch_batch, f"{schema}, shingles array<long>" if with_sets else schema
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.split(texts, WORD_TRANSLATION)
    hashes = words.hashes()
    shingles = gram_hashes(hashes, shingle_words)
    return [
        (
            distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else gram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.firsts.tolist())
    ]


def _links(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between components, given the tile assignments in ``seats``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        before = tile["component"].to_numpy()
        after = _merge_tile_components(tile.combine_chunks(), similarity)
        return pa.table({"a": before[before != after], "b": after[before != after]})

    tiled_sets = join_null_safe(seats, sets, ["doc_id"]).drop("doc_id")
    return tiled_sets.groupBy("tile").applyInArrow(find_edges, "a long, b long")


def _merge_tile_components(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return each row's component after merging the near-duplicates within a tile.

    Two documents are compared only while they are in different components, and only across sides
    if the tile has two. Pairs are filtered by set size, a shared LSH band and a likelihood test on
    their registers, then verified by exact Jaccard similarity.
    """
    components = tile["component"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE)
    bands = gram_hashes(registers.astype(np.uint64), similarity.band_registers)
    bands = bands[:: similarity.band_registers].reshape(len(tile), -1)
    registers = registers.reshape(len(tile), -1)
    shingle_ids = (
        tile["shingles"].chunk(0).flatten().dictionary_encode().indices.to_numpy()
    )
    in_row = np.zeros(len(shingle_ids), bool)

    for row, size in enumerate(sizes[:-1]):
        is_candidate = (components != components[row]) & (
            (sides != sides[row]) | ~sides.any()
        )
        is_candidate &= similarity.reached(
            np.minimum(sizes, size), np.maximum(sizes, size)
        )
        candidates = row + 1 + np.flatnonzero(is_candidate[row + 1 :])
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not candidates.size:
            continue
        comparison = Comparison.of(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            comparison.may_reach(similarity.threshold, similarity.miss_chance)
        ]

        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[
            shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.reached(overlap, size + sizes[candidates] - overlap)
        ]
        to_merge = components[np.append(matches, row)]
        components[(components[:, None] == to_merge).any(axis=1)] = to_merge.min()
    return components
