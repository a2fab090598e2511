"""Exact basket co-occurrence counts without enumerating every pair in a basket.

The input is always *memberships*: distinct rows of ``basket`` and ``member``. A self-join is
quadratic in basket size, so one huge basket would dominate the job. Candidate pairs are therefore
generated with each member's largest baskets excluded, and the excluded baskets are then looked up
by key for only those pairs. This is prefix filtering, as in Chaudhuri, Ganti and
Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.columns import all_not_null
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

# Baskets with more members than this are split into tiles to spread the self-join across tasks.
TILE_SIZE = 256


def get_memberships(df: DataFrame, basket: str, member: str) -> DataFrame:
    """Return the distinct non-null pairs of two columns, as ``basket`` and ``member``."""
    non_null = df.filter(all_not_null(basket, member))
    return non_null.select(basket, member).distinct().toDF("basket", "member")


def filter_multi_member_baskets(
    memberships: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep memberships of baskets with at least two members, adding the basket ``size``."""
    basket_keys = [*group_cols, "basket"]
    sizes = (
        memberships.groupBy(*basket_keys)
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return materialize(join_null_safe(memberships, sizes, basket_keys))


def find_frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``a < b`` that share at least ``min_support`` baskets, with ``n_baskets``."""
    return _filter_by_min_support(
        _find_candidate_pair_baskets(memberships, min_support, []), min_support
    )


def find_frequent_itemsets(
    memberships: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find itemsets of two to ``max_size`` members that occur in at least ``min_support`` baskets.

    Returns the sorted ``members`` and their ``n_baskets``. A larger itemset is found as a frequent
    pair within the baskets that contain its prefix, so only frequent itemsets are extended.
    """
    levels, prefix = [], []
    for size in range(2, max_size + 1):
        pair_baskets = materialize(
            _find_candidate_pair_baskets(memberships, min_support, prefix)
        )
        frequent_pairs = _filter_by_min_support(pair_baskets, min_support)
        levels.append(
            frequent_pairs.select(
                array(*prefix, "a", "b").alias("members"), "n_baskets"
            )
        )
        memberships = join_null_safe(
            pair_baskets, frequent_pairs, [*prefix, "a", "b"], "left_semi"
        )
        prefix = [*prefix, f"member_{size - 1}"]
        memberships = memberships.withColumnsRenamed({"a": prefix[-1], "b": "member"})
    return union_all(levels)


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the distinct other members that share a basket with each member, as ``n_neighbours``.

    ``memberships`` is the result of :func:`filter_multi_member_baskets`. A member's largest basket
    is counted from its size, and only neighbours outside it are enumerated. Members with an
    identical set of large baskets share a single enumeration of those baskets.
    """
    largest = memberships.groupBy("member").agg(
        F.max(struct("size", "basket")).alias("largest")
    )
    other_baskets = materialize(
        join_null_safe(memberships, largest, ["member"])
        .filter("basket != largest.basket")
        .withColumnRenamed("member", "host")
    )
    large_baskets = other_baskets.filter(col("size") > TILE_SIZE)
    representatives = _find_representative_hosts(large_baskets)
    rep_baskets = large_baskets.join(
        representatives.filter("host = leader"), "host", "left_semi"
    )
    large_basket_pairs = materialize(
        _find_neighbours_outside_largest_basket(rep_baskets, memberships).toDF(
            "leader", "member"
        )
    )
    small_basket_only_pairs = (
        _find_neighbours_outside_largest_basket(
            other_baskets.filter(col("size") <= TILE_SIZE), memberships
        )
        .join(representatives, "host", "left")
        .join(large_basket_pairs, ["leader", "member"], "left_anti")
    )
    large_pair_counts = join_null_safe(
        representatives, large_basket_pairs.groupBy("leader").count(), ["leader"]
    )
    counts = (
        largest.select("member", (col("largest.size") - 1).alias("n"))
        .union(large_pair_counts.select("host", "count"))
        .union(small_basket_only_pairs.select("host", lit(1)))
    )
    return counts.groupBy("member").agg(F.sum("n").alias("n_neighbours"))


def _find_representative_hosts(hosts: DataFrame) -> DataFrame:
    """Map each ``host`` to the smallest host with the same baskets, using a 128-bit fingerprint."""
    hashes = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
    fingerprints = hosts.groupBy("host", "largest").agg(
        struct(*hashes).alias("fingerprint")
    )
    group_keys = ["largest", "fingerprint"]
    representatives = fingerprints.groupBy(*group_keys).agg(
        F.min("host").alias("leader")
    )
    return materialize(
        join_null_safe(fingerprints, representatives, group_keys).select(
            "host", "leader"
        )
    )


def _find_neighbours_outside_largest_basket(
    hosts: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each host's neighbours in the given baskets, excluding members of its largest basket."""
    neighbours = (
        _join_within_baskets(hosts, memberships, [])
        .select("host", "largest.basket", "member")
        .distinct()
    )
    return neighbours.join(memberships, ["basket", "member"], "left_anti").select(
        "host", "member"
    )


def _find_candidate_pair_baskets(
    memberships: DataFrame, min_support: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return every shared ``basket`` of each pair ``a < b`` that could reach ``min_support``.

    A frequent pair's smallest shared basket cannot be among either member's ``min_support - 1``
    largest, so excluding those from candidate generation loses no frequent pair.
    """
    with_sizes = filter_multi_member_baskets(memberships, group_cols)
    member_keys = [*group_cols, "member"]
    size_window = Window.partitionBy(*member_keys).orderBy(desc("size"), "basket")
    excluded = (
        with_sizes.withColumn("place", row_number().over(size_window))
        .filter(col("place") <= min_support)
        .groupBy(*member_keys)
        .agg(
            collect_list(when(col("place") < min_support, col("basket"))).alias("aside")
        )
    )
    remaining = join_null_safe(with_sizes, excluded, member_keys).filter(
        ~array_contains("aside", col("basket"))
    )
    pairs = _join_within_baskets(
        remaining.withColumnsRenamed({"member": "a", "aside": "aside_a"}),
        remaining.withColumnRenamed("aside", "aside_b"),
        group_cols,
    ).withColumnRenamed("member", "b")
    pairs = materialize(pairs.filter("a < b"))

    pair_keys = [*group_cols, "a", "b"]
    excluded_basket = explode(array_union("aside_a", "aside_b")).alias("basket")
    lookups = pairs.select(*pair_keys, excluded_basket).distinct()
    for side in ("a", "b"):
        side_memberships = with_sizes.withColumnRenamed("member", side)
        lookups = lookups.join(
            side_memberships, [*group_cols, "basket", side], "left_semi"
        )
    return pairs.select(*pair_keys, "basket").unionByName(lookups)


def _join_within_baskets(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join on basket, salting the right side into tiles and replicating the left side to each."""
    n_tiles = ceil(col("size") / TILE_SIZE)
    replicated_left = left.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    salted_right = right.withColumn("tile", pmod(xxhash64("member"), n_tiles))
    return replicated_left.join(salted_right, [*group_cols, "basket", "tile"]).drop(
        "size", "tile"
    )


def _filter_by_min_support(pair_baskets: DataFrame, min_support: int) -> DataFrame:
    counts = pair_baskets.groupBy(*pair_baskets.drop("basket").columns).agg(
        count("*").alias("n_baskets")
    )
    return counts.filter(col("n_baskets") >= min_support)
