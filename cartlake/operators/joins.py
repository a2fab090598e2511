"""Joins between the marketplace's tables.

No table has a broadcast hint, because every table grows. Adaptive query execution broadcasts a
side if its runtime size is small enough, and otherwise splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from cartlake.functions.money import total

# A load's keys are broadcast as a Bloom filter of 64-bit words, each keyed by its word index.
# This many entries take about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
MIN_FILTER_WORDS = 4096

# The false positive rate is about 0.5% at four keys per word, and over 50% at 32.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other.

    This is also the skew-safe way to join an aggregate back to its source rows. With a plain join
    Spark would reuse the aggregate's partitioning, and could then not split a skewed partition.
    """
    renames = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def split_by_bloom_filter(
    df: DataFrame, load: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows whose keys may be in ``load`` and rows whose keys are not.

    The table is not shuffled: a Bloom filter of bounded size is applied map-side. The first result
    includes some false positives, which are the same for every table with such keys. Keys are
    compared null-safely, and ``load`` is read several times.
    """
    n_keys = load.count()
    if n_keys >= MAX_BROADCAST_KEYS * MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    n_words = min(max(n_keys // KEYS_PER_WORD, MIN_FILTER_WORDS), MAX_BROADCAST_KEYS)

    # Cast to the table's key types, because equal numbers of different types hash differently.
    cast_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
    word, mask = _bloom_word_and_mask(xxhash64(*cast_keys), n_words)
    bloom = broadcast(
        load.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_word_and_mask(xxhash64(*keys), n_words)
    might_contain = (word == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its four bit positions."""
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return shiftrightunsigned(key_hash, 24) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def semi_join_on_keys(df: DataFrame, load: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose keys are in ``load``, using null-safe equality.

    The table is prefiltered with :func:`split_by_bloom_filter`, so the shuffle scales with the
    load rather than the table. ``load`` is read several times.
    """
    candidates, _ = split_by_bloom_filter(df, load, keys)
    return join_null_safe(candidates, load.select(*keys).distinct(), keys, "left_semi")


def zero_filled(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with zero in ``columns``, such as counts and sums after an outer join."""
    return df.withColumns({name: zeroifnull(name) for name in columns})


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` to products: the English name, falling back to the original name."""
    english_col = "product_category_name_english"
    return (
        products.join(categories, "product_category_name", "left")
        .withColumn("category", coalesce(english_col, "product_category_name"))
        .drop(english_col)
    )


def with_seller_state(metrics: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add ``seller_state`` to per-seller metrics, which is cheaper than joining it to items."""
    joined = metrics.join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    return joined.select(
        "seller_id", "seller_state", *metrics.drop("seller_id").columns
    )


def join_order_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame | None = None,
    sellers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Build the wide table: items joined to orders and, if given, customers, sellers and products.

    All joins are left joins, so an unmatched key yields nulls and never drops revenue. Customers
    are joined to orders first, because there are fewer orders than items.
    """
    if customers is not None:
        orders = orders.join(customers, "customer_id", "left")
    if sellers is not None:
        items = items.join(sellers, "seller_id", "left")
    if products is not None:
        items = items.join(products, "product_id", "left")
    return items.join(orders, "order_id", "left")


def join_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add item counts and totals to each order, with zeros for orders that have no items.

    Items are aggregated before the join, which avoids fan-out and skew from very large orders.
    """
    totals = items.groupBy("order_id").agg(
        count("*").alias("n_items"),
        count_distinct("product_id").alias("n_products"),
        count_distinct("seller_id").alias("n_sellers"),
        total("price").alias("item_value"),
        total("freight_value").alias("freight"),
    )
    return zero_filled(orders.join(totals, "order_id", "left"), *totals.columns[1:])


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``child`` with no match in ``parent``. Null keys never match."""
    return join_null_safe(
        child, parent.select(*keys).dropna().distinct(), keys, "left_anti"
    )
