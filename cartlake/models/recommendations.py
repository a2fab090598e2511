"""Next-product recommendations for each buyer."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from cartlake.functions.delivery import PURCHASED_AT
from cartlake.functions.times import TimestampLike, timestamp_literal
from cartlake.models.training import TRAIN_UNTIL
from cartlake.operators import ordered
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe
from cartlake.reports.buyers import BUYER_KEY, buyer_orders
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, Tables
from cartlake.sources.zones import Lake, publish_delivery

# Smoothing term added to a product's buyer count, so that 2 of 2 scores lower than 20 of 30.
SHRINKAGE = 5

# Number of products per page of a candidate list.
PAGE_SIZE = 8

# Each page fans out to one row per product, so size tasks by page count rather than input size.
PAGES_PER_TASK = 50_000

# Skew thresholds: pages with more buyers, and buyers with more products, are salted across tasks.
READERS_PER_LANE = 5_000
OWNED_PER_SHARE = 100


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return each buyer's ``top`` unpurchased products as ``buyer``, ``position`` and ``product``.

    ``purchases`` has one row per ``buyer`` and ``product``, with ``first_bought`` as the sort key.
    This is a first-order Markov model: a product's affinity to a source product is the fraction
    of the source's buyers who bought it directly before or after. Candidates are ranked by their
    highest affinity to any of the buyer's purchases, with popularity as tiebreaker and fallback.

    Every product has a sorted candidate list. For a buyer with *n* purchased products, the best
    new ones are within the first *n* + ``top`` entries of each list, so truncating there is exact.
    """
    candidate_lists = _build_candidate_lists(purchases)
    last_pages = candidate_lists.groupBy("source").agg(F.max("page").alias("last_page"))
    purchase_counts = purchases.groupBy("buyer").agg(count("*").alias("n_owned"))
    history = join_null_safe(
        purchases.withColumnRenamed("product", "source"), purchase_counts, ["buyer"]
    )
    max_page = least("last_page", _page_index(col("n_owned") + top - 1))
    pages = join_null_safe(
        union_all([history, purchase_counts]), last_pages, ["source"]
    ).select(
        "buyer", "n_owned", "source", explode(sequence(lit(0), max_page)).alias("page")
    )
    pages = materialize(pages)
    n_cores = purchases.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, ceil(pages.count() / PAGES_PER_TASK))

    purchased = history.select("buyer", "n_owned", col("source").alias("product"))
    candidates = union_all(
        [
            _join_candidate_pages(pages, candidate_lists, n_partitions),
            purchased.withColumn("bought", lit(True)),
        ]
    )
    salt = pmod(xxhash64("product"), F.ceil(col("n_owned") / OWNED_PER_SHARE))
    unpurchased = (
        candidates.withColumn("share", salt)
        .repartition(n_partitions, "buyer", "share")
        .groupBy("buyer", "share", "product")
        .agg(*(F.max(name).alias(name) for name in ("affinity", "n_buyers", "bought")))
        .filter(col("bought").isNull())
    )
    return _select_top_candidates(
        _select_top_candidates(unpurchased, top, "buyer", "share"), top, "buyer"
    ).select("buyer", "position", "product")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_until: TimestampLike = TRAIN_UNTIL,
    top: int = 5,
) -> DataFrame:
    """Publish the ``top`` unpurchased products for each buyer, ranked best first.

    Recommendations are based on other buyers' consecutive purchases before ``train_until``.
    """
    tables = Tables.for_job(spark, data_dir)
    orders = buyer_orders(tables).filter(
        col(PURCHASED_AT) < timestamp_literal(train_until)
    )
    purchases = (
        tables.raw(ORDER_ITEMS)
        .filter(col("product_id").isNotNull())
        .join(orders, "order_id")
        .groupBy(col(BUYER_KEY).alias("buyer"), col("product_id").alias("product"))
        .agg(F.min(struct(PURCHASED_AT, "order_item_id")).alias("first_bought"))
    )
    recommendations = recommend(materialize(purchases), top).toDF(
        BUYER_KEY, "position", "product_id"
    )
    return publish_delivery(
        recommendations, Lake.at(spark, lake_root).delivery("recommendations")
    )


def _count_transitions(purchases: DataFrame) -> DataFrame:
    """Count transitions between ``source`` and ``product`` in either direction, as ``n_steps``."""
    order_by = ["first_bought", "product"]
    blocks = ordered.split_into_blocks(purchases, ["buyer"], order_by)
    previous_purchase = ordered.max_of(struct(*order_by))
    symmetric_pairs = array(
        struct(col("last.product").alias("source"), col("product")),
        struct(col("product").alias("source"), col("last.product").alias("product")),
    )
    return (
        ordered.with_preceding(blocks, ["buyer"], order_by, last=previous_purchase)
        .filter(col("last").isNotNull())
        .select(inline(symmetric_pairs))
        .groupBy("source", "product")
        .agg(count("*").alias("n_steps"))
    )


def _build_candidate_lists(purchases: DataFrame) -> DataFrame:
    """Rank and paginate related products per ``source``; a null source lists all products."""
    products = materialize(
        purchases.groupBy("product").agg(count("*").alias("n_buyers"))
    )
    affinity = col("n_steps") / (col("n_source_buyers") + SHRINKAGE)
    related = (
        _count_transitions(purchases)
        .join(products.toDF("source", "n_source_buyers"), "source")
        .join(products, "product")
        .select("source", "product", "n_buyers", affinity.alias("affinity"))
    )
    candidates = materialize(
        union_all([related, products.withColumn("affinity", lit(0.0))])
    )
    blocks = ordered.split_into_blocks(candidates, ["source"], _ranking_order())
    ranked = ordered.with_preceding(
        blocks, ["source"], _ranking_order(), place=ordered.row_count()
    )
    return materialize(
        ranked.select(*candidates.columns, _page_index(col("place")).alias("page"))
    )


def _join_candidate_pages(
    pages: DataFrame, candidate_lists: DataFrame, n_partitions: int
) -> DataFrame:
    """Join buyers to the candidates on their pages, salting hot pages to limit skew."""
    page_keys = ["source", "page"]
    salt_counts = pages.groupBy(*page_keys).agg(
        F.ceil(count("*") / READERS_PER_LANE).alias("n_lanes")
    )
    hot_pages = materialize(salt_counts.filter(col("n_lanes") > 1))
    n_salts = coalesce("n_lanes", lit(1))

    def repartition_by_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        df = join_null_safe(df, hot_pages, page_keys, "left").withColumn("lane", salt)
        df = df.withColumn("place", struct(*page_keys, "lane")).drop(
            *page_keys, "lane", "n_lanes"
        )
        return df.repartition(n_partitions, "place")

    salted_buyers = repartition_by_salted_key(pages, pmod(xxhash64("buyer"), n_salts))
    salted_candidates = repartition_by_salted_key(
        candidate_lists, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_buyers.join(salted_candidates.hint("merge"), "place").drop("place")


def _select_top_candidates(candidates: DataFrame, top: int, *keys: str) -> DataFrame:
    position = row_number().over(Window.partitionBy(*keys).orderBy(*_ranking_order()))
    return candidates.withColumn("position", position).filter(col("position") <= top)


def _ranking_order() -> list[Column]:
    return [-col("affinity"), -col("n_buyers"), col("product")]


def _page_index(place: Column) -> Column:
    return floor(place / PAGE_SIZE)
