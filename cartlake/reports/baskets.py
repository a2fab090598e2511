"""Market basket analysis of product and seller co-occurrence, with no cap on order size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    zeroifnull,
)

from cartlake.functions.money import safe_divide
from cartlake.operators import baskets, graph
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ORDER_ITEMS, Tables


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling."""
    memberships = _load_order_memberships(spark, data_dir, "product_id")
    order_counts = memberships.groupBy("member").count()
    n_baskets = memberships.agg(count_distinct("basket")).scalar()
    pairs = baskets.find_frequent_pairs(memberships, min_orders).withColumnRenamed(
        "n_baskets", "n_both"
    )
    for side in ("a", "b"):
        pairs = join_null_safe(pairs, order_counts.toDF(side, f"n_{side}"), [side])
    return pairs.withColumnsRenamed({"a": "product_a", "b": "product_b"}).withColumns(
        {
            "confidence": safe_divide("n_both", "n_a"),
            "lift": safe_divide("n_both", "n_a") * safe_divide(n_baskets, "n_b"),
        }
    )


def frequent_product_kits(
    spark: SparkSession, data_dir: str, min_orders: int = 3, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of products that could be sold as kits."""
    itemsets = baskets.find_frequent_itemsets(
        _load_order_memberships(spark, data_dir, "product_id"), min_orders, max_size
    )
    return itemsets.select(
        array_join("members", ",").alias("kit"),
        size("members").alias("kit_size"),
        col("n_baskets").alias("n_orders"),
    )


def product_rank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    ``score`` is PageRank with edges weighted by the number of orders two products share. Products
    that were only ever bought alone are excluded from the graph.
    """
    items = Tables.for_job(spark, data_dir).raw(ORDER_ITEMS)
    memberships = baskets.filter_multi_member_baskets(
        baskets.get_memberships(items, "order_id", "product_id")
    )
    ranked = baskets.count_neighbours(memberships).join(
        graph.basket_page_rank(memberships, iterations), "member"
    )
    return ranked.withColumnRenamed("member", "product_id")


def seller_groups(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Group sellers into connected components by shared orders, for consolidated shipping.

    Two sellers are connected if they share at least ``min_orders`` orders. ``group_id`` is the
    smallest seller id in the component, and an isolated seller forms its own group.
    """
    memberships = _load_order_memberships(spark, data_dir, "seller_id")
    edges = materialize(baskets.find_frequent_pairs(memberships, min_orders))
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    components = graph.connected_components(edges)
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    connected = join_null_safe(components, component_sizes, ["component"]).join(
        degrees, "node"
    )
    sellers = memberships.select(col("member").alias("node")).distinct()
    return sellers.join(connected, "node", "left").select(
        col("node").alias("seller_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
        zeroifnull("count").alias("n_links"),
    )


def _load_order_memberships(
    spark: SparkSession, data_dir: str, member_col: str
) -> DataFrame:
    items = Tables.for_job(spark, data_dir).raw(ORDER_ITEMS)
    return materialize(baskets.get_memberships(items, "order_id", member_col))
