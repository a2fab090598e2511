"""Iterative graph algorithms, checkpointed to limit recomputation after executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe
from cartlake.sources.scratch import materialize

# Iterations within one query plan reuse the graph's shuffle exchanges.
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even long chains converge in few iterations and the number of
    edges never grows.
    """
    directed = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = materialize(directed.filter("node != parent").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def basket_page_rank(
    memberships: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``member``'s PageRank ``score``, weighting edges by shared basket count.

    ``memberships`` is the result of :func:`cartlake.operators.baskets.filter_multi_member_baskets`.
    Pairwise edges are never built. Each basket is a hyperedge that sums its members' contributions
    and sends the total to each of them, which is linear in the number of memberships. A self-loop
    with a negative coefficient cancels each member's contribution to its own score.
    """
    degrees = [count("*").alias("n_baskets"), F.sum(col("size") - 1).alias("weight")]
    nodes = _assign_numeric_ids(memberships.groupBy("member").agg(*degrees), "node")
    basket_ids = _assign_numeric_ids(memberships.select("basket").distinct(), "pot")
    node_baskets = (
        memberships.join(nodes, "member")
        .join(basket_ids, "basket")
        .withColumn("yield", lit(1))
    )
    self_loops = nodes.withColumns(
        {"pot": -1 - col("node"), "yield": -col("n_baskets")}
    )
    incidence = materialize(
        union_all([node_baskets, self_loops]).select("pot", "node", "weight", "yield")
    )
    uniform_score = 1 / max(nodes.count(), 1)

    contribution_sum = F.sum(col("score") / col("weight")).alias("paid_in")
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("paid_in") * col("yield")
    )
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = (
            join_null_safe(incidence, scores, ["node"])
            .groupBy("pot")
            .agg(contribution_sum)
        )
        scores = (
            join_null_safe(incidence, contributions, ["pot"])
            .groupBy("node")
            .agg(score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.join(nodes, "node").select("member", "score")


def _assign_numeric_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add unique non-negative IDs (with gaps), which are cheaper to iterate on than natural keys."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    source_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined = join_null_safe(edges, _smallest_parents(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    not_converged = (F.max("has_parent") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
