"""Test co-occurrence and graph results against brute-force versions that enumerate all pairs."""

import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartlake.operators import baskets, graph
from cartlake.reports.baskets import product_rank, seller_groups
from tests.support.compare import assert_same_rows, sql_rows


def load_baskets(column, data_dir):
    from_clause = f"FROM order_items WHERE {column} NOT NULL"
    sql = f"SELECT list(DISTINCT {column}) {from_clause} GROUP BY order_id"
    return [members for (members,) in sql_rows(sql, data_dir)]


def compute_edge_weights(all_baskets):
    weights = defaultdict(Counter)
    for basket in all_baskets:
        for a, b in permutations(basket, 2):
            weights[a][b] += 1
    return weights


def make_memberships(spark, all_baskets):
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(all_baskets)
        for member in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, member bigint")


@pytest.fixture
def random_baskets(monkeypatch):
    """Return many small baskets plus large, overlapping ones that span several tiles."""
    monkeypatch.setattr(baskets, "TILE_SIZE", 5)
    rng = random.Random(5)
    sizes = [24, 16, 12, 12, 8, *rng.choices(range(1, 6), k=60)]
    return [sorted(rng.sample(range(28), size)) for size in sizes]


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (2, 3), (3, 4)])
def test_frequent_itemsets_match_brute_force(
    spark, random_baskets, min_baskets, max_size
):
    counts = Counter(
        itemset
        for basket in random_baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(basket, size)
    )
    actual = baskets.find_frequent_itemsets(
        make_memberships(spark, random_baskets), min_baskets, max_size
    )
    assert_same_rows(
        actual,
        [(list(itemset), n) for itemset, n in counts.items() if n >= min_baskets],
    )


def test_neighbour_counts_match_brute_force(spark, random_baskets):
    actual = baskets.count_neighbours(
        baskets.filter_multi_member_baskets(make_memberships(spark, random_baskets))
    )
    weights = compute_edge_weights(random_baskets)
    assert_same_rows(
        actual, [(member, len(neighbours)) for member, neighbours in weights.items()]
    )


def test_counts_are_exact_for_basket_with_billions_of_pairs(spark):
    size = 200_000
    large_basket = spark.range(size).select(lit(-1).cast("bigint"), "id")
    memberships = make_memberships(spark, [[1, 2], [2, 3, size]]).union(large_basket)
    assert_same_rows(
        baskets.find_frequent_pairs(memberships, 2), [(1, 2, 2), (2, 3, 2)]
    )
    counts = baskets.count_neighbours(baskets.filter_multi_member_baskets(memberships))
    assert_same_rows(
        counts.groupBy("n_neighbours").count(),
        [(size - 1, size - 2), (size, 2), (2, 1)],
    )


def test_counts_neighbours_across_large_overlapping_baskets(spark):
    step = 50_000
    large_baskets = [
        spark.range(n * step, (n + 2) * step).select(lit(n), "id") for n in range(3)
    ]
    memberships = reduce(DataFrame.union, large_baskets).toDF("basket", "member")
    counts = baskets.count_neighbours(baskets.filter_multi_member_baskets(memberships))
    expected = [(2 * step - 1, 2 * step), (3 * step - 1, 2 * step)]
    assert_same_rows(counts.groupBy("n_neighbours").count(), expected)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(10, 160), 150)
    triangle = [(3, 1), (3, 2), (2, 1)]
    self_loop = [(5, 5)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *triangle, *self_loop], "a int, b int"
    )
    expected = [*((node, 10) for node in chain), (1, 1), (2, 1), (3, 1)]
    assert_same_rows(graph.connected_components(edges), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_product_rank_matches_pagerank_on_explicit_edges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = compute_edge_weights(load_baskets("product_id", data_dir))
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(10):
        contribs = {
            product: score / weights[product].total()
            for product, score in scores.items()
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85 * sum(contribs[src] * n for src, n in neighbours.items())
            for product, neighbours in weights.items()
        }
    expected = [
        (product, len(weights[product]), score) for product, score in scores.items()
    ]
    assert_same_rows(product_rank(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_seller_groups_match_breadth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    all_baskets = load_baskets("seller_id", data_dir)
    weights = compute_edge_weights(all_baskets)
    adjacency = {
        seller: {neighbour for neighbour, n in weights[seller].items() if n >= 3}
        for seller in set().union(*all_baskets)
    }
    expected = []
    for seller in adjacency:
        component, frontier = set(), {seller}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        expected.append(
            (seller, min(component), len(component), len(adjacency[seller]))
        )
    assert_same_rows(seller_groups(spark, data_dir), expected)
