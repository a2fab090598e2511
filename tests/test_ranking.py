"""Tests for running totals, quantiles and proportional allocation on multi-block groups."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cartlake.operators import ordered
from cartlake.operators.allocation import apportion
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return (key, unique position, amount) rows; about half have a hot key, some a null key."""
    rng = random.Random(7)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefgh")
    return [
        (rng.choice(keys), n, rng.choice([*range(-5, 40), None])) for n in range(400)
    ]


def make_dataframe(spark, rows):
    return spark.createDataFrame(rows, "key string, position int, amount int")


def values_by_key(rows):
    groups = defaultdict(list)
    for key, _, amount in rows:
        groups[key] += [] if amount is None else [amount]
    return groups


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_python_reference(spark, rows, keys):
    actual_df = ordered.with_neighbours(
        ordered.split_into_blocks(make_dataframe(spark, rows), keys, ["position"]),
        keys,
        ["position"],
        preceding={"n": ordered.row_count(), "sum": ordered.sum_of("amount")},
        following={
            "least": ordered.min_of("amount"),
            "greatest": ordered.max_of("amount"),
        },
    )
    expected = []
    for key, position, amount in rows:
        group = [row for row in rows if not keys or row[0] == key]
        preceding = [row[2] or 0 for row in group if row[1] < position]
        following = [
            row[2] for row in group if row[1] > position and row[2] is not None
        ]
        min_max = min(following, default=None), max(following, default=None)
        expected.append(
            (key, position, amount, len(preceding), sum(preceding), *min_max)
        )
    assert_same_rows(actual_df.drop(ordered.BLOCK), expected)


def test_hot_key_is_split_into_multiple_blocks(spark, rows):
    blocks_df = ordered.split_into_blocks(
        make_dataframe(spark, rows), ["key"], ["position"]
    )
    block_sizes = [
        row["count"] for row in blocks_df.groupBy(ordered.BLOCK).count().collect()
    ]
    assert max(block_sizes) < len(rows) / 4


def test_apportion_uses_largest_remainder_method_and_preserves_total(spark):
    rng = random.Random(3)
    groups = {
        "even": (100, [1, 1, 1]),
        "crowded": (1234, [rng.randint(1, 9) for _ in range(200)]),
        "vast": (10**18 - 1, [10**18 - 3, 10**17, 7]),
    }
    input_rows, expected = [], []
    for group, (total, weights) in groups.items():
        quotas = [Fraction(total * weight, sum(weights)) for weight in weights]
        by_remainder = sorted(range(len(quotas)), key=lambda i: -(quotas[i] % 1))
        rounded_up = by_remainder[: total - sum(map(int, quotas))]
        input_rows += [(group, i, weight, total) for i, weight in enumerate(weights)]
        expected += [
            (group, i, int(quota) + (i in rounded_up)) for i, quota in enumerate(quotas)
        ]
    df = spark.createDataFrame(
        input_rows, "name string, party int, claim bigint, pot bigint"
    )
    assert_same_rows(apportion(df, *df.columns).drop("claim", "pot"), expected)
