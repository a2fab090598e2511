"""Minimum bin slack packing on a length histogram (Gupta and Ho 1999; Fleszar and Hindi 2002).

Runtime depends only on the bin capacity, not on the number of items: each packing pattern is
computed once and reused for as many bins as the remaining items allow.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class BinPattern:
    """A packing pattern for ``n_bins`` bins, each with ``counts[length]`` items of each length."""

    counts: Mapping[int, int]
    n_bins: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return packing patterns and unpacked item counts for a histogram of item lengths.

    Each bin starts with the longest remaining item and is then filled as tightly as possible. If
    its unused capacity still exceeds ``max_slack``, the items of that length are left unpacked.
    """
    remaining = +Counter(histogram)
    patterns, unpacked = [], {}
    while remaining:
        max_length = max(remaining)
        remaining[max_length] -= 1
        counts = find_best_fill(remaining, capacity - max_length) + Counter(
            [max_length]
        )
        remaining[max_length] += 1
        if (
            capacity - sum(length * count for length, count in counts.items())
            > max_slack
        ):
            unpacked[max_length] = remaining.pop(max_length)
            continue
        n_bins = min(remaining[length] // count for length, count in counts.items())
        patterns.append(BinPattern(counts, n_bins))
        remaining -= Counter(
            {length: count * n_bins for length, count in counts.items()}
        )
    return patterns, unpacked


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Solves bounded subset sum with a bitset, where bit ``s`` is set if sum ``s`` is reachable. Long
    items are tried first and the search stops at an exact fit, saving short items for later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(available[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    counts = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            counts[length] += 1
            total -= length
    return counts
