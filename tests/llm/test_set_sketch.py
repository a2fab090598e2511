import numpy as np
import pytest

from cartlake.llm.set_sketch import (
    Comparison,
    required_band_count,
    merge,
    compute_sketches,
)


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def build_sketches(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    return compute_sketches(
        np.concatenate(sets),
        np.array([len(elements) for elements in sets]),
        n_registers,
    )


@pytest.mark.parametrize("size", [2, 30, 5000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = random_elements(size)
    left, right, empty, union = build_sketches(
        [elements[: size // 2], elements[size // 3 :], elements[:0], elements], 128
    )
    assert (merge(merge(left, right), empty) == union).all()


@pytest.mark.parametrize(
    ("n_first", "n_both", "n_second"), [(3, 34, 3), (0, 500, 500), (400, 0, 90)]
)
def test_register_match_rate_and_estimate_approximate_jaccard(
    n_first, n_both, n_second
):
    elements = random_elements(n_first + n_both + n_second)
    sets = [elements[: n_first + n_both], elements[n_first:]]
    registers = build_sketches(sets, 4096)
    comparison = Comparison.of(
        registers[0], len(sets[0]), registers[1:], np.array([len(sets[1])])
    )
    assert (registers[0] == registers[1]).mean() == pytest.approx(
        n_both / len(elements), abs=0.03
    )
    assert comparison.estimate()[0] == pytest.approx(n_both / len(elements), abs=0.03)


def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs():
    n_bands = required_band_count(0.85, 5, 1e-6)
    unique_elements = random_elements(3000, 37)
    base = unique_elements[0] + 1
    similar = [
        np.append(np.roll(base, n)[:34], row[:3])
        for n, row in enumerate(unique_elements)
    ]
    dissimilar = [
        np.append(np.roll(base, n)[:20], row[:17])
        for n, row in enumerate(unique_elements)
    ]
    base_sketch = build_sketches([base], 5 * n_bands)[0]
    sizes = np.full(len(unique_elements), 37)
    similar = build_sketches(similar, 5 * n_bands)
    dissimilar = build_sketches(dissimilar, 5 * n_bands)
    assert (
        (similar == base_sketch).reshape(-1, n_bands, 5).all(axis=2).any(axis=1).all()
    )
    assert Comparison.of(base_sketch, 37, similar, sizes).may_reach(0.85, 1e-6).all()
    assert (
        not Comparison.of(base_sketch, 37, dissimilar, sizes)
        .may_reach(0.85, 1e-6)
        .any()
    )
