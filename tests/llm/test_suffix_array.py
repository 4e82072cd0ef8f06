"""Suffix arrays and common prefixes against sorting all suffixes."""

from __future__ import annotations

import numpy as np
import pytest

from kpilake.llm.suffix_array import common_prefixes, suffix_array


def text_of(kind: str, n: int, rng: np.random.Generator) -> np.ndarray:
    if kind == "run":
        return np.full(n, 3)
    if kind == "periodic":
        return np.tile([2, 1, 2, 5], n)[:n]
    return rng.integers(1, {"binary": 3, "letters": 27}[kind], n)


@pytest.mark.parametrize("kind", ["run", "periodic", "binary", "letters"])
@pytest.mark.parametrize("n", [0, 1, 2, 7, 60, 700])
def test_matches_sorted_suffixes(kind, n):
    for seed in range(4):
        s = np.r_[text_of(kind, n, np.random.default_rng(seed)), 0]
        plain = s.tolist()
        expected = sorted(range(n + 1), key=lambda i: plain[i:])
        found = suffix_array(s)
        assert found.tolist() == expected
        common = common_prefixes(s, found, 20)
        for a, b in zip(expected, expected[1:]):
            shared = next((k for k in range(20) if plain[a + k : a + k + 1] != plain[b + k : b + k + 1]), 20)
            assert common[b] == shared
