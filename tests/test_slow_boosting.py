import math

import numpy as np
import pytest
from blotter.operators.partials import PIECE, summed
from blotter.operators.sampling import reordered


def test_reordered_is_a_permutation():
    for n in (1, 2, 12, 997, 1000):
        assert sorted(reordered(np.arange(n), n, n)) == list(range(n))


def test_summed_adds_long_vectors(spark):
    size = PIECE + 10
    total = summed(spark.range(0, 1000, 1, 7), lambda batch: np.full(size, batch.num_rows) + np.arange(size) * batch.num_rows, size)
    assert (total == 1000 * (1 + np.arange(size))).all()


RNG = np.random.default_rng(4)
VALUES = [(float(RNG.integers(0, 40)) / 7, float(RNG.integers(0, 9))) for _ in range(300)]
LABELS = [int(a > 3) + int(b > 5 and a < 2) if RNG.random() < 0.8 else 2 for a, b in VALUES]
