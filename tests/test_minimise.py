import numpy as np
import pytest

from blotter.operators.minimise import minimise


def bowl(size):
    rng = np.random.default_rng(3)
    bend = np.diag(np.logspace(0, 3, size)) + 0.1 * np.ones((size, size))
    goal = rng.normal(size=size)
    return goal, bend, lambda x: (0.5 * (x - goal) @ bend @ (x - goal) + 1, bend @ (x - goal))


@pytest.mark.parametrize("preconditioned", [False, True])
def test_finds_the_lowest_point(preconditioned):
    goal, bend, measure = bowl(12)
    precondition = (lambda slope: np.linalg.solve(bend, slope)) if preconditioned else None
    assert np.allclose(minimise(measure, np.zeros(12), 1e-12, precondition), goal, atol=1e-4)


def test_raises_when_passes_run_out():
    with pytest.raises(RuntimeError):
        minimise(bowl(12)[2], np.zeros(12), 1e-12, max_passes=3)
