"""Minimise a smooth convex function of an array, whatever computes its value and slope."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, tolerance: float = 1e-6,
             precondition: Callable[[np.ndarray], np.ndarray] | None = None, memory: int = 10,
             max_passes: int = 500) -> np.ndarray:
    """The point where ``measure``, which returns value and slope, is least (L-BFGS).

    ``precondition`` turns a slope into a first guess of the step down.  Ends when the step at hand promises to
    lower the value by less than ``tolerance`` of it, and raises if ``max_passes`` calls don't suffice.
    """
    point, history = start, []
    value, slope = measure(point)
    passes = 1
    while True:
        step, shares = slope.copy(), []
        for moved, turned, rho in reversed(history):
            shares.append(rho * (moved * step).sum())
            step -= shares[-1] * turned
        if precondition:
            step = precondition(step)
        elif history:
            moved, turned, rho = history[-1]
            step /= rho * (turned * turned).sum()
        else:
            step /= max(np.sqrt((slope * slope).sum()), 1e-300)
        for (moved, turned, rho), share in zip(history, reversed(shares), strict=True):
            step += (share - rho * (turned * step).sum()) * moved
        promise = (slope * step).sum()
        if (history or precondition) and promise <= tolerance * max(abs(value), 1e-12) or not slope.any():
            return point
        length = 1.0
        while True:
            if passes >= max_passes:
                raise RuntimeError(f"no minimum found within {max_passes} passes")
            trial = point - length * step
            new_value, new_slope = measure(trial)
            passes += 1
            if new_value <= value - 1e-4 * length * promise:
                break
            if length < 1e-8:  # no better point within the precision of the numbers
                return point
            length /= 2
        moved, turned = trial - point, new_slope - slope
        if (bend := (moved * turned).sum()) > 0:
            history = [*history, (moved, turned, 1 / bend)][-memory:]
        point, value, slope = trial, new_value, new_slope
