"""L-BFGS minimiser used to fit the linear models on bounded training samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             steps: int = 150, memory: int = 8, tolerance: float = 1e-5) -> np.ndarray:
    """Minimise ``loss`` (which returns value and gradient) from ``start``."""
    x = start.astype(float)
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(slope).max(initial=0.0) < tolerance:
            break
        step = slope.copy()
        weights = []
        for s, y in reversed(past):
            a = s @ step / (s @ y)
            weights.append(a)
            step -= a * y
        if past:
            s, y = past[-1]
            step *= s @ y / (y @ y)
        for (s, y), a in zip(past, reversed(weights)):
            step += (a - y @ step / (s @ y)) * s
        rate = 1.0 if past else 1.0 / max(1.0, float(np.abs(slope).sum()))
        for _ in range(30):
            moved = x - rate * step
            new_value, new_slope = loss(moved)
            if new_value <= value - 1e-4 * rate * (slope @ step):
                break
            rate /= 2
        else:
            break
        s, y = moved - x, new_slope - slope
        if s @ y > 1e-12:
            past = [*past[1 - memory:], (s, y)]
        x, value, slope = moved, new_value, new_slope
    return x
