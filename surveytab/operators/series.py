"""Time series: trend and seasonal swing, and models over many small areas."""

from __future__ import annotations

import numpy as np


def trend_and_season(at: np.ndarray, quarter: np.ndarray, value: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Trend per period and seasonal swing per quarter of the year (adding up to 0) of a series.

    ``value[i]`` was seen in period ``at[i]``, which is in ``quarter[i]`` (0 to 3) of its year; a
    missing value is nan.  The sum of squared rests plus ``stiffness`` times that of the trend's second
    differences is least.  Returns None when more than one solution is.
    """
    periods = int(at.max()) + 1
    seen = ~np.isnan(value)
    season = np.vstack([np.eye(3), -np.ones(3)])
    rows = np.hstack([np.eye(periods)[at[seen]], season[quarter[seen]]])
    bends = np.diff(np.eye(periods), n=2, axis=0) if periods > 2 else np.zeros((0, periods))
    system = np.vstack([rows, np.hstack([bends * stiffness**0.5, np.zeros((len(bends), 3))])])
    level = value[seen].mean() if seen.any() else 0.0
    solution, _, rank, _ = np.linalg.lstsq(system, np.r_[value[seen] - level, np.zeros(len(bends))], rcond=1e-12)
    if rank < periods + 3:
        return None
    return solution[:periods] + level, season @ solution[periods:]


def area_level_fit(direct: np.ndarray, variance: np.ndarray, x: np.ndarray) -> tuple[float, float, float] | None:
    """``a, b, A`` that maximise the likelihood of ``direct = a + b * x + u + e``.

    ``u`` varies by ``A`` between areas and ``e`` by the known ``variance`` of each estimate.  Returns
    None when the areas do not tell ``a`` from ``b``.
    """
    if len(x) < 2 or np.ptp(x) < 1e-12:
        return None
    design = np.column_stack([np.ones(len(x)), x])

    def at(spread: float) -> tuple[np.ndarray, float, float]:
        """Coefficients, log likelihood and its slope for one value of ``A``."""
        total = spread + variance
        root = total**-0.5
        line = np.linalg.lstsq(design * root[:, None], direct * root, rcond=None)[0]
        rest = (direct - design @ line) ** 2
        return line, -0.5 * (np.log(total) + rest / total).sum(), 0.5 * (rest / total**2 - 1 / total).sum()

    top = 4 * max(np.var(direct), variance.max(), 1e-12)
    grid = np.r_[0.0, np.geomspace(variance.min() * 1e-3, top, 400)]
    best = int(np.argmax([at(a)[1] for a in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    if at(low)[2] <= 0:  # the likelihood only falls from here
        return (*at(low)[0], float(low))
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if at(middle)[2] > 0 else (low, middle)
    return (*at(low)[0], float(low))
