"""Choose, fit and extend an ARIMA model for one short series.

Differencing is chosen first, by a test of whether the level wanders.  All orders
are then compared on the same points.  The Bayesian information criterion with the
small-sample correction decides, so long series don't gather needless terms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SHORTEST = 5
#: The level stationarity test rejects at 5% above this value.
WANDERING = 0.463
MOST_LAGS = 2


def level_statistic(z: np.ndarray) -> float:
    """Squared running sums of the deviations from the mean, over their long-run variance."""
    e, n = z - z.mean(), len(z)
    lags = int(3 * math.sqrt(n) / 13)
    variance = e @ e / n + 2 * sum((1 - i / (lags + 1)) * (e[i:] @ e[:-i]) / n for i in range(1, lags + 1))
    return float((np.cumsum(e) ** 2).sum() / n ** 2 / variance) if variance > 1e-12 else 0.0


def choose_differences(y: np.ndarray) -> int:
    d = 0
    while d < 2 and len(y) - d > SHORTEST and level_statistic(np.diff(y, d)) > WANDERING:
        d += 1
    return d


def surprises(z: np.ndarray, values: np.ndarray, p: int) -> np.ndarray:
    """What each point adds to its forecast; ``values`` are the mean, AR and MA coefficients.

    Several sets of values, one a row, give a row of surprises each.
    """
    mean, ar, ma = values[..., :1], values[..., 1:1 + p], values[..., 1 + p:]
    x = z - mean
    e = x.copy()
    for i in range(1, p + 1):
        e[..., i:] -= ar[..., i - 1:i] * x[..., :-i]
    for t in range(1, len(z) if ma.shape[-1] else 0):
        for j in range(1, min(t, ma.shape[-1]) + 1):
            e[..., t] -= ma[..., j - 1] * e[..., t - j]
    return e


def settled(coefficients: np.ndarray) -> bool:
    """Whether effects of up to two past points fade: both roots of the recursion are below 0.98 in size."""
    first, second = (c / 0.98 ** i for i, c in enumerate([*coefficients, 0.0, 0.0][:2], 1))
    return abs(second) < 1 and abs(first) < 1 - second


def fit_orders(z: np.ndarray, p: int, q: int, skip: int) -> tuple[np.ndarray, float]:
    """Coefficients with the least squared surprises after the first ``skip``, by damped steps."""
    values, damping = np.array([z.mean(), *[0.1] * (p + q)]), 1e-3
    now = surprises(z, values, p)[skip:]
    for _ in range(60):
        slopes = (surprises(z, values + np.eye(len(values)) * 1e-5, p)[:, skip:] - now).T / 1e-5
        square = slopes.T @ slopes
        move = np.linalg.solve(square + damping * (np.diag(np.diag(square)) + 1e-9 * np.eye(len(values))), slopes.T @ now)
        after = values - move
        tried = surprises(z, after, p)[skip:]
        if settled(after[1:1 + p]) and settled(-after[1 + p:]) and tried @ tried < now @ now:
            done = now @ now - tried @ tried < 1e-10 * (now @ now)
            values, now, damping = after, tried, damping / 5
            if done:
                break
        elif damping > 1e8:
            break
        else:
            damping *= 5
    return values, float(now @ now)


@dataclass
class Arima:
    y: np.ndarray
    p: int
    d: int
    q: int
    values: np.ndarray
    variance: float

    def forecast(self, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Forecasts of the next ``steps`` points and their standard errors."""
        z = np.diff(self.y, self.d)
        mean, ar, ma = self.values[0], self.values[1:1 + self.p], self.values[1 + self.p:]
        x, e = list(z - mean), [*surprises(z, self.values, self.p), *[0.0] * steps]
        weights = [1.0]  # of a surprise on later points
        for h in range(steps):
            t = len(x)
            x.append(sum(a * x[t - i] for i, a in enumerate(ar, 1)) + sum(b * e[t - j] for j, b in enumerate(ma, 1)))
            weights.append(sum(a * weights[h + 1 - i] for i, a in enumerate(ar, 1) if h + 1 >= i)
                           + (ma[h] if h < len(ma) else 0.0))
        ahead, effect = np.array(x[len(z):]) + mean, np.array(weights[:steps])
        for level in reversed(range(self.d)):
            ahead, effect = np.diff(self.y, level)[-1] + np.cumsum(ahead), np.cumsum(effect)
        return ahead, np.sqrt(self.variance * np.cumsum(effect ** 2))


def fit_arima(y: np.ndarray) -> Arima | None:
    """The best model with up to two AR and MA terms, or None for fewer than five points."""
    if len(y) < SHORTEST:
        return None
    d = choose_differences(y)
    z = np.diff(y, d)
    skip = min(MOST_LAGS, len(z) - 3)
    n, best = len(z) - skip, None
    for p in range(skip + 1):
        for q in range(MOST_LAGS + 1):
            k = p + q + 2
            if (p or q) and n - k - 1 <= 0:
                continue
            values, squares = fit_orders(z, p, q, skip)
            score = n * math.log(max(squares / n, 1e-12)) + k * math.log(n) + 2 * k * (k + 1) / max(n - k - 1, 0.5)
            if best is None or score < best[0] - 1e-9:
                best = score, Arima(y, p, d, q, values, max(squares / n, 0.0))
    return best[1]
