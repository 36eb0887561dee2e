"""Gaussian mixtures of several sizes, fitted to any number of points in shared passes.

The logarithm of a normal density is a weighted sum of a point's coordinates, their products and 1.  So
one matrix product gives the densities of all components of all mixtures, and another one the sums that
the next components follow from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.clusters import DRAWN, nearest, packed, spread_out

#: The least variance of a component in any direction, so that none shrinks to equal points.
LEAST_VARIANCE = 1e-6


class Mixture(NamedTuple):
    """Share, mean and covariance matrix of every component."""

    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def with_products(points: np.ndarray) -> np.ndarray:
    """For each point 1, its coordinates and the products of any two of them."""
    a, b = np.triu_indices(points.shape[1])
    return np.column_stack([np.ones(len(points)), points, points[:, a] * points[:, b]])


def density_weights(mixture: Mixture) -> np.ndarray:
    """A column for each component: what :func:`with_products` has to be weighted with for its log density."""
    dim = mixture.means.shape[1]
    a, b = np.triu_indices(dim)
    inverse = np.linalg.inv(mixture.covariances)
    linear = np.einsum("kij,kj->ki", inverse, mixture.means)
    constant = (np.log(np.maximum(mixture.shares, 1e-300)) - (linear * mixture.means).sum(axis=1) / 2
                - np.linalg.slogdet(mixture.covariances)[1] / 2 - dim * np.log(2 * np.pi) / 2)
    return np.column_stack([constant, linear, -inverse[:, a, b] * np.where(a == b, 0.5, 1.0)]).T


def next_mixture(sums: np.ndarray, before: Mixture) -> Mixture:
    """The mixture that the points' summed memberships give; a component without points stays where it is."""
    dim = before.means.shape[1]
    a, b = np.triu_indices(dim)
    held = sums[:, 0] > 1e-9
    mean = sums[held] / sums[held, :1]
    square = np.zeros((len(mean), dim, dim))
    square[:, a, b] = square[:, b, a] = mean[:, 1 + dim:]
    means, covariances = before.means.copy(), before.covariances.copy()
    means[held] = mean[:, 1:1 + dim]
    sizes, directions = np.linalg.eigh(square - means[held][:, :, None] * means[held][:, None, :])
    covariances[held] = (directions * np.maximum(sizes, LEAST_VARIANCE)[:, None, :]) @ directions.transpose(0, 2, 1)
    return Mixture(sums[:, 0] / sums[:, 0].sum(), means, covariances)


def weigh(blocks: DataFrame, mixtures: Sequence[Mixture]) -> list[tuple[float, np.ndarray]]:
    """(log-likelihood, summed memberships by component) of every mixture, from one pass over the points."""
    dim = mixtures[0].means.shape[1]
    weights = np.column_stack([density_weights(m) for m in mixtures])
    ends = np.cumsum([len(m.shares) for m in mixtures])
    parts = [slice(end - len(m.shares), end) for end, m in zip(ends, mixtures)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likelihoods, sums = np.zeros(len(parts)), np.zeros(weights.T.shape)
        for batch in batches:
            for block in batch["block"]:
                terms = with_products(np.frombuffer(block).reshape(-1, dim))
                share = weights.T @ terms.T  # a row for each component
                for i, part in enumerate(parts):
                    own = share[part]
                    most = own.max(axis=0)
                    own -= most
                    np.exp(own, out=own)
                    total = own.sum(axis=0)
                    own /= total
                    likelihoods[i] += (most + np.log(total)).sum()
                sums += share @ terms
        yield pd.DataFrame({"likelihoods": [likelihoods.tobytes()], "sums": [sums.tobytes()]})

    rows = blocks.mapInPandas(add_up, "likelihoods binary, sums binary").collect()  # a few KB from each task
    likelihoods = sum(np.frombuffer(r.likelihoods) for r in rows)
    sums = sum(np.frombuffer(r.sums) for r in rows).reshape(weights.T.shape)
    return [(float(likelihood), sums[part]) for likelihood, part in zip(likelihoods, parts)]


def fit_mixtures(points: DataFrame, col: str, ks: Sequence[int], seed: int, max_iter: int = 100,
                 tol: float = 0.01) -> list[tuple[float, Mixture]]:
    """(log-likelihood, mixture) for each number of components in ``ks``, fitted to all points.

    A mixture is done after ``max_iter`` passes, or once its log-likelihood changes by no more than ``tol``.
    """
    blocks = packed(points, col)
    drawn = np.array([r.vector for r in points.select(F.col(col).alias("vector")).distinct()
                      .orderBy(F.xxhash64(F.lit(seed), "vector"), "vector").limit(DRAWN * sum(ks)).collect()])
    draw = np.random.default_rng(seed)

    def start(k: int) -> Mixture:
        centres = spread_out(draw.permutation(drawn), k, draw)
        around = ((drawn - centres[nearest(drawn, centres)]) ** 2).mean(axis=0)
        return Mixture(np.full(k, 1 / k), np.resize(centres, (k, drawn.shape[1])),
                       np.repeat(np.diag(np.maximum(around, LEAST_VARIANCE))[None], k, axis=0))

    mixtures = [start(k) for k in ks]
    likelihoods, moving = [-np.inf] * len(ks), list(range(len(ks)))
    for step in range(max_iter + 1):
        for i, (likelihood, sums) in zip(list(moving), weigh(blocks, [mixtures[i] for i in moving])):
            change, likelihoods[i] = abs(likelihood - likelihoods[i]), likelihood
            if change <= tol or step == max_iter:
                moving.remove(i)
            else:
                mixtures[i] = next_mixture(sums, mixtures[i])
        if not moving:
            break
    return list(zip(likelihoods, mixtures))


def with_component(points: DataFrame, col: str, mixture: Mixture, out: str) -> DataFrame:
    """``points`` with the number of the component that each most likely belongs to."""
    weights = density_weights(mixture)

    @F.pandas_udf("int")
    def likeliest(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int32")
        return pd.Series((with_products(np.stack(vectors)) @ weights).argmax(axis=1))

    return points.withColumn(out, likeliest(col))
