"""Gaussian mixtures against the plain formula."""

import numpy as np
import pytest

from tidewater.operators import mixtures as M


def log_likelihood(x, mixture):
    total = np.zeros(len(x))
    for share, mean, cov in zip(*mixture):
        away = np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(cov), x - mean)
        total += share * np.exp(-away / 2) / np.sqrt(np.linalg.det(2 * np.pi * cov))
    return np.log(total).sum()


def test_all_sizes_share_their_passes(spark, monkeypatch):
    draw = np.random.default_rng(3)
    # invented points around three places
    x = np.concatenate([draw.normal(size=(n, 2)) * width + place
                        for n, width, place in ((200, 0.5, (0, 0)), (100, 1, (9, 0)), (50, 0.2, (0, 9)))])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, v array<double>").repartition(3)
    passes, weigh = [], M.weigh
    monkeypatch.setattr(M, "weigh", lambda blocks, mixtures: passes.append(len(mixtures)) or weigh(blocks, mixtures))
    fits = M.fit_mixtures(points, "v", [2, 3, 4], seed=1, max_iter=20)
    assert passes[0] == 3 and len(passes) <= 21
    for found, mixture in fits:
        assert found == pytest.approx(log_likelihood(x, mixture))
    assert sorted(fits[1][1].shares) == pytest.approx([1 / 7, 2 / 7, 4 / 7], abs=0.01)
    placed = {r.id: r.own for r in M.with_component(points, "v", fits[1][1], "own").collect()}
    assert [len({placed[i] for i in part}) for part in (range(200), range(200, 300), range(300, 350))] == [1, 1, 1]


def test_equal_points_and_more_components_than_points(spark):
    points = spark.createDataFrame([([1.0, 2.0],)] * 5 + [([3.0, 2.0],)], "v array<double>")
    for likelihood, mixture in M.fit_mixtures(points, "v", [1, 4], seed=1):
        assert np.isfinite(likelihood) and all(np.isfinite(part).all() for part in mixture)
