"""Vector searches and groups against every pair computed at once."""

import numpy as np
import pytest

from tidewater.llm import prefix_forest, vector_groups
from tidewater.llm.links import connect


def made_up_vectors(spark, size=900, copies=150):
    """Random vectors, close copies of one of them in a chain, equal vectors and unusable ones."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(size, 16))
    for i in range(copies):
        vectors[i + 1] = vectors[i] + 0.08 * draw.normal(size=16)
    vectors[copies + 1:copies + 60] = vectors[copies + 1]
    rows = [(i, [float(x) for x in v], i % 2 if i > copies + 60 else 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [None] + [1.0] * 15, 1),
             (5003, [float("nan")] + [1.0] * 15, 1), (5004, rows[0][1], None), (5005, [1.0], 1)]
    # vectors of another size; the first number of each is large, so all of a label are close
    rows += [(6000 + i, [9.0, *map(float, draw.normal(size=2))], i % 2) for i in range(40)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 100)
    rows, table = made_up_vectors(spark)
    found = {r["vec_id"]: r for r in vector_groups.group_vectors(table.repartition(5)).collect()}
    assert len(found) == len(rows)
    usable = [r for r in rows if r[0] < 5000]
    units = vector_groups.unit_rows(np.array([r[1] for r in usable]))
    labels = np.array([r[2] for r in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    first = np.arange(len(usable))
    for _ in usable:
        first = np.minimum(first, np.where(linked, first[None, :], len(usable)).min(axis=1))
    for i, links in enumerate(linked.sum(axis=1)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links, first[i], first[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(5000, 5006))
    small = vector_groups.unit_rows(np.array([r[1] for r in rows if r[0] >= 6000]))
    same = (small @ small.T >= 0.93) & (np.arange(40)[:, None] % 2 == np.arange(40) % 2)
    assert [found[6000 + i]["n_links"] for i in range(40)] == (same.sum(axis=1) - 1).tolist()
    assert vector_groups.group_vectors(table.limit(0)).count() == 0


def test_visits_reach_every_close_pair():
    draw = np.random.default_rng(5)
    units = vector_groups.unit_rows(draw.normal(size=(1500, 5)))
    centres = vector_groups.spherical_means(units, 12)
    met = np.zeros((len(units), len(units)), bool)
    for _, here, lives in vector_groups.cells_of(units, centres, np.sqrt(0.14)):
        met[np.ix_(here, here)] |= lives[:, None] | lives[None, :]
    assert met[units @ units.T >= 0.93].all() and met.mean() < 0.8


@pytest.mark.parametrize("shard", [16_384, 300])
def test_search_finds_the_nearest(spark, monkeypatch, shard):
    rows, table = made_up_vectors(spark)
    asked = table.where("vec_id % 5 = 0")
    monkeypatch.setattr(prefix_forest, "SHARD", shard)
    found = prefix_forest.nearest(table.repartition(4), asked, k=10).toPandas()
    small = {r[0]: np.array(r[1]) for r in rows if r[0] >= 6000}
    for query, near in found[found["query_id"] >= 6000].groupby("query_id"):
        order = sorted((i for i in small if i != query), key=lambda i: (-(small[i] @ small[query]).round(9), i))[:10]
        assert near.sort_values("rank")["vec_id"].tolist() == order
    assert (found["query_id"] >= 6000).sum() == 80
    found = found[found["query_id"] < 6000]
    usable = np.array([r[1] for r in rows if r[0] < 5000] + [rows[0][1]])
    ids = np.append(np.arange(len(usable) - 1), 5004)
    hits = total = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        assert near["rank"].tolist() == list(range(1, 11)) and query not in near["vec_id"].tolist()
        scores = usable @ usable[np.flatnonzero(ids == query)[0]]
        assert near["score"].to_numpy() == pytest.approx(scores[np.searchsorted(ids, near["vec_id"])])
        order = [i for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != query][:10]
        hits += len(set(ids[order]) & set(near["vec_id"]))
        total += 10
    assert found["query_id"].nunique() == sum(i % 5 == 0 for i in range(900))
    assert hits / total >= 0.9


def test_every_search_returns_enough():
    vectors = np.random.default_rng(4).normal(size=(60, 8))
    forest = prefix_forest.PrefixForest(np.arange(60), vectors, 10.0)
    found = forest.search(np.arange(60), vectors, 20, prefix_forest.EFFORTS[0])
    assert (found.groupby("query_id").size() == 20).all()
    assert (forest.search(np.arange(60), vectors, 80, 0.05).groupby("query_id").size() == 59).all()


def test_search_in_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = prefix_forest.nearest(table, table.where("vec_id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert prefix_forest.nearest(table, table.limit(0)).count() == 0
    assert prefix_forest.nearest(table.limit(0), table).count() == 0


def test_links_connect_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(500, 500), (399, 401)]
    found = dict(map(tuple, connect(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 400)}, 401: 100}
