import numpy as np
import pytest
from oracle import duck


def _points(root):
    con = duck(root)
    rows = con.execute("SELECT vec_id, embedding, label FROM embeddings").fetchall()
    keep = [(v, np.array(e, dtype=float), lab) for v, e, lab in rows
            if e is not None and len(e) == 64 and all(x is not None and x == x for x in e)]
    return keep


def test_network_learns_separable_classes(spark):
    from tidewater.operators import network

    draw = np.random.default_rng(6)
    # invented points; 70% belong to class 0
    y = (np.arange(400) % 10 >= 7).astype(int)
    x = draw.normal(size=(400, 4)) + 4 * y[:, None]
    rows = [(a.tolist(), int(b), "validation" if i % 4 == 0 else "train") for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, y int, split string")
    net, history = network.train(df, 4, 9, 2, [(60, 0.05)])
    assert len(history) == 60 and history[-1][3]["validation"][0] > 0.95
    last = network.epoch_sums(df.coalesce(1), net, {}, 2)["train"]
    assert history[-1][3]["train"][1] == pytest.approx(last["loss"] / last["n"])


def test_gradients_of_many_tasks_come_back_as_one(spark):
    from tidewater.operators import network

    draw = np.random.default_rng(4)
    rows = [(x.tolist(), i % 2, "train" if i % 3 else "validation") for i, x in enumerate(draw.normal(size=(200, 3)))]
    df = spark.createDataFrame(rows, "x array<double>, y int, split string")
    net = network.Network.init(3, 5, 2)
    whole = network.epoch_sums(df.coalesce(1), net, {1: 2.0}, 2)
    dealt = network.epoch_sums(df.repartition(70), net, {1: 2.0}, 2, tasks=70)
    assert whole.keys() == dealt.keys() == {"train", "validation"}
    for split, sums in whole.items():
        assert dealt[split]["grad"] == pytest.approx(sums["grad"])
        assert all(dealt[split][name] == pytest.approx(sums[name]) for name in network.SUMS)
