"""A one-hidden-layer softmax network trained by data-parallel gradient descent.

Each epoch is one Spark job: every partition computes the class-weighted
cross-entropy gradient of its rows with NumPy (Arrow batches via
``mapInPandas``); the partitions' sums are added up in the cluster, a few dozen
at a time, so the driver gets one gradient whatever their number and takes an
Adam step on the few hundred weights.  The same pass also reports loss and
accuracy of every split at the current weights, so a training history costs no
extra jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Network:
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    adam: dict = field(default_factory=dict)

    @staticmethod
    def init(n_in: int, hidden: int, n_out: int, seed: int = 7) -> "Network":
        rng = np.random.default_rng(seed)
        lim1, lim2 = np.sqrt(6 / (n_in + hidden)), np.sqrt(6 / (hidden + n_out))
        return Network(rng.uniform(-lim1, lim1, (n_in, hidden)), np.zeros(hidden),
                       rng.uniform(-lim2, lim2, (hidden, n_out)), np.zeros(n_out))

    def params(self) -> list[np.ndarray]:
        return [self.w1, self.b1, self.w2, self.b2]


def forward(net_params, x: np.ndarray):
    w1, b1, w2, b2 = net_params
    h_pre = x @ w1 + b1
    h = np.maximum(h_pre, 0)
    z = h @ w2 + b2
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    p = e / e.sum(axis=1, keepdims=True)
    return h_pre, h, p


SUMS = ["n", "wsum", "loss", "correct"]
SUMS_SCHEMA = "split string, n double, wsum double, loss double, correct double, grad array<double>"
#: Tasks whose sums are added by one task of the next level.
FAN_IN = 32


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of sums for each split."""
    return pd.DataFrame([{"split": split, **part[SUMS].sum(), "grad": np.sum(np.stack(part["grad"]), axis=0)}
                         for split, part in rows.groupby("split")])


def _partial(it, params, weights, n_out):
    """The sums of all rows of a task."""
    done = [_added(sums) for sums in _batch_sums(it, params, weights, n_out)]
    if done:
        yield _added(pd.concat(done))


def _batch_sums(it, params, weights, n_out):
    w1, b1, w2, b2 = params
    for pdf in it:
        if pdf.empty:
            continue
        rows = []
        for split, part in pdf.groupby("split"):
            x = np.stack(part["x"].to_numpy()).astype(float)
            y = part["y"].to_numpy().astype(int)
            sw = np.array([weights.get(int(c), 1.0) for c in y])
            h_pre, h, p = forward(params, x)
            onehot = np.eye(n_out)[y]
            loss = float(-(np.log(np.clip(p[np.arange(len(y)), y], 1e-12, 1.0))).sum())
            correct = float((p.argmax(axis=1) == y).sum())
            g = (p - onehot) * sw[:, None]
            gw2 = h.T @ g
            gb2 = g.sum(axis=0)
            gh = (g @ w2.T) * (h_pre > 0)
            gw1 = x.T @ gh
            gb1 = gh.sum(axis=0)
            flat = np.concatenate([gw1.ravel(), gb1, gw2.ravel(), gb2])
            rows.append({"split": split, "n": float(len(y)), "wsum": float(sw.sum()), "loss": loss,
                         "correct": correct, "grad": flat})
        yield pd.DataFrame(rows)


def epoch_sums(data: DataFrame, net: Network, weights: dict[int, float], n_out: int, tasks: int = 1) -> dict:
    """One pass over ``data`` (columns x array<double>, y int, split string), which has ``tasks`` partitions."""
    params = [p.copy() for p in net.params()]
    sums = data.mapInPandas(lambda it: _partial(it, params, weights, n_out), SUMS_SCHEMA)
    if tasks > 1:
        sums = sums.withColumn("task", F.spark_partition_id())
    while tasks > 1:
        # the rows of up to FAN_IN tasks meet; the last level has one group
        tasks = -(-tasks // FAN_IN)
        sums = (sums.groupBy(F.floor(F.col("task") / FAN_IN).alias("task"))
                .applyInPandas(lambda key, rows: _added(rows).assign(task=key[0]), f"{SUMS_SCHEMA}, task long"))
    return {r["split"]: {**{c: r[c] for c in SUMS}, "grad": np.array(r["grad"])} for r in sums.collect()}


def adam_step(net: Network, grad: np.ndarray, rate: float, b1=0.9, b2=0.999, eps=1e-7) -> None:
    st = net.adam
    st["t"] = st.get("t", 0) + 1
    st["m"] = b1 * st.get("m", np.zeros_like(grad)) + (1 - b1) * grad
    st["v"] = b2 * st.get("v", np.zeros_like(grad)) + (1 - b2) * grad * grad
    m_hat = st["m"] / (1 - b1 ** st["t"])
    v_hat = st["v"] / (1 - b2 ** st["t"])
    step = rate * m_hat / (np.sqrt(v_hat) + eps)
    shapes = [p.shape for p in net.params()]
    offset = 0
    for p, shape in zip(net.params(), shapes):
        size = int(np.prod(shape))
        p -= step[offset:offset + size].reshape(shape)
        offset += size


def train(data: DataFrame, n_in: int, hidden: int, n_out: int, stages: list[tuple[int, float]],
          weights: dict[int, float] | None = None, seed: int = 7, train_split: str = "train",
          rows_per_task: int = 100_000):
    """Full-batch training over ``stages`` of (epochs, learning rate).

    Returns the network and one history row per epoch with loss and accuracy
    of every split, measured at the weights that the epoch ended with: the pass
    that gives one epoch's gradient also measures the epoch before.
    """
    weights = weights or {}
    net = Network.init(n_in, hidden, n_out, seed)
    data = data.select(F.col("x").cast("array<double>").alias("x"), F.col("y").cast("int").alias("y"), "split")
    # about one partition per rows_per_task rows: every epoch is one job over these
    # partitions, so tiny inputs should not pay for many near-empty tasks
    n_rows = data.count()
    parts = max(1, -(-n_rows // rows_per_task))
    parts = min(parts, data.rdd.getNumPartitions())
    data = data.coalesce(parts).persist()
    history = []
    sums = epoch_sums(data, net, weights, n_out, parts)
    for stage, (epochs, rate) in enumerate(stages, start=1):
        for epoch in range(1, epochs + 1):
            tr = sums.get(train_split)
            if tr is None or tr["wsum"] == 0:
                break
            adam_step(net, tr["grad"] / tr["wsum"], rate)
            sums = epoch_sums(data, net, weights, n_out, parts)
            history.append((stage, epoch, rate, {k: (v["correct"] / v["n"], v["loss"] / v["n"])
                                                 for k, v in sums.items()}))
    data.unpersist()
    return net, history


def predict_proba(df: DataFrame, net: Network, x: str = "x") -> DataFrame:
    """Adds ``probability`` (array of class probabilities) with a pandas UDF."""
    params = [p.copy() for p in net.params()]

    @F.pandas_udf("array<double>")
    def proba(col: pd.Series) -> pd.Series:
        if col.empty:
            return pd.Series([], dtype=object)
        _, _, p = forward(params, np.stack(col.to_numpy()).astype(float))
        return pd.Series(list(p))

    return df.withColumn("probability", proba(F.col(x)))
