"""Find the vectors with the largest inner products through a forest of hash prefixes.

Each tree gives every vector a long string of bits: on which sides of random planes it lies.  The
strings stand in sorted order, so the vectors that share a prefix with a query are neighbours.  A
search goes down each tree to the longest prefix that still matches, then up in all trees at the
same time, a bit shorter at each step, until it has met enough vectors.  These are compared exactly.

The vectors are dealt to shards of bounded size with a forest each.  A task builds a shard's forest
once and then answers all queries, which follow in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.vectors import bounded_sample, matrix, usable_vectors
from tidewater.session import ship_package, stable
from tidewater.sources.tables import read_table

#: Vectors in a shard, and vectors of one size that are few enough to compare them all.
SHARD, FEW = 16_384, 500
TREES, BITS = 64, 32
#: Entries that a search may meet for each vector in the shard, all trees together.
EFFORTS = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0, 8.0, 16.0, float(TREES))


def bit_strings(vectors: np.ndarray, longest: float, planes: np.ndarray) -> np.ndarray:
    """Each vector's string in each tree, the first bit highest.

    A coordinate is added that gives all vectors the length ``longest``; the angle to a query, which
    has 0 there, then falls as the inner product grows.
    """
    missing = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
    out = np.empty((len(vectors), TREES), np.uint32)
    for tree in range(TREES):
        sides = np.column_stack([vectors, missing]) @ planes[tree] > 0
        out[:, tree] = np.packbits(sides, axis=1).view(">u4")[:, 0]
    return out


def random_planes(size: int) -> np.ndarray:
    return np.random.default_rng(12).normal(size=(TREES, size + 1, BITS))


@dataclass
class PrefixForest:
    """The forest of one shard; ``longest`` is the length of the longest vector in any shard."""
    ids: np.ndarray
    vectors: np.ndarray
    longest: float

    def __post_init__(self):
        self.planes = random_planes(self.vectors.shape[1])
        strings = bit_strings(self.vectors, self.longest, self.planes)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.strings = np.sort(strings, axis=0).T.copy()

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of the matching strings by prefix length, tree and query."""
        longest = np.sqrt((queries ** 2).sum(axis=1)).max()
        planes = self.planes.copy()
        planes[:, -1] = 0
        asked = bit_strings(queries, longest, planes).T
        low = np.zeros((BITS + 1, TREES, len(queries)), np.int32)
        high = np.full_like(low, len(self.ids))
        for bits in range(1, BITS + 1):
            rest = np.uint32((1 << (BITS - bits)) - 1)
            for tree in range(TREES):
                low[bits, tree] = np.searchsorted(self.strings[tree], asked[tree] & ~rest, "left")
                high[bits, tree] = np.searchsorted(self.strings[tree], asked[tree] | rest, "right")
        return low, high

    def candidates(self, queries: np.ndarray, effort: float, least: int = 1):
        """For each query the places of the vectors that its search meets, ``least`` of them or all."""
        low, high = self.ranges(queries)
        wanted = effort * len(self.ids)
        met = (high - low).sum(axis=1)  # by prefix length and query
        for query in range(len(queries)):
            bits = int(np.flatnonzero(met[:, query] >= min(wanted, met[0, query])).max())
            seen = np.zeros(len(self.ids), bool)
            total = met[bits + 1, query] if bits < BITS else 0
            for tree in range(TREES):  # the last step up goes tree by tree
                depth = bits if total < wanted else bits + 1
                start, end = low[depth, tree, query], high[depth, tree, query]
                if depth == bits and bits < BITS:
                    total += end - start - (high[bits + 1, tree, query] - low[bits + 1, tree, query])
                seen[self.order[tree, start:end]] = True
            while bits and np.count_nonzero(seen) < least:
                bits -= 1
                for tree in range(TREES):
                    seen[self.order[tree, low[bits, tree, query]:high[bits, tree, query]]] = True
            yield np.flatnonzero(seen)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, effort: float) -> pd.DataFrame:
        """The ``k`` best of each query's candidates, equals by smaller id, without the query itself."""
        found = []
        for own, query, places in zip(ids, queries, self.candidates(queries, effort, k + 1), strict=True):
            places = places[self.ids[places] != own]
            scores = self.vectors[places] @ query
            if len(places) > k:  # all that may still be equal to the k-th go on
                edge = np.partition(scores, -k)[-k]
                places = places[scores >= edge - 1e-9 * max(1.0, abs(edge))]
            scores = np.einsum("ij,j->i", self.vectors[places], query)  # equal vectors, equal sums
            best = np.lexsort((self.ids[places], -scores))[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": self.ids[places[best]], "score": scores[best]}))
        return pd.concat(found)


def choose_effort(sample: np.ndarray, total: int, longest: float, k: int, recall: float) -> float:
    """The least effort at which searches in a sample find ``recall`` of the true neighbours.

    The neighbours asked for are as many as the ``k`` nearest of all vectors leave in a sample.
    """
    if len(sample) < 2:
        return EFFORTS[-1]
    forest = PrefixForest(np.arange(len(sample)), sample, longest)
    asked = np.random.default_rng(8).permutation(len(sample))[:200]
    near = int(np.clip(np.ceil(k * len(sample) / max(total, 1)), 1, len(sample) - 1))
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    truth = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    for effort in EFFORTS[:-1]:
        hits = [np.isin(t, places).mean() for t, places in
                zip(truth, forest.candidates(sample[asked], effort), strict=True)]
        if np.mean(hits) >= recall:
            return effort
    return EFFORTS[-1]


def search_shards(batches: Iterator[pd.DataFrame], settings: dict[int, tuple[float, float]],
                  k: int) -> Iterator[pd.DataFrame]:
    """Answer the queries of each shard from its forest.

    Rows come shard by shard, first the vectors, then the queries.  ``settings`` has the length of the
    longest vector and the effort by number of ``dims``.
    """
    parts = (part for batch in batches for part in batch.groupby(["dims", "shard", "asks"]))
    forest, of = None, None
    for (dims, shard, asks), rows in groupby(parts, key=lambda part: part[0]):
        if not asks:
            held = pd.concat([part for _, part in rows])
            longest, effort = settings[dims]
            forest, of = PrefixForest(held["id"].to_numpy(), matrix(held["vector"]), longest), (dims, shard)
        elif of == (dims, shard):
            for _, part in rows:
                yield forest.search(part["id"].to_numpy(), matrix(part["vector"]), k, effort)


def nearest(table: DataFrame, asked: DataFrame, k: int = 20, recall: float = 0.95,
            id_column: str = "vec_id", vector_column: str = "embedding", sample: int = SHARD) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product for each vector of ``asked``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product in double
    precision.  Equal scores go to the smaller id; a row is no neighbour of its own id.  Vectors
    that can't be compared (see ``usable_vectors``) take no part, and only vectors of one size meet.  Every vector is indexed; how far
    searches go is fitted on about ``sample`` vectors, to find ``recall`` of the true neighbours.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = stable(usable_vectors(table, id_column, vector_column))
    queries = stable(usable_vectors(asked, id_column, vector_column))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    settings, sizes = {}, []
    for dims, total, longest in rows.groupBy("dims").agg(F.count("*"), F.max(length)).collect():
        drawn = bounded_sample(rows.where(F.col("dims") == dims), sample, total) if total > FEW else []
        settings[dims] = longest, choose_effort(drawn, total, longest, k, recall)
        sizes.append((dims, -(-total // SHARD)))
    shards = F.broadcast(spark.createDataFrame(sizes, "dims int, shards int"))  # one row for each size of vectors
    stored = (rows.join(shards, "dims")
              .select("dims", F.pmod(F.xxhash64("id", F.lit(1)), "shards").cast("int").alias("shard"),
                      F.lit(False).alias("asks"), "id", "vector"))
    sent = (queries.join(shards, "dims")
            .select("dims", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                    F.lit(True).alias("asks"), "id", "vector"))
    found = (stored.union(sent).repartition("dims", "shard").sortWithinPartitions("dims", "shard", "asks", "id")
             .mapInPandas(lambda batches: search_shards(batches, settings, k),
                          "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding, among all the others."""
    table = read_table(spark, tables, "embeddings")
    return nearest(table, table.where("vec_id % 20 = 0"))
