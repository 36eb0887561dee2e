"""Find near-duplicate vectors and keep one of each group.

Spherical k-means deals the vectors to cells.  Near-duplicates can lie on both sides of a border, so
a vector also visits every later cell whose border is within reach: no link can be missed.  Cells
are compared in blocks by matrix products; a block hands on numbers of links and its own groups,
never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.links import block_links, connect
from tidewater.llm.vectors import bounded_sample, matrix, usable_vectors
from tidewater.session import ship_package, stable
from tidewater.sources.tables import read_table

#: Vectors in a block: a product of two blocks takes 32 MB.
BLOCK = 2048


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def spherical_means(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` cells, by repeated assignment to the closest in angle."""
    if not len(sample):
        return np.zeros((1, 1))
    units = unit_rows(sample)
    centres = units[np.random.default_rng(4).permutation(len(units))[:cells]]
    for _ in range(rounds):
        home = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        sizes = np.sqrt((sums ** 2).sum(axis=1))
        centres = np.where(sizes[:, None] > 1e-12, sums / np.maximum(sizes, 1e-12)[:, None], centres)
    return np.unique(centres, axis=0)


def cells_of(units: np.ndarray, centres: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each cell the rows that live in it or visit it, and which of them live there."""
    near = units @ centres.T
    home = near.argmax(axis=1)
    rows = np.arange(len(units))
    for cell in range(len(centres)):
        apart = np.sqrt(((centres[home] - centres[cell]) ** 2).sum(axis=1))
        visits = (home < cell) & (near[rows, home] - near[:, cell] <= reach * apart + 1e-9)
        here = np.flatnonzero(visits | (home == cell))
        yield cell, here, home[here] == cell


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector between two blocks (or within one), and its group's smallest id there."""
    linked = unit_rows(matrix(left["vector"])) @ unit_rows(matrix(right["vector"])).T >= least
    linked &= left["lives"].to_numpy()[:, None] | right["lives"].to_numpy()[None, :]
    if left is right:
        np.fill_diagonal(linked, False)
    return block_links(linked, left, right)


def group_vectors(table: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                  vector_column: str = "embedding", label_column: str = "label",
                  sample: int = 20_000, most_cells: int = 256) -> DataFrame:
    """For every row its number of links, its group and whether it is the one to keep.

    Two vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is ``least`` or more.  ``component_id`` is the smallest id that links lead to;
    ``kept`` marks that row.  Vectors that can't be compared (see ``usable_vectors``) and rows
    without a label have no links and stay.  Equal vectors are compared once.

    Vectors are compared with those that have as many numbers.  The cells' centres are fitted on about
    ``sample`` vectors of the commonest size, and all others of a size share a cell; cells decide only
    how much work is saved, not which links are found.  A cell's vectors are split into blocks, so a cell may hold
    any share of the rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = usable_vectors(table.where(F.col(label_column).isNotNull()), id_column, vector_column,
                          label=label_column)
    key = F.struct(F.xxhash64("label", "vector").alias("k1"), F.hash("vector", "label").alias("k2"))
    rows = stable(rows.withColumn("key", key))
    once = stable(rows.groupBy("key").agg(F.min(F.struct("id", "vector", "label", "dims")).alias("row"),
                                          F.count("*").alias("copies"))
                  .select("key", "row.*", "copies"))
    common = once.groupBy("dims").agg(F.count("*").alias("held"), F.count_distinct("label").alias("labels"))
    dims, size, labels = common.orderBy(F.desc("held"), "dims").first() or (0, 0, 1)
    cells = int(np.clip(size // (labels * BLOCK), 1, most_cells))
    centres = spherical_means(bounded_sample(once.where(F.col("dims") == dims), sample, size), cells)
    reach = float(np.sqrt(2 - 2 * least))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usual = batch["dims"] == dims
            yield batch[~usual].assign(cell=0, lives=True)
            if usual.any():
                batch = batch[usual]
                for cell, here, lives in cells_of(unit_rows(matrix(batch["vector"])), centres, reach):
                    yield batch.iloc[here].assign(cell=cell, lives=lives)

    label_type = once.schema["label"].dataType.simpleString()
    vector_type = once.schema["vector"].dataType.simpleString()
    columns = f"id long, vector {vector_type}, label {label_type}, dims int, copies long, cell int, lives boolean"
    placed = stable(once.select(F.col("id").cast("long"), "vector", "label", "dims", "copies").mapInPandas(place, columns))
    blocks = (placed.groupBy("label", "dims", "cell").agg(F.count("*").alias("held"))
              .select("label", "dims", "cell", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks")))
    tiled = (placed.join(blocks, ["label", "dims", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = tile["low"].iloc[0], tile["high"].iloc[0]
        left = tile[tile["block"] == low]
        right = left if low == high else tile[tile["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "first": []}).astype("int64")
        return compare_blocks(left, right, least)

    found = stable(tiled.select("id", "vector", "label", "dims", "copies", "cell", "lives", "block", "low", "high")
                   .groupBy("label", "dims", "cell", "low", "high").applyInPandas(compare, "id long, links long, first long"))
    groups = connect(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_key = (once.join(totals, "id", "left")
              .join(groups.withColumnRenamed("member", "id"), "id", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("first", "id").alias("component_id")))
    linked = rows.select("id", "key").join(by_key, "key").select("id", "n_links", "component_id")
    every = table.select(F.col(id_column).alias("row_id"))
    own = F.coalesce("component_id", "row_id")
    return every.join(linked, F.col("row_id") == F.col("id"), "left").select(
        F.col("row_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("row_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among the embeddings, to keep one vector of each."""
    return group_vectors(read_table(spark, tables, "embeddings"))
