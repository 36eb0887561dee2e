"""What the vector operators share: which vectors count, and how to hand them to numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, **others: str) -> DataFrame:
    """Rows (``id``, ``vector``, its ``dims`` and ``others`` by new and old name) that can be compared.

    Left out are null ids, and vectors that are null, zero, or hold null or non-finite numbers.  A
    vector is compared with those that have as many ``dims``.  Of rows with the same id the one with
    the smallest vector counts.
    """
    vector = F.col(vector_column)
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.where(F.col(id_column).isNotNull() & good & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_column).alias("id"), vector.alias("vector"),
                    *[F.col(old).alias(new) for new, old in others.items()]))
    row = F.min(F.struct("vector", *others)).alias("row")
    return rows.groupBy("id").agg(row).select("id", "row.*", F.size("row.vector").alias("dims"))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column in double precision, one a row."""
    return np.stack(column.to_list()).astype(np.float64)


def bounded_sample(rows: DataFrame, most: int, total: int) -> np.ndarray:
    """About ``most`` vectors, drawn by a hash of their ids, as a matrix on the driver."""
    share = min(1.0, most / max(1, total))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = drawn.select("id", "vector").toPandas().sort_values("id")
    return matrix(found["vector"]) if len(found) else np.zeros((0, 1))
