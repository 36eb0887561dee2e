"""Groups of rows that links connect, found by rounds of joins."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stable


def connect(links: DataFrame) -> DataFrame:
    """The smallest member of each linked row's group, from links (``a``, ``b``) in any direction.

    Returns ``member`` and ``first`` for every row that has a link to another one; the group's
    smallest member is included.  Each round ties every row's neighbours to the smallest of them,
    first the larger neighbours, then the smaller ones, until nothing changes.  A row with very
    many links is never gathered: its smallest neighbour is an aggregate, joined back to the links.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = stable(links), None
    while (now := fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = tie(both, larger=True)
        links = stable(tie(links, larger=False))
    firsts = links.select(F.col("b").alias("member"), F.col("b").alias("first")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("first")).unionByName(firsts)


def tie(links: DataFrame, larger: bool) -> DataFrame:
    """Links from the neighbours of each ``a`` to the smallest of them and ``a`` itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("of"), F.least("a", "least").alias("least"))
    tied = links.join(least, F.col("a") == F.col("of"))
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select(F.col("of").alias("a"), F.col("least").alias("b"))
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return tied.where("a <> b").distinct()


def fingerprint(links: DataFrame) -> tuple[int, int]:
    """Number and checksum of the links, to see whether a round changed them."""
    row = links.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
    return row[0], row[1] or 0


def block_links(linked: np.ndarray, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Links of each row of two blocks, weighted by ``copies``, and its group's smallest id there.

    ``linked`` has a row for each row of ``left`` and a column for each of ``right``; for links
    within one block both are the same frame.  Rows without links are left out.
    """
    ids = [left["id"].to_numpy(), right["id"].to_numpy()]
    counts = [linked @ right["copies"].to_numpy(np.float64), left["copies"].to_numpy(np.float64) @ linked]
    groups, top = [ids[0].copy(), ids[1].copy()], np.iinfo(np.int64).max
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    core = linked[np.ix_(rows, columns)]
    while len(rows):
        first = np.minimum(groups[0][rows], np.where(core, groups[1][columns][None, :], top).min(axis=1))
        second = np.minimum(groups[1][columns], np.where(core, first[:, None], top).min(axis=0))
        if (first == groups[0][rows]).all() and (second == groups[1][columns]).all():
            break
        groups[0][rows], groups[1][columns] = first, second
    found = pd.concat([pd.DataFrame({"id": ids[i], "links": counts[i].astype(np.int64), "first": groups[i]})
                       for i in ([0] if left is right else [0, 1])])
    return found[found["links"] > 0]
