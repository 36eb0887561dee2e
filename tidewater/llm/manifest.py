"""A Merkle manifest of documents: one root digest that stands for every value of every document.

The documents of each source form a tree, whose nodes are digests of up to three nodes below; the
sources' top nodes form one more tree, whose top is the root.  Whoever holds the root can check a
single document: its digest, folded with the siblings on the way up, must give the root again.

The trees' levels are built one after the other and stored as rows that name their parent.  A
recursive query then takes every document from its leaf to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import broadcast_if_small, positions
from tidewater.session import stable

#: Nodes that share a parent, and their digests' length in bytes.
RUN, DIGEST = 3, 32
#: More levels than all trees have together, and the level on which the sources' own tree begins.
LEVELS, SOURCES = 64, 40
#: Nodes that are broadcast together; each step of the climb does so anew.
UPPER = 20_000

#: One row for each document and step: the digest so far, and the siblings that the step added.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT leaf, step, parent, place, folded, siblings FROM {{leaves}}
    UNION ALL
    SELECT leaf, step + 1, above.parent, above.place,
           unhex(sha2(lower(hex(concat(substring(run, 1, {DIGEST} * climb.place), folded,
                                       substring(run, {DIGEST} * climb.place + {DIGEST + 1})))), 256)),
           concat(substring(run, 1, {DIGEST} * climb.place), substring(run, {DIGEST} * climb.place + {DIGEST + 1}))
    FROM climb JOIN {{nodes}} AS above ON climb.parent = above.node)
SELECT * FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """``leaves`` in order, the ``nodes`` above them, each source's ``subroots``, and the ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def digest(values: Sequence[Column]) -> Column:
    """SHA-256 over values that are told apart by their byte counts; a null counts as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def hexadecimal(binary: Column) -> Column:
    return F.lower(F.hex(binary))


def node_name(tree: Column, level: int, place: Column, base: int = 0) -> Column:
    """A node's number: the first leaf below it, counted over all trees, and its level."""
    return (tree + place * RUN ** level) * LEVELS + base + level


def linked(nodes: DataFrame, level: int, base: int = 0) -> DataFrame:
    """Nodes of a level with their number, their parent's number and their place below it."""
    alone = F.col("size") == 1
    up = node_name(F.col("tree"), level + 1, F.floor(F.col("at") / RUN), base)
    return (nodes.withColumn("node", node_name(F.col("tree"), level, F.col("at"), base))
            .withColumn("parent", F.when(alone, F.col("tree_parent")).otherwise(up))
            .withColumn("place", F.when(alone, F.col("tree_place")).otherwise(F.col("at") % RUN).cast("int")))


def grow(leaves: DataFrame, base: int = 0) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, each written once, and the node that remains of every tree.

    ``leaves`` holds the ``tree``, its number of nodes ``size``, the place ``at`` in it and the
    ``digest``; ``tree_parent`` and ``tree_place`` say where the tree's top belongs.  A node's
    siblings are at most two, so no group is large.
    """
    level, largest = leaves, leaves.agg(F.max("size")).first()[0] or 1
    levels, tops = [], leaves.where("size = 1")
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
        runs = (level.where("size > 1")
                .groupBy("tree", "tree_parent", "tree_place", F.ceil(F.col("size") / RUN).alias("size"),
                         F.floor(F.col("at") / RUN).alias("at"))
                .agg(F.concat(*[F.coalesce(F.get(run, F.lit(i)), F.lit(b"")) for i in range(RUN)]).alias("run")))
        level = stable(linked(runs.withColumn("digest", F.unhex(F.sha2(hexadecimal(F.col("run")), 256))),
                              len(levels) + 1, base))
        levels.append(level)
        tops = tops.select(leaves.columns).union(level.where("size = 1").select(leaves.columns))
        largest = -(-largest // RUN)
    return levels, tops


def build(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
          id_column: str = "doc_id", source_column: str = "source",
          found: Mapping[str, Column] | None = None) -> Manifest:
    """The manifest of documents, with the ``columns`` that their digests cover.

    ``found`` gives values that some columns have now, such as those of a copy of the table; each
    leaf then keeps a second digest over these, which :func:`prove` holds against the root.

    Leaves ascend by id within a source, and sources ascend bytewise; nulls come first.  Rows that
    share an id are ordered by digest, and each is a leaf.  An empty table has no root.
    """
    now = {name: F.col(name) for name in columns} | dict(found or {})
    hashed = stable(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.unhex(digest([F.col(name) for name in columns])).alias("digest"),
        F.unhex(digest([now[name] for name in columns])).alias("found")))
    placed = positions(hashed, [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), "digest"], out="leaf")
    sources = placed.groupBy("source").agg(F.min("leaf").alias("tree"), F.count("*").alias("size"))
    sources = stable(positions(sources, ["tree"], out="number").withColumnRenamed("source", "name"))
    n_leaves, n_sources = sources.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    # the tree of the sources stands behind all leaves
    last, number = F.lit(n_leaves).cast("long"), F.col("number")
    several = F.lit(n_sources > 1)
    sources = (sources.withColumn("tree_parent", F.when(several, node_name(last, 1, F.floor(number / RUN), SOURCES)))
               .withColumn("tree_place", F.when(several, (number % RUN).cast("int"))))
    leaves = stable(linked(placed.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name")))
                           .withColumn("at", F.col("leaf") - F.col("tree")), 0))
    trees, subroots = grow(leaves.select("tree", "tree_parent", "tree_place", "size", "at", "digest"))
    subroots = stable(subroots.select("tree", "digest").join(sources.select("tree", "number"), "tree"))
    above, top = grow(subroots.select(last.alias("tree"), F.lit(None).cast("long").alias("tree_parent"),
                                      F.lit(None).cast("int").alias("tree_place"),
                                      F.lit(n_sources).cast("long").alias("size"),
                                      F.col("number").alias("at"), "digest"), SOURCES)
    nodes = leaves.limit(0).select("node", "parent", "place", F.col("digest").alias("run"))
    for level in [*trees, *above]:
        nodes = nodes.union(level.select("node", "parent", "place", "run"))
    root = top.select(hexadecimal(F.col("digest"))).first()
    return Manifest(leaves, stable(nodes), subroots.select("tree", hexadecimal(F.col("digest")).alias("subroot")),
                    root[0] if root else None)


def climb(leaves: DataFrame, nodes: DataFrame, most: int) -> DataFrame:
    """All steps of all leaves up to the root.

    Near the root many leaves share a parent, so the upper levels are broadcast: as many of them as
    hold ``most`` nodes together.  The levels below are climbed first, by shuffled joins; there a
    parent is shared by few leaves.
    """
    spark = leaves.sparkSession
    counts = dict(nodes.groupBy((F.col("node") % LEVELS).cast("int")).count().collect())
    low = 0
    while sum(n for level, n in counts.items() if level > low) > most:
        low += 1
    upper = F.broadcast(nodes.where(F.col("node") % LEVELS > low))
    if not low:
        return spark.sql(CLIMB, leaves=leaves, nodes=upper)
    below = stable(spark.sql(CLIMB, leaves=leaves, nodes=nodes.where(F.col("node") % LEVELS <= low)))
    ended = F.coalesce(F.col("parent") % LEVELS > low, F.lit(True))
    return below.where(~ended).union(spark.sql(CLIMB, leaves=below.where(ended), nodes=upper))


def prove(manifest: Manifest, most: int = UPPER) -> DataFrame:
    """One row per document: digests, siblings on the way to the root, and what its values now fold to.

    ``proof`` lists the siblings' digests from the leaf upwards, those of one level from left to right.
    ``verified`` says if the document's values still give the manifest's root.
    """
    start = manifest.leaves.select("leaf", F.lit(0).alias("step"), "parent", "place", F.col("found").alias("folded"),
                                   F.lit(b"").alias("siblings"))
    proofs = (climb(start, manifest.nodes, most).groupBy("leaf")
              .agg(F.array_sort(F.collect_list(F.struct("step", "siblings")))["siblings"].alias("runs"),
                   hexadecimal(F.max_by("folded", "step")).alias("folded_root")))
    siblings = F.flatten(F.transform("runs", lambda run: F.regexp_extract_all(
        hexadecimal(run), F.lit(f".{{{2 * DIGEST}}}"), F.lit(0))))
    root = F.lit(manifest.root).cast("string")
    return (manifest.leaves.select("leaf", "id", "tree", hexadecimal(F.col("digest")).alias("digest"))
            .join(proofs, "leaf").join(broadcast_if_small(manifest.subroots), "tree")
            .select("id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), siblings.alias("proof"),
                    "folded_root", (F.col("folded_root") == root).alias("verified")))
