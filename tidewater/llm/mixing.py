"""Mix documents to target weights along a tree, such as domain, language and source.

The token budget flows from the root to the leaves in proportion to the weights.  A node can take
no more than its leaves hold in all their epochs; what it can't take goes to its siblings, and only
what these can't take either goes to the siblings of its ancestors.  Each leaf then gives whole
epochs and the first part of one more, whose order is drawn by a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stable
from tidewater.sources.tables import read_table

#: An epoch's order has 2**12 bins; only the bin in which a leaf's budget ends is sorted row by row.
BIN_BITS = 12

#: Documents by length, in tokens.
FORMS = {"notes": 64, "articles": 2048}
#: Relative weights of the documents' tree; names that aren't listed weigh 1.
WEIGHTS = {"domain": {"notes": 1, "articles": 6, "books": 3},
           "lang": {"en": 5, "de": 2, "fr": 2, "es": 1},
           "source": {}}


def estimated_tokens(text: str = "text") -> Column:
    """A quarter of the text's bytes, rounded up: close to byte-pair counts, without a tokenizer."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def form(tokens: Column) -> Column:
    """The documents' top level: what kind of text they are, going by length."""
    return (F.when(tokens < FORMS["notes"], "notes")
            .when(tokens < FORMS["articles"], "articles").otherwise("books"))


def share_out(nodes: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """Deal each parent's ``budget`` to its nodes by ``weight``, none above its ``capacity``.

    Nodes in order of capacity by weight fill up first; the others share what is left.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", (F.col("budget") - before) / others)
    left = F.when(F.col("capacity") > F.col("weight") * F.col("rate"), F.col("rate"))
    return (rated.withColumn("rate", F.max(left).over(family))
            .withColumn("budget", F.when(F.col("rate").isNull(), F.col("capacity"))
                        .otherwise(F.least("capacity", F.col("weight") * F.col("rate"))))
            .select(*parent, name, "budget"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 size: float, epochs: int) -> DataFrame:
    """Tokens that each leaf has to give, from the ``tokens`` that it holds."""
    def weight(level: str) -> Column:
        stated = [F.lit(x) for name, w in weights.get(level, {}).items() for x in (name, float(w))]
        listed = F.create_map(*stated)[F.col(level)] if stated else F.lit(None).cast("double")
        return F.coalesce(listed, F.lit(1.0))

    for level in levels:
        leaves = leaves.where(weight(level) > 0)
    leaves = leaves.where("tokens > 0").withColumn("capacity", F.col("tokens") * float(epochs))
    budgets = leaves.agg((F.sum("tokens") * float(size)).alias("budget"))
    for depth, level in enumerate(levels):
        parent = list(levels[:depth])
        nodes = (leaves.groupBy(*parent, level).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("weight", weight(level)))
        nodes = nodes.join(budgets, parent) if parent else nodes.join(budgets, F.lit(True))
        budgets = share_out(nodes, parent, level)
    return leaves.join(budgets, list(levels))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        size: float = 1.0, epochs: int = 2, seed: int = 17, id_column: str = "doc_id",
        text_column: str = "text") -> DataFrame:
    """The documents with the struct ``mixed``: names by level, ``tokens`` and ``copies``.

    ``levels`` names the tree's levels from the root and how to read them from a document; a null
    name counts as the empty one.  ``weights`` holds relative weights by level and name: 1 where
    none is stated, 0 leaves a node out.  The mixture has ``size`` times the tokens of the
    documents, or all that the leaves can give in ``epochs`` repetitions, if that is less.  In a
    leaf's last epoch documents are taken in seeded order as long as they fit; equal rows go
    together.  Documents that aren't taken have 0 copies; texts without tokens have none.

    Rows are never gathered by leaf: sums by leaf and bin give the hash up to which a leaf's
    documents are taken, and that small table meets the documents where they are.
    """
    names = list(levels)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "mixed"]).alias("row")
    tree = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]
    tagged = docs.select(*tree, estimated_tokens(text_column).alias("tokens"),
                         F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw"), whole_row)
    slim = stable(tagged.select(*names, "tokens", "draw"))
    leaves = stable(leaf_budgets(slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")),
                                 names, weights, size, epochs)
                    .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                    .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                    .select(*names, "whole", "rest"))

    place = F.xxhash64("draw", "whole")  # each epoch has an order of its own
    in_bin = F.shiftrightunsigned(place, 64 - BIN_BITS)
    placed = (slim.join(leaves, names).where("rest > 0")
              .select(*names, "rest", "tokens", place.alias("place"), in_bin.alias("bin")))
    by_bin = placed.groupBy(*names, "rest", "bin").agg(F.sum("tokens").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy(*names).orderBy("bin"))
    ends = (by_bin.withColumn("so_far", so_far).where("so_far > rest")
            .groupBy(*names).agg(F.min(F.struct("bin", "so_far", "held")).alias("end"))
            .select(*names, "end.bin", (F.col("end.so_far") - F.col("end.held")).alias("before")))
    in_order = Window.partitionBy(*names).orderBy(unsigned(F.col("place")))
    last = (placed.join(ends, [*names, "bin"])
            .withColumn("so_far", F.col("before") + F.sum("tokens").over(in_order))
            .groupBy(*names, "bin")
            .agg(F.max(F.when(F.col("so_far") <= F.col("rest"), unsigned(F.col("place")))).alias("last")))
    plan = stable(leaves.join(last, names, "left").select(*names, "whole", "bin", "last"))

    own = F.xxhash64("draw", "whole")
    own_bin = F.shiftrightunsigned(own, 64 - BIN_BITS)
    taken = F.coalesce((own_bin < F.col("bin"))
                       | ((own_bin == F.col("bin")) & (unsigned(own) <= F.col("last"))), F.lit(False))
    copies = F.when(F.col("tokens") > 0, F.coalesce(F.col("whole") + taken.cast("long"), F.lit(0))).otherwise(0)
    mixed = F.struct(*names, "tokens", copies.cast("int").alias("copies")).alias("mixed")
    return tagged.join(plan, names, "left").select("row.*", mixed)


def unsigned(hash_value: Column) -> Column:
    """An order of 64-bit hashes in which the highest bits come first as a positive number."""
    return hash_value.bitwiseXOR(F.lit(-(1 << 63)))


def document_tree() -> dict[str, Column]:
    """The documents' levels: what kind of text, in which language, from which source."""
    return {"domain": form(estimated_tokens()), "lang": F.col("lang"), "source": F.col("source")}


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document enters a training mixture with the production weights."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    return (mix(docs, document_tree(), WEIGHTS).where("mixed.copies > 0")
            .select("doc_id", "mixed.*"))
