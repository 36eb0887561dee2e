"""How far the sources of a language differ in the words they use.

Each source gives every word of its language's vocabulary a share, and two sources are as far apart
as their shares: the squared difference of each word's shares, divided by the other source's share,
summed over all words.  The words that a source uses most above its language's average show why.

A source's share of a word depends on nothing but how often the word occurs in it.  So words are
rows of a matrix whose columns are all pairs of a source and a count, with a one where the word has
that count.  The product of its transpose with itself says how many words have any two counts in any
two sources, and each such number is priced once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import prepare_session
from tidewater.operators.ordering import broadcast_if_small
from tidewater.session import stable
from tidewater.sources.tables import read_table

#: Words are runs of ASCII letters and of all characters beyond ASCII, here as UTF-8 bytes.
WORD = re.compile(rb"[a-z\x80-\xff]+")
#: Different words that a task counts before it hands them on.
HELD = 200_000
#: Rows of a matrix block, and sources whose columns it holds.
WORDS, SOURCES = 512, 64

#: All shares of a source together, but for rounding.
WHOLE = 1_000_000_000


def count_words(batches: Iterator[pd.DataFrame], held: int) -> Iterator[pd.DataFrame]:
    """Occurrences ``n`` and documents ``docs`` of words by language and source, in parts to be summed.

    A part follows once more than ``held`` words are counted, so memory is bounded.
    """
    words, docs = defaultdict(Counter), defaultdict(Counter)

    def parts() -> Iterator[pd.DataFrame]:
        for (lang, source), counts in words.items():
            if counts:
                yield pd.DataFrame({"lang": lang, "source": source, "word": [word.decode() for word in counts],
                                    "n": list(counts.values()), "docs": [docs[lang, source][word] for word in counts]})
        words.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            found = WORD.findall(text.encode().lower())
            words[lang, source].update(found)
            docs[lang, source].update(set(found))
        if sum(map(len, words.values())) > held:
            yield from parts()
    yield from parts()


def share(count: Column, total: Column, vocabulary: Column) -> Column:
    """A word's share in billionths; every word counts once more than it occurs."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(20,0)") * WHOLE, total + vocabulary)


def price(one: Column, other: Column) -> Column:
    return F.call_function("div", (one - other) * (one - other), other)


def joint_prices(block: pd.DataFrame) -> pd.DataFrame:
    """Prices between the sources of two groups, summed over the words of a block.

    Rows without a word give the share that a source has for words it doesn't use; the others give
    the shares of the words that it uses.  The matrix product counts words, at most as many as the
    block has, so single precision is exact.
    """
    lang, left, right = block[["lang", "left", "right"]].iloc[0]
    unused = block[block["word"].isna()].sort_values("number")
    numbers, groups = unused["number"].to_numpy(), unused["group"].to_numpy()
    used = block[block["word"].notna()]
    rows, words = pd.factorize(used["word"])
    shares = np.tile(unused["share"].to_numpy(), (len(words), 1))
    shares[rows, np.searchsorted(numbers, used["number"])] = used["share"]

    levels, places = zip(*(np.unique(column, return_inverse=True) for column in shares.T))
    starts = np.cumsum([0, *map(len, levels)])
    ones = np.zeros((len(words), starts[-1]), np.float32)
    for start, place in zip(starts, places):
        ones[np.arange(len(words)), start + place] = 1
    level, owner = np.concatenate(levels), np.repeat(np.arange(len(numbers)), np.diff(starts))

    others = np.flatnonzero(groups == right)
    columns = np.flatnonzero(np.isin(owner, others))
    priced = []
    for source in np.flatnonzero(groups == left):
        joint = ones[:, starts[source]:starts[source + 1]].T @ ones[:, columns]
        own, other = joint.nonzero()
        p, q = levels[source][own], level[columns[other]]
        value = np.zeros(len(numbers), np.int64)
        np.add.at(value, owner[columns[other]], (p - q) ** 2 // q * joint[own, other].astype(np.int64))
        priced.append(pd.DataFrame({"lang": lang, "number": numbers[source], "other": numbers[others],
                                    "value": value[others], "words": len(words)}))
    return pd.concat(priced)


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, held: int = HELD,
                      together: int = SOURCES) -> DataFrame:
    """For each ``lang`` and ``source``: all other sources by distance, and the ``top`` words that stand out.

    Rows of the part ``pair`` name another source of the language as ``item``; those of the part
    ``term`` name a word that the source uses more than its language does.  ``rank`` starts at the
    largest ``value``.  A language's vocabulary has the words of ``least_docs`` documents or more.
    Tasks count ``held`` words at a time, and matrix blocks take the columns of ``together`` sources.

    Only ASCII letters are lower-cased.  A null text, language or source counts as empty; repeated
    rows count each time.  Sources without words have pairs too; in a language without vocabulary
    all distances are 0.  An empty table gives no rows.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    by_word = Window.partitionBy("lang", "word")
    # counted words come in few parts, so one shuffle serves the sums and the vocabulary
    counts = (docs.mapInPandas(lambda batches: count_words(batches, held), "lang string, source string, word string, n long, docs long")
              .repartition("lang", "word").groupBy("lang", "word", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumn("in_docs", F.sum("docs").over(by_word)).where(F.col("in_docs") >= least_docs)
              .withColumn("n_lang", F.sum("n").over(by_word))
              .withColumn("first", F.row_number().over(by_word.orderBy("source")) == 1))
    counts = stable(counts.select("lang", "source", "word", "n", "n_lang", "first"))

    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("held"), F.count_if("first").alias("firsts"))
    by_lang = Window.partitionBy("lang")
    sources = stable(docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
                     .fillna(0, ["held", "firsts"])
                     .withColumn("held_lang", F.sum("held").over(by_lang))
                     .withColumn("vocabulary", F.sum("firsts").over(by_lang))
                     .withColumn("n_sources", F.count("*").over(by_lang))
                     .withColumn("number", F.row_number().over(by_lang.orderBy("source")) - 1)
                     .withColumn("unused", F.when(F.col("vocabulary") > 0, share(
                         F.lit(0), F.col("held"), F.greatest("vocabulary", F.lit(1))))))
    shares = (counts.join(broadcast_if_small(sources), ["lang", "source"])
              .withColumn("share", share(F.col("n"), F.col("held"), F.col("vocabulary"))))
    return (source_pairs(sources, shares, together)
            .union(standing_out(shares, top))
            .select("lang", "source", "part", "item", "value", "rank"))


def standing_out(shares: DataFrame, top: int) -> DataFrame:
    """The words whose share in a source lies furthest above that in its language."""
    average = share(F.col("n_lang"), F.col("held_lang"), F.col("vocabulary"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (shares.withColumn("average", average).where("share > average")
            .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                    price(F.col("share"), F.col("average")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def source_pairs(sources: DataFrame, shares: DataFrame, together: int) -> DataFrame:
    """The distance of every source to each other one of its language."""
    n_blocks = F.ceil(F.col("vocabulary") / WORDS)
    groups = F.sequence(F.lit(0), F.floor((F.col("n_sources") - 1) / together))
    own = F.floor(F.col("number") / together)

    # a source's columns meet those of every group of sources, from the left and from the right
    def meeting(left: Column, right: Column) -> Column:
        return F.named_struct(F.lit("left"), left, F.lit("right"), right)

    meetings = F.array_distinct(F.flatten(F.transform(
        groups, lambda group: F.array(meeting(own, group), meeting(group, own)))))
    used = shares.select("lang", "number", own.alias("group"), "word", "share", F.inline(meetings),
                         F.pmod(F.xxhash64("word"), n_blocks).alias("block"))
    unused = (sources.where("vocabulary > 0")
              .select("lang", "number", own.alias("group"), F.lit(None).cast("string").alias("word"), F.col("unused").alias("share"),
                      F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"),
                      meetings.alias("meetings"))
              .select("lang", "number", "group", "word", "share", F.inline("meetings"), "block"))
    priced = (used.unionByName(unused).groupBy("lang", "block", "left", "right")
              .applyInPandas(joint_prices, "lang string, number int, other int, value long, words long")
              .groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("words").alias("words")))

    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"),
                            F.col("unused").alias("other_unused"))
    # words that neither group of sources uses are in none of its blocks
    left_out = (F.col("vocabulary") - F.col("words")) * price(F.col("unused"), F.col("other_unused"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (sources.join(broadcast_if_small(others), "lang").where("number != other")
            .join(priced, ["lang", "number", "other"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    F.coalesce(F.col("value") + left_out, F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(order)))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between all sources of the documents, and the words that set each apart."""
    return source_divergence(read_table(spark, tables, "documents"))
