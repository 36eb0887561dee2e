"""Find documents that nearly repeat others, and keep one of each group.

A text is the bag of its runs of five words, each weighted by how rare it is among all documents.
Improved consistent weighted sampling draws the same runs from similar bags; texts that agree in a
whole band of draws form loose clusters.  Within these the weighted Jaccard similarity of the bags
decides.  Texts with equal words are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.links import block_links, connect
from tidewater.llm.texts import Remembered, chunks, prepare_session
from tidewater.session import stable
from tidewater.sources.tables import read_table

RUN = 5
BANDS, ROWS = 14, 4
#: Counts of documents by run are kept in 2**18 bins, whatever the number of runs.
BIN_BITS = 18
#: A unique run weighs so much more than one that all documents have.  More would let a few
#: changed words outweigh the text that copies share.
SPREAD = 0.05
#: Texts in clusters are marked in a bitmap of 2**26 bits (8 MB), so that few others are moved.
MARK_BITS = 26
#: Loose clusters are compared in blocks of so many texts or words at most.
BLOCK_TEXTS, BLOCK_WORDS = 2048, 4_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes() -> Remembered:
    return Remembered(lambda word: xxhash.xxh64_intdigest(word) | 1, 200_000)


def word_runs(texts: list[list[str]], known: Remembered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of all texts as 32-bit hashes, sorted by text: owner, hash, how often seen before.

    A text of fewer than five words is one run; a text without words has none.
    """
    sizes = np.array([max(len(t), RUN) if t else 0 for t in texts], np.int64)
    words = np.zeros(int(sizes.sum()), np.uint64)
    ends = np.cumsum(sizes)
    for text, start in zip(texts, ends - sizes, strict=True):
        words[start:start + len(text)] = np.fromiter(map(known.__getitem__, text), np.uint64, len(text))
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    runs = words[:len(words) - RUN + 1].copy()
    for i in range(1, RUN):
        runs = runs * ODD + words[i:len(words) - RUN + 1 + i]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    whole = owner[:len(runs)] == owner[RUN - 1:]
    runs = ((runs ^ (runs >> np.uint64(29))) * ODD) >> np.uint64(32)
    keys = np.sort((owner[:len(runs)] << np.uint64(32) | runs)[whole])
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), times_before(keys)


def times_before(keys: np.ndarray) -> np.ndarray:
    """How often each of the sorted keys stands before its place."""
    places = np.arange(len(keys))
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return places - np.maximum.accumulate(np.where(new, places, 0))


def split_words(text: str) -> list[str]:
    return text.lower().split()


def words_key(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words))


def count_documents(docs: DataFrame) -> DataFrame:
    """In how many documents the runs of each bin occur, from the column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, totals = word_hashes(), np.zeros(1 << BIN_BITS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in chunks(texts):
                _, runs, seen = word_runs([split_words(t) for t in texts[start:end]], known)
                totals += np.bincount(runs[seen == 0] >> np.uint32(32 - BIN_BITS), minlength=1 << BIN_BITS)
        yield pd.DataFrame({"bin": (used := np.flatnonzero(totals)), "n": totals[used]})

    return docs.select("text").mapInPandas(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n"))


def run_weights(counts: pd.DataFrame, documents: int) -> np.ndarray:
    """The weight of each bin's runs: 1 for a run that all documents have, ``SPREAD`` more if rare."""
    held = np.zeros(1 << BIN_BITS)
    held[counts["bin"]] = counts["n"]
    own = np.clip(held - np.median(held), 0, documents)  # without what a bin holds by chance
    return (1 + SPREAD * (1 - np.log1p(own) / np.log1p(max(1, documents)))).astype(np.float32)


class Sampler:
    """Draws ``BANDS * ROWS`` runs from each bag, so that similar bags often give equal draws."""

    def __init__(self, weights: np.ndarray):
        draw = np.random.default_rng(21)
        self.logs = np.log(weights)
        self.seeds = draw.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)
        # Two tables of values with a Gamma(2, 1) distribution, picked from by hash bits.
        self.rates = np.sort(draw.gamma(2, 1, 1 << 12)).astype(np.float32)
        self.levels = np.log(np.sort(draw.gamma(2, 1, 1 << 14))).astype(np.float32)

    def draws(self, owner: np.ndarray, runs: np.ndarray, seen: np.ndarray, size: int) -> np.ndarray:
        """A row of 32-bit draws for each text; texts without runs have zeros."""
        out = np.zeros((size, BANDS * ROWS), np.uint32)
        if not len(runs):
            return out
        logs = self.logs[runs >> np.uint32(32 - BIN_BITS)]
        items = (runs.astype(np.uint64) + (seen.astype(np.uint64) << np.uint64(32))) * ODD
        items ^= items >> np.uint64(31)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        for i, seed in enumerate(self.seeds):
            mixed = items * seed
            mixed ^= mixed >> np.uint64(32)
            mixed *= ODD
            rate = self.rates[(mixed >> np.uint64(52)).astype(np.int64)]
            level = self.levels[((mixed >> np.uint64(38)) & np.uint64(0x3FFF)).astype(np.int64)]
            offset = ((mixed >> np.uint64(14)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
            step = np.floor(logs / rate + offset)
            value = level - rate * (step - offset) - rate + np.float32(32)  # positive: sorts by its bits
            label = (mixed >> np.uint64(7)) + step.astype(np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF)
            ranked = value.view(np.uint32).astype(np.uint64) << np.uint64(32) | label
            out[owner[starts], i] = np.minimum.reduceat(ranked, starts).astype(np.uint32)
        return out


def sign_documents(docs: DataFrame, weights) -> DataFrame:
    """For each document with words: a key of its words, a byte of each draw and a hash of each band."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sampler = word_hashes(), Sampler(weights.value)
        band = np.arange(1, BANDS + 1, dtype=np.uint64) * ODD
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in chunks(texts):
                words = [split_words(t) for t in texts[start:end]]
                draws = sampler.draws(*word_runs(words, known), len(words))
                hashes = np.zeros((len(words), BANDS), np.uint64) + band
                for row in range(ROWS):
                    hashes = (hashes ^ draws[:, row::ROWS]) * ODD
                    hashes ^= hashes >> np.uint64(30)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[start:end].to_numpy(), "words": [len(w) for w in words],
                    "key": [words_key(w) for w in words],
                    "draws": [row.tobytes() for row in draws.astype(np.uint8)], "bands": list(hashes.view(np.int64))})

    return docs.mapInPandas(sign, "id long, words int, key binary, draws binary, bands array<long>").where("words > 0")


def loose_clusters(texts: DataFrame, alike: float = 0.5) -> DataFrame:
    """Clusters (``member``, ``first``) of texts that share a band with a text of ``alike`` draws.

    In each band's group every text is tied to the smallest id, so a group of near copies gives one
    tie for each text.  A text that differs from the smallest id is compared with the whole group.
    """
    banded = texts.select("id", F.explode("bands").alias("band"))
    groups = stable(banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("held")).where("held > 1"))
    ties = banded.join(groups, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct()

    @F.pandas_udf("double")
    def agreement(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8))
                          for x, y in zip(one, two, strict=True)], dtype="float64")

    mine = texts.select(F.col("id").alias("a"), F.col("draws").alias("x"))
    theirs = texts.select(F.col("id").alias("b"), F.col("draws").alias("y"))
    ties = stable(ties.join(mine, "a").join(theirs, "b").select("a", "b", (agreement("x", "y") >= alike).alias("tied")))
    # In a group of two there is no other text to try.
    untied = (banded.join(groups.where("held > 2"), "band").withColumnRenamed("id", "a")
              .join(ties.where("not tied"), ["a", "b"]).select("band", F.col("a").alias("id")))
    return connect(ties.where("tied").select("a", "b").unionByName(group_ties(texts, banded, stable(untied), alike)))


def group_ties(texts: DataFrame, banded: DataFrame, untied: DataFrame, alike: float) -> DataFrame:
    """Ties (``a``, ``b``) of the ``untied`` texts of each band's group to all that they resemble there.

    Large groups are compared in blocks, small ones many at a time.
    """
    sizes = (banded.join(untied.groupBy("band").agg(F.count("*").alias("untied")), "band")
             .groupBy("band", "untied").agg(F.count("*").alias("held")))
    sizes = stable(sizes.select("band", F.ceil(F.col("untied") / BLOCK_TEXTS).cast("int").alias("rows"),
                                F.ceil(F.col("held") / BLOCK_TEXTS).cast("int").alias("columns")))
    packs = max(1, untied.count() // BLOCK_TEXTS)

    def dealt(members: DataFrame, own: str, other: str) -> DataFrame:
        return (members.join(sizes, "band").withColumns({
            own[:-1]: F.pmod(F.xxhash64("id"), own).cast("int"),
            other[:-1]: F.explode(F.sequence(F.lit(0), F.col(other) - 1)),
            "pack": F.when(F.col("rows") * F.col("columns") > 1, F.col("band"))
            .otherwise(F.pmod(F.xxhash64("band"), F.lit(packs))), "left": F.lit(own == "rows")})
            .select("pack", "row", "column", "band", "left", "id"))

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "links": [], "first": []}).astype("int64")]
        for _, tile in pack.assign(copies=1).groupby("band"):
            left, right = tile[tile["left"]], tile[~tile["left"]]
            if len(left) and len(right):
                one, two = (np.frombuffer(b"".join(side["draws"]), np.uint8).reshape(len(side), -1).T.copy()
                            for side in (left, right))
                same = np.zeros((len(left), len(right)), np.uint8)
                for x, y in zip(one, two, strict=True):
                    same += x[:, None] == y[None, :]
                found.append(block_links(same >= alike * len(one), left, right))
        return pd.concat(found)

    dealt_out = dealt(untied, "rows", "columns").unionByName(dealt(banded, "columns", "rows"))
    return (dealt_out.join(texts.select("id", "draws"), "id").groupBy("pack", "row", "column")
            .applyInPandas(compare, "id long, links long, first long")
            .where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())


def similar(left: pd.DataFrame, right: pd.DataFrame, weights: np.ndarray, least: float) -> np.ndarray:
    """Which texts of two blocks have a weighted Jaccard similarity of at least ``least``."""
    def bags(block: pd.DataFrame):
        runs = np.concatenate(block["runs"].to_list()).view(np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(block)), block["runs"].map(len))
        items = runs | times_before(owner << 32 | runs) << 32
        own = weights[runs >> (32 - BIN_BITS)]
        return items, owner, own, np.bincount(owner, own, len(block))

    one = bags(left)
    two = one if left is right else bags(right)
    if left is right:
        values, times = np.unique(one[0], return_counts=True)
        shared = values[times > 1]
    else:
        shared = np.intersect1d(one[0], two[0])
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]

        def table(bag, size, part=part):
            items, owner, own, _ = bag
            places = np.minimum(np.searchsorted(part, items), len(part) - 1)
            here = part[places] == items
            out = np.zeros((size, len(part)), np.float32)
            out[owner[here], places[here]] = np.sqrt(own[here])
            return out

        rows = table(one, len(left))
        common += rows @ (rows if left is right else table(two, len(right))).T
    linked = common >= (least - 1e-5) * (one[3][:, None] + two[3][None, :] - common)
    if left is right:
        np.fill_diagonal(linked, False)
    return linked


def place_mark() -> F.Column:
    return F.pmod(F.xxhash64("id"), F.lit(1 << MARK_BITS))


def marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of hashed ids: of fixed size, so more ids make it less selective, never wrong."""
    number = place_mark() + 1  # the bitmap functions count from 1
    parts = ids.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    out = np.zeros((1 << (MARK_BITS - 15), 4096), np.uint8)
    for row in parts:
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def bags_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Key and sorted runs of the documents in ``ids`` and a few others, worked out where the texts are."""
    bitmap = docs.sparkSession.sparkContext.broadcast(marked(ids))

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_hashes()
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch[bitmap.value[place >> 3] >> (place & 7) & 1 == 1]
            texts = batch["text"].tolist()
            for start, end in chunks(texts):
                words = [split_words(t) for t in texts[start:end]]
                owner, runs, _ = word_runs(words, known)
                ends = np.searchsorted(owner, np.arange(end - start + 1))
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "key": [words_key(w) for w in words],
                                    "runs": [runs[a:b].view(np.int32) for a, b in zip(ends, ends[1:], strict=False)]})

    return docs.withColumn("place", place_mark()).mapInPandas(bag, "id long, key binary, runs array<int>")


def compare_clusters(docs: DataFrame, clusters: DataFrame, weights, least: float) -> DataFrame:
    """Links and groups within clusters, from ``id``, ``key``, ``cluster``, ``copies`` and ``words``."""
    size = clusters.groupBy("cluster").agg(F.count("*").alias("held"), F.sum("words").alias("all_words"))
    blocks = F.ceil(F.greatest(F.col("held") / BLOCK_TEXTS, F.col("all_words") / BLOCK_WORDS)).cast("int")
    packs = max(1, clusters.count() // BLOCK_TEXTS)
    placed = clusters.join(size.select("cluster", blocks.alias("blocks")), "cluster").select(
        "id", "key", "copies", "cluster", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    members = bags_of(docs, clusters).join(placed, ["id", "key"]).drop("key")
    tiled = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                           "pack": F.when(F.col("blocks") > 1, F.col("cluster"))
                           .otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(packs)))}))

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        low, high = pack["low"].iloc[0], pack["high"].iloc[0]
        found = [pd.DataFrame({"id": [], "links": [], "first": []}).astype("int64")]
        for _, tile in pack.groupby("cluster"):
            tile = tile.drop_duplicates("id")
            left = tile[tile["block"] == low]
            right = left if low == high else tile[tile["block"] == high]
            if len(left) and len(right):
                found.append(block_links(similar(left, right, weights.value, least), left, right))
        return pd.concat(found)

    return tiled.groupBy("pack", "low", "high").applyInPandas(compare, "id long, links long, first long")


def group_near_copies(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """For every document its number of links, its class and whether it is the one to keep.

    Two documents are linked if the weighted Jaccard similarity of their runs of five words is
    ``least`` or more; case and white space don't count.  ``class_id`` is the smallest id that links
    lead to.  Null texts and texts without words have no links and stay.  Of rows with the same id
    all get the class of the smallest text's.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    read = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = count_documents(read).toPandas()
    weights = spark.sparkContext.broadcast(run_weights(counts, read.count()))
    signed = stable(sign_documents(read, weights))
    rows = signed.groupBy("id").agg(F.min("key").alias("key"))
    once = stable(signed.groupBy("key").agg(F.min(F.struct("id", "words", "draws", "bands")).alias("row"),
                                            F.count_distinct("id").alias("copies")).select("key", "row.*", "copies"))
    clusters = stable(loose_clusters(once).withColumnsRenamed({"member": "id", "first": "cluster"})
                      .join(once.select("id", "key", "copies", "words"), "id"))
    found = stable(compare_clusters(read, clusters, weights, least))
    groups = connect(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_key = (once.join(totals, "id", "left").join(groups.withColumnRenamed("member", "id"), "id", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("first", "id").alias("class_id")))
    classes = rows.join(by_key, "key").select("id", "n_links", "class_id")
    own = F.coalesce("class_id", "row_id")
    return (docs.select(F.col(id_column).alias("row_id")).join(classes, F.col("row_id") == F.col("id"), "left")
            .select(F.col("row_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("class_id"), F.coalesce(own == F.col("row_id"), F.lit(True)).alias("kept")))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of near copies among the documents, to train on one text of each."""
    return group_near_copies(read_table(spark, tables, "documents"))
