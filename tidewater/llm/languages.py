"""Tell the language of a text by its letters.

A multinomial naive Bayes model over character n-grams: runs of one to four letters, hashed into a
fixed number of bins.  The table of log-probabilities has one row for each language, so its size
depends on neither the texts nor their number, and every task gets a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import chunks, per_text, prepare_session
from tidewater.sources.tables import read_table

BITS = 16
LONGEST = 4
UNDETERMINED = "und"
BLANK = 32
FOUND = "lang_pred string, score double"


def letter_table() -> np.ndarray:
    """For each code point below 0x30000 itself in lower case if it is a letter, else a blank."""
    points = np.full(0x30000, BLANK, np.uint32)
    for point in range(0x30000):
        if (letter := chr(point)).isalpha():
            points[point] = ord(lower) if len(lower := letter.lower()) == 1 else point
    return points


def grams(texts: list[str], letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the bins of all n-grams and the number of the text each belongs to.

    Other characters than letters separate words; n-grams never cross from one text to the next.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    codes = letters[np.minimum(codes, len(letters) - 1)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    blank = codes == BLANK
    keep = ~blank
    keep[1:] |= ~blank[:-1] & (owner[1:] == owner[:-1])  # one blank of a run stays
    codes, owner = codes[keep], owner[keep]
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(codes) < n:
            return
        size = len(codes) - n + 1
        mixed = (mixed[:size] * np.uint32(0x01000193)) ^ (codes[n - 1:] * np.uint32(0x9E3779B1))
        bins = (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)
        whole = owner[:size] == owner[n - 1:]
        yield bins[whole], owner[:size][whole]


def gram_counts(rows: DataFrame) -> DataFrame:
    """Occurrences of each bin in each language, from rows of (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = letter_table(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = totals.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for start, end in chunks(texts):
                    for bins, _ in grams(texts[start:end], letters):
                        total += np.bincount(bins, minlength=1 << BITS)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "bin": (seen := np.flatnonzero(total)),
                                "n": total[seen]})

    return (rows.mapInPandas(count, "lang string, bin int, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")))


def learn_languages(labelled: DataFrame, rows_per_language: int = 4000, smoothing: float = 0.5,
                    id_column: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages and their table of log-probabilities, from rows with ``lang`` and ``text``.

    A language with more than ``rows_per_language`` labelled rows is learned from about so many,
    picked by a hash of id and text; this bounds the work of learning, whatever the corpus holds.
    The table is gathered on the driver: 2**16 counts for each language.
    """
    prepare_session(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, 1 << BITS), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64(id_column, "text"), F.lit(1 << 20)) / float(1 << 20)
    counts = gram_counts(known.where(draw < share[F.col("lang")]).select("lang", "text")).toPandas()
    langs = sorted(sizes)
    table = np.full((len(langs), 1 << BITS), smoothing)
    table[counts["lang"].map({x: i for i, x in enumerate(langs)}), counts["bin"]] += counts["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def language_finder(spark: SparkSession, langs: list[str], table: np.ndarray):
    """What tasks need to tell languages, for ``per_text`` and ``column_from_text``."""
    shared = spark.sparkContext.broadcast(table)

    def make():
        letters, logs = letter_table(), shared.value

        def identify(texts):
            totals = np.zeros((len(texts), max(1, len(langs))))
            for bins, owner in grams(texts, letters):
                for i, row in enumerate(logs):
                    totals[:, i] += np.bincount(owner, row[bins], len(texts))
            lettered = np.array([bool(langs) and any(map(str.isalpha, t)) for t in texts], bool)
            best = totals.argmax(axis=1)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            return {"lang_pred": [langs[i] if ok else UNDETERMINED
                                  for i, ok in zip(best, lettered, strict=True)],
                    "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0)}

        return identify

    return make


def identify_languages(docs: DataFrame, langs: list[str], table: np.ndarray,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of every whole text and its probability.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if no
    language was learned.  Equally likely languages go to the first by name.
    """
    return per_text(docs, language_finder(docs.sparkSession, langs, table), FOUND, id_column, text_column)


def held_out(id_column: str = "doc_id"):
    """A fixed fifth of the documents, by checksum of the id: never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables, "documents")
    langs, table = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, langs, table)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
