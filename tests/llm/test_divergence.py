"""Distances between sources against a plain version that goes word by word."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_divergence(rows, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, in_docs in docs.items():
        kept = [w for w, n in in_docs.items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-((p[s][w] - q[w]) ** 2 // q[w]), w.encode(), w) for w in kept
                     if groups[s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                out |= {(lang, s, part, name, -value, rank)
                        for rank, (value, _, name) in enumerate(sorted(found)[:most], 1)}
    return out


def random_rows(n, n_sources):
    rng = random.Random(3)
    words = ["the", "The", "Äpfel", "äpfel", "…", "a-b", "x1y", "naïve"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}"
                                                                            for i in range(300)]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 60))), rng.choice(["en", "de", None]),
             f"s{int(n_sources * rng.random() ** 2)}") for i in range(n)]


@pytest.mark.parametrize("n_sources,together,held", [(5, 64, 200_000), (9, 4, 50)])
def test_equals_word_by_word(spark, n_sources, together, held):
    rows = random_rows(250, n_sources)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = source_divergence(docs, top=20, held=held, together=together).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence(rows, 20)


def test_odd_rows_have_a_place(spark):
    rows = [(1, "one word", "en", "a"), (1, "one word", "en", "a"), (2, "one " * 100_000, "en", None),
            (3, None, "en", "b"), (4, "alone", "fr", "a"), (5, "", "fr", "b"), (None, "one", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("word", F.lit(1)).withColumn("share", F.lit(2))
    found = source_divergence(docs).collect()
    assert set(map(tuple, found)) == plain_divergence(rows, 200)
    assert ("fr", "a", "pair", "b", 0, 1) in set(map(tuple, found))
    assert source_divergence(docs.limit(0)).count() == 0
