"""Classes of near copies against the similarity of every pair of texts."""

import random
from collections import Counter, defaultdict

import pytest

from tidewater.llm import near_copies


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(one, two):
    shared = sum((one & two).values())
    return shared / max(1, one.total() + two.total() - shared)


def check_classes(found, texts):
    """Pairs clearly above 0.8 are in one class; every link leads to a pair near 0.8 or above."""
    bags = {i: bag(t or "") for i, t in texts.items()}
    places = defaultdict(set)
    for i, runs in bags.items():
        for run in runs:
            places[run].add(i)
    alike = defaultdict(set)
    for i, runs in bags.items():
        for j in {j for run in runs for j in places[run] if j > i}:
            if (s := similarity(runs, bags[j])) >= 0.79:
                alike[i].add(j)
                alike[j].add(i)
                if s >= 0.81:
                    assert found[i]["class_id"] == found[j]["class_id"], (i, j, s)
    for i, row in found.items():
        assert (row["n_links"] > 0) <= bool(alike[i]) and row["n_links"] <= len(alike[i])
        assert row["kept"] == (row["class_id"] == i) and row["class_id"] <= i


def made_up_texts():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = draw.choices(words, k=150)
    texts = [" ".join(base)]
    for i in range(120):  # copies of one text with one to eight changed words
        copy = list(base)
        for place in draw.sample(range(150), 1 + i % 8):
            copy[place] = f"new{i}-{place}"
        texts.append(" ".join(copy))
    texts += [texts[3].upper()] * 40
    passage = " ".join(draw.choices(words, k=60))
    texts += [f"{' '.join(draw.choices(words, k=100))} {passage}" for _ in range(80)]
    return texts + ["", None, "a", "a", "a b c", "a a a a a a a", "x " * 30000, "x " * 30000 + "y"]


def test_classes_of_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 50)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()],
                                 "doc_id long, text string, key int, n_links int")
    found = {r["doc_id"]: r for r in near_copies.group_near_copies(docs.repartition(5)).collect()}
    assert len(found) == len(texts)
    check_classes(found, texts)
    size = len(texts)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (size - 8, size - 7))
    assert found[size - 5]["class_id"] == size - 6 and found[size - 1]["class_id"] == size - 2


@pytest.mark.parametrize("block", [2, 2048])
def test_clusters_beside_a_smaller_id(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    draws = {1: [0] * 56, 2: [0] * 30 + [1] * 26, 3: [0] * 25 + [1] * 31, 5: [2] * 56, 6: [2] * 50 + [3] * 6, 7: [4] * 56}
    texts = spark.createDataFrame([(i, bytearray(d), [9, i]) for i, d in draws.items()],
                                  "id long, draws binary, bands array<long>")
    found = {r["member"]: r["first"] for r in near_copies.loose_clusters(texts).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5}


def test_classes_of_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = {r["doc_id"]: r for r in near_copies.document_classes(spark, root).collect()}
    check_classes(found, {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")]])
def test_few_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.group_near_copies(docs).collect()
    assert len(found) == len(rows) and all(r["kept"] and r["n_links"] == 0 for r in found)
