"""Mixture budgets against a plain recursive rule, and what the leaves give for them."""

import pytest
from pyspark.sql import functions as F

from tidewater.llm.mixing import leaf_budgets, mix

WEIGHTS = {"domain": {"a": 3, "b": 1, "off": 0}, "lang": {"en": 2}}
LEAVES = [("a", "en", 100), ("a", "de", 1000), ("a", "fr", 30), ("b", "en", 500), ("b", "de", 20),
          ("off", "en", 900)]


def deal(budget, children):
    """Deal a budget to (name, weight, capacity) by filling up the fullest child first."""
    dealt, left = {}, list(children)
    while left:
        rate = budget / sum(w for _, w, _ in left)
        full = [c for c in left if c[2] <= c[1] * rate]
        if not full:
            return dealt | {name: w * rate for name, w, _ in left}
        for name, _, capacity in full:
            dealt[name] = capacity
            budget -= capacity
        left = [c for c in left if c not in full]
    return dealt


@pytest.mark.parametrize("size,epochs", [(0.3, 1), (0.9, 1), (1.0, 2), (5.0, 2)])
def test_shortages_go_to_siblings_before_ancestors(spark, size, epochs):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, tokens long")
    found = {(r["domain"], r["lang"]): r["budget"]
             for r in leaf_budgets(leaves, ["domain", "lang"], WEIGHTS, size, epochs).collect()}
    held = [x for x in LEAVES if x[0] != "off"]
    tops = deal(size * sum(t for _, _, t in held),
                [(d, WEIGHTS["domain"][d], epochs * sum(t for x, _, t in held if x == d)) for d in "ab"])
    wanted = {(d, lang): budget for d in "ab" for lang, budget in deal(
        tops[d], [(lang, WEIGHTS["lang"].get(lang, 1), epochs * t) for x, lang, t in held if x == d]).items()}
    assert found == pytest.approx(wanted)


def test_leaves_give_whole_epochs_and_a_part(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("abcd"), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "x").when(F.col("id") % 3 == 1, "y").alias("source"),
        F.lit(1).alias("tokens"), F.lit(2).alias("whole"))
    levels = {"source": F.col("source")}
    mixed = mix(docs, levels, {"source": {"x": 8}}, epochs=3).cache()
    assert mixed.columns == [*docs.columns, "mixed"] and mixed.count() == 3000
    given = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum(F.col("mixed.tokens") * F.col("mixed.copies")).alias("given"),
        F.sum("mixed.tokens").alias("held"), F.min("mixed.copies").alias("least"),
        F.max("mixed.copies").alias("most")).collect()}
    total = sum(r["held"] for r in given.values())
    budgets = {"x": total * 0.8, "y": total * 0.1, None: total * 0.1}
    for source, row in given.items():
        assert budgets[source] - 8 <= row["given"] <= budgets[source]
        assert row["most"] - row["least"] == 1
    again = mix(docs.repartition(5), levels, {"source": {"x": 8}}, epochs=3)
    assert again.exceptAll(mixed).count() == 0


def test_odd_rows_have_a_place(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "abcd" * 9, None), (3, "abcd" * 9, None),
                                  (None, "abcd", "x")], "doc_id long, text string, source string")
    found = mix(docs, {"source": F.col("source")}, {}, size=9.0, epochs=2).collect()
    assert sorted((r["doc_id"] or 0, r["mixed"]["copies"]) for r in found) == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0
