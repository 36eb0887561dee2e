"""Manifests against a plain version that builds the trees in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm.manifest import build, prove

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                       for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves):
    """The top digest, and every leaf's siblings on the way to it."""
    proofs, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for start in range(0, len(level), 3):
            run = range(start, min(start + 3, len(level)))
            for k in run:
                for i in members[k]:
                    proofs[i] += [level[j] for j in run if j != k]
        members = [sum(members[i:i + 3], []) for i in range(0, len(members), 3)]
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
              for s in order]
    subtrees = [tree([leaf(r) for r in group]) for group in groups]
    root, above = tree([top for top, _ in subtrees])
    return root, sorted((leaf(r), top, proof + up) for group, (top, proofs), up in zip(groups, subtrees, above)
                        for r, proof in zip(group, proofs))


def rows_of(sizes):
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + i, f"text {i}\nof {source}" * (i % 4), "en", source, i) for i in range(size)]
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 7}, {None: 1, "": 2, "ä": 3, "b": 28, "z": 1, "Z": 10}])
@pytest.mark.parametrize("most", [200_000, 6])
def test_equals_trees_in_memory(spark, sizes, most):
    rows = rows_of(sizes)
    found = prove(build(spark.createDataFrame(rows, SCHEMA).repartition(5)), most).collect()
    root, wanted = plain_manifest(rows)
    assert sorted((r["leaf"], r["subroot"], r["proof"]) for r in found) == wanted
    assert all(r["root"] == r["folded_root"] == root and r["verified"] for r in found)


def test_finds_changed_documents(spark):
    rows = rows_of({"a": 20, "b": 5})
    docs = spark.createDataFrame(rows, SCHEMA)
    found = prove(build(docs, found={"text": F.translate("text", "\n", "")})).collect()
    assert {r["id"]: r["verified"] for r in found} == {r[0]: "\n" not in r[1] for r in rows}


def test_odd_rows_have_a_place(spark):
    rows = [(1, None, None, None, None), (1, "x", "en", "a", 1), (1, "x", "en", "a", 1), (1, "y", "en", "a", 1),
            (None, "", "", "a", 0), (2, "long " * 200_000, "en", "b", 1_000_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit(1)).withColumn("digest", F.lit("x"))
    root, wanted = plain_manifest(rows)
    found = prove(build(docs)).collect()
    assert sorted((r["leaf"], r["subroot"], r["proof"]) for r in found) == wanted
    assert {r["folded_root"] for r in found} == {root}
    empty = build(docs.limit(0))
    assert empty.root is None and prove(empty).count() == 0
