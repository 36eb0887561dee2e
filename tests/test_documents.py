"""Quality estimates of documents: their laws and their accuracy on held-out texts."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans import documents as D


@pytest.fixture(scope="module")
def judged(spark, root):
    return D.document_quality_model(spark, root).cache()


def test_every_document_is_judged_by_its_text(spark, root, judged):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    assert judged.count() == docs.count() == judged.select("doc_id").distinct().count()
    same = judged.join(docs, "doc_id").groupBy("text").agg(
        F.count_distinct("probability").alias("p"), F.count_distinct("held_out").alias("sides"))
    assert same.filter("text is not null and (p <> 1 or sides > 1)").count() == 0
    held, labelled = judged.agg(F.count_if("held_out"), F.count("held_out")).first()
    assert 0.1 < held / labelled < 0.3


def test_held_out_documents_are_told_apart(judged):
    report = {r["class"]: r for r in D.quality_report(judged).collect()}
    assert report["accuracy"].f1 > 0.9 and report["0"].recall > 0.7 and report["1"].recall > 0.9


def test_odd_tables(spark):
    # made-up documents; the labels 7 and NULL say nothing
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, ""), (4, "b text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 7), (4, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in D.judge_quality(docs, labels).collect()}
    assert [rows[i].quality for i in (1, 2, 3, 4)] == [1, 1, None, None]
    assert rows[2].probability is None and rows[2].prediction is None and rows[2].held_out is None
    assert all(0 <= rows[i].probability <= 1 for i in (1, 3, 4))
    assert D.judge_quality(docs.limit(0), labels).count() == 0
