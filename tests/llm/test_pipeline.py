"""The stages' decisions on small made-up documents and on the sample tables."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from tidewater.llm.texts import column_from_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row int, found int"
EN = "the house by the river and the trees of the old town are still there in the morning light"
OTHER = "there was light in the old house that morning and they are by the trees of this town"
DE = "das alte Haus am Fluss und die Bäume der Stadt sind am Morgen noch immer da und sehr still"


def test_stages_on_made_up_rows(spark):
    # credentials are made up for the test
    rows = [(1, EN, "en", "a"), (2, EN, "en", "b"), (3, DE, "de", "a"), (4, None, "en", "a"), (5, "12 34", None, None),
            (6, OTHER + ' password: "hunter2hunter2"', None, None), (3, DE, "de", "a"), (None, DE + " neu", "de", "a")]
    docs = spark.createDataFrame([(*r, 5, 1, 1) for r in rows], COLUMNS)
    known = pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in known.collect()) == [
        (0, "de"), (1, "en"), (2, "en"), (3, "de"), (3, "de"), (6, "en")]
    single = pipeline.keep_one_of_near_copies(spark, known, "")
    assert sorted(r["doc_id"] or 0 for r in single.collect()) == [0, 1, 3, 6] and single.columns == docs.columns
    clean = {r["doc_id"]: r for r in pipeline.mask_secrets(spark, single, "").collect()}
    assert clean[6]["text"] == OTHER + ' [secret]"' and clean[6]["n_chars"] == len(clean[6]["text"])
    mixed = pipeline.mix_sources(spark, single, "")
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 8
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, EN, "en", "a"), (1, OTHER, "en", "a"), (1, OTHER, "en", "b"), (2, EN, "en", "a"), (3, DE, "de", "a")]
    docs = spark.createDataFrame([(*r, 5, 1, 1) for r in rows], COLUMNS)
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([EN, OTHER, DE])


def test_whole_pipeline(spark, root):
    ids = pipeline.run(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert ids.join(docs, "doc_id", "left_anti").count() == 0
    assert ids.where("not restored").count() == 0
    assert 0.5 * docs.count() < ids.agg(F.count_distinct("doc_id")).first()[0] < docs.count()


def test_a_filter_on_findings_does_not_repeat_the_work(spark):
    seen = spark.sparkContext.accumulator(0)

    def make():
        def measure(texts):
            seen.add(len(texts))
            return {"n": [len(t) for t in texts]}

        return measure

    docs = spark.createDataFrame([("a",), ("bb",), (None,)], "text string")
    found = docs.withColumn("found", column_from_text(make, "n long")(F.col("text")))
    assert sorted(r["n"] for r in found.where("found.n > 0").select("found.n").collect()) == [1, 2]
    assert seen.value == 3
