"""Judge documents by how their text is written, learned from labelled ones.

Good prose and junk differ in shape: how much of the text is letters, how often words and lines come
again, how long the words are.  These measures are SQL functions of the text; a random forest learns
what they say about quality.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import evaluate as E
from tidewater.session import stable
from tidewater.sources.tables import read_table

SEED = 42
#: One in so many labelled texts is held out.
HELD_OUT = 5


def text_shape(text: Column) -> Column:
    """Measures of a text's form, none of which depends on its words' meaning."""
    size = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    def varied(parts: Column) -> Column:
        return F.size(F.array_distinct(parts)) / F.greatest(F.size(parts), F.lit(1))

    return F.array(
        F.log1p(F.length(text)), share(r"\p{L}+"), share(r"\p{N}+"), share(r"\p{Lu}+"), share(r"\s+"),
        share(r"[^\p{L}\p{N}\s.,;:!?'\"-]+"), size / F.greatest(F.size(words), F.lit(1)),
        varied(words), varied(F.slice(words, 1, 200)), varied(lines),
        F.size(lines) / F.greatest(F.size(words), F.lit(1)))


def judge_quality(docs: DataFrame, labels: DataFrame, trees: int = 60, depth: int = 8) -> DataFrame:
    """Every document with its ``quality`` label, ``held_out``, and the ``probability`` that it is good.

    Labels other than 0 and 1 count as missing.  Which side of the split a labelled text falls on depends
    on the text alone, so copies never lie on both.  If the training texts aren't of both kinds, all
    texts get the share of good ones among them, or a half if there are none.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    held_out = F.pmod(F.xxhash64(F.lit(SEED), "text"), F.lit(HELD_OUT)) == 0
    rows = stable(docs.select("doc_id", "text").join(known, "doc_id", "left").select(
        "doc_id", "quality", F.when(F.col("text").isNotNull() & F.col("quality").isNotNull(), held_out).alias("held_out"),
        F.when(F.col("text").isNotNull(), text_shape(F.col("text"))).alias("shape")))
    readable = rows.filter("shape is not null").withColumn("features", array_to_vector("shape"))
    train = readable.filter("not held_out")
    counts = {r.quality: r["count"] for r in train.groupBy("quality").count().collect()}
    if len(counts) == 2:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, labelCol="quality").fit(train)
        judged = forest.transform(readable).withColumn("probability", vector_to_array("probability")[1])
    else:
        share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
        judged = readable.withColumn("probability", F.lit(share))
    columns = ["doc_id", "quality", "held_out", "probability"]
    unread = rows.filter("shape is null").withColumn("probability", F.lit(None).cast("double"))
    return judged.select(columns).union(unread.select(columns)).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("int")))


def quality_report(judged: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each kind on the held-out documents."""
    return E.classification_report(judged.filter("held_out"), "quality", "prediction")


def document_quality_model(spark: SparkSession, root: str) -> DataFrame:
    """The estimated quality of every document; :func:`quality_report` says how far to trust it."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
