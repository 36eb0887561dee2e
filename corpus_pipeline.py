"""Prepare documents for training a language model, stage by stage.

Each stage takes what the one before it kept and returns documents with the same columns; the last
one returns their piece ids.  Every stage's result is written once and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import languages, mixing, near_copies, pieces, secret_scan
from tidewater.llm.texts import column_from_text, prepare_session
from tidewater.operators.ordering import broadcast_if_small
from tidewater.session import stable
from tidewater.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, or whose language isn't clear.

    Documents without a stated language get the one that was found.
    """
    prepare_session(spark)
    finder = languages.language_finder(spark, *languages.learn_languages(docs))
    found = column_from_text(finder, languages.FOUND)(F.col("text"))
    clear = (F.col("found.lang_pred") != languages.UNDETERMINED) & (F.col("found.score") >= 0.5)
    lang = F.coalesce("lang", "found.lang_pred")
    return docs.withColumn("found", found).where(clear).withColumn("lang", lang).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id where ids are unique.

    Rows that share an id are judged by their own texts, so different ones all stay; of rows with equal
    id and text one stays.  Documents without an id stay.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc")).join(
        broadcast_if_small(shared), "doc_id", "left")
    own = F.when(F.col("count").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    rows = rows.select(own.alias("row_id"), "text", "doc", F.col("count").isNotNull().alias("shared"))
    dropped = near_copies.group_near_copies(rows, id_column="row_id").where("not kept").select("row_id").distinct()
    kept = rows.join(dropped, "row_id", "left_anti")
    return (kept.where("not shared").select("doc.*")
            .union(kept.where("shared").dropDuplicates(["row_id"]).select("doc.*")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_secrets(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Draw documents to the target weights; a document stands as often as the mixture repeats it."""
    mixed = mixing.mix(docs, mixing.document_tree(), mixing.WEIGHTS)
    return (mixed.where("mixed.copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mixed.copies")))).select(docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of every document of the mixture."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, tables))
    return docs
