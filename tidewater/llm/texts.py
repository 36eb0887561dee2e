"""Run a Python function over whole texts, where Spark already holds them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: Characters that one call of a scoring function receives together; a longer text comes alone.
CHUNK_CHARS = 1_000_000
#: Rows that Spark hands to Python together; its own default of 10,000 suits numbers, not whole texts.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Let workers import this package, and keep batches of texts small in this session."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


class Remembered(dict):
    """A dictionary that computes missing values and forgets all of them once it is full.

    It speeds up work on repeated words; its size is bounded, its results are not affected.
    """

    def __init__(self, compute: Callable, most: int = 1_000_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class Recent(dict):
    """A dictionary that computes missing values and keeps those used lately.

    Once it holds ``most`` values, they become the older half; what is asked for again comes back from
    there, and the rest is forgotten when the dictionary is full the next time.
    """

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = self.copy()
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold ``most`` characters together at most, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def per_text(docs: DataFrame, make: Callable[[], Callable[[list[str]], dict[str, Iterable]]],
             schema: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and what a function finds in its whole text.

    ``make`` runs once per task and returns a function from a list of texts to the columns of
    ``schema``.  A null text counts as empty.  Only the id and the text are read, so other
    columns of ``docs`` cannot clash with the result's.
    """
    prepare_session(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = make()
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in chunks(texts):
                found = find(texts[start:end])
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), **found})

    read = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return read.mapInPandas(run, f"id {id_type}, {schema}").withColumnRenamed("id", id_column)


def column_from_text(make: Callable[[], Callable[[list[str]], dict[str, Iterable]]], schema: str):
    """Like ``per_text``, but as a function from a text column to a struct column of ``schema``.

    It serves to add findings to documents whose other columns stay where they are.  Each chunk's
    findings are handed on before the next chunk is read.  The function is declared nondeterministic,
    since Spark repeats a deterministic one in a filter that follows: texts would be worked on twice,
    by twice as many Python workers.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = make()
        for batch in batches:
            texts = batch.fillna("").tolist()
            for start, end in chunks(texts):
                yield pd.DataFrame(find(texts[start:end]))

    return F.pandas_udf(run, schema).asNondeterministic()
