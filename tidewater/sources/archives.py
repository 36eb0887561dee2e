"""Zip archives of text exports read in parallel.

Archives are listed and loaded by Spark's ``binaryFile`` source; each task
opens the archives of its partition with :mod:`zipfile` and yields one row per
line, tagged with the archive and member name.  A zip is not splittable, so
parallelism is per archive; ``binaryFile`` loads an archive whole, which bounds
one archive at 2 GB.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import count, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "archive string, member string, line_no bigint, line string"


#: Lines that are handed on together.
LINES = 10_000


def _unzip(batches: Iterator[pd.DataFrame], encoding: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for member in zf.namelist():
                    if member.endswith("/"):
                        continue
                    with zf.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding, errors="replace", newline="\n")
                        for at in count(1, LINES):
                            lines = [line.removesuffix("\n") for line in islice(text, LINES)]
                            if not lines:
                                break
                            yield pd.DataFrame({"archive": archive, "member": member,
                                                "line_no": range(at, at + len(lines)), "line": lines})


def unzip_lines(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """One row per line of every member of the zip archives in ``content``, named by ``path``.

    Lines end at line feeds only; other separators are part of the text.
    """
    return archives.select("path", "content").mapInPandas(lambda it: _unzip(it, encoding), LINE_SCHEMA)


def read_zipped_lines(spark: SparkSession, path: str, encoding: str = "utf-8",
                      archives_per_task: int = 1) -> DataFrame:
    """One row per line of every member of every ``*.zip`` under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    n = max(1, files.select("path").count() // max(1, archives_per_task))
    return unzip_lines(files.select("path", "content").repartition(n, F.col("path")), encoding)
