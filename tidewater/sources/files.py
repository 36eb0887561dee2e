"""Text-shaped sources: CSV with or without a header, and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Quoted CSV with a header line.

    With ``schema`` the file is read in one pass; without it Spark samples the
    file to infer types, which costs an extra scan.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_headerless(spark: SparkSession, path: str, names: list[str],
                        schema: StructType | str | None = None) -> DataFrame:
    """CSV without a header; columns are named by position."""
    reader = spark.read.option("header", False).option("quote", '"').option("escape", '"')
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    return df.toDF(*names)


def read_lines(spark: SparkSession, path: str, drop_header: bool = False) -> DataFrame:
    """One row per text line in column ``value``.

    With ``drop_header`` every line equal to the first line of a file is
    removed wherever it occurs, as exports repeat their header per file.
    """
    df = spark.read.text(path).withColumn("_file", F.input_file_name())
    if not drop_header:
        return df.drop("_file")
    # the first line of every file is its header; files are few, so the
    # distinct header set is small and Spark broadcasts it by size
    first = (df.withColumn("_idx", F.monotonically_increasing_id())
             .groupBy("_file").agg(F.min_by("value", "_idx").alias("value"))
             .select("value").distinct())
    return df.join(first, "value", "left_anti").drop("_file")
