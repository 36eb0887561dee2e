"""Parquet tables: the jobs' default source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ship_package


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because the
    callers select and filter declaratively on the returned frame.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def sql_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a temporary view for SQL queries."""
    df.createOrReplaceTempView(name)
    return name


def list_views(spark: SparkSession) -> list[str]:
    """Names of the temporary views registered in this session."""
    return sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over registered views; ``args`` binds named parameters (``:name``)
    as literals, so values are never pasted into the text."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``; the only sink of the batch jobs.

    The default mode refuses to overwrite, so a job never replaces a table that
    may still be read; new versions go to new paths.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_as_table(df: DataFrame, name: str, database: str | None = None,
                  mode: str = "errorifexists") -> str:
    """Store ``df`` as a catalog table, creating the database if needed."""
    spark = df.sparkSession
    full = name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        full = f"`{database}`.`{name}`"
    df.write.mode(mode).saveAsTable(full)
    return full
