"""Sorting, ranking, top-k and global positions.

A plain ``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves
every row into one task.  :func:`positions` numbers rows across the whole table
instead: rows are range-partitioned on the ordering once, numbered inside each
partition, and shifted by the row counts of the partitions before them.  The
range-partitioned, numbered frame is written once and read back
(:func:`tidewater.session.stable`), so the numbering stays the same if an
executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stable

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Summaries with at most this many rows are broadcast to the tasks that join them.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The row count is measured (one small job), so a broadcast always has a
    proven size bound; larger inputs fall back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _ranged(df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str],
            partitions: int | None) -> DataFrame:
    keys = [F.col(b).asc_nulls_first() for b in by] + [_col(o) for o in order]
    # without an explicit count, adaptive execution may merge neighbouring
    # ranges of small inputs; merged partitions stay contiguous, and offsets are
    # computed from the partition index the rows finally carry
    exchange = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = exchange.sortWithinPartitions(*keys).withColumn("_m", F.monotonically_increasing_id())
    ranged = stable(ranged)
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    return ranged.withColumn("_p", F.shiftright("_m", 33))


def positions(df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str] = (),
              out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group.

    ``order`` must be a total order for the numbering to be deterministic.
    Work is spread over ``partitions`` range partitions, so a group holding a
    third of all rows is still numbered by many tasks.
    """
    by = list(by)
    ranged = _ranged(df, order, by, partitions)
    stats = ranged.groupBy("_p", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    w = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    stats = stats.select("_p", *by, "_off", "_m0")
    if not by:
        # one row per partition: bounded by the partition count
        stats = F.broadcast(stats)
        joined = ranged.join(stats, "_p")
    else:
        # rows per (partition, group): at most partitions + groups; a hot group
        # spread over many partitions must not meet a shuffled join on its key
        stats = broadcast_if_small(stable(stats))
        s = stats.select([F.col(c).alias(f"_s_{c}") for c in stats.columns])
        cond = (ranged["_p"] == s["_s__p"])
        for b in by:
            cond = cond & ranged[b].eqNullSafe(s[f"_s_{b}"])
        joined = ranged.join(s, cond).withColumnRenamed("_s__off", "_off").withColumnRenamed("_s__m0", "_m0")
        joined = joined.drop(*[c for c in joined.columns if c.startswith("_s_")])
    return (joined.withColumn(out, F.col("_off") + F.col("_m") - F.col("_m0"))
            .drop("_m", "_p", "_off", "_m0"))


def running_sums(df: DataFrame, order: Sequence[ColumnLike], value_cols: Sequence[str],
                 by: Sequence[str] = (), suffix: str = "_cum",
                 partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order`` within ``by`` groups.

    Same range-partition-and-offset scheme as :func:`positions`; the sums of
    the partitions before each one are added as a broadcast offset.
    """
    by = list(by)
    ranged = _ranged(df, order, by, partitions)
    stats = ranged.groupBy("_p", *by).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select("_p", *by, *[
        F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    stats = F.broadcast(stats) if not by else broadcast_if_small(stable(stats))
    s = stats.select([F.col(c).alias(f"_s_{c}") for c in stats.columns])
    cond = ranged["_p"] == s["_s__p"]
    for b in by:
        cond = cond & ranged[b].eqNullSafe(s[f"_s_{b}"])
    joined = ranged.join(s, cond)
    inner = Window.partitionBy("_p", *by).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        joined = joined.withColumn(f"{v}{suffix}", F.col(f"_s__o_{v}") + F.sum(v).over(inner))
    return joined.drop("_m", "_p", *[c for c in joined.columns if c.startswith("_s_")])


def dense_ids(df: DataFrame, cols: Sequence[str], out: str, start: int = 0,
              partitions: int | None = None) -> DataFrame:
    """One id per distinct combination of ``cols``, numbered in ascending order.

    Returns the distinct combinations with ``out``; join it back to label rows.
    NULL sorts first.
    """
    distinct = df.select(*cols).distinct()
    order = [F.col(c).asc_nulls_first() for c in cols]
    ided = positions(distinct, order, out=out, partitions=partitions)
    return ided.withColumn(out, F.col(out) + F.lit(start))


def assign_ids(df: DataFrame, col: str, out: str, start: int = 0) -> DataFrame:
    """Label every row with the dense id of its ``col`` value; no-op if ``out`` exists."""
    if out in df.columns:
        return df
    ids = dense_ids(df, [col], out, start)
    return df.join(ids, df[col].eqNullSafe(ids[col])).drop(ids[col])


def sort_rows(df: DataFrame, keys: Sequence[ColumnLike]) -> DataFrame:
    return df.orderBy(*[_col(k) for k in keys])


def first_n(df: DataFrame, n: int, order: Sequence[ColumnLike]) -> DataFrame:
    """First ``n`` rows of a required order (planned as a top-k, not a full sort)."""
    return df.orderBy(*[_col(k) for k in order]).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based ``rank`` column.

    ``order`` should end in a tie-break that makes it total.  Spark plans the
    sort plus limit as a per-partition top-k followed by a merge of k rows.
    """
    order_cols = [_col(o) for o in order]
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], k: int, order: Sequence[ColumnLike],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every ``by`` group; meant for pre-aggregated input."""
    w = Window.partitionBy(*by).orderBy(*[_col(o) for o in order])
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def sort_by_proximity(df: DataFrame, col: str, as_of) -> DataFrame:
    """Nearest date to ``as_of`` first, then the later date."""
    return df.orderBy(F.abs(F.datediff(F.col(col), F.lit(as_of).cast("date"))), F.col(col).desc())


def order_categories(df: DataFrame, col: str, levels: Sequence) -> DataFrame:
    """Rows ordered by a given list of levels; absent levels give a NULL row."""
    spark = df.sparkSession
    lv = spark.createDataFrame([(i, v) for i, v in enumerate(levels)], f"_lvl_pos int, {col} string")
    joined = lv.join(df.withColumn(col, F.col(col).cast("string")), col, "left")
    return joined.orderBy("_lvl_pos").drop("_lvl_pos")


def modal_values(counts: DataFrame, by: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows of ``counts`` whose count equals the maximum count of their group; ties all kept."""
    w = Window.partitionBy(*by)
    return (counts.withColumn("_max", F.max(count_col).over(w))
            .filter(F.col(count_col) == F.col("_max")).drop("_max"))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b)
