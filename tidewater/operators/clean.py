"""Cleaning operators: projection, casts, recodes and imputation.

Each takes and returns a DataFrame and changes all the columns it touches in
one projection.  Statistics used for filling (mean, median, mode) are one
aggregation whose single-row result is applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.stats import approx_quantiles


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select (in the given order), drop and rename columns."""
    out = df.select(*keep) if keep else df
    out = out.drop(*drop) if drop else out
    return out.withColumnsRenamed(rename) if rename else out


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast several columns at once; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def recode(df: DataFrame, col: str, rules: Sequence[tuple[Column, object]]) -> DataFrame:
    """Overwrite ``col`` where a condition holds (first matching rule wins);
    other values stay unchanged."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(F.col(col)).cast(df.schema[col].dataType))


def coalesce_columns(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """First non-NULL value of alternative columns."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in cols]))


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Per-column default for NULLs."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with each column's mean (one aggregation)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast(df.schema[c].dataType)) for c in cols})


def fill_median(df: DataFrame, cols: Sequence[str], rel_err: float = 0.0001) -> DataFrame:
    """Fill NULLs with an approximate median that is a data value (rank error
    within ``rel_err·N``), truncated for integer columns by the cast."""
    fills = {c: approx_quantiles(df, c, [0.5], rel_err)[0] for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in fills.items()})


def replace_with_mode(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Replace a code with the most frequent of the other values (smallest on a tie)."""
    mode = df.agg(F.mode(F.when(F.col(col) != F.lit(sentinel), F.col(col)), True).alias("m")).first()["m"]
    return df.withColumn(col, F.when(F.col(col) == F.lit(sentinel), F.lit(mode)).otherwise(F.col(col))
                         .cast(df.schema[col].dataType))
