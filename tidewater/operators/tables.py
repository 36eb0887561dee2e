"""Table maintenance as batch transforms: each takes a table version and
returns the next one, which the caller writes to a new location.

Row-at-a-time INSERT, UPDATE and DELETE statements become one projection,
filter or keyed join over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import positions


def insert_rows(table: DataFrame, new: DataFrame, identity: str | None = None,
                order: Sequence[str] | None = None) -> DataFrame:
    """Append rows; omitted columns are NULL.  With ``identity``, new rows get
    ids after the table's largest id (from 1 for an empty table), numbered in
    ``order`` across range partitions."""
    if identity is not None and identity not in new.columns:
        top = table.agg(F.max(identity)).first()[0] or 0
        keys = [F.col(c) for c in (order or new.columns)]
        numbered = positions(new, keys, out="_pos")
        new = numbered.withColumn(identity, (F.lit(top) + F.col("_pos") + 1).cast(
            table.schema[identity].dataType)).drop("_pos")
    aligned = new.select(*[F.col(c).cast(table.schema[c].dataType) if c in table.columns else F.col(c)
                           for c in new.columns])
    return table.unionByName(aligned, allowMissingColumns=True).select(*table.columns)


def update_where(table: DataFrame, cond: Column, assignments: dict[str, Column | object]) -> DataFrame:
    """UPDATE ... SET ... WHERE: one projection; a NULL condition changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return table.withColumns({
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)).cast(table.schema[c].dataType)
        for c, v in assignments.items()})


def update_from(table: DataFrame, changes: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Keyed update: for each key the change with the largest ``seq`` wins and
    sets ``cols`` (NULL included); keys without a change stay as they are."""
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_new"))
    joined = table.join(latest, key, "left")
    return joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType)
        .alias(c) if c in cols else F.col(c) for c in table.columns])


def delete_where(table: DataFrame, cond: Column) -> DataFrame:
    """DELETE ... WHERE: rows where the condition is NULL are kept."""
    return table.filter(~F.coalesce(cond, F.lit(False)))


def evolve_schema(table: DataFrame, add: dict[str, str] | None = None,
                  retype: dict[str, str] | None = None) -> DataFrame:
    """Add nullable columns and change column types (values that do not convert become NULL)."""
    out = table
    for c, t in (add or {}).items():
        out = out.withColumn(c, F.lit(None).cast(t))
    return out.withColumns({c: F.col(c).try_cast(t) for c, t in (retype or {}).items()})
