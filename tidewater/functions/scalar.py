"""Scalar column expressions: strings, dates, numbers, vectors.

Each function returns a :class:`pyspark.sql.Column`, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: ColumnLike) -> Column:
    """Remove every double quote."""
    return F.regexp_replace(_c(c), '"', "")


def strip_trailing(c: ColumnLike) -> Column:
    """Remove a trailing run of commas, then surrounding white space."""
    return F.regexp_replace(F.regexp_replace(_c(c), ",+$", ""), r"^\s+|\s+$", "")


def empty_to_null(c: ColumnLike) -> Column:
    col = _c(c)
    return F.when(col == "", F.lit(None)).otherwise(col)


def blank_to_null(c: ColumnLike, keep_trimmed: bool = True) -> Column:
    """Space-only strings become NULL; others keep their trimmed (or raw) value."""
    col = _c(c)
    trimmed = F.trim(col)
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed if keep_trimmed else col)


def parse_flexible_date(c: ColumnLike) -> Column:
    """A 7-character value is ``yyyy-MM`` (day 1), anything else ``yyyy-MM-dd``.

    Impossible dates (month 13, day 39) become NULL.
    """
    col = _c(c)
    return F.when(F.length(col) == 7, F.try_to_date(F.concat(col, F.lit("-01")), "yyyy-MM-dd")
                  ).otherwise(F.try_to_date(col, "yyyy-MM-dd"))


def parse_date(c: ColumnLike, fmt: str) -> Column:
    """Parse with a Spark datetime pattern; unparsable or impossible dates give NULL."""
    return F.try_to_date(_c(c), fmt)


def date_parts(c: ColumnLike) -> dict[str, Column]:
    col = _c(c)
    return {"year": F.year(col), "month": F.month(col), "month_name": F.date_format(col, "MMMM")}


def combine_date_time(date: ColumnLike, time: ColumnLike) -> Column:
    """A date and an ``HH:mm:ss`` time of day as a timestamp without zone.

    No session time zone is involved, so times that a clock change skips stay as
    written.  Other forms of time give NULL.
    """
    time = _c(time)
    whole = F.concat(_c(date).cast("date").cast("string"), F.lit(" "), time)
    return F.when(time.rlike(r"^\d{2}:\d{2}:\d{2}$"), whole.try_cast("timestamp_ntz"))


def years_crossed(start: ColumnLike, end: ColumnLike) -> Column:
    """Year boundaries crossed from ``start`` to ``end`` (not completed years)."""
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def completed_years(start: ColumnLike, end: ColumnLike) -> Column:
    return F.floor(F.months_between(_c(end), _c(start)) / 12).cast("int")


def cube_root(c: ColumnLike, signed: bool = False) -> Column:
    """``x^(1/3)``; negative input gives NULL unless ``signed`` (real cube root)."""
    col = _c(c)
    if signed:
        return F.cbrt(col)
    return F.when(col >= 0, F.cbrt(col))


def safe_log(c: ColumnLike) -> Column:
    col = _c(c)
    return F.when(col > 0, F.log(col))


def safe_sqrt(c: ColumnLike) -> Column:
    col = _c(c)
    return F.when(col >= 0, F.sqrt(col))


def percentage(num: ColumnLike, den: ColumnLike, digits: int = 2) -> Column:
    """Percent of one count in another, rounded half up; a NULL ``num`` is 0, a ``den`` of 0 gives NULL.

    Whole numbers are divided, so 23 of 160 is 14.38 although 23 / 160 * 100 falls just below 14.375 in doubles.
    """
    scale, twice = 10 ** digits, F.nullif(2 * _c(den).cast("long"), F.lit(0))
    doubled = F.coalesce(_c(num), F.lit(0)).cast("long") * (200 * scale) + _c(den)
    return F.call_function("div", doubled, twice) / F.lit(float(scale))


def decode(c: ColumnLike, mapping: dict) -> Column:
    """Look a value up in a literal mapping; unmapped values become NULL."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(c))


def band(c: ColumnLike, edges: Sequence[float], codes: Sequence[int],
         below: int | None = None) -> Column:
    """Left-closed bands: ``edges[i] <= x < edges[i+1]`` gives ``codes[i]``.

    ``codes`` has one entry per edge; the last code covers ``x >= edges[-1]``.
    Values below the first edge get ``below`` (NULL by default).
    """
    col = _c(c)
    if len(codes) != len(edges):
        raise ValueError("one code per edge")
    expr = F.when(col.isNull(), F.lit(None))
    expr = expr.when(col < edges[0], F.lit(below))
    for i in range(len(edges) - 1):
        expr = expr.when(col < edges[i + 1], F.lit(codes[i]))
    return expr.otherwise(F.lit(codes[-1])).cast("int")


def vector_argmax(arr: ColumnLike) -> Column:
    """Index of the largest element of an array column (0-based)."""
    a = _c(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")
