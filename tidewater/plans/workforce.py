"""Workforce snapshots: merging two yearly extracts, cleaning, imputation, bands
and profiles.

Each snapshot has one or more rows per worker.  Codes use -1 and -2 for
unknown, strings use "" or " ".  The merge is one ``groupBy(worker_id)`` with
conditional aggregates per year, so a single shuffle replaces a full outer join
of two deduplicated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidewater.functions.scalar import band, blank_to_null, decode
from tidewater.operators.ordering import modal_values as _modal_rows
from tidewater.operators.stats import (approx_quantiles, describe, exact_quantiles,
                                       kernel_density, unpivot)
from tidewater.sources.tables import read_table, write_table

OLD_YEAR, NEW_YEAR = 2022, 2023
# employment_status codes and their labels
STATUS_LABELS = {0: "Left", 1: "Employed", 2: "New"}
# readable labels of the coded attributes
CODE_LABELS = {
    "workplace_sector": {1: "Local authority", 2: "Independent", 3: "Voluntary / Charity", 4: "Other"},
    "main_service": {8: "Domiciliary Care", 10: "Domestic Services and Home Help",
                     12: "Other Domiciliary Care Services", 54: "Extra Care Housing", 55: "Supported Living"},
    "region": {1: "Eastern", 2: "East Midlands", 3: "London", 4: "North East", 5: "North West", 6: "South East",
               7: "South West", 8: "West Midlands", 9: "Yorkshire and the Humber"},
    "main_job_role": {7: "Senior Care Worker", 8: "Care Worker"},
    "gender": {1: "Male", 2: "Female", 3: "Unknown", 4: "Other"},
    "eea_born": {0: "Non-EEA", 1: "EEA (non_UK)", 2: "UK", 3: "Not recorded", 4: "Non-UK (Not known)"},
    "disabled": {0: "No", 1: "Yes", 2: "Not Disclosed"},
    "contract_type": {1: "Full-Time", 2: "Part-Time", 3: "Zero Hour"},
}
# codes that stand for another one, and codes for missing values
SAME_CODES = {"apprentice": (3, 2), "holds_scq": (3, 2), "disabled": (-2, 2)}
DEFAULT_CODES = {"disabled": 0, "contract_type": 3, "gender": 3, "apprentice": 2, "holds_scq": 2}
# age band codes: below 18, then left-closed bands starting at each edge
AGE_EDGES = [18, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70]
AGE_CODES = list(range(271, 283))
AGE_BELOW = 270
# weekly hours band codes: 0 hours is band 0, under 10 is band 1, then one band per edge
HOURS_EDGES = [10, 11, 16, 20, 21, 26, 30, 31, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46]
HOURS_CODES = list(range(2, 22))
NUMERIC_MEASURES = ["age", "avghrs", "contrhrs", "distance_from_work_miles", "hourly_rate", "fte_pay",
                    "days_sick"]
MODAL_COLUMNS = ["workplace_sector", "source_of_recruitment", "region", "contract_type", "main_service"]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workforce_records")


def _attrs(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in ("worker_id", "snapshot_year")]


def sentinel_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The number -1 and the texts '' and '-1' become NULL (one projection)."""
    cols = cols or _attrs(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in cols and isinstance(types[f.name], NumericType):
            c = F.when(c == -1, F.lit(None)).otherwise(c)
        elif f.name in cols and isinstance(types[f.name], StringType):
            c = F.when(c.isin("", "-1"), F.lit(None)).otherwise(c)
        out.append(c.cast(types[f.name]).alias(f.name))
    return df.select(*out)


def merge_records(raw: DataFrame) -> DataFrame:
    """One row per worker of either year, with ``employment_status``.

    Sentinels become NULL first; a worker's several rows in a year give the
    largest non-NULL value per column; the 2022 value wins over 2023.
    """
    attrs = _attrs(raw)
    clean = sentinel_to_null(raw.filter(F.col("snapshot_year").isin(OLD_YEAR, NEW_YEAR)), attrs)
    old, new = F.col("snapshot_year") == OLD_YEAR, F.col("snapshot_year") == NEW_YEAR
    aggs = [F.max(old.cast("int")).alias("_in_old"), F.max(new.cast("int")).alias("_in_new")]
    for a in attrs:
        aggs += [F.max(F.when(old, F.col(a))).alias(f"_o_{a}"), F.max(F.when(new, F.col(a))).alias(f"_n_{a}")]
    g = clean.groupBy("worker_id").agg(*aggs)
    status = (F.when((F.col("_in_old") == 1) & (F.col("_in_new") == 1), F.lit(1))
              .when(F.col("_in_old") == 1, F.lit(0)).otherwise(F.lit(2)))
    cols = [F.col("worker_id"), status.alias("employment_status")]
    for a in attrs:
        v = F.coalesce(F.col(f"_o_{a}"), F.col(f"_n_{a}"))
        if a == "salary":
            v = blank_to_null(v)
        cols.append(v.alias(a))
    return g.select(*cols)


def merge_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return merge_records(records(spark, root))


def write_merged_workers(spark: SparkSession, root: str, out_path: str) -> str:
    return write_table(merge_snapshots(spark, root), out_path)


def new_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Workers with 2023 rows and no 2022 row."""
    g = records(spark, root).groupBy("worker_id").agg(
        F.count_if(F.col("snapshot_year") == NEW_YEAR).alias("n_rows_2023"),
        F.count_if(F.col("snapshot_year") == OLD_YEAR).alias("_n_old"))
    return g.filter((F.col("n_rows_2023") > 0) & (F.col("_n_old") == 0)).select("worker_id", "n_rows_2023")


def recode_zero_hours(df: DataFrame) -> DataFrame:
    """Unknown zero-hours flag (-2) becomes 0; zero-hours workers get contract type 3."""
    z = F.when(F.col("zerohours") == -2, F.lit(0)).otherwise(F.col("zerohours"))
    return df.withColumn("zerohours", z.cast("int")).withColumn(
        "contract_type", F.when(F.col("zerohours") == 1, F.lit(3)).otherwise(F.col("contract_type")).cast("int"))


def recode_contracts(spark: SparkSession, root: str) -> DataFrame:
    return recode_zero_hours(merge_snapshots(spark, root)).select("worker_id", "zerohours", "contract_type")


def fill_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with each column's most frequent value (smallest on a tie).

    ``mode(c, deterministic=True)`` is one aggregation over all columns; the
    one-row result is a bounded summary applied as literals.
    """
    row = df.agg(*[F.mode(c, True).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast(df.schema[c].dataType))
                           for c in cols})


def fill_modes(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_snapshots(spark, root)
    return fill_mode(merged, ["workplace_sector", "source_of_recruitment"]).select(
        "worker_id", "workplace_sector", "source_of_recruitment")


def modal_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value tied for the highest worker count, per categorical column."""
    merged = merge_snapshots(spark, root)
    long = unpivot(merged, [], MODAL_COLUMNS, cast="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return _modal_rows(counts, ["column_name"])


def fill_median_age(df: DataFrame, rel_err: float = 0.0001) -> DataFrame:
    median = approx_quantiles(df, "age", [0.5], rel_err)[0]
    fill = int(median) if median is not None else None
    return df.withColumn("age", F.coalesce(F.col("age"), F.lit(fill)).cast("int"))


def age_band(col: str | Column) -> Column:
    return band(col, AGE_EDGES, AGE_CODES, below=AGE_BELOW)


def hours_band(col: str | Column) -> Column:
    """Band 0 for exactly 0 hours, 1 below 10, then 2 to 21; negative or NULL gives NULL."""
    h = F.col(col) if isinstance(col, str) else col
    return (F.when(h.isNull() | (h < 0), F.lit(None)).when(h == 0, F.lit(0))
            .otherwise(band(h, HOURS_EDGES, HOURS_CODES, below=1))).cast("int")


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    filled = fill_median_age(merge_snapshots(spark, root))
    return filled.select("worker_id", "age", age_band("age").alias("age_gr"))


def hours_bands(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_snapshots(spark, root)
    return merged.select("worker_id", "avghrs", hours_band("avghrs").alias("avghrs_gr"),
                         "contrhrs", hours_band("contrhrs").alias("contrhrs_gr"))


def hourly_rate_quantiles(spark: SparkSession, root: str, probs=(0.02, 0.5, 0.98),
                          rel_err: float = 0.0001) -> DataFrame:
    """Approximate quantiles that are data values (rank error within rel_err·N)."""
    merged = merge_snapshots(spark, root)
    accuracy = int(round(1 / rel_err))
    q = merged.agg(F.percentile_approx("hourly_rate", list(probs), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("_z")).select(F.col("_z.p").alias("p"),
                                                         F.col("_z.value").alias("value"))


def trim_outliers(df: DataFrame, col: str, lo: float = 0.02, hi: float = 0.98,
                  rel_err: float = 0.0001) -> DataFrame:
    """Keep rows with ``col`` between two approximate quantiles, inclusive; NULLs drop."""
    q_lo, q_hi = approx_quantiles(df, col, [lo, hi], rel_err)
    if q_lo is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(col).between(q_lo, q_hi))


def turnover_rate(spark: SparkSession, root: str) -> DataFrame:
    """Left and Employed shares after trimming hourly-rate outliers; New excluded."""
    kept = trim_outliers(merge_snapshots(spark, root), "hourly_rate")
    kept = kept.filter(F.col("employment_status").isin(0, 1))
    counts = kept.groupBy("employment_status").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    labels = F.create_map(F.lit(0), F.lit("Left"), F.lit(1), F.lit("Employed"))
    return counts.select(F.col("employment_status").cast("int").alias("employment_status"),
                         F.element_at(labels, F.col("employment_status")).alias("label"), "n",
                         F.round(F.col("n") / total * 100, 2).alias("percent"))


def _whole():
    # at most three status rows: the window runs over a tiny aggregate
    return Window.partitionBy(F.lit(1))


def status_by_region(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_snapshots(spark, root).filter(F.col("region").isNotNull())
    s = F.col("employment_status")
    return merged.groupBy("region").agg(F.count_if(s == 0).alias("left"), F.count_if(s == 1).alias("employed"),
                                        F.count_if(s == 2).alias("new"))


def workforce_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per year and column, counting -1, '' and '-1' as missing (one scan)."""
    raw = records(spark, root)
    attrs = _attrs(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}

    def missing(c: str) -> Column:
        col = F.col(c)
        if isinstance(types[c], NumericType):
            return col.isNull() | (col == -1)
        return col.isNull() | col.isin("", "-1")

    g = raw.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("n_rows"),
                                         *[F.count_if(missing(c)).alias(c) for c in attrs])
    long = unpivot(g, ["snapshot_year", "n_rows"], attrs, value="n_missing", cast="bigint")
    return long.select("snapshot_year", "column_name", "n_rows", "n_missing")


def workforce_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per snapshot year of the numeric measures, -1 as NULL."""
    raw = sentinel_to_null(records(spark, root), NUMERIC_MEASURES)
    return describe(raw, NUMERIC_MEASURES, ["snapshot_year"])


def hourly_rate_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """n, min, quartiles and max of hourly rate per employment status."""
    merged = merge_snapshots(spark, root).filter(F.col("hourly_rate").isNotNull())
    basic = merged.groupBy("employment_status").agg(
        F.count(F.lit(1)).alias("n"), F.min("hourly_rate").alias("min"), F.max("hourly_rate").alias("max"))
    q = exact_quantiles(merged, "hourly_rate", [0.25, 0.5, 0.75], ["employment_status"])
    return basic.join(q, "employment_status").select(
        "employment_status", "n", "min", F.col("q_0_25").alias("q1"), F.col("q_0_5").alias("median"),
        F.col("q_0_75").alias("q3"), "max")


def hourly_rate_density(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    merged = merge_snapshots(spark, root)
    return kernel_density(merged, "hourly_rate", ["employment_status"], points)


def recode_attributes(merged: DataFrame) -> DataFrame:
    """Zero-hours rules, codes with the same meaning made one, and missing codes filled:
    sector and recruitment source with the most frequent value, others with their default."""
    df = recode_zero_hours(merged)
    df = df.withColumns({c: F.when(F.col(c) == old, F.lit(new)).otherwise(F.col(c)).cast("int")
                         for c, (old, new) in SAME_CODES.items()})
    df = fill_mode(df, ["workplace_sector", "source_of_recruitment"])
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(code)).cast("int") for c, code in DEFAULT_CODES.items()})


def label_codes(df: DataFrame) -> DataFrame:
    """Coded attributes as readable labels; codes without a label become NULL."""
    return df.withColumns({c: decode(F.col(c).cast("int"), labels) for c, labels in CODE_LABELS.items()})


def workforce_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable attributes of every merged worker, for reports and charts."""
    return label_codes(recode_attributes(merge_snapshots(spark, root))).select(
        "worker_id", *CODE_LABELS, "apprentice", "holds_scq")


def clean_workers(merged: DataFrame, rel_err: float = 0.0001) -> DataFrame:
    """The modelling table from merged workers.

    Codes are recoded, filled and labelled.  The measures' unknown code -2
    becomes NULL.  Workers outside the middle of the hourly rates drop out, as do
    those without one, before any measure is filled with its mean; bands are
    taken last, so every worker with hours has a band.
    """
    df = label_codes(recode_attributes(merged))
    df = df.withColumns({c: F.when(F.col(c) != -2, F.col(c)) for c in NUMERIC_MEASURES})
    df = trim_outliers(df, "hourly_rate", rel_err=rel_err)
    df = fill_median_age(df, rel_err)
    means = df.agg(*[F.avg(c).alias(c) for c in NUMERIC_MEASURES if c != "age"]).first()
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in means.asDict()})
    return df.withColumns({"age_gr": age_band("age"), "avghrs_gr": hours_band("avghrs"),
                           "contrhrs_gr": hours_band("contrhrs"),
                           "employment_label": decode("employment_status", STATUS_LABELS)})


def clean_workforce(spark: SparkSession, root: str) -> DataFrame:
    return clean_workers(merge_snapshots(spark, root))


def write_clean_workforce(spark: SparkSession, root: str, out_path: str) -> str:
    """Write the modelling table."""
    return write_table(clean_workforce(spark, root), out_path)


# --- SQL that states each result (DuckDB dialect) ---

_INT_ATTRS = ["workplace_sector", "main_service", "region", "main_job_role", "gender", "eea_born",
              "disabled", "contract_type", "zerohours", "age"]
_DBL_ATTRS = ["avghrs", "contrhrs", "distance_from_work_miles", "hourly_rate", "fte_pay"]
_ALL_ATTRS = (_INT_ATTRS + _DBL_ATTRS + ["salary", "start_date", "days_sick", "source_of_recruitment",
                                         "scq_level", "salary_type", "apprentice", "holds_scq", "holds_qual",
                                         "highest_level_qualification", "hsc_nvq1", "hsc_nvq2", "hsc_nvq3",
                                         "care_nvq1", "care_nvq2", "care_nvq3", "other_nvq"])
_STR_ATTRS = ["salary", "start_date", "source_of_recruitment", "scq_level"]


def _sentinel_sql(c: str) -> str:
    if c in _STR_ATTRS:
        return f"CASE WHEN {c} IN ('', '-1') THEN NULL ELSE {c} END AS {c}"
    return f"CASE WHEN {c} = -1 THEN NULL ELSE {c} END AS {c}"


def _merged_value_sql(c: str) -> str:
    v = f"coalesce(max({c}) FILTER (WHERE snapshot_year = 2022), max({c}) FILTER (WHERE snapshot_year = 2023))"
    if c == "salary":
        v = f"nullif(trim({v}), '')"
    return f"{v} AS {c}"


MERGE_SNAPSHOTS_SQL = (
    "WITH s AS (SELECT worker_id, snapshot_year, " + ", ".join(_sentinel_sql(c) for c in _ALL_ATTRS)
    + " FROM workforce_records WHERE snapshot_year IN (2022, 2023)) "
    + "SELECT worker_id, CAST(CASE WHEN bool_or(snapshot_year = 2022) AND bool_or(snapshot_year = 2023) THEN 1 "
    + "WHEN bool_or(snapshot_year = 2022) THEN 0 ELSE 2 END AS INTEGER) AS employment_status, "
    + ", ".join(_merged_value_sql(c) for c in _ALL_ATTRS)
    + " FROM s GROUP BY worker_id"
)

NEW_ENTRANTS_SQL = """
SELECT worker_id, count(*) FILTER (WHERE snapshot_year = 2023) AS n_rows_2023
FROM workforce_records GROUP BY worker_id
HAVING count(*) FILTER (WHERE snapshot_year = 2023) > 0 AND count(*) FILTER (WHERE snapshot_year = 2022) = 0
"""

RECODE_CONTRACTS_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL}),
z AS (SELECT worker_id, CASE WHEN zerohours = -2 THEN 0 ELSE zerohours END AS zerohours, contract_type FROM m)
SELECT worker_id, CAST(zerohours AS INTEGER) AS zerohours,
       CAST(CASE WHEN zerohours = 1 THEN 3 ELSE contract_type END AS INTEGER) AS contract_type FROM z
"""

def _label_sql(c: str) -> str:
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in CODE_LABELS[c].items())
    return f"CASE {c} {cases} END AS {c}"


WORKFORCE_LABELS_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL}),
ws AS (SELECT workplace_sector AS v FROM m WHERE workplace_sector IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
coded AS (
  SELECT worker_id, coalesce(workplace_sector, (SELECT v FROM ws)) AS workplace_sector, main_service, region,
         main_job_role, coalesce(gender, 3) AS gender, eea_born,
         coalesce(CASE WHEN disabled = -2 THEN 2 ELSE disabled END, 0) AS disabled,
         coalesce(CASE WHEN zerohours = 1 THEN 3 ELSE contract_type END, 3) AS contract_type,
         CAST(coalesce(CASE WHEN apprentice = 3 THEN 2 ELSE apprentice END, 2) AS INTEGER) AS apprentice,
         CAST(coalesce(CASE WHEN holds_scq = 3 THEN 2 ELSE holds_scq END, 2) AS INTEGER) AS holds_scq
  FROM m)
SELECT worker_id, {", ".join(map(_label_sql, CODE_LABELS))}, apprentice, holds_scq FROM coded
"""

FILL_MODES_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL}),
ws AS (SELECT workplace_sector AS v FROM m WHERE workplace_sector IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
sr AS (SELECT source_of_recruitment AS v FROM m WHERE source_of_recruitment IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT worker_id, coalesce(workplace_sector, (SELECT v FROM ws)) AS workplace_sector,
       coalesce(source_of_recruitment, (SELECT v FROM sr)) AS source_of_recruitment FROM m
"""

MODAL_VALUES_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL}),
long AS (
  SELECT 'workplace_sector' AS column_name, CAST(workplace_sector AS VARCHAR) AS value FROM m
  UNION ALL SELECT 'source_of_recruitment', source_of_recruitment FROM m
  UNION ALL SELECT 'region', CAST(region AS VARCHAR) FROM m
  UNION ALL SELECT 'contract_type', CAST(contract_type AS VARCHAR) FROM m
  UNION ALL SELECT 'main_service', CAST(main_service AS VARCHAR) FROM m
),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.column_name = c.column_name)
"""

HOURS_BANDS_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL})
SELECT worker_id, avghrs,
  CAST(CASE WHEN avghrs IS NULL OR avghrs < 0 THEN NULL WHEN avghrs = 0 THEN 0 WHEN avghrs < 10 THEN 1
       WHEN avghrs >= 46 THEN 21
       ELSE 1 + list_count(list_filter([10,11,16,20,21,26,30,31,35,36,37,38,39,40,41,42,43,44,45], lambda e: e <= avghrs))
       END AS INTEGER) AS avghrs_gr,
  contrhrs,
  CAST(CASE WHEN contrhrs IS NULL OR contrhrs < 0 THEN NULL WHEN contrhrs = 0 THEN 0 WHEN contrhrs < 10 THEN 1
       WHEN contrhrs >= 46 THEN 21
       ELSE 1 + list_count(list_filter([10,11,16,20,21,26,30,31,35,36,37,38,39,40,41,42,43,44,45], lambda e: e <= contrhrs))
       END AS INTEGER) AS contrhrs_gr
FROM m
"""

STATUS_BY_REGION_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL})
SELECT region, count(*) FILTER (WHERE employment_status = 0) AS "left",
       count(*) FILTER (WHERE employment_status = 1) AS employed,
       count(*) FILTER (WHERE employment_status = 2) AS new
FROM m WHERE region IS NOT NULL GROUP BY region
"""

WORKFORCE_NULL_PROFILE_SQL = (
    "SELECT snapshot_year, column_name, n_rows, n_missing FROM ("
    + " UNION ALL ".join(
        f"SELECT snapshot_year, '{c}' AS column_name, count(*) AS n_rows, "
        + (f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('', '-1')) AS n_missing"
           if c in _STR_ATTRS else f"count(*) FILTER (WHERE {c} IS NULL OR {c} = -1) AS n_missing")
        + " FROM workforce_records GROUP BY snapshot_year" for c in _ALL_ATTRS)
    + ")"
)

WORKFORCE_DESCRIBE_SQL = (
    "SELECT snapshot_year, column_name, count(v) AS n, avg(v) AS mean, "
    "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max "
    "FROM (" + " UNION ALL ".join(
        f"SELECT snapshot_year, '{c}' AS column_name, CAST(CASE WHEN {c} = -1 THEN NULL ELSE {c} END AS DOUBLE) AS v "
        "FROM workforce_records" for c in NUMERIC_MEASURES)
    + ") GROUP BY snapshot_year, column_name"
)

HOURLY_RATE_QUARTILES_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL})
SELECT employment_status, count(*) AS n, min(hourly_rate) AS min, quantile_cont(hourly_rate, 0.25) AS q1,
       quantile_cont(hourly_rate, 0.5) AS median, quantile_cont(hourly_rate, 0.75) AS q3, max(hourly_rate) AS max
FROM m WHERE hourly_rate IS NOT NULL GROUP BY employment_status
"""


def region_flows(raw: DataFrame) -> DataFrame:
    """Each region's workers in both years, and who left, joined or moved in between.

    A worker counts once, however many rows a year has; an unknown region is a region of its own.
    """
    year, region = F.col("snapshot_year"), F.when(F.col("region") != -1, F.col("region"))
    workers = raw.filter(year.isin(OLD_YEAR, NEW_YEAR)).groupBy("worker_id").agg(
        F.max(F.when(year == OLD_YEAR, region)).alias("before"), F.max(F.when(year == NEW_YEAR, region)).alias("after"),
        F.max(year == OLD_YEAR).alias("was"), F.max(year == NEW_YEAR).alias("remains"))
    moved = F.col("was") & F.col("remains") & ~F.col("before").eqNullSafe(F.col("after"))
    names = ["n_2022", "n_left", "moved_out", "n_joined", "moved_in", "n_2023"]

    def side(region: str, flags: dict[str, Column]) -> Column:
        return F.struct(F.col(region).alias("region"), *[flags.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    old = side("before", {"n_2022": F.col("was"), "n_left": ~F.col("remains"), "moved_out": moved})
    new = side("after", {"n_2023": F.col("remains"), "n_joined": ~F.col("was"), "moved_in": moved})
    sides = F.filter(F.array(F.when(F.col("was"), old), F.when(F.col("remains"), new)), lambda side: side.isNotNull())
    return workers.select(F.inline(sides)).groupBy("region").agg(*[F.sum(n).alias(n) for n in names])


def workforce_flows(spark: SparkSession, root: str) -> DataFrame:
    """What changed each region's headcount from one snapshot to the next."""
    return region_flows(records(spark, root))


WORKFORCE_FLOWS_SQL = """
WITH y AS (SELECT worker_id, snapshot_year AS year, max(nullif(region, -1)) AS region
           FROM workforce_records WHERE snapshot_year IN (2022, 2023) GROUP BY ALL),
w AS (SELECT a.worker_id IS NOT NULL AS was, b.worker_id IS NOT NULL AS remains, a.region AS before, b.region AS after
      FROM (FROM y WHERE year = 2022) a FULL JOIN (FROM y WHERE year = 2023) b ON a.worker_id = b.worker_id),
sides AS (
  SELECT before AS region, 1 AS n_2022, CAST(NOT remains AS INT) AS n_left,
         CAST(remains AND before IS DISTINCT FROM after AS INT) AS moved_out, 0 AS n_joined, 0 AS moved_in, 0 AS n_2023
  FROM w WHERE was
  UNION ALL
  SELECT after, 0, 0, 0, CAST(NOT was AS INT), CAST(was AND before IS DISTINCT FROM after AS INT), 1 FROM w WHERE remains)
SELECT region, sum(n_2022) AS n_2022, sum(n_left) AS n_left, sum(moved_out) AS moved_out, sum(n_joined) AS n_joined,
       sum(moved_in) AS moved_in, sum(n_2023) AS n_2023
FROM sides GROUP BY region
"""


def retention(merged: DataFrame) -> DataFrame:
    """Per job role and year of service, who leaves and what share of new starters would still be there.

    The workers of a role are counted by tenure first, so the running product sees a few dozen rows.
    """
    start = F.when(F.col("start_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("start_date", "yyyy-MM-dd"))
    served = (merged.filter(F.col("employment_status").isin(0, 1))
              .select("main_job_role", (F.lit(OLD_YEAR) - F.year(start)).alias("tenure"), "employment_status"))
    counts = served.filter("tenure >= 0").groupBy("main_job_role", "tenure").agg(
        F.count(F.lit(1)).alias("n_workers"), F.count_if(F.col("employment_status") == 0).alias("n_left"))
    so_far = Window.partitionBy("main_job_role").orderBy("tenure")
    return (counts.withColumn("leaving_rate", F.col("n_left") / F.col("n_workers"))
            .withColumn("remaining", F.product(1 - F.col("leaving_rate")).over(so_far)))


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long care workers stay, per job role."""
    return retention(merge_snapshots(spark, root))


RETENTION_CURVE_SQL = f"""
WITH m AS ({MERGE_SNAPSHOTS_SQL}),
t AS (SELECT main_job_role, 2022 - year(try_strptime(start_date, '%Y-%m-%d')) AS tenure, employment_status
      FROM m WHERE employment_status IN (0, 1) AND regexp_full_match(start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')),
c AS (SELECT main_job_role, CAST(tenure AS INT) AS tenure, count(*) AS n_workers,
             count(*) FILTER (WHERE employment_status = 0) AS n_left FROM t WHERE tenure >= 0 GROUP BY ALL)
SELECT *, n_left / n_workers AS leaving_rate,
       product(1 - n_left / n_workers) OVER (PARTITION BY main_job_role ORDER BY tenure) AS remaining FROM c
"""
