"""Clinical-trial export: raw lines to a typed study table, and the questions asked of it.

The export arrives as text lines.  Each data line is one tab-separated field
list wrapped in double quotes and padded with commas; every file repeats the
header line.  :func:`parse_trial_lines` splits and types the lines natively
(no Python per row), setting aside lines without exactly fourteen fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.scalar import (empty_to_null, parse_flexible_date, strip_quotes,
                                        strip_trailing)
from tidewater.operators.ordering import top_k, top_k_per_group
from tidewater.session import stable
from tidewater.sources.tables import list_views, read_table, run_sql, sql_view, write_table

# Field names of a trial export line, in file order.
TRIAL_FIELDS = ["id", "study_title", "acronym", "status", "conditions", "interventions", "sponsor",
                "collaborators", "enrollment", "funder_type", "type", "study_design", "start",
                "completion"]
LIST_SEPARATOR = "|"
HEALTHY = "Healthy"


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", F.split(F.col("line"), "\t", -1))


def _is_header() -> F.Column:
    # a header line is one whose first field is the column name Id
    return F.trim(F.regexp_replace(F.get(F.col("_f"), 0), '"', "")) == "Id"


def parse_trial_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (studies, rejects).

    ``lines`` has ``line_id``, ``source_file`` and ``line``.  Header lines are
    dropped wherever they occur.  Lines with other than fourteen tab-separated
    fields go to the rejects frame with their field count.
    """
    split = _fields(lines).filter(~_is_header())
    n = F.size(F.col("_f"))
    rejects = (split.filter(n != len(TRIAL_FIELDS))
               .select("line_id", "source_file", n.cast("int").alias("field_count"), "line"))
    kept = split.filter(n == len(TRIAL_FIELDS))
    cols = [F.col("line_id")]
    for i, name in enumerate(TRIAL_FIELDS):
        raw = F.get(F.col("_f"), i)
        if name == "enrollment":
            # whole numbers, optionally written with a zero decimal part (250.0)
            value = F.when(raw.rlike(r"^[0-9]+(\.0+)?$"),
                           F.regexp_extract(raw, r"^([0-9]+)", 1).try_cast("int"))
        else:
            value = strip_quotes(raw) if name in ("id", "completion") else raw
            value = empty_to_null(strip_trailing(value))
            if name in ("start", "completion"):
                value = parse_flexible_date(value)
        cols.append(value.alias(name))
    return kept.select(*cols), rejects


def clean_trials(spark: SparkSession, root: str) -> DataFrame:
    """Typed fourteen-column study table, one row per kept line."""
    studies, _ = parse_trial_lines(read_table(spark, root, "trial_lines"))
    return studies


def trial_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines that do not hold exactly fourteen fields."""
    _, rejects = parse_trial_lines(read_table(spark, root, "trial_lines"))
    return rejects


def write_clean_trials(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Clean the export and store the study table and the quarantined lines."""
    studies, rejects = parse_trial_lines(read_table(spark, root, "trial_lines"))
    out = out_dir.rstrip("/")
    return {"studies": write_table(studies, f"{out}/studies"),
            "rejects": write_table(rejects, f"{out}/rejects")}


def study_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct non-NULL study ids."""
    return clean_trials(spark, root).agg(F.count_distinct("id").alias("n_studies"))


def study_types(spark: SparkSession, root: str) -> DataFrame:
    """Rows per study type, NULL as its own group, most common first."""
    return (clean_trials(spark, root).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("type").asc_nulls_last()))


def condition_mentions(studies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per piece of the pipe-separated conditions list."""
    keep = keep or []
    return studies.select(*keep, F.explode(F.split("conditions", r"\|", -1)).alias("condition"))


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per distinct condition, compared exactly; Healthy kept."""
    return (condition_mentions(clean_trials(spark, root))
            .groupBy("condition").agg(F.count(F.lit(1)).alias("n")))


def top_conditions(spark: SparkSession, root: str, k: int = 5, exclude: str = HEALTHY) -> DataFrame:
    """The k most mentioned conditions after removing ``exclude`` from the lists."""
    counts = (condition_mentions(clean_trials(spark, root))
              .filter(F.col("condition") != exclude)
              .groupBy("condition").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("condition").asc()])
    return ranked.select("rank", "condition", "n")


def top_outside_sponsors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest sponsors that are not a parent company on the penalty list.

    Studies are counted by sponsor first, so the anti join sees each sponsor
    once: a NULL sponsor stays (as one group) and NULL parents exclude nothing.
    """
    counts = clean_trials(spark, root).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))
    parents = (read_table(spark, root, "company_penalties")
               .select(F.col("parent_company").alias("sponsor"))
               .filter(F.col("sponsor").isNotNull()).distinct())
    ranked = top_k(counts.join(parents, "sponsor", "left_anti"), k, [F.col("n").desc(), F.col("sponsor").asc_nulls_last()])
    return ranked.select("rank", "sponsor", "n")


def exclude_in(df: DataFrame, col: str, other: DataFrame, other_col: str,
               null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``col`` matches no value of ``other_col``.

    ``null_aware`` follows SQL ``NOT IN``: any NULL in the list removes every
    row, and NULL values of ``col`` never pass.
    """
    values = other.select(F.col(other_col).alias("_v"))
    if null_aware and not values.isEmpty():
        if not values.filter(F.col("_v").isNull()).isEmpty():
            return df.filter(F.lit(False))
        df = df.filter(F.col(col).isNotNull())
    return df.join(values.filter(F.col("_v").isNotNull()).distinct(), df[col] == F.col("_v"), "left_anti")


def monthly_completions(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Completed studies per completion month of ``year``; empty months absent."""
    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    done = (clean_trials(spark, root)
            .filter((F.col("status") == "COMPLETED")
                    & (F.col("completion") >= F.lit(start).cast("date"))
                    & (F.col("completion") < F.lit(end).cast("date"))))
    return (done.groupBy(F.month("completion").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("month"))


def parent_companies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL parent companies with their number of penalty records."""
    return (read_table(spark, root, "company_penalties")
            .filter(F.col("parent_company").isNotNull())
            .groupBy("parent_company").agg(F.count(F.lit(1)).alias("n_records")))


def top_sponsors_by_condition(spark: SparkSession, root: str, k_conditions: int = 5,
                              k_sponsors: int = 3) -> DataFrame:
    """For each of the most mentioned conditions, its busiest sponsors.

    Mentions are counted once per (condition, sponsor) and stored; the top
    conditions come from that same table, so the lines are scanned once.
    """
    mentions = (condition_mentions(clean_trials(spark, root), ["sponsor"])
                .filter(F.col("condition") != HEALTHY))
    pair_counts = stable(mentions.groupBy("condition", "sponsor").agg(F.count(F.lit(1)).alias("n")))
    per_condition = pair_counts.groupBy("condition").agg(F.sum("n").alias("n"))
    top = top_k(per_condition, k_conditions, [F.col("n").desc(), F.col("condition").asc()])
    chosen = F.broadcast(top.select("condition"))  # at most k_conditions rows
    per_sponsor = pair_counts.filter(F.col("sponsor").isNotNull()).join(chosen, "condition")
    ranked = top_k_per_group(per_sponsor, ["condition"], k_sponsors,
                             [F.col("n").desc(), F.col("sponsor").asc()])
    return ranked.select("condition", "rank", "sponsor", "n")


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what each query returns; the tests run
# it over the same tables and compare.

CLEAN_TRIALS_SQL = r"""
WITH split AS (
  SELECT line_id, source_file, line, string_split(line, chr(9)) AS f FROM trial_lines
), body AS (
  SELECT * FROM split WHERE trim(replace(f[1], '"', '')) <> 'Id' AND len(f) = 14
), cleaned AS (
  SELECT line_id,
    nullif(regexp_replace(regexp_replace(replace(f[1], '"', ''), ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS id,
    nullif(regexp_replace(regexp_replace(f[2], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS study_title,
    nullif(regexp_replace(regexp_replace(f[3], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS acronym,
    nullif(regexp_replace(regexp_replace(f[4], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS status,
    nullif(regexp_replace(regexp_replace(f[5], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS conditions,
    nullif(regexp_replace(regexp_replace(f[6], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS interventions,
    nullif(regexp_replace(regexp_replace(f[7], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS sponsor,
    nullif(regexp_replace(regexp_replace(f[8], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS collaborators,
    CASE WHEN regexp_full_match(f[9], '[0-9]+(\.0+)?')
         THEN TRY_CAST(split_part(f[9], '.', 1) AS INTEGER) END AS enrollment,
    nullif(regexp_replace(regexp_replace(f[10], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS funder_type,
    nullif(regexp_replace(regexp_replace(f[11], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS type,
    nullif(regexp_replace(regexp_replace(f[12], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS study_design,
    nullif(regexp_replace(regexp_replace(f[13], ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS start_s,
    nullif(regexp_replace(regexp_replace(replace(f[14], '"', ''), ',+$', ''), '^\s+|\s+$', '', 'g'), '') AS completion_s
  FROM body
)
SELECT line_id, id, study_title, acronym, status, conditions, interventions, sponsor, collaborators,
  enrollment, funder_type, type, study_design,
  CAST(CASE WHEN length(start_s) = 7 THEN try_strptime(start_s || '-01', '%Y-%m-%d')
            ELSE try_strptime(start_s, '%Y-%m-%d') END AS DATE) AS start,
  CAST(CASE WHEN length(completion_s) = 7 THEN try_strptime(completion_s || '-01', '%Y-%m-%d')
            ELSE try_strptime(completion_s, '%Y-%m-%d') END AS DATE) AS completion
FROM cleaned
"""

TRIAL_LINE_REJECTS_SQL = r"""
SELECT line_id, source_file, CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count, line
FROM trial_lines
WHERE trim(replace(string_split(line, chr(9))[1], '"', '')) <> 'Id'
  AND len(string_split(line, chr(9))) <> 14
"""

STUDY_COUNT_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL})
SELECT count(DISTINCT id) AS n_studies FROM studies
"""

STUDY_TYPES_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL})
SELECT type, count(*) AS n FROM studies GROUP BY type ORDER BY n DESC, type ASC NULLS LAST
"""

CONDITION_COUNTS_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL})
SELECT condition, count(*) AS n
FROM (SELECT unnest(string_split(conditions, '|')) AS condition FROM studies WHERE conditions IS NOT NULL)
GROUP BY condition
"""

TOP_CONDITIONS_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
counts AS (
  SELECT condition, count(*) AS n
  FROM (SELECT unnest(string_split(conditions, '|')) AS condition FROM studies WHERE conditions IS NOT NULL)
  WHERE condition <> 'Healthy' GROUP BY condition
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, condition) AS INTEGER) AS rank, condition, n
FROM counts ORDER BY n DESC, condition LIMIT 5
"""

TOP_OUTSIDE_SPONSORS_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
kept AS (
  SELECT sponsor FROM studies s
  WHERE NOT EXISTS (SELECT 1 FROM company_penalties c
                    WHERE c.parent_company IS NOT NULL AND c.parent_company = s.sponsor)
),
counts AS (SELECT sponsor, count(*) AS n FROM kept GROUP BY sponsor)
SELECT CAST(row_number() OVER (ORDER BY n DESC, sponsor ASC NULLS LAST) AS INTEGER) AS rank, sponsor, n
FROM counts ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""

MONTHLY_COMPLETIONS_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL})
SELECT CAST(month(completion) AS INTEGER) AS month, count(*) AS n
FROM studies
WHERE status = 'COMPLETED' AND completion >= DATE '2023-01-01' AND completion < DATE '2024-01-01'
GROUP BY 1 ORDER BY 1
"""

PARENT_COMPANIES_SQL = """
SELECT parent_company, count(*) AS n_records
FROM company_penalties WHERE parent_company IS NOT NULL GROUP BY parent_company
"""

TOP_SPONSORS_BY_CONDITION_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
mentions AS (
  SELECT sponsor, condition
  FROM (SELECT sponsor, unnest(string_split(conditions, '|')) AS condition
        FROM studies WHERE conditions IS NOT NULL)
  WHERE condition <> 'Healthy'
),
top5 AS (
  SELECT condition FROM (SELECT condition, count(*) AS n FROM mentions GROUP BY condition)
  ORDER BY n DESC, condition LIMIT 5
),
per AS (
  SELECT m.condition, sponsor, count(*) AS n FROM mentions m JOIN top5 USING (condition)
  WHERE sponsor IS NOT NULL GROUP BY m.condition, sponsor
),
ranked AS (
  SELECT condition, CAST(row_number() OVER (PARTITION BY condition ORDER BY n DESC, sponsor) AS INTEGER) AS rank,
         sponsor, n FROM per
)
SELECT * FROM ranked WHERE rank <= 3
"""


def sponsor_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per sponsor: studies (rows), completed studies and the completed percentage.

    One grouped aggregate with a conditional count; NULL sponsors are left out.
    """
    studies = clean_trials(spark, root).filter(F.col("sponsor").isNotNull())
    g = studies.groupBy("sponsor").agg(F.count(F.lit(1)).alias("n_studies"),
                                       F.count_if(F.col("status") == "COMPLETED").alias("n_completed"))
    return g.withColumn("percent_completed", F.round(F.col("n_completed") / F.col("n_studies") * 100, 2))


SPONSOR_COMPLETION_RATES_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL})
SELECT sponsor, count(*) AS n_studies, count(*) FILTER (WHERE status = 'COMPLETED') AS n_completed,
       round(count(*) FILTER (WHERE status = 'COMPLETED') / count(*) * 100, 2) AS percent_completed
FROM studies WHERE sponsor IS NOT NULL GROUP BY sponsor
"""


def current_studies(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of every study id, with its number of lines and of distinct contents.

    One grouped aggregate: the row with the largest line id wins as a whole.
    """
    studies = clean_trials(spark, root).filter(F.col("id").isNotNull())
    content = [c for c in studies.columns if c not in ("id", "line_id")]
    versions = studies.groupBy("id", *content).agg(F.max("line_id").alias("line_id"), F.count(F.lit(1)).alias("n"))
    return versions.groupBy("id").agg(
        F.max_by(F.struct("line_id", *content), "line_id").alias("row"), F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_versions")).select("id", "row.*", "n_lines", "n_versions")


CURRENT_STUDIES_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
versions AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM studies) GROUP BY id)
SELECT s.id, line_id, s.* EXCLUDE (id, line_id), count(*) OVER (PARTITION BY s.id) AS n_lines, n_versions
FROM studies s JOIN versions USING (id)
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY line_id DESC) = 1
"""


def condition_sponsor_trends(spark: SparkSession, root: str) -> DataFrame:
    """Studies and sponsors per condition and start year, and the change from the year before."""
    mentions = condition_mentions(clean_trials(spark, root), ["id", "sponsor", F.year("start").alias("start_year")])
    counts = mentions.groupBy("condition", "start_year").agg(
        F.count_distinct("id").alias("n_studies"), F.count_distinct("sponsor").alias("n_sponsors"))
    by_year = Window.partitionBy("condition").orderBy("start_year")
    before = F.when(F.lag("start_year").over(by_year) == F.col("start_year") - 1, F.lag("n_studies").over(by_year))
    change = F.when(F.col("start_year").isNotNull(), F.col("n_studies") - F.coalesce(before, F.lit(0)))
    return counts.withColumn("change", change)


CONDITION_SPONSOR_TRENDS_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
mentions AS (SELECT id, sponsor, CAST(year(start) AS INTEGER) AS start_year, unnest(string_split(conditions, '|')) AS condition
             FROM studies WHERE conditions IS NOT NULL),
counts AS (SELECT condition, start_year, count(DISTINCT id) AS n_studies, count(DISTINCT sponsor) AS n_sponsors
           FROM mentions GROUP BY ALL)
SELECT a.*, CASE WHEN a.start_year IS NOT NULL THEN a.n_studies - coalesce(b.n_studies, 0) END AS change
FROM counts a LEFT JOIN counts b ON a.condition = b.condition AND a.start_year = b.start_year + 1
"""


SPONSOR_PENALTIES = r"""
WITH named AS (
  SELECT sponsor, explode(transform(sequence(1, size(split(sponsor, ' ', -1))),
                                    n -> array_join(slice(split(sponsor, ' ', -1), 1, n), ' '))) AS parent_company
  FROM (SELECT DISTINCT sponsor FROM {studies} WHERE sponsor IS NOT NULL)),
parents AS (
  SELECT parent_company, count(*) AS n_penalties,
         sum(CAST(replace(regexp_extract(penalty_amount, '^[$]([0-9,]+([.][0-9]+)?)$', 1), ',', '') AS DECIMAL(20, 2))
             ) FILTER (WHERE penalty_amount RLIKE '^[$][0-9,]*[0-9][0-9,]*([.][0-9]+)?$') AS total_penalty
  FROM (SELECT DISTINCT * FROM {penalties}) WHERE parent_company <> '' GROUP BY parent_company),
owned AS (
  SELECT sponsor, max_by(parent_company, length(parent_company)) AS parent_company
  FROM named JOIN parents USING (parent_company) GROUP BY sponsor),
sponsored AS (
  SELECT parent_company, count(DISTINCT sponsor) AS n_sponsors, count(DISTINCT id) AS n_studies
  FROM {studies} JOIN owned USING (sponsor) GROUP BY parent_company)
SELECT parent_company, n_sponsors, n_studies, n_penalties, CAST(total_penalty AS DECIMAL(20, 2)) AS total_penalty
FROM sponsored JOIN parents USING (parent_company)
"""


def sponsor_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Penalised parent companies that sponsor trials themselves or through a unit named after them.

    A sponsor's leading words are its possible parents, so the names meet in an
    equality join; the longest name wins.
    """
    views = {"studies": sql_view(clean_trials(spark, root).select("id", "sponsor"), "trial_studies"),
             "penalties": sql_view(read_table(spark, root, "company_penalties"), "trial_penalties")}
    missing = set(views.values()) - set(list_views(spark))
    if missing:
        raise RuntimeError(f"views not registered: {missing}")
    return run_sql(spark, SPONSOR_PENALTIES.format(**views))


SPONSOR_PENALTIES_SQL = f"""
WITH studies AS ({CLEAN_TRIALS_SQL}),
parents AS (
  SELECT parent_company, count(*) AS n_penalties,
         sum(TRY_CAST(replace(substr(penalty_amount, 2), ',', '') AS DECIMAL(20, 2))) FILTER (penalty_amount LIKE '$%') AS total
  FROM (SELECT DISTINCT * FROM company_penalties) WHERE parent_company <> '' GROUP BY parent_company),
owned AS (
  SELECT sponsor, arg_max(parent_company, length(parent_company)) AS parent_company
  FROM (SELECT DISTINCT sponsor FROM studies WHERE sponsor IS NOT NULL)
  JOIN parents ON sponsor = parent_company OR starts_with(sponsor, parent_company || ' ') GROUP BY sponsor)
SELECT parent_company, count(DISTINCT sponsor) AS n_sponsors, count(DISTINCT id) AS n_studies,
       any_value(n_penalties) AS n_penalties, CAST(any_value(total) AS DECIMAL(20, 2)) AS total_penalty
FROM studies JOIN owned USING (sponsor) JOIN parents USING (parent_company) GROUP BY parent_company
"""


def treatments(studies: DataFrame) -> DataFrame:
    """Per condition and kind of treatment: studies, their outcome and their usual size.

    A study lists its distinct conditions and kinds once each, so repeats inside a list add nothing.
    """
    kinds = F.transform(F.split("interventions", r"\|", -1), lambda piece: F.regexp_extract(piece, "(?s)^([^:]+):", 1))
    tried = studies.select(
        "id", "status", "enrollment", F.array_distinct(F.filter(kinds, lambda kind: kind != "")).alias("kinds"),
        F.explode(F.array_distinct(F.split("conditions", r"\|", -1))).alias("condition"))
    return (tried.select("*", F.explode("kinds").alias("intervention_type")).groupBy("condition", "intervention_type")
            .agg(F.count(F.lit(1)).alias("n_studies"), F.count_if(F.col("status") == "COMPLETED").alias("n_completed"),
                 F.count_if(F.col("status").isin("TERMINATED", "WITHDRAWN")).alias("n_stopped"),
                 F.median("enrollment").alias("median_enrollment")))


def treatment_landscape(spark: SparkSession, root: str) -> DataFrame:
    """What is tried for each condition, and how such studies end."""
    return treatments(current_studies(spark, root))


TREATMENT_LANDSCAPE_SQL = f"""
WITH studies AS ({CURRENT_STUDIES_SQL}),
c AS (SELECT DISTINCT id, unnest(string_split(conditions, '|')) AS condition FROM studies),
i AS (SELECT DISTINCT id, split_part(piece, ':', 1) AS intervention_type
      FROM (SELECT id, unnest(string_split(interventions, '|')) AS piece FROM studies) WHERE position(':' IN piece) > 1)
SELECT condition, intervention_type, count(*) AS n_studies, count(*) FILTER (WHERE status = 'COMPLETED') AS n_completed,
       count(*) FILTER (WHERE status IN ('TERMINATED', 'WITHDRAWN')) AS n_stopped, median(enrollment) AS median_enrollment
FROM c JOIN i USING (id) JOIN studies USING (id) GROUP BY ALL
"""
