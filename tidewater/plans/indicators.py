"""Country-year economic panel: interpolation, yearly means, correlations,
transforms, regression, normality and forecasts.

Series are short (one row per country and year), so per-country work runs as
windows or grouped pandas functions partitioned by country; each task holds
one or a few series, never the panel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.arima import fit_arima
from tidewater.functions.distributions import shapiro_wilk, t_two_sided_p
from tidewater.functions.scalar import cube_root, safe_log, safe_sqrt
from tidewater.operators.ordering import running_sums
from tidewater.operators.stats import exact_quantiles, histogram, pearson_expr, unpivot
from tidewater.session import stable
from tidewater.sources.tables import read_table

VALUE_COLUMNS = ["gdp", "gni", "gdp_per_capita", "gdp_growth_percent", "cpi_from_2010",
                 "education_expenditure_percent", "completed_upper_secondary_percent",
                 "unemployment_percent", "labor_force_participation_percent"]
RATE_COLUMNS = ["gdp_growth_percent", "cpi_from_2010", "education_expenditure_percent",
                "completed_upper_secondary_percent", "unemployment_percent",
                "labor_force_participation_percent"]
# cube-root transform outputs and their source columns
CBRT_COLUMNS = {"cbrt_gdp_growth": "gdp_growth_percent", "cbrt_second": "completed_upper_secondary_percent",
                "cbrt_labor": "labor_force_participation_percent", "cbrt_gdp_pc": "gdp_per_capita",
                "cbrt_expenditure": "education_expenditure_percent", "cbrt_unemployment": "unemployment_percent"}


def panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicators")


def interpolate_linear(df: DataFrame, cols: list[str], order: str, by: list[str]) -> DataFrame:
    """Fill gaps by the straight line between the nearest known neighbours,
    weighted by row position within ``by`` in ``order``.  Leading and trailing
    gaps stay NULL and groups never borrow from each other."""
    w = Window.partitionBy(*by).orderBy(order)
    out = df.withColumn("_pos", F.row_number().over(w))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    filled = {}
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        pv, pp = F.last(c, True).over(before), F.last(known_pos, True).over(before)
        nv, np_ = F.first(c, True).over(after), F.first(known_pos, True).over(after)
        line = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
        filled[c] = F.when(F.col(c).isNotNull(), F.col(c)).otherwise(line)
    return out.withColumns(filled).drop("_pos")


def interpolate_indicators(spark: SparkSession, root: str) -> DataFrame:
    return interpolate_linear(panel(spark, root), VALUE_COLUMNS, "year", ["country_code"])


def yearly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Means per year that are NULL when any of the year's values is NULL."""
    df = interpolate_indicators(spark, root)

    def strict_mean(c):
        return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c)).alias(c)

    g = df.groupBy("year").agg(F.count(F.lit(1)).alias("n_countries"), strict_mean("gdp"), strict_mean("gni"),
                               strict_mean("cpi_from_2010"))
    return g.select("year", "n_countries", F.col("gdp").alias("mean_gdp"), F.col("gni").alias("mean_gni"),
                    F.col("cpi_from_2010").alias("mean_cpi"))


def correlation_matrix(df: DataFrame, cols: list[str], complete_only: bool = False,
                       digits: int = 2) -> DataFrame:
    """All ordered pairs of Pearson correlations from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs += [pearson_expr(a, b).alias(f"_r_{a}__{b}") for a, b in pairs]
    row = df.agg(*aggs).first()
    rows = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            r = row[f"_r_{x}__{y}"]
            if not complete_only and (row[f"_null_{a}"] or row[f"_null_{b}"]):
                r = None
            rows.append((a, b, None if r is None else round(float(r), digits)))
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


def indicator_correlations(spark: SparkSession, root: str, complete_only: bool = False) -> DataFrame:
    return correlation_matrix(interpolate_indicators(spark, root), RATE_COLUMNS, complete_only)


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Rank of each value, ascending, ties sharing their average rank.

    Ranks come from value counts and a distributed running sum, then join
    back on the value.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(counts, [F.col(col).asc()], ["_c"])
    ranks = cum.select(col, (F.col("_c_cum") - (F.col("_c") - 1) / 2.0).alias(out))
    return df.join(ranks, col)


def spearman(df: DataFrame, x: str, y: str, complete_only: bool = False) -> DataFrame:
    """Pearson correlation of average ranks; NULL if any value is missing
    (unless ``complete_only``) or a column is constant."""
    spark = df.sparkSession
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(x).isNull() | F.col(y).isNull()).alias("gaps")).first()
    if complete_only:
        use = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        n = stats["n"] - stats["gaps"]
    else:
        use, n = df, stats["n"]
        if stats["gaps"]:
            return spark.createDataFrame([(n, None)], "n bigint, rho double")
    ranked = average_ranks(average_ranks(use.select(x, y), x, "_rx"), y, "_ry")
    return ranked.agg(F.lit(n).cast("bigint").alias("n"), pearson_expr("_rx", "_ry").alias("rho"))


def gdp_education_spearman(spark: SparkSession, root: str, complete_only: bool = False) -> DataFrame:
    return spearman(interpolate_indicators(spark, root), "gdp", "education_expenditure_percent", complete_only)


def transforms(df: DataFrame, signed: bool = False) -> DataFrame:
    cols = [F.col("country_code"), F.col("year")]
    cols += [cube_root(src, signed).alias(name) for name, src in CBRT_COLUMNS.items()]
    cols += [safe_log("gdp").alias("log_gdp"), safe_sqrt("unemployment_percent").alias("sqrt_unemployment")]
    return df.select(*cols)


def growth_transforms(spark: SparkSession, root: str, signed: bool = False) -> DataFrame:
    return transforms(interpolate_indicators(spark, root), signed)


def ols_summary(df: DataFrame, y: str, xs: list[str]) -> list[tuple]:
    """Ordinary least squares with intercept from one aggregation of cross
    products (a (k+1)² summary), solved on the driver.  Incomplete rows drop."""
    complete = df.filter(F.col(y).isNotNull() & F.lit(True))
    for x in xs:
        complete = complete.filter(F.col(x).isNotNull())
    terms = ["_one", *xs]
    data = complete.select(F.lit(1.0).alias("_one"), *[F.col(x).cast("double").alias(x) for x in xs],
                           F.col(y).cast("double").alias("_y"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yy"),
            F.sum("_y").alias("sy")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}"))
        for j, b in enumerate(terms[i:], start=i):
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}"))
    row = data.agg(*aggs).first()
    n, k = row["n"], len(terms)
    if not n or n <= k:
        return [(t, None, None, None, None, n, None, None, None) for t in ["intercept", *xs]]
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx, tol=1e-12 * np.trace(xtx)) < k:  # linearly dependent predictors
        return [(t, None, None, None, None, n, None, None, None) for t in ["intercept", *xs]]
    inv = np.linalg.inv(xtx)
    beta = inv @ xty
    rss = float(row["yy"] - beta @ xty)
    tss = float(row["yy"] - row["sy"] ** 2 / n)
    dof = n - k
    sigma2 = rss / dof
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0))
    r2 = 1 - rss / tss if tss > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / dof if r2 is not None else None
    fstat = (r2 / (k - 1)) / ((1 - r2) / dof) if r2 is not None and r2 < 1 else None
    out = []
    for name, b, s in zip(["intercept", *xs], beta, se):
        t = b / s if s > 0 else None
        p = t_two_sided_p(t, dof) if t is not None else None
        out.append((name, float(b), float(s), t, p, n, r2, adj, fstat))
    return out


def growth_regression(spark: SparkSession, root: str) -> DataFrame:
    rows = ols_summary(growth_transforms(spark, root), "cbrt_gdp_growth",
                       ["cbrt_second", "cbrt_labor", "cbrt_gdp_pc"])
    rows = [tuple(None if v is None else (float(v) if isinstance(v, (float, np.floating)) else v) for v in r)
            for r in rows]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, n bigint, r_squared double, adj_r_squared double, "
                                       "f_statistic double")


# Target and predictors of the growth, schooling and education-spending regressions.
REGRESSIONS = {"growth": ("cbrt_gdp_growth", ["cbrt_second", "cbrt_labor", "cbrt_gdp_pc"]),
               "schooling": ("cbrt_second", ["cbrt_gdp_growth"]),
               "expenditure": ("cbrt_expenditure", ["cbrt_unemployment"])}


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the residuals and fit quality of each regression.

    The coefficients come from one aggregation; residuals are computed where the
    rows are.  Models that can't be fitted keep only their number of rows.
    """
    data = stable(growth_transforms(spark, root))
    rows = []
    for name, (y, xs) in REGRESSIONS.items():
        complete = data.select(y, *xs).dropna()
        summary = ols_summary(complete, y, xs)
        n, r_squared = summary[0][5], summary[0][6]
        if summary[0][1] is None:
            rows.append((name, n, *[None] * 7))
            continue
        estimates = [s[1] for s in summary]
        fitted = sum((F.col(x) * b for x, b in zip(xs, estimates[1:])), F.lit(estimates[0]))
        residuals = complete.select((F.col(y) - fitted).alias("r"))
        low, high, rss = residuals.agg(F.min("r"), F.max("r"), F.sum(F.col("r") * F.col("r"))).first()
        quartiles = exact_quantiles(residuals, "r", [0.25, 0.5, 0.75]).first()
        rows.append((name, n, low, *quartiles, high, math.sqrt(rss / (n - len(summary))),
                     None if r_squared is None else float(r_squared)))
    return spark.createDataFrame(rows, "model string, n bigint, min double, q1 double, median double, q3 double, "
                                       "max double, residual_std_error double, r_squared double")


def histogram_grid(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Counts on a grid of equal-width bins of two columns; empty cells are listed with n = 0."""
    both = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    ends = both.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    low, width = {"x": ends[0], "y": ends[2]}, {}
    spark = df.sparkSession
    schema = "x_bin int, y_bin int, x_lo double, x_hi double, y_lo double, y_hi double, n bigint"
    if ends[0] is None:
        return spark.createDataFrame([], schema)
    width = {"x": (ends[1] - ends[0]) / bins, "y": (ends[3] - ends[2]) / bins}

    def place(c: str) -> Column:
        if not width[c]:
            return F.lit(1)
        return F.least(F.floor((F.col(c) - low[c]) / width[c]).cast("int") + 1, F.lit(bins))

    counts = both.groupBy(place("x").alias("x_bin"), place("y").alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))
    cells = spark.range(bins * bins).select((F.floor(F.col("id") / bins) + 1).cast("int").alias("x_bin"),
                                            (F.col("id") % bins + 1).cast("int").alias("y_bin"))
    bounds = [(F.lit(low[c]) + (F.col(f"{c}_bin") - 1 + up) * width[c]).alias(f"{c}_{end}")
              for c in "xy" for up, end in ((0, "lo"), (1, "hi"))]
    return cells.join(counts, ["x_bin", "y_bin"], "left").select(
        "x_bin", "y_bin", *bounds, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def schooling_growth_grid(spark: SparkSession, root: str) -> DataFrame:
    """The figures behind a scatter plot of schooling against growth."""
    return histogram_grid(growth_transforms(spark, root), "cbrt_second", "cbrt_gdp_growth")


def _normality(pdf: pd.DataFrame) -> pd.DataFrame:
    vals = pdf["value"].dropna().to_numpy()
    w, p = shapiro_wilk(vals)
    return pd.DataFrame({"country_code": [pdf["country_code"].iloc[0]],
                         "column_name": [pdf["column_name"].iloc[0]], "n": [len(vals)],
                         "w": [w], "p_value": [p]})


def normality_test(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Shapiro-Wilk W and p per group and column; one series per grouped call."""
    long = unpivot(df, by, cols)
    return long.groupBy(*by, "column_name").applyInPandas(
        _normality, "country_code string, column_name string, n bigint, w double, p_value double")


def indicator_normality(spark: SparkSession, root: str) -> DataFrame:
    t = growth_transforms(spark, root)
    return normality_test(t, list(CBRT_COLUMNS), ["country_code"])


# --- ARIMA forecasts ---------------------------------------------------------

Z80, Z95 = 1.2815515655446004, 1.959963984540054


TOO_SHORT = "fewer than five values"


def _forecast_group(pdf: pd.DataFrame, h: int = 5) -> pd.DataFrame:
    known = pdf.dropna(subset=["value"]).sort_values("year")
    steps = np.arange(1, h + 1)
    rows = pd.DataFrame({"country_code": pdf["country_code"].iloc[0], "step": steps})
    rows["year"] = known["year"].iloc[-1] + steps if len(known) else None
    model = fit_arima(known["value"].to_numpy(dtype=float))
    if model is None:
        return rows.assign(model=None, forecast=None, lo80=None, hi80=None, lo95=None, hi95=None, reason=TOO_SHORT)
    level, sd = model.forecast(h)
    return rows.assign(model=f"ARIMA({model.p},{model.d},{model.q})", forecast=level, lo80=level - Z80 * sd,
                       hi80=level + Z80 * sd, lo95=level - Z95 * sd, hi95=level + Z95 * sd, reason=None)


def each_country(data: DataFrame) -> DataFrame:
    """``data`` dealt to all cores by country.

    Series are short but slow to fit, so partitions must not be merged for being small.
    """
    return data.repartition(4 * data.sparkSession.sparkContext.defaultParallelism, "country_code")


def forecast_arima(df: DataFrame, by: str, t: str, y: str, h: int = 5) -> DataFrame:
    """Automatic non-seasonal ARIMA per series with 80% and 95% bounds.

    Each country's series is one grouped pandas call; the panel is spread
    over tasks by country.  Series that are too short say so in ``reason``.
    """
    data = df.select(F.col(by).alias("country_code"), F.col(t).alias("year"), F.col(y).cast("double").alias("value"))
    return each_country(data).groupBy("country_code").applyInPandas(
        lambda pdf: _forecast_group(pdf, h),
        "country_code string, step int, year int, model string, forecast double, lo80 double, hi80 double, "
        "lo95 double, hi95 double, reason string")


def forecast_indicators(spark: SparkSession, root: str, h: int = 5) -> DataFrame:
    return forecast_arima(interpolate_indicators(spark, root), "country_code", "year", "gdp_growth_percent", h)


def _backtest_group(pdf: pd.DataFrame) -> pd.DataFrame:
    known = pdf.dropna(subset=["value"]).sort_values("year")
    rows = pd.DataFrame({"country_code": [pdf["country_code"].iloc[0]] * 2, "step": [1, 2]})
    none = dict.fromkeys(["forecast", "lower", "upper", "p", "d", "q"])
    if len(known) < 3:
        return rows.assign(year=None, actual=None, naive=None, **none, reason=TOO_SHORT)
    early, held = known.iloc[:-2], known.iloc[-2:]
    rows = rows.assign(year=held["year"].to_numpy(), actual=held["value"].to_numpy(), naive=early["value"].iloc[-1])
    # gaps between earlier known years lie on the line between them
    between = pdf["year"][(pdf["year"] >= early["year"].min()) & (pdf["year"] <= early["year"].max())].sort_values()
    model = fit_arima(np.interp(between, early["year"], early["value"]))
    if model is None:
        return rows.assign(**none, reason=TOO_SHORT)
    ahead = (held["year"] - early["year"].iloc[-1]).to_numpy(dtype=int)
    level, sd = (x[ahead - 1] for x in model.forecast(ahead.max()))
    return rows.assign(forecast=level, lower=level - Z95 * sd, upper=level + Z95 * sd, p=model.p, d=model.d, q=model.q,
                       reason=None)


def backtest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each country's last two known years from the years before, beside the truth."""
    data = panel(spark, root).select("country_code", "year", F.col("gdp_growth_percent").cast("double").alias("value"))
    return each_country(data).groupBy("country_code").applyInPandas(
        _backtest_group, "country_code string, step int, year int, actual double, naive double, forecast double, "
                         "lower double, upper double, p int, d int, q int, reason string").select(
        "country_code", "step", "year", "actual", "naive", "forecast", "lower", "upper", "p", "d", "q", "reason")


def growth_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return histogram(panel(spark, root), "gdp_growth_percent", bins)


# --- SQL that states each result (DuckDB dialect) ---

def _interp_sql(c: str) -> str:
    prev_v = (f"last_value({c} IGNORE NULLS) OVER (PARTITION BY country_code ORDER BY year "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    prev_p = (f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY country_code "
              "ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    next_v = (f"first_value({c} IGNORE NULLS) OVER (PARTITION BY country_code ORDER BY year "
              "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)")
    next_p = (f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY country_code "
              "ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)")
    return (f"coalesce({c}, {prev_v} + ({next_v} - {prev_v}) * (pos - {prev_p}) / ({next_p} - {prev_p})) AS {c}")


INTERPOLATE_INDICATORS_SQL = (
    "WITH p AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY year) AS pos FROM indicators) "
    "SELECT country_code, country, year, " + ", ".join(_interp_sql(c) for c in VALUE_COLUMNS) + " FROM p")

YEARLY_INDICATORS_SQL = f"""
WITH i AS ({INTERPOLATE_INDICATORS_SQL})
SELECT year, count(*) AS n_countries,
  CASE WHEN count(gdp) = count(*) THEN avg(gdp) END AS mean_gdp,
  CASE WHEN count(gni) = count(*) THEN avg(gni) END AS mean_gni,
  CASE WHEN count(cpi_from_2010) = count(*) THEN avg(cpi_from_2010) END AS mean_cpi
FROM i GROUP BY year
"""

GROWTH_TRANSFORMS_SQL = f"""
WITH i AS ({INTERPOLATE_INDICATORS_SQL})
SELECT country_code, year,
  CASE WHEN gdp_growth_percent >= 0 THEN cbrt(gdp_growth_percent) END AS cbrt_gdp_growth,
  CASE WHEN completed_upper_secondary_percent >= 0 THEN cbrt(completed_upper_secondary_percent) END AS cbrt_second,
  CASE WHEN labor_force_participation_percent >= 0 THEN cbrt(labor_force_participation_percent) END AS cbrt_labor,
  CASE WHEN gdp_per_capita >= 0 THEN cbrt(gdp_per_capita) END AS cbrt_gdp_pc,
  CASE WHEN education_expenditure_percent >= 0 THEN cbrt(education_expenditure_percent) END AS cbrt_expenditure,
  CASE WHEN unemployment_percent >= 0 THEN cbrt(unemployment_percent) END AS cbrt_unemployment,
  CASE WHEN gdp > 0 THEN ln(gdp) END AS log_gdp,
  CASE WHEN unemployment_percent >= 0 THEN sqrt(unemployment_percent) END AS sqrt_unemployment
FROM i
"""

GROWTH_HISTOGRAM_SQL = """
WITH v AS (SELECT gdp_growth_percent AS x FROM indicators WHERE gdp_growth_percent IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin
      FROM v, s),
g AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 10 AS bin_lo, lo + g.bin * (hi - lo) / 10 AS bin_hi,
       count(b.bin) AS n
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, lo, hi
"""

GDP_EDUCATION_SPEARMAN_SQL = f"""
WITH i AS ({INTERPOLATE_INDICATORS_SQL}),
r AS (SELECT rank() OVER (ORDER BY gdp) + (count(*) OVER (PARTITION BY gdp) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY education_expenditure_percent)
               + (count(*) OVER (PARTITION BY education_expenditure_percent) - 1) / 2.0 AS ry FROM i)
SELECT (SELECT count(*) FROM i) AS n,
  CASE WHEN (SELECT count(*) FROM i WHERE gdp IS NULL OR education_expenditure_percent IS NULL) > 0 THEN NULL
       ELSE (SELECT CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
                         THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END FROM r) END AS rho
"""
