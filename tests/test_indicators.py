import math

import numpy as np
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tidewater.functions.arima import Arima, fit_arima, settled, surprises
from tidewater.functions.distributions import norm_ppf, shapiro_wilk, t_two_sided_p
from tidewater.plans import indicators as I

CASES = [
    (I.interpolate_indicators, I.INTERPOLATE_INDICATORS_SQL),
    (I.yearly_indicators, I.YEARLY_INDICATORS_SQL),
    (I.growth_transforms, I.GROWTH_TRANSFORMS_SQL),
    (I.growth_histogram, I.GROWTH_HISTOGRAM_SQL),
    (I.gdp_education_spearman, I.GDP_EDUCATION_SPEARMAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), duck(root), sql, digits=6)


def test_interpolation_small(spark):
    # invented series with leading, inner and trailing gaps
    rows = [("A", 2010, None), ("A", 2011, 1.0), ("A", 2012, None), ("A", 2013, None), ("A", 2014, 4.0),
            ("A", 2015, None), ("B", 2010, 10.0), ("B", 2011, None)]
    df = spark.createDataFrame(rows, "country_code string, year int, gdp double")
    got = {(r.country_code, r.year): r.gdp for r in I.interpolate_linear(df, ["gdp"], "year", ["country_code"]).collect()}
    assert got[("A", 2010)] is None and got[("A", 2015)] is None
    assert got[("A", 2012)] == pytest.approx(2.0) and got[("A", 2013)] == pytest.approx(3.0)
    assert got[("B", 2011)] is None


def test_correlations_symmetric(spark, root):
    rows = {(r.x, r.y): r.r for r in I.indicator_correlations(spark, root, complete_only=True).collect()}
    assert len(rows) == 36
    for (x, y), r in rows.items():
        assert r == rows[(y, x)]
        if x == y and r is not None:
            assert r == 1.0


def test_regression_matches_numpy(spark, root):
    res = {r.term: r for r in I.growth_regression(spark, root).collect()}
    con = duck(root)
    data = np.array(con.execute(f"SELECT cbrt_gdp_growth, cbrt_second, cbrt_labor, cbrt_gdp_pc FROM "
                                f"({I.GROWTH_TRANSFORMS_SQL}) WHERE cbrt_gdp_growth IS NOT NULL AND cbrt_second "
                                "IS NOT NULL AND cbrt_labor IS NOT NULL AND cbrt_gdp_pc IS NOT NULL").fetchall())
    y, X = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    for name, b in zip(["intercept", "cbrt_second", "cbrt_labor", "cbrt_gdp_pc"], beta):
        assert res[name].estimate == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert res[name].n == len(data)
        assert 0 <= res[name].p_value <= 1


def test_distribution_helpers():
    assert norm_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    # two-sided p of t = 2.228 with 10 degrees of freedom is 0.05
    assert t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    w, p = shapiro_wilk([2.1, 3.4, 1.9, 5.6, 4.4, 3.3, 2.8, 3.9, 4.1, 3.0])
    assert 0.9 < w <= 1 and 0 < p <= 1
    assert shapiro_wilk([1.0, 1.0, 1.0]) == (None, None)
    w3, p3 = shapiro_wilk([1.0, 2.0, 3.0])
    assert w3 == pytest.approx(1.0) and p3 == pytest.approx(1.0)


def test_normality_and_forecast_shapes(spark, root):
    norm = I.indicator_normality(spark, root).collect()
    assert all(r.w is None or 0 < r.w <= 1 + 1e-12 for r in norm)
    every = I.forecast_indicators(spark, root).collect()
    assert {r.country_code for r in every} == {r.country_code for r in I.panel(spark, root).collect()}
    assert all((r.forecast is None) == (r.reason is not None) for r in every)
    fc = [r for r in every if r.reason is None]
    assert fc and all(r.lo95 <= r.lo80 <= r.forecast <= r.hi80 <= r.hi95 for r in fc)
    assert not any(math.isnan(r.forecast) for r in fc)


def test_residuals_match_numpy(spark, root):
    data = I.growth_transforms(spark, root).toPandas()
    for r in I.regression_residuals(spark, root).collect():
        y, xs = I.REGRESSIONS[r.model]
        use = data[[y, *xs]].dropna().to_numpy(float)
        design = np.column_stack([np.ones(len(use)), use[:, 1:]])
        left = use[:, 0] - design @ np.linalg.lstsq(design, use[:, 0], rcond=None)[0]
        assert r.n == len(use)
        assert np.allclose([r.min, r.q1, r.median, r.q3, r.max], np.quantile(left, [0, .25, .5, .75, 1]), atol=1e-7)
        assert np.isclose(r.residual_std_error, np.sqrt(left @ left / (len(use) - design.shape[1])))


def test_dependent_predictors_have_no_estimates(spark):
    df = spark.createDataFrame([(float(i), 4.7, i % 3 * 1.0) for i in range(20)], "y double, a double, b double")
    assert {row[1] for row in I.ols_summary(df, "y", ["a", "b"])} == {None}


def test_grid_adds_up(spark, root):
    rows = I.schooling_growth_grid(spark, root).collect()
    data = I.growth_transforms(spark, root).toPandas()[["cbrt_second", "cbrt_gdp_growth"]].dropna().to_numpy(float)
    want, x, y = np.histogram2d(data[:, 0], data[:, 1], bins=10)
    assert len(rows) == 100 and sum(r.n for r in rows) == len(data)
    assert sum(abs(r.n - want[r.x_bin - 1, r.y_bin - 1]) for r in rows) <= 2  # rounding at inner bounds
    assert all(np.allclose([r.x_lo, r.x_hi, r.y_lo, r.y_hi], [*x[r.x_bin - 1:r.x_bin + 1], *y[r.y_bin - 1:r.y_bin + 1]])
               for r in rows)


@pytest.mark.parametrize("ar,ma,d", [([0.8], [], 0), ([], [0.8], 0), ([0.7], [], 1)])
def test_simulated_series_are_recognised(ar, ma, d):
    draw, hits = np.random.default_rng(9), 0
    for _ in range(10):
        e, z = draw.normal(size=400), np.zeros(400)
        for t in range(1, 400):
            z[t] = e[t] + sum(a * z[t - 1] for a in ar) + sum(b * e[t - 1] for b in ma)
        model = fit_arima(np.cumsum(z[100:]) if d else z[100:])
        near = [*ar, *ma][0]
        hits += (model.p, model.d, model.q) == (len(ar), d, len(ma)) and abs(model.values[1] - near) < 0.15
    assert hits >= 5


def test_forecasts_of_known_models():
    walk = Arima(np.array([1.0, 3.0, 2.0, 4.0]), 0, 1, 0, np.array([1.0]), 4.0)
    level, sd = walk.forecast(3)
    assert np.allclose(level, [5, 6, 7]) and np.allclose(sd, 2 * np.sqrt([1, 2, 3]))
    fading = Arima(np.array([0.0, 0.0, 8.0]), 1, 0, 0, np.array([0.0, 0.5]), 1.0)
    level, sd = fading.forecast(2)
    assert np.allclose(level, [4, 2]) and np.allclose(sd, np.sqrt([1, 1.25]))
    assert fit_arima(np.arange(4.0)) is None


def test_backtest_covers_every_country(spark, odd_root):
    rows = I.backtest_forecasts(spark, odd_root).collect()
    data = I.panel(spark, odd_root).toPandas()
    assert len(rows) == 2 * data["country_code"].nunique()
    for r in rows:
        known = data[(data["country_code"] == r.country_code) & data["gdp_growth_percent"].notna()].sort_values("year")
        if len(known) < 3:
            assert r.year is None and r.reason
            continue
        assert (r.year, r.actual) == tuple(known.iloc[r.step - 3][["year", "gdp_growth_percent"]])
        assert r.naive == known["gdp_growth_percent"].iloc[-3]
        assert (r.reason is None) == (r.forecast is not None) and (r.reason or r.lower <= r.forecast <= r.upper)


def test_countries_are_fitted_by_several_tasks(spark):
    # invented series, far too small to fill a partition each
    rows = [(f"C{c}", 2000 + t, float((c * t * t) % 7)) for c in range(12) for t in range(8)]
    df = spark.createDataFrame(rows, "country_code string, year int, growth double")
    found = I.forecast_arima(df, "country_code", "year", "growth")
    assert found.select(F.spark_partition_id()).distinct().count() > 1


def test_several_sets_of_coefficients_at_once():
    z, sets = np.array([1.0, -2.0, 0.5, 3.0, 1.5]), np.array([[0.1, 0.5, -0.2, 0.3], [0.4, -0.3, 0.6, 0.1]])
    assert np.allclose(surprises(z, sets, 1), [surprises(z, one, 1) for one in sets])
    grid = [np.array([a, b]) for a in np.arange(-2.03, 2.1, 0.1) for b in np.arange(-1.02, 1.1, 0.1)]
    assert [settled(c) for c in grid] == [np.abs(np.roots([1, *-c])).max() < 0.98 for c in grid]
