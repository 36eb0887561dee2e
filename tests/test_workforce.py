import math

import numpy as np
import pytest
from oracle import assert_same, duck

from tidewater.plans import workforce as W

CASES = [
    (W.merge_snapshots, W.MERGE_SNAPSHOTS_SQL),
    (W.new_entrants, W.NEW_ENTRANTS_SQL),
    (W.recode_contracts, W.RECODE_CONTRACTS_SQL),
    (W.fill_modes, W.FILL_MODES_SQL),
    (W.modal_values, W.MODAL_VALUES_SQL),
    (W.hours_bands, W.HOURS_BANDS_SQL),
    (W.status_by_region, W.STATUS_BY_REGION_SQL),
    (W.workforce_null_profile, W.WORKFORCE_NULL_PROFILE_SQL),
    (W.workforce_describe, W.WORKFORCE_DESCRIBE_SQL),
    (W.hourly_rate_quartiles, W.HOURLY_RATE_QUARTILES_SQL),
    (W.workforce_flows, W.WORKFORCE_FLOWS_SQL),
    (W.retention_curve, W.RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), duck(root), sql, digits=5)


def _rates(root):
    con = duck(root)
    return sorted(r[0] for r in con.execute(
        f"SELECT hourly_rate FROM ({W.MERGE_SNAPSHOTS_SQL}) WHERE hourly_rate IS NOT NULL").fetchall())


def _rank_ok(vals, value, p, tol):
    n = len(vals)
    target = math.ceil(p * n)
    lo = vals.index(value) + 1
    hi = n - vals[::-1].index(value)
    return lo - tol <= target <= hi + tol


def test_hourly_rate_quantiles_within_rank_error(spark, root):
    vals = _rates(root)
    for r in W.hourly_rate_quantiles(spark, root).collect():
        assert r.value in vals
        assert _rank_ok(vals, r.value, r.p, 0.01 * len(vals))


def test_age_bands_edges(spark):
    df = spark.createDataFrame([(1, a) for a in [0, 17, 18, 19, 20, 24, 25, 65, 69, 70, 99]] + [(2, None)],
                               "worker_id long, age int")
    got = [r.g for r in df.select(W.age_band("age").alias("g")).collect()]
    assert got == [270, 270, 271, 271, 272, 272, 273, 281, 281, 282, 282, None]


def test_age_bands_fill_by_median(spark, root):
    rows = W.age_bands(spark, root).collect()
    assert all(r.age is not None and r.age_gr is not None for r in rows)


def test_turnover_rate_shares(spark, root):
    rows = {r.employment_status: r for r in W.turnover_rate(spark, root).collect()}
    assert set(rows) <= {0, 1}
    assert abs(sum(r.percent for r in rows.values()) - 100) < 0.02
    assert rows[0].label == "Left" and rows[1].label == "Employed"


def test_density_matches_numpy(spark, root):
    con = duck(root)
    got = {(r.employment_status, r.point): r for r in W.hourly_rate_density(spark, root).collect()}
    data = con.execute(f"SELECT employment_status, hourly_rate FROM ({W.MERGE_SNAPSHOTS_SQL}) "
                       "WHERE hourly_rate IS NOT NULL").fetchall()
    allv = [v for _, v in data]
    grid = np.linspace(min(allv), max(allv), 50)
    for s in {s for s, _ in data}:
        v = np.array([x for g, x in data if g == s])
        if len(v) < 2 or v.std(ddof=1) == 0:
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        dens = np.exp(-((grid[:, None] - v[None, :]) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        for i in range(50):
            r = got[(s, i + 1)]
            assert abs(r.x - grid[i]) < 1e-9
            assert abs(r.density - dens[i]) < 1e-9


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_labels_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(W.workforce_labels(spark, folder), duck(folder), W.WORKFORCE_LABELS_SQL)


def test_cleaning_rules(spark, root):
    # made-up workers on top of the table's columns
    merged = W.merge_snapshots(spark, root).limit(0)
    base = {f.name: None for f in merged.schema.fields}
    rows = [{**base, "worker_id": i, "employment_status": 1, "hourly_rate": 10.0 + i % 7, "avghrs": 20.0, "age": 30,
             "gender": 2, "region": 3, "workplace_sector": 2, "source_of_recruitment": "1"} for i in range(100)]
    rows[0] |= {"avghrs": -2.0, "disabled": -2, "apprentice": 3, "zerohours": 1, "contract_type": 1}
    rows[1] |= {"hourly_rate": None}
    rows[2] |= {"hourly_rate": 900.0}
    rows[3] |= {"avghrs": None, "gender": None, "region": 99, "workplace_sector": None, "age": None}
    out = {r.worker_id: r for r in W.clean_workers(spark.createDataFrame(
        [tuple(r.values()) for r in rows], merged.schema)).collect()}
    assert 1 not in out and 2 not in out
    first, filled = out[0], out[3]
    assert (first.avghrs, first.disabled, first.apprentice, first.contract_type) == (20.0, "Not Disclosed", 2, "Zero Hour")
    assert (filled.avghrs, filled.gender, filled.region, filled.age) == (20.0, "Unknown", None, 30)
    assert filled.workplace_sector == "Independent" and filled.disabled == "No"
    assert all(r.avghrs_gr is not None for r in out.values())


def test_clean_workforce_has_no_gaps_in_filled_columns(spark, root):
    df = W.clean_workforce(spark, root)
    row = df.selectExpr("count_if(age IS NULL) a", "count_if(workplace_sector IS NULL) w",
                        "count_if(hourly_rate IS NULL) h").first()
    assert row.a == 0 and row.w == 0 and row.h == 0


def test_region_flows_add_up(spark):
    # made-up workers: one leaves, one joins, one moves, one becomes unknown, one has two rows a year
    rows = [(1, 2022, 1), (2, 2023, 1), (3, 2022, 1), (3, 2023, 2), (4, 2022, 2), (4, 2023, -1), (5, 2022, 1),
            (5, 2022, 2), (5, 2023, 2), (5, 2021, 7)]
    flows = W.region_flows(spark.createDataFrame(rows, "worker_id long, snapshot_year int, region int"))
    assert {tuple(r) for r in flows.collect()} == {
        (1, 2, 1, 1, 1, 0, 1), (2, 2, 0, 1, 0, 1, 2), (None, 0, 0, 0, 0, 1, 1)}
