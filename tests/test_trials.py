import pytest
from oracle import assert_same, duck

from tidewater.plans import trials as T

CASES = [
    (T.clean_trials, T.CLEAN_TRIALS_SQL),
    (T.trial_line_rejects, T.TRIAL_LINE_REJECTS_SQL),
    (T.study_count, T.STUDY_COUNT_SQL),
    (T.study_types, T.STUDY_TYPES_SQL),
    (T.condition_counts, T.CONDITION_COUNTS_SQL),
    (T.top_conditions, T.TOP_CONDITIONS_SQL),
    (T.top_outside_sponsors, T.TOP_OUTSIDE_SPONSORS_SQL),
    (T.monthly_completions, T.MONTHLY_COMPLETIONS_SQL),
    (T.parent_companies, T.PARENT_COMPANIES_SQL),
    (T.top_sponsors_by_condition, T.TOP_SPONSORS_BY_CONDITION_SQL),
    (T.sponsor_completion_rates, T.SPONSOR_COMPLETION_RATES_SQL),
    (T.treatment_landscape, T.TREATMENT_LANDSCAPE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), duck(root), sql)


def test_parse_small_lines(spark):
    # invented export lines made up for this test
    rows = [
        (1, "a.tsv", '"Id\tStudy Title\tAcronym\tStatus\tConditions\tInterventions\tSponsor\tCollaborators'
                     '\tEnrollment\tFunder Type\tType\tStudy Design\tStart\tCompletion",,,'),
        (2, "a.tsv", '"T1\tA title", with a comma," here\t\tCOMPLETED\tAsthma|Healthy\tDRUG: X'
                     '\tNorth Clinic\t\t250.0\tOTHER\tINTERVENTIONAL\tAllocation: NA\t2021-03\t2023-02-28",,,,,'),
        (3, "a.tsv", '"T2\tt\t\tCOMPLETED\tHealthy\t\t\t\t12.5\t\t\t\t2021-13-01\t2023-02-39",'),
        (4, "a.tsv", '"T3\tshort\tline"'),
        (5, "b.tsv", '"Id\tStudy Title\tAcronym\tStatus\tConditions\tInterventions\tSponsor\tCollaborators'
                     '\tEnrollment\tFunder Type\tType\tStudy Design\tStart\tCompletion",,,'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    studies, rejects = T.parse_trial_lines(lines)
    got = {r.line_id: r for r in studies.collect()}
    assert sorted(got) == [2, 3]
    assert got[2].id == "T1" and got[2].enrollment == 250
    assert got[2].study_title == 'A title", with a comma," here'
    assert str(got[2].start) == "2021-03-01" and str(got[2].completion) == "2023-02-28"
    assert got[2].acronym is None
    assert got[3].enrollment is None and got[3].start is None and got[3].completion is None
    assert [(r.line_id, r.field_count) for r in rejects.collect()] == [(4, 3)]


def test_exclude_in_null_aware(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    other = spark.createDataFrame([("a",), (None,)], "v string")
    plain = sorted(r.s or "" for r in T.exclude_in(df, "s", other, "v").collect())
    assert plain == ["", "b"]
    assert T.exclude_in(df, "s", other, "v", null_aware=True).count() == 0


@pytest.mark.parametrize("scale", ["root", "odd_root"])
@pytest.mark.parametrize("fn,sql", [(T.current_studies, T.CURRENT_STUDIES_SQL),
                                    (T.sponsor_penalties, T.SPONSOR_PENALTIES_SQL),
                                    (T.condition_sponsor_trends, T.CONDITION_SPONSOR_TRENDS_SQL)])
def test_study_history_matches_sql(spark, request, scale, fn, sql):
    folder = request.getfixturevalue(scale)
    assert_same(fn(spark, folder), duck(folder), sql)
