"""Physical-plan checks: pruning, pushdown, broadcast of fixed lookups and no
Python evaluation in the relational queries."""

import io
from contextlib import redirect_stdout

import pytest

from tidewater.plans import clinic, trials, workforce


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_prunes_and_broadcasts(spark, root):
    p = plan(trials.top_outside_sponsors(spark, root))
    assert "ReadSchema: struct<line:string>" in p
    assert "IsNotNull(parent_company)" in p
    assert "BroadcastHashJoin LeftAnti" in p
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("fn", [trials.clean_trials, trials.condition_counts,
                                workforce.merge_snapshots, clinic.doctor_details,
                                clinic.appointment_rule_violations])
def test_no_python_evaluation(spark, root, fn):
    p = plan(fn(spark, root))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_date_filter_reaches_scan(spark, root):
    p = plan(clinic.appointments_on(spark, root))
    assert "PushedFilters: [IsNotNull(appointment_date), EqualTo(appointment_date" in p
