import datetime as dt

import pandas as pd
import pytest
from oracle import assert_same, duck

from tidewater.plans import clinic as C

CASES = [
    (C.appointments_on, C.APPOINTMENTS_ON_SQL),
    (C.doctor_details, C.DOCTOR_DETAILS_SQL),
    (C.completed_count, C.COMPLETED_COUNT_SQL),
    (C.diagnosis_cohort, C.DIAGNOSIS_COHORT_SQL),
    (C.medicine_search, C.MEDICINE_SEARCH_SQL),
    (C.patient_day_summary, C.PATIENT_DAY_SUMMARY_SQL),
    (C.link_daily_records, C.LINK_DAILY_RECORDS_SQL),
    (C.appointment_rule_violations, C.APPOINTMENT_RULE_VIOLATIONS_SQL),
    (C.clinic_key_violations, C.CLINIC_KEY_VIOLATIONS_SQL),
    (C.address_dimension, C.ADDRESS_DIMENSION_SQL),
    (C.column_domains, C.COLUMN_DOMAINS_SQL),
    (C.book_appointments, C.BOOK_APPOINTMENTS_SQL),
    (C.doctor_status_counts, C.DOCTOR_STATUS_COUNTS_SQL),
    (C.patient_files, C.PATIENT_FILES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), duck(root), sql)


def _parse(s):
    try:
        return dt.datetime.strptime(s, "%d-%m-%Y").date()
    except (TypeError, ValueError):
        return None


def brute_force_apply(root):
    """Apply the change feed one change at a time in plain Python.

    Returns the final book and every version that an appointment had.
    """
    con = duck(root)
    cols = C.APPOINTMENT_COLUMNS
    book = {r[0]: dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM appointments").fetchall()}
    doctors = dict(con.execute("SELECT doctor_id, department FROM doctors").fetchall())
    ch = con.execute("SELECT DISTINCT ON (change_id) * FROM appointment_changes").df()
    ch = ch.sort_values(["changed_at", "change_id"])
    next_id = max(book)
    versions = {aid: [[None, None, None, *row.values()]] for aid, row in book.items()}
    for r in ch.itertuples():
        kind = r.change_kind
        aid = None if pd.isna(r.appointment_id) else int(r.appointment_id)
        if kind == "book":
            d = _parse(r.requested_date)
            if d is None:
                continue
            next_id += 1
            pid = None if pd.isna(r.patient_id) else int(r.patient_id)
            did = None if pd.isna(r.doctor_id) else int(r.doctor_id)
            dept = r.department if isinstance(r.department, str) else doctors.get(did)
            when = (None if r.requested_time is None else
                    dt.datetime.combine(d, dt.datetime.strptime(r.requested_time, "%H:%M:%S").time()))
            book[next_id] = dict(appointment_id=next_id, patient_id=pid, doctor_id=did,
                                 appointment_date=d, appointment_time=r.requested_time, department=dept,
                                 status="Scheduled" if when is not None and when > r.changed_at else "Completed", feedback=None)
            versions[next_id] = [[r.change_id, r.changed_at, None, *book[next_id].values()]]
        elif aid in book:
            row = book[aid]
            if kind == "status":
                row["status"] = "Available" if str(r.new_status).lower() == "cancelled" else r.new_status
            elif kind == "feedback":
                row["feedback"] = r.new_feedback
            elif kind == "reschedule":
                d = _parse(r.requested_date)
                if d is None:
                    continue
                row["appointment_date"], row["appointment_time"] = d, r.requested_time
            elif kind == "delete":
                del book[aid]
            else:
                continue
            versions[aid][-1][2] = r.changed_at
            if aid in book:
                versions[aid].append([r.change_id, r.changed_at, None, *row.values()])
    return (sorted(tuple(v[c] for c in cols) for v in book.values()),
            {(aid, i): tuple(v) for aid, found in versions.items() for i, v in enumerate(found, 1)})


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_apply_changes_matches_sequential(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = sorted(tuple(r) for r in C.apply_appointment_changes(spark, root).collect())
    want, versions = brute_force_apply(root)
    assert len(got) == len(want)
    assert got == want
    history = C.appointment_history(spark, root)
    found = {(r.appointment_id, r.version): (r.change_id, r.valid_from, r.valid_to,
                                             *[r[c] for c in C.APPOINTMENT_COLUMNS]) for r in history.collect()}
    assert found == versions
    assert sorted(v[3:] for v in found.values() if v[2] is None) == want


def t(h):
    return dt.datetime(2024, 6, 1, h)


def test_apply_changes_small_cases(spark):
    # an invented two-row book, one doctor and a change feed made up for this test
    book = spark.createDataFrame(
        [(1, 10, 1, dt.date(2024, 6, 20), "09:00:00", "Cardio", "Cancelled", None),
         (2, 11, 1, dt.date(2024, 6, 21), "10:00:00", "Cardio", "Scheduled", None)],
        "appointment_id long, patient_id long, doctor_id long, appointment_date date, "
        "appointment_time string, department string, status string, feedback string")
    doctors = spark.createDataFrame([(1, "a", "b", "Cardio", None)],
                                    "doctor_id long, first_name string, last_name string, "
                                    "department string, specialty string")
    schema = ("change_id long, change_kind string, appointment_id long, patient_id long, doctor_id long, "
              "requested_date string, requested_time string, department string, new_status string, "
              "new_feedback string, changed_at timestamp_ntz, received_at timestamp_ntz")
    rows = [
        (1, "delete", 2, None, None, None, None, None, None, None, t(1), t(1)),
        (2, "status", 2, None, None, None, None, None, "cancelled", None, t(2), t(2)),   # after delete
        (3, "book", None, 12, 1, "31-02-2024", "08:00:00", None, None, None, t(3), t(3)),  # impossible
        (4, "book", None, 12, 1, "01-07-2024", "08:00:00", None, None, None, t(4), t(4)),
        (5, "status", 3, None, None, None, None, None, "cancelled", None, t(5), t(5)),
        (5, "status", 3, None, None, None, None, None, "cancelled", None, t(5), t(6)),     # replay
        (6, "feedback", 3, None, None, None, None, None, None, "fine", t(6), t(6)),
    ]
    changes = spark.createDataFrame(rows, schema)
    nxt, applied, skipped = C.apply_changes(book, changes, doctors)
    got = {r.appointment_id: r for r in nxt.collect()}
    assert sorted(got) == [1, 3]
    assert got[1].status == "Cancelled"
    assert got[3].status == "Available" and got[3].feedback == "fine" and got[3].department == "Cardio"
    assert sorted(r.change_id for r in applied.collect()) == [1, 4, 5, 6]
    assert {(r.change_id, r.reason) for r in skipped.collect()} == {(2, "appointment_absent"),
                                                                   (3, "impossible_date")}


def _feed_tables(spark, folder, rows):
    """A made-up book, doctor and change feed as table files."""
    spark.createDataFrame(
        [(1, 10, 1, dt.date(2024, 6, 20), "09:00:00", "Cardio", "Scheduled", None)],
        "appointment_id long, patient_id long, doctor_id long, appointment_date date, appointment_time string, "
        "department string, status string, feedback string").write.parquet(f"{folder}/appointments.parquet")
    spark.createDataFrame([(1, "a", "b", "Cardio", None)], "doctor_id long, first_name string, last_name string, "
                          "department string, specialty string").write.parquet(f"{folder}/doctors.parquet")
    schema = ("change_id long, change_kind string, appointment_id long, patient_id long, doctor_id long, "
              "requested_date string, requested_time string, department string, new_status string, "
              "new_feedback string, changed_at timestamp_ntz, received_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/appointment_changes.parquet")
    return str(folder)


def _change(i, kind, target, hour, **more):
    names = ("patient_id", "doctor_id", "requested_date", "requested_time", "department", "new_status", "new_feedback")
    return (i, kind, target, *[more.get(n) for n in names], t(hour), t(hour))


def test_rerun_leaves_skipped_changes_alone(spark, tmp_path):
    # change 1 concerns an appointment that is booked only afterwards
    rows = [_change(1, "feedback", 2, 1, new_feedback="too early"),
            _change(2, "book", None, 2, patient_id=12, doctor_id=1, requested_date="01-07-2024", requested_time="08:00:00")]
    root = _feed_tables(spark, tmp_path / "a", rows)
    books = [sorted(map(tuple, spark.read.parquet(C.apply_change_feed(spark, root, str(tmp_path / "out"))).collect()))
             for _ in range(2)]
    assert books[0] == books[1] and [b[0] for b in books[0]] == [1, 2] and books[0][1][-1] is None


def test_change_feed_job_is_restartable(spark, root, tmp_path):
    out = str(tmp_path / "feed")
    first = C.apply_change_feed(spark, root, out)
    second = C.apply_change_feed(spark, root, out)
    want = sorted(tuple(r) for r in C.apply_appointment_changes(spark, root).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(first).collect()) == want
    # the rerun finds every change already applied and leaves the book as it was
    assert sorted(tuple(r) for r in spark.read.parquet(second).select(*C.APPOINTMENT_COLUMNS).collect()) == want
    assert first != second


def test_no_show_rate(spark, root):
    book = C.apply_appointment_changes(spark, root).toPandas()
    due = book[(book["appointment_date"] < dt.date(2024, 7, 1)) & book["status"].isin(["Scheduled", "Completed"])]
    want = due.groupby(["doctor_id", "department"], dropna=False)["status"].agg(["size", lambda s: (s == "Scheduled").sum()])
    got = C.appointment_no_show_rate(spark, root).collect()
    assert len(got) == len(want) and sum(r.n_due for r in got) == len(due)
    assert sum(r.n_no_show for r in got) == want.iloc[:, 1].sum()
    assert all(abs(r.percent - 100 * r.n_no_show / r.n_due) <= 0.005 + 1e-9 for r in got)


def test_visit_gaps_by_hand(spark):
    # made-up visits; the first two of patient 1 lie on one day, and an unknown department is one of its own
    rows = [(1, "Cardio", 1, "Completed"), (1, "Cardio", 1, "Completed"), (1, "Cardio", 11, "Completed"),
            (1, None, 5, "Completed"), (2, "Cardio", 3, "Completed"), (2, "Cardio", 9, "Scheduled"),
            (None, "Cardio", 9, "Completed"), (2, None, 1, "Completed"), (2, None, 4, "Completed")]
    book = spark.createDataFrame([(p, d, dt.date(2024, 6, day), s) for p, d, day, s in rows],
                                 "patient_id long, department string, appointment_date date, status string")
    assert {tuple(r) for r in C.visit_gaps(book).collect()} == {
        ("Cardio", 2, 4, 2, 5.0, 5.0, 10), (None, 2, 3, 1, 3.0, 3.0, 3)}
