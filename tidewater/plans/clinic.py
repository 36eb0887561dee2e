"""Hospital tables: lookups, reports, integrity checks and the appointment change feed.

The relational schema of a small hospital (patients, doctors, appointments,
record entries) arrives as flat tables.  Row-level procedures and triggers of
an operational database are re-expressed as batch transforms: each takes a
table version and a frame of changes and returns the next version, which is
written to a new location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.scalar import combine_date_time, percentage, years_crossed
from tidewater.operators.ordering import positions
from tidewater.session import stable
from tidewater.sources.tables import read_table, write_table

AS_OF = "2024-06-15"
APPOINTMENT_COLUMNS = ["appointment_id", "patient_id", "doctor_id", "appointment_date",
                       "appointment_time", "department", "status", "feedback"]
ADDRESS_PARTS = ["address1", "address2", "city", "postcode"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _day(as_of: str) -> Column:
    return F.lit(as_of).cast("date")


def _contains_ci(col: Column, term: str) -> Column:
    """Case-insensitive substring test without LIKE wildcards in the term."""
    return F.locate(term.lower(), F.lower(col)) > 0


# --- lookups and reports -----------------------------------------------------

def appointments_on(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """All appointments dated ``as_of``; the date filter reaches the Parquet scan."""
    return _t(spark, root, "appointments").filter(F.col("appointment_date") == _day(as_of))


def doctor_details(spark: SparkSession, root: str) -> DataFrame:
    """Each appointment of a known doctor with the doctor's attributes."""
    doctors = _t(spark, root, "doctors")
    appts = _t(spark, root, "appointments").select(
        "appointment_id", "doctor_id", "appointment_date", "status", "feedback")
    return appts.join(doctors, "doctor_id").select(
        "doctor_id", "first_name", "last_name", "department", "specialty",
        "appointment_id", "appointment_date", "status", "feedback")


def completed_count(spark: SparkSession, root: str, by: str = "department",
                    value: str = "Gastroenterology") -> DataFrame:
    """Completed appointments of doctors whose ``by`` attribute equals ``value``."""
    if by not in ("department", "specialty"):
        raise ValueError("by must be 'department' or 'specialty'")
    doctors = _t(spark, root, "doctors").filter(F.col(by) == value).select("doctor_id")
    done = _t(spark, root, "appointments").filter(F.col("status") == "Completed").select("doctor_id")
    return done.join(doctors, "doctor_id").agg(F.count(F.lit(1)).alias("n"))


def diagnosis_cohort(spark: SparkSession, root: str, term: str = "cancer", min_age: int = 40,
                     as_of: str = AS_OF) -> DataFrame:
    """Diagnosis entries matching ``term`` of patients aged ``min_age`` or more.

    Age counts year boundaries crossed, as the source system did.
    """
    entries = (_t(spark, root, "record_entries")
               .filter((F.col("entry_kind") == "diagnosis") & _contains_ci(F.col("term"), term))
               .select("patient_id", F.col("term").alias("diagnosis")))
    patients = _t(spark, root, "patients").select(
        "patient_id", "first_name", "last_name",
        years_crossed(F.col("date_of_birth"), _day(as_of)).alias("age"))
    return (entries.join(patients.filter(F.col("age") >= min_age), "patient_id")
            .select("patient_id", "first_name", "last_name", "age", "diagnosis"))


def medicine_search(spark: SparkSession, root: str, term: str | None = "mg",
                    as_of: str = AS_OF) -> DataFrame:
    """Medicine entries matching an optional term, paired with the patient's
    appointments up to ``as_of``, numbered nearest date first.

    The numbering is global; :func:`positions` spreads it over range partitions.
    """
    meds = _t(spark, root, "record_entries").filter(F.col("entry_kind") == "medicine")
    if term is not None:
        meds = meds.filter(_contains_ci(F.col("term"), term))
    meds = meds.select("patient_id", F.col("term").alias("medicine"), "entry_id")
    appts = (_t(spark, root, "appointments").filter(F.col("appointment_date") <= _day(as_of))
             .select("patient_id", "appointment_id", "appointment_date"))
    pairs = meds.join(appts, "patient_id").withColumn(
        "_days", F.abs(F.datediff(F.col("appointment_date"), _day(as_of))))
    order = [F.col("_days").asc(), F.col("appointment_date").desc(), F.col("appointment_id").asc(),
             F.col("entry_id").asc()]
    numbered = positions(pairs, order, out="pos")
    return numbered.select((F.col("pos") + 1).alias("pos"), "patient_id", "medicine", "entry_id",
                           "appointment_id", "appointment_date")


def patient_day_summary(spark: SparkSession, root: str, as_of: str = AS_OF,
                        patient: int | None = None) -> DataFrame:
    """Every (diagnosis, allergy) combination of the patients seen on ``as_of``.

    The day's appointments are filtered first, so only their patients' entries
    take part in the joins.
    """
    appts = appointments_on(spark, root, as_of)
    if patient is not None:
        appts = appts.filter(F.col("patient_id") == F.lit(patient))
    appts = appts.select("appointment_id", "patient_id")
    entries = _t(spark, root, "record_entries").join(
        appts.select("patient_id").distinct(), "patient_id", "left_semi")
    diag = entries.filter(F.col("entry_kind") == "diagnosis").select(
        "patient_id", F.col("term").alias("diagnosis"))
    allergy = entries.filter(F.col("entry_kind") == "allergy").select(
        "patient_id", F.col("term").alias("allergy"))
    return (appts.join(diag, "patient_id").join(allergy, "patient_id")
            .select("appointment_id", "patient_id", "diagnosis", "allergy"))


def link_daily_records(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """(appointment, record entry) links for the appointments dated ``as_of``."""
    appts = appointments_on(spark, root, as_of).select("appointment_id", "patient_id")
    entries = _t(spark, root, "record_entries").select("entry_id", "patient_id")
    return appts.join(entries, "patient_id").select("appointment_id", "entry_id")


def append_daily_links(spark: SparkSession, root: str, link_table: str, as_of: str = AS_OF) -> str:
    """Append the day's links to the link table."""
    return write_table(link_daily_records(spark, root, as_of), link_table, mode="append")


# --- integrity checks ----------------------------------------------------------

# Declared column rules: maximum lengths and NOT NULL columns per table.
APPOINTMENT_LENGTHS = {"department": 20, "status": 20, "feedback": 100}
APPOINTMENT_NOT_NULL = ["department", "status"]
PATIENT_LENGTHS = {"first_name": 30, "last_name": 30, "address1": 100, "email_address": 100,
                   "city": 50, "postcode": 10, "telephone_number": 20, "username": 20}


def check_rows(df: DataFrame, table: str, key: str, lengths: dict[str, int],
               not_null: list[str] = (), checks: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, failed rule).  A NULL value passes every rule but not_null;
    a CHECK expression fails only when it is false."""
    failed = []
    for col, limit in lengths.items():
        failed.append(F.when(F.length(F.col(col)) > limit, F.lit(f"{col}_length")))
    for col in not_null:
        failed.append(F.when(F.col(col).isNull(), F.lit(f"{col}_not_null")))
    for name, cond in (checks or {}).items():
        failed.append(F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)))
    rules = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                     F.explode(rules).alias("rule"))


def appointment_rule_violations(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rows of appointments and patients that break a declared rule."""
    date_rule = (F.col("appointment_date") >= _day(as_of)) | (F.col("status") == "Completed")
    appts = check_rows(_t(spark, root, "appointments"), "appointments", "appointment_id",
                       APPOINTMENT_LENGTHS, APPOINTMENT_NOT_NULL, {"date_rule": date_rule})
    patients = check_rows(_t(spark, root, "patients"), "patients", "patient_id", PATIENT_LENGTHS)
    return appts.unionByName(patients)


def check_primary_key(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row has one."""
    label = f"{table}." + ",".join(cols)
    key = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"),
                                   F.max(any_null.cast("int")).alias("_null"))
    return counts.filter((F.col("n") > 1) | (F.col("_null") == 1)).select(
        F.lit("pk").alias("check"), F.lit(label).alias("column"),
        (key if len(cols) == 1 else F.to_json(key)).alias("key_value"), "n")


def check_foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame,
                      parent_col: str) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows."""
    parents = parent.select(F.col(parent_col).alias(col)).distinct()
    orphans = child.filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
    return orphans.groupBy(col).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("fk").alias("check"), F.lit(f"{table}.{col}").alias("column"),
        F.col(col).alias("key_value"), "n")


def clinic_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate or NULL primary keys and orphan foreign keys of the hospital tables."""
    patients = _t(spark, root, "patients")
    doctors = _t(spark, root, "doctors")
    appts = _t(spark, root, "appointments")
    entries = _t(spark, root, "record_entries")
    changes = _t(spark, root, "appointment_changes")
    parts = [
        check_primary_key(patients, "patients", ["patient_id"]),
        check_primary_key(doctors, "doctors", ["doctor_id"]),
        check_primary_key(appts, "appointments", ["appointment_id"]),
        check_primary_key(entries, "record_entries", ["entry_id"]),
        check_foreign_key(appts, "appointments", "patient_id", patients, "patient_id"),
        check_foreign_key(entries, "record_entries", "patient_id", patients, "patient_id"),
        check_foreign_key(appts, "appointments", "doctor_id", doctors, "doctor_id"),
        check_foreign_key(changes, "appointment_changes", "appointment_id", appts, "appointment_id"),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "check", "column", F.col("key_value").cast("bigint").alias("key_value"), "n")


# --- address dimension -----------------------------------------------------------

def address_tables(patients: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(addresses, patient links, contact links) from the wide patient rows.

    Addresses are equal when all four parts are equal, NULL equal to NULL.
    Ids count from 1 in ascending order of the parts, NULL first; the
    numbering runs over range partitions (:func:`positions`).
    """
    own = patients.select("patient_id", *ADDRESS_PARTS)
    contact = patients.select("patient_id", *[F.col(f"ec_{p}").alias(p) for p in ADDRESS_PARTS])
    uses = (own.select(*ADDRESS_PARTS).unionByName(contact.select(*ADDRESS_PARTS))
            .groupBy(*ADDRESS_PARTS).agg(F.count(F.lit(1)).alias("n_uses")))
    numbered = positions(uses, [F.col(p).asc_nulls_first() for p in ADDRESS_PARTS], out="address_id")
    addresses = numbered.select((F.col("address_id") + 1).alias("address_id"), *ADDRESS_PARTS, "n_uses")
    ids = addresses.drop("n_uses")

    def link(side: DataFrame) -> DataFrame:
        cond = [side[p].eqNullSafe(ids[p]) for p in ADDRESS_PARTS]
        return side.join(ids, cond).select(side["patient_id"], ids["address_id"])

    return addresses, link(own), link(contact)


def address_dimension(spark: SparkSession, root: str) -> DataFrame:
    addresses, _, _ = address_tables(_t(spark, root, "patients"))
    return addresses


def write_address_dimension(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the address table and patient and contact tables that refer to it."""
    patients = _t(spark, root, "patients")
    addresses, own, contact = address_tables(patients)
    out = out_dir.rstrip("/")
    people = patients.drop(*ADDRESS_PARTS, *[f"ec_{p}" for p in ADDRESS_PARTS])
    patient_table = people.select("patient_id", "first_name", "last_name", "date_of_birth",
                                  "email_address", "telephone_number", "username").join(own, "patient_id")
    contact_table = people.select("patient_id", "ec_first_name", "ec_last_name", "ec_relationship",
                                  "ec_telephone_number").join(contact, "patient_id")
    return {"addresses": write_table(addresses, f"{out}/addresses"),
            "patients": write_table(patient_table, f"{out}/patients"),
            "emergency_contacts": write_table(contact_table, f"{out}/emergency_contacts")}


def column_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values with counts of the coded text columns; NULL is a value."""
    def domain(table: str, cols: list[str]) -> DataFrame:
        df = _t(spark, root, table)
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("kv")).select("kv.*")
        return stacked
    both = domain("appointments", ["department", "status"]).unionByName(
        domain("appointment_changes", ["change_kind", "new_status"]))
    return both.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


# --- change feed -------------------------------------------------------------------

def _key() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def _book_rows(bookings: DataFrame, doctors: DataFrame) -> DataFrame:
    """Booking changes with a real date, as appointment fields."""
    req = F.try_to_date(F.col("requested_date"), "dd-MM-yyyy")
    valid = bookings.withColumn("appointment_date", req).filter(F.col("appointment_date").isNotNull())
    dept = doctors.select("doctor_id", F.col("department").alias("_doc_dept"))
    when_at = combine_date_time(F.col("appointment_date"), F.col("requested_time"))
    return (valid.join(dept, "doctor_id", "left").select(
        "change_id", "changed_at", "patient_id", "doctor_id", "appointment_date",
        F.col("requested_time").alias("appointment_time"),
        F.coalesce(F.col("department"), F.col("_doc_dept")).alias("department"),
        F.when(when_at > F.col("changed_at").cast("timestamp_ntz"), F.lit("Scheduled"))
        .otherwise(F.lit("Completed")).alias("status")))


def book_appointments(spark: SparkSession, root: str) -> DataFrame:
    """New appointment rows from the distinct booking requests with a real date."""
    changes = _t(spark, root, "appointment_changes").filter(F.col("change_kind") == "book")
    rows = _book_rows(changes.dropDuplicates(["change_id"]), _t(spark, root, "doctors"))
    return rows.select("change_id", "patient_id", "doctor_id", "appointment_date",
                       "appointment_time", "department", "status")


def decide_changes(book: DataFrame, changes: DataFrame, doctors: DataFrame,
                   id_base: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide which changes of a feed apply to an appointment book.

    Returns (given and newly booked rows, applied changes to them, skipped
    changes with a reason).  Changes count once per change_id and apply in
    (changed_at, change_id) order, kept in ``_k``.  Bookings take ids after
    ``id_base`` (default: the largest id in ``book``) in that order; their rows
    hold their own key in ``_created``.  A change for an appointment that does
    not exist at its moment, or with an impossible date, is skipped.
    """
    ch = stable(changes.dropDuplicates(["change_id"]))  # each kind of change reads it
    if id_base is None:
        id_base = book.agg(F.max("appointment_id")).first()[0] or 0

    bookings = ch.filter(F.col("change_kind") == "book")
    booked = _book_rows(bookings, doctors)
    booked = positions(booked, [F.col("changed_at"), F.col("change_id")], out="_pos")
    booked = booked.withColumn("appointment_id", F.lit(id_base) + F.col("_pos") + 1)
    new_rows = booked.select(*[F.lit(None).cast("string").alias("feedback") if c == "feedback" else F.col(c)
                               for c in APPOINTMENT_COLUMNS],
                             F.struct("changed_at", "change_id").alias("_created"))
    start = book.select(*APPOINTMENT_COLUMNS).withColumn(
        "_created", F.lit(None).cast("struct<changed_at:timestamp_ntz,change_id:bigint>"))
    base = start.unionByName(new_rows.withColumn("_created", F.col("_created").cast(
        "struct<changed_at:timestamp_ntz,change_id:bigint>")))

    targeted = ch.filter(F.col("change_kind").isin("status", "feedback", "reschedule", "delete"))
    targeted = targeted.withColumn("_k", _key()).withColumn(
        "_new_date", F.try_to_date(F.col("requested_date"), "dd-MM-yyyy"))
    life = base.select("appointment_id", F.lit(True).alias("_exists"), "_created")
    t = targeted.join(life, "appointment_id", "left")
    after_created = F.col("_exists") & (F.col("_created").isNull() | (F.col("_k") > F.col("_created")))
    bad_date = (F.col("change_kind") == "reschedule") & F.col("_new_date").isNull()
    t = t.withColumn("_alive", F.coalesce(after_created, F.lit(False))).withColumn("_bad", bad_date)
    first_delete = (t.filter((F.col("change_kind") == "delete") & F.col("_alive"))
                    .groupBy("appointment_id").agg(F.min("_k").alias("_deleted")))
    t = t.join(first_delete, "appointment_id", "left")
    applies = F.col("_alive") & (F.col("_deleted").isNull() | (F.col("_k") <= F.col("_deleted")))
    t = t.withColumn("_applies", applies & ~F.col("_bad"))

    skipped = t.filter(~F.col("_applies")).select(
        "change_id", "change_kind", "appointment_id",
        F.when(F.col("_bad"), F.lit("impossible_date")).otherwise(F.lit("appointment_absent")).alias("reason"))
    bad_books = bookings.filter(F.try_to_date(F.col("requested_date"), "dd-MM-yyyy").isNull()).select(
        "change_id", "change_kind", "appointment_id", F.lit("impossible_date").alias("reason"))
    other = ch.filter(~F.col("change_kind").isin("book", "status", "feedback", "reschedule", "delete")
                      | F.col("change_kind").isNull()).select(
        "change_id", "change_kind", "appointment_id", F.lit("unknown_kind").alias("reason"))

    return base, t.filter(F.col("_applies")), skipped.unionByName(bad_books).unionByName(other)


def status_value() -> Column:
    """The status that a change sets: a cancelled appointment can be booked again."""
    return F.when(F.lower(F.col("new_status")) == "cancelled", F.lit("Available")).otherwise(F.col("new_status"))


def apply_changes(book: DataFrame, changes: DataFrame, doctors: DataFrame,
                  id_base: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a change feed to an appointment book, by the rules of :func:`decide_changes`.

    Returns (next book, applied change ids, skipped changes with a reason).
    Every step is a join or a grouped aggregate keyed by appointment id, so
    the feed is applied in one pass whatever its size; no per-change loop.
    """
    base, applied, skipped = decide_changes(book, changes, doctors, id_base)
    updates = applied.groupBy("appointment_id").agg(
        F.max_by(F.struct(status_value().alias("v")), F.when(F.col("change_kind") == "status", F.col("_k")))
        .alias("_status"),
        F.max_by(F.struct(F.col("new_feedback").alias("v")),
                 F.when(F.col("change_kind") == "feedback", F.col("_k"))).alias("_feedback"),
        F.max_by(F.struct(F.col("_new_date").alias("d"), F.col("requested_time").alias("t")),
                 F.when(F.col("change_kind") == "reschedule", F.col("_k"))).alias("_moved"),
        F.max(F.col("change_kind") == "delete").alias("_gone"))
    nxt = base.join(updates, "appointment_id", "left").filter(~F.coalesce(F.col("_gone"), F.lit(False)))
    nxt = nxt.select(
        "appointment_id", "patient_id", "doctor_id",
        F.when(F.col("_moved").isNotNull(), F.col("_moved.d")).otherwise(F.col("appointment_date"))
        .alias("appointment_date"),
        F.when(F.col("_moved").isNotNull(), F.col("_moved.t")).otherwise(F.col("appointment_time"))
        .alias("appointment_time"),
        "department",
        F.when(F.col("_status").isNotNull(), F.col("_status.v")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_feedback").isNotNull(), F.col("_feedback.v")).otherwise(F.col("feedback"))
        .alias("feedback"))
    created = base.filter(F.col("_created").isNotNull()).select("_created.change_id")
    return nxt, applied.select("change_id").unionByName(created), skipped


def appointment_versions(book: DataFrame, changes: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every version of every appointment, with the time from and to which it was valid.

    An appointment's applied changes, in order, each close one version and open
    the next.  A column keeps its value until a change sets it, so each version
    is read off the changes up to it; a deletion only closes the last version.
    """
    base, applied, _ = decide_changes(book, changes, doctors)
    keys = ["appointment_id", "change_id", "valid_from"]
    first = base.select(
        "appointment_id", F.col("_created.change_id").alias("change_id"),
        F.col("_created.changed_at").alias("valid_from"), "patient_id", "doctor_id", "department",
        F.struct(F.col("appointment_date").alias("date"), F.col("appointment_time").alias("time")).alias("moved"),
        F.struct(F.col("status").alias("value")).alias("status"),
        F.struct(F.col("feedback").alias("value")).alias("feedback"))
    kind = F.col("change_kind")
    later = applied.select(
        "appointment_id", "change_id", F.col("changed_at").alias("valid_from"), (kind == "delete").alias("deleted"),
        F.when(kind == "reschedule", F.struct(F.col("_new_date").alias("date"), F.col("requested_time").alias("time")))
        .alias("moved"),
        F.when(kind == "status", F.struct(status_value().alias("value"))).alias("status"),
        F.when(kind == "feedback", F.struct(F.col("new_feedback").alias("value"))).alias("feedback"))

    order = Window.partitionBy("appointment_id").orderBy(F.col("valid_from").asc_nulls_first(), "change_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = first.unionByName(later, allowMissingColumns=True).select(
        *keys, "deleted", F.row_number().over(order).alias("version"), F.lead("valid_from").over(order).alias("valid_to"),
        *[F.first(name).over(so_far).alias(name) for name in ("patient_id", "doctor_id", "department")],
        *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in ("moved", "status", "feedback")])
    return versions.filter(F.col("deleted").isNull() | ~F.col("deleted")).select(
        "appointment_id", "version", "change_id", "valid_from", "valid_to", "patient_id", "doctor_id",
        F.col("moved.date").alias("appointment_date"), F.col("moved.time").alias("appointment_time"), "department",
        F.col("status.value").alias("status"), F.col("feedback.value").alias("feedback"))


def appointment_history(spark: SparkSession, root: str) -> DataFrame:
    """The appointment book as of any moment: all versions that the whole change feed gives."""
    return appointment_versions(_t(spark, root, "appointments"), _t(spark, root, "appointment_changes"),
                                _t(spark, root, "doctors"))


def apply_appointment_changes(spark: SparkSession, root: str) -> DataFrame:
    """The appointment book after the whole change feed."""
    nxt, _, _ = apply_changes(_t(spark, root, "appointments"), _t(spark, root, "appointment_changes"),
                              _t(spark, root, "doctors"))
    return nxt


def no_show_rate(book: DataFrame, as_of: str) -> DataFrame:
    """Per doctor and department: appointments due before ``as_of`` and the share never completed."""
    due = book.filter((F.col("appointment_date") < F.lit(as_of).cast("date"))
                      & F.col("status").isin("Scheduled", "Completed"))
    counts = due.groupBy("doctor_id", "department").agg(
        F.count(F.lit(1)).alias("n_due"), F.count_if(F.col("status") == "Scheduled").alias("n_no_show"))
    return counts.withColumn("percent", percentage("n_no_show", "n_due"))


def appointment_no_show_rate(spark: SparkSession, root: str, as_of: str = "2024-07-01") -> DataFrame:
    """No-shows by doctor and department in the book after the whole change feed."""
    return no_show_rate(apply_appointment_changes(spark, root), as_of)


def apply_change_feed(spark: SparkSession, root: str, out_dir: str) -> str:
    """Job: apply the change feed to the latest book version and write the next one.

    Under ``out_dir`` each run first fixes its ``changes``: those that no earlier
    run has decided, whether by applying or by skipping them.  From these it
    writes ``book``, ``skipped`` (with reasons) and a state file, and commits
    ``decided`` (their ids) last.  A run that was stopped goes on with the
    changes it had fixed; later ones wait for the next run.  Returns the folder
    of the current book.
    """
    import json

    from tidewater.streaming.batches import committed_batches, create_text, read_text, write_batch

    out = out_dir.rstrip("/")
    done = committed_batches(spark, f"{out}/decided")
    run = done[-1][0] + 1 if done else 0
    changes = _t(spark, root, "appointment_changes")
    doctors = _t(spark, root, "doctors")
    if done:
        state = json.loads(read_text(spark, f"{out}/state/{done[-1][0]:012d}.json"))
        book = spark.read.parquet(state["book"]).select(*APPOINTMENT_COLUMNS)
        id_base = state["id_base"]
        decided = spark.read.parquet(*[p for _, p in done]).select("change_id").distinct()
        changes = changes.join(decided, "change_id", "left_anti")
    else:
        book = _t(spark, root, "appointments").select(*APPOINTMENT_COLUMNS)
        id_base = book.agg(F.max("appointment_id")).first()[0] or 0
    changes = spark.read.parquet(write_batch(changes.dropDuplicates(["change_id"]), f"{out}/changes", run))
    nxt, _, skipped = apply_changes(book, changes, doctors, id_base)
    new_books = changes.filter(
        (F.col("change_kind") == "book") & F.try_to_date(F.col("requested_date"), "dd-MM-yyyy").isNotNull()).count()
    book_path = write_batch(nxt, f"{out}/book", run)
    write_batch(skipped, f"{out}/skipped", run)
    create_text(spark, f"{out}/state/{run:012d}.json",
                json.dumps({"book": book_path, "id_base": int(id_base) + new_books}))
    write_batch(changes.select("change_id"), f"{out}/decided", run)
    return book_path


# --- SQL that states each result (DuckDB dialect) ---

APPOINTMENTS_ON_SQL = "SELECT * FROM appointments WHERE appointment_date = DATE '2024-06-15'"

DOCTOR_DETAILS_SQL = """
SELECT d.doctor_id, d.first_name, d.last_name, d.department, d.specialty,
       a.appointment_id, a.appointment_date, a.status, a.feedback
FROM appointments a JOIN doctors d ON a.doctor_id = d.doctor_id
"""

COMPLETED_COUNT_SQL = """
SELECT count(*) AS n FROM appointments a JOIN doctors d ON a.doctor_id = d.doctor_id
WHERE a.status = 'Completed' AND d.department = 'Gastroenterology'
"""

DIAGNOSIS_COHORT_SQL = """
SELECT p.patient_id, p.first_name, p.last_name,
       CAST(year(DATE '2024-06-15') - year(p.date_of_birth) AS INTEGER) AS age, e.term AS diagnosis
FROM record_entries e JOIN patients p ON e.patient_id = p.patient_id
WHERE e.entry_kind = 'diagnosis' AND contains(lower(e.term), 'cancer')
  AND year(DATE '2024-06-15') - year(p.date_of_birth) >= 40
"""

MEDICINE_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY abs(date_diff('day', a.appointment_date, DATE '2024-06-15')),
                                   a.appointment_date DESC, a.appointment_id, e.entry_id) AS pos,
       e.patient_id, e.term AS medicine, e.entry_id, a.appointment_id, a.appointment_date
FROM record_entries e JOIN appointments a ON e.patient_id = a.patient_id
WHERE e.entry_kind = 'medicine' AND contains(lower(e.term), 'mg')
  AND a.appointment_date <= DATE '2024-06-15'
"""

PATIENT_DAY_SUMMARY_SQL = """
SELECT a.appointment_id, a.patient_id, d.term AS diagnosis, g.term AS allergy
FROM appointments a
JOIN record_entries d ON d.patient_id = a.patient_id AND d.entry_kind = 'diagnosis'
JOIN record_entries g ON g.patient_id = a.patient_id AND g.entry_kind = 'allergy'
WHERE a.appointment_date = DATE '2024-06-15'
"""

LINK_DAILY_RECORDS_SQL = """
SELECT a.appointment_id, e.entry_id
FROM appointments a JOIN record_entries e ON a.patient_id = e.patient_id
WHERE a.appointment_date = DATE '2024-06-15'
"""

APPOINTMENT_RULE_VIOLATIONS_SQL = """
WITH a AS (SELECT * FROM appointments), p AS (SELECT * FROM patients)
SELECT 'appointments' AS table_name, appointment_id AS row_id, 'department_length' AS rule FROM a WHERE length(department) > 20
UNION ALL SELECT 'appointments', appointment_id, 'status_length' FROM a WHERE length(status) > 20
UNION ALL SELECT 'appointments', appointment_id, 'feedback_length' FROM a WHERE length(feedback) > 100
UNION ALL SELECT 'appointments', appointment_id, 'department_not_null' FROM a WHERE department IS NULL
UNION ALL SELECT 'appointments', appointment_id, 'status_not_null' FROM a WHERE status IS NULL
UNION ALL SELECT 'appointments', appointment_id, 'date_rule' FROM a
  WHERE NOT coalesce(appointment_date >= DATE '2024-06-15' OR status = 'Completed', true)
UNION ALL SELECT 'patients', patient_id, 'first_name_length' FROM p WHERE length(first_name) > 30
UNION ALL SELECT 'patients', patient_id, 'last_name_length' FROM p WHERE length(last_name) > 30
UNION ALL SELECT 'patients', patient_id, 'address1_length' FROM p WHERE length(address1) > 100
UNION ALL SELECT 'patients', patient_id, 'email_address_length' FROM p WHERE length(email_address) > 100
UNION ALL SELECT 'patients', patient_id, 'city_length' FROM p WHERE length(city) > 50
UNION ALL SELECT 'patients', patient_id, 'postcode_length' FROM p WHERE length(postcode) > 10
UNION ALL SELECT 'patients', patient_id, 'telephone_number_length' FROM p WHERE length(telephone_number) > 20
UNION ALL SELECT 'patients', patient_id, 'username_length' FROM p WHERE length(username) > 20
"""

CLINIC_KEY_VIOLATIONS_SQL = """
SELECT 'pk' AS "check", 'patients.patient_id' AS "column", patient_id AS key_value, count(*) AS n
  FROM patients GROUP BY patient_id HAVING count(*) > 1 OR patient_id IS NULL
UNION ALL SELECT 'pk', 'doctors.doctor_id', doctor_id, count(*)
  FROM doctors GROUP BY doctor_id HAVING count(*) > 1 OR doctor_id IS NULL
UNION ALL SELECT 'pk', 'appointments.appointment_id', appointment_id, count(*)
  FROM appointments GROUP BY appointment_id HAVING count(*) > 1 OR appointment_id IS NULL
UNION ALL SELECT 'pk', 'record_entries.entry_id', entry_id, count(*)
  FROM record_entries GROUP BY entry_id HAVING count(*) > 1 OR entry_id IS NULL
UNION ALL SELECT 'fk', 'appointments.patient_id', patient_id, count(*) FROM appointments
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  GROUP BY patient_id
UNION ALL SELECT 'fk', 'record_entries.patient_id', patient_id, count(*) FROM record_entries
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  GROUP BY patient_id
UNION ALL SELECT 'fk', 'appointments.doctor_id', doctor_id, count(*) FROM appointments
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
  GROUP BY doctor_id
UNION ALL SELECT 'fk', 'appointment_changes.appointment_id', appointment_id, count(*) FROM appointment_changes
  WHERE appointment_id IS NOT NULL
    AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
  GROUP BY appointment_id
"""

ADDRESS_DIMENSION_SQL = """
WITH all_addr AS (
  SELECT address1, address2, city, postcode FROM patients
  UNION ALL SELECT ec_address1, ec_address2, ec_city, ec_postcode FROM patients
)
SELECT row_number() OVER (ORDER BY address1 ASC NULLS FIRST, address2 ASC NULLS FIRST,
                                   city ASC NULLS FIRST, postcode ASC NULLS FIRST) AS address_id,
       address1, address2, city, postcode, count(*) AS n_uses
FROM all_addr GROUP BY address1, address2, city, postcode
"""

COLUMN_DOMAINS_SQL = """
SELECT 'appointments.department' AS column_name, department AS value, count(*) AS n FROM appointments GROUP BY 2
UNION ALL SELECT 'appointments.status', status, count(*) FROM appointments GROUP BY 2
UNION ALL SELECT 'appointment_changes.change_kind', change_kind, count(*) FROM appointment_changes GROUP BY 2
UNION ALL SELECT 'appointment_changes.new_status', new_status, count(*) FROM appointment_changes GROUP BY 2
"""

BOOK_APPOINTMENTS_SQL = """
WITH b AS (SELECT DISTINCT ON (change_id) * FROM appointment_changes WHERE change_kind = 'book'),
p AS (SELECT *, CAST(try_strptime(requested_date, '%d-%m-%Y') AS DATE) AS d FROM b)
SELECT p.change_id, p.patient_id, p.doctor_id, p.d AS appointment_date, p.requested_time AS appointment_time,
       coalesce(p.department, doc.department) AS department,
       CASE WHEN try_strptime(CAST(p.d AS VARCHAR) || ' ' || p.requested_time, '%Y-%m-%d %H:%M:%S') > p.changed_at
            THEN 'Scheduled' ELSE 'Completed' END AS status
FROM p LEFT JOIN doctors doc ON p.doctor_id = doc.doctor_id
WHERE p.d IS NOT NULL
"""


def doctor_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Appointments per doctor in each status, zero-filled, with the doctor's department.

    Appointments whose doctor is unknown are counted under a NULL department.
    """
    appts = _t(spark, root, "appointments")
    s = F.col("status")
    counts = appts.groupBy("doctor_id").agg(
        F.count_if(s == "Scheduled").alias("scheduled"), F.count_if(s == "Completed").alias("completed"),
        F.count_if(s == "Cancelled").alias("cancelled"), F.count_if(s == "Available").alias("available"),
        F.count(F.lit(1)).alias("total"))
    doctors = _t(spark, root, "doctors").select("doctor_id", "department")
    return counts.join(doctors, "doctor_id", "left").select(
        "doctor_id", "department", "scheduled", "completed", "cancelled", "available", "total")


DOCTOR_STATUS_COUNTS_SQL = """
SELECT a.doctor_id, d.department,
       count(*) FILTER (WHERE status = 'Scheduled') AS scheduled,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Available') AS available, count(*) AS total
FROM appointments a LEFT JOIN doctors d ON a.doctor_id = d.doctor_id GROUP BY a.doctor_id, d.department
"""


def visit_gaps(book: DataFrame) -> DataFrame:
    """Per department: patients, visits, and the days from a patient's visit to the next one there."""
    visits = book.filter((F.col("status") == "Completed") & F.col("patient_id").isNotNull())
    order = Window.partitionBy("patient_id", "department").orderBy("appointment_date")
    gaps = visits.select("department", F.datediff("appointment_date", F.lag("appointment_date").over(order)).alias("days"),
                         (F.row_number().over(order) == 1).alias("first"))
    return gaps.groupBy("department").agg(
        F.count_if("first").alias("n_patients"), F.count(F.lit(1)).alias("n_visits"), F.count("days").alias("n_gaps"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))


def patient_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How long patients go between completed appointments, in the book after the whole change feed."""
    return visit_gaps(apply_appointment_changes(spark, root))


def patient_files(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's contact, record entries by kind and appointments, in one nested row.

    Entries are counted by term before they are gathered, and each list is gathered on its own, so the
    lists never multiply.
    """
    patients = _t(spark, root, "patients")
    terms = _t(spark, root, "record_entries").groupBy("patient_id", "entry_kind", "term").agg(
        F.count(F.lit(1)).alias("n_entries"), F.min("recorded_on").alias("first_recorded"),
        F.max("recorded_on").alias("last_recorded"))
    kinds = {"diagnosis": "diagnoses", "allergy": "allergies", "medicine": "medicines"}
    entry = F.struct("term", "n_entries", "first_recorded", "last_recorded")
    records = terms.groupBy("patient_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("entry_kind") == kind, entry))).alias(name) for kind, name in kinds.items()])
    visits = _t(spark, root, "appointments").groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct(
        "appointment_date", "appointment_time", "appointment_id", "doctor_id", "department", "status"))).alias("visits"))
    fields = ["appointment_id", "appointment_date", "appointment_time", "doctor_id", "department", "status"]
    visits = visits.select("patient_id", F.transform(
        "visits", lambda visit: F.struct(*[visit[name].alias(name) for name in fields])).alias("appointments"))
    contact = F.struct(*[F.col(f"ec_{name}").alias(name) for name in (
        "first_name", "last_name", "relationship", "telephone_number")])
    return (patients.select("patient_id", "first_name", "last_name", "date_of_birth", contact.alias("emergency_contact"))
            .join(records, "patient_id", "left").join(visits, "patient_id", "left")
            .withColumns({name: F.coalesce(name, F.array()) for name in [*kinds.values(), "appointments"]}))


PATIENT_FILES_SQL = """
WITH terms AS (SELECT patient_id, entry_kind, term, count(*) AS n_entries, min(recorded_on) AS first_recorded,
                      max(recorded_on) AS last_recorded FROM record_entries GROUP BY ALL),
lists AS (SELECT patient_id, entry_kind, list({'term': term, 'n_entries': n_entries, 'first_recorded': first_recorded,
                                              'last_recorded': last_recorded} ORDER BY term) AS entries
          FROM terms GROUP BY ALL),
visits AS (SELECT patient_id, list({'appointment_id': appointment_id, 'appointment_date': appointment_date,
                                    'appointment_time': appointment_time, 'doctor_id': doctor_id,
                                    'department': department, 'status': status}
                                   ORDER BY appointment_date, appointment_time, appointment_id) AS appointments
           FROM appointments GROUP BY ALL)
SELECT p.patient_id, first_name, last_name, date_of_birth,
       {'first_name': ec_first_name, 'last_name': ec_last_name, 'relationship': ec_relationship,
        'telephone_number': ec_telephone_number} AS emergency_contact,
       coalesce(d.entries, []) AS diagnoses, coalesce(a.entries, []) AS allergies, coalesce(m.entries, []) AS medicines,
       coalesce(appointments, []) AS appointments
FROM patients p
LEFT JOIN lists d ON d.patient_id = p.patient_id AND d.entry_kind = 'diagnosis'
LEFT JOIN lists a ON a.patient_id = p.patient_id AND a.entry_kind = 'allergy'
LEFT JOIN lists m ON m.patient_id = p.patient_id AND m.entry_kind = 'medicine'
LEFT JOIN visits v ON v.patient_id = p.patient_id
"""
