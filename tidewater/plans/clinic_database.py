"""The hospital's wide staging tables as a catalog database of typed, keyed tables.

Repeated values (addresses, contacts, terms) become tables of their own, and rows refer to them by
integer keys.  Rows that name an unknown patient or doctor are set aside with a reason.  A patient's
medical record has the patient's number, and all tables about patients are bucketed by it, so they
join without a shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import dense_ids
from tidewater.plans.clinic import (AS_OF, address_tables, check_foreign_key, check_primary_key)
from tidewater.session import stable
from tidewater.sources.tables import read_table


class Table(NamedTuple):
    """Rows to store, the columns of their key, which columns refer to which table, and the bucketed column."""

    rows: DataFrame
    key: list[str]
    references: dict[str, str] = {}
    bucket: str | None = None


def split_known(rows: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(rows whose columns all name a row of their parent, the others with a ``reason``)."""
    found = rows
    for col, parent in parents.items():
        found = found.join(parent.select(col, F.lit(True).alias(f"_{col}")), col, "left")
    missing = F.concat_ws(", ", *[F.when(F.col(f"_{col}").isNull(), F.lit(f"unknown {col}")) for col in parents])
    found = stable(found.select(*rows.columns, missing.alias("reason")))
    return found.filter("reason = ''").drop("reason"), found.filter("reason <> ''")


def numbered(rows: DataFrame, cols: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """(one row for each distinct combination of ``cols`` with an integer ``key``, ``rows`` with that key instead)."""
    values = stable(dense_ids(rows, cols, key, start=1))
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(values[c]) for c in cols])
    return values, rows.join(values, same).select(*[rows[c] for c in rows.columns if c not in cols], values[key])


def clinic_tables(spark: SparkSession, root: str, as_of: str = AS_OF) -> tuple[dict[str, Table], dict[str, DataFrame]]:
    """The database's tables by name, and the rejected rows of the tables that lost some."""
    people = read_table(spark, root, "patients")
    doctors = read_table(spark, root, "doctors")
    addresses, own, contact = address_tables(people)
    homes = own.withColumnRenamed("address_id", "home_id")
    contacts, people = numbered(
        people.join(contact, "patient_id").join(homes, "patient_id"),
        ["ec_first_name", "ec_last_name", "ec_relationship", "ec_telephone_number", "address_id"], "contact_id")
    people = stable(people.withColumnRenamed("home_id", "address_id"))

    seen = {"patient_id": people, "doctor_id": doctors}
    appointments, lost_appointments = split_known(read_table(spark, root, "appointments"), seen)
    entries, lost_entries = split_known(read_table(spark, root, "record_entries"), {"patient_id": people})
    entries = entries.withColumnRenamed("patient_id", "record_id")

    def of_kind(kind: str) -> DataFrame:
        return entries.filter(F.col("entry_kind") == kind)

    def terms(kind: str) -> tuple[Table, Table]:
        """The distinct terms of a kind, and which record has which."""
        values, pairs = numbered(of_kind(kind).select("record_id", F.col("term").alias(kind)).distinct(),
                                 [kind], f"{kind}_id")
        names = {"record_id": "medical_records", f"{kind}_id": "medicines" if kind == "medicine" else "allergies"}
        return (Table(values.select(f"{kind}_id", kind), [f"{kind}_id"]),
                Table(pairs, ["record_id", f"{kind}_id"], names, "record_id"))

    allergies, patient_allergies = terms("allergy")
    medicines, patient_medicines = terms("medicine")
    patient, record = {"patient_id": "patients"}, {"record_id": "medical_records"}
    tables = {
        "addresses": Table(addresses.drop("n_uses"), ["address_id"]),
        "emergency_contacts": Table(contacts.select(
            "contact_id", *[F.col(f"ec_{c}").alias(c) for c in ("first_name", "last_name", "relationship",
                                                                "telephone_number")], "address_id"),
            ["contact_id"], {"address_id": "addresses"}),
        "patients": Table(people.select("patient_id", "first_name", "last_name", "address_id", "date_of_birth",
                                        "email_address", "telephone_number", "username"),
                          ["patient_id"], {"address_id": "addresses"}, "patient_id"),
        "patient_emergency_contacts": Table(people.select("patient_id", "contact_id"), ["patient_id"],
                                            patient | {"contact_id": "emergency_contacts"}, "patient_id"),
        "medical_records": Table(people.select(F.col("patient_id").alias("record_id"), "patient_id"),
                                 ["record_id"], patient, "record_id"),
        "doctors": Table(doctors, ["doctor_id"]),
        "appointments": Table(appointments, ["appointment_id"], patient | {"doctor_id": "doctors"}, "patient_id"),
        "appointment_records": Table(
            appointments.filter(F.col("appointment_date") == F.lit(as_of).cast("date"))
            .select("appointment_id", F.col("patient_id").alias("record_id")),
            ["appointment_id"], record | {"appointment_id": "appointments"}, "record_id"),
        "diagnoses": Table(of_kind("diagnosis").select(F.col("entry_id").alias("diagnosis_id"), "record_id",
                                                       F.col("term").alias("diagnosis"), "recorded_on"),
                           ["diagnosis_id"], record, "record_id"),
        "allergies": allergies, "medicines": medicines,
        "patient_allergies": patient_allergies, "patient_medicines": patient_medicines,
    }
    lost = {"appointments": lost_appointments} | {
        table: lost_entries.filter(F.col("entry_kind") == kind)
        for table, kind in (("diagnoses", "diagnosis"), ("patient_allergies", "allergy"),
                            ("patient_medicines", "medicine"))}
    return tables, lost


def broken_keys(tables: dict[str, Table]) -> DataFrame:
    """Keys that are NULL or held twice, and references that find no row, as text."""
    checks = [check_primary_key(t.rows, name, t.key) for name, t in tables.items()]
    checks += [check_foreign_key(t.rows, name, col, tables[parent].rows, tables[parent].key[0])
               for name, t in tables.items() for col, parent in t.references.items()]
    return reduce(DataFrame.union, [c.select("check", "column", F.col("key_value").cast("string")) for c in checks])


def store(tables: dict[str, Table], database: str, buckets: int | None = None) -> None:
    """Store the tables in a new catalog database, bucketed and sorted where a column is named for it.

    Each bucket is written by one task, as one file.  ``buckets`` defaults to the session's number of
    shuffle partitions.
    """
    spark = next(iter(tables.values())).rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE `{database}`")
    for name, table in tables.items():
        writer = table.rows.write
        if table.bucket:
            writer = (table.rows.repartition(buckets, table.bucket).write
                      .bucketBy(buckets, table.bucket).sortBy(table.bucket))
        writer.format("parquet").saveAsTable(f"`{database}`.`{name}`")


def write_clinic_database(spark: SparkSession, root: str, database: str, buckets: int | None = None) -> DataFrame:
    """Job: build the tables, check their keys, store them in ``database`` and report on each.

    Rejected rows go to a second database, named after the first with ``_rejected`` behind it.  Nothing
    is stored if a key isn't unique or a reference finds no row.
    """
    tables, lost = clinic_tables(spark, root)
    tables = {name: table._replace(rows=stable(table.rows)) for name, table in tables.items()}
    broken = broken_keys(tables).limit(10).collect()
    if broken:
        raise ValueError("broken keys: " + "; ".join(f"{r.check} {r.column} {r.key_value}" for r in broken))
    store(tables, database, buckets)
    store({name: Table(rows, []) for name, rows in lost.items()}, f"{database}_rejected")
    counts = [rows.agg(F.lit(name).alias("table_name"), F.lit(part).alias("part"), F.count(F.lit(1)).alias("n"))
              for part, db in (("n_rows", database), ("n_rejected", f"{database}_rejected"))
              for name in (tables if part == "n_rows" else lost)
              for rows in [spark.table(f"`{db}`.`{name}`")]]
    sums = reduce(DataFrame.union, counts).groupBy("table_name")
    return sums.agg(*[F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).alias(part)
                      for part in ("n_rows", "n_rejected")])


def build_clinic_database(spark: SparkSession, root: str) -> DataFrame:
    """Fill a new database of the session's catalog and list its tables with their rows."""
    return write_clinic_database(spark, root, f"clinic_{uuid.uuid4().hex}")


BUILD_CLINIC_DATABASE_SQL = """
WITH ec AS (SELECT DISTINCT ec_first_name, ec_last_name, ec_relationship, ec_telephone_number, ec_address1,
                   ec_address2, ec_city, ec_postcode FROM patients),
seen AS (SELECT *, patient_id IN (SELECT patient_id FROM patients)
                   AND doctor_id IN (SELECT doctor_id FROM doctors) AS known FROM appointments),
entries AS (SELECT *, patient_id IN (SELECT patient_id FROM patients) AS known FROM record_entries)
SELECT 'addresses' AS table_name, count(*) AS n_rows, 0 AS n_rejected
FROM (SELECT address1, address2, city, postcode FROM patients
      UNION SELECT ec_address1, ec_address2, ec_city, ec_postcode FROM patients)
UNION ALL SELECT 'emergency_contacts', count(*), 0 FROM ec
UNION ALL SELECT unnest(['patients', 'patient_emergency_contacts', 'medical_records']), count(*), 0 FROM patients
UNION ALL SELECT 'doctors', count(*), 0 FROM doctors
UNION ALL SELECT 'appointments', count(*) FILTER (WHERE known), count(*) FILTER (WHERE NOT known) FROM seen
UNION ALL SELECT 'appointment_records', count(*), 0 FROM seen WHERE known AND appointment_date = DATE '2024-06-15'
UNION ALL SELECT 'diagnoses', count(*) FILTER (WHERE known), count(*) FILTER (WHERE NOT known)
FROM entries WHERE entry_kind = 'diagnosis'
UNION ALL SELECT if(entry_kind = 'allergy', 'allergies', 'medicines'), count(DISTINCT term) FILTER (WHERE known), 0
FROM entries WHERE entry_kind IN ('allergy', 'medicine') GROUP BY entry_kind
UNION ALL SELECT if(entry_kind = 'allergy', 'patient_allergies', 'patient_medicines'),
       count(DISTINCT (patient_id, term)) FILTER (WHERE known), count(*) FILTER (WHERE NOT known)
FROM entries WHERE entry_kind IN ('allergy', 'medicine') GROUP BY entry_kind
"""
