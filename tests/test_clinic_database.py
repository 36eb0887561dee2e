"""The stored clinic database: its counts, keys, values and plans."""

import uuid

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tidewater.plans import clinic_database as D


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_counts_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(D.build_clinic_database(spark, root), duck(root), D.BUILD_CLINIC_DATABASE_SQL)


def test_stored_tables_give_the_staging_rows_again(spark, root):
    name = f"clinic_{uuid.uuid4().hex}"
    D.write_clinic_database(spark, root, name)
    t = {x: spark.table(f"{name}.{x}") for x in (
        "patients", "addresses", "emergency_contacts", "patient_emergency_contacts", "patient_allergies", "allergies")}
    homes = t["addresses"].select(F.col("address_id"), "address1", "city")
    people = (t["patients"].join(homes, "address_id").join(t["patient_emergency_contacts"], "patient_id")
              .join(t["emergency_contacts"].select("contact_id", F.col("first_name").alias("ec_first_name"),
                                                   F.col("address_id").alias("ec_address_id")), "contact_id")
              .join(t["addresses"].select(F.col("address_id").alias("ec_address_id"), F.col("postcode").alias("ec_postcode")),
                    "ec_address_id")
              .select("patient_id", "username", "address1", "city", "ec_first_name", "ec_postcode"))
    given = spark.read.parquet(f"{root}/patients.parquet").select(people.columns)
    assert people.exceptAll(given).count() == given.exceptAll(people).count() == 0
    rejected = spark.table(f"{name}_rejected.appointments")
    assert rejected.count() and {r[0] for r in rejected.select("reason").distinct().collect()} <= {
        "unknown patient_id", "unknown doctor_id", "unknown patient_id, unknown doctor_id"}


def test_tables_about_patients_join_without_a_shuffle(spark, root):
    name = f"clinic_{uuid.uuid4().hex}"
    D.write_clinic_database(spark, root, name, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{name}.patients").join(spark.table(f"{name}.appointments"), "patient_id")
        records = spark.table(f"{name}.diagnoses").join(spark.table(f"{name}.patient_medicines"), "record_id")
        for frame in (joined, records):
            assert frame.count()
            assert "Exchange" not in frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broken_keys_are_found(spark):
    parents = D.Table(spark.createDataFrame([(1,), (1,), (2,)], "id long"), ["id"])
    children = D.Table(spark.createDataFrame([(1, 1), (2, 9)], "child long, id long"), ["child"], {"id": "parents"})
    found = {tuple(r) for r in D.broken_keys({"parents": parents, "children": children}).collect()}
    assert found == {("pk", "parents.id", "1"), ("fk", "children.id", "9")}
