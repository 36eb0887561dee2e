import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import clean as C
from tidewater.operators import tables as T
from tidewater.operators.ordering import dense_ids, order_categories, positions, running_sums
from tidewater.sources.tables import run_sql, sql_view


def _people(spark):
    # invented rows for the operator tests
    return spark.createDataFrame(
        [(1, "a", 10, "x"), (2, "b", None, "-1"), (3, "c", 30, None), (4, None, -1, "y")],
        "id int, name string, age int, code string")


def test_cleaning_operators(spark):
    df = _people(spark)
    assert C.project(df, keep=["name", "id"], rename={"name": "who"}).columns == ["who", "id"]
    cast = C.cast_columns(df, {"code": "int"}).collect()
    assert [r.code for r in cast] == [None, -1, None, None]
    rec = C.recode(df, "age", [(F.col("age") == -1, None), (F.col("name") == "c", 31)]).collect()
    assert [r.age for r in rec] == [10, None, 31, None]
    assert [r.x for r in C.coalesce_columns(df, ["name", "code"], "x").collect()] == ["a", "b", "c", "y"]
    assert [r.age for r in C.fill_constants(df, {"age": 0}).collect()] == [10, 0, 30, -1]
    assert [r.age for r in C.fill_mean(df.filter("age >= 0 OR age IS NULL"), ["age"]).collect()] == [10, 20, 30]
    assert [r.age for r in C.fill_median(df, ["age"]).collect()][1] == 10
    mode = spark.createDataFrame([(1,), (2,), (2,), (-2,), (3,), (3,)], "v int")
    assert sorted(r.v for r in C.replace_with_mode(mode, "v", -2).collect()) == [1, 2, 2, 2, 3, 3]


def test_table_maintenance(spark):
    df = _people(spark)
    new = spark.createDataFrame([("d",), ("e",)], "name string")
    grown = sorted(T.insert_rows(df, new, identity="id").collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.age) for r in grown[-2:]] == [(5, "d", None), (6, "e", None)]
    upd = T.update_where(df, F.col("age") > 15, {"code": "old"}).collect()
    assert [r.code for r in upd] == ["x", "-1", "old", "y"]
    changes = spark.createDataFrame([(1, 1, 11), (1, 2, None), (3, 1, 33)], "id int, seq int, age int")
    assert [r.age for r in T.update_from(df, changes, "id", "seq", ["age"]).orderBy("id").collect()] == [None, None, 33, -1]
    kept = T.delete_where(df, F.col("age") < 0).collect()
    assert [r.id for r in kept] == [1, 2, 3]
    ev = T.evolve_schema(df, add={"dept": "string"}, retype={"code": "int"})
    assert ev.schema["dept"].dataType.simpleString() == "string" and ev.schema["code"].dataType.simpleString() == "int"


def test_sql_view_with_named_args(spark):
    sql_view(_people(spark), "people_view")
    rows = run_sql(spark, "SELECT id FROM people_view WHERE name = :n", {"n": "b"}).collect()
    assert [r.id for r in rows] == [2]


def test_positions_ids_and_running_sums(spark):
    # a skewed made-up table: one group holds most rows
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)] + [(None, 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.v): r.pos for r in positions(df, [F.col("v")], by=["g"], partitions=7).collect()}
    assert all(got[("hot", i)] == i for i in range(300)) and got[(None, 7)] == 0
    ids = {r.g: r.gid for r in dense_ids(df, ["g"], "gid", start=1).collect()}
    assert ids == {None: 1, "cold": 2, "hot": 3}
    sums = {r.v: r.v_cum for r in running_sums(df.filter("g = 'hot'"), [F.col("v")], ["v"], partitions=5).collect()}
    assert sums[299] == sum(range(300)) and sums[10] == sum(range(11))
    cats = order_categories(spark.createDataFrame([("b", 1), ("a", 2)], "c string, n int"), "c", ["a", "z", "b"])
    assert [(r.c, r.n) for r in cats.collect()] == [("a", 2), ("z", None), ("b", 1)]


def test_dates_and_bands(spark):
    from tidewater.functions.scalar import band, combine_date_time, parse_flexible_date, years_crossed

    df = spark.createDataFrame([("2023-02", "2023-02-30", dt.date(1984, 12, 31))], "a string, b string, dob date")
    r = df.select(parse_flexible_date(F.col("a")).alias("a"), parse_flexible_date(F.col("b")).alias("b"),
                  years_crossed(F.col("dob"), F.lit("2024-06-15").cast("date")).alias("age"),
                  combine_date_time(F.lit("2024-06-15").cast("date"), F.lit("09:30:00")).alias("t"),
                  band(F.lit(25), [18, 25, 30], [1, 2, 3], below=0).alias("bd")).first()
    assert str(r.a) == "2023-02-01" and r.b is None and r.age == 40 and r.bd == 2
    assert r.t == dt.datetime(2024, 6, 15, 9, 30)


def test_times_skipped_by_a_clock_change(spark):
    from tidewater.functions.scalar import combine_date_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("2024-03-31", "01:30:00"), ("2024-03-31", "25:00:00"), (None, "01:30:00"),
                                    ("2024-03-31", "1:30")], "d string, t string")
        got = [r.x for r in df.select(combine_date_time(F.col("d").cast("date"), "t").alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 3, 31, 1, 30), None, None, None]


def test_orders_and_unions(spark):
    from tidewater.operators import ordering as O

    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "b"), (1, "a")], "n int, c string")
    assert [r.n for r in O.sort_rows(df, [F.desc("n"), "c"]).collect()] == [3, 2, 1, 1]
    assert [r.n for r in O.first_n(df, 2, ["n"]).collect()] == [1, 1]
    assert O.union_distinct(df, df).count() == 3 and O.union_all(df, df).count() == 8
    numbered = O.assign_ids(df, "c", "id", start=5)
    assert {(r.c, r.id) for r in numbered.collect()} == {("a", 5), ("b", 6)}
    assert O.assign_ids(numbered, "c", "id") is numbered
    days = spark.createDataFrame([(dt.date(2024, 6, d),) for d in (1, 14, 16, 30)], "d date")
    assert [r.d.day for r in O.sort_by_proximity(days, "d", "2024-06-15").collect()] == [16, 14, 1, 30]


def test_date_and_vector_helpers(spark):
    from tidewater.functions import scalar as S

    df = spark.createDataFrame([("29-02-2024", "30-02-2024", [0.1, 0.7, 0.2])], "a string, b string, v array<double>")
    day = S.parse_date("a", "dd-MM-yyyy")
    r = df.select(day.alias("a"), S.parse_date("b", "dd-MM-yyyy").alias("b"), S.vector_argmax("v").alias("top"),
                  S.completed_years(F.lit("2000-03-01").cast("date"), day).alias("age"),
                  *[c.alias(name) for name, c in S.date_parts(day).items()]).first()
    assert (r.a, r.b, r.top, r.age) == (dt.date(2024, 2, 29), None, 1, 23)
    assert (r.year, r.month, r.month_name) == (2024, 2, "February")


def test_catalog_tables_and_views(spark):
    from tidewater.sources import tables as S

    df = spark.createDataFrame([(1,), (2,)], "n int")
    name = S.save_as_table(df, "kept_rows", database="tidewater_test")
    assert S.scan_table(spark, name).count() == 2
    S.sql_view(df, "listed_rows")
    assert "listed_rows" in S.list_views(spark) and "kept_rows" not in S.list_views(spark)


def test_percentages_are_exact(spark):
    from tidewater.functions.scalar import percentage

    counts = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (5, 4), (None, 7), (1, 0), (1, 80000)], "n int, total long")
    found = [r[0] for r in counts.select(percentage("n", "total")).collect()]
    assert found == [14.38, 33.33, 66.67, 125.0, 0.0, None, 0.0]
    assert counts.select(percentage("n", "total", 3)).first()[0] == 14.375
