import datetime as dt
from tidewater.plans.trials import parse_trial_lines
from tidewater.streaming.game_hours import current_totals, game_totals, start_game_totals

HEADER = ('"Id\tStudy Title\tAcronym\tStatus\tConditions\tInterventions\tSponsor\tCollaborators\tEnrollment'
          '\tFunder Type\tType\tStudy Design\tStart\tCompletion",,')


def _line(i):
    # invented export lines made up for this test
    return f'"T{i}\tTitle {i}\t\tCOMPLETED\tAsthma|Healthy\tDRUG: X\tSponsor {i % 3}\t\t{i}\tOTHER\tINTERVENTIONAL\t\t2021-03\t2023-0{1 + i % 9}-01",,'


def _drop(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_game_totals_stream(spark, tmp_path):
    schema = "user_id long, game string, action string, hours_played double"
    batches = [[(1, "A", "purchase", 1.0), (1, "A", "play", 2.0)],
               [(2, "A", "play", None), (2, "B", "purchase", 1.0), (2, "B", "purchase", 1.0)]]
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for b in batches:
        _drop(spark, b, schema, landing)
        start_game_totals(spark, landing, out, ckpt).awaitTermination()
    got = {r.game: tuple(r)[1:] for r in current_totals(spark, out).collect()}
    want = {r.game: tuple(r)[1:] for r in game_totals(
        spark.createDataFrame([r for b in batches for r in b], schema)).collect()}
    assert got == want == {"A": (1, 2, 2.0), "B": (2, 0, 0.0)}
