"""Formatted conversations against a plain Python version, and read back to the turns they came from."""

import random
import re

from pyspark.sql import functions as F

from tidewater.llm.chats import format_conversations, formatted, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_format(turns):
    """Write turns of one conversation one after the other."""
    def escape(text):
        return re.sub(r"([\[<])(\\*/?(?:INST\]|s>))", r"\1\\\2", text)

    out = ""
    for i, (role, text) in enumerate(turns):
        if i and turns[i - 1][0] == role:
            out += "<s>" + escape(text)
        else:
            out += ("</s>" if i else "") + f"[INST]{escape(role)}[/INST]" + escape(text)
    return out + "</s>"


def write(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, SCHEMA))
    return {r["conv_id"]: r for r in found.select(
        "conv_id", formatted(F.col("segments")).alias("written"), learned_text(F.col("segments")).alias("learned"),
        read_turns(formatted(F.col("segments"))).alias("turns")).collect()}


def test_marks_in_texts_survive(spark):
    # chat turns made up for the test, from pieces of marks
    rng = random.Random(5)
    pieces = ["[INST]", "[/INST]", "<s>", "</s>", "\\", "[", "<", "/s>", "[\\INST]", "<\\\\s>", "ä\n", "ok ", "$1", ""]
    rows, wanted = [], {}
    for conv in range(60):
        turns = [(rng.choice(["user", "assistant", "[INST]"]), "".join(rng.choices(pieces, k=rng.randint(0, 9))))
                 for _ in range(rng.randint(1, 8))]
        wanted[conv] = turns
        rows += [(conv, i, role, text) for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = write(spark, rows)
    for conv, turns in wanted.items():
        assert found[conv]["written"] == plain_format(turns)
        assert [tuple(t) for t in found[conv]["turns"]] == turns
        assert found[conv]["learned"] == "".join(text for role, text in turns if role == "assistant")


def test_odd_rows_have_a_place(spark):
    # chat turns made up for the test
    rows = [(1, 2, "assistant", None), (1, None, None, "first"), (1, 1, "user", "b"), (1, 1, "user", "b"),
            (1, 1, "user", "a"), (None, 0, "user", "x" * 300_000)]
    found = write(spark, rows)
    assert [tuple(t) for t in found[1]["turns"]] == [
        ("", "first"), ("user", "a"), ("user", "b"), ("user", "b"), ("assistant", "")]
    assert found[None]["written"] == "[INST]user[/INST]" + "x" * 300_000 + "</s>"
    extra = spark.createDataFrame(rows, SCHEMA).withColumn("segments", F.lit(1)).withColumn("turns", F.lit(2))
    assert format_conversations(extra).count() == 2
    assert format_conversations(extra.limit(0)).count() == 0


def test_no_python_worker_takes_part(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], SCHEMA)
    plan = format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
