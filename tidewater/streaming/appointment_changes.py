"""Keep the appointment book current while the change feed streams in.

Changes arrive in ``received_at`` order but apply in ``changed_at`` order, up to ``lateness_days`` later.
Spark keeps a state for every appointment that was ever changed: its values after all changes that are
final, and the changes that a late one may still come before.  The first change brings the appointment's
values from the book along, so the others never need a state.  A batch only touches appointments with new
changes; it writes their current values and leaves the rest of the book alone.

New bookings take their numbers from their order, which a late booking can alter.  So bookings, and
changes to appointments that the book didn't have at first, are passed on once each; they are numbered
and applied when the book is read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.plans.clinic import APPOINTMENT_COLUMNS, apply_changes, status_value
from tidewater.session import ship_package
from tidewater.streaming.batches import create_text, read_batches, read_text, write_batch

CHANGE_SCHEMA = ("change_id bigint, change_kind string, appointment_id bigint, patient_id bigint, "
                 "doctor_id bigint, requested_date string, requested_time string, department string, "
                 "new_status string, new_feedback string, changed_at timestamp_ntz, received_at timestamp_ntz")
#: The values that changes can set, and whether the appointment still stands.
VALUES = ["appointment_date", "appointment_time", "status", "feedback", "stands"]
VALUES_SCHEMA = "appointment_date string, appointment_time string, status string, feedback string, stands boolean"
UPDATE_SCHEMA = f"subject long, passed_on string, {VALUES_SCHEMA}"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AppointmentState(StatefulProcessor):
    """The state of one appointment, or of one booking request."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.settled = handle.getValueState("settled", VALUES_SCHEMA)
        self.recent = handle.getMapState("recent", "change_id long",
                                         "at long, kind string, day string, time string, text string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        """Take in changes not met before; those older than the watermark were, as none comes later."""
        final, fresh = timerValues.getCurrentWatermarkInMs() * 1000, []
        for batch in rows:
            for row in batch.itertuples():
                if row.at >= final and not self.recent.containsKey((row.change_id,)):
                    self.recent.updateValue((row.change_id,), (
                        row.at, row.change_kind, known(row.day), known(row.requested_time), known(row.text)))
                    self.handle.registerTimer(row.at // 1000 + 1)
                    fresh.append(row)
        if not fresh:
            return
        in_book = self.settled.exists()
        if not in_book and known(fresh[0].stands):
            self.settled.update(tuple(known(getattr(fresh[0], name)) for name in VALUES))
            in_book = True
        if not in_book:
            yield pd.DataFrame([(key[1], row.change, None, None, None, None, None) for row in fresh],
                               columns=["subject", "passed_on", *VALUES])
        else:
            changes = sorted((value[0], change[0], value) for change, value in self.recent.iterator())
            values = changed(self.settled.get(), [value for *_, value in changes])
            yield pd.DataFrame([(key[1], None, *values)], columns=["subject", "passed_on", *VALUES])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Changes before the watermark are final: apply them to the settled values and forget them."""
        final = timerValues.getCurrentWatermarkInMs() * 1000
        done = sorted((value[0], change[0], value) for change, value in self.recent.iterator() if value[0] < final)
        if done and self.settled.exists():
            self.settled.update(tuple(changed(self.settled.get(), [value for *_, value in done])))
        for _, change, _ in done:
            self.recent.removeKey((change,))
        yield from ()

    def close(self) -> None:
        pass


def known(value):
    """``value``, or None where pandas has a missing one."""
    return None if pd.isna(value) else value


def changed(values: tuple, changes: list[tuple]) -> list:
    """An appointment's values after changes in their order; none applies once it is deleted."""
    date, time, status, feedback, stands = values
    for _, kind, day, hour, text in changes:
        if kind == "delete":
            stands = False
        if not stands:
            break
        if kind == "status":
            status = text
        elif kind == "feedback":
            feedback = text
        elif kind == "reschedule" and day is not None:
            date, time = day, hour
    return [date, time, status, feedback, stands]


def initialise(spark: SparkSession, book: DataFrame, doctors: DataFrame, state_dir: str) -> dict:
    """Store what the stream starts from, once: the book, the doctors and the last number given."""
    root = state_dir.rstrip("/")
    if read_text(spark, f"{root}/start.json") is None:
        start = {"book": write_batch(book.select(*APPOINTMENT_COLUMNS), f"{root}/book", 0),
                 "doctors": write_batch(doctors, f"{root}/doctors", 0),
                 "id_base": book.agg(F.max("appointment_id")).first()[0] or 0}
        create_text(spark, f"{root}/start.json", json.dumps(start))
    return json.loads(read_text(spark, f"{root}/start.json"))


def start_change_stream(spark: SparkSession, book: DataFrame, doctors: DataFrame, landing_dir: str,
                        state_dir: str, checkpoint: str, lateness_days: int = 5,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Follow the change files in ``landing_dir``; each batch's updates are stored once, also if it is repeated.

    The state lives in Spark's checkpoint, so a stopped stream goes on where it was.
    """
    ship_package(spark)
    start = initialise(spark, book, doctors, state_dir)
    updates = f"{state_dir.rstrip('/')}/updates"
    source = (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    books = F.col("change_kind") == "book"
    changes = source.select(
        books.alias("books"), F.when(books, F.col("change_id")).otherwise(F.col("appointment_id")).alias("subject"),
        "change_id", "change_kind", F.unix_micros(F.col("changed_at").cast("timestamp")).alias("at"),
        F.try_to_date("requested_date", "dd-MM-yyyy").cast("string").alias("day"), "requested_time",
        F.when(F.col("change_kind") == "status", status_value()).otherwise(F.col("new_feedback")).alias("text"),
        F.to_json(F.struct(*source.columns)).alias("change"), F.col("received_at").cast("timestamp").alias("received"))
    rows = spark.read.parquet(start["book"]).select(
        F.lit(False).alias("books"), F.col("appointment_id").alias("subject"),
        F.col("appointment_date").cast("string").alias("appointment_date"), "appointment_time", "status", "feedback",
        F.lit(True).alias("stands"))
    touched = (changes.where("subject is not null").withWatermark("received", f"{lateness_days} days")
               .join(rows, ["books", "subject"], "left")
               .groupBy("books", "subject").transformWithStateInPandas(
                   AppointmentState(), outputStructType=UPDATE_SCHEMA, outputMode="Update", timeMode="EventTime"))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), updates, batch_id)

    writer = touched.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store that keeps timers; a query takes its settings at the start
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def current_book(spark: SparkSession, state_dir: str) -> DataFrame:
    """The book after all changes that have arrived."""
    root = state_dir.rstrip("/")
    start = read_text(spark, f"{root}/start.json")
    if start is None:
        raise FileNotFoundError(f"{root}/start.json")
    start = json.loads(start)
    book, doctors = spark.read.parquet(start["book"]), spark.read.parquet(start["doctors"])
    updates = read_batches(spark, f"{root}/updates", f"{UPDATE_SCHEMA}, batch int")
    latest = (updates.filter("passed_on is null").groupBy(F.col("subject").alias("appointment_id"))
              .agg(F.max_by(F.struct(*VALUES), "batch").alias("now")))
    joined = book.join(latest, "appointment_id", "left").filter("now is null or now.stands")
    rows = joined.select(*[F.when(F.col("now").isNotNull(), F.col(f"now.{c}").cast(book.schema[c].dataType))
                           .otherwise(F.col(c)).alias(c) if c in VALUES else F.col(c) for c in APPOINTMENT_COLUMNS])
    passed_on = updates.filter("passed_on is not null").select(F.from_json("passed_on", CHANGE_SCHEMA).alias("c"))
    booked, _, _ = apply_changes(book.limit(0), passed_on.select("c.*"), doctors, start["id_base"])
    return rows.union(booked.select(*APPOINTMENT_COLUMNS))
