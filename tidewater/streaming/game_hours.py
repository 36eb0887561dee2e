"""Running per-game totals over a stream of activity rows.

A stateful streaming aggregation keeps the totals in Spark's state store (part
of the checkpoint), so a restart continues from the last committed batch and
never counts a row twice.  Each batch writes the complete, current totals to a
new folder; readers take the latest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.batches import latest_batch, write_batch

ACTIVITY_SCHEMA = "user_id bigint, game string, action string, hours_played double"
TOTALS_SCHEMA = "game string, n_purchases bigint, n_plays bigint, total_hours double"


def game_totals(activity: DataFrame) -> DataFrame:
    """Purchase rows, play rows and play hours per title (works batch or streaming)."""
    play = F.col("action") == "play"
    return activity.groupBy("game").agg(
        F.count_if(F.col("action") == "purchase").alias("n_purchases"),
        F.count_if(play).alias("n_plays"),
        F.coalesce(F.sum(F.when(play, F.col("hours_played"))), F.lit(0.0)).alias("total_hours"))


def start_game_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/totals", batch_id)

    source = (spark.readStream.schema(ACTIVITY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (game_totals(source).writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_batch(spark, f"{out_dir.rstrip('/')}/totals")
    if latest is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return latest.select("game", "n_purchases", "n_plays", "total_hours")
