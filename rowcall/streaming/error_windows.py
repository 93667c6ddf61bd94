"""Five-minute error counts per endpoint over the response log, as a stream.

A row counts in the window of its ``fetched_at`` unless it landed more than
an hour after that window closed.  That rule is applied to each row
explicitly, so the counts do not depend on how rows fall into micro-batches.
A watermark on ``fetched_at`` a little wider than the hour lets Spark retire
window and deduplication state; with the log arriving in landing order, any
row the watermark drops is also late by the rule.  Updated windows of each
micro-batch are written as that micro-batch's folder; the table's final
value for a window is its row from the latest micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcall import schema as S
from rowcall.sources.sinks import run_folder
from rowcall.streaming.dispatch_stream import EPOCH, read_stream

WINDOW_MINUTES = 5
LATENESS_MINUTES = 60
WINDOW = f"{WINDOW_MINUTES} minutes"
# A row fetched as its window opens may land a whole window and the lateness
# later; state must outlive that.
WATERMARK = f"{WINDOW_MINUTES + LATENESS_MINUTES + 1} minutes"


def error_counts(responses: DataFrame) -> DataFrame:
    """Streaming counts of calls and errors per endpoint and five-minute window."""
    deduped = responses.withWatermark("fetched_at", WATERMARK).dropDuplicates([S.ID, "attempt", "fetched_at"])
    windowed = deduped.withColumn("w", F.window("fetched_at", WINDOW))
    on_time = windowed.where(F.col("landed_at") <= F.col("w.end") + F.expr(f"INTERVAL {LATENESS_MINUTES} MINUTES"))
    error = F.col(S.STATUS_CODE).isNull() | F.col(S.STATUS_CODE).between(500, 599)
    return on_time.groupBy("endpoint_id", "w").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(error, True)).alias("errors")
    ).select("endpoint_id", F.col("w.start").alias("window_start"), "calls", "errors")


def _write_epoch(out_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_path, f"{EPOCH}={epoch_id}"))

    return write


def start_error_windows(responses: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        error_counts(responses)
        .writeStream.outputMode("update")
        .foreachBatch(_write_epoch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Each window's value from the latest micro-batch that updated it."""
    updates = spark.read.parquet(out_path)
    latest = Window.partitionBy("endpoint_id", "window_start").orderBy(F.desc(EPOCH))
    return (
        updates.withColumn("rank", F.row_number().over(latest))
        .where(F.col("rank") == 1)
        .select("endpoint_id", "window_start", "calls", "errors")
    )


def stream_error_rate_windows(
    spark: SparkSession, tables_dir: str, *, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the whole response log through the window counts and return the final table."""
    base = run_folder(spark, "error-windows")
    out_path = out_path or os.path.join(base, "windows")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    query = start_error_windows(read_stream(spark, tables_dir, "responses"), out_path, checkpoint)
    query.awaitTermination()
    return final_windows(spark, out_path)


# Expected final windows (DuckDB SQL): copies once, late rows not counted.
ERROR_WINDOWS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (__ID__, attempt, fetched_at) *,
         to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start
  FROM responses)
SELECT endpoint_id, window_start, count(*) AS calls,
       count(*) FILTER (WHERE __STATUS_CODE__ IS NULL OR __STATUS_CODE__ BETWEEN 500 AND 599) AS errors
FROM r
WHERE landed_at <= window_start + INTERVAL 5 MINUTE + INTERVAL 1 HOUR
GROUP BY 1, 2
"""
