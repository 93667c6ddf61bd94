"""Dispatch the request queue as a stream: each request id is answered once.

Each micro-batch drops re-enqueued copies within itself, then drops the ids
the response log already answers, sends the rest and writes the responses as
that micro-batch's own folder of the log.  The log itself is the state: a
copy arriving days after its original, or a micro-batch replayed after a
restart, finds its id answered and sends nothing.  A micro-batch whose folder
is already complete is skipped on replay, and one that died half-written is
written again.  No streaming state store grows with the queue.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcall import client, schema as S
from rowcall.plans._common import broadcast_if_small
from rowcall.plans.dispatch import (
    call_partitions,
    dispatch_requests,
    distinct_requests,
    sendable,
    unsent_path,
    unsent_requests,
)
from rowcall.sources.sinks import committed, run_folder, table_exists
from rowcall.sources.tables import SCHEMAS, read_table, table_path

EPOCH = "epoch"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``tables_dir`` as a streaming source with its declared schema.

    A table stored as a single file is matched by a one-file glob, since the
    file source watches folders.
    """
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class _SendOnce:
    """The micro-batch function of the dispatch stream.

    Micro-batches are numbered anew for each checkpoint, so their log folders
    carry the checkpoint's name too; streams may then share one log.
    """

    def __init__(self, endpoints: DataFrame, log_path: str, checkpoint: str, session, thread_pool_size: int) -> None:
        self.stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
        self.endpoints = endpoints
        self.log_path = log_path
        self.session = session
        self.pool = thread_pool_size

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = f"{self.stream}-{epoch_id}"
        target = os.path.join(self.log_path, f"{EPOCH}={epoch}")
        if committed(spark, target):
            return
        unsent_requests(batch, self.endpoints).write.mode("overwrite").parquet(
            os.path.join(unsent_path(self.log_path), f"{EPOCH}={epoch}")
        )
        live_ids = self.endpoints.where(F.col("enabled")).select("endpoint_id")
        candidates = batch.where(F.col(S.URL).isNotNull()).join(live_ids, "endpoint_id", "left_semi")
        unique = distinct_requests(candidates, call_partitions(spark))
        ids = unique.select(F.col(S.ID).cast("string").alias("qid"))
        if table_exists(spark, self.log_path):
            answered = (
                spark.read.parquet(self.log_path)
                .where(F.col(EPOCH).cast("string") != epoch)
                .select(F.col(S.ID).alias("qid"))
                .join(broadcast_if_small(ids), "qid", "left_semi")
                .distinct()
            )
            unique = unique.join(
                broadcast_if_small(answered), F.col(S.ID).cast("string") == answered["qid"], "left_anti"
            )
        responses = dispatch_requests(
            sendable(unique, self.endpoints), session=self.session, thread_pool_size=self.pool
        )
        responses.write.mode("overwrite").parquet(target)


def start_dispatch_stream(
    queue: DataFrame,
    endpoints: DataFrame,
    log_path: str,
    checkpoint: str,
    *,
    session: client.SessionFactory | None = None,
    thread_pool_size: int = 4,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start dispatching a streaming queue into the response log at ``log_path``.

    ``checkpoint`` records which input files each micro-batch took, so a
    restart resumes where the stream stopped.
    """
    writer = (
        queue.writeStream.foreachBatch(_SendOnce(endpoints, log_path, checkpoint, session, thread_pool_size))
        .option("checkpointLocation", checkpoint)
        .queryName(f"dispatch-{os.path.basename(log_path.rstrip('/'))}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_dispatch_requests(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    log_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Dispatch the whole queue as a stream, then return the response log.

    Output: the dispatch response columns, one row per sent ``__ID__``.
    """
    base = run_folder(spark, "stream-dispatch")
    log_path = log_path or os.path.join(base, "log")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    endpoints = broadcast_if_small(read_table(spark, tables_dir, "endpoints"))
    query = start_dispatch_stream(
        read_stream(spark, tables_dir, "request_queue"), endpoints, log_path, checkpoint, session=session
    )
    query.awaitTermination()
    return spark.read.parquet(log_path).select(*S.RESPONSE_COLUMNS, "endpoint_id")
