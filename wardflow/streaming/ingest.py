"""Streaming ingestion jobs: raw record landing, reading history with quarantine, broker
de-duplication, latest vitals per patient and per-minute ingestion monitoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import time as T
from wardflow.operators import decode
from wardflow.streaming import sinks


def _await(queries, available_now: bool) -> list[dict]:
    progress = []
    for q in queries:
        q.awaitTermination()
        progress.extend(q.recentProgress)
    return progress


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool,
               partition_by: tuple[str, ...] = ()):
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def record_rows(records: DataFrame) -> DataFrame:
    """Broker records with key and value decoded as UTF-8 text."""
    return records.where(F.col("topic").isin(*spec.TOPICS)).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        F.col("timestamp").alias("arrival_time"),
    )


def land_records(records: DataFrame, root: str, available_now: bool = True) -> list[dict]:
    """Land the six vital topics as one stream of records (exactly once, file sink)."""
    q = _file_sink(record_rows(records), f"{root}/records", f"{root}/_checkpoints/records", available_now)
    return _await([q], available_now)


def history_rows(readings: DataFrame) -> DataFrame:
    """Reading history rows of accepted readings; ``id`` is ``topic:partition:offset``."""
    return readings.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
        "patient_id", "vital_type", "value", "unit",
        F.col("event_time").alias("recorded_at"),
        F.col("arrival_time").alias("ingested_at"),
        T.utc_date(F.col("event_time")).alias("recorded_date"),
    )


def ingest_messages(records: DataFrame, patients: DataFrame, root: str,
                    available_now: bool = True) -> list[dict]:
    """Append accepted readings to ``root/history`` (by ``recorded_date``) and rejects to
    ``root/quarantine``; both sinks are exactly once across restarts."""
    accepted = history_rows(decode.accepted_readings(records, patients))
    rejected = decode.rejected_messages(records, patients)
    q1 = _file_sink(accepted, f"{root}/history", f"{root}/_checkpoints/history", available_now, ("recorded_date",))
    q2 = _file_sink(rejected, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", available_now)
    return _await([q1, q2], available_now)


HISTORY_SCHEMA = (
    "id string, patient_id string, vital_type string, value double, unit string, "
    "recorded_at timestamp, ingested_at timestamp, recorded_date date"
)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history")


def first_copies(records: DataFrame) -> DataFrame:
    """Per content (equal topic, key and value) the earliest copy by broker time, partition, offset."""
    return records.groupBy("topic", "key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))


def run_dedup(records: DataFrame, root: str, available_now: bool = True) -> list[dict]:
    """Write each micro-batch's first copies. No state is kept, so a copy may arrive however late."""
    return _run_partial(records, first_copies, root, "copies", available_now)


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First copies over all micro-batches: ``topic, partition, offset, arrival_time``."""
    log = sinks.read_log(spark, f"{root}/copies")
    merged = log.groupBy("topic", "key", "value").agg(F.min("_first").alias("_first"))
    return merged.select("topic", "_first.partition", "_first.offset",
                         F.col("_first.timestamp").alias("arrival_time"))


def _run_partial(records: DataFrame, reduce: Callable[[DataFrame], DataFrame], root: str, name: str,
                 available_now: bool) -> list[dict]:
    """Stream ``records`` into ``root/name``: every micro-batch is reduced on its own and written under
    its id, for the reader to merge."""
    writer = RevisionWriter(f"{root}/{name}")
    w = (
        records.writeStream.foreachBatch(lambda batch, batch_id: writer(reduce(batch), batch_id))
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return _await([w.start()], available_now)


def latest_vitals_stream(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient and vital: newest reading (event time, then arrival order) and reading count."""
    acc = decode.accepted_readings(records, patients)
    newest = F.max(F.struct("event_time", "arrival_time", "partition", "offset", "value", "unit")).alias("_m")
    return acc.groupBy("patient_id", "vital_type").agg(newest, F.count(F.lit(1)).alias("readings"))


class RevisionWriter:
    """``foreachBatch`` writer of a batch-keyed revision log."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, self.root, batch_id)


def run_latest_vitals(records: DataFrame, patients: DataFrame, root: str,
                      available_now: bool = True) -> list[dict]:
    w = (
        latest_vitals_stream(records, patients).writeStream.outputMode("update")
        .foreachBatch(RevisionWriter(f"{root}/latest"))
        .option("checkpointLocation", f"{root}/_checkpoints/latest")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return _await([w.start()], available_now)


def read_latest_vitals(spark: SparkSession, root: str) -> DataFrame:
    log = sinks.read_log(spark, f"{root}/latest")
    current = sinks.newest_revision(log, ["patient_id", "vital_type"])
    return current.select(
        "patient_id", "vital_type", "_m.value", "_m.unit", "_m.event_time", "readings"
    )


def minute_counts(classified: DataFrame) -> DataFrame:
    """Per topic, arrival minute and accepted patient: records received and rejected."""
    pid = F.when(F.col("reason").isNull(), F.col("patient_id")).alias("accepted_patient")
    return classified.groupBy("topic", F.date_trunc("minute", "arrival_time").alias("minute_start"), pid).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def run_monitor(records: DataFrame, patients: DataFrame, root: str, available_now: bool = True) -> list[dict]:
    """Write each micro-batch's counts. No state is kept, so records of a lagging partition count too."""
    return _run_partial(decode.classify_messages(records, patients), minute_counts, root, "monitor", available_now)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and minute: messages, rejected, distinct accepted patients."""
    log = sinks.read_log(spark, f"{root}/monitor")
    by_patient = log.groupBy("topic", "minute_start", "accepted_patient").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"))
    return by_patient.groupBy("topic", "minute_start").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.count("accepted_patient").cast("long").alias("patients"),
    )
