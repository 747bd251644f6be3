"""Streaming window scores and alerts (the monitoring pipeline's main job).

Plan: broker records -> decode and validate, registered patients only (stateless) -> event-time watermark
-> one windowed aggregation of exact sums per vital (one state store) -> scores -> ``foreachBatch``:

- the batch's window rows are written to a score revision log (``scores/batch_id=<n>/``);
- alerts for rows scoring 5 or more are appended (``alerts/window_date=<d>/batch_id=<n>/``)
  unless an earlier batch already raised the same alert id; only the window dates present in
  the batch are read.

The current score table is the newest revision of each patient window; a window is never
duplicated there. Output modes: ``update`` (default: changed windows each trigger, late readings
for closed windows are dropped and counted), ``append`` (each window once, after the watermark
closes it) and ``complete`` (every window each trigger; no reading is ever dropped, state is
never evicted).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import time as T
from wardflow.operators import alerts as A
from wardflow.operators import decode
from wardflow.operators import windows as W
from wardflow.streaming import progress, sinks
from wardflow.streaming.progress import ProgressLog

RESULT_COLUMNS = ("patient_id", "window_start", "window_end", "missing_vitals", "score", "risk_level")


def scored_stream(records: DataFrame, patients: DataFrame | None = None,
                  watermark: str | None = spec.WATERMARK) -> DataFrame:
    """Streaming DataFrame of scored patient windows (the columns of the score table).

    With ``patients`` only readings of registered patients count, for the watermark too.
    """
    readings = decode.valid_readings(records)
    if patients is not None:
        readings = decode.keep_registered(readings, patients)
    return scored_readings(readings, watermark)


def scored_readings(readings: DataFrame, watermark: str | None = spec.WATERMARK) -> DataFrame:
    """Like :func:`scored_stream`, for a stream of accepted readings."""
    if watermark:
        readings = progress.observe_windows(readings).withWatermark("event_time", watermark)
    return W.score_windows(W.means_from_sums(W.window_sums(readings))).select(*W.SCORE_COLUMNS)


def rejected_stream(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Streaming quarantine rows: ``topic, partition, offset, reason, raw``."""
    return decode.rejected_messages(records, patients)


class ScoreAndAlertWriter:
    """``foreachBatch`` writer of the score revision log and the alert table under ``root``.

    The alert table is laid out as ``window_date=<d>/batch_id=<n>``: a batch looks for alerts
    raised earlier only under the window dates it touches, so the lookup does not grow with the
    number of batches the stream has run, and a replayed batch replaces its own partitions.
    """

    def __init__(self, root: str):
        self.scores_root = f"{root}/scores"
        self.alerts_root = f"{root}/alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("window_date", T.utc_date(F.col("window_start"))).persist()
        try:
            if batch.isEmpty():
                return
            sinks.write_batch(batch, self.scores_root, batch_id, ("window_date",))
            raised = A.raise_alerts(batch, keep=("window_date",)).withColumn("batch_id", F.lit(batch_id))
            dates = sorted(str(r[0]) for r in batch.select("window_date").distinct().collect())
            earlier = sinks.read_partitions(batch.sparkSession, self.alerts_root, "window_date", dates)
            if earlier is not None:
                seen = earlier.where(F.col("batch_id") < batch_id).select("alert_id")
                raised = raised.join(seen, "alert_id", "left_anti")
            (
                raised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_date", "batch_id").parquet(self.alerts_root)
            )
        finally:
            batch.unpersist()


class Running(NamedTuple):
    """Started queries of a scoring run, and the log of what each micro-batch did."""

    queries: list
    progress: ProgressLog


def start_scoring(
    records: DataFrame,
    patients: DataFrame,
    root: str,
    mode: str = "update",
    watermark: str | None = spec.WATERMARK,
    available_now: bool = True,
    quarantine: bool = True,
) -> Running:
    """Start the scoring stream (and its quarantine stream) into ``root``.

    Checkpoints live under ``root/_checkpoints``; restarting with the same ``root`` resumes from
    the last committed batch.
    """
    if mode not in ("update", "append", "complete"):
        raise ValueError(f"unknown output mode {mode!r}")
    checkpoint = f"{root}/_checkpoints"
    # registration is checked before the watermark: an unregistered device must not move it
    running = start_writer(scored_stream(records, patients, watermark), root, mode, available_now)
    queries = running.queries
    if quarantine:
        q = (
            rejected_stream(records, patients).writeStream.format("parquet")
            .option("path", f"{root}/quarantine")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
        )
        if available_now:
            q = q.trigger(availableNow=True)
        queries.append(q.start())
    return running


def start_writer(scored: DataFrame, root: str, mode: str, available_now: bool = True) -> Running:
    """Start the query that writes a stream of scored windows and their alerts into ``root``."""
    log = ProgressLog(scored.sparkSession, f"{root}/progress")
    writer = (
        scored.writeStream.outputMode(mode).queryName(log.query)
        .foreachBatch(ScoreAndAlertWriter(root))
        .option("checkpointLocation", f"{root}/_checkpoints/scores")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return Running([writer.start()], log)


def finish_scoring(running: Running, timeout_seconds: float | None = None) -> None:
    """Wait for started scoring queries, stop them, and for their last progress report to be stored."""
    for q in running.queries:
        if timeout_seconds:
            q.awaitTermination(timeout_seconds)
        else:
            q.awaitTermination()
    for q in running.queries:
        if q.isActive:
            q.stop()
    running.progress.close()


def run_scoring(
    records: DataFrame,
    patients: DataFrame,
    root: str,
    mode: str = "update",
    watermark: str | None = spec.WATERMARK,
    available_now: bool = True,
    quarantine: bool = True,
    timeout_seconds: float | None = None,
) -> None:
    """Run the scoring stream into ``root`` and wait for it (see :func:`start_scoring`).

    With ``available_now`` the query processes what the source holds and stops.
    """
    finish_scoring(start_scoring(records, patients, root, mode, watermark, available_now, quarantine), timeout_seconds)


def batch_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch with input: ``batch_id, input_rows, dropped_late, watermark``, over all runs into ``root``.

    ``dropped_late`` counts readings whose window the watermark had closed when the batch began.
    """
    return progress.batch_reports(spark, f"{root}/progress")


def dropped_late(spark: SparkSession, root: str) -> int:
    """Readings dropped as late over every run into ``root``."""
    return batch_reports(spark, root).agg(F.sum("dropped_late")).first()[0] or 0


SCORE_LOG_SCHEMA = (
    "score_id string, patient_id string, window_start timestamp, window_end timestamp, "
    + ", ".join(f"{v} double" for v in spec.VITALS) + ", "
    + ", ".join(f"{c} int" for c in spec.COMPONENTS)
    + ", missing_vitals int, score int, risk_level string, batch_id int, window_date date"
)


def score_log(spark: SparkSession, root: str) -> DataFrame:
    """Every revision the scoring stream wrote, with its ``batch_id``."""
    log = sinks.read_log(spark, f"{root}/scores")
    if log is None:
        return spark.createDataFrame([], SCORE_LOG_SCHEMA)
    return log


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score table: the newest revision of every patient window.

    Reads the latest compacted snapshot (if any) plus the batches written after it.
    """
    log = score_log(spark, root)
    snapshot, upto = _latest_snapshot(spark, root)
    if snapshot is not None:
        log = snapshot.unionByName(log.where(F.col("batch_id") > upto))
    return sinks.newest_revision(log, ["patient_id", "window_start"]).select(*W.SCORE_COLUMNS)


def _latest_snapshot(spark: SparkSession, root: str):
    snaps = sinks.read_log(spark, f"{root}/scores_compacted")
    if snaps is None:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    snap = snaps.where(F.col("upto") == upto).drop("upto")
    return snap, upto


def compact_scores(spark: SparkSession, root: str) -> int:
    """Write the current score table as a snapshot of every batch committed so far.

    Readers then scan the snapshot and only the batches after it. Returns the last batch id the
    snapshot covers (-1 when nothing was written). Old batch folders are left in place.
    """
    log = score_log(spark, root)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    current = current_scores(spark, root).withColumns(
        {"batch_id": F.lit(upto), "window_date": T.utc_date(F.col("window_start"))}
    )
    current.write.mode("overwrite").partitionBy("window_date").parquet(
        f"{root}/scores_compacted/upto={upto}"
    )
    return int(upto)


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised by the stream; one row per alert id (the first batch that raised it)."""
    log = sinks.read_log(spark, f"{root}/alerts")
    if log is None:
        return A.raise_alerts(current_scores(spark, root).limit(0))
    return sinks.first_revision(log, ["alert_id"]).select(*A.ALERT_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Messages the stream rejected, with their reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


QUARANTINE_SCHEMA = "topic string, `partition` int, `offset` bigint, reason string, raw string"
