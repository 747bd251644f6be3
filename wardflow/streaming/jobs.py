"""Streaming jobs over a folder of monitoring tables, each ``(spark, base_dir) -> DataFrame``.

The broker records of ``base_dir`` are replayed as a file stream; every run writes under a fresh
folder of the session's shared checkpoint root and returns the tables it maintained.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session, spec
from wardflow.functions import time as T
from wardflow.operators import decode, windows
from wardflow.operators.alerts import ALERT_COLUMNS
from wardflow.sources import file_message_stream, read_table, stream_table, table_path
from wardflow.streaming import ingest, replay, scoring
from wardflow.streaming.escalation import EscalationWatch
from wardflow.streaming.monitoring import Monitor

#: What the late-data run keeps of a decoded record.
LANDED = ("topic", "patient_id", "vital_type", "value", "event_time", "reason")


def _stream(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return file_message_stream(spark, path or table_path(base_dir, "vital_messages"))


def _patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patients")


def _scoring_run(spark: SparkSession, base_dir: str, mode: str, job: str,
                 watermark: str | None = spec.WATERMARK) -> str:
    root = session.new_run_dir(spark, job)
    scoring.run_scoring(_stream(spark, base_dir), _patients(spark, base_dir), root, mode, watermark)
    return root


def stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream records into the current window-score table (alerts and quarantine alongside)."""
    root = _scoring_run(spark, base_dir, "update", "stream-scoring")
    return scoring.current_scores(spark, root)


def stream_scores_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window scores after upserting every row of an update-mode stream."""
    root = _scoring_run(spark, base_dir, "update", "scores-update")
    return scoring.current_scores(spark, root).select(*scoring.RESULT_COLUMNS)


def stream_scores_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows an append-mode stream emitted once the watermark closed them."""
    root = _scoring_run(spark, base_dir, "append", "scores-append")
    return scoring.current_scores(spark, root).select(*scoring.RESULT_COLUMNS)


def stream_scores_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last snapshot of a complete-mode stream (no reading is dropped for lateness)."""
    root = _scoring_run(spark, base_dir, "complete", "scores-complete", watermark=None)
    return scoring.current_scores(spark, root).select(*scoring.RESULT_COLUMNS)


def stream_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts the scoring stream appended, one per alert id."""
    root = _scoring_run(spark, base_dir, "update", "stream-alerts")
    return scoring.alerts_table(spark, root)


def score_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score revision log: every window row each micro-batch committed, with its batch id."""
    root = _scoring_run(spark, base_dir, "update", "score-sink")
    return scoring.score_log(spark, root)


def export_alerts(alerts: DataFrame, jdbc_url: str | None = None, table: str = "alerts",
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Alerts in the relational table's columns; appended over JDBC when ``jdbc_url`` is given.

    The export is idempotent: ids already in the table are left out, so exporting the same
    alerts again (a retried job, a replayed stream) adds nothing.
    """
    rows = alerts.select(
        F.col("alert_id").alias("id"), "patient_id", "ews_score_id", "alert_type", "severity",
        "message", "acknowledged", "created_at",
    )
    if jdbc_url:
        spark = alerts.sparkSession
        props = properties or {}
        try:
            existing = spark.read.jdbc(jdbc_url, table, properties=props)
            existing_ids = existing.select(F.col(existing.columns[0]).cast("string").alias("id"))
            new_rows = rows.join(existing_ids, "id", "left_anti")
        except Exception as missing:  # the table does not exist yet
            if "exist" not in str(missing).lower() and "not found" not in str(missing).lower():
                raise
            new_rows = rows
        new_rows.write.mode("append").jdbc(jdbc_url, table, properties=props)
    return rows


def alert_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the alerts that the stream raised, in the relational alerts table's columns, and return
    the written table."""
    target = session.new_run_dir(spark, "alerts-export")
    export_alerts(stream_alerts(spark, base_dir).select(*ALERT_COLUMNS)).write.parquet(target)
    return spark.read.parquet(target)


def stream_restart_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the first half of the records, stop, then restart from the checkpoint for the rest."""
    records = read_table(spark, base_dir, "vital_messages")
    patients = _patients(spark, base_dir)
    root = session.new_run_dir(spark, "restart")
    landing = f"{root}/landing"
    cuts = replay.arrival_cuts(records, 2)
    for i in range(len(cuts) + 1):
        replay.land_slice(replay.arrival_slice(records, cuts, i), landing, f"slice-{i:04d}")
        # a new query on the same checkpoint each time: the previous run stopped after its batch
        scoring.run_scoring(_stream(spark, base_dir, f"{landing}/*/*.parquet"), patients, root)
    return scoring.current_scores(spark, root).select(
        "score_id", "patient_id", "window_start", "score", "risk_level", "missing_vitals"
    )


def stream_late_data(spark: SparkSession, base_dir: str, triggers: int = 4) -> DataFrame:
    """How late readings revise or are dropped under each output mode.

    The records are cut into ``triggers`` arrival-ordered slices. Each slice is decoded once, landed and
    then processed as one micro-batch by an update, an append and a complete-mode stream (each with
    its own checkpoint). Per mode: micro-batches run, readings dropped as late, rows emitted,
    windows in the final table, and windows whose final score differs from (or is missing
    against) the all-at-once batch result.
    """
    records = read_table(spark, base_dir, "vital_messages")
    patients = _patients(spark, base_dir)
    cuts = replay.arrival_cuts(records, triggers)
    base = session.new_run_dir(spark, "late-data")
    landing = f"{base}/landing"
    modes = ("update", "append", "complete")
    for i in range(len(cuts) + 1):
        # rejected records are landed too: they are input of a micro-batch, though not of its windows
        decoded = decode.classify_messages(replay.arrival_slice(records, cuts, i), patients).select(*LANDED)
        decoded.write.parquet(f"{landing}/slice-{i:04d}")
        stream = spark.readStream.schema(decoded.schema).parquet(f"{landing}/*/*.parquet")
        readings = stream.where(F.col("reason").isNull() & F.col("topic").isin(*spec.TOPICS))
        # the three modes are independent queries: run them side by side
        started = [
            scoring.start_writer(
                scoring.scored_readings(readings, None if mode == "complete" else spec.WATERMARK), f"{base}/{mode}", mode)
            for mode in modes
        ]
        for running in started:
            scoring.finish_scoring(running)
    window = ["patient_id", "window_start"]
    batch = windows.window_scores(spark.read.schema(decoded.schema).parquet(f"{landing}/*").where("reason is null")).select(
        *window, F.col("score").alias("_batch_score"))
    scores = [scoring.current_scores(spark, f"{base}/{mode}").select(*window, F.lit(mode).alias("mode"), "score")
              for mode in modes]
    # every window once: its batch score, and the final score of each mode that has it
    finals = batch.unionByName(functools.reduce(DataFrame.unionByName, scores), allowMissingColumns=True) \
        .groupBy(*window).agg(
            F.max("_batch_score").alias("_batch_score"),
            *[F.max(F.when(F.col("mode") == mode, F.col("score"))).alias(mode) for mode in modes])
    found = finals.agg(
        *[F.count(mode).alias(f"{mode}_windows") for mode in modes],
        *[F.count_if(F.col("_batch_score").isNotNull() & ~F.col(mode).eqNullSafe(F.col("_batch_score")))
          .alias(f"{mode}_differing") for mode in modes]).first()
    rows = []
    for mode in modes:
        reports = scoring.batch_reports(spark, f"{base}/{mode}").collect()
        rows.append((mode, len(reports), sum(r.dropped_late for r in reports),
                     scoring.score_log(spark, f"{base}/{mode}").count(), found[f"{mode}_windows"], found[f"{mode}_differing"]))
    schema = ("mode string, triggers int, dropped_late bigint, emitted_rows bigint, "
              "windows bigint, windows_differing bigint")
    return spark.createDataFrame(rows, schema)


def stream_late_drops(spark: SparkSession, base_dir: str, triggers: int = 8) -> DataFrame:
    """Per micro-batch of an update-mode scoring stream fed in ``triggers`` arrival-ordered
    slices: input rows, readings dropped as late and the watermark, from its progress table."""
    records = read_table(spark, base_dir, "vital_messages")
    patients = _patients(spark, base_dir)
    root = session.new_run_dir(spark, "late-drops")
    landing = f"{root}/landing"
    cuts = replay.arrival_cuts(records, triggers)
    for i in range(len(cuts) + 1):
        replay.land_slice(replay.arrival_slice(records, cuts, i), landing, f"slice-{i:04d}")
        scoring.run_scoring(_stream(spark, base_dir, f"{landing}/*/*.parquet"), patients, root, quarantine=False)
    return scoring.batch_reports(spark, root)


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the six vital topics as one stream of records."""
    root = session.new_run_dir(spark, "ingest")
    ingest.land_records(_stream(spark, base_dir), root)
    return spark.read.parquet(f"{root}/records")


def message_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously append accepted readings to history and rejects to quarantine."""
    root = session.new_run_dir(spark, "message-ingest")
    ingest.ingest_messages(_stream(spark, base_dir), _patients(spark, base_dir), root)
    return ingest.read_history(spark, root)


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records without redelivered copies."""
    root = session.new_run_dir(spark, "dedup")
    ingest.run_dedup(_stream(spark, base_dir), root)
    return ingest.read_dedup(spark, root)


def stream_latest_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's most recent value of every vital."""
    root = session.new_run_dir(spark, "latest-vitals")
    ingest.run_latest_vitals(_stream(spark, base_dir), _patients(spark, base_dir), root)
    return ingest.read_latest_vitals(spark, root)


def stream_ingest_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages received and rejected per topic and arrival minute."""
    root = session.new_run_dir(spark, "ingest-monitor")
    ingest.run_monitor(_stream(spark, base_dir), _patients(spark, base_dir), root)
    return ingest.read_monitor(spark, root)


def _monitored(spark: SparkSession, base_dir: str, job: str, cuts: list[int]):
    """Feed the records to a monitor in arrival order, one trigger per slice between ``cuts`` (epoch
    microseconds), and yield the monitor after each. Every trigger restarts the stream from its checkpoint."""
    records = read_table(spark, base_dir, "vital_messages")
    monitor = Monitor(spark, session.new_run_dir(spark, job), _patients(spark, base_dir))
    landing = f"{monitor.root}/landing"
    for i in range(len(cuts) + 1):
        replay.land_slice(replay.arrival_slice(records, cuts, i), landing, f"slice-{i:04d}")
        monitor.run(_stream(spark, base_dir, f"{landing}/*/*.parquet")).awaitTermination()
        yield monitor


def live_monitoring(spark: SparkSession, base_dir: str, cut: str = "2025-06-05T00:00:00Z") -> DataFrame:
    """Monitor the stream in two triggers, split at broker time ``cut``, and acknowledge all alerts in between;
    returns every patient's newest score and alerts, read from the tables that the stream maintains."""
    monitors = _monitored(spark, base_dir, "live-monitoring", [T.micros(cut)])
    monitor = next(monitors)
    monitor.acknowledge_all(monitor.active_alerts(), "ward round")
    next(monitors)
    return monitor.patient_states()


def stream_silent_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a patient's monitor fell silent for more than ten minutes, with the risk known then."""
    *_, monitor = _monitored(spark, base_dir, "silent-monitors", [])
    return monitor.silences()


def stream_unanswered_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical alerts that nobody acknowledged within ten minutes."""
    watch = EscalationWatch(spark, session.new_run_dir(spark, "unanswered-alerts"))
    watch.run(*[stream_table(spark, table_path(base_dir, n), n) for n in ("alerts", "alert_acks")]).awaitTermination()
    return watch.current()
