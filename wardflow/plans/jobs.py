"""Batch jobs that write tables: score backfill, loads, merges, compaction and the quality log.

Each job takes ``(spark, base_dir)`` plus an optional ``out_dir``; without one it writes under a
fresh folder of the session's shared checkpoint root. Table writes use dynamic partition
overwrite, so re-running a job on the same input replaces its partitions instead of adding rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session, spec
from wardflow.functions import time as T
from wardflow.operators import alerts as A
from wardflow.operators import decode, patients as P, quality as Q, readings as R, repair, scores as S
from wardflow.operators import windows as W
from wardflow.plans import migration, retention
from wardflow.sources import read_table
from wardflow.streaming import sinks


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or session.new_run_dir(spark, job)


def _overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# score backfill ---------------------------------------------------------------------------

def history_window_scores(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Window scores of stored readings: valid rows, copies counted once, registered patients.

    The rows are shuffled once, on (patient, window start); de-duplication and the window
    aggregation both run inside that partitioning, and the patient check joins the much smaller
    window rows.
    """
    rows = R.valid_history(history).withColumn(
        "_ws", F.window("recorded_at", spec.WINDOW).start
    ).repartition("patient_id", "_ws")
    first = rows.groupBy("patient_id", "_ws", *R.COPY_KEY[1:]).agg(F.lit(1).alias("_one"))
    sums = first.groupBy("patient_id", "_ws").agg(*W.vital_sum_aggs())
    wide = W.means_from_keyed_sums(sums, "_ws")
    scored = W.score_windows(decode.keep_registered(wide, patients))
    return scored.select(
        "score_id", "patient_id", "window_start", "window_end", *spec.VITALS,
        "missing_vitals", "score", "risk_level",
    )


def batch_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill window scores and alerts from the reading history; returns the score table.

    Writes ``scores`` partitioned by window date and ``alerts`` partitioned by alert date.
    """
    out = _out(spark, out_dir, "batch-scoring")
    history = read_table(spark, base_dir, "vital_signs")
    patients = read_table(spark, base_dir, "patients")
    scores = history_window_scores(history, patients).withColumn(
        "window_date", T.utc_date(F.col("window_start"))
    )
    _overwrite(scores, f"{out}/scores", ("window_date",))
    written = spark.read.parquet(f"{out}/scores")
    alerts = A.raise_alerts(written).withColumn("alert_date", T.utc_date(F.col("created_at")))
    _overwrite(alerts, f"{out}/alerts", ("alert_date",))
    return written.drop("window_date")


def _append_new(df: DataFrame, path: str, key: list[str], partition: str, moves: bool = False) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` does not hold yet.

    Only the partitions that ``df`` falls on are read, unless the ``partition`` value of a key may change
    from run to run (``moves``).
    """
    spark, incoming = df.sparkSession, session.new_run_dir(df.sparkSession, "incoming")
    # stored first: the partitions, the join and the bounds of the sort each read these rows
    df.write.parquet(incoming)
    df = spark.read.schema(df.schema).parquet(incoming)
    stored = sinks.read_log(spark, path)
    if stored is not None:
        if not moves:
            values = [r[0] for r in df.select(partition).distinct().collect()]
            touched = F.col(partition).isin([v for v in values if v is not None])
            stored = stored.where(touched | F.col(partition).isNull() if None in values else touched)
        known = stored.select(*[F.col(k).alias(f"_{k}") for k in key])
        same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(known[f"_{k}"]) for k in key])
        df = df.join(known, same, "left_anti")
    df.repartitionByRange(partition, *key).sortWithinPartitions(partition, *key) \
        .write.mode("append").partitionBy(partition).parquet(path)


# loads ------------------------------------------------------------------------------------------

def load_patients(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  load_time: str = "2025-06-09T00:00:00Z") -> DataFrame:
    """Validate the registration feed; append valid patients and write rejects with reasons.

    Idempotent: only ids the patients table does not hold yet are appended, and the rejects of a
    load replace those written earlier for the same load date.
    """
    out = _out(spark, out_dir, "load-patients")
    loaded_at = T.utc(load_time)
    valid, rejected = P.validate_registrations(read_table(spark, base_dir, "patients"), loaded_at)
    table = f"{out}/patients"
    existing = sinks.read_log(spark, table)
    if existing is not None:
        valid = valid.join(existing.select("patient_id"), "patient_id", "left_anti")
    valid.write.mode("append").parquet(table)
    _overwrite(rejected.withColumn("load_date", T.utc_date(loaded_at)), f"{out}/patients_rejected", ("load_date",))
    return spark.read.parquet(table)


def load_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add valid, de-duplicated readings to the history, partitioned by date; invalid rows go to
    rejects. Readings and rejects that are already stored are not added again."""
    out = _out(spark, out_dir, "load-readings")
    history = read_table(spark, base_dir, "vital_signs")
    patients = read_table(spark, base_dir, "patients")
    clean = R.clean_history(history, patients)
    _append_new(clean, f"{out}/vital_signs", ["patient_id", "vital_type", "recorded_at", "value"], "recorded_date")
    rejects = R.history_rejects(history, patients).withColumn(
        "recorded_date", T.utc_date(F.col("recorded_at"))
    )
    _append_new(rejects, f"{out}/vital_signs_rejected", ["id"], "recorded_date")
    return spark.read.parquet(f"{out}/vital_signs").select(*R.HISTORY_COLUMNS, "recorded_date")


def history_retention(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      cutoff: str = "2025-06-06T00:00:00Z") -> DataFrame:
    """Replace readings before ``cutoff`` by hourly summaries, and serve hourly trends from both.

    Works on the reading history under ``out_dir``, which is loaded first if there is none.
    """
    out = _out(spark, out_dir, "retention")
    if sinks.read_log(spark, f"{out}/vital_signs") is None:
        load_readings(spark, base_dir, out)
    retention.summarise_before(spark, f"{out}/vital_signs", cutoff)
    return retention.trends(retention.read_history(spark, f"{out}/vital_signs"))


def patient_vitals_timeline(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the reading history sorted by patient and newest time first, with positions.

    The stored files are range-partitioned by patient and time, so the per-patient history view
    reads few files per patient and rows come back in serving order.
    """
    out = _out(spark, out_dir, "timeline")
    ranked = R.timeline(read_table(spark, base_dir, "vital_signs"))
    order = ["patient_id", F.col("recorded_at").desc(), F.col("id").desc()]
    ranked.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(
        f"{out}/timeline"
    )
    return spark.read.parquet(f"{out}/timeline")


def message_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add every rejected broker record with its reason to the quarantine table, once."""
    out = _out(spark, out_dir, "quarantine")
    rejected = decode.rejected_messages(
        read_table(spark, base_dir, "vital_messages"), read_table(spark, base_dir, "patients")
    )
    _append_new(rejected, f"{out}/quarantine", ["topic", "partition", "offset"], "reason", moves=True)
    return spark.read.parquet(f"{out}/quarantine").select("topic", "partition", "offset", "reason", "raw")


# score log maintenance ---------------------------------------------------------------------------

def score_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current score view (one row per patient window) and return it."""
    out = _out(spark, out_dir, "score-compaction")
    current = S.score_compaction(read_table(spark, base_dir, "ews_scores")).withColumn(
        "window_date", T.utc_date(F.col("window_start"))
    )
    _overwrite(current, f"{out}/current_scores", ("window_date",))
    return spark.read.parquet(f"{out}/current_scores").drop("window_date")


def alerts_acknowledge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge acknowledgement requests into the alerts table; report requests naming no alert."""
    out = _out(spark, out_dir, "acknowledge")
    alerts = read_table(spark, base_dir, "alerts")
    acks = read_table(spark, base_dir, "alert_acks")
    rest = tuple(c for c in alerts.columns if c not in ("id", "acknowledged"))
    A.acknowledge(alerts, acks, keep=rest).write.mode("overwrite").parquet(f"{out}/alerts")
    A.unmatched_requests(alerts, acks).write.mode("overwrite").parquet(f"{out}/unmatched_requests")
    return spark.read.parquet(f"{out}/alerts").select("id", "acknowledged", "acknowledged_at", "requests")


def quality_log(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                run_date: str = "2025-06-09") -> DataFrame:
    """Run every data-quality check and write one PASS/FAIL row per check for ``run_date``."""
    out = _out(spark, out_dir, "quality-log")
    t = {n: read_table(spark, base_dir, n) for n in
         ("patients", "vital_signs", "ews_scores", "alerts", "vital_messages")}
    log = Q.quality_checks(
        t["patients"], t["vital_signs"], t["ews_scores"], t["alerts"], t["vital_messages"],
        F.lit(run_date).cast("date"),
    )
    _overwrite(log, f"{out}/data_quality_log", ("run_date",))
    return spark.read.parquet(f"{out}/data_quality_log").select(
        "check_name", "status", "violations", "checked", F.col("run_date").cast("date")
    )


def quality_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    dates: list[str] | None = None) -> DataFrame:
    """Write the data-quality log of every day (or of the given ``dates`` only), with the causes as details.

    The log is partitioned by date; running a date again replaces its rows and no others.
    """
    out = _out(spark, out_dir, "quality-history")
    log = Q.daily_checks(*[read_table(spark, base_dir, n) for n in
                           ("patients", "vital_signs", "ews_scores", "alerts", "vital_messages")])
    if dates is not None:
        log = log.where(F.col("run_date").isin(dates))
    rows = log.withColumns({"details": F.to_json("details"), "created_at": F.current_timestamp()})
    _overwrite(rows.repartition("run_date"), f"{out}/data_quality_log", ("run_date",))
    return spark.read.parquet(f"{out}/data_quality_log").select(
        "check_name", F.col("run_date").cast("date"), "status", "checked", "violations",
        F.from_json("details", "map<string,bigint>").alias("details"))


# moving between table layouts ----------------------------------------------------------------------

def legacy_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the integer-keyed score log and alerts into current tables; returns the alert table."""
    return migration.import_alerts(*[read_table(spark, base_dir, n) for n in ("ews_scores", "alerts", "alert_acks")],
                                   _out(spark, out_dir, "legacy-import"))


def relational_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      cut: str = "2025-06-05T00:00:00Z") -> DataFrame:
    """Export scores and alerts twice, first as of broker time ``cut``, then of all readings; returns the
    exported alerts with their keys after both exports."""
    export = migration.RelationalExport(spark, _out(spark, out_dir, "relational-export"))
    records, patients = (read_table(spark, base_dir, n) for n in ("vital_messages", "patients"))
    first = None
    for part in (records.where(F.col("timestamp") < T.utc(cut)), records):
        scores = decode.keep_registered(W.window_scores(decode.valid_readings(part)), patients).checkpoint()
        export.export(scores, A.raise_alerts(scores))
        if first is None:
            first = export.alerts().select("alert_id", F.col("id").alias("first_id")).checkpoint()
    return export.alerts().join(first, "alert_id", "left").select(
        "id", "alert_id", "patient_id", "ews_score_id", "severity", "message", "created_at", "first_id")


# late-data merge -----------------------------------------------------------------------------------

MERGE_COLUMNS = ("score_id", "patient_id", "window_start", "missing_vitals", "score", "risk_level")


def merge_late_readings(existing: DataFrame, late: DataFrame, all_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the windows touched by ``late`` readings into an ``existing`` score table.

    Touched windows are recomputed from ``all_readings`` (every accepted reading); the others
    keep their rows. Returns (merged table with ``revised``, alerts of windows that newly reach
    the alert threshold).
    """
    touched = late.select(
        "patient_id", F.window("event_time", spec.WINDOW).start.alias("window_start")
    ).distinct()
    affected = all_readings.withColumn(
        "_ws", F.window("event_time", spec.WINDOW).start
    ).join(touched.withColumnRenamed("window_start", "_ws"), ["patient_id", "_ws"], "left_semi")
    recomputed = W.window_scores(affected)
    prior = existing.select("patient_id", "window_start", F.col("score").alias("_old_score"))
    flagged = recomputed.join(prior, ["patient_id", "window_start"], "left")
    updated = flagged.select(
        *MERGE_COLUMNS, F.col("_old_score").isNotNull().alias("revised"), "_old_score", "window_end"
    )
    kept = existing.join(touched, ["patient_id", "window_start"], "left_anti").select(
        *MERGE_COLUMNS, F.lit(False).alias("revised")
    )
    merged = kept.unionByName(updated.select(*MERGE_COLUMNS, "revised"))
    newly = updated.where(
        (F.col("score") >= spec.ALERT_THRESHOLD)
        & (F.col("_old_score").isNull() | (F.col("_old_score") < spec.ALERT_THRESHOLD))
    )
    return merged, A.raise_alerts(newly)


def write_score_table(scores: DataFrame, table: str) -> None:
    """Write a current-score table partitioned by window date (merge target)."""
    rows = scores.select(*MERGE_COLUMNS).withColumn("revised", F.lit(False))
    _overwrite(rows.withColumn("window_date", T.utc_date(F.col("window_start"))), table, ("window_date",))


def merge_into_table(spark: SparkSession, table: str, late: DataFrame, accepted: DataFrame,
                     work_dir: str) -> DataFrame:
    """Merge ``late`` readings into the score table at ``table``; only the window-date partitions
    they touch are rewritten. Returns the alerts of windows newly reaching the threshold (also
    appended to ``work_dir/alerts``)."""
    existing = spark.read.parquet(table).drop("window_date")
    merged, new_alerts = merge_late_readings(existing, late, accepted)
    touched_dates = late.select(
        T.utc_date(F.window("event_time", spec.WINDOW).start).alias("window_date")
    ).distinct()
    rewrite = merged.withColumn("window_date", T.utc_date(F.col("window_start"))).join(
        touched_dates, "window_date", "left_semi"
    )
    # both outputs read the current table, so write them before its partitions are replaced
    staged = f"{work_dir}/_staged"
    rewrite.write.mode("errorifexists").parquet(staged)
    new_alerts.write.mode("append").parquet(f"{work_dir}/alerts")
    _overwrite(spark.read.parquet(staged), table, ("window_date",))
    return spark.read.parquet(f"{work_dir}/alerts")


def rescore_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  cutoff: str = "2025-06-05T00:00:00Z") -> DataFrame:
    """Score readings that arrived before ``cutoff``, then merge those arriving later.

    Only the date partitions of touched windows are rewritten.
    """
    out = _out(spark, out_dir, "rescore-merge")
    records = read_table(spark, base_dir, "vital_messages")
    patients = read_table(spark, base_dir, "patients")
    # several plans below read the accepted readings; decode them once for this job
    accepted = decode.accepted_readings(records, patients).persist(StorageLevel.MEMORY_AND_DISK)
    cut = T.utc(cutoff)
    table = f"{out}/current_scores"
    write_score_table(W.window_scores(accepted.where(F.col("arrival_time") < cut)), table)
    merge_into_table(spark, table, accepted.where(F.col("arrival_time") >= cut), accepted, out)
    accepted.unpersist()
    return spark.read.parquet(table).select(*MERGE_COLUMNS, "revised")


def repair_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair misspelt messages and Fahrenheit temperatures, and replay them into history, scores and alerts.

    Writes the repaired readings to ``vital_signs``, the scores with touched windows brought up to date to
    ``current_scores``, alerts of windows that newly reach the threshold to ``alerts``, and what is still rejected
    to ``quarantine``. Returns the touched windows with their scores before and after.
    """
    out = _out(spark, out_dir, "repair-replay")
    # both sets of scores, the history and the rejects read the judged messages: parse them once
    judged = repair.repaired_messages(read_table(spark, base_dir, "vital_messages"),
                                      read_table(spark, base_dir, "patients")).checkpoint()
    repaired = judged.where("repaired")
    _append_new(R.first_copies(repaired.select(
        F.xxhash64("topic", "partition", "offset").alias("id"), "patient_id", "vital_type", "value", "unit",
        F.col("event_time").alias("recorded_at"), F.col("arrival_time").alias("ingested_at"),
    )).withColumn("recorded_date", T.utc_date(F.col("recorded_at"))),
        f"{out}/vital_signs", ["patient_id", "vital_type", "recorded_at", "value"], "recorded_date")
    _append_new(judged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw"),
                f"{out}/quarantine", ["topic", "partition", "offset"], "reason", moves=True)

    table, window = f"{out}/current_scores", ["patient_id", "window_start"]
    write_score_table(W.window_scores(repair.readings_before(judged)), table)
    touched = repaired.groupBy("patient_id", F.window("event_time", spec.WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("repaired"))
    before = spark.read.parquet(table).select(*window, F.col("score").alias("old_score"))
    before = touched.join(before, window, "left").checkpoint()  # the merge replaces these scores
    merge_into_table(spark, table, repaired, repair.readings_after(judged), out)
    after = spark.read.parquet(table).select(*window, F.col("score").alias("new_score"))
    return before.join(after, window).select(*window, "repaired", "old_score", "new_score")


# learned baselines ---------------------------------------------------------------------------------

def fit_baselines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn every vital's normal level by age from the calm windows of the history, and store the result."""
    out = _out(spark, out_dir, "baselines")
    patients = read_table(spark, base_dir, "patients")
    windows = history_window_scores(read_table(spark, base_dir, "vital_signs"), patients)
    P.learned_baselines(windows, patients).write.mode("overwrite").parquet(f"{out}/baselines")
    return spark.read.parquet(f"{out}/baselines")


# forecasting -------------------------------------------------------------------------------------

def train_alert_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         split: str = "2025-06-07T00:00:00Z") -> DataFrame:
    """Train the next-window alert model on windows before ``split``; save the model, the
    held-out predictions and their metrics under ``out_dir``. Returns the metrics row."""
    from wardflow.operators import forecast
    from wardflow.plans import queries

    out = _out(spark, out_dir, "alert-forecast")
    data = forecast.examples(queries.window_scores(spark, base_dir)).checkpoint(eager=True)
    model, predictions = forecast.train_and_evaluate(data, T.utc(split))
    # a training run writes new folders only; it never replaces an earlier model
    model.write().save(f"{out}/model")
    predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    result = forecast.metrics(written)
    result.write.mode("errorifexists").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
