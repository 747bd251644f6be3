"""Monitoring on one set of tables: the stream writes them, staff acknowledge alerts in them, reads use them.

The stream keeps no state of its own. Every micro-batch adds its exact window sums to a table where they
merge with those of earlier batches, so a reading counts however late it arrives. The windows that a batch
touched are scored again and their alerts raised, each alert once. All tables are batch-keyed
(:mod:`wardflow.streaming.epochs`): a repeated batch replaces what it wrote, and a restart goes on where the
stream stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import time as T
from wardflow.operators import alerts as A, dashboard, decode, presence, scores as S, windows as W
from wardflow.streaming import sinks
from wardflow.streaming.epochs import EpochTable, first, newest

REQUESTS = "request_id string, alert_id string, requested_at timestamp, requested_by string"
SCORES = (*W.SCORE_COLUMNS, "features", "created_at")
RISK = ("patient_id", "window_start", "score", "risk_level")


def _dates(df: DataFrame, column: str) -> list[str]:
    return sorted(str(r[0]) for r in df.select(column).distinct().collect())


def _with_earlier(sums: DataFrame, earlier: DataFrame) -> DataFrame:
    """The windows of ``sums`` with what ``earlier`` batches added to them."""
    keys = ["patient_id", "window_start", "date"]
    known = earlier.join(sums.select(*keys), keys, "left_semi")
    return W.merge_sums(sums.unionByName(known), *keys)


class Monitor:
    """The tables under ``root`` for the registered ``patients``."""

    def __init__(self, spark: SparkSession, root: str, patients: DataFrame):
        self.spark, self.root, self.patients = spark, root, patients
        self.sums = EpochTable(spark, f"{root}/window_sums",
                               lambda log: W.merge_sums(log, "patient_id", "window_start", "date"), by_date=True)
        self.scores = EpochTable(spark, f"{root}/scores", newest("score_id"), by_date=True)
        self.alerts = EpochTable(spark, f"{root}/alerts", first("alert_id"), by_date=True)
        self.ranges = EpochTable(spark, f"{root}/presence", presence.merge_ranges)
        self.silence_alerts = EpochTable(spark, f"{root}/silence_alerts", first("alert_id"))

    # writing ----------------------------------------------------------------------------------

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Work one micro-batch of broker records into all tables (a ``foreachBatch`` function)."""
        readings = decode.accepted_readings(records, self.patients) \
            .select("patient_id", "vital_type", "value", "event_time").persist()
        try:
            self._score(readings, batch_id)
            self._watch_silence(readings, batch_id)
        finally:
            readings.unpersist()

    def _score(self, readings: DataFrame, batch_id: int) -> None:
        sums = W.window_sums(readings).withColumn("window_start", F.col("window.start")).drop("window") \
            .withColumn("date", T.utc_date(F.col("window_start"))).persist()
        try:
            dates = _dates(sums, "date")
            earlier = self.sums.before(batch_id, dates)  # asked before writing: the first batch has nothing to merge with
            self.sums.write(sums, batch_id)
            merged = sums if earlier is None else _with_earlier(sums, earlier)
            scored = W.score_windows(W.means_from_keyed_sums(merged, "window_start")).select(
                *W.SCORE_COLUMNS, W.features().alias("features"), F.current_timestamp().alias("created_at"),
                T.utc_date(F.col("window_start")).alias("date"))
            self.scores.write(scored, batch_id)
            # merged windows are read back for the alerts, so that they are merged once
            written = None if earlier is None else self.scores.written(batch_id)
            raised = A.raise_alerts(scored if written is None else written, keep=("date",)).drop("acknowledged")
            known = self.alerts.before(batch_id, dates)
            self.alerts.write(raised if known is None else raised.join(known, "alert_id", "left_anti"), batch_id)
        finally:
            sums.unpersist()

    def _watch_silence(self, readings: DataFrame, batch_id: int) -> None:
        self.ranges.write(presence.reading_ranges(readings), batch_id)
        ranges = self.ranges.through(batch_id)
        raised = presence.silence_alerts(presence.silences(ranges))
        known = self.silence_alerts.before(batch_id)
        self.silence_alerts.write(raised if known is None else raised.join(known, "alert_id", "left_anti"), batch_id)

    def run(self, records: DataFrame, available_now: bool = True):
        """Start the stream over ``records``; it resumes from its checkpoint under ``root``."""
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def acknowledge(self, alert_id: str, requested_by: str | None = None, at: Column | None = None) -> DataFrame:
        """Acknowledge one alert and return its row; empty if there is no such alert."""
        return self.acknowledge_all(self.alert_rows().where(F.col("alert_id") == alert_id), requested_by, at)

    def acknowledge_all(self, alerts: DataFrame, requested_by: str | None = None, at: Column | None = None) -> DataFrame:
        """Record a request for each of ``alerts``; repeating a request changes nothing but the record."""
        request = uuid.uuid4().hex
        alerts.select(
            F.concat_ws("-", F.lit(request), "alert_id").alias("request_id"), "alert_id",
            (F.current_timestamp() if at is None else at).alias("requested_at"),
            F.lit(requested_by).cast("string").alias("requested_by"),
        ).write.mode("append").parquet(f"{self.root}/requests")
        own = self.requests().where(F.col("request_id").startswith(request)).select("alert_id")
        return self.alert_rows().join(own, "alert_id", "left_semi")

    # reading ----------------------------------------------------------------------------------

    def requests(self) -> DataFrame:
        found = sinks.read_log(self.spark, f"{self.root}/requests")
        return self.spark.createDataFrame([], REQUESTS) if found is None else found

    def score_rows(self, columns: tuple[str, ...] = SCORES) -> DataFrame:
        """The current score of every patient window, with ``columns``; only these are read."""
        found = self.scores.current(*dict.fromkeys(("score_id", *columns)))
        return (W.score_windows(_no_windows(self.spark)).select(
            *W.SCORE_COLUMNS, F.lit("").alias("features"), F.current_timestamp().alias("created_at")
        ) if found is None else found).select(*columns)

    def alert_rows(self) -> DataFrame:
        """Every alert ever raised, with its acknowledgement state."""
        found = self.alerts.current()
        if found is None:
            return A.raise_alerts(self.score_rows())
        asked = self.requests().select("alert_id").distinct().withColumn("acknowledged", F.lit(True))
        return found.join(asked, "alert_id", "left") \
            .withColumn("acknowledged", F.coalesce("acknowledged", F.lit(False))).select(*A.ALERT_COLUMNS)

    def active_alerts(self) -> DataFrame:
        return self.alert_rows().where(~F.col("acknowledged"))

    def patient_scores(self, patient_id: str, limit: int = 20) -> DataFrame:
        """A registered patient's newest scores, newest first."""
        own = self.score_rows().where(F.col("patient_id") == patient_id).withColumnRenamed("score_id", "id")
        return S.score_history(self.patients, own, limit).orderBy("rank")

    def summary(self) -> DataFrame:
        """The one-row dashboard over these tables."""
        return dashboard.summary(self.patients, self.score_rows().withColumnRenamed("score_id", "id"), self.alert_rows())

    def patient_states(self) -> DataFrame:
        """Every patient with their newest score and their alerts in each state."""
        newest_score = self.score_rows(RISK).groupBy("patient_id").agg(
            F.max(F.struct("window_start", "score", "risk_level")).alias("_s"))
        counts = self.alert_rows().groupBy("patient_id").agg(
            F.count_if(~F.col("acknowledged")).alias("active_alerts"), F.count_if("acknowledged").alias("acknowledged_alerts"))
        return self.patients.select("patient_id").join(newest_score, "patient_id", "left").join(
            counts, "patient_id", "left").select(
            "patient_id", F.col("_s.score").alias("latest_score"), F.col("_s.risk_level").alias("latest_risk_level"),
            F.col("_s.window_start").alias("latest_window_start"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_alerts", "acknowledged_alerts")])

    def silences(self) -> DataFrame:
        """Every silence of a monitor, with the patient's score in the window of the last reading before it."""
        ranges = self.ranges.current()
        if ranges is None:
            ranges = self.spark.createDataFrame([], "patient_id string, first timestamp, last timestamp")
        found = presence.silences(ranges).withColumn(
            "window_start", T.floor_to(F.col("silent_from"), spec.WINDOW_SECONDS * T.MICROS_PER_SECOND))
        last = self.score_rows(RISK).select("patient_id", "window_start", F.col("score").alias("last_score"),
                                        F.col("risk_level").alias("last_risk_level"))
        return found.join(last, ["patient_id", "window_start"], "left").select(
            "patient_id", "silent_from", "resumed_at", "last_score", "last_risk_level")


def _no_windows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "patient_id string, window_start timestamp, window_end timestamp, readings long, "
                                     + ", ".join(f"{v} double" for v in spec.VITALS))
