"""Escalating critical alerts that nobody answers in time, while alerts and requests still come in.

Alerts and acknowledgement requests arrive on their own streams in any order. What is known of each alert is
merged over all micro-batches; the newest time seen in either stream is the clock. An escalation is
withdrawn when a request turns up that was made in time but read late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import time as T
from wardflow.streaming.epochs import EpochTable, newest

ESCALATIONS = "alert_id long, patient_id string, due_at timestamp, answered_at timestamp"


def _merge(log: DataFrame) -> DataFrame:
    return log.groupBy("alert_id").agg(F.max("alert").alias("alert"), F.min("answered_at").alias("answered_at"),
                                       F.max("clock").alias("clock"))


class EscalationWatch:
    """Keeps ``<root>/escalations``: one current row per alert left unanswered for ``minutes``."""

    def __init__(self, spark: SparkSession, root: str, minutes: int = 10):
        self.spark, self.root, self.micros = spark, root, minutes * T.MICROS_PER_MINUTE
        self.known = EpochTable(spark, f"{root}/answers", _merge)
        self.escalations = EpochTable(spark, f"{root}/escalations", newest("alert_id"))

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of alerts and requests, and record which escalations it starts or ends."""
        self.known.write(_merge(events.select(
            "alert_id", "alert", F.col("requested_at").alias("answered_at"),
            F.greatest("alert.created_at", "requested_at").alias("clock"))), batch_id)
        now = self._unanswered(self.known.through(batch_id)).withColumn("escalated", F.lit(True))
        before = self.escalations.before(batch_id)
        if before is not None:
            before = before.where("escalated")
            ended = before.join(now, "alert_id", "left_anti").withColumn("escalated", F.lit(False))
            now = now.join(before, now.columns, "left_anti") if not before.isEmpty() else now
            now = now.unionByName(ended)
        self.escalations.write(now, batch_id)

    def _unanswered(self, known: DataFrame) -> DataFrame:
        clock = known.agg(F.max("clock")).first()[0]
        due = F.timestamp_micros(F.unix_micros("alert.created_at") + F.lit(self.micros))
        late = F.when(F.col("answered_at").isNull(), ~F.col("alert.acknowledged")).otherwise(F.col("answered_at") > F.col("due_at"))
        return known.where(F.col("alert.severity") == "CRITICAL").select(
            "alert_id", "alert.patient_id", due.alias("due_at"), "answered_at", "alert").where(
            (F.col("due_at") < F.lit(clock)) & late).drop("alert")

    def run(self, alerts: DataFrame, requests: DataFrame, available_now: bool = True):
        """Start the stream over both inputs; it resumes from its checkpoint under ``root``."""
        fields = F.struct("created_at", "patient_id", "severity", "acknowledged")
        raised = alerts.select(F.col("id").alias("alert_id"), fields.alias("alert"),
                               F.lit(None).cast("timestamp").alias("requested_at"))
        asked = requests.select("alert_id", F.lit(None).cast(raised.schema["alert"].dataType).alias("alert"), "requested_at")
        writer = raised.unionByName(asked).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.root}/_checkpoint")
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        """The alerts that stand escalated."""
        found = self.escalations.current()
        if found is None:
            return self.spark.createDataFrame([], ESCALATIONS)
        return found.where("escalated").select("alert_id", "patient_id", "due_at", "answered_at")
