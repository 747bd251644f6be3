"""Moving an integer-keyed score log and its alerts into the engine's tables, and back out again.

The engine names a score ``<patient>:<window start>`` and an alert ``<score>:<severity>``. The older tables number
their rows and repeat them at every trigger. :func:`import_alerts` folds such rows into the engine's; it can
be run again, also after staff acknowledged alerts in the new tables. :class:`RelationalExport` gives the
engine's rows integer keys that never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session
from wardflow.functions import scoring, time as T
from wardflow.operators import scores as S, windows as W
from wardflow.operators.ordering import global_position
from wardflow.streaming import sinks

ALERTS = ("alert_id", "patient_id", "window_start", "severity", "message", "acknowledged", "created_at", "merged")
MAX_KEY = 2 ** 31 - 1


def translate_alerts(scores: DataFrame, alerts: DataFrame, acks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The engine's alerts that integer-keyed ``alerts`` stand for, and those without a score row.

    One alert per patient, window and severity, with the message and time of its first row. It is acknowledged
    if any of its rows is, or was asked to be.
    """
    asked = acks.select(F.col("alert_id").alias("id")).distinct().withColumn("_asked", F.lit(True))
    rows = alerts.join(asked, "id", "left").withColumn(
        "acknowledged", F.coalesce("_asked", "acknowledged", F.lit(False))).drop("_asked", "patient_id")
    own = scores.select(F.col("id").alias("ews_score_id"), "patient_id", "window_start", F.lit(True).alias("_linked"))
    joined = rows.join(own, "ews_score_id", "left")
    key = ("patient_id", "window_start", "severity")
    earliest = F.min(F.struct(F.col("created_at").isNull(), "created_at", "id", "message")).alias("_first")
    translated = joined.where("_linked").groupBy(*key).agg(
        earliest, F.max("acknowledged").alias("acknowledged"), F.count(F.lit(1)).alias("merged")
    ).select(F.concat_ws(":", scoring.score_id(F.col("patient_id"), F.col("window_start")), "severity").alias("alert_id"),
             *key, "_first.message", "acknowledged", "_first.created_at", "merged")
    unlinked = alerts.join(own, "ews_score_id", "left_anti").select(*alerts.columns)
    return translated, unlinked


def _replace_dates(rows: DataFrame, path: str) -> None:
    """Write ``rows`` over the dates of the table at ``path`` that they fall on."""
    (rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def import_alerts(scores: DataFrame, alerts: DataFrame, acks: DataFrame, target: str) -> DataFrame:
    """Import into ``target``: ``scores`` (current rows), ``alerts``, and ``alerts_rejected`` without a score row.

    An alert that the table already holds stays acknowledged if it was; alerts that only the table holds
    stay as they are. Importing the same rows twice changes nothing. Returns the alert table.
    """
    spark = scores.sparkSession
    current = S.score_compaction(scores, keep=("features",)).withColumn("date", T.utc_date(F.col("window_start")))
    _replace_dates(current, f"{target}/scores")
    new, unlinked = translate_alerts(scores, alerts, acks)
    stored = sinks.read_log(spark, f"{target}/alerts")
    if stored is not None:
        old = stored.select(*ALERTS)
        before = old.select("alert_id", F.col("acknowledged").alias("_before"))
        new = new.join(before, "alert_id", "left").withColumn(
            "acknowledged", F.col("acknowledged") | F.coalesce("_before", F.lit(False))).drop("_before")
        new = new.unionByName(old.join(new.select("alert_id"), "alert_id", "left_anti"))
    # the table is an input of its own next state, so that state is written elsewhere first
    staged = session.new_run_dir(spark, "import-alerts")
    new.withColumn("date", T.utc_date(F.col("window_start"))).write.parquet(staged)
    _replace_dates(spark.read.parquet(staged), f"{target}/alerts")
    unlinked.write.mode("overwrite").parquet(f"{target}/alerts_rejected")
    return spark.read.parquet(f"{target}/alerts").select(*ALERTS)


class RelationalExport:
    """Score and alert tables under ``target`` in the integer-keyed layout that database readers know.

    Every text id gets the next free integer when it is first exported, and keeps it: the pairs are
    stored beside the tables. Exported alerts are never changed, so what readers acknowledge stays.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def _keys(self, name: str, ids: DataFrame) -> DataFrame:
        """``text_id, id`` of all ``ids`` ever exported to ``name``, after adding the new ones."""
        path = f"{self.target}/keys/{name}"
        stored = sinks.read_log(self.spark, path)
        last = 0
        if stored is not None:
            last = stored.agg(F.max("id")).first()[0] or 0
            ids = ids.join(stored.select("text_id"), "text_id", "left_anti")
        new = global_position(ids, [F.col("text_id")]).select(
            "text_id", (F.col("position") + F.lit(last)).alias("id"))
        if last + new.count() > MAX_KEY:
            raise OverflowError(f"{name}: more rows than integer keys")
        new.select("text_id", F.col("id").cast("int")).write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def export(self, scores: DataFrame, alerts: DataFrame) -> None:
        """Bring the score table to ``scores`` and add the ``alerts`` that the alert table lacks."""
        score_keys = self._keys("ews_scores", scores.select(F.col("score_id").alias("text_id")))
        rows = scores.join(score_keys, scores["score_id"] == score_keys["text_id"]).select(
            "id", "patient_id", "score", "risk_level", W.features().alias("features"), "window_start", "window_end",
            F.current_timestamp().alias("created_at"), T.utc_date(F.col("window_start")).alias("date"))
        _replace_dates(rows, f"{self.target}/ews_scores")
        known = sinks.read_log(self.spark, f"{self.target}/keys/alerts")
        if known is not None:
            alerts = alerts.join(known.select(F.col("text_id").alias("alert_id")), "alert_id", "left_anti")
        alerts = alerts.checkpoint()  # the keys written next would make these alerts known
        alert_keys = self._keys("alerts", alerts.select(F.col("alert_id").alias("text_id")))
        link = score_keys.select(F.col("text_id").alias("_score"), F.col("id").alias("_score_key"))
        alerts.join(alert_keys, alerts["alert_id"] == alert_keys["text_id"]).join(
            link, F.col("ews_score_id") == F.col("_score")).select(
            "id", "patient_id", F.col("_score_key").alias("ews_score_id"), "alert_type", "severity", "message",
            "acknowledged", "created_at").write.mode("append").parquet(f"{self.target}/alerts")

    def alerts(self) -> DataFrame:
        """The exported alerts with the text id that each stands for."""
        keys = self.spark.read.parquet(f"{self.target}/keys/alerts").withColumnRenamed("text_id", "alert_id")
        return self.spark.read.parquet(f"{self.target}/alerts").join(keys, "id")
