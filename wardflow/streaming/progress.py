"""What every micro-batch of a stream did, kept for good.

Spark hands out the last hundred progress reports only, and its own figure of late rows counts groups that
were already added up. So a listener stores each report as it arrives, and the stream observes how many
readings every micro-batch holds per event-time window. Which of these windows the watermark had closed is
known from the report before, which gives the exact number of readings dropped as late.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from wardflow import spec
from wardflow.streaming import sinks

WINDOWS = "readings_per_window"
#: Windows that one micro-batch is counted in exactly (34 days of them).
MOST_WINDOWS = 10_000
REPORT = ("batchId long, numInputRows long, eventTime struct<watermark:timestamp>, "
          f"observedMetrics struct<{WINDOWS}:struct<windows:array<struct<x:double,y:double>>>>")


def observe_windows(readings: DataFrame) -> DataFrame:
    """Let progress reports count the readings of each event-time window."""
    window = F.floor(F.unix_micros("event_time") / F.lit(spec.WINDOW_SECONDS * 1_000_000))
    return readings.observe(WINDOWS, F.histogram_numeric(window.cast("double"), F.lit(MOST_WINDOWS)).alias("windows"))


class ProgressLog(StreamingQueryListener):
    """Stores each progress report of the query named :attr:`query` at ``path``, until :meth:`close`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.query = spark, path, f"scores-{uuid.uuid4().hex}"
        self.id = None
        self.ended = threading.Event()
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        if event.name == self.query:
            self.id = event.id

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.query:
            self.spark.createDataFrame([(event.progress.json,)], "report string").coalesce(1) \
                .write.mode("append").parquet(self.path)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.id == self.id:
            self.ended.set()

    def close(self, timeout_seconds: float = 60) -> None:
        """Wait until the ended query's last report is stored (reports come before the end), then stop listening."""
        self.ended.wait(timeout_seconds)
        self.spark.streams.removeListener(self)


def batch_reports(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, input_rows, dropped_late, watermark`` of every stored micro-batch that had input."""
    log = sinks.read_log(spark, path)
    if log is None:
        log = spark.createDataFrame([], "report string")
    reports = log.select(F.from_json("report", REPORT).alias("r")).select(
        F.col("r.batchId").alias("batch_id"), F.col("r.numInputRows").alias("input_rows"),
        F.col("r.eventTime.watermark").alias("watermark"), F.col(f"r.observedMetrics.{WINDOWS}.windows").alias("windows"))
    # an idle stream reports its last batch again, without input
    once = reports.groupBy("batch_id").agg(F.max_by(F.struct("input_rows", "watermark", "windows"), "input_rows").alias("b")) \
        .select("batch_id", "b.*")
    # one row per micro-batch
    closed = F.unix_micros(F.lag("watermark").over(Window.orderBy("batch_id"))) / F.lit(spec.WINDOW_SECONDS * 1_000_000)
    late = F.aggregate(F.filter("windows", lambda w: w["x"] + 1 <= F.col("closed")), F.lit(0.0), lambda n, w: n + w["y"])
    return once.withColumn("closed", closed).where(F.col("input_rows") > 0).select(
        "batch_id", "input_rows", F.coalesce(late, F.lit(0.0)).cast("long").alias("dropped_late"), "watermark")
