"""Keeping a growing reading history affordable.

The history table is partitioned by date. :func:`summarise_before` replaces old readings by one row per patient,
vital and hour, which holds what trends need: the count, the exact sum and the extremes. A date's partition is
replaced in one write, so a reading is never in the table both ways. Summaries of one hour add up, so late
readings of a summarised hour are simply summarised later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session
from wardflow.functions import time as T
from wardflow.operators import windows as W

HOUR = ("patient_id", "vital_type", "hour_start")
#: Columns of the history table; ``summary`` is null for a reading, and ``value`` for a summary.
SCHEMA = ("id bigint, patient_id string, vital_type string, value double, unit string, recorded_at timestamp, "
          "ingested_at timestamp, summary struct<readings: bigint, _sum: decimal(38,16), _far: double, lowest: double, "
          "highest: double>, recorded_date date")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Readings and summaries of the history table; dates without summaries need no ``summary`` column."""
    return spark.read.schema(SCHEMA).parquet(table)


def hourly(history: DataFrame) -> DataFrame:
    """Readings and summaries added up per patient, vital and UTC hour."""
    exact = F.col("value").try_cast(W.EXACT)
    single = {"readings": F.lit(1).cast("long"), "_sum": exact.cast("decimal(38,16)"), "_far": F.when(exact.isNull(), F.col("value")),
              "lowest": F.col("value"), "highest": F.col("value")}

    def part(name: str) -> Column:
        return F.when(F.col("summary").isNull(), single[name]).otherwise(F.col("summary")[name])

    return history.where(F.col("recorded_at").isNotNull()).groupBy(
        "patient_id", "vital_type", T.utc_hour(F.col("recorded_at")).alias("hour_start")
    ).agg(*[F.sum(part(c)).alias(c) for c in ("readings", "_sum", "_far")], F.min(part("lowest")).alias("lowest"),
          F.max(part("highest")).alias("highest"), F.max(F.col("summary").isNotNull()).alias("summarised"))


def summarise_before(spark: SparkSession, table: str, cutoff: str) -> None:
    """Replace the readings at ``table`` recorded before ``cutoff`` (ISO-8601) by hourly summaries.

    Only dates that still hold such readings are read and written; running it again changes nothing.
    """
    history = read_history(spark, table)
    old = F.col("recorded_at") < T.utc(cutoff)
    due = history.where((F.col("recorded_date") <= T.utc_date(T.utc(cutoff))) & old & F.col("summary").isNull())
    dates = [r.recorded_date for r in due.select("recorded_date").distinct().collect()]
    if not dates:
        return
    rows = history.where(F.col("recorded_date").isin(dates))
    summaries = hourly(rows.where(old)).select(
        "patient_id", "vital_type", F.col("hour_start").alias("recorded_at"), T.utc_date(F.col("hour_start")).alias("recorded_date"),
        F.struct("readings", "_sum", "_far", "lowest", "highest").alias("summary"))
    # the table is an input of its own next state, so that state is written elsewhere first
    staged = session.new_run_dir(spark, "summaries")
    rows.where(~old).unionByName(summaries, allowMissingColumns=True).write.parquet(staged)
    order = ("recorded_date", "patient_id", "vital_type", "recorded_at")
    spark.read.parquet(staged).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("recorded_date").parquet(table)


def trends(history: DataFrame) -> DataFrame:
    """Count, mean and extremes of every patient's vitals per hour, from readings and summaries alike."""
    return hourly(history).select(*HOUR, "readings", W.exact_mean("", "readings").alias("mean"), "lowest", "highest", "summarised")
