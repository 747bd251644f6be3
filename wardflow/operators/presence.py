"""When a patient's monitor was sending, and when it was silent.

A presence range runs from a reading to the last one that follows without a gap longer than the allowed
silence. Ranges of separate batches merge into those of all readings, whatever order they arrived in: a
late reading closes the gap that it falls into, or splits it in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import time as T

SILENCE_MICROS = 10 * T.MICROS_PER_MINUTE


def reading_ranges(readings: DataFrame, silence: int = SILENCE_MICROS) -> DataFrame:
    """``patient_id, first, last`` of every presence range in ``readings``.

    Readings are first reduced to one range per patient and short time bucket on their own task, so a
    patient with very many readings is a handful of rows when ranges meet.
    """
    bucket = T.floor_to(F.col("event_time"), min(silence, spec.WINDOW_SECONDS * T.MICROS_PER_SECOND))
    short = readings.groupBy("patient_id", bucket.alias("_bucket")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    return merge_ranges(short, silence)


def merge_ranges(ranges: DataFrame, silence: int = SILENCE_MICROS) -> DataFrame:
    """Join ranges of one patient that overlap or follow each other within the allowed silence."""
    order = Window.partitionBy("patient_id").orderBy("first", "last")
    until = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.unix_micros("first") - F.unix_micros(until) <= silence, 0).otherwise(1)
    numbered = ranges.select("patient_id", "first", "last", starts.alias("_starts")) \
        .withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("patient_id", "_range").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def silences(ranges: DataFrame, silence: int = SILENCE_MICROS) -> DataFrame:
    """``patient_id, silent_from, resumed_at``: every gap between merged ranges.

    ``resumed_at`` is null for a patient who sent nothing since, while the newest reading of all patients is
    more than the allowed silence later.
    """
    clock = ranges.agg(F.max("last").alias("_clock"))
    following = F.lead("first").over(Window.partitionBy("patient_id").orderBy("first"))
    gaps = ranges.select("patient_id", F.col("last").alias("silent_from"), following.alias("resumed_at"))
    return gaps.crossJoin(clock).where(
        F.col("resumed_at").isNotNull() | (F.unix_micros("_clock") - F.unix_micros("silent_from") > silence)).drop("_clock")


def silence_alerts(found: DataFrame, silence: int = SILENCE_MICROS) -> DataFrame:
    """One alert per silence, created when it became one."""
    start = F.unix_micros("silent_from")
    return found.select(
        F.concat_ws(":", "patient_id", start.cast("string"), F.lit(spec.SILENCE_ALERT_TYPE)).alias("alert_id"),
        "patient_id", F.lit(spec.SILENCE_ALERT_TYPE).alias("alert_type"), "silent_from",
        F.concat(F.lit("No readings since "), T.iso_utc_text(F.col("silent_from")), F.lit(" for patient "),
                 F.col("patient_id")).alias("message"),
        F.timestamp_micros(start + F.lit(silence)).alias("created_at"))
