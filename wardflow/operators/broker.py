"""Checks over the raw broker records: redelivery, topic and unit mismatches, ranges, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import messages as M
from wardflow.functions import time as T
from wardflow.operators.decode import (
    classify_messages, keep_registered, parse_messages, valid_readings,
)


def redelivered(records: DataFrame) -> DataFrame:
    """Groups of records equal in topic, key and value with more than one copy.

    The first copy is the earliest by broker time, then partition, then offset.
    """
    g = records.groupBy("topic", "key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    return g.select(
        "topic", F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"), "copies",
        T.seconds_between(F.col("_last"), F.col("_first.timestamp")).alias("spread_seconds"),
    )


def first_copies(records: DataFrame) -> DataFrame:
    """One record per (topic, key, value) group: its first copy (a batch de-duplication)."""
    g = records.groupBy("topic", "key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    )
    return g.select(
        "topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("arrival_time"),
    )


def topic_mismatches(records: DataFrame) -> DataFrame:
    """Records whose JSON ``vital_type`` (a string) does not match the topic they came on."""
    parsed = parse_messages(records)
    vt = F.col("json_vital_type")
    is_obj = F.col("pre_reason").isNull() | (F.col("pre_reason") != F.lit(M.MALFORMED_JSON))
    return parsed.where(
        is_obj & vt.isNotNull() & (F.col("topic") != F.concat(F.lit(spec.TOPIC_PREFIX), vt))
    ).select("topic", "partition", "offset", vt.alias("vital_type"))


def _units(spark: SparkSession) -> DataFrame:
    rows = [(v, spec.UNITS[v], *spec.RANGES[v]) for v in spec.VITALS]
    return spark.createDataFrame(rows, "vital_type string, expected_unit string, lo double, hi double")


def unit_mismatches(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Accepted readings whose unit is null or not the expected unit of their vital."""
    units = F.create_map(*[x for v in spec.VITALS for x in (F.lit(v), F.lit(spec.UNITS[v]))])
    acc = keep_registered(valid_readings(records), patients).withColumn(
        "expected_unit", units[F.col("vital_type")]
    )
    return acc.where(~F.coalesce(F.col("unit") == F.col("expected_unit"), F.lit(False))).select(
        "topic", "partition", "offset", "vital_type", "unit", "expected_unit"
    )


def range_counts(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Six rows: accepted readings per vital and how many fall below or above its range."""
    spark = records.sparkSession
    lo = F.create_map(*[x for v in spec.VITALS for x in (F.lit(v), F.lit(spec.RANGES[v][0]))])
    hi = F.create_map(*[x for v in spec.VITALS for x in (F.lit(v), F.lit(spec.RANGES[v][1]))])
    counts = valid_readings(records).groupBy("patient_id", "vital_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("value") < lo[F.col("vital_type")], 1)).alias("_below"),
        F.count(F.when(F.col("value") > hi[F.col("vital_type")], 1)).alias("_above"),
    )
    per_vital = keep_registered(counts, patients).groupBy("vital_type").agg(
        F.sum("_n").alias("readings"), F.sum("_below").alias("below"), F.sum("_above").alias("above")
    )
    return _units(spark).select("vital_type").join(per_vital, "vital_type", "left").select(
        "vital_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("readings", "below", "above")],
    )


def late_arrivals(records: DataFrame, patients: DataFrame, delay_seconds: int = 60,
                  bucket_micros: int = T.MICROS_PER_SECOND) -> DataFrame:
    """Accepted readings arriving after later-timed readings by more than ``delay_seconds``.

    ``prior_max`` is the greatest event time among readings strictly earlier in arrival order
    (broker time, topic, partition, offset). It is the largest of a running maximum inside the
    reading's arrival bucket, one over the earlier buckets of its day, and one over all earlier days.
    One-second buckets keep the first of these small at any arrival rate; the second runs over one row
    per second of a day, the third over one row per day.
    """
    acc = keep_registered(valid_readings(records), patients).withColumn(
        "_b", F.floor(F.unix_micros("arrival_time") / F.lit(bucket_micros))
    )
    order = [F.col("arrival_time"), F.col("topic"), F.col("partition"), F.col("offset")]
    w_in = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = acc.withColumn("_within", F.max("event_time").over(w_in))
    buckets = acc.groupBy("_b").agg(F.max("event_time").alias("_bmax"))
    buckets = buckets.withColumn("_day", F.floor(F.col("_b") * F.lit(bucket_micros) / F.lit(T.MICROS_PER_DAY)))
    in_day = Window.partitionBy("_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    days = buckets.groupBy("_day").agg(F.max("_bmax").alias("_dmax")).select(
        "_day", F.max("_dmax").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    prefix = buckets.withColumn("_before", F.max("_bmax").over(in_day)).join(days, "_day")
    j = within.join(prefix.select("_b", "_before", "_earlier"), "_b")
    prior = F.greatest(F.col("_within"), F.col("_before"), F.col("_earlier"))
    late = j.withColumn("_prior", prior).where(
        F.col("_prior").isNotNull()
        & (F.col("event_time") < F.col("_prior") - F.make_dt_interval(secs=F.lit(delay_seconds)))
    )
    return late.select(
        "topic", "partition", "offset", "patient_id", "event_time", "arrival_time",
        T.seconds_between(F.col("_prior"), F.col("event_time")).alias("behind_seconds"),
    )


def ingest_by_minute(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Per topic and arrival minute: records received, records rejected, distinct accepted patients."""
    c = classify_messages(records, patients).withColumn(
        "minute_start", T.floor_to(F.col("arrival_time"), T.MICROS_PER_MINUTE)
    )
    return c.groupBy("topic", "minute_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("patient_id"))).alias("patients"),
    )
