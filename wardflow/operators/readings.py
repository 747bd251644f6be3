"""Reading history operators: cleaning loads, broker encoding, clamping, grids, gaps and views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import messages as M
from wardflow.functions import time as T
from wardflow.operators.decode import keep_registered, registered_ids
from wardflow.operators.ordering import position_within

HISTORY_COLUMNS = ("id", "patient_id", "vital_type", "value", "unit", "recorded_at", "ingested_at")
COPY_KEY = ("patient_id", "vital_type", "recorded_at", "value")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def classify_history(history: DataFrame, patients: DataFrame) -> DataFrame:
    """History rows with ``reason``: unknown_patient, unknown_vital, bad_value, or null if valid."""
    ids = registered_ids(patients).select(F.col("patient_id").alias("_rid"), F.lit(True).alias("_reg"))
    j = history.join(ids, history["patient_id"] == ids["_rid"], "left")
    reason = (
        F.when(F.col("_reg").isNull(), F.lit("unknown_patient"))
        .when(~F.coalesce(F.col("vital_type").isin(*spec.VITALS), F.lit(False)), F.lit("unknown_vital"))
        .when(~_finite(F.col("value")), F.lit("bad_value"))
    )
    return j.withColumn("reason", reason).drop("_rid", "_reg")


def valid_history(history: DataFrame) -> DataFrame:
    """Rows with a known vital and a finite value (the patient check is a separate join)."""
    return history.where(F.col("vital_type").isin(*spec.VITALS) & _finite(F.col("value")))


def first_copies(history: DataFrame) -> DataFrame:
    """One row per copy group (same patient, vital, time and value): the one with the smallest id."""
    first = F.min(F.struct("id", "unit", "ingested_at")).alias("_f")
    return history.groupBy(*COPY_KEY).agg(first).select(
        "_f.id", "patient_id", "vital_type", "value", "_f.unit", "recorded_at", "_f.ingested_at"
    )


def clean_history(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Valid, de-duplicated history with ``recorded_date`` (the load's table rows)."""
    deduped = first_copies(valid_history(history))
    return keep_registered(deduped, patients).select(
        *HISTORY_COLUMNS, T.utc_date(F.col("recorded_at")).alias("recorded_date")
    )


def history_rejects(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Invalid history rows with their reason."""
    return classify_history(history, patients).where(F.col("reason").isNotNull())


def encode(history: DataFrame) -> DataFrame:
    """Broker messages of history rows: ``id, topic, key_text, value_text`` (six vitals only)."""
    rows = history.where(F.col("vital_type").isin(*spec.VITALS))
    payload = M.encode_payload(
        F.col("patient_id"), F.col("vital_type"), F.col("value"), F.col("unit"),
        T.iso_utc_text(F.col("recorded_at")),
    )
    return rows.select(
        "id",
        F.concat(F.lit(spec.TOPIC_PREFIX), F.col("vital_type")).alias("topic"),
        F.col("patient_id").alias("key_text"),
        payload.alias("value_text"),
    )


def clamp(history: DataFrame) -> DataFrame:
    """Each reading limited to its vital's range and rounded to one decimal (nulls stay null)."""
    clamped = F.col("value")
    for v in spec.VITALS:
        lo, hi = spec.RANGES[v]
        limited = F.round(F.least(F.lit(hi), F.greatest(F.lit(lo), F.col("value"))), 1)
        clamped = F.when(
            (F.col("vital_type") == F.lit(v)) & F.col("value").isNotNull(), limited
        ).otherwise(clamped)
    return history.select(
        "id", "vital_type", "value", clamped.alias("clamped"),
        (~clamped.eqNullSafe(F.col("value"))).alias("changed"),
    )


def grid(patients: DataFrame, end: Column, span_minutes: int = 24 * 60, step_minutes: int = 5) -> DataFrame:
    """Expected (patient, vital, slot) rows of a backfill: slots ``end - span + k * step``, end excluded."""
    start = end - F.make_dt_interval(mins=F.lit(span_minutes))
    last = end - F.make_dt_interval(mins=F.lit(step_minutes))
    slots = F.sequence(start, last, F.make_dt_interval(mins=F.lit(step_minutes)))
    vitals = F.array(*[F.lit(v) for v in spec.VITALS])
    return patients.select(
        "patient_id", F.explode(vitals).alias("vital_type"), slots.alias("_slots")
    ).select("patient_id", "vital_type", F.explode("_slots").alias("slot_time"))


def missing_slots(history: DataFrame, patients: DataFrame, step_minutes: int = 5) -> DataFrame:
    """5-minute slots between a patient's first and last reading with no reading of a vital.

    Slots are listed a day at a time, so a long stay is never one array.
    """
    reg = keep_registered(history, patients)
    span = reg.groupBy("patient_id").agg(
        F.min("recorded_at").alias("_first"), F.max("recorded_at").alias("_last")
    )
    vitals = F.array(*[F.lit(v) for v in spec.VITALS])
    step, per_day = step_minutes * T.MICROS_PER_MINUTE, 24 * 60 // step_minutes
    first = F.unix_micros("_first")
    spans = span.where(F.col("_first").isNotNull()).select(
        "patient_id", first.alias("_first"), F.floor((F.unix_micros("_last") - first) / F.lit(step)).alias("_last"))
    days = spans.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "_last", F.lit(per_day).cast("long"))).alias("_k"))
    slots = days.select(
        "patient_id", "_first", F.explode(F.sequence("_k", F.least(F.col("_last"), F.col("_k") + F.lit(per_day - 1)))).alias("_k"),
    ).select("patient_id", F.explode(vitals).alias("vital_type"),
             F.timestamp_micros(F.col("_first") + F.col("_k") * F.lit(step)).alias("slot_time"))
    seen = reg.select("patient_id", "vital_type", F.col("recorded_at").alias("slot_time"))
    return slots.join(seen, ["patient_id", "vital_type", "slot_time"], "left_anti")


def longest_gaps(readings: DataFrame, bucket_micros: int = T.MICROS_PER_HOUR) -> DataFrame:
    """Per patient and vital: readings, longest silence between consecutive readings, its start.

    Consecutive gaps are found inside time buckets (a window per patient, vital and bucket), and
    between buckets from one summary row per non-empty bucket, so a patient with many readings
    is spread over many tasks.
    """
    r = readings.select(
        "patient_id", "vital_type", F.unix_micros("event_time").alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))
    w = Window.partitionBy("patient_id", "vital_type", "_b").orderBy("_t")
    inner = r.withColumn("_prev", F.lag("_t").over(w)).groupBy("patient_id", "vital_type", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_min"), F.max("_t").alias("_max"),
        # best gap inside the bucket; ties keep the earliest opening reading
        F.max(F.when(F.col("_prev").isNotNull(), F.struct((F.col("_t") - F.col("_prev")).alias("g"), (-F.col("_prev")).alias("s")))).alias("_best"),
    )
    wb = Window.partitionBy("patient_id", "vital_type").orderBy("_b")
    prev_max = F.lag("_max").over(wb)
    cross = F.when(prev_max.isNotNull(), F.struct((F.col("_min") - prev_max).alias("g"), (-prev_max).alias("s")))
    per_bucket = inner.withColumn("_cross", cross)
    g = per_bucket.groupBy("patient_id", "vital_type").agg(
        F.sum("_n").alias("readings"),
        F.max(F.greatest(F.col("_best"), F.col("_cross"))).alias("_top"),
    )
    return g.select(
        "patient_id", "vital_type", F.col("readings").cast("long"),
        F.coalesce(F.col("_top.g") / F.lit(float(T.MICROS_PER_SECOND)), F.lit(0.0)).alias("max_gap_seconds"),
        F.timestamp_micros(-F.col("_top.s")).alias("gap_start"),
    )


def timeline(history: DataFrame) -> DataFrame:
    """Every stored reading with its 1-based position in its patient's newest-first history."""
    ranked = position_within(
        history.select("patient_id", "id", "vital_type", "value", "unit", "recorded_at"),
        "patient_id", [F.col("recorded_at").desc(), F.col("id").desc()],
    )
    return ranked.select("patient_id", "position", "id", "vital_type", "value", "unit", "recorded_at")
