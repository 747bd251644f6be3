"""Property tests: encoding then decoding readings gives them back; scores equal their parts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.operators import decode, readings, windows

START = dt.datetime(2025, 6, 2)

reading = st.tuples(
    st.integers(min_value=1, max_value=40),                      # patient number
    st.sampled_from(spec.VITALS),
    st.integers(min_value=-9999, max_value=99999).map(lambda t: t / 10),
    st.integers(min_value=0, max_value=7 * 24 * 3600 * 10**6),   # microseconds into the week
    st.sampled_from(["bpm", "%", "mmHg", "°C", "breaths/min", None]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=60))
def test_encode_decode_round_trip(spark, rows):
    history = spark.createDataFrame(
        [(i, f"P{p:03d}", v, val, u, START + dt.timedelta(microseconds=us), None)
         for i, (p, v, val, us, u) in enumerate(rows)],
        "id long, patient_id string, vital_type string, value double, unit string, "
        "recorded_at timestamp, ingested_at timestamp",
    )
    messages = readings.encode(history).select(
        F.col("key_text").cast("binary").alias("key"), F.col("value_text").cast("binary").alias("value"),
        "topic", F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(START).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    patients = history.select("patient_id").distinct()
    back = decode.accepted_readings(messages, patients).select(
        F.col("offset").alias("id"), "patient_id", "vital_type", "value", "unit",
        F.col("event_time").alias("recorded_at"),
    )
    assert sorted(back.collect()) == sorted(history.drop("ingested_at").collect())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=80))
def test_score_is_sum_of_parts_and_in_range(spark, rows):
    df = spark.createDataFrame(
        [(f"P{p:03d}", v, val, START + dt.timedelta(microseconds=us)) for p, v, val, us, _ in rows],
        "patient_id string, vital_type string, value double, event_time timestamp",
    )
    for r in windows.window_scores(df).collect():
        parts = r.hr_score + r.spo2_score + r.bp_score + r.temp_score + r.resp_score
        assert r.score == parts and 0 <= r.score <= 15
        assert 0 <= r.missing_vitals <= 5
        assert r.window_end - r.window_start == dt.timedelta(minutes=5)
