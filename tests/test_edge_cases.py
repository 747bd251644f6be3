"""Hand-made edge cases: message validation reasons, alert escalation ids, clamping nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.operators import alerts as A
from wardflow.operators import decode, readings
from wardflow.operators import windows as W

GOOD = {"patient_id": '"P1"', "vital_type": '"heart_rate"', "value": "80.5", "unit": '"bpm"',
        "timestamp": '"2024-01-01T02:00:00.123456+02:00"'}


def _msg(**over):
    fields = {**GOOD, **over}
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"


# made-up broker payloads, one per validation outcome
CASES = [
    (_msg(), None),
    ('{"patient_id": "P1", "vital_type": "heart_rate", "value": 80', "malformed_json"),
    ("[1, 2, 3]", "malformed_json"),
    ("", "malformed_json"),
    (_msg(patient_id="null"), "missing_patient"),
    (_msg(patient_id="7"), "missing_patient"),
    (_msg(patient_id=None), "missing_patient"),
    (_msg(patient_id='"p1"'), "unknown_patient"),
    (_msg(patient_id='" P1"'), "unknown_patient"),
    (_msg(vital_type='"Heart_Rate"'), "unknown_vital"),
    (_msg(vital_type='"etco2"'), "unknown_vital"),
    (_msg(value='"80.5"'), "bad_value"),
    (_msg(value="NaN"), "bad_value"),
    (_msg(value="-Infinity"), "bad_value"),
    (_msg(value="1e308"), "bad_value"),
    (_msg(value="999999999.9"), None),
    (_msg(value="-5"), None),
    (_msg(value=None, reading="80.5"), "bad_value"),
    (_msg(timestamp='"2024-01-01"'), "bad_timestamp"),
    (_msg(timestamp='""'), "bad_timestamp"),
    (_msg(timestamp='"2024-02-30T00:00:00Z"'), "bad_timestamp"),
    (_msg(timestamp='"2024-01-01T00:00:00"'), "bad_timestamp"),
    (_msg(timestamp='"2024-01-01T00:00:00.1234567Z"'), "bad_timestamp"),
    (_msg(timestamp="1704067200"), "bad_timestamp"),
    (_msg(timestamp='"2024-01-01T00:00:00Z"', unit=None), None),
]


def test_each_message_gets_its_first_failing_reason(spark):
    rows = [(b"P1", text.encode(), "vitals.heart_rate", 0, i, dt.datetime(2024, 1, 1), 0) for i, (text, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, `partition` int, "
                                    "`offset` bigint, `timestamp` timestamp, timestampType int")
    patients = spark.createDataFrame([("P1",)], "patient_id string")
    got = {r.offset: r for r in decode.classify_messages(records, patients).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i].reason == reason, (CASES[i][0], got[i].reason)
    first = got[0]
    assert first.event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert (first.patient_id, first.vital_type, first.value, first.unit) == ("P1", "heart_rate", 80.5, "bpm")
    assert got[len(CASES) - 1].unit is None


def test_escalation_raises_a_new_critical_alert(spark):
    t = dt.datetime(2025, 6, 2, 0, 1)
    early = [("P1", "heart_rate", 135.0, t), ("P1", "spo2", 90.0, t)]
    later = early + [("P1", "blood_pressure_sys", 85.0, t), ("P1", "temperature", 39.5, t), ("P1", "resp_rate", 26.0, t)]
    schema = "patient_id string, vital_type string, value double, event_time timestamp"
    first = A.raise_alerts(W.window_scores(spark.createDataFrame(early, schema))).collect()
    second = A.raise_alerts(W.window_scores(spark.createDataFrame(later, schema))).collect()
    assert [a.severity for a in first] == ["WARNING"] and [a.severity for a in second] == ["CRITICAL"]
    assert first[0].ews_score_id == second[0].ews_score_id
    assert first[0].alert_id != second[0].alert_id
    assert second[0].message == "EWS score 14 (CRITICAL) for patient P1"


def test_clamp_passes_nulls_and_unknown_vitals(spark):
    df = spark.createDataFrame(
        [(1, "heart_rate", None), (2, "heart_rate", 250.0), (3, "Heart_Rate", 250.0), (4, "spo2", 96.25),
         (5, "temperature", 33.0)],
        "id long, vital_type string, value double",
    )
    out = {r.id: r for r in readings.clamp(df).collect()}
    assert out[1].clamped is None and out[1].changed is False
    assert (out[2].clamped, out[2].changed) == (200.0, True)
    assert (out[3].clamped, out[3].changed) == (250.0, False)
    assert out[4].clamped == 96.3
    assert (out[5].clamped, out[5].changed) == (34.0, True)
