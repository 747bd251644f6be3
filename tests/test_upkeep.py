"""Keeping the stored history small, and repairing messages for a replay."""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir
from wardflow import session
from wardflow.operators import repair
from wardflow.plans import jobs, retention


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_retention_equals_one_step_and_repeats_change_nothing(spark, scale):
    base, table = data_dir(scale), "vital_signs"
    once, daily = (session.new_run_dir(spark, f"retention-{k}") for k in ("once", "daily"))
    whole = jobs.load_readings(spark, base, f"{once}-full")
    expected = retention.trends(retention.read_history(spark, f"{once}-full/{table}")).drop("summarised").collect()
    trends = jobs.history_retention(spark, base, once).collect()
    assert_same_rows([r[:-1] for r in trends], expected, "figures of the full history")
    for cutoff in ("2025-06-03T00:00:00Z", "2025-06-04T10:30:00Z", "2025-06-05T00:00:00Z", "2025-06-06T00:00:00Z"):
        assert_same_rows([r[:-1] for r in jobs.history_retention(spark, base, daily, cutoff).collect()], expected, cutoff)
    stored = retention.read_history(spark, f"{once}/{table}").collect()
    assert_same_rows(retention.read_history(spark, f"{daily}/{table}").collect(), stored, "day by day")
    assert_same_rows(jobs.history_retention(spark, base, once).collect(), trends, "again")
    assert_same_rows(retention.read_history(spark, f"{once}/{table}").collect(), stored, "again")
    kept = whole.where((F.col("recorded_at") >= "2025-06-06") | F.col("recorded_at").isNull()).count()
    assert sum(r.summary is None for r in stored) == kept


def repaired(raw: str | None, ids: set[str]) -> tuple[str | None, bool]:
    """A payload after repairs, and whether its temperature was converted."""
    try:
        o = json.loads(raw)
    except (TypeError, ValueError):
        return raw, False
    if not isinstance(o, dict):
        return raw, False
    if isinstance(o.get("patient_id"), str) and o["patient_id"] not in ids:
        o["patient_id"] = re.sub("[a-z]+", lambda m: m[0].upper(), o["patient_id"].strip(" "))
    if isinstance(o.get("vital_type"), str):
        o["vital_type"] = re.sub("[A-Z]+", lambda m: m[0].lower(), o["vital_type"].strip(" "))
    for name, other in (("value", "reading"), ("unit", "units")):
        if name not in o and other in o:
            o[name] = o[other]
    value = o.get("value")
    if isinstance(value, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
        value = o["value"] = float(value)
    number = isinstance(value, (int, float)) and not isinstance(value, bool) and abs(value) < 1e10
    converted = o.get("vital_type") == "temperature" and o.get("unit") == "°F" and number
    if converted:
        tenths = (Fraction(Decimal(repr(value))) - 32) * 50 / 9
        rounded = (Decimal(tenths.numerator) / Decimal(tenths.denominator)).quantize(Decimal(1), ROUND_HALF_UP)
        o |= {"value": float(rounded / 10), "unit": "°C"}
    return json.dumps(o), converted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_replay(spark, scale):
    base, out = data_dir(scale), session.new_run_dir(spark, "repair-test")
    ids = {p["patient_id"] for p in bf.table(base, "patients")} - {None}
    after, counts, rejected = [], Counter(), Counter()
    for m in bf.table(base, "vital_messages"):
        raw = m["value"] and m["value"].decode("utf-8", "replace")
        text, converted = repaired(raw, ids)
        reason, reading = bf.classify(text, ids)
        if reason:
            rejected[reason] += 1
            continue
        after.append(reading)
        if converted or bf.classify(raw, ids)[0]:
            counts[reading["patient_id"], bf.window_start(reading["event_time"])] += 1
    old, new = bf.window_scores(bf.accepted(base)), bf.window_scores(after)
    expected = [(*key, n, old[key]["score"] if key in old else None, new[key]["score"]) for key, n in counts.items()]
    assert_same_rows(jobs.repair_replay(spark, base, out).collect(), expected)
    assert expected

    assert {(r.patient_id, r.window_start, r.score) for r in spark.read.parquet(f"{out}/current_scores").collect()} == {
        (*key, row["score"]) for key, row in new.items()}
    raised = {(r.patient_id, r.created_at) for r in spark.read.parquet(f"{out}/alerts").collect()}
    assert len(raised) == sum(score >= 5 and (before is None or before < 5) for *_, before, score in expected)
    quarantine = Counter(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert set(quarantine) == set(rejected)
    assert scale == "odd" or quarantine == rejected


def test_single_repairs_and_repairing_twice(spark):
    at = "2025-06-02T10:00:00Z"
    base = {"patient_id": "P001", "vital_type": "temperature", "value": 37.0, "unit": "°C", "timestamp": at}
    # payloads made up for the test, with the value and unit expected after repair (None: rejected)
    cases = [
        (base, 37.0, "°C", False), (base | {"patient_id": " p001 "}, 37.0, "°C", True),
        (base | {"vital_type": " Temperature"}, 37.0, "°C", True), (base | {"value": "37.5"}, 37.5, "°C", True),
        (base | {"value": "037"}, None, None, False), (base | {"value": " 37"}, None, None, False),
        (base | {"value": 98.6, "unit": "°F"}, 37.0, "°C", True), (base | {"value": 31.91, "unit": "°F"}, -0.1, "°C", True),
        (base | {"value": None, "reading": 36.0}, None, None, False), (base | {"unit": None, "units": "°F"}, 37.0, None, False),
        ({k: v for k, v in base.items() if k not in ("value", "unit")} | {"reading": "98.6", "units": "°F"}, 37.0, "°C", True),
        (base | {"patient_id": "p002"}, None, None, False), (base | {"patient_id": "x1"}, 37.0, "°C", False),
    ]
    patients = spark.createDataFrame([("P001",), ("x1",), (None,)], "patient_id string")

    def judged(payloads):
        rows = [(bytearray(json.dumps(p).encode()), "t", 0, i, None) for i, p in enumerate(payloads)]
        records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
        return sorted(repair.repaired_messages(records, patients).collect(), key=lambda r: r.offset)

    once = judged([c[0] for c in cases])
    assert [(None, None, False) if r.reason else (r.value, r.unit, r.repaired) for r in once] == [c[1:] for c in cases]
    good = [r for r in once if r.reason is None]
    twice = judged([{"patient_id": r.patient_id, "vital_type": r.vital_type, "value": r.value, "unit": r.unit, "timestamp": at}
                    for r in good])
    assert [(r.patient_id, r.value, r.unit, r.repaired) for r in twice] == [(r.patient_id, r.value, r.unit, False) for r in good]


def test_a_record_is_quarantined_once_whatever_its_reason(spark):
    out = session.new_run_dir(spark, "quarantine-test")
    for reason in ("unknown_patient", "bad_value"):
        rows = spark.createDataFrame([("t", 0, 1, reason, "{}")], "topic string, partition int, offset long, reason string, raw string")
        jobs._append_new(rows, out, ["topic", "partition", "offset"], "reason", moves=True)
    assert [r.reason for r in spark.read.parquet(out).collect()] == ["unknown_patient"]
