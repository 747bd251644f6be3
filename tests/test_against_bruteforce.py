"""Reading queries compared with plain-Python versions over whole small tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir
from wardflow import spec
from wardflow.functions import messages as M
from wardflow.plans import jobs, queries as q

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    base = data_dir(request.param)
    readings = bf.accepted(base)
    return base, readings, bf.window_scores(readings)


def test_decode_readings(spark, case):
    base, readings, _ = case
    expected = [(r["topic"], r["partition"], r["offset"], r["patient_id"], r["vital_type"], r["value"],
                 r["unit"], r["event_time"], r["arrival_time"]) for r in readings]
    assert_same_rows(q.decode_readings(spark, base).collect(), expected, "decode_readings")


def test_rejects_cover_the_rest_with_first_reason(spark, case):
    base, readings, _ = case
    ids = {p["patient_id"] for p in bf.table(base, "patients") if p["patient_id"] is not None}
    expected = []
    for m in bf.table(base, "vital_messages"):
        raw = m["value"].decode("utf-8", "replace") if m["value"] is not None else None
        reason, _ = bf.classify(raw, ids)
        if reason:
            expected.append((m["topic"], m["partition"], m["offset"], reason, raw))
    got = q.message_rejects(spark, base).collect()
    assert_same_rows(got, expected, "message_rejects")
    total = len(bf.table(base, "vital_messages"))
    assert len(got) + len(readings) == total


def test_window_scores(spark, case):
    base, _, windows = case
    expected = []
    for (pid, ws), w in windows.items():
        m = w["means"]
        c = w["components"]
        expected.append((
            f"{pid}:{int((ws - bf.EPOCH).total_seconds())}", pid, ws, ws + dt.timedelta(minutes=5),
            *[m[v] for v in bf.VITALS],
            c["heart_rate"], c["spo2"], c["blood_pressure_sys"], c["temperature"], c["resp_rate"],
            w["missing"], w["score"], w["risk"],
        ))
    assert_same_rows(q.window_scores(spark, base).collect(), expected, "window_scores")


def test_window_means_pivot_to_vitals(spark, case):
    base, readings, windows = case
    means = q.window_means(spark, base).collect()
    counts = Counter((r["patient_id"], bf.window_start(r["event_time"]), r["vital_type"]) for r in readings)
    assert {(r.patient_id, r.window_start, r.vital_type): r.readings for r in means} == dict(counts)
    vitals = q.window_vitals(spark, base).collect()
    assert len(vitals) == len(windows)
    for r in vitals:
        w = windows[(r.patient_id, r.window_start)]
        assert r.readings == w["readings"]


def test_score_features_round_trip(spark, case):
    base, _, windows = case
    by_id = {f"{pid}:{int((ws - bf.EPOCH).total_seconds())}": w for (pid, ws), w in windows.items()}
    keys = {"heart_rate": "heart_rate", "spo2": "spo2", "blood_pressure_sys": "bp_sys",
            "blood_pressure_dia": "bp_dia", "temperature": "temperature", "resp_rate": "resp_rate"}
    rows = q.score_features(spark, base).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        f = json.loads(r.features)
        assert sorted(f) == sorted(keys.values())
        for v, k in keys.items():
            exp = by_id[r.score_id]["means"][v]
            if exp is None:
                assert f[k] is None
            else:
                assert abs(f[k] - exp) <= 1e-9 * max(1.0, abs(exp))


def test_raise_alerts(spark, case):
    base, _, windows = case
    expected = []
    for (pid, ws), w in windows.items():
        if w["score"] >= 5:
            sid = f"{pid}:{int((ws - bf.EPOCH).total_seconds())}"
            sev = "CRITICAL" if w["score"] >= 12 else "WARNING"
            expected.append((f"{sid}:{sev}", sid, pid, "THRESHOLD_BREACH", sev,
                             f"EWS score {w['score']} ({w['risk']}) for patient {pid}", False,
                             ws + dt.timedelta(minutes=5)))
    assert_same_rows(q.raise_alerts(spark, base).collect(), expected, "raise_alerts")


def test_window_completeness(spark, case):
    base, readings, _ = case
    per = defaultdict(Counter)
    for r in readings:
        per[(r["patient_id"], bf.window_start(r["event_time"]))][r["vital_type"]] += 1
    scored = ("heart_rate", "spo2", "blood_pressure_sys", "temperature", "resp_rate")
    expected = [(pid, ws, sum(c.values()), len(c), sum(1 for v in scored if v not in c), dict(c))
                for (pid, ws), c in per.items()]
    assert_same_rows(q.window_completeness(spark, base).collect(), expected, "window_completeness")


def test_range_and_unit_checks(spark, case):
    base, readings, _ = case
    ranges = {"heart_rate": (30, 200), "spo2": (70, 100), "blood_pressure_sys": (60, 250),
              "blood_pressure_dia": (40, 150), "temperature": (34, 42), "resp_rate": (5, 45)}
    units = {"heart_rate": "bpm", "spo2": "%", "blood_pressure_sys": "mmHg",
             "blood_pressure_dia": "mmHg", "temperature": "°C", "resp_rate": "breaths/min"}
    exp_range = []
    for v, (lo, hi) in ranges.items():
        vals = [r["value"] for r in readings if r["vital_type"] == v]
        exp_range.append((v, len(vals), sum(x < lo for x in vals), sum(x > hi for x in vals)))
    assert_same_rows(q.range_violations(spark, base).collect(), exp_range, "range_violations")
    exp_unit = [(r["topic"], r["partition"], r["offset"], r["vital_type"], r["unit"], units[r["vital_type"]])
                for r in readings if r["unit"] != units[r["vital_type"]]]
    assert_same_rows(q.unit_mismatch(spark, base).collect(), exp_unit, "unit_mismatch")


def test_late_arrivals(spark, case):
    base, readings, _ = case
    order = sorted(readings, key=lambda r: (r["arrival_time"], r["topic"], r["partition"], r["offset"]))
    expected, prior = [], None
    for r in order:
        if prior is not None and r["event_time"] < prior - dt.timedelta(minutes=1):
            expected.append((r["topic"], r["partition"], r["offset"], r["patient_id"], r["event_time"],
                             r["arrival_time"], (prior - r["event_time"]).total_seconds()))
        prior = r["event_time"] if prior is None else max(prior, r["event_time"])
    assert_same_rows(q.late_arrivals(spark, base).collect(), expected, "late_arrivals")


def test_reading_gaps(spark, case):
    base, readings, _ = case
    per = defaultdict(list)
    for r in readings:
        per[(r["patient_id"], r["vital_type"])].append(r["event_time"])
    expected = []
    for (pid, vt), ts in per.items():
        ts.sort()
        best, start = 0.0, None
        for a, b in zip(ts, ts[1:]):
            g = (b - a).total_seconds()
            if start is None or g > best:
                best, start = g, a
        expected.append((pid, vt, len(ts), best, start))
    assert_same_rows(q.reading_gaps(spark, base).collect(), expected, "reading_gaps")


def test_ward_figures_from_readings(spark, case):
    base, readings, _ = case
    wards = {p["patient_id"]: p["ward"] for p in bf.table(base, "patients")}
    hourly, active = defaultdict(list), defaultdict(set)
    for r in readings:
        h = r["event_time"].replace(minute=0, second=0, microsecond=0)
        hourly[(wards[r["patient_id"]], h, r["vital_type"])].append(r["value"])
        active[(wards[r["patient_id"]], h)].add(r["patient_id"])
    from decimal import Decimal
    exp_hourly = [(w, h, v, len(x), float(sum(Decimal(repr(y)) for y in x) / len(x))) for (w, h, v), x in hourly.items()]
    assert_same_rows(q.ward_vital_hourly(spark, base).collect(), exp_hourly, "ward_vital_hourly")
    exp_active = [(w, h, len(s)) for (w, h), s in active.items()]
    assert_same_rows(q.active_patients_approx(spark, base).collect(), exp_active, "active_patients_approx")


def _rank_ok(values: list[float], got: float, prob: float) -> bool:
    values = sorted(values)
    n = len(values)
    exact = values[max(1, -(-int(prob * n * 1_000_000) // 1_000_000)) - 1]
    if abs(got - exact) <= 0.02 * abs(exact):
        return True
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - prob * n) <= 0.01 * n for r in ranks)


def test_approximate_quantiles(spark, case):
    base, readings, _ = case
    per = defaultdict(list)
    for r in readings:
        per[r["vital_type"]].append(r["value"])
    rows = q.vital_quantiles_approx(spark, base).collect()
    assert {r.vital_type for r in rows} == set(per)
    for r in rows:
        assert r.readings == len(per[r.vital_type])
        for col, prob in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(per[r.vital_type], getattr(r, col), prob), (r.vital_type, col)
    lags = defaultdict(list)
    for r in readings:
        lags[r["topic"]].append((r["arrival_time"] - r["event_time"]).total_seconds())
    for r in q.ingest_lag_quantiles(spark, base).collect():
        assert r.readings == len(lags[r.topic])
        assert abs(r.max_seconds - max(lags[r.topic])) < 1e-6
        assert _rank_ok(lags[r.topic], r.p50_seconds, 0.5)
        assert _rank_ok(lags[r.topic], r.p99_seconds, 0.99)


def test_encode_then_decode_round_trip(spark):
    base = data_dir("sf0.01")
    history = {r["id"]: r for r in bf.table(base, "vital_signs")}
    rows = q.encode_readings(spark, base).collect()
    assert len(rows) == sum(1 for r in history.values() if r["vital_type"] in bf.VITALS)
    for r in rows:
        h = history[r.id]
        msg = json.loads(r.value_text)
        assert set(msg) == {"patient_id", "vital_type", "value", "unit", "timestamp"}
        assert r.topic == "vitals." + h["vital_type"] and r.key_text == h["patient_id"]
        assert msg["value"] == h["value"] and msg["unit"] == h["unit"]
        assert dt.datetime.fromisoformat(msg["timestamp"]) == h["recorded_at"]
        assert msg["timestamp"].endswith("+00:00") and len(msg["timestamp"]) == 32


def _payload(m):
    raw = m["value"].decode("utf-8", "replace") if m["value"] is not None else None
    try:
        return json.loads(raw)
    except Exception:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_topic_mismatch(spark, scale):
    base = data_dir(scale)
    expected = []
    for m in bf.table(base, "vital_messages"):
        o = _payload(m)
        if isinstance(o, dict) and isinstance(o.get("vital_type"), str) and m["topic"] != "vitals." + o["vital_type"]:
            expected.append((m["topic"], m["partition"], m["offset"], o["vital_type"]))
    assert_same_rows(q.topic_mismatch(spark, base).collect(), expected, "topic_mismatch")


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_monitor(spark, scale):
    from wardflow.streaming import jobs as stream_jobs
    base = data_dir(scale)
    ids = {p["patient_id"] for p in bf.table(base, "patients") if p["patient_id"] is not None}
    groups = defaultdict(lambda: [0, 0, set()])
    for m in bf.table(base, "vital_messages"):
        t = bf.naive_utc(m["timestamp"]).replace(second=0, microsecond=0)
        g = groups[(m["topic"], t)]
        g[0] += 1
        raw = m["value"].decode("utf-8", "replace") if m["value"] is not None else None
        reason, f = bf.classify(raw, ids)
        if reason:
            g[1] += 1
        else:
            g[2].add(f["patient_id"])
    expected = [(topic, t, n, r, len(p)) for (topic, t), (n, r, p) in groups.items()]
    assert_same_rows(stream_jobs.stream_ingest_monitor(spark, base).collect(), expected, "monitor")


def test_missed_alerts(spark, case):
    base, _, windows = case
    expected = []
    for (pid, ws), w in windows.items():
        if not w["missing"] or w["score"] >= 5:
            continue
        carried = {}
        for v in bf.BANDS:
            if w["means"][v] is None:
                earlier = [(t, x["means"][v]) for (p, t), x in windows.items()
                           if p == pid and dt.timedelta(0) < ws - t <= dt.timedelta(minutes=30) and x["means"][v] is not None]
                if earlier:
                    carried[v] = bf.points(v, max(earlier)[1])
        if w["score"] + sum(carried.values()) >= 5:
            expected.append((pid, ws, w["score"], w["score"] + sum(carried.values()), carried))
    assert_same_rows(q.missed_alerts(spark, base).collect(), expected)


def test_learned_baselines(spark, case):
    base = case[0]
    ages = {p["patient_id"]: p["age"] for p in bf.table(base, "patients") if p["age"] is not None and 0 < p["age"] < 120}
    windows = [r for r in jobs.batch_scoring(spark, base).collect() if r.risk_level == "LOW" and r.patient_id in ages]
    found = {r.vital_type: r for r in jobs.fit_baselines(spark, base).collect()}
    assert set(found) == set(bf.VITALS)
    for v, r in found.items():
        low, high = spec.RANGES[v]
        points = [(ages[w.patient_id] / 60, w[v], w.patient_id) for w in windows if w[v] is not None and low <= w[v] <= high]
        assert (r.windows, r.patients) == (len(points), len({p for _, _, p in points}))
        if not points:
            assert (r.intercept, r.slope, r["std"]) == (None, None, None)
            continue
        a, y = (np.array(c) for c in list(zip(*points))[:2])
        slope, intercept = np.polyfit(a, y, 1) if len(set(a)) > 1 else (0.0, y.mean())
        assert np.allclose((r.slope, r.intercept, r["std"]), (slope, intercept, np.sqrt(np.mean((y - intercept - slope * a) ** 2))), atol=1e-6)


def test_only_one_whole_object_is_a_message(spark):
    good = '{"patient_id": "P1", "list": [1, {}], "value": 1}'
    bad = [good + tail for tail in (",{}]", ",{}] x", " {}", "]", ",", "}", ',"b":1')] + ["[]", "1", "", "null", "{"]
    rows = spark.createDataFrame([(t,) for t in [good, f" {good}\n", "{}", *bad]], "t string")
    parsed = [r[0] for r in rows.select(M.parse_payload(F.col("t")).isNotNull()).collect()]
    assert parsed == [True] * 3 + [False] * len(bad)
