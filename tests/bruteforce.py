"""Plain-Python versions of the reading queries, for checking the Spark operators on small tables.

They load whole tables into memory with pyarrow and loop over rows: deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

VITALS = ("heart_rate", "spo2", "blood_pressure_sys", "blood_pressure_dia", "temperature", "resp_rate")
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
EPOCH = dt.datetime(1970, 1, 1)


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def naive_utc(t: dt.datetime | None):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def classify(raw: str | None, ids: set[str]):
    """(reason or None, parsed fields) of one payload."""
    try:
        o = json.loads(raw)
    except Exception:
        return "malformed_json", None
    if not isinstance(o, dict):
        return "malformed_json", None
    pid = o.get("patient_id")
    if not isinstance(pid, str):
        return "missing_patient", None
    if pid not in ids:
        return "unknown_patient", None
    vt = o.get("vital_type")
    if not isinstance(vt, str) or vt not in VITALS:
        return "unknown_vital", None
    v = o.get("value")
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return "bad_value", None
    if not math.isfinite(float(v)) or abs(float(v)) >= 1e9:
        return "bad_value", None
    ts = o.get("timestamp")
    if not isinstance(ts, str) or not TS.match(ts):
        return "bad_timestamp", None
    try:
        t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return "bad_timestamp", None
    unit = o.get("unit")
    return None, {"patient_id": pid, "vital_type": vt, "value": float(v), "raw_value": v,
                  "unit": None if unit is None else (unit if isinstance(unit, str) else json.dumps(unit)),
                  "event_time": naive_utc(t)}


def accepted(base: str) -> list[dict]:
    ids = {p["patient_id"] for p in table(base, "patients") if p["patient_id"] is not None}
    out = []
    for m in table(base, "vital_messages"):
        raw = None if m["value"] is None else m["value"].decode("utf-8", "replace")
        reason, f = classify(raw, ids)
        if reason is None:
            out.append({**f, "topic": m["topic"], "partition": m["partition"], "offset": m["offset"],
                        "arrival_time": naive_utc(m["timestamp"])})
    return out


def window_start(t: dt.datetime) -> dt.datetime:
    us = (t - EPOCH) // dt.timedelta(microseconds=1)
    return EPOCH + dt.timedelta(microseconds=us - us % 300_000_000)


BANDS = {
    "heart_rate": ([(40, 3), (50, 1), (90, 0), (110, 1), (130, 2)], 3),
    "spo2": ([(91, 3), (93, 2), (95, 1)], 0),
    "blood_pressure_sys": ([(90, 3), (100, 2), (110, 1), (219, 0)], 3),
    "temperature": ([(35, 3), (36, 1), (38, 0), (39, 1)], 2),
    "resp_rate": ([(8, 3), (11, 1), (20, 0), (24, 2)], 3),
}


def points(vital: str, mean) -> int:
    if mean is None:
        return 0
    bounds, above = BANDS[vital]
    for b, p in bounds:
        if mean <= b:
            return p
    return above


def risk(score: int) -> str:
    return "CRITICAL" if score >= 12 else "HIGH" if score >= 7 else "MEDIUM" if score >= 5 else "LOW"


def window_scores(readings: list[dict]) -> dict:
    """{(patient, window start): row} with exact means and scores."""
    groups = defaultdict(lambda: defaultdict(list))
    for r in readings:
        groups[(r["patient_id"], window_start(r["event_time"]))][r["vital_type"]].append(r["value"])
    out = {}
    for (pid, ws), per in groups.items():
        exact = {v: (Fraction(sum(Decimal(repr(x)) for x in per[v])) / len(per[v]) if per.get(v) else None)
                 for v in VITALS}
        comps = {v: points(v, exact[v]) for v in BANDS}
        score = sum(comps.values())
        out[(pid, ws)] = {
            "means": {v: (float(exact[v]) if exact[v] is not None else None) for v in VITALS},
            "readings": sum(len(x) for x in per.values()),
            "components": comps, "missing": sum(1 for v in BANDS if exact[v] is None),
            "score": score, "risk": risk(score),
        }
    return out
