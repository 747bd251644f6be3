"""Known answers of the early-warning scoring: worked examples, band edges, nulls, precision."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import scoring as S
from wardflow.operators import windows as W

SCORED = ("heart_rate", "spo2", "blood_pressure_sys", "temperature", "resp_rate")


def score_rows(spark, rows):
    """Score wide rows of the five scored vitals (diastolic left null)."""
    df = spark.createDataFrame(
        rows, "patient_id string, heart_rate double, spo2 double, blood_pressure_sys double, "
              "temperature double, resp_rate double",
    ).withColumn("blood_pressure_dia", F.lit(None).cast("double")).withColumn(
        "window_start", F.lit(dt.datetime(2025, 6, 2)).cast("timestamp")
    )
    return {r.patient_id: r for r in W.score_windows(df).collect()}


def test_worked_examples(spark):
    out = score_rows(spark, [
        ("P001", 75.0, 97.0, 120.0, 37.0, 16.0),
        ("P002", 135.0, 90.0, 85.0, 39.5, 26.0),
        ("MAX", 131.0, 91.0, 90.0, 35.0, 25.0),
        ("ONE", 180.0, 97.0, 120.0, 37.0, 16.0),
        ("HR_ONLY", 135.0, None, None, None, None),
    ])
    assert (out["P001"].score, out["P001"].risk_level) == (0, "LOW")
    assert (out["P002"].score, out["P002"].risk_level) == (14, "CRITICAL")
    assert (out["MAX"].score, out["MAX"].risk_level) == (15, "CRITICAL")
    assert (out["ONE"].score, out["ONE"].risk_level) == (3, "LOW")
    assert (out["HR_ONLY"].score, out["HR_ONLY"].missing_vitals) == (3, 4)
    for r in out.values():
        assert r.score == r.hr_score + r.spo2_score + r.bp_score + r.temp_score + r.resp_score


def _band_cases():
    for bands in spec.SCORE_BANDS:
        for i, (bound, pts) in enumerate(bands.bounds):
            after = bands.bounds[i + 1][1] if i + 1 < len(bands.bounds) else bands.above
            yield bands.vital, bands.component, bound, pts, after


@pytest.mark.parametrize("vital,component,bound,points,after", list(_band_cases()))
def test_band_edges(spark, vital, component, bound, points, after):
    normal = {"heart_rate": 75.0, "spo2": 97.0, "blood_pressure_sys": 120.0, "temperature": 37.0, "resp_rate": 16.0}
    rows = []
    for tag, value in (("at", bound), ("above", bound + 0.01), ("null", None)):
        vals = dict(normal, **{vital: value})
        rows.append((tag, *[vals[v] for v in SCORED]))
    out = score_rows(spark, rows)
    assert getattr(out["at"], component) == points
    assert getattr(out["above"], component) == after
    assert getattr(out["null"], component) == 0
    assert out["null"].missing_vitals == 1


@pytest.mark.parametrize("score,level", [(0, "LOW"), (4, "LOW"), (5, "MEDIUM"), (6, "MEDIUM"),
                                         (7, "HIGH"), (11, "HIGH"), (12, "CRITICAL"), (15, "CRITICAL")])
def test_risk_levels(spark, score, level):
    got = spark.range(1).select(S.risk_level(F.lit(score)).alias("r")).first().r
    assert got == level


def _readings(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, vital_type string, value double, event_time timestamp")


def test_exact_mean_lands_on_band(spark):
    t = dt.datetime(2025, 6, 2, 0, 1)
    # float32 or naive double sums would put this mean just above 36.0 and score 0 points
    rows = [("P1", "temperature", v, t) for v in (35.9, 35.9, 36.2)]
    r = W.window_scores(_readings(spark, rows)).first()
    assert r.temperature == pytest.approx(36.0)
    assert r.temp_score == 1


def test_mean_before_band_and_window_edges(spark):
    rows = [
        ("P1", "heart_rate", 40.0, dt.datetime(2025, 6, 2, 0, 0, 0)),
        ("P1", "heart_rate", 120.0, dt.datetime(2025, 6, 2, 0, 4, 59, 999999)),
        ("P1", "heart_rate", 60.0, dt.datetime(2025, 6, 2, 0, 5, 0)),
    ]
    out = W.window_scores(_readings(spark, rows)).orderBy("window_start").collect()
    assert [r.window_start for r in out] == [dt.datetime(2025, 6, 2, 0, 0), dt.datetime(2025, 6, 2, 0, 5)]
    assert out[0].heart_rate == 80.0 and out[0].hr_score == 0
    assert out[0].score_id == "P1:1748822400"


def test_scores_do_not_depend_on_partitioning(spark):
    rows = [("P%d" % (i % 7), spec.VITALS[i % 6], 30.0 + (i * 37 % 1700) / 10.0,
             dt.datetime(2025, 6, 2) + dt.timedelta(seconds=i * 11)) for i in range(3000)]
    df = _readings(spark, rows)
    a = W.window_scores(df.repartition(1)).collect()
    b = W.window_scores(df.repartition(13, "value")).collect()
    assert sorted(a) == sorted(b)
