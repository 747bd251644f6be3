"""Imports from and exports to integer-keyed tables, and the day-by-day quality log."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir
from wardflow import session
from wardflow.plans import jobs, migration
from wardflow.sources import read_table


def test_second_import_changes_nothing_and_keeps_acknowledgements(spark):
    base, out = data_dir("sf0.01"), session.new_run_dir(spark, "import-test")
    once = jobs.legacy_import(spark, base, out).collect()
    tables = ("scores", "alerts", "alerts_rejected")
    before = [spark.read.parquet(f"{out}/{t}").collect() for t in tables]
    # staff acknowledge an alert in the new table between the imports
    state = spark.read.parquet(f"{out}/alerts").cache()
    open_id = state.where(~F.col("acknowledged")).agg(F.min("alert_id")).first()[0]
    changed = state.withColumn("acknowledged", F.col("acknowledged") | (F.col("alert_id") == open_id))
    assert changed.count() == len(once)
    changed.write.mode("overwrite").partitionBy("date").parquet(f"{out}/edited")
    tables_of = [read_table(spark, base, n) for n in ("ews_scores", "alerts", "alert_acks")]
    assert_same_rows(jobs.legacy_import(spark, base, out).collect(), once)
    for table, rows in zip(tables, before):
        assert_same_rows(spark.read.parquet(f"{out}/{table}").collect(), rows, table)
    spark.read.parquet(f"{out}/edited").write.partitionBy("date").parquet(f"{out}2/alerts")
    again = {r.alert_id: r.acknowledged for r in migration.import_alerts(*tables_of, f"{out}2").collect()}
    assert again == {r.alert_id: r.acknowledged or r.alert_id == open_id for r in once}
    linked = sum(r.merged for r in once)
    assert linked + len(before[2]) == tables_of[1].count() and len(before[2]) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_relational_export_keeps_its_keys(spark, scale):
    base, cut = data_dir(scale), dt.datetime(2025, 6, 5)
    readings = bf.accepted(base)
    expected = {}
    for part in ([r for r in readings if r["arrival_time"] < cut], readings):
        for (pid, ws), w in bf.window_scores(part).items():
            if w["score"] >= 5:
                severity = "CRITICAL" if w["score"] >= 12 else "WARNING"
                key = f"{pid}:{int((ws - bf.EPOCH).total_seconds())}:{severity}"
                expected.setdefault(key, (pid, severity, f"EWS score {w['score']} ({w['risk']}) for patient {pid}",
                                          ws + dt.timedelta(minutes=5), part is not readings))
    rows = jobs.relational_export(spark, base).collect()
    assert {r.alert_id: (r.patient_id, r.severity, r.message, r.created_at, r.first_id is not None) for r in rows} == expected
    assert len({r.id for r in rows}) == len(rows) == len(expected) and all(0 < r.id < 2 ** 31 for r in rows)
    assert all(r.first_id in (None, r.id) for r in rows)
    windows = {(r.alert_id.rsplit(":", 1)[0], r.ews_score_id) for r in rows}
    assert len(windows) == len({a for a, _ in windows}) == len({b for _, b in windows})


def test_exporting_again_changes_nothing(spark):
    base, out = data_dir("sf0.001"), session.new_run_dir(spark, "export-test")
    jobs.relational_export(spark, base, out)
    export = migration.RelationalExport(spark, out)
    before = export.alerts().collect()
    scores = jobs.W.window_scores(jobs.decode.accepted_readings(
        read_table(spark, base, "vital_messages"), read_table(spark, base, "patients")))
    export.export(scores, jobs.A.raise_alerts(scores))
    assert_same_rows(export.alerts().collect(), before)
    stored = spark.read.parquet(f"{out}/ews_scores")
    assert stored.count() == stored.select("id").distinct().count() == scores.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_history(spark, scale):
    base = data_dir(scale)
    ids = {p["patient_id"] for p in bf.table(base, "patients")} - {None}
    found = defaultdict(Counter)

    def add(check, at, reason):
        if at is not None:
            found[(check, bf.naive_utc(at).date())][reason] += 1

    for m in bf.table(base, "vital_messages"):
        add("messages_rejected", m["timestamp"], bf.classify(m["value"] and m["value"].decode("utf-8", "replace"), ids)[0])
    for r in bf.table(base, "vital_signs"):
        bad = r["value"] is None or r["value"] != r["value"] or abs(r["value"]) == float("inf")
        add("readings_invalid", r["recorded_at"], "unknown_patient" if r["patient_id"] not in ids else
            "unknown_vital" if r["vital_type"] not in bf.VITALS else "bad_value" if bad else None)
    audited = {r.id: r.reason for r in jobs.S.score_audit(read_table(spark, base, "ews_scores")).collect()}
    scores = bf.table(base, "ews_scores")
    for s in scores:
        add("scores_inconsistent", s["window_start"], audited.get(s["id"]))
    score_ids = {s["id"] for s in scores}
    for a in bf.table(base, "alerts"):
        add("alerts_unlinked", a["created_at"], "unknown_patient" if a["patient_id"] not in ids else
            "no_score" if a["ews_score_id"] is None else None if a["ews_score_id"] in score_ids else "unknown_score")
    expected = []
    for (check, day), reasons in found.items():
        faults = {k: n for k, n in reasons.items() if k}
        bad = sum(faults.values())
        expected.append((check, day, "FAIL" if bad else "PASS", sum(reasons.values()), bad, faults))
    assert_same_rows(jobs.quality_history(spark, base).collect(), expected)


def test_rerunning_a_date_replaces_its_rows_only(spark):
    base, out = data_dir("sf0.001"), session.new_run_dir(spark, "quality-test")
    whole = jobs.quality_history(spark, base, out).collect()
    log = f"{out}/data_quality_log"
    written = {(r.check_name, r.run_date): r.created_at for r in spark.read.parquet(log).collect()}
    assert_same_rows(jobs.quality_history(spark, base, out, dates=["2025-06-03"]).collect(), whole)
    again = {(r.check_name, r.run_date): r.created_at for r in spark.read.parquet(log).collect()}
    assert {day for (_, day), at in again.items() if at != written[(_, day)]} == {dt.date(2025, 6, 3)}
