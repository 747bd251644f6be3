"""The monitoring tables that a stream maintains: scores, alerts, acknowledgements and silences."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir
from wardflow import session
from wardflow.functions import time as T
from wardflow.operators import presence, windows
from wardflow.plans import queries
from wardflow.sources import SCHEMAS, file_message_stream, stream_table
from wardflow.streaming import jobs
from wardflow.streaming.epochs import EpochTable, first, newest
from wardflow.streaming.escalation import EscalationWatch
from wardflow.streaming.monitoring import Monitor

CUT = dt.datetime(2025, 6, 5)
TEN = dt.timedelta(minutes=10)


def alert_ids(windows: dict) -> dict:
    return {(p, w, "CRITICAL" if r["score"] >= 12 else "WARNING") for (p, w), r in windows.items() if r["score"] >= 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_monitoring_equals_scoring_all_readings_so_far(spark, scale):
    base = data_dir(scale)
    readings = bf.accepted(base)
    before = alert_ids(bf.window_scores([r for r in readings if r["arrival_time"] < CUT]))
    final = bf.window_scores(readings)
    later = alert_ids(final) - before
    newest_window = {p: max(w for q, w in final if q == p) for p, _ in final}
    done, active = (Counter(p for p, _, _ in ids) for ids in (before, later))
    expected = []
    for p in bf.table(base, "patients"):
        pid = p["patient_id"]
        last = final.get((pid, newest_window.get(pid)))
        expected.append((pid, last and last["score"], last and last["risk"], newest_window.get(pid), active[pid], done[pid]))
    assert_same_rows(jobs.live_monitoring(spark, base).collect(), expected, scale)


def silences(readings: list[dict]) -> set:
    times = defaultdict(set)
    for r in readings:
        times[r["patient_id"]].add(r["event_time"])
    clock = max(max(t) for t in times.values())
    found = set()
    for pid, own in times.items():
        own = sorted(own)
        found |= {(pid, a, b) for a, b in zip(own, own[1:]) if b - a > TEN}
        if clock - own[-1] > TEN:
            found.add((pid, own[-1], None))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silent_monitors(spark, scale):
    base = data_dir(scale)
    readings = bf.accepted(base)
    windows = bf.window_scores(readings)
    expected = [(p, a, b, windows[(p, bf.window_start(a))]["score"], windows[(p, bf.window_start(a))]["risk"])
                for p, a, b in silences(readings)]
    assert_same_rows(jobs.stream_silent_monitors(spark, base).collect(), expected, scale)


def records(spark, rows: list[tuple]):
    # made-up broker records: (offset, patient, value, event time as minutes after midnight)
    text = '{"patient_id": "%s", "vital_type": "heart_rate", "value": %s, "unit": "bpm", "timestamp": "%s+00:00"}'
    start = dt.datetime(2025, 6, 2)
    data = [(p.encode(), (text % (p, v, (start + dt.timedelta(minutes=m)).isoformat())).encode(), "vitals.heart_rate",
             0, o, start, 0) for o, p, v, m in rows]
    return spark.createDataFrame(data, "key binary, value binary, topic string, `partition` int, `offset` bigint, "
                                       "`timestamp` timestamp, timestampType int")


def as_breath(pulse):
    return pulse.withColumn("value", F.replace(F.col("value").cast("string"), F.lit("heart_rate"), F.lit("resp_rate")).cast("binary"))


def test_restarts_late_readings_and_acknowledgement_of_one_alert(spark):
    patients = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "patient_id string")
    root = session.new_run_dir(spark, "monitor-test")
    # one alert needs 5 points, so values of a single vital never raise one; scores still show the means
    steps = [[(0, "P1", 30, 0), (1, "P2", 60, 0)], [(2, "P2", 60, 30)], [(3, "P1", 50, 31), (4, "P1", 70, 1)],
             [(5, "P2", 60, 15)]]
    raised = []
    for i, rows in enumerate(steps):
        records(spark, rows).coalesce(1).write.parquet(f"{root}/in/{i}")
        monitor = Monitor(spark, root, patients)
        monitor.run(file_message_stream(spark, f"{root}/in/*/*.parquet")).awaitTermination()
        raised.append(sorted(r.patient_id for r in monitor.silence_alerts.current().collect()))
    assert {(r.patient_id, r.window_start.minute): r.heart_rate for r in monitor.score_rows().collect()} == {
        ("P1", 0): 50.0, ("P1", 30): 50.0, ("P2", 0): 60.0, ("P2", 15): 60.0, ("P2", 30): 60.0}
    # a silence is announced once, with its own alert; the late reading at minute 15 split the one of P2
    assert raised[0] == [] and raised[1] == ["P1", "P2"]
    assert len(raised[-1]) == len({r.alert_id for r in monitor.silence_alerts.current().collect()})
    minutes = sorted((r.patient_id, r.silent_from.minute, r.resumed_at.minute) for r in monitor.silences().collect())
    assert minutes == [("P1", 1, 31), ("P2", 0, 15), ("P2", 15, 30)]


def test_windows_merge_only_with_earlier_batches_and_alert_once(spark, monkeypatch):
    merges, merge = [], windows.merge_sums
    monkeypatch.setattr(windows, "merge_sums", lambda parts, *keys: merges.append(keys) or merge(parts, *keys))
    monitor = Monitor(spark, session.new_run_dir(spark, "merge-test"), spark.createDataFrame([("P1",), ("P2",)], "patient_id string"))
    pulse = records(spark, [(0, "P1", 30, 0), (0, "P1", 30, 0), (1, "P9", 30, 0)])
    breath = as_breath(pulse)
    monitor.process(pulse, 0)
    assert merges == [] and monitor.alert_rows().count() == 0
    for _ in range(2):  # a repeated batch changes nothing
        monitor.process(breath, 1)
        assert [(r.patient_id, r.heart_rate, r.resp_rate, r.score) for r in monitor.score_rows().collect()] == [("P1", 30.0, 30.0, 6)]
        assert [(r.patient_id, r.message) for r in monitor.alert_rows().collect()] == [("P1", "EWS score 6 (MEDIUM) for patient P1")]
    monitor.process(pulse.limit(0), 2)
    assert monitor.score_rows().count() == monitor.alert_rows().count() == 1


def test_reads_of_the_risk_leave_the_means_in_the_files(spark):
    monitor = Monitor(spark, session.new_run_dir(spark, "columns-test"), spark.createDataFrame([("P1",), ("P2",)], "patient_id string"))
    assert [r.latest_score for r in monitor.patient_states().collect()] == [None, None] and monitor.silences().count() == 0
    start = records(spark, [(0, "P1", 30, 0)])
    monitor.process(start.union(as_breath(start)).union(records(spark, [(1, "P1", 60, 20)])), 0)
    monitor.process(records(spark, [(2, "P1", 120, 21)]), 1)  # revises the second window
    states, silent = monitor.patient_states(), monitor.silences()
    assert sorted((r.patient_id, r.latest_score, r.active_alerts) for r in states.collect()) == [("P1", 0, 1), ("P2", None, 0)]
    assert [(r.silent_from.minute, r.resumed_at.minute, r.last_score) for r in silent.collect()] == [(0, 20, 6)]
    for read in (states, silent):
        plan = spark._jvm.PythonSQLUtils.explainString(read._jdf.queryExecution(), "formatted")
        assert "features" not in plan and "heart_rate" not in plan


def test_acknowledging_one_alert_changes_the_dashboard_once(spark):
    base = data_dir("sf0.001")
    *_, monitor = jobs._monitored(spark, base, "one-alert", [])
    alerts = monitor.active_alerts().collect()
    assert {a.alert_id for a in alerts} == {a.alert_id for a in queries.raise_alerts(spark, base).collect()}
    before = monitor.summary().first()
    assert before.active_alerts == len(alerts) > 0
    for _ in range(2):
        row = monitor.acknowledge(alerts[0].alert_id, "station 1").collect()
        assert [(r.alert_id, r.acknowledged) for r in row] == [(alerts[0].alert_id, True)]
        assert monitor.summary().first().active_alerts == len(alerts) - 1
    assert monitor.acknowledge("no such alert").collect() == []
    assert monitor.requests().count() == 2
    patient = alerts[0].patient_id
    history = monitor.patient_scores(patient, limit=3).collect()
    assert [r.rank for r in history] == [1, 2, 3][:len(history)] and {r.patient_id for r in history} == {patient}
    assert [r.window_start for r in history] == sorted((r.window_start for r in history), reverse=True)


def test_epoch_table_survives_repeated_batches_and_compaction(spark):
    root = session.new_run_dir(spark, "epochs")
    sums = EpochTable(spark, f"{root}/sums", lambda log: log.groupBy("k").agg(F.sum("v").alias("v")), epoch=3)
    kept = EpochTable(spark, f"{root}/new", newest("k"), epoch=3)
    oldest = EpochTable(spark, f"{root}/old", first("k"), epoch=3)
    for batch in range(8):
        rows = spark.createDataFrame([("a", batch), (f"b{batch}", 1)], "k string, v long")
        for table in (sums, kept, oldest):
            table.write(rows, batch)
            if batch in (3, 4):  # a repeated batch counts once
                table.write(rows, batch)
            assert dict((table.before(batch) or rows.limit(0)).collect()).keys() == (
                {"a", *(f"b{i}" for i in range(batch))} if batch else set())
    for table, value in ((sums, 28), (kept, 7), (oldest, 0)):
        found = dict(table.current().collect())
        assert found == {"a": value, **{f"b{i}": 1 for i in range(8)}}


def test_presence_ranges_do_not_depend_on_batches(spark):
    times = [0, 5, 10, 21, 21, 40, 50, 61, 200]
    start = T.micros("2025-06-02T00:00:00Z")
    rows = spark.createDataFrame([("P", start + m * T.MICROS_PER_MINUTE) for m in times], "patient_id string, t long") \
        .select("patient_id", F.timestamp_micros("t").alias("event_time"))
    whole = presence.reading_ranges(rows)
    halves = [presence.reading_ranges(rows.where(F.minute("event_time") % 2 == i)) for i in (0, 1)]
    merged = presence.merge_ranges(halves[0].unionByName(halves[1]))
    assert_same_rows(merged.collect(), whole.collect())
    assert [(r.first.hour * 60 + r.first.minute, r.last.hour * 60 + r.last.minute) for r in whole.orderBy("first").collect()] \
        == [(0, 10), (21, 21), (40, 50), (61, 61), (200, 200)]


def test_a_request_read_late_withdraws_the_escalation(spark):
    root, start = session.new_run_dir(spark, "escalation-test"), dt.datetime(2025, 6, 2)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    alert = lambda i, created, acknowledged=False: (i, "P1", i, "T", "CRITICAL", "made up", acknowledged, at(created))
    # per trigger: alerts, then requests as (alert, minute)
    steps = [([alert(1, 0), alert(2, 0), alert(3, 0, None)], []), ([alert(4, 30)], [(9, 31)]), ([], [(1, 10), (2, 11), (2, 12)])]
    seen = []
    for i, (alerts, requests) in enumerate(steps):
        spark.createDataFrame(alerts, SCHEMAS["alerts"]).coalesce(1).write.parquet(f"{root}/alerts/{i}")
        spark.createDataFrame([(k, a, at(m), "x") for k, (a, m) in enumerate(requests)], SCHEMAS["alert_acks"]) \
            .coalesce(1).write.parquet(f"{root}/requests/{i}")
        watch = EscalationWatch(spark, root)
        watch.run(stream_table(spark, f"{root}/alerts/*/*.parquet", "alerts"),
                  stream_table(spark, f"{root}/requests/*/*.parquet", "alert_acks")).awaitTermination()
        seen.append(sorted((r.alert_id, r.answered_at and r.answered_at.minute) for r in watch.current().collect()))
    # request 1 was made exactly in time; alert 4 is not due yet
    assert seen == [[], [(1, None), (2, None)], [(2, 11)]]
