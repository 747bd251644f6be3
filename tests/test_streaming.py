"""Streaming jobs: stream equals batch, restart recovery, late data per output mode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from wardflow import session
from wardflow.operators import decode
from wardflow.plans import queries
from wardflow.sources import SCHEMAS, file_message_stream, read_table
from wardflow.streaming import ingest, jobs, scoring


def test_stream_scores_equal_batch_scores(spark):
    base = data_dir("sf0.01")
    streamed = jobs.stream_scoring(spark, base)
    batch = queries.window_scores(spark, base)
    assert_same_rows(streamed.collect(), batch.collect(), "stream vs batch")
    alerts = jobs.stream_alerts(spark, base)
    assert_same_rows(alerts.collect(), queries.raise_alerts(spark, base).collect(), "alerts")


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark):
    base = data_dir("sf0.01")
    restarted = jobs.stream_restart_recovery(spark, base)
    rows = restarted.collect()
    assert len({r.score_id for r in rows}) == len(rows)
    batch = {r.score_id: r for r in queries.window_scores(spark, base).collect()}
    differing = [r for r in rows if r.score_id not in batch or batch[r.score_id].score != r.score]
    # with one stop, only windows that lost late readings may differ
    assert len(differing) <= 0.01 * len(batch)


def test_append_mode_emits_closed_windows_once(spark):
    base = data_dir("sf0.001")
    appended = jobs.stream_scores_append(spark, base).collect()
    acc = decode.accepted_readings(read_table(spark, base, "vital_messages"), read_table(spark, base, "patients"))
    latest = acc.agg(F.max("event_time")).first()[0]
    cutoff = latest - dt.timedelta(minutes=1)
    expected = queries.window_scores(spark, base).where(F.col("window_end") <= F.lit(cutoff)).select(
        "patient_id", "window_start", "window_end", "missing_vitals", "score", "risk_level"
    )
    assert_same_rows(appended, expected.collect(), "append")


RECORD = ("key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp, "
          "timestampType int")
MSG = '{"patient_id": "P1", "vital_type": "heart_rate", "value": %s, "unit": "bpm", "timestamp": "%s"}'


def _land(spark, folder, batch, minute_second, value):
    # made-up broker record for the test: one reading of patient P1
    ts = f"2025-06-02T00:{minute_second}+00:00"
    row = (b"P1", (MSG % (value, ts)).encode(), "vitals.heart_rate", 0, batch, dt.datetime(2025, 6, 2, 1, batch), 0)
    spark.createDataFrame([row], RECORD).coalesce(1).write.parquet(f"{folder}/b{batch}")


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_late_readings_per_output_mode(spark, mode):
    patients = spark.createDataFrame([("P1",)], "patient_id string")
    root = session.new_run_dir(spark, f"late-{mode}")
    landing = f"{root}/landing"
    steps = [("01:00", 10), ("05:30", 1), ("00:10", 20), ("20:00", 1), ("21:00", 1), ("02:00", 90)]
    seen = []
    for i, (ms, v) in enumerate(steps):
        _land(spark, landing, i, ms, v)
        stream = file_message_stream(spark, f"{landing}/*/*.parquet")
        wm = None if mode == "complete" else "1 minute"
        scoring.run_scoring(stream, patients, f"{root}/out", mode, wm, quarantine=False)
        current = scoring.current_scores(spark, f"{root}/out").collect()
        seen.append({r.window_start.minute: r.heart_rate for r in current})
    final = seen[-1]
    if mode == "complete":
        assert final == {0: 40.0, 5: 1.0, 20: 1.0}
    elif mode == "update":
        assert final == {0: 15.0, 5: 1.0, 20: 1.0}
    else:
        assert final == {0: 15.0, 5: 1.0}


def test_ingest_jobs(spark):
    base = data_dir("sf0.001")
    history = jobs.message_ingest(spark, base)
    accepted = queries.decode_readings(spark, base)
    assert history.count() == accepted.count()
    ids = {f"{r.topic}:{r.partition}:{r.offset}" for r in accepted.collect()}
    assert {r.id for r in history.collect()} == ids
    landed = jobs.stream_ingest(spark, base)
    assert landed.count() == read_table(spark, base, "vital_messages").count()


def test_stream_dedup_keeps_the_earliest_copy(spark):
    from wardflow.operators import broker
    # the odd tables hold copies out of arrival order and days apart
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        streamed = set(jobs.stream_dedup(spark, base).collect())
        records = read_table(spark, base, "vital_messages")
        assert streamed == set(broker.first_copies(records).collect())
        assert len(streamed) == records.select("topic", "key", "value").distinct().count()


def test_latest_vitals_and_monitor(spark):
    base = data_dir("sf0.001")
    latest = jobs.stream_latest_vitals(spark, base).collect()
    acc = queries.decode_readings(spark, base).collect()
    best = {}
    for r in acc:
        k = (r.patient_id, r.vital_type)
        key = (r.event_time, r.arrival_time, r.partition, r.offset)
        if k not in best or key > best[k][0]:
            best[k] = (key, r.value)
    assert {(r.patient_id, r.vital_type): r.value for r in latest} == {k: v[1] for k, v in best.items()}
    monitor = jobs.stream_ingest_monitor(spark, base)
    assert monitor.agg(F.sum("messages")).first()[0] == read_table(spark, base, "vital_messages").count()


def test_streaming_plan_has_one_state_store_and_no_python(spark):
    base = data_dir("sf0.001")
    from wardflow.sources import table_path
    stream = file_message_stream(spark, table_path(base, "vital_messages"))
    scored = scoring.scored_stream(stream, read_table(spark, base, "patients"))
    plan = spark._jvm.PythonSQLUtils.explainString(scored._jdf.queryExecution(), "simple")
    assert plan.count("StateStoreSave") == 1
    assert "EvalPython" not in plan


def test_compaction_keeps_the_current_table(spark):
    base = data_dir("sf0.001")
    root = session.new_run_dir(spark, "compact")
    records = read_table(spark, base, "vital_messages")
    patients = read_table(spark, base, "patients")
    from wardflow.streaming import replay
    cuts = replay.arrival_cuts(records, 2)
    landing = f"{root}/landing"
    replay.land_slice(replay.arrival_slice(records, cuts, 0), landing, "a")
    scoring.run_scoring(file_message_stream(spark, f"{landing}/*/*.parquet"), patients, root)
    before = sorted(scoring.current_scores(spark, root).collect())
    upto = scoring.compact_scores(spark, root)
    assert upto >= 0
    assert sorted(scoring.current_scores(spark, root).collect()) == before
    replay.land_slice(replay.arrival_slice(records, cuts, 1), landing, "b")
    scoring.run_scoring(file_message_stream(spark, f"{landing}/*/*.parquet"), patients, root)
    after = scoring.current_scores(spark, root)
    assert after.count() == after.select("patient_id", "window_start").distinct().count()


def test_ingest_and_alerts_survive_a_restart(spark):
    from wardflow.streaming import replay
    base = data_dir("sf0.001")
    records = read_table(spark, base, "vital_messages")
    patients = read_table(spark, base, "patients")
    root = session.new_run_dir(spark, "restart-ingest")
    landing = f"{root}/landing"
    cuts = replay.arrival_cuts(records, 3)
    for i in range(len(cuts) + 1):
        replay.land_slice(replay.arrival_slice(records, cuts, i), landing, f"s{i}")
        stream = file_message_stream(spark, f"{landing}/*/*.parquet")
        ingest.ingest_messages(stream, patients, f"{root}/ingest")
        scoring.run_scoring(file_message_stream(spark, f"{landing}/*/*.parquet"), patients, f"{root}/scores")
    history = ingest.read_history(spark, f"{root}/ingest").collect()
    assert len(history) == len({r.id for r in history}) == queries.decode_readings(spark, base).count()
    alerts = scoring.alerts_table(spark, f"{root}/scores").collect()
    assert len(alerts) == len({a.alert_id for a in alerts})
    raised_now = {a.alert_id for a in queries.raise_alerts(spark, base).collect()}
    # alerts raised on early partial means stay; later triggers may only add
    assert len(raised_now - {a.alert_id for a in alerts}) <= 0.02 * max(1, len(raised_now))


def test_late_drop_report_covers_every_record(spark):
    base = data_dir("sf0.001")
    report = jobs.stream_late_drops(spark, base, triggers=3).collect()
    assert sum(r.input_rows for r in report) == read_table(spark, base, "vital_messages").count()
    assert len({r.batch_id for r in report}) == len(report)


def test_every_late_reading_is_counted(spark):
    patients = spark.createDataFrame([("P1",)], "patient_id string")
    root = session.new_run_dir(spark, "late-count")
    # 40 readings of one closed window, and 3 of a window that is still open
    steps = [["01:00"], ["30:00"], ["30:30"], ["02:00"] * 40 + ["31:00"] * 3]
    for i, times in enumerate(steps):
        rows = [(b"P1", (MSG % (60, f"2025-06-02T00:{t}+00:00")).encode(), "vitals.heart_rate", 0, 100 * i + k,
                 dt.datetime(2025, 6, 2, 1, i), 0) for k, t in enumerate(times)]
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{root}/in/b{i}")
        scoring.run_scoring(file_message_stream(spark, f"{root}/in/*/*.parquet"), patients, root, quarantine=False)
    assert [(r.input_rows, r.dropped_late) for r in scoring.batch_reports(spark, root).orderBy("batch_id").collect()] \
        == [(1, 0), (1, 0), (1, 0), (43, 40)]
    assert scoring.dropped_late(spark, root) == 40
    # what was not dropped is in the scores
    assert {r.window_start.minute: r.heart_rate for r in scoring.current_scores(spark, root).collect()} == {0: 60.0, 30: 60.0}


def test_late_data_per_mode_decodes_each_record_once(spark, tmp_path, monkeypatch):
    # made-up records of patient P1; the fourth is late for a window that the watermark has closed
    readings = [("01:00", 60), ("30:00", 60), ("30:30", 60), ("02:00", 200), ("31:00", 60)]
    rows = [(b"P1", (MSG % (v, f"2025-06-02T00:{t}+00:00")).encode(), "vitals.heart_rate", 0, i,
             dt.datetime(2025, 6, 2, 1, i), 0) for i, (t, v) in enumerate(readings)]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{tmp_path}/vital_messages.parquet")
    spark.createDataFrame([("P1", "A", 50, "f", "W", None)], SCHEMAS["patients"]).write.parquet(f"{tmp_path}/patients.parquet")
    parses, parse = [], decode.parse_messages
    monkeypatch.setattr(decode, "parse_messages", lambda records: parses.append(1) or parse(records))
    found = {r[0]: tuple(r)[1:] for r in jobs.stream_late_data(spark, str(tmp_path), triggers=5).collect()}
    # micro-batches with input, dropped readings, emitted rows, windows, windows unlike the batch result
    assert found == {"update": (4, 1, 4, 2, 1), "append": (4, 1, 1, 1, 2), "complete": (4, 0, 7, 2, 0)}
    assert len(parses) == 5  # once a slice, for all modes and the batch result
