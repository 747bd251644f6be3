"""Jobs that write tables: quarantine, timeline, quality log, relational alert export."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardflow import session
from wardflow.operators import patients as P
from wardflow.plans import jobs, queries
from wardflow.streaming import jobs as stream_jobs
from wardflow.streaming import scoring


def test_quarantine_table_holds_every_reject(spark):
    base = data_dir("sf0.001")
    written = jobs.message_rejects(spark, base)
    assert sorted(written.collect()) == sorted(queries.message_rejects(spark, base).collect())


def test_stored_timeline_is_sorted_for_serving(spark):
    base = data_dir("sf0.001")
    stored = jobs.patient_vitals_timeline(spark, base)
    rows = stored.collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in queries.patient_vitals_timeline(spark, base).collect())
    per = {}
    for r in rows:
        per.setdefault(r.patient_id, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in per.values())


def test_quality_log_agrees_with_the_checks(spark):
    base = data_dir("odd")
    log = {r.check_name: r for r in jobs.quality_log(spark, base).collect()}
    assert len(log) == 10
    rejected = queries.message_rejects(spark, base).count()
    assert log["messages_rejected"].violations == rejected
    assert (log["messages_rejected"].status == "PASS") == (rejected == 0)
    orphans = queries.orphan_rows(spark, base)
    for check, relation in (("vital_signs_orphan_patient", "vital_signs.patient_id"),
                            ("alerts_orphan_score", "alerts.ews_score_id")):
        assert log[check].violations == orphans.where(F.col("relation") == relation).count()
    assert log["ews_scores_score_mismatch"].violations == queries.score_audit(spark, base).count()


def test_alert_export_over_jdbc(spark):
    base = data_dir("sf0.001")
    alerts = stream_jobs.stream_alerts(spark, base)
    url = "jdbc:derby:memory:wardflow_alerts;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    exported = stream_jobs.export_alerts(alerts, url, "ALERTS", props)
    stream_jobs.export_alerts(alerts, url, "ALERTS", props)
    back = spark.read.jdbc(url, "ALERTS", properties=props)
    assert back.count() == exported.count() == alerts.count()
    assert {c.lower() for c in back.columns} == {
        "id", "patient_id", "ews_score_id", "alert_type", "severity", "message", "acknowledged", "created_at"
    }


def test_scoring_stream_records_dropped_late(spark):
    base = data_dir("sf0.001")
    root = session.new_run_dir(spark, "progress")
    from wardflow.sources import file_message_stream, read_table, table_path
    scoring.run_scoring(file_message_stream(spark, table_path(base, "vital_messages")),
                        read_table(spark, base, "patients"), root)
    assert scoring.dropped_late(spark, root) == 0
    assert spark.read.parquet(f"{root}/progress").count() >= 1


def test_patient_key_and_defaults(spark):
    df = spark.createDataFrame([(0,), (6,), (999,), (1563,)], "i int")
    assert [r.k for r in df.select(P.patient_key(F.col("i")).alias("k")).collect()] == ["P001", "P007", "P1000", "P1564"]
    filled = P.with_defaults(spark.createDataFrame([(1, None)], "id int, acknowledged boolean"),
                             {"acknowledged": F.lit(False), "alert_type": F.lit("THRESHOLD_BREACH")})
    assert filled.first().asDict() == {"id": 1, "acknowledged": False, "alert_type": "THRESHOLD_BREACH"}


def test_table_read_over_jdbc_keeps_declared_schema(spark):
    from wardflow.sources import read_table
    from wardflow.sources.tables import read_jdbc_table
    base = data_dir("sf0.001")
    url = "jdbc:derby:memory:wardflow_tables;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    scores = read_table(spark, base, "ews_scores")
    scores.write.mode("overwrite").jdbc(url, "EWS_SCORES", properties=props)
    back = read_jdbc_table(spark, url, "EWS_SCORES", props, "id", 0, 200, 4)
    assert back.schema == scores.schema
    assert sorted(back.collect()) == sorted(scores.collect())


def test_published_files_replay_as_the_same_readings(spark):
    from wardflow.operators import readings
    from wardflow.sources import broker, read_table
    from wardflow.streaming import ingest
    base = data_dir("sf0.001")
    history = read_table(spark, base, "vital_signs")
    patients = read_table(spark, base, "patients")
    root = session.new_run_dir(spark, "publish")
    broker.publish_to_files(readings.encode(history), f"{root}/topics")
    assert {r.topic for r in spark.read.parquet(f"{root}/topics").select("topic").distinct().collect()} <= {
        "vitals." + v for v in ("heart_rate", "spo2", "blood_pressure_sys", "blood_pressure_dia", "temperature", "resp_rate")
    }
    stream = broker.file_message_stream(spark, f"{root}/topics")
    ingest.ingest_messages(stream, patients, f"{root}/ingest")
    got = ingest.read_history(spark, f"{root}/ingest").select(
        F.split("id", ":")[2].cast("long").alias("id"), "patient_id", "vital_type", "value", "unit", "recorded_at"
    )
    expected = history.join(patients.select("patient_id"), "patient_id", "left_semi").where(
        F.col("vital_type").isin("heart_rate", "spo2", "blood_pressure_sys", "blood_pressure_dia", "temperature", "resp_rate")
        & ~F.isnan("value")
    ).select("id", "patient_id", "vital_type", "value", "unit", "recorded_at")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_patient_load_is_idempotent(spark):
    base = data_dir("odd")
    out = session.new_run_dir(spark, "load-twice")
    first = sorted(jobs.load_patients(spark, base, out).collect())
    second = sorted(jobs.load_patients(spark, base, out).collect())
    assert first == second and len(first) > 0
    rejected = spark.read.parquet(f"{out}/patients_rejected")
    assert rejected.count() == rejected.distinct().count()
