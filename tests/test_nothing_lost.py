"""Readings, rejects and copies survive late, repeated, broken and extreme input (rows made up here)."""

import datetime as dt
import json

import pytest

from wardflow.operators import decode, scores, windows
from wardflow.plans import jobs
from wardflow.sources.tables import SCHEMAS
from wardflow.streaming import ingest, scoring, sinks

START = dt.datetime(2025, 6, 2, 8, 0)


def message(offset, at=START, value=36.0, patient="P001", arrival=None, suffix="", vital="temperature"):
    body = {"patient_id": patient, "vital_type": vital, "value": value, "unit": "°C",
            "timestamp": at.isoformat() + "Z"}
    return (bytearray(patient.encode()), bytearray((json.dumps(body) + suffix).encode()), f"vitals.{vital}", 0,
            offset, arrival or at, 0)


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["vital_messages"])


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame([("P001", "A", 50, "Female", "ICU", START)], SCHEMAS["patients"])


def landed(spark, folder, batches):
    """One file per batch, in order, as a stream that takes one file per trigger."""
    for k, rows in enumerate(batches):
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{k}")
    return spark.readStream.schema(SCHEMAS["vital_messages"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_only_whole_json_objects_are_accepted(spark, patients):
    rows = [message(k, suffix=s) for k, s in enumerate(["", " ", " x", "{}", ",{}", "]", "],[{}"])]
    late_break = json.loads(rows[0][1])
    late_break["timestamp"] += "\n"
    rows.append((*rows[0][:1], bytearray(json.dumps(late_break).encode()), *rows[0][2:4], 7, *rows[0][5:]))
    reasons = {r.offset: r.reason for r in decode.classify_messages(records(spark, rows), patients).collect()}
    assert reasons == {0: None, 1: None, **dict.fromkeys(range(2, 7), "malformed_json"), 7: "bad_timestamp"}


def test_means_keep_every_digit_and_any_size(spark):
    rows = [("P001", START, "temperature", 36.0000004), ("P001", START, "spo2", 1e13), ("P001", START, "spo2", 1.0)]
    readings = spark.createDataFrame(rows, "patient_id string, event_time timestamp, vital_type string, value double")
    row = windows.window_vitals(readings).first()
    assert (row.temperature, row.spo2) == (36.0000004, (1e13 + 1) / 2)


def test_second_load_adds_and_repeats_change_nothing(spark, tmp_path, patients):
    def feed(name, rows):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMAS["vital_signs"]).write.parquet(f"{folder}/vital_signs.parquet")
        patients.write.parquet(f"{folder}/patients.parquet")
        return folder

    one = feed("one", [(1, "P001", "spo2", 97.0, "%", START, START), (2, "P001", "other", 1.0, "%", START, START)])
    two = feed("two", [(3, "P001", "spo2", 98.0, "%", START, START), (4, "P001", "other", 1.0, "%", START, START)])
    out = str(tmp_path / "out")
    for folder in (one, two, one, two):
        jobs.load_readings(spark, folder, out)
    assert sorted(r.id for r in spark.read.parquet(f"{out}/vital_signs").collect()) == [1, 3]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/vital_signs_rejected").collect()) == [2, 4]


def test_copies_and_counts_do_not_depend_on_delay(spark, tmp_path, patients):
    days = [START + dt.timedelta(days=d) for d in (0, 15, 40)]
    stream = landed(spark, tmp_path / "in", [[message(9, arrival=days[2]), message(3, value=37.0, arrival=days[2])],
                                             [message(1, arrival=days[0])], [message(5, arrival=days[1])]])
    ingest.run_dedup(stream, str(tmp_path / "a"))
    assert sorted(r.offset for r in ingest.read_dedup(spark, str(tmp_path / "a")).collect()) == [1, 3]
    ingest.run_monitor(stream, patients, str(tmp_path / "b"))
    assert sum(r.messages for r in ingest.read_monitor(spark, str(tmp_path / "b")).collect()) == 4


def test_unregistered_devices_do_not_close_windows(spark, tmp_path, patients):
    stray = message(0, at=START.replace(year=2030), patient="P999")
    batches = [[stray], *([message(k, at=START + dt.timedelta(minutes=5 * k))] for k in range(1, 5))]
    root = str(tmp_path / "scores")
    scoring.run_scoring(landed(spark, tmp_path / "in", batches), patients, root, quarantine=False)
    stored = spark.read.parquet(f"{root}/scores")
    assert stored.select("patient_id", "window_start").distinct().count() == 4


def test_features_must_be_one_json_object(spark):
    # deliberately broken texts, made up for the test
    texts = ['{"heart_rate": 135}', '{"heart_rate": 135} x', '{"heart_rate": 135}{}', "[1]", "7", "", None, "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, features string")
    found = {r.id: (r.hr_score, r.missing_vitals) for r in scores.component_scores(rows).collect()}
    assert found == {0: (3, 4), 7: (0, 5)}


def test_only_a_missing_log_counts_as_empty(spark, tmp_path):
    assert sinks.read_log(spark, str(tmp_path / "none")) is None
    assert sinks.read_partitions(spark, str(tmp_path / "none"), "day", ["1", "2"]) is None
    (tmp_path / "empty").mkdir()
    assert sinks.read_log(spark, str(tmp_path / "empty")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("made up for the test, not Parquet")
    with pytest.raises(Exception):
        sinks.read_log(spark, str(tmp_path / "damaged")).count()
