"""Operator properties: positions and quantiles against brute force, acknowledgements, empty
inputs, episodes, loads and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardflow.functions import time as T
from wardflow.operators import alerts as A
from wardflow.operators import dashboard as D
from wardflow.operators import ordering
from wardflow.operators import patients as P
from wardflow.operators import scores as S
from wardflow.plans import jobs, queries
from wardflow.sources import read_table


def test_positions_match_sorting(spark):
    rnd = random.Random(7)
    # a hot group holding a third of the rows, plus ties broken by id
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in ordering.global_position(df, order, partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}
    within = {r.id: r.position for r in ordering.position_within(df, "g", order, partitions=7).collect()}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [within[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_nearest_rank_quantiles(spark):
    rnd = random.Random(3)
    rows = [("a" if i % 4 else "b", rnd.randint(-10**9, 10**10)) for i in range(2000)] + [("c", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r for r in ordering.nearest_rank(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for k in "abc":
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            assert getattr(got[k], name) == vals[max(1, math.ceil(q * n)) - 1]


def _alerts(spark, rows):
    return spark.createDataFrame(rows, "id long, patient_id string, ews_score_id long, alert_type string, "
                                 "severity string, message string, acknowledged boolean, created_at timestamp")


def test_acknowledgement_is_idempotent_and_one_way(spark):
    t = dt.datetime(2025, 6, 2, 1)
    alerts = _alerts(spark, [(1, "P1", 1, "THRESHOLD_BREACH", "WARNING", "m", False, t),
                             (2, "P1", 2, "THRESHOLD_BREACH", "WARNING", "m", True, t),
                             (3, "P1", 3, "THRESHOLD_BREACH", "CRITICAL", "m", None, t)])
    acks = spark.createDataFrame([(10, 1, t, "s1"), (11, 1, t + dt.timedelta(minutes=1), "s2"), (12, 99, t, "s1")],
                                 "request_id long, alert_id long, requested_at timestamp, requested_by string")
    once = {r.id: r for r in A.acknowledge(alerts, acks).collect()}
    assert (once[1].acknowledged, once[1].requests, once[1].acknowledged_at) == (True, 2, t)
    assert once[2].acknowledged is True and once[3].acknowledged is None
    twice = {r.id: r for r in A.acknowledge(alerts, acks.unionByName(acks)).collect()}
    assert {k: v.acknowledged for k, v in twice.items()} == {k: v.acknowledged for k, v in once.items()}
    assert [r.alert_id for r in A.unmatched_requests(alerts, acks).collect()] == [99]


def test_summary_on_empty_tables(spark):
    patients = spark.createDataFrame([], "patient_id string, name string, age int, gender string, ward string, admitted_at timestamp")
    scores = spark.createDataFrame([], "id long, patient_id string, score int, risk_level string, features string, "
                                   "window_start timestamp, window_end timestamp, created_at timestamp")
    alerts = _alerts(spark, [])
    row = D.summary(patients, scores, alerts).collect()
    assert len(row) == 1
    assert (row[0].total_patients, row[0].active_alerts, row[0].avg_score, row[0].patients_by_risk) == (0, 0, 0.0, {})


@pytest.mark.parametrize("total,count,expected", [(17, 8, 2.13), (2, 3, 0.67), (1, 8, 0.13), (0, 5, 0.0), (-17, 8, -2.13)])
def test_half_up_rounding(spark, total, count, expected):
    got = spark.range(1).select(D.round_half_up_ratio(F.lit(total), F.lit(count)).alias("r")).first().r
    assert got == expected


def test_episodes_split_on_gaps_longer_than_quiet_time(spark):
    base = dt.datetime(2025, 6, 2, 23, 50)
    minutes = [0, 15, 30, 45.0001, 100, 101]
    rows = [(i, "P1", i, "THRESHOLD_BREACH", "CRITICAL" if i == 4 else "WARNING", "m", False,
             base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    out = sorted(A.episodes(_alerts(spark, rows), 15).collect(), key=lambda r: r.episode_start)
    assert [(r.alerts, r.max_severity) for r in out] == [(3, "WARNING"), (1, "WARNING"), (2, "CRITICAL")]


def test_registration_checks(spark):
    rows = [("P1", "A", 0, "Male", "ICU", None), ("P2", "B", 1, "Male", "ICU", None),
            ("P3", "C", 119, "F", "ICU", None), ("P4", "D", 120, "F", "ICU", None),
            ("P5", None, 50, "Female", "x" * 51, None), ("P6", "E", 50, "F", "ICU", None),
            ("P6", "E", 50, "F", "ICU", None)]
    df = spark.createDataFrame(rows, "patient_id string, name string, age int, gender string, ward string, admitted_at timestamp")
    valid, rejected = P.validate_registrations(df, T.utc("2025-06-09T00:00:00Z"))
    assert sorted(r.patient_id for r in valid.collect()) == ["P2", "P3"]
    assert all(r.admitted_at == dt.datetime(2025, 6, 9) for r in valid.collect())
    reasons = {r.patient_id: r.violations for r in rejected.collect()}
    assert reasons["P1"] == ["age_range"] and reasons["P4"] == ["age_range"]
    assert reasons["P5"] == ["name_null", "ward_length"]
    assert reasons["P6"] == ["duplicate_patient_id"]


def test_batch_jobs_are_idempotent(spark, tmp_path_factory):
    base = data_dir("sf0.001")
    from wardflow import session
    out = session.new_run_dir(spark, "idempotent")
    first = sorted(jobs.batch_scoring(spark, base, out).collect())
    second = sorted(jobs.batch_scoring(spark, base, out).collect())
    assert first == second
    a1 = jobs.load_readings(spark, base, out).count()
    a2 = jobs.load_readings(spark, base, out).count()
    assert a1 == a2 == queries.decode_readings(spark, base).limit(0).count() + a1


def test_rescore_merge_equals_full_scoring(spark):
    base = data_dir("sf0.01")
    merged = jobs.rescore_merge(spark, base)
    full = queries.window_scores(spark, base).select("patient_id", "window_start", "score", "missing_vitals", "risk_level")
    got = merged.select("patient_id", "window_start", "score", "missing_vitals", "risk_level")
    assert sorted(got.collect()) == sorted(full.collect())
    assert merged.where("revised").count() > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_one_aggregation_shuffle(spark):
    base = data_dir("sf0.001")
    df = queries.window_scores(spark, base)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    records = read_table(spark, base, "vital_messages")
    from wardflow.operators import decode, windows
    agg_only = windows.window_vitals(decode.valid_readings(records))
    assert agg_only._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1


def test_scan_prunes_columns(spark):
    base = data_dir("sf0.001")
    df = queries.latest_scores(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "features" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_score_audit_parses_features_once_before_it_filters(spark):
    # made up for the test: missing, quoted, broken and repeated rows
    texts = ['{"heart_rate": 135}', '{"heart_rate": "135"}', '{"heart_rate": null}', "{}", None, "", "[1]",
             '{"heart_rate": 135}{}', '{"heart_rate": NaN}']
    rows = [(i, 3, "LOW", t) for i, t in enumerate(texts)] + [(0, 3, "LOW", texts[0])] * 2 \
        + [(20, 0, "HIGH", "{}"), (21, 7, None, "{}"), (22, None, "LOW", None), (23, 3, "low", texts[0])]
    found = S.score_audit(spark.createDataFrame(rows, "id long, score int, risk_level string, features string"))
    assert sorted(tuple(r[c] for c in ("id", "computed_score", "reason")) for r in found.collect()) == [
        (1, 0, "score_mismatch"), (2, 0, "score_mismatch"), (3, 0, "score_mismatch"), (20, 0, "risk_mismatch"),
        (21, 0, "both"), (22, None, "risk_mismatch"), (23, 3, "risk_mismatch")]
    for query in (queries.score_audit, queries.component_scores, queries.alert_drivers):
        plan = _plan(query(spark, data_dir("sf0.001")))
        assert all("from_json" not in line for line in plan.splitlines() if "Filter" in line)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    base = data_dir("sf0.001")
    names = ("window_scores", "alerts_daily", "alert_storms", "encode_readings", "reading_grid",
             "critical_backlog", "ward_vital_hourly")

    def run():
        out = {}
        for n in names:
            df = getattr(queries, n)(spark, base)
            # compare instants as epoch microseconds, not as wall-clock values
            cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
            out[n] = sorted(df.select(*cols).collect())
        return out

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for n in names:
        assert utc[n] == other[n], n


def _executed(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_parquet_scan(spark):
    base = data_dir("sf0.001")
    lookup = _executed(queries.patient_lookup(spark, base))
    assert "EqualTo(patient_id,P007)" in lookup
    filtered = _executed(queries.alerts_filtered(spark, base))
    assert "EqualTo(severity,CRITICAL)" in filtered and "Not(EqualTo(acknowledged,true))" in filtered
    summary = _executed(queries.dashboard_summary(spark, base))
    schemas = [line for line in summary.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("features" not in s and "message" not in s for s in schemas)


def test_page_rows_and_positions(spark):
    from wardflow.operators import patients as Pm
    people = read_table(spark, data_dir("sf0.01"), "patients")
    ids = sorted(r.patient_id for r in people.select("patient_id").collect())
    page = Pm.page(people, 20, 20).collect()
    assert [(r.position, r.patient_id) for r in page] == list(zip(range(21, 41), ids[20:40]))


def test_merge_rewrites_only_touched_partitions(spark):
    import glob
    import os

    from wardflow import session
    from wardflow.operators import decode
    base = data_dir("sf0.01")
    accepted = decode.accepted_readings(read_table(spark, base, "vital_messages"), read_table(spark, base, "patients"))
    cut = T.utc("2025-06-05T00:00:00Z")
    out = session.new_run_dir(spark, "merge-files")
    if "://" in out:
        pytest.skip("file listing below needs a local checkpoint folder")
    table = f"{out}/current_scores"
    from wardflow.operators import windows
    jobs.write_score_table(windows.window_scores(accepted.where(F.col("arrival_time") < cut)), table)

    def files():
        return {os.path.relpath(p, table): os.path.getmtime(p) for p in glob.glob(f"{table}/*/*.parquet")}

    before = files()
    late = accepted.where(F.col("arrival_time") >= cut)
    touched = {f"window_date={r[0]}" for r in late.select(
        T.utc_date(F.window("event_time", "5 minutes").start)).distinct().collect()}
    jobs.merge_into_table(spark, table, late, accepted, out)
    after = files()
    untouched = {k: v for k, v in before.items() if k.split("/")[0] not in touched}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
