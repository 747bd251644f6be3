"""Read queries over a folder of monitoring tables, each ``(spark, base_dir) -> DataFrame``.

Parameters that a service would pass per request (patient id, page, filters, times) have the
defaults of the standard dashboard views; the underlying operators take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import time as T
from wardflow.operators import (
    alerts as A, broker as B, dashboard as D, decode, forecast, patients as P, quality as Q,
    readings as R, scores as S, windows as W,
)
from wardflow.sources import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _records(spark, base_dir):
    return _t(spark, base_dir, "vital_messages")


def _patients(spark, base_dir):
    return _t(spark, base_dir, "patients")


# decoding ---------------------------------------------------------------------------------

def decode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted broker records as typed readings."""
    return decode.accepted_readings(_records(spark, base_dir), _patients(spark, base_dir))


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected broker records with the first failing check."""
    return decode.rejected_messages(_records(spark, base_dir), _patients(spark, base_dir))


# windows and scores -----------------------------------------------------------------------

def _valid(spark, base_dir):
    return decode.valid_readings(_records(spark, base_dir))


def window_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient, 5-minute window and vital: reading count and exact mean."""
    means = W.window_means(_valid(spark, base_dir))
    return decode.keep_registered(means, _patients(spark, base_dir))


def window_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per patient window with the six vital means."""
    wide = W.window_vitals(_valid(spark, base_dir))
    return decode.keep_registered(wide, _patients(spark, base_dir)).select(*W.WINDOW_VITALS_COLUMNS)


def window_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early-warning score, components and risk level of every patient window."""
    wide = decode.keep_registered(W.window_vitals(_valid(spark, base_dir)), _patients(spark, base_dir))
    return W.score_windows(wide).select(*W.SCORE_COLUMNS)


def score_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The features JSON stored with each computed window score."""
    return W.features_json(window_scores(spark, base_dir))


def raise_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold alerts of every computed window scoring 5 or more."""
    return A.raise_alerts(window_scores(spark, base_dir))


def window_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, vitals present and scored vitals missing per patient window."""
    comp = W.window_completeness(_valid(spark, base_dir))
    return decode.keep_registered(comp, _patients(spark, base_dir))


def baseline_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far window means stray from the patient's age baselines (z score, outlier flag)."""
    means = W.window_means(_valid(spark, base_dir))
    base = P.baselines(_patients(spark, base_dir)).select(
        "patient_id", "vital_type", F.col("mean").alias("baseline_mean"), F.col("std").alias("_std")
    )
    j = means.join(base, ["patient_id", "vital_type"])
    z = (F.col("mean") - F.col("baseline_mean")) / F.col("_std")
    return j.select(
        "patient_id", "window_start", "vital_type", "mean", "baseline_mean", z.alias("z"),
        (F.abs(z) >= 3).alias("outlier"),
    )


def alert_forecast(spark: SparkSession, base_dir: str, split: str = "2025-06-07T00:00:00Z") -> DataFrame:
    """Held-out predictions of whether a patient's next window raises an alert.

    Trained on windows starting before ``split``; returns the windows from ``split`` on with
    their true ``label``, the predicted ``probability`` and the 0/1 ``predicted`` class.
    """
    # cut the lineage once: fitting reads the examples several times
    data = forecast.examples(window_scores(spark, base_dir)).checkpoint(eager=True)
    _, predictions = forecast.train_and_evaluate(data, T.utc(split))
    return predictions


# stored score log -------------------------------------------------------------------------

def latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's newest stored score row."""
    return S.latest_scores(_t(spark, base_dir, "ews_scores"))


def score_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row per patient and window of the re-inserted score log."""
    return S.score_compaction(_t(spark, base_dir, "ews_scores"))


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered patient's 20 newest score rows."""
    return S.score_history(_patients(spark, base_dir), _t(spark, base_dir, "ews_scores"), 20)


def deterioration_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current windows whose score rose by 3 or more over the previous window."""
    return S.deterioration_events(_t(spark, base_dir, "ews_scores"))


def risk_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-level transitions between consecutive current windows."""
    return S.risk_transitions(_t(spark, base_dir, "ews_scores"))


def component_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component points recomputed from each stored score row's features."""
    return S.component_scores(_t(spark, base_dir, "ews_scores"))


def score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored score rows whose score or risk disagrees with their features."""
    return S.score_audit(_t(spark, base_dir, "ews_scores"))


# patients -----------------------------------------------------------------------------------

def patient_lookup(spark: SparkSession, base_dir: str, patient_id: str = "P007") -> DataFrame:
    """One patient's registration row."""
    return P.lookup(_patients(spark, base_dir), patient_id)


def patient_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patient with their newest score."""
    return P.detail(_patients(spark, base_dir), _t(spark, base_dir, "ews_scores"))


def patients_page(spark: SparkSession, base_dir: str, limit: int = 20, offset: int = 20) -> DataFrame:
    """A page of patients ordered by id as text."""
    return P.page(_patients(spark, base_dir), limit, offset)


def patient_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age-based expected mean, deviation and unit of each vital per patient."""
    return P.baselines(_patients(spark, base_dir))


# alerts --------------------------------------------------------------------------------------

def alerts_filtered(spark: SparkSession, base_dir: str, severity: str | None = "CRITICAL",
                    acknowledged: bool | None = False, limit: int = 50) -> DataFrame:
    """Newest alerts matching the severity and acknowledgement filters."""
    return A.filtered(_t(spark, base_dir, "alerts"), severity, acknowledged, limit)


def alerts_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """All unacknowledged alerts, newest first."""
    return A.active(_t(spark, base_dir, "alerts"))


def alert_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert with the score row that raised it."""
    return A.lineage(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "ews_scores"))


def alerts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per day and severity by acknowledgement state."""
    return A.daily(_t(spark, base_dir, "alerts"))


def ack_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes to first acknowledgement per severity (exact nearest-rank p50, p90)."""
    return A.ack_latency(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "alert_acks"))


def critical_backlog(spark: SparkSession, base_dir: str, as_of: str = "2025-06-09T00:00:00Z") -> DataFrame:
    """CRITICAL alerts still open at ``as_of``, oldest first."""
    return A.critical_backlog(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "alert_acks"), T.utc(as_of))


def alert_escalations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient windows whose alerts escalated from WARNING to CRITICAL."""
    return A.escalations(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "ews_scores"))


def alert_storms(spark: SparkSession, base_dir: str, threshold: int = 6) -> DataFrame:
    """Patients with at least ``threshold`` alerts in one hour."""
    return A.storms(_t(spark, base_dir, "alerts"), threshold)


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert episodes per patient, split by more than 15 quiet minutes."""
    return A.episodes(_t(spark, base_dir, "alerts"), 15)


def patient_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: alerts raised, acknowledged, open, unknown and critical, and the newest one."""
    return A.patient_summary(_t(spark, base_dir, "alerts"))


def ward_alert_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per ward and hour: raised, open, critical, requested and mean minutes to a request."""
    return A.ward_load(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "alert_acks"), _patients(spark, base_dir))


def alert_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreements between alerts and the score rows they point at."""
    return A.audit(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "ews_scores"))


def alerts_acknowledge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert's state after applying the acknowledgement requests."""
    return A.acknowledge(_t(spark, base_dir, "alerts"), _t(spark, base_dir, "alert_acks"))


# dashboards ------------------------------------------------------------------------------------

def dashboard_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row monitoring summary."""
    return D.summary(_patients(spark, base_dir), _t(spark, base_dir, "ews_scores"), _t(spark, base_dir, "alerts"))


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients per newest risk level."""
    return D.risk_distribution(_t(spark, base_dir, "ews_scores"))


def ward_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary figures per ward."""
    return D.ward_figures(_patients(spark, base_dir), _t(spark, base_dir, "ews_scores"), _t(spark, base_dir, "alerts"))


def ward_vital_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean of each vital per ward."""
    return D.ward_vital_hourly(_records(spark, base_dir), _patients(spark, base_dir))


def active_patients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct monitored patients per ward and hour."""
    return D.active_patients(_records(spark, base_dir), _patients(spark, base_dir))


def vital_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th, 95th percentiles of each vital."""
    return D.vital_quantiles(_records(spark, base_dir), _patients(spark, base_dir))


def ingest_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of broker arrival lag per topic."""
    return D.ingest_lag(_records(spark, base_dir), _patients(spark, base_dir))


# reading history ---------------------------------------------------------------------------------

def encode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows as broker messages routed to their vital's topic."""
    return R.encode(_t(spark, base_dir, "vital_signs"))


def clamp_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings limited to their vital's range and rounded to one decimal."""
    return R.clamp(_t(spark, base_dir, "vital_signs"))


def reading_grid(spark: SparkSession, base_dir: str, end: str = "2025-06-09T00:00:00Z") -> DataFrame:
    """Expected slots of a 24-hour backfill ending at ``end``."""
    return R.grid(_patients(spark, base_dir), T.utc(end), 24 * 60, 5)


def missing_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """History slots without a reading of a vital."""
    return R.missing_slots(_t(spark, base_dir, "vital_signs"), _patients(spark, base_dir))


def reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest silence between consecutive accepted readings per patient and vital."""
    acc = decode.accepted_readings(_records(spark, base_dir), _patients(spark, base_dir))
    return R.longest_gaps(acc)


def patient_vitals_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored reading with its position in the patient's newest-first history."""
    return R.timeline(_t(spark, base_dir, "vital_signs"))


# broker checks -------------------------------------------------------------------------------------

def message_redelivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records delivered more than once."""
    return B.redelivered(_records(spark, base_dir))


def topic_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records on a topic that does not match their vital."""
    return B.topic_mismatches(_records(spark, base_dir))


def unit_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings with an unexpected unit."""
    return B.unit_mismatches(_records(spark, base_dir), _patients(spark, base_dir))


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings outside each vital's range."""
    return B.range_counts(_records(spark, base_dir), _patients(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings arriving more than a minute behind later-timed readings."""
    return B.late_arrivals(_records(spark, base_dir), _patients(spark, base_dir))


# data quality ---------------------------------------------------------------------------------------

def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose patient, score or alert reference points at nothing."""
    names = ("patients", "vital_signs", "ews_scores", "alerts", "alert_acks")
    return Q.orphan_rows(*[_t(spark, base_dir, n) for n in names])


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking declared constraints, with every broken rule."""
    names = ("patients", "vital_signs", "ews_scores", "alerts")
    return Q.constraint_violations(*[_t(spark, base_dir, n) for n in names])


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys held by more than one row."""
    return Q.duplicate_keys(_t(spark, base_dir, "vital_signs"), _t(spark, base_dir, "ews_scores"))


def missed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient windows that raised no alert only because a vital was missing."""
    return W.missed_alerts(window_scores(spark, base_dir))


# studies over the stored score log -----------------------------------------------------------

def dashboard_hourly(spark: SparkSession, base_dir: str, first: str = "2025-06-02T00:00:00Z",
                     last: str = "2025-06-09T00:00:00Z") -> DataFrame:
    """The dashboard as it stood at every full hour of a week."""
    return D.hourly_history(_t(spark, base_dir, "ews_scores"), _t(spark, base_dir, "alerts"),
                            _t(spark, base_dir, "alert_acks"), T.utc(first), T.utc(last))


def alert_threshold_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert thresholds compared: critical patients announced beforehand, how early, and number of alarms."""
    return S.threshold_study(_t(spark, base_dir, "ews_scores"))


def alert_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vitals contribute to each ward's alerts, and which alone decide them."""
    return S.alert_drivers(_t(spark, base_dir, "ews_scores"), _patients(spark, base_dir))
