"""Raising, acknowledging and analysing threshold alerts.

Computed alerts carry deterministic keys: a score is ``<patient>:<window start seconds>`` and its
alert ``<score id>:<severity>``, so replays raise the same ids and an acknowledged WARNING cannot
hide a later CRITICAL of the same window. Queries over the stored ``alerts`` table accept its
integer ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import scoring as S
from wardflow.functions import time as T
from wardflow.operators.ordering import global_position, nearest_rank

ALERT_COLUMNS = (
    "alert_id", "ews_score_id", "patient_id", "alert_type", "severity", "message",
    "acknowledged", "created_at",
)


def raise_alerts(scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per scored window at or above the alert threshold; ``created_at`` = window end.

    ``keep`` names extra score columns to carry along (for example a partition column).
    """
    sev = S.severity(F.col("score"))
    return scores.where(F.col("score") >= spec.ALERT_THRESHOLD).select(
        F.concat(F.col("score_id"), F.lit(":"), sev).alias("alert_id"),
        F.col("score_id").alias("ews_score_id"),
        "patient_id",
        F.lit(spec.ALERT_TYPE).alias("alert_type"),
        sev.alias("severity"),
        S.alert_message(F.col("score"), F.col("risk_level"), F.col("patient_id")).alias("message"),
        F.lit(False).alias("acknowledged"),
        F.col("window_end").alias("created_at"),
        *keep,
    )


def _request_summary(acks: DataFrame) -> DataFrame:
    return acks.where(F.col("alert_id").isNotNull()).groupBy("alert_id").agg(
        F.min("requested_at").alias("acknowledged_at"), F.count(F.lit(1)).alias("requests")
    )


def acknowledge(alerts: DataFrame, acks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts with acknowledgement requests applied: ``id, acknowledged, acknowledged_at, requests``, then ``keep``.

    One-way and idempotent: a request sets the flag, nothing clears it, and applying the same
    requests again gives the same rows.
    """
    summary = _request_summary(acks)
    joined = alerts.join(summary, alerts["id"] == summary["alert_id"], "left")
    acked = F.when(
        F.coalesce(F.col("acknowledged"), F.lit(False)) | F.col("requests").isNotNull(), F.lit(True)
    ).otherwise(F.col("acknowledged"))
    return joined.select(
        "id", acked.alias("acknowledged"), "acknowledged_at",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"), *keep,
    )


def unmatched_requests(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Acknowledgement requests naming no existing alert."""
    ids = alerts.select(F.col("id").alias("alert_id"))
    return acks.join(ids, "alert_id", "left_anti")


def lineage(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Each alert with the score row that raised it (``matched`` false when there is none)."""
    s = scores.select(
        F.col("id").alias("_sid"), F.col("patient_id").alias("_spid"), "score",
        "window_start", "window_end",
    )
    j = alerts.join(s, alerts["ews_score_id"] == s["_sid"], "left")
    matched = F.col("_sid").isNotNull()
    return j.select(
        F.col("id").alias("alert_id"), "ews_score_id", matched.alias("matched"),
        "score", "window_start", "window_end",
        F.when(matched, F.coalesce(F.col("patient_id") == F.col("_spid"), F.lit(False))).alias("same_patient"),
    )


def filtered(alerts: DataFrame, severity: str | None = None, acknowledged: bool | None = None,
             limit: int = 50) -> DataFrame:
    """Newest alerts matching the given filters; an empty or absent filter matches all."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    df = alerts
    if severity:
        df = df.where(F.col("severity") == F.lit(severity))
    if acknowledged is not None:
        df = df.where(F.col("acknowledged") == F.lit(acknowledged))
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = df.orderBy(*order).limit(limit)
    # the top-k is at most `limit` rows, so numbering it in one task is bounded
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        F.col("position").cast("int").alias("position"), "id", "patient_id", "ews_score_id",
        "alert_type", "severity", "message", "acknowledged", "created_at",
    )


def active(alerts: DataFrame) -> DataFrame:
    """All unacknowledged alerts (a null flag is not active), newest first, with ``position``."""
    df = alerts.where(F.col("acknowledged") == F.lit(False))
    ranked = global_position(df, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return ranked.select(
        "position", "id", "patient_id", "ews_score_id", "severity", "message", "created_at"
    )


def daily(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day and severity, split by acknowledgement state."""
    ack = F.col("acknowledged")
    return alerts.where(F.col("created_at").isNotNull()).groupBy(
        T.utc_date(F.col("created_at")).alias("day"), "severity"
    ).agg(
        F.count(F.lit(1)).alias("raised"),
        F.count(F.when(ack, 1)).alias("acknowledged"),
        F.count(F.when(~ack, 1)).alias("open"),
        F.count(F.when(ack.isNull(), 1)).alias("unknown"),
    )


def ack_latency(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Minutes from alert to first acknowledgement: count, nearest-rank p50 and p90, max."""
    first = acks.where(F.col("alert_id").isNotNull()).groupBy("alert_id").agg(
        F.min("requested_at").alias("first_ack")
    )
    lat = alerts.where(F.col("created_at").isNotNull()).join(
        first, alerts["id"] == first["alert_id"]
    ).select(
        "severity",
        (F.unix_micros("first_ack") - F.unix_micros("created_at")).alias("_us"),
    )
    stats = lat.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"), F.max("_us").alias("_max"))
    q = nearest_rank(lat, ["severity"], "_us", {"p50": 0.5, "p90": 0.9})
    return stats.join(q, "severity").select(
        "severity", "alerts",
        (F.col("p50") / F.lit(float(T.MICROS_PER_MINUTE))).alias("p50_minutes"),
        (F.col("p90") / F.lit(float(T.MICROS_PER_MINUTE))).alias("p90_minutes"),
        (F.col("_max") / F.lit(float(T.MICROS_PER_MINUTE))).alias("max_minutes"),
    )


def critical_backlog(alerts: DataFrame, acks: DataFrame, as_of: Column) -> DataFrame:
    """CRITICAL alerts still open at ``as_of``, oldest first, with their age in minutes."""
    open_crit = alerts.where(
        (F.col("severity") == F.lit("CRITICAL"))
        & (F.col("acknowledged") == F.lit(False))
        & F.col("created_at").isNotNull()
        & (F.col("created_at") <= as_of)
    )
    acked = acks.where(F.col("requested_at") <= as_of).select(F.col("alert_id").alias("id"))
    backlog = open_crit.join(acked, "id", "left_anti").select(
        "id", "patient_id", "created_at", T.minutes_between(as_of, F.col("created_at")).alias("age_minutes")
    )
    ranked = global_position(backlog, [F.col("created_at").asc(), F.col("id").asc()])
    return ranked.select("position", "id", "patient_id", "created_at", "age_minutes")


def escalations(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Patient windows whose first WARNING alert came before their first CRITICAL alert."""
    s = scores.select(F.col("id").alias("ews_score_id"), F.col("patient_id").alias("_pid"), "window_start")
    a = alerts.where(F.col("created_at").isNotNull()).select(
        "ews_score_id", "severity", "created_at", "acknowledged"
    ).join(s, "ews_score_id")
    warn = F.col("severity") == F.lit("WARNING")
    crit = F.col("severity") == F.lit("CRITICAL")
    g = a.groupBy(F.col("_pid").alias("patient_id"), "window_start").agg(
        F.min(F.when(warn, F.col("created_at"))).alias("first_warning_at"),
        F.min(F.when(crit, F.col("created_at"))).alias("first_critical_at"),
        F.max(F.when(warn, F.coalesce(F.col("acknowledged"), F.lit(False)))).alias("acked_warning"),
    )
    return g.where(F.col("first_warning_at") < F.col("first_critical_at"))


def storms(alerts: DataFrame, threshold: int = 6) -> DataFrame:
    """Patients with at least ``threshold`` alerts in one UTC hour."""
    return alerts.where(F.col("created_at").isNotNull()).groupBy(
        "patient_id", T.utc_hour(F.col("created_at")).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("severity") == F.lit("CRITICAL"), 1)).alias("critical"),
    ).where(F.col("alerts") >= threshold)


def episodes(alerts: DataFrame, quiet_minutes: int = 15, bucket: str = "1 day") -> DataFrame:
    """Each patient's alerts grouped into episodes split by gaps longer than ``quiet_minutes``.

    Two passes of ``session_window``: first per patient and time bucket (a hot patient is spread
    over buckets), then over those partial episodes per patient with a gap that stretches each
    piece to its last alert, which joins pieces that meet across a bucket edge.
    """
    gap = f"{quiet_minutes} minutes"
    a = alerts.where(F.col("created_at").isNotNull()).select(
        "patient_id", "created_at",
        (F.col("severity") == F.lit("CRITICAL")).alias("_crit"),
        T.floor_to(F.col("created_at"), _bucket_micros(bucket)).alias("_bucket"),
    )
    pieces = a.groupBy("patient_id", "_bucket", F.session_window("created_at", gap).alias("_s")).agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max(F.col("_crit").cast("int")).alias("_crit"),
    )
    stretch = F.concat(
        ((F.unix_micros("_last") - F.unix_micros("_first")) + F.lit(quiet_minutes * T.MICROS_PER_MINUTE))
        .cast("string"),
        F.lit(" microseconds"),
    )
    merged = pieces.groupBy("patient_id", F.session_window("_first", stretch).alias("_s")).agg(
        F.min("_first").alias("episode_start"), F.max("_last").alias("episode_end"),
        F.sum("_n").alias("alerts"), F.max("_crit").alias("_crit"),
    )
    return merged.select(
        "patient_id", "episode_start", "episode_end", F.col("alerts").cast("long").alias("alerts"),
        F.when(F.col("_crit") == 1, F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("max_severity"),
    )


def _bucket_micros(text: str) -> int:
    n, unit = text.split()
    per = {"minute": T.MICROS_PER_MINUTE, "hour": T.MICROS_PER_HOUR, "day": T.MICROS_PER_DAY}
    return int(n) * per[unit.rstrip("s")]


def audit(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Findings where alerts and score rows disagree (``issue, alert_id, score_id``)."""
    s = scores.select(
        F.col("id").alias("score_id"), F.col("patient_id").alias("_spid"),
        F.col("score").alias("_score"), F.col("risk_level").alias("_risk"),
    )
    linked = alerts.where(F.col("ews_score_id").isNotNull()).join(
        s, alerts["ews_score_id"] == s["score_id"]
    )
    expected_sev = S.severity(F.col("_score"))
    expected_msg = S.alert_message(F.col("_score"), F.col("_risk"), F.col("_spid"))
    checks = [
        ("below_threshold", F.col("_score") < spec.ALERT_THRESHOLD),
        ("wrong_severity", ~F.coalesce(F.col("severity") == expected_sev, F.lit(False))),
        ("wrong_message", ~F.coalesce(F.col("message") == expected_msg, F.lit(False))),
        ("wrong_patient", ~F.coalesce(F.col("patient_id") == F.col("_spid"), F.lit(False))),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    found = linked.select(
        F.explode(issues).alias("issue"), F.col("id").alias("alert_id"), "score_id"
    )
    alerted = alerts.where(F.col("ews_score_id").isNotNull()).select(F.col("ews_score_id").alias("score_id"))
    missing = s.where(F.col("_score") >= spec.ALERT_THRESHOLD).join(alerted, "score_id", "left_anti").select(
        F.lit("missing_alert").alias("issue"), F.lit(None).cast("long").alias("alert_id"), "score_id"
    )
    return found.unionByName(missing)


def patient_summary(alerts: DataFrame) -> DataFrame:
    """Per patient: alerts raised, acknowledged, open and unknown, critical ones, newest alert."""
    ack = F.col("acknowledged")
    return alerts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(ack, 1)).alias("acknowledged"),
        F.count(F.when(~ack, 1)).alias("open"),
        F.count(F.when(ack.isNull(), 1)).alias("unknown"),
        F.count(F.when(F.col("severity") == F.lit("CRITICAL"), 1)).alias("critical"),
        F.max("created_at").alias("last_alert_at"),
    )


def ward_load(alerts: DataFrame, acks: DataFrame, patients: DataFrame) -> DataFrame:
    """Per ward and UTC hour of alert creation: alerts, open, critical, acknowledged by request and
    the mean minutes from alert to first request.

    Alerts are reduced to one row per patient and hour before the ward lookup, so the join
    moves one row per patient-hour, not one per alert.
    """
    first = _request_summary(acks).select("alert_id", "acknowledged_at")
    a = alerts.where(F.col("created_at").isNotNull()).join(
        first, alerts["id"] == first["alert_id"], "left"
    )
    lat = F.unix_micros("acknowledged_at") - F.unix_micros("created_at")
    per_patient = a.groupBy("patient_id", T.utc_hour(F.col("created_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("acknowledged") == F.lit(False), 1)).alias("_open"),
        F.count(F.when(F.col("severity") == F.lit("CRITICAL"), 1)).alias("_crit"),
        F.count("acknowledged_at").alias("_acked"),
        F.sum(lat).alias("_lat"),
    )
    wards = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "ward")
    g = per_patient.join(wards, "patient_id").groupBy("ward", "hour_start").agg(
        F.sum("_n").alias("alerts"), F.sum("_open").alias("open"), F.sum("_crit").alias("critical"),
        F.sum("_acked").alias("requested"), F.sum("_lat").alias("_lat"),
    )
    return g.select(
        "ward", "hour_start", *[F.col(c).cast("long").alias(c) for c in ("alerts", "open", "critical", "requested")],
        (F.col("_lat") / F.col("requested") / F.lit(float(T.MICROS_PER_MINUTE))).alias("mean_ack_minutes"),
    )
