"""Queries over the stored score log (``ews_scores``).

The log holds one row per insert: a patient's window appears once per trigger that touched it.
"Newest" orders by window start, then insert time (null oldest), then id, so a late revision of an
old window never displaces a newer window. Top-1 per key is an aggregation of ``max(struct(...))``
(partially aggregated before the shuffle, so a hot patient costs one row per map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import messages as M
from wardflow.functions import scoring as S
from wardflow.functions import time as T
from wardflow.operators.decode import keep_registered


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each patient's newest score row: ``patient_id, id, score, risk_level, window_start, created_at``."""
    newest = F.max(
        F.struct("window_start", "created_at", "id", "score", "risk_level")
    ).alias("_m")
    return scores.groupBy("patient_id").agg(newest).select(
        "patient_id", "_m.id", "_m.score", "_m.risk_level", "_m.window_start", "_m.created_at"
    )


def score_compaction(scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current row per patient and window: newest by ``created_at`` (null oldest), then ``id``.

    ``keep`` names further columns of that row to carry along.
    """
    return scores.groupBy("patient_id", "window_start").agg(
        F.max(F.struct("created_at", "id", "score", "risk_level", *keep)).alias("_m"),
        F.count(F.lit(1)).alias("revisions"),
        (F.min("score") != F.max("score")).alias("changed"),
    ).select(
        "patient_id", "window_start", "_m.id", "_m.score", "_m.risk_level", "_m.created_at",
        "revisions", F.coalesce(F.col("changed"), F.lit(False)).alias("changed"), *[f"_m.{c}" for c in keep],
    )


def score_history(patients: DataFrame, scores: DataFrame, limit: int = 20) -> DataFrame:
    """Each registered patient's ``limit`` newest score rows with their ``rank`` (1 = newest).

    ``row_number() <= limit`` is planned with a partial group limit before the shuffle, so at
    most ``limit`` rows per patient leave each map task.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    w = Window.partitionBy("patient_id").orderBy(
        F.col("window_start").desc(), F.col("created_at").desc_nulls_last(), F.col("id").desc()
    )
    newest = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return keep_registered(newest, patients).select(
        "patient_id", F.col("rank").cast("int").alias("rank"), "id", "score", "risk_level",
        "window_start", "window_end", "created_at",
    )


def _consecutive(current: DataFrame) -> DataFrame:
    """Pairs of a patient's current rows 5 minutes apart, joined on (patient, window start)."""
    prev = current.select(
        "patient_id",
        (F.col("window_start") + F.expr(f"INTERVAL {spec.WINDOW_SECONDS} SECONDS")).alias("window_start"),
        F.col("score").alias("prev_score"),
        F.col("risk_level").alias("prev_risk"),
    )
    return current.join(prev, ["patient_id", "window_start"])


def deterioration_events(scores: DataFrame, min_rise: int = 3) -> DataFrame:
    """Current windows whose score rose by ``min_rise`` or more over the previous window."""
    pairs = _consecutive(score_compaction(scores))
    rise = (F.col("score") - F.col("prev_score")).cast("int")
    return pairs.where(rise >= min_rise).select(
        "patient_id", "window_start", F.col("prev_score").cast("int").alias("prev_score"),
        F.col("score").cast("int").alias("score"), rise.alias("rise"),
    )


def risk_transitions(scores: DataFrame) -> DataFrame:
    """Counts of risk-level changes between consecutive current windows of one patient."""
    pairs = _consecutive(score_compaction(scores))
    return pairs.groupBy(F.col("prev_risk").alias("from_risk"), F.col("risk_level").alias("to_risk")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


FEATURES_SCHEMA = (
    "array<struct<heart_rate:variant, spo2:variant, bp_sys:variant, bp_dia:variant, "
    "temperature:variant, resp_rate:variant>>"
)


def _feature_means(scores: DataFrame) -> DataFrame:
    """Score rows with ``_obj`` (features is a JSON object) and the scored means as doubles."""
    parsed = scores.withColumn("_f", M.parse_object(F.col("features"), FEATURES_SCHEMA))
    cols = {"_obj": F.col("_f").isNotNull()}
    for vital in spec.SCORED_VITALS:
        field = F.col("_f")[spec.FEATURE_KEYS[vital]]
        cols[vital] = F.when(M.is_json_number(field), M.as_double(field))
    # a one-row generator, as in parse_messages: callers filter on the means, and such a filter would
    # otherwise be pushed below the parse and repeat it for every use of a mean
    return parsed.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))).drop("_f")


def component_scores(scores: DataFrame) -> DataFrame:
    """Component points, ``missing_vitals`` and ``total`` recomputed from each row's features."""
    rows = _feature_means(scores).where("_obj")
    means = {v: F.col(v) for v in spec.SCORED_VITALS}
    comps = S.component_columns(means)
    return rows.select(
        "id", *[c.alias(n) for n, c in comps.items()],
        S.missing_count(means).alias("missing_vitals"),
        S.total(list(comps.values())).alias("total"),
    )


def score_audit(scores: DataFrame) -> DataFrame:
    """Score rows whose stored score or risk level disagrees with their own window means."""
    return audited_scores(scores).where(F.col("reason").isNotNull())


def audited_scores(scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every score row with what its window means give, and ``reason`` where that disagrees."""
    rows = _feature_means(scores)
    means = {v: F.col(v) for v in spec.SCORED_VITALS}
    computed = F.when(F.col("_obj"), S.total(list(S.component_columns(means).values())))
    expected = S.risk_level(F.col("score"))
    score_bad = F.coalesce(computed != F.col("score"), F.lit(False))
    risk_bad = ~F.coalesce(F.col("risk_level") == expected, F.lit(False))
    reason = (
        F.when(score_bad & risk_bad, F.lit("both"))
        .when(score_bad, F.lit("score_mismatch"))
        .when(risk_bad, F.lit("risk_mismatch"))
    )
    return rows.select(
        "id", F.col("score").alias("stored_score"), computed.alias("computed_score"),
        F.col("risk_level").alias("stored_risk"), expected.alias("expected_risk"),
        reason.alias("reason"), *keep,
    )


def alert_drivers(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Per ward and scored vital, how the vital contributes to the ward's alerts.

    Counts current windows that alert by the points of their own means: ``alerted`` ones, those where the vital
    has points (``contributing``), its ``points``, and those that would not alert without it (``decisive``).
    Rows are added up per patient before their ward is looked up.
    """
    rows = _feature_means(score_compaction(scores, keep=("features",))).where("_obj")
    points = S.component_columns({v: F.col(v) for v in spec.SCORED_VITALS})
    alerted = rows.select("patient_id", *[p.alias(n) for n, p in points.items()]) \
        .withColumn("_total", S.total([F.col(n) for n in points])).where(F.col("_total") >= spec.ALERT_THRESHOLD)
    parts = {"alerted": F.count(F.lit(1))}
    for band in spec.SCORE_BANDS:
        own = F.col(band.component)
        parts[f"contributing_{band.vital}"] = F.count_if(own > 0)
        parts[f"points_{band.vital}"] = F.sum(own)
        parts[f"decisive_{band.vital}"] = F.count_if(F.col("_total") - own < spec.ALERT_THRESHOLD)
    per_patient = alerted.groupBy("patient_id").agg(*[c.alias(n) for n, c in parts.items()])
    wards = patients.select("patient_id", "ward")
    per_ward = per_patient.join(wards, "patient_id").groupBy("ward").agg(*[F.sum(n).alias(n) for n in parts])
    vitals = F.array(*[F.struct(F.lit(v).alias("vital_type"), *[F.col(f"{k}_{v}").alias(k) for k in
                                ("contributing", "points", "decisive")]) for v in spec.SCORED_VITALS])
    return per_ward.select("ward", "alerted", F.inline(vitals)).select(
        "ward", "vital_type", "alerted", "contributing", "points", "decisive")


def threshold_study(scores: DataFrame, thresholds: tuple[int, ...] = tuple(range(1, spec.CRITICAL_THRESHOLD))) -> DataFrame:
    """What alerting from each of ``thresholds`` on would have announced, and at what price in alarms.

    A patient's crisis is their first critical window. One aggregation finds each patient's first window at
    or above every threshold, and how many there are; thresholds then only meet these few rows.
    """
    score, start = F.col("score"), F.col("window_start")
    per_patient = score_compaction(scores).groupBy("patient_id").agg(
        F.min(F.when(score >= spec.CRITICAL_THRESHOLD, start)).alias("crisis"),
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.min(F.when(score >= t, start)).alias("first"),
                           F.count_if(score >= t).alias("windows")) for t in thresholds]).alias("alarms"),
    )
    rows = per_patient.select("crisis", F.inline("alarms")).withColumn(
        "lead", F.when(F.col("first") < F.col("crisis"), F.unix_micros("crisis") - F.unix_micros("first")))
    # patients with the same lead are one row, so the median is a running count over distinct leads
    leads = rows.groupBy("threshold", "lead").agg(
        F.sum("windows").alias("windows"), F.count("first").alias("alarmed"), F.count("crisis").alias("crises"),
        F.count("lead").alias("announced"), F.count_if(F.col("first").isNotNull() & F.col("crisis").isNull()).alias("false"))
    of_threshold = Window.partitionBy("threshold")
    upto = F.sum("announced").over(of_threshold.orderBy(F.col("lead").asc_nulls_first()))
    reached = leads.withColumn("_half", 2 * upto >= F.sum("announced").over(of_threshold))
    found = reached.groupBy("threshold").agg(
        *[F.sum(c).alias(c) for c in ("windows", "alarmed", "crises", "announced", "false")],
        F.min(F.when(F.col("_half"), F.col("lead"))).alias("median"))
    every = scores.sparkSession.createDataFrame([(t,) for t in thresholds], "threshold int")
    counts = {"alarms": "windows", "alarmed_patients": "alarmed", "crises": "crises", "announced": "announced",
              "false_alarm_patients": "false"}
    return every.join(found, "threshold", "left").select(
        "threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()],
        (F.col("median") / F.lit(float(T.MICROS_PER_MINUTE))).alias("median_lead_minutes"))
