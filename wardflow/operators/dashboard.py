"""Dashboard and population figures: summary, risk mix, per-ward figures and reading statistics.

Joins with the patient table happen after the readings or alerts are reduced to one row per
patient (or patient and hour), so a patient with a large share of the rows is pre-aggregated
before any shuffle on ``patient_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import time as T
from wardflow.operators.decode import keep_registered, valid_readings
from wardflow.operators.scores import latest_scores
from wardflow.operators.windows import EXACT


def round_half_up_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 decimals, from the exact ratio.

    Integer arithmetic: ``(200 * |total| + count) div (2 * count)`` hundredths, then the sign.
    """
    t = total.cast("long")
    n = count.cast("long")
    hundredths = F.floor((F.lit(200) * F.abs(t) + n) / (F.lit(2) * n))
    return F.when(n > 0, F.signum(t) * hundredths / F.lit(100.0))


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row (union, then one aggregate).

    Each part must hold exactly one row (a global aggregate always does); no join is needed.
    """
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = [c for p in parts for c in p.columns]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Patients per risk level of their newest score (levels as stored, case-sensitive)."""
    return latest_scores(scores).groupBy("risk_level").agg(F.count(F.lit(1)).alias("patients"))


def summary(patients: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: patients, active alerts, mean newest score and patients per newest risk level."""
    total = patients.agg(F.count(F.lit(1)).alias("total_patients"))
    active = alerts.agg(
        F.count(F.when(F.col("acknowledged") == F.lit(False), 1)).alias("active_alerts")
    )
    by_risk = risk_distribution(scores)
    latest = latest_scores(scores).agg(
        F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n")
    ).select(F.coalesce(round_half_up_ratio(F.col("_sum"), F.col("_n")), F.lit(0.0)).alias("avg_score"))
    # one entry per distinct risk text; the map is the row this query returns
    risk_map = by_risk.where(F.col("risk_level").isNotNull()).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("risk_level", F.col("patients").cast("long"))))
        ).alias("patients_by_risk")
    ).select(
        F.coalesce(F.col("patients_by_risk"), F.create_map().cast("map<string,bigint>")).alias("patients_by_risk")
    )
    return one_row(total, active, latest, risk_map).select(
        F.col("total_patients").cast("long"), F.col("active_alerts").cast("long"),
        F.col("avg_score").cast("double"), "patients_by_risk",
    )


def ward_figures(patients: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per ward: patients, scored patients, mean newest score, critical patients, active alerts."""
    latest = latest_scores(scores).select(
        "patient_id", F.col("score").alias("_score"), F.col("risk_level").alias("_risk")
    )
    active_per_patient = alerts.where(F.col("acknowledged") == F.lit(False)).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_active")
    )
    p = patients.select("patient_id", "ward").join(latest, "patient_id", "left").join(
        active_per_patient, "patient_id", "left"
    )
    g = p.groupBy("ward").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("_score").alias("scored"),
        F.sum("_score").alias("_sum"),
        F.count(F.when(F.col("_risk") == F.lit("CRITICAL"), 1)).alias("critical"),
        F.coalesce(F.sum("_active"), F.lit(0)).alias("active_alerts"),
    )
    return g.select(
        "ward", "patients", "scored",
        round_half_up_ratio(F.col("_sum"), F.col("scored")).alias("avg_score"),
        "critical", F.col("active_alerts").cast("long").alias("active_alerts"),
    )


def _patient_wards(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("patient_id").isNotNull()).select("patient_id", "ward")


def ward_vital_hourly(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Hourly mean of each vital per ward, from accepted readings (exact decimal sums)."""
    per_patient = valid_readings(records).groupBy(
        "patient_id", T.utc_hour(F.col("event_time")).alias("hour_start"), "vital_type"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("value").cast(EXACT)).alias("_s"))
    with_ward = per_patient.join(_patient_wards(patients), "patient_id")
    g = with_ward.groupBy("ward", "hour_start", "vital_type").agg(
        F.sum("_n").alias("readings"), F.sum("_s").alias("_s")
    )
    return g.select(
        "ward", "hour_start", "vital_type", F.col("readings").cast("long"),
        (F.col("_s").cast("double") / F.col("readings")).alias("mean"),
    )


def active_patients(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct monitored patients per ward and UTC hour of event time.

    Counted exactly as two partially aggregated steps (distinct patient-hours, then a count),
    which is within any approximation bound and needs no per-group set in memory.
    """
    hours = valid_readings(records).select(
        "patient_id", T.utc_hour(F.col("event_time")).alias("hour_start")
    ).distinct()
    return hours.join(_patient_wards(patients), "patient_id").groupBy("ward", "hour_start").agg(
        F.count(F.lit(1)).alias("patients")
    )


def vital_quantiles(records: DataFrame, patients: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vital: exact reading count and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at most n / accuracy),
    so a vital with most of the rows is combined from per-task sketches.
    """
    acc = keep_registered(valid_readings(records), patients)
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return acc.groupBy("vital_type").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "vital_type", "readings",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def ingest_lag(records: DataFrame, patients: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: seconds from measurement to broker arrival, approximate p50 and p99, exact max."""
    acc = keep_registered(valid_readings(records), patients).select(
        "topic", T.seconds_between(F.col("arrival_time"), F.col("event_time")).alias("_lag")
    )
    q = F.percentile_approx("_lag", [0.5, 0.99], accuracy)
    return acc.groupBy("topic").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.max("_lag").alias("max_seconds")
    ).select(
        "topic", "readings", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p99_seconds"),
        "max_seconds",
    )


def hourly_history(scores: DataFrame, alerts: DataFrame, acks: DataFrame, first: Column, last: Column) -> DataFrame:
    """The dashboard as it stood at every full hour from ``first`` to ``last``.

    Nothing is looked up per hour. A patient's newest known score changes at some hours only; each change
    adds the new score to the figures and takes the old one off, and an alert adds one when it is created
    and takes it off at its first request. The sums of all changes up to an hour are its figures, so every
    table is read once.
    """
    def hour(t: Column) -> Column:
        """The first hour of the period that knows of something at ``t``; null after the period."""
        up = T.utc_hour(t - F.make_dt_interval(secs=F.lit(0.000001))) + F.make_dt_interval(hours=F.lit(1))
        return F.when(up <= last, F.greatest(up, first))

    known = scores.withColumn("as_of", hour(F.col("created_at"))).where(F.col("as_of").isNotNull())
    order = Window.partitionBy("patient_id").orderBy("as_of")
    newest = known.groupBy("patient_id", "as_of").agg(
        F.max(F.struct("window_start", "created_at", "id", "score", "risk_level")).alias("_own")
    ).withColumn("_now", F.max("_own").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = newest.withColumn("_old", F.lag("_now").over(order)).where(~F.col("_now").eqNullSafe(F.col("_old")))

    def change(row: str, sign: int) -> Column:
        return F.struct(F.col(f"{row}.risk_level").alias("risk_level"), F.lit(sign).cast("long").alias("patients"),
                        (F.col(f"{row}.score") * sign).cast("long").alias("score"), F.lit(0).cast("long").alias("active"))

    changes = steps.select("as_of", F.inline(F.when(F.col("_old").isNull(), F.array(change("_now", 1)))
                                             .otherwise(F.array(change("_now", 1), change("_old", -1)))))

    asked = acks.groupBy(F.col("alert_id").alias("id")).agg(F.min("requested_at").alias("_asked"))
    opened = hour(F.col("created_at"))
    spans = alerts.join(asked, "id", "left").where(F.col("_asked").isNotNull() | ~F.col("acknowledged")).select(
        opened.alias("_open"), hour(F.col("_asked")).alias("_closed")).where(
        F.col("_open").isNotNull() & (F.col("_closed").isNull() | (F.col("_open") < F.col("_closed"))))
    no = F.lit(0).cast("long")
    counted = spans.select(F.explode(F.array(
        F.struct(F.col("_open").alias("as_of"), F.lit(1).cast("long").alias("active")),
        F.struct(F.col("_closed").alias("as_of"), F.lit(-1).cast("long").alias("active")))).alias("_c")).select(
        "_c.as_of", F.lit(None).cast("string").alias("risk_level"), no.alias("patients"), no.alias("score"), "_c.active"
    ).where(F.col("as_of").isNotNull())

    every = scores.sparkSession.range(1).select(
        first.alias("as_of"), F.lit(None).cast("string").alias("risk_level"), no.alias("patients"), no.alias("score"), no.alias("active"))
    sums = ("patients", "score", "active")
    per_hour = changes.unionByName(counted).groupBy("as_of", "risk_level").agg(*[F.sum(c).alias(c) for c in sums])
    # from here on there is one row per hour and risk level; each counts for all hours that follow
    lasting = per_hour.unionByName(every).withColumn(
        "as_of", F.explode(F.sequence("as_of", last, F.make_dt_interval(hours=F.lit(1)))))
    levels = lasting.groupBy("as_of", "risk_level").agg(*[F.sum(c).alias(c) for c in sums])
    of_level = F.when(F.col("risk_level").isNotNull() & (F.col("patients") > 0), F.struct("risk_level", "patients"))
    return levels.groupBy("as_of").agg(
        *[F.sum(c).alias(c) for c in sums], F.map_from_entries(F.array_sort(F.collect_list(of_level))).alias("patients_by_risk")
    ).select(
        "as_of", F.col("patients").alias("scored_patients"),
        F.coalesce(round_half_up_ratio(F.col("score"), F.col("patients")), F.lit(0.0)).alias("avg_score"),
        "patients_by_risk", F.col("active").alias("active_alerts"))
