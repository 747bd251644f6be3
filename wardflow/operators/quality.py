"""Data-quality checks: broken references, declared constraints, repeated natural keys, and the
PASS/FAIL quality log that summarises them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import time as T
from wardflow.operators.decode import classify_messages, registered_ids
from wardflow.operators.patients import _rule_array, constraint_rules
from wardflow.operators.readings import COPY_KEY, classify_history
from wardflow.operators.scores import audited_scores


def _orphans(child: DataFrame, ref: str, parent: DataFrame, parent_key: str, row_id: str,
             relation: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``ref`` matches no ``parent_key``.

    The distinct reference values are checked first (a small table), and only the few values
    that match nothing are joined back to the rows.
    """
    refs = child.select(F.col(ref).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = parent.select(F.col(parent_key).alias("_v")).where(F.col("_v").isNotNull())
    missing = refs.join(keys, "_v", "left_anti")
    rows = child.select(F.col(row_id).alias("row_id"), F.col(ref).alias("_v")).join(missing, "_v", "left_semi")
    return rows.select(
        F.lit(relation).alias("relation"), F.col("row_id").cast("long"),
        F.col("_v").cast("string").alias("missing_value"),
    )


def orphan_rows(patients: DataFrame, history: DataFrame, scores: DataFrame, alerts: DataFrame,
                acks: DataFrame) -> DataFrame:
    """Every row whose patient, score or alert reference points at nothing."""
    parts = [
        _orphans(history, "patient_id", patients, "patient_id", "id", "vital_signs.patient_id"),
        _orphans(scores, "patient_id", patients, "patient_id", "id", "ews_scores.patient_id"),
        _orphans(alerts, "patient_id", patients, "patient_id", "id", "alerts.patient_id"),
        _orphans(alerts, "ews_score_id", scores, "id", "id", "alerts.ews_score_id"),
        _orphans(acks, "alert_id", alerts, "id", "request_id", "alert_acks.alert_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations(df: DataFrame, table: str, key: Column, rules: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), key.alias("row_key"), rules.alias("violations")
    ).where(F.size("violations") > 0)


def constraint_violations(patients: DataFrame, history: DataFrame, scores: DataFrame,
                          alerts: DataFrame) -> DataFrame:
    """Rows breaking declared NOT NULL, length or range rules, with all broken rule names."""
    L = F.char_length
    hist_rules = _rule_array([
        ("unit_length", L("unit") > spec.UNIT_MAX),
        ("vital_type_length", L("vital_type") > spec.VITAL_TYPE_MAX),
    ])
    score_rules = _rule_array([
        ("risk_level_length", L("risk_level") > spec.RISK_LEVEL_MAX),
        ("score_range", F.col("score") < 0),
    ])
    alert_rules = _rule_array([
        ("alert_type_length", L("alert_type") > spec.ALERT_TYPE_MAX),
        ("severity_length", L("severity") > spec.SEVERITY_MAX),
    ])
    idtext = F.col("id").cast("string")
    return (
        _violations(patients, "patients", F.col("patient_id"), constraint_rules(patients))
        .unionByName(_violations(history, "vital_signs", idtext, hist_rules))
        .unionByName(_violations(scores, "ews_scores", idtext, score_rules))
        .unionByName(_violations(alerts, "alerts", idtext, alert_rules))
    )


def duplicate_keys(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Natural keys held by more than one row, with the number of distinct values among them."""
    h = history.groupBy("patient_id", "vital_type", F.col("recorded_at").alias("at")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("value").alias("distinct_values")
    ).where(F.col("copies") > 1).select(F.lit("vital_signs").alias("table_name"), "*")
    s = scores.groupBy("patient_id", F.col("window_start").alias("at")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("score").alias("distinct_values")
    ).where(F.col("copies") > 1).select(
        F.lit("ews_scores").alias("table_name"), "patient_id",
        F.lit(None).cast("string").alias("vital_type"), "at", "copies", "distinct_values",
    )
    return h.unionByName(s)


def quality_checks(patients: DataFrame, history: DataFrame, scores: DataFrame, alerts: DataFrame,
                   records: DataFrame, run_date: Column) -> DataFrame:
    """One row per check: ``check_name, status, violations, checked, run_date``.

    All checks of a table come from one aggregation over it.
    """
    known = registered_ids(patients).select(F.col("patient_id").alias("_p"))
    orphan = F.col("patient_id").isNotNull() & F.col("_p").isNull()

    def checks(rows: DataFrame, rows_each: Column, **violations: Column) -> DataFrame:
        """Sum of ``rows_each`` over ``rows``, and of each of ``violations``."""
        sums = rows.agg(F.sum(rows_each).alias("_checked"), *[F.sum(v).alias(n) for n, v in violations.items()])
        return sums.select(F.inline(F.array(*[F.struct(
            F.lit(n).alias("check_name"), F.coalesce(n, F.lit(0)).cast("long").alias("violations"),
            F.coalesce("_checked", F.lit(0)).cast("long").alias("checked")) for n in violations])))

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    # copies of a reading are one row with their number before the patients are looked up
    copies = history.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    readings = copies.join(known, copies["patient_id"] == known["_p"], "left")
    audited = audited_scores(scores, keep=("patient_id",))
    rated = audited.join(known, audited["patient_id"] == known["_p"], "left")
    n, one = F.col("_n"), F.lit(1)
    found = [
        checks(patients, one, patients_constraints=flag(F.size(constraint_rules(patients)) > 0)),
        checks(readings, n, vital_signs_orphan_patient=flag(orphan) * n,
               vital_signs_unknown_vital=flag(~F.coalesce(F.col("vital_type").isin(*spec.VITALS), F.lit(False))) * n,
               vital_signs_duplicate_reading=n - 1),
        checks(rated, one, ews_scores_orphan_patient=flag(orphan),
               ews_scores_score_mismatch=flag(F.col("reason").isNotNull())),
        checks(unlinked_alerts(alerts, patients, scores), one, alerts_orphan_patient=flag(orphan),
               alerts_orphan_score=flag(F.col("ews_score_id").isNotNull() & F.col("_s").isNull()),
               alerts_null_acknowledged=flag(F.col("acknowledged").isNull())),
        checks(classify_messages(records, patients), one, messages_rejected=flag(F.col("reason").isNotNull())),
    ]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(
        "check_name", F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "violations", "checked", run_date.alias("run_date"))


def _daily(name: str, rows: DataFrame, at: str) -> DataFrame:
    """One row per UTC date of ``at``: rows checked, faulty ones, and how many have each ``reason``."""
    counts = rows.where(F.col(at).isNotNull()).groupBy(T.utc_date(F.col(at)).alias("run_date"), "reason").agg(
        F.count(F.lit(1)).alias("n"))
    cause = F.when(F.col("reason").isNotNull(), F.struct("reason", "n"))
    faulty = F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("n"))), F.lit(0))
    return counts.groupBy("run_date").agg(
        F.sum("n").alias("checked"), faulty.alias("violations"),
        F.map_from_entries(F.array_sort(F.collect_list(cause))).alias("details"),
    ).select(F.lit(name).alias("check_name"), "run_date",
             F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
             "checked", "violations", "details")


def unlinked_alerts(alerts: DataFrame, patients: DataFrame, scores: DataFrame) -> DataFrame:
    """Every alert with the first ``reason`` why it leads nowhere: its patient, or its score row, is missing."""
    known = registered_ids(patients).select(F.col("patient_id").alias("_p"))
    ids = scores.select(F.col("id").alias("_s"))
    joined = alerts.join(known, alerts["patient_id"] == known["_p"], "left").join(
        ids, F.col("ews_score_id") == F.col("_s"), "left")
    return joined.withColumn("reason", F.when(F.col("_p").isNull(), F.lit("unknown_patient"))
                             .when(F.col("ews_score_id").isNull(), F.lit("no_score"))
                             .when(F.col("_s").isNull(), F.lit("unknown_score")))


def daily_checks(patients: DataFrame, history: DataFrame, scores: DataFrame, alerts: DataFrame,
                 records: DataFrame) -> DataFrame:
    """Four checks per UTC date, each in one pass over its table, with the causes of the violations.

    A faulty row counts once, under the first reason that applies.
    """
    return (
        _daily("messages_rejected", classify_messages(records, patients), "arrival_time")
        .unionByName(_daily("readings_invalid", classify_history(history, patients), "recorded_at"))
        .unionByName(_daily("scores_inconsistent", audited_scores(scores, keep=("window_start",)), "window_start"))
        .unionByName(_daily("alerts_unlinked", unlinked_alerts(alerts, patients, scores), "created_at")))
