"""Patient registry queries: lookup, detail, paging, age baselines and registration checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.operators.scores import latest_scores

PATIENT_COLUMNS = ("patient_id", "name", "age", "gender", "ward", "admitted_at")


def lookup(patients: DataFrame, patient_id: str) -> DataFrame:
    """The registration row whose id equals ``patient_id`` exactly; empty when not registered."""
    return patients.where(F.col("patient_id") == F.lit(patient_id)).select(*PATIENT_COLUMNS)


def detail(patients: DataFrame, scores: DataFrame) -> DataFrame:
    """Every patient with their newest score, or nulls when never scored."""
    latest = latest_scores(scores).select(
        "patient_id",
        F.col("id").alias("latest_score_id"),
        F.col("score").alias("latest_score"),
        F.col("risk_level").alias("latest_risk_level"),
        F.col("window_start").alias("latest_window_start"),
    )
    return patients.join(latest, "patient_id", "left").select(
        *PATIENT_COLUMNS, "latest_score_id", "latest_score", "latest_risk_level", "latest_window_start"
    )


def page(patients: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """Patients ordered by id as text, rows ``offset + 1 .. offset + limit``, with ``position``."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    rows = patients.select(*PATIENT_COLUMNS).orderBy("patient_id").offset(offset).limit(limit)
    # only the page's own rows are numbered in one task
    place = F.row_number().over(Window.orderBy("patient_id")) + F.lit(offset)
    return rows.select(place.cast("long").alias("position"), *PATIENT_COLUMNS)


def valid_age(age: Column) -> Column:
    return age.isNotNull() & (age > 0) & (age < 120)


def baselines(patients: DataFrame) -> DataFrame:
    """Expected mean, standard deviation and unit of every vital, from the patient's age."""
    spec_rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("vital_type"), F.lit(b[0]).alias("b0"), F.lit(b[1]).alias("b1"),
                F.lit(b[2]).alias("std"), F.lit(spec.UNITS[v]).alias("unit"),
            )
            for v, b in spec.BASELINES.items()
        ]
    )
    rows = patients.where(valid_age(F.col("age"))).select(
        "patient_id", "age", F.explode(spec_rows).alias("_s")
    )
    a = F.col("age") / F.lit(60.0)
    return rows.select(
        "patient_id", "_s.vital_type",
        (F.col("_s.b0") + F.col("_s.b1") * a).alias("mean"),
        F.col("_s.std").alias("std"), F.col("_s.unit").alias("unit"),
    )


def constraint_rules(patients: DataFrame) -> Column:
    """Sorted names of the declared constraints a patient row breaks (empty array when none)."""
    L = F.char_length
    rules = [
        ("age_null", F.col("age").isNull()),
        ("age_range", F.col("age").isNotNull() & ~valid_age(F.col("age"))),
        ("gender_length", L("gender") > spec.GENDER_MAX),
        ("gender_null", F.col("gender").isNull()),
        ("name_length", L("name") > spec.NAME_MAX),
        ("name_null", F.col("name").isNull()),
        ("patient_id_length", L("patient_id") > spec.PATIENT_ID_MAX),
        ("ward_length", L("ward") > spec.WARD_MAX),
        ("ward_null", F.col("ward").isNull()),
    ]
    return _rule_array(rules)


def _rule_array(rules: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules)])
    return F.filter(arr, lambda x: x.isNotNull())


def validate_registrations(patients: DataFrame, load_time: Column) -> tuple[DataFrame, DataFrame]:
    """Split a registration feed into (valid rows, rejected rows with ``violations``).

    A repeated ``patient_id`` makes all of its rows invalid (``duplicate_patient_id``). A null
    admission time becomes ``load_time``; other values are kept exactly as given.
    """
    # copies per id: a partially aggregated count joined back (skew-split if one id is hot)
    copies = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_copies"))
    counted = patients.join(copies, patients["patient_id"].eqNullSafe(copies["patient_id"])).drop(
        copies["patient_id"]
    )
    rules = constraint_rules(counted)
    dup = F.when(F.col("_copies") > 1, F.array(F.lit("duplicate_patient_id"))).otherwise(
        F.array().cast("array<string>")
    )
    checked = counted.withColumn("violations", F.array_sort(F.array_union(rules, dup)))
    valid = with_defaults(
        checked.where(F.size("violations") == 0).select(*PATIENT_COLUMNS),
        {"admitted_at": load_time},
    ).select(*PATIENT_COLUMNS)
    rejected = checked.where(F.size("violations") > 0).select(*PATIENT_COLUMNS, "violations")
    return valid, rejected


def patient_key(index: Column) -> Column:
    """Patient id of a 0-based registration index: ``P`` + index + 1, at least three digits.

    ``format_string`` widens past three digits (``P1000``) where ``lpad`` would cut the number.
    """
    return F.format_string("P%03d", index + F.lit(1))


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill column defaults: a missing column is added, a null value replaced.

    Typical use: ``{"admitted_at": load_time}`` for patients, ``{"acknowledged": lit(False)}``
    for alerts, ``{"ingested_at": current_timestamp()}`` for readings.
    """
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), value))
        else:
            out = out.withColumn(name, value)
    return out


def learned_baselines(windows: DataFrame, patients: DataFrame) -> DataFrame:
    """Each vital's normal level by age, and its spread, from the means of calm ``windows``.

    The level is ``intercept + slope * (age / 60)``, the line with the least squared error; ``std`` is the root
    of its mean squared error. Only LOW windows of patients with a valid age and means inside the vital's range
    count. As all windows of a patient share one age, they meet the line as one row per patient.
    """
    aged = patients.where((F.col("age") > 0) & (F.col("age") < 120)).select("patient_id", (F.col("age") / 60).alias("a"))
    aggs = []
    for v in spec.VITALS:
        inside = F.when(F.col(v).between(*spec.RANGES[v]), F.col(v))
        aggs.append(F.struct(F.lit(v).alias("vital_type"), F.count(inside).alias("n"), F.avg(inside).alias("mean"),
                             F.var_pop(inside).alias("spread")).alias(v))
    calm = windows.where(F.col("risk_level") == "LOW").groupBy("patient_id").agg(*aggs)
    points = calm.join(aged, "patient_id").select("a", F.inline(F.array(*spec.VITALS))).where(F.col("n") > 0)
    n, a, y = F.col("n"), F.col("a"), F.col("mean")
    centre = points.groupBy("vital_type").agg(
        F.sum(n).alias("windows"), F.count(F.lit(1)).alias("patients"),
        (F.sum(n * a) / F.sum(n)).alias("_a"), (F.sum(n * y) / F.sum(n)).alias("_y"),
        (F.min(a) == F.max(a)).alias("_flat"))
    da, dy = a - F.col("_a"), y - F.col("_y")
    sums = points.join(F.broadcast(centre), "vital_type").groupBy("vital_type", *centre.columns[1:]).agg(
        F.sum(n * da * da).alias("_aa"), F.sum(n * da * dy).alias("_ay"), F.sum(n * (dy * dy + F.col("spread"))).alias("_yy"))
    slope = F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col("_ay") / F.nullif("_aa", F.lit(0.0)))
    fitted = sums.withColumn("slope", slope).select(
        "vital_type", "windows", "patients", (F.col("_y") - F.col("slope") * F.col("_a")).alias("intercept"), "slope",
        F.sqrt(F.greatest(F.lit(0.0), F.col("_yy") - F.col("slope") * F.col("_ay")) / F.col("windows")).alias("std"))
    every = windows.sparkSession.createDataFrame([(v,) for v in spec.VITALS], "vital_type string")
    return every.join(fitted, "vital_type", "left").select(
        "vital_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("windows", "patients")],
        "intercept", "slope", "std")
