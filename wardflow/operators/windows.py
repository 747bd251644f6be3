"""Per-patient 5-minute event-time windows, their vital means and their early-warning scores.

Means are exact: readings are summed as ``decimal(28,16)`` and the exact sum is divided by the count
once, so results do not depend on row order or partitioning and a mean that lands on a band bound
scores that band. Only values outside that type's range (1e12 and more) are summed as doubles. One
aggregation computes all six means with conditional sums (a static pivot), which is a single shuffle and
a single state operator on a stream.

All functions accept batch or streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.functions import scoring as S

EXACT = "decimal(28,16)"

WINDOW_VITALS_COLUMNS = (
    "patient_id", "window_start", "window_end", "readings", *spec.VITALS,
)
SCORE_COLUMNS = (
    "score_id", "patient_id", "window_start", "window_end", *spec.VITALS,
    *spec.COMPONENTS, "missing_vitals", "score", "risk_level",
)


def exact_sums(value: Column, name: str) -> list[Column]:
    """Aggregates behind :func:`exact_mean`: the exact sum, and that of values too large for it."""
    exact = value.try_cast(EXACT)
    return [F.sum(exact).alias(f"_sum{name}"), F.sum(F.when(exact.isNull(), value)).alias(f"_far{name}")]


def exact_mean(name: str, count: str) -> Column:
    """Mean of the values summed by :func:`exact_sums` (null without values)."""
    exact, far = F.col(f"_sum{name}").cast("double"), F.col(f"_far{name}")
    total = F.when(far.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + far)
    return F.when(F.col(count) > 0, total / F.col(count))


def _window(time_col: str, duration: str):
    return F.window(F.col(time_col), duration)


def window_means(readings: DataFrame, time_col: str = "event_time",
                 duration: str = spec.WINDOW) -> DataFrame:
    """Long form: one row per patient, window and vital with ``readings`` and exact ``mean``."""
    agg = readings.groupBy(
        "patient_id", _window(time_col, duration).alias("window"), "vital_type"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        *exact_sums(F.col("value"), ""),
    )
    return agg.select(
        "patient_id",
        F.col("window.start").alias("window_start"),
        "vital_type",
        "readings",
        exact_mean("", "readings").alias("mean"),
    )


def vital_sum_aggs() -> list:
    """Aggregates of a window: total count plus exact sum and count of each vital."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for v in spec.VITALS:
        is_v = F.col("vital_type") == F.lit(v)
        aggs += exact_sums(F.when(is_v, F.col("value")), f"_{v}")
        aggs.append(F.count(F.when(is_v, F.lit(1))).alias(f"_n_{v}"))
    return aggs


def window_sums(readings: DataFrame, time_col: str = "event_time",
                duration: str = spec.WINDOW) -> DataFrame:
    """Wide partial state of each patient window (see :func:`vital_sum_aggs`)."""
    return readings.groupBy("patient_id", _window(time_col, duration).alias("window")).agg(
        *vital_sum_aggs()
    )


def _means() -> list:
    return [
        exact_mean(f"_{v}", f"_n_{v}").alias(v)
        for v in spec.VITALS
    ]


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Window rows with the six means (null for a vital without readings)."""
    return sums.select(
        "patient_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "readings",
        *_means(),
    )


def merge_sums(parts: DataFrame, *keys: str) -> DataFrame:
    """Add up partial window sums (see :func:`vital_sum_aggs`) of the same ``keys``."""
    sums = ["readings", *[f"{part}_{v}" for v in spec.VITALS for part in ("_sum", "_far", "_n")]]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def means_from_keyed_sums(sums: DataFrame, start_col: str,
                          seconds: int = spec.WINDOW_SECONDS) -> DataFrame:
    """Like :func:`means_from_sums` for sums grouped by a window-start column."""
    return sums.select(
        "patient_id",
        F.col(start_col).alias("window_start"),
        (F.col(start_col) + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"),
        "readings",
        *_means(),
    )


def window_vitals(readings: DataFrame, time_col: str = "event_time",
                  duration: str = spec.WINDOW) -> DataFrame:
    """One wide row per patient and window with the mean of each vital."""
    return means_from_sums(window_sums(readings, time_col, duration))


def score_windows(vitals: DataFrame) -> DataFrame:
    """Add components, ``missing_vitals``, total ``score``, ``risk_level`` and ``score_id``."""
    means = {v: F.col(v) for v in spec.VITALS}
    comps = S.component_columns(means)
    scored = vitals.withColumns(comps).withColumns(
        {
            "missing_vitals": S.missing_count(means),
            "score": S.total([F.col(c) for c in spec.COMPONENTS]),
        }
    )
    return scored.withColumns(
        {
            "risk_level": S.risk_level(F.col("score")),
            "score_id": S.score_id(F.col("patient_id"), F.col("window_start")),
        }
    )


def window_scores(readings: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Scored windows of typed readings, in the column order of the score table."""
    return score_windows(window_vitals(readings, time_col)).select(*SCORE_COLUMNS)


def features() -> Column:
    """The six means of a score row as a JSON object; null means are kept as JSON null."""
    payload = F.struct(*[F.col(v).alias(spec.FEATURE_KEYS[v]) for v in spec.VITALS])
    return F.to_json(payload, {"ignoreNullFields": "false"})


def features_json(scores: DataFrame) -> DataFrame:
    """``score_id, features`` of every score row."""
    return scores.select("score_id", features().alias("features"))


def window_completeness(readings: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Readings, vitals present, scored vitals missing and per-vital counts of each window."""
    sums = window_sums(readings, time_col)
    present = [F.when(F.col(f"_n_{v}") > 0, 1).otherwise(0) for v in spec.VITALS]
    missing = [F.when(F.col(f"_n_{v}") == 0, 1).otherwise(0) for v in spec.SCORED_VITALS]
    entries = F.array(*[F.struct(F.lit(v).alias("k"), F.col(f"_n_{v}").alias("v"))
                        for v in spec.VITALS])
    per_vital = F.map_from_entries(F.filter(entries, lambda e: e["v"] > 0))
    return sums.select(
        "patient_id",
        F.col("window.start").alias("window_start"),
        "readings",
        S.total(present).alias("vitals_present"),
        S.total(missing).alias("missing_scored"),
        per_vital.alias("per_vital"),
    )


def missed_alerts(scores: DataFrame, carry_minutes: int = 30) -> DataFrame:
    """Windows that would have alerted if a missing vital had been as it was measured last.

    A scored vital without readings counts as healthy. Here the patient's newest mean of it is carried
    over from a window at most ``carry_minutes`` earlier; carried means are never carried on. Returns
    windows below the alert threshold that reach it with the points of the carried means.
    """
    recent = Window.partitionBy("patient_id").orderBy(F.unix_seconds("window_start")).rangeBetween(-60 * carry_minutes, -1)
    carried = {v: F.when(F.col(v).isNull(), F.last(v, ignorenulls=True).over(recent)) for v in spec.SCORED_VITALS}
    rows = scores.select("patient_id", "window_start", "score", "missing_vitals",
                         *[c.alias(v) for v, c in carried.items()]).where(
        (F.col("missing_vitals") > 0) & (F.col("score") < spec.ALERT_THRESHOLD))
    points = [F.struct(F.lit(b.vital).alias("vital"), F.when(F.col(b.vital).isNotNull(), S.band_points(F.col(b.vital), b))
                       .alias("points")) for b in spec.SCORE_BANDS]
    found = rows.withColumn("_points", F.filter(F.array(*points), lambda p: p["points"].isNotNull()))
    total = F.aggregate("_points", F.col("score"), lambda n, p: n + p["points"])
    return found.withColumn("carried_score", total).where(F.col("carried_score") >= spec.ALERT_THRESHOLD).select(
        "patient_id", "window_start", "score", "carried_score", F.map_from_entries("_points").alias("carried_points"))
