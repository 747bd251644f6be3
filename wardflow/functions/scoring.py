"""Early-warning scoring as column expressions.

Each band function maps a nullable window mean to its points with a ``CASE WHEN`` chain built
from ``spec.SCORE_BANDS``; the null test comes first, so a missing vital scores 0 instead of
falling through to the last band. Bands compare the unrounded mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow import spec


def band_points(value: Column, bands: spec.Bands) -> Column:
    """Points of one vital: 0 when null, else the first band whose upper bound is not exceeded."""
    expr = F.when(value.isNull(), F.lit(0))
    for bound, points in bands.bounds:
        expr = expr.when(value <= F.lit(bound), F.lit(points))
    return expr.otherwise(F.lit(bands.above)).cast("int")


def _bands(vital: str) -> spec.Bands:
    return next(b for b in spec.SCORE_BANDS if b.vital == vital)


def heart_rate_points(value: Column) -> Column:
    return band_points(value, _bands("heart_rate"))


def spo2_points(value: Column) -> Column:
    return band_points(value, _bands("spo2"))


def bp_sys_points(value: Column) -> Column:
    return band_points(value, _bands("blood_pressure_sys"))


def temperature_points(value: Column) -> Column:
    return band_points(value, _bands("temperature"))


def resp_rate_points(value: Column) -> Column:
    return band_points(value, _bands("resp_rate"))


def component_columns(means: dict[str, Column]) -> dict[str, Column]:
    """``{component name: points}`` for the five scored vitals, from ``{vital: mean column}``."""
    return {b.component: band_points(means[b.vital], b) for b in spec.SCORE_BANDS}


def missing_count(means: dict[str, Column]) -> Column:
    """Number of scored vitals without a mean (0..5)."""
    flags = [F.when(means[v].isNull(), 1).otherwise(0) for v in spec.SCORED_VITALS]
    return reduce(lambda a, b: a + b, flags).cast("int")


def total(components: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, components).cast("int")


def risk_level(score: Column) -> Column:
    """LOW 0-4, MEDIUM 5-6, HIGH 7-11, CRITICAL 12 and up."""
    expr = None
    for lowest, level in spec.RISK_LEVELS:
        cond = score >= F.lit(lowest)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr


def severity(score: Column) -> Column:
    """Alert severity: CRITICAL from the critical threshold, else WARNING."""
    return F.when(score >= F.lit(spec.CRITICAL_THRESHOLD), F.lit("CRITICAL")).otherwise(
        F.lit("WARNING")
    )


def alert_message(score: Column, risk: Column, patient_id: Column) -> Column:
    """``EWS score <score> (<risk>) for patient <patient_id>``."""
    return F.format_string("EWS score %d (%s) for patient %s", score, risk, patient_id)


def score_id(patient_id: Column, window_start: Column) -> Column:
    """Deterministic score key: ``<patient_id>:<window start in epoch seconds>``."""
    seconds = F.floor(F.unix_micros(window_start) / F.lit(1_000_000))
    return F.concat(patient_id, F.lit(":"), seconds.cast("string"))
