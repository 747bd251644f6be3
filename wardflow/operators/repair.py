"""Repairing broker messages whose only fault is spelling or the unit of a temperature.

Some monitors write patient ids in lower case, name the fields ``reading`` and ``units``, quote their numbers or
report degrees Fahrenheit. Such messages are repaired and then judged by the same rules as all others.
Repairing a repaired message changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import messages as M
from wardflow.operators.decode import READING_COLUMNS, registered_ids

# fields of type variant keep the difference between a JSON null and an absent field
PAYLOAD_SCHEMA = ("array<struct<patient_id:variant, vital_type:variant, value:variant, unit:variant, timestamp:string, "
                  "reading:variant, units:variant>>")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FAHRENHEIT, CELSIUS = "°F", "°C"


def celsius(fahrenheit: Column) -> Column:
    """Degrees Celsius with one decimal, ties away from zero; computed exactly, in decimals."""
    return F.round((fahrenheit.try_cast("decimal(26,16)") - F.lit(32)) * F.lit(5) / F.lit(9), 1).cast("double")


def _reason(checks: dict[str, Column], registered: str) -> Column:
    return F.coalesce(checks["pre_reason"], F.when(F.col(registered).isNull(), F.lit(M.UNKNOWN_PATIENT)), checks["post_reason"])


def repaired_messages(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Every broker record, judged as it came and as repaired.

    ``reason`` and the reading columns are those after repair. ``old_reason`` and ``old_value`` are those before it;
    ``repaired`` marks readings that are accepted only now, or whose temperature was converted.
    """
    keep = ("topic", "partition", "offset", "arrival_time", "raw")
    parsed = records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
                            M.payload_text(F.col("value")).alias("raw")) \
        .withColumn("_p", M.parse_object(F.col("raw"), PAYLOAD_SCHEMA))
    p = F.col("_p")
    value = F.coalesce(p["value"], p["reading"])
    text = F.when(M.is_json_string(value), M.as_string(value))
    given = M.typed_fields(p) | {
        "_unit": M.as_string(p["unit"]),
        "_new_number": F.when(M.is_json_number(value), M.as_double(value)).when(text.rlike(JSON_NUMBER), text.try_cast("double")),
        "_new_unit": M.as_string(F.coalesce(p["unit"], p["units"])),
    }
    # out of a one-row generator, so that no filter or join condition repeats the parse
    fields = parsed.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in given.items()]))))

    ids = registered_ids(patients)
    known = fields.join(ids.select(F.col("patient_id").alias("_pid"), F.lit(True).alias("_known")), "_pid", "left") \
        .withColumn("_new_pid", F.when(F.col("_known"), F.col("_pid")).otherwise(F.translate(F.trim("_pid"), LOWER, UPPER)))
    known = known.join(ids.select(F.col("patient_id").alias("_new_pid"), F.lit(True).alias("_new_known")), "_new_pid", "left") \
        .withColumn("_new_vital", F.translate(F.trim("_vital"), UPPER, LOWER))
    known = known.withColumn("converted", F.coalesce(
        (F.col("_new_vital") == "temperature") & (F.col("_new_unit") == FAHRENHEIT) & F.col("_new_number").isNotNull(), F.lit(False)))

    before = {n: F.col(n) for n in M.typed_fields(p)}
    old = M.decoded_columns(before)
    new = M.decoded_columns(before | {
        "_pid": F.col("_new_pid"), "_vital": F.col("_new_vital"),
        "_number": F.when(F.col("converted"), celsius(F.col("_new_number"))).otherwise(F.col("_new_number")),
        "_unit": F.when(F.col("converted"), F.lit(CELSIUS)).otherwise(F.col("_new_unit"))})
    return known.select(
        *keep, *[new[c].alias(c) for c in ("patient_id", "vital_type", "value", "unit", "event_time")],
        _reason(new, "_new_known").alias("reason"), _reason(old, "_known").alias("old_reason"),
        old["value"].alias("old_value"), "converted",
    ).withColumn("repaired", F.col("reason").isNull() & (F.col("old_reason").isNotNull() | F.col("converted"))).drop("converted")


def readings_before(judged: DataFrame) -> DataFrame:
    """The readings that were accepted without repairs, as they came."""
    return judged.where(F.col("old_reason").isNull()).withColumn("value", F.col("old_value")).select(*READING_COLUMNS)


def readings_after(judged: DataFrame) -> DataFrame:
    """The readings that are accepted after repairs."""
    return judged.where(F.col("reason").isNull()).select(*READING_COLUMNS)
