"""Decode broker records into typed readings and split accepted from rejected records.

A record is accepted when its payload is a JSON object whose ``patient_id`` is a string naming a
registered patient exactly, whose ``vital_type`` is exactly one of the six vitals, whose ``value``
is a finite JSON number below 1e9 in magnitude and whose ``timestamp`` is an ISO-8601 instant with
a zone. Every other record is rejected with the first check it fails.

The patient lookup is the only join. Operators that aggregate readings should call
:func:`valid_readings` (every check except the lookup), aggregate, and only then keep registered
patients with :func:`keep_registered`, so the join runs on the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import messages as M

READING_COLUMNS = (
    "topic", "partition", "offset", "patient_id", "vital_type", "value", "unit",
    "event_time", "arrival_time",
)


def parse_messages(records: DataFrame) -> DataFrame:
    """Broker records with decoded fields, ``raw`` payload text and the lookup-free reasons."""
    parsed = records.select(
        "topic", "partition", "offset", "key",
        F.col("timestamp").alias("arrival_time"),
        M.payload_text(F.col("value")).alias("raw"),
    ).withColumn("_p", M.parse_payload(F.col("raw")))
    keep = ("topic", "partition", "offset", "key", "arrival_time", "raw")
    typed_cols = M.typed_fields(F.col("_p"))
    typed = parsed.select(*keep, *[c.alias(n) for n, c in typed_cols.items()])
    cols = M.decoded_columns({n: F.col(n) for n in typed_cols})
    # The decoded fields come out of a one-row generator: filters on them cannot be pushed below
    # it, which would copy the JSON parse into every filter condition.
    fields = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return typed.select(*keep, fields)


def registered_ids(patients: DataFrame) -> DataFrame:
    """Distinct registered patient ids (null ids never match)."""
    return patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()


def keep_registered(df: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals a registered patient id exactly (a semi-join)."""
    ids = registered_ids(patients).withColumnRenamed("patient_id", key)
    return df.join(ids, on=key, how="left_semi")


def valid_readings(records: DataFrame) -> DataFrame:
    """Records passing every check except the patient lookup, as reading columns."""
    parsed = parse_messages(records)
    return parsed.where(F.col("pre_reason").isNull() & F.col("post_reason").isNull()).select(
        *READING_COLUMNS
    )


def accepted_readings(records: DataFrame, patients: DataFrame) -> DataFrame:
    """One typed reading per accepted record; redelivered copies are kept as separate rows."""
    return keep_registered(valid_readings(records), patients).select(*READING_COLUMNS)


def classify_messages(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when accepted) and the decoded reading columns."""
    parsed = parse_messages(records)
    ids = registered_ids(patients).select(
        F.col("patient_id").alias("_registered_id"), F.lit(True).alias("_registered")
    )
    joined = parsed.join(ids, parsed["patient_id"] == ids["_registered_id"], "left")
    reason = F.coalesce(
        F.col("pre_reason"),
        F.when(~F.coalesce(F.col("_registered"), F.lit(False)), F.lit(M.UNKNOWN_PATIENT)),
        F.col("post_reason"),
    )
    return joined.withColumn("reason", reason).drop("_registered_id", "_registered")


def rejected_messages(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Quarantine rows: ``topic, partition, offset, reason, raw`` for every rejected record."""
    return (
        classify_messages(records, patients)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", "raw")
    )
