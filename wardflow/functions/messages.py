"""Parsing and validation of broker message payloads.

A payload is UTF-8 JSON with ``patient_id``, ``vital_type``, ``value``, ``unit`` and
``timestamp``. ``patient_id``, ``vital_type`` and ``value`` are parsed into VARIANT values so
that their JSON type is kept: a quoted number is a string, not a number, and a bare ``NaN`` or ``Infinity`` is a
(non-finite) number rather than broken JSON. The text fields are parsed as strings; a non-string
token there comes back as its JSON text, which never passes the timestamp check. Everything runs as built-in expressions, so decoding is
whole-stage generated and works the same on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow import spec

PAYLOAD_SCHEMA = (
    "array<struct<patient_id:variant, vital_type:variant, value:variant, unit:string, "
    "timestamp:string>>"
)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# ISO-8601 instant with an explicit zone: date, 'T', time, up to six fraction digits, Z or +-HH:MM.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Reject reasons, in the order they are checked.
MALFORMED_JSON = "malformed_json"
MISSING_PATIENT = "missing_patient"
UNKNOWN_PATIENT = "unknown_patient"
UNKNOWN_VITAL = "unknown_vital"
BAD_VALUE = "bad_value"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (MALFORMED_JSON, MISSING_PATIENT, UNKNOWN_PATIENT, UNKNOWN_VITAL, BAD_VALUE, BAD_TIMESTAMP)


def payload_text(value: Column) -> Column:
    return value.cast("string")


def parse_object(text: Column, schema: str) -> Column:
    """Struct of a JSON object's fields, or null when the text is not exactly one JSON object.

    ``schema`` is an array of the struct. The parser stops after the first value of a text. Here the text
    is the first of two elements of an array: anything after the object breaks the array or adds an element,
    unless it closes the array itself. Such a text cannot also be a field's value in an object, which is
    checked for the few texts that hold a closing bracket at all.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), schema, JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "a variant", JSON_OPTIONS)["a"]
    alone = ~F.contains(text, F.lit("]")) | F.when(F.contains(text, F.lit("]")), field.isNotNull())
    return F.when((F.size(parsed) == 2) & alone, parsed[0])


def parse_payload(text: Column) -> Column:
    """Struct of the payload's fields, or null when the text is not exactly one JSON object."""
    return parse_object(text, PAYLOAD_SCHEMA)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(_json_type(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(_json_type(v).rlike(NUMBER_TYPES), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def parse_event_time(text: Column) -> Column:
    """Instant of an ISO-8601 text with zone, or null when the text is not in that form."""
    # the pattern fixes the form; the cast checks the calendar (no Feb 30, hour 24 or second 60)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def typed_fields(p: Column) -> dict[str, Column]:
    """Fields of a parsed payload with their JSON types resolved (null when of the wrong type).

    ``p`` is the struct from :func:`parse_payload`; select it into a column first, so the JSON
    is parsed once per record.
    """
    return {
        "_malformed": p.isNull(),
        "_pid": F.when(is_json_string(p["patient_id"]), as_string(p["patient_id"])),
        "_pid_is_text": is_json_string(p["patient_id"]),
        "_vital": F.when(is_json_string(p["vital_type"]), as_string(p["vital_type"])),
        "_number": F.when(is_json_number(p["value"]), as_double(p["value"])),
        "_unit": p["unit"],
        "_ts": p["timestamp"],
    }


def decoded_columns(t: dict[str, Column]) -> dict[str, Column]:
    """Typed reading fields plus the first failing check that needs no lookup.

    ``t`` maps the names of :func:`typed_fields` to columns. Returns ``patient_id``,
    ``vital_type``, ``value``, ``unit``, ``event_time``, ``json_vital_type`` and two reasons:
    ``pre_reason`` (malformed JSON or a missing patient id, checked before the patient lookup)
    and ``post_reason`` (unknown vital, bad value, bad timestamp, checked after it).
    """
    vital_ok = F.coalesce(t["_vital"].isin(*spec.VITALS), F.lit(False))
    number = t["_number"]
    value_ok = F.coalesce(~F.isnan(number) & (F.abs(number) < F.lit(spec.MAX_ABS_VALUE)), F.lit(False))
    event_time = parse_event_time(t["_ts"])
    pre_reason = F.when(t["_malformed"], F.lit(MALFORMED_JSON)).when(
        ~t["_pid_is_text"], F.lit(MISSING_PATIENT)
    )
    post_reason = (
        F.when(~vital_ok, F.lit(UNKNOWN_VITAL))
        .when(~value_ok, F.lit(BAD_VALUE))
        .when(event_time.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return {
        "patient_id": t["_pid"],
        "vital_type": F.when(vital_ok, t["_vital"]),
        "value": F.when(value_ok, number),
        "unit": t["_unit"],
        "event_time": event_time,
        "pre_reason": pre_reason,
        "post_reason": post_reason,
        "json_vital_type": t["_vital"],
    }


def encode_payload(
    patient_id: Column, vital_type: Column, value: Column, unit: Column, timestamp_text: Column
) -> Column:
    """Five-field JSON payload, the inverse of :func:`decoded_columns` for valid readings."""
    return F.to_json(
        F.struct(
            patient_id.alias("patient_id"),
            vital_type.alias("vital_type"),
            value.alias("value"),
            unit.alias("unit"),
            timestamp_text.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
