"""Declared schemas and batch readers of the monitoring tables.

Tables are read with their declared schema, so no inference pass runs over the files and a
column projection or filter reaches the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas as DDL strings (accepted by ``DataFrameReader.schema``).
SCHEMAS: dict[str, str] = {
    "patients": (
        "patient_id string, name string, age int, gender string, ward string, "
        "admitted_at timestamp"
    ),
    "vital_messages": (
        "key binary, value binary, topic string, `partition` int, `offset` bigint, "
        "`timestamp` timestamp, timestampType int"
    ),
    "vital_signs": (
        "id bigint, patient_id string, vital_type string, value double, unit string, "
        "recorded_at timestamp, ingested_at timestamp"
    ),
    "ews_scores": (
        "id bigint, patient_id string, score int, risk_level string, features string, "
        "window_start timestamp, window_end timestamp, created_at timestamp"
    ),
    "alerts": (
        "id bigint, patient_id string, ews_score_id bigint, alert_type string, severity string, "
        "message string, acknowledged boolean, created_at timestamp"
    ),
    "alert_acks": (
        "request_id bigint, alert_id bigint, requested_at timestamp, requested_by string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``<name>.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def file_pattern(path: str) -> str:
    """``path`` as the pattern that a file stream needs: a file or folder becomes one that matches only itself."""
    path = path.rstrip("/")
    return path if any(ch in path for ch in "*?[{") else path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files at ``path`` as they appear, as rows of monitoring table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(file_pattern(path))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one monitoring table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 1) -> DataFrame:
    """Read a monitoring table over JDBC, cast to its declared schema.

    With ``partition_column`` (an integer id) the read is split into ``partitions`` range
    queries that run in parallel on the executors.
    """
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, name, properties=props)
    df = df.toDF(*[c.lower() for c in df.columns])
    key = name.lower()
    if key in SCHEMAS:
        target = spark.createDataFrame([], SCHEMAS[key]).schema
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    return df
