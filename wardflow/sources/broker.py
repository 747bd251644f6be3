"""Broker record streams with Kafka's record columns.

Both sources yield ``key, value, topic, partition, offset, timestamp, timestampType``, the
columns Spark's Kafka source produces, so the decoding and scoring operators are the same for a
live subscription and for a replay of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import spec
from wardflow.sources.tables import SCHEMAS, file_pattern

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: tuple[str, ...] = spec.TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the vital topics of a Kafka cluster (one union stream of all six topics).

    Needs Spark's Kafka connector on the classpath. Offsets are tracked by the query checkpoint,
    so a restart resumes where the last committed batch ended. ``min_partitions`` splits large
    offset ranges into more read tasks (no shuffle), so parsing uses every core even when the
    topics have few partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*RECORD_COLUMNS)


def file_message_stream(
    spark: SparkSession,
    path: str,
    topics: tuple[str, ...] = spec.TOPICS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed broker records from Parquet files.

    ``path`` is a folder of Parquet files or one Parquet file. Each file is read once, in the
    order the files appear; records on topics other than ``topics`` are left out.
    """
    reader = spark.readStream.schema(SCHEMAS["vital_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(file_pattern(path))
    return stream.where(F.col("topic").isin(*topics)).select(*RECORD_COLUMNS)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write encoded messages (``topic, key_text, value_text``) to Kafka, one topic per vital.

    Each row carries its own ``topic``, so one write routes every vital to its topic, keyed by
    patient. Needs Spark's Kafka connector.
    """
    (
        messages.select(
            "topic", F.col("key_text").alias("key"), F.col("value_text").alias("value")
        )
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Land encoded messages as broker-shaped Parquet records that :func:`file_message_stream`
    can replay.

    ``partition`` is a hash of the key over 8 partitions and ``offset`` the message id. Rows are
    clustered by topic inside each file (no shuffle on a six-valued key) and keep their
    ``topic`` column, which the stream filters on.
    """
    records = messages.select(
        F.col("key_text").cast("binary").alias("key"),
        F.col("value_text").cast("binary").alias("value"),
        "topic",
        F.pmod(F.hash("key_text"), F.lit(8)).alias("partition"),
        F.col("id").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.sortWithinPartitions("topic", "partition", "offset").write.mode("append").parquet(path)
