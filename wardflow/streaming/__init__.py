"""Structured Streaming jobs: scoring, alerting, ingestion, de-duplication and monitoring.

Each job reads a broker record stream (Kafka, or landed Parquet files for replay), applies the
same operators as the batch jobs, and writes through a checkpointed sink: Spark's file sink
(exactly once) or a ``foreachBatch`` writer that overwrites its own batch folder, so a replayed
batch replaces what it wrote before instead of adding to it.
"""
