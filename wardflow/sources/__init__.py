"""Readers for the monitoring tables and the broker record stream."""

from wardflow.sources.tables import SCHEMAS, read_table, stream_table, table_path
from wardflow.sources.broker import file_message_stream, kafka_message_stream

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path", "file_message_stream", "kafka_message_stream"]
