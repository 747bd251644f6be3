"""Reading corpus tables, mapping texts in bounded Arrow batches, and staging results.

Text rows differ in length by orders of magnitude, so the Python side never relies on a row
count: :func:`slices` cuts every batch into runs of a bounded number of characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session

#: Rows Spark hands to Python at once, and characters that one vectorised step works on.
BATCH_ROWS = 1000
SLICE_CHARS = 1_000_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(session.join(base_dir, f"{name}.parquet"))


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` with at most :data:`BATCH_ROWS` rows a batch."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(fn, schema)


def slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` characters each (a longer text is a range of its own)."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back: later steps then start from a
    stored table with known size, whatever executors are lost meanwhile."""
    path = session.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (long) and the text (null becomes empty) of a corpus table."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
