"""Batch-keyed revision logs written from ``foreachBatch``.

Layout: ``<root>/batch_id=<n>/<partition columns>/part-*.parquet``. A batch writes only into its
own ``batch_id`` folder with overwrite, so when Spark re-runs a batch after a failure the rerun
replaces the first attempt; readers pick the newest revision per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def _expect_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that nothing was written yet: a damaged log is not an empty one."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite folder ``batch_id=<batch_id>`` under ``root`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """All batches of a revision log with its partition columns (such as ``batch_id``), or None
    when nothing was written."""
    try:
        reader = spark.read.option("basePath", root)
        return reader.parquet(root)
    except AnalysisException as error:
        _expect_missing(error)
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, root: str, column: str, values: list[str]) -> DataFrame | None:
    """Rows of the ``column=<value>`` partitions of the table at ``root`` (only those folders are
    listed), or None when none of them exists."""
    if not values:
        return None
    pattern = f"{root}/{column}={{{','.join(values)}}}"
    try:
        return spark.read.option("basePath", root).parquet(pattern)
    except AnalysisException as error:
        _expect_missing(error)
        return None


def newest_revision(log: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """The row of the greatest ``order`` per ``key`` (one current row per key)."""
    cols = [c for c in log.columns if c not in key]
    latest = F.max_by(F.struct(*cols), F.col(order)).alias("_r")
    return log.groupBy(*key).agg(latest).select(*key, "_r.*")


def first_revision(log: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """The row of the smallest ``order`` per ``key``."""
    cols = [c for c in log.columns if c not in key]
    first = F.min_by(F.struct(*cols), F.col(order)).alias("_r")
    return log.groupBy(*key).agg(first).select(*key, "_r.*")
