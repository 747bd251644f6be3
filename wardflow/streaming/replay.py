"""Replay of stored broker records as a landed file stream, in arrival order.

``land_slice`` writes the records of one arrival-time range as new files into a landing folder;
a file stream over that folder then sees them as the next trigger's input. Restart and late-data
runs use it to cut the same records into chosen trigger boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_cuts(records: DataFrame, parts: int, relative_error: float = 0.001) -> list:
    """``parts - 1`` broker times splitting the records into about equal arrival ranges."""
    if parts < 2:
        return []
    probs = [i / parts for i in range(1, parts)]
    micros = records.select(F.unix_micros("timestamp").alias("_t")).approxQuantile("_t", probs, relative_error)
    return sorted(set(int(m) for m in micros))


def arrival_slice(records: DataFrame, cuts: list, index: int) -> DataFrame:
    """Records of slice ``index`` (0-based) of the ranges bounded by ``cuts``."""
    t = F.unix_micros("timestamp")
    cond: Column = F.lit(True)
    if index > 0:
        cond = cond & (t >= F.lit(cuts[index - 1]))
    if index < len(cuts):
        cond = cond & (t < F.lit(cuts[index]))
    return records.where(cond)


def land_slice(records: DataFrame, landing: str, name: str) -> None:
    """Write ``records`` into ``landing/<name>`` as new Parquet files, sorted by arrival."""
    (
        records.sortWithinPartitions("timestamp", "topic", "partition", "offset")
        .write.mode("errorifexists").parquet(f"{landing}/{name}")
    )
