"""Positions and exact rank statistics without funnelling a group into one task.

A window function without ``partitionBy`` runs in a single task, and one partitioned by patient
puts a hot patient's rows in one task. These helpers instead sort the data with a range
partitioner (many tasks), number rows inside each sorted partition, and add the sizes of the
partitions before them, which is a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_pid"
_MID = "_mid"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-sorted rows numbered inside their partition, checkpointed.

    The range partitioner samples its bounds, so two evaluations of the same plan may split the
    rows differently; the partition sizes and the row numbers must come from one evaluation,
    hence the reliable checkpoint (which also cuts the lineage).
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id().cast("long"))
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return numbered.checkpoint(eager=True)


def _local_index(mid: Column, pid: Column) -> Column:
    return mid - F.shiftleft(pid, _LOCAL_BITS)


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in the total order ``order`` (make it a total order)."""
    s = _ranged(df, order, partitions)
    sizes = s.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_before"),
    )
    # one row per partition: a bounded broadcast
    out = s.join(F.broadcast(offsets), _PID)
    return out.withColumn(
        name, F.col("_before") + _local_index(F.col(_MID), F.col(_PID)) + F.lit(1)
    ).drop(_PID, _MID, "_before")


def position_within(df: DataFrame, group: str, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row inside its ``group``, ordered by ``order``.

    The data is range-sorted by ``group`` then ``order``, so a hot group spans many partitions.
    Each (partition, group) piece knows its first local row; the counts of the same group in
    earlier partitions come from a table with at most one row per partition and group piece.
    """
    s = _ranged(df, [F.col(group).asc_nulls_first(), *order], partitions)
    pieces = s.groupBy(_PID, group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first")
    )
    w = Window.partitionBy(group).orderBy(_PID)
    pieces = pieces.select(
        _PID, group, "_first", (F.sum("_n").over(w) - F.col("_n")).alias("_before")
    )
    out = s.join(pieces, [_PID, group])
    return out.withColumn(
        name, F.col("_before") + (F.col(_MID) - F.col("_first")) + F.lit(1)
    ).drop(_PID, _MID, "_first", "_before")


def nearest_rank(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                 widths: tuple[int, ...] = (60_000_000, 1_000, 1)) -> DataFrame:
    """Exact nearest-rank quantiles of an integer column per group.

    For probability q over n values the result is the smallest value L with at least q * n
    values <= L (rank ceil(q * n), at least 1). Found by refining histograms: count values per
    coarse bin, pick the bin holding the wanted rank, then count only that bin's values in finer
    bins, down to single values. Every step is a partially aggregated ``groupBy``; windows only run
    over bins of one group, so no hot group is gathered in one task.
    Returns ``keys`` plus one column per entry of ``probs`` (of the value's type).
    """
    v = F.col(value)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    targets = None
    for name, q in probs.items():
        t = counts.select(
            *keys, F.lit(name).alias("_q"),
            F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q))).cast("long").alias("_k"),
            F.lit(None).cast("long").alias("_bin"),
        )
        targets = t if targets is None else targets.unionByName(t)
    parent_width = None
    for width in widths:
        if parent_width is None:
            rows = df.select(*keys, v.alias("_v")).join(targets.drop("_bin"), keys)
        else:
            rows = df.select(*keys, v.alias("_v")).join(targets, keys).where(
                F.floor(F.col("_v") / F.lit(parent_width)) == F.col("_bin")
            ).drop("_bin")
        hist = rows.groupBy(*keys, "_q", "_k", F.floor(F.col("_v") / F.lit(width)).alias("_b")).agg(
            F.count(F.lit(1)).alias("_c")
        )
        w = Window.partitionBy(*keys, "_q").orderBy("_b")
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        hit = hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        targets = hit.select(
            *keys, "_q", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.col("_b").cast("long").alias("_bin"),
        )
        parent_width = width
    result = targets.select(*keys, "_q", (F.col("_bin") * F.lit(widths[-1])).alias("_value"))
    return result.groupBy(*keys).pivot("_q", list(probs)).agg(F.first("_value"))
