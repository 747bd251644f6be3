"""Best-fit packing of tokenised documents into training sequences, by a tree of residual merges.

Every partition packs its own pieces best-fit (longest first). Bins that are nearly full are final.
The others become items themselves: fewer partitions pack them again, level by level, until one is left.
Two bins only merge if one of them is at most half full, and a best-fit partition has one such bin at
most. So each partition hands on its OPEN emptiest bins and no more, whatever the size of the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.tables import map_arrow, slices, staged, text_rows
from wardflow.llm.tokens import AT_ONCE, token_ids

#: A bin is final when less than this share of it is free; each level has FAN_IN times fewer
#: partitions than the one before.
FREE_SHARE = 1 / 128
FAN_IN = 8
OPEN = 4096


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items best-fit in order of falling length: each item's bin and offset, and the bins' fill.

    Open bins are kept by free space, with one bit set per space in use, so the tightest bin that
    still fits is the lowest set bit at or above the item's length.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = in_use >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_space[space].pop()
            if not by_space[space]:
                in_use ^= 1 << space
        else:
            space, bin_ = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = bin_, filled[bin_]
        filled[bin_] += length
        if space > length:
            by_space[space - length].append(bin_)
            in_use |= 1 << (space - length)
    return bins, offsets, np.array(filled, np.int64)


def pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token runs of at most ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and ``end_id``. A longer one is cut so that only its first piece is short.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = (batch.column(c).to_pylist() for c in (0, 1))
            for lo, hi in slices(texts, AT_ONCE):
                rows = []
                for doc_id, ids in zip(doc_ids[lo:hi], token_ids(texts[lo:hi], path)):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a: 4 * b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_arrow(docs, run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _packed(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Each partition's items packed on their own, by their ``length``: all columns, with ``bin``, ``place``
    and ``left``, which is the bin's fill on the first item of each bin that goes to the next level."""
    final = int(capacity * (1 - FREE_SHARE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if found:
            rows = pa.Table.from_batches(found)
            bins, places, filled = best_fit(rows.column("length").to_numpy(), capacity)
            emptiest = np.argsort(filled, kind="stable")[:OPEN]
            is_open = np.zeros(len(filled), bool)
            is_open[emptiest[filled[emptiest] < final]] = True
            first = (level << 56) + (TaskContext.get().partitionId() << 32)
            left = pa.array(filled[bins], mask=~(is_open[bins] & (places == 0)))
            for name, column in ("bin", pa.array(bins + first)), ("place", pa.array(places)), ("left", left):
                rows = rows.append_column(name, column)
            yield from rows.to_batches()

    schema = T.StructType([*items.schema, *(T.StructField(n, T.LongType()) for n in ("bin", "place", "left"))])
    return items.mapInArrow(run, schema)


def pack(docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Pieces of a
    sequence follow each other without gaps. Null and empty texts are a lone end token. Rows that
    share an id are packed separately, and an empty table gives an empty result.
    """
    rows = staged(_packed(pieces(text_rows(docs, id_col, text_col), path, capacity, end_id), capacity, 0), "pieces")
    levels = [rows]
    parts = rows.select(F.shiftright("bin", 32)).distinct().count()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        items = levels[-1].where("left is not null").select(F.col("bin").alias("item"), F.col("left").alias("length"))
        levels.append(staged(_packed(items.repartition(parts, "item"), capacity, len(levels)), "bins"))
    # from the last level down: the sequence of each bin that was handed on, and where the bin begins in it
    moved = rows.sparkSession.createDataFrame([], "bin long, sequence_id long, shift long")
    for level in reversed(levels):
        placed = level.join(moved, "bin", "left").withColumns({
            "sequence_id": F.coalesce("sequence_id", "bin"), "offset": F.col("place") + F.coalesce("shift", F.lit(0))})
        if level is not rows:
            moved = staged(placed.select(F.col("item").alias("bin"), "sequence_id", F.col("offset").alias("shift")),
                           "moved")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
