"""Token ids stored as Simple-8b words, in document order.

A 64-bit word holds a 4-bit selector and 60 bits of payload, shared by 1 to 60 ids of equal width;
the selector says how many. An id of more than 60 bits follows an escape word as a raw word. Each
stored row is a block: its documents' ids and lengths, the count of ids before it in its partition,
and its words, so blocks decode on their own and without loops over ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import map_arrow, slices, text_rows
from wardflow.llm.tokens import AT_ONCE, token_ids

#: Ids in a word for selectors 0 to 13; each has 60 // count bits. Selector 15 is the escape.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15
_PAYLOAD = np.uint64(60)
BLOCK_SCHEMA = ("part int, block int, ids_before long, doc_ids array<long>, n_tokens array<long>, "
                "words binary")


def encode(ids: np.ndarray) -> np.ndarray:
    """Unsigned integers as Simple-8b words. The last word may hold zeros past the end."""
    size = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[-1], np.uint64)])
    top = padded.max()
    # how many selectors are wide enough for each id, then for the least of `reach` ids from each place on
    wide_enough = np.zeros(len(padded), np.uint8)
    for count in COUNTS:
        limit = np.uint64(1 << 60 // count)
        wide_enough += True if top < limit else padded < limit
    fitting, least, reach = np.zeros(size, np.uint8), wide_enough, 1
    for selector, count in enumerate(COUNTS):
        while 2 * reach <= count:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        ahead = np.minimum(least[:size], least[count - reach: count - reach + size])
        fits = ahead > selector
        if not fits.any():
            break
        fitting += fits
    choice = np.where(fitting > 0, fitting - np.uint8(1), np.uint8(ESCAPE))
    step = np.array([*COUNTS, 0, 1])[choice].tolist()
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at += step[at]
    first = np.array(starts, np.int64)
    chosen = choice[first]
    place = np.arange(len(first)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(first) + int((chosen == ESCAPE).sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << _PAYLOAD
    for selector in np.unique(chosen).tolist():
        own = chosen == selector
        if selector == ESCAPE:
            words[place[own] + 1] = padded[first[own]]
            continue
        width, at = 60 // COUNTS[selector], first[own]
        payload = padded.take(at)
        for k in range(1, COUNTS[selector]):
            payload |= padded.take(at + k) << np.uint64(k * width)
        words[place[own]] |= payload
    return words


def decode(words: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` integers of Simple-8b words."""
    selector = (words >> _PAYLOAD).astype(np.int64)
    if (selector == ESCAPE).any():
        raw = np.zeros(len(words), bool)
        at = 0
        escapes = np.flatnonzero(selector == ESCAPE).tolist()
        for e in escapes:
            if e >= at:
                raw[e + 1] = True
                at = e + 2
        payload = np.append(words[1:], np.uint64(0))[~raw]
        words, selector = words[~raw], selector[~raw]
    counts = np.array([*COUNTS, 0, 1])[selector]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector).tolist():
        own = selector == s
        if s == ESCAPE:
            out[first[own]] = payload[own]
            continue
        width, at, packed = 60 // COUNTS[s], first[own], words[own]
        for k in range(COUNTS[s]):
            out[at + k] = (packed >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out[:size]


def write(docs: DataFrame, target: str, path: str, end_id: int = 2, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer file at ``path``, append ``end_id``, and store the
    blocks at ``target`` in ascending id order.

    Null and empty texts are a lone end id. Rows without an id come first; rows that share one are
    ordered by their text's hash, which also spreads an id with very many rows over partitions.
    """
    end = np.array([end_id], "<u4").tobytes()
    ordered = text_rows(docs, id_col, text_col).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie") \
        .select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            doc_ids, texts = (batch.column(c).to_pylist() for c in (0, 1))
            for lo, hi in slices(texts, AT_ONCE):
                coded = [x + end for x in token_ids(texts[lo:hi], path)]
                ids = np.frombuffer(b"".join(coded), "<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
                    pa.array([doc_ids[lo:hi]], pa.list_(pa.int64())),
                    pa.array([[len(x) // 4 for x in coded]], pa.list_(pa.int64())),
                    pa.array([encode(ids).astype("<u8").tobytes()], pa.binary()),
                ], names=["part", "block", "ids_before", "doc_ids", "n_tokens", "words"])
                block, before = block + 1, before + len(ids)

    map_arrow(ordered, run, BLOCK_SCHEMA).write.parquet(target)


def read(spark: SparkSession, target: str) -> DataFrame:
    """Decode the blocks at ``target``: ``doc_id, start, n_tokens, ids`` per document.

    ``start`` counts the ids of all documents before it; ``ids`` are packed unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(target)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                       .alias("size"))
    # one row per partition of the file: the only thing that has to be summed in order
    total, starts = 0, []
    for part, size in sorted(sizes.collect()):
        starts.append((part, total))
        total += size
    firsts = spark.createDataFrame(starts, "part int, first long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, words in zip(*(batch.column(c).to_pylist() for c in range(4))):
                ids = decode(np.frombuffer(words, "<u8"), sum(lengths)).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                    pa.array([ids[4 * (e - n): 4 * e] for e, n in zip(ends.tolist(), lengths)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    rows = blocks.join(F.broadcast(firsts), "part") \
        .select((F.col("ids_before") + F.col("first")).alias("start"), "doc_ids", "n_tokens", "words")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def checksums(ids: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the packed ids."""
    return ids.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
