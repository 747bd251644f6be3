"""Exact top-k inner products over an impact-ordered index, score at a time.

Vectors are cut into blocks. In a block, every component is a posting whose impact is its quantised
size; postings of one level form a segment. Segments are processed from the highest impact down, for a
block of queries at once. After each segment, Cauchy-Schwarz bounds what a vector's unread components can
still add, from their stored norm. A vector stays possible while its upper bound reaches the k-th best
lower bound; when few are possible, or no segment is left, their scores are computed exactly in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged

SCALE = 256
VECTORS, QUERIES = 4096, 1024
#: Impact levels: a component's size against its block's largest, halving from level to level.
LEVELS = 5
#: Processing stops early once this share of a block, or less, can still be among the best.
POSSIBLE = 0.02
_BLOCK = "ids binary, vectors binary, width int"


class Index:
    """Segments of one block of integer vectors, from high to low impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        left = vectors.astype(np.float64)
        top = np.abs(left).max(initial=0.0)
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(1, LEVELS + 1):
            segment = left if level == LEVELS else np.where(np.abs(left) > top / 2**level, left, 0.0)
            left = left - segment
            self.segments.append((segment, np.sqrt((left * left).sum(1))))

    def best(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
        """``(query row, positions, scores)`` of at least each query's k best, ties by smaller id, without
        the vector whose id is in ``own``."""
        asked = queries.astype(np.float64)
        size = np.sqrt((asked * asked).sum(1))
        scores = np.zeros((len(asked), len(ids)))
        barred = own[:, None] == ids[None]
        for segment, rest in self.segments:
            scores += asked @ segment.T
            slack = size[:, None] * rest[None] * (1 + 1e-9) + 1e-6
            low = np.where(barred, -np.inf, scores - slack)
            kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(asked), -np.inf)
            possible = (scores + slack >= kth[:, None]) & ~barred
            if possible.mean() <= POSSIBLE:
                break
        for row in range(len(asked)):
            at = np.flatnonzero(possible[row])
            exact = self.vectors[at] @ queries[row]
            order = np.lexsort((ids[at], -exact))[:k]
            yield row, at[order], exact[order]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``(id, vector)`` rows as blocks of at most ``size`` integer vectors of one width, few of them
    much smaller."""
    rows = rows.repartition(-(-rows.count() // size) or 1)
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            widths = np.diff(lists.offsets.to_numpy())
            flat = np.floor(lists.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64)
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                block = flat[starts[own][:, None] + np.arange(width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[own].tobytes()]), pa.array([block.tobytes()]), pa.array([width], pa.int32())],
                    names=["ids", "vectors", "width"])

    return rows.mapInArrow(run, _BLOCK)


def nearest(vectors: DataFrame, queries: F.Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query against all other vectors.

    Components x count as floor(256 x). ``queries`` is a condition on the id column, as ``vec_id``.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. Vectors that are null, or hold
    a null or non-finite component, take no part; neither do rows without an id. Of rows that share an
    id, the least vector counts. Vectors only meet vectors of their width. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    clean = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")) \
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()
               & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    clean = staged(clean.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    asked = staged(_blocks(clean.where(queries), QUERIES)
                   .withColumn("block", F.monotonically_increasing_id()), "queries")
    # block numbers only: one for each QUERIES queries
    numbers = F.lit([r.block for r in asked.select("block").collect()]).cast("array<long>")
    stored = staged(_blocks(clean, VECTORS), "index")
    pairs = stored.withColumn("block", F.explode(numbers)).join(
        asked.select("block", "width", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")),
        ["block", "width"])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, block, q_ids, q_block in zip(*(batch.column(c).to_pylist() for c in range(5))):
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                index = Index(np.frombuffer(block, np.int64).reshape(len(ids), width))
                out = [(np.full(len(at), q_ids[row]), ids[at], exact) for row, at, exact in
                       index.best(np.frombuffer(q_block, np.int64).reshape(len(q_ids), width), q_ids, ids, k)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.select("width", "ids", "vectors", "q_ids", "q_vectors") \
        .mapInArrow(run, "query_id long, vec_id long, score long")
    ordered = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ordered).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
