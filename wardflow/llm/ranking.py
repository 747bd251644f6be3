"""Best documents for a text query, ranked by term impacts with the Best Position Algorithm.

Each query term has a list of the documents that hold it, highest impact first. The search reads the
lists in step. A document seen in any list is scored at once by direct access to its entries in all
lists, which are then seen too. A list's best position is the end of its unbroken run of seen entries:
whatever was not seen yet has at most the impacts at these positions. The search of a query stops when
their sum is strictly below the k-th best score, so ties are never cut.

Lists are kept per segment (documents of one task, up to a number of entries), so that no list has to
fit into one task however common its term is; each segment's k best meet in a final ranking.

Null and empty texts hold no terms. Documents without an id are counted, but not returned. Each query row is
ranked on its own, so repeated items get the same list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import map_arrow, slices, staged

#: Characters of query text that one search pass keeps in each worker, and entries of one segment.
QUERY_CHARS, SEGMENT_ENTRIES = 4_000_000, 2_000_000
#: A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_SEGMENT = "doc_ids binary, lengths binary, ends binary, terms binary, counts binary"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _entries(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per slice of documents: ids, lengths in terms, and the counts of the vocabulary's terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                lengths, ends, own, counts = [], [], [], []
                for text in texts[lo:hi]:
                    found = terms(text)
                    held = Counter(found)
                    common = held.keys() & wanted.keys()
                    own += map(wanted.__getitem__, common)
                    counts += map(held.__getitem__, common)
                    lengths.append(len(found))
                    ends.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.array(x, t).tobytes()], pa.binary()) for x, t in (
                        (ids[lo:hi], "<i8"), (lengths, "<i8"), (ends, "<i4"), (own, "<i4"), (counts, "<i4"))],
                    names=["doc_ids", "lengths", "ends", "terms", "counts"])

    return map_arrow(docs, run, _SEGMENT)


def _statistics(entries: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and documents per vocabulary term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for lengths, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = np.frombuffer(lengths, "<i8")
                total[:2] += (n > 0).sum(), n.sum()
                total[2:] += np.bincount(np.frombuffer(own, "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["slot", "n"])

    sums = map_arrow(entries.select("lengths", "terms"), run, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    total = np.zeros(size + 2, np.int64)
    for slot, n in sums.collect():  # at most one row per query term
        total[slot] = n
    return int(total[0]), int(total[1]), total[2:]


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Segment:
    """Impact lists of some documents, with direct access by document."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, own: np.ndarray, impacts: np.ndarray, size: int):
        self.ids, self.term, self.impact = ids, own, impacts
        self.starts, self.counts = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
        doc = np.repeat(np.arange(len(ids)), self.counts)
        order = np.lexsort((-impacts, own))
        self.list_doc, self.list_impact = doc[order], impacts[order]
        self.place = np.empty(len(order), np.int64)  # of each document entry in the lists
        self.place[order] = np.arange(len(order))
        self.bounds = np.searchsorted(own[order], np.arange(size + 1))

    def access(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All entries of ``docs``, one document after the other, and where each document's begin."""
        counts = self.counts[docs]
        first = np.cumsum(counts) - counts
        return np.repeat(self.starts[docs] - first, counts) + np.arange(counts.sum()), first

    def search(self, query: dict[int, int], k: int, best: tuple[np.ndarray, np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``best`` and this segment, for ``query``: term to repeats."""
        lists = [(self.bounds[t], self.bounds[t + 1], times) for t, times in query.items()
                 if self.bounds[t] < self.bounds[t + 1]]
        times_of = np.zeros(len(self.bounds), np.int64)
        times_of[list(query)] = list(query.values())
        seen, known = np.zeros(len(self.place) + 1, bool), np.zeros(len(self.ids), bool)
        position = [start for start, _, _ in lists]
        step = 4 * k
        while True:
            left = [(p, end) for p, (_, end, _) in zip(position, lists) if p < end]
            bound = sum(int(self.list_impact[max(p - 1, start)]) * times
                        for p, (start, end, times) in zip(position, lists) if p < end)
            if not left or len(best[0]) == k and bound < best[0][-1]:
                return best
            docs = np.unique(np.concatenate([self.list_doc[p: min(p + step, end)] for p, end in left]))
            docs = docs[~known[docs]]
            known[docs] = True
            entries, first = self.access(docs)
            repeats = times_of[self.term[entries]]
            seen[self.place[entries[repeats > 0]]] = True
            scores = np.add.reduceat(self.impact[entries] * repeats, first) if len(docs) else np.zeros(0, np.int64)
            hit = scores > 0 if len(best[0]) < k else scores >= best[0][-1]
            scores, ids = np.concatenate([best[0], scores[hit]]), np.concatenate([best[1], self.ids[docs[hit]]])
            order = np.lexsort((ids, -scores))[:k]
            best = scores[order], ids[order]
            for i, (_, end, _) in enumerate(lists):
                while position[i] < end and seen[position[i]]:
                    run = seen[position[i]: min(position[i] + step, end)]
                    position[i] += len(run) if run.all() else int(run.argmin())
            step *= 2


def _segments(rows: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int) -> Iterator[Segment]:
    """Slices of one task joined into segments, with the impact of every entry."""
    def joined(parts: list[tuple]) -> Segment:
        ids, lengths, ends, own, counts = zip(*parts)
        shift = np.cumsum([0, *map(len, own)])
        ids, lengths, own, counts = map(np.concatenate, (ids, lengths, own, counts))
        ends = np.concatenate([e + s for e, s in zip(ends, shift)])
        damping = 75 + 25 * lengths * documents // max(total, 1)
        tf = counts.astype(np.int64)
        impacts = weights[own] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(damping, np.diff(ends, prepend=0))))
        return Segment(ids, ends, own, impacts, len(weights))

    parts, held = [], 0
    for batch in rows:
        for row in zip(*(batch.column(c).to_pylist() for c in range(5))):
            parts.append(tuple(np.frombuffer(x, t) for x, t in zip(row, ("<i8", "<i8", "<i4", "<i4", "<i4"))))
            held += len(parts[-1][3])
            if held >= SEGMENT_ENTRIES:
                yield joined(parts)
                parts, held = [], 0
    if parts:
        yield joined(parts)


def _search(docs: DataFrame, queries: list[tuple[object, str | None]], k: int, item_type: str) -> DataFrame:
    """The ``k`` best documents of each segment run for a bounded list of ``queries``."""
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)) for _, text in queries]
    entries = staged(_entries(docs, vocabulary), "ranking-entries")
    documents, total, holding = _statistics(entries, len(vocabulary))
    weights = np.array([weight(documents, int(n)) for n in holding], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for segment in _segments(batches, weights, documents, total):
            best = [segment.search(query, k, found) for query, found in zip(asked, best)]
        numbers = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(numbers):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), *(pa.array(np.concatenate([b[side] for b in best])) for side in (1, 0))],
                names=["query", "doc_id", "score"])

    found = map_arrow(entries, run, "query long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)],
                                              f"query long, item_id {item_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every item, highest score first.

    A term weighs more the fewer documents hold it; its impact grows with its count in a document and
    shrinks with the document's length. All documents count, and equal scores go by ascending id. Items are
    searched in groups of about :data:`QUERY_CHARS` characters, the bound of what workers receive.
    """
    whole = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("doc_id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_CHARS
    item_type = queries.schema["item_id"].dataType.simpleString()
    out = None
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        part = _search(whole, [tuple(row) for row in own], k, item_type)
        out = part if out is None else out.unionByName(part)
    return out
