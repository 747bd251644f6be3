"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over SPAN adjacent words that ignores some positions, so a replaced word
spoils only the seeds that look at it. Hashes of benchmark seeds fill a bitmap of fixed size; documents
emit only the seeds that the bitmap knows, each with the hashed words around it. These meet the
benchmark seeds in a join, and the aligned words around the seed decide: a leak is a stretch of WINDOW
words (the whole item, if shorter) of which AGREE are the same in the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.shingles import mix, word_hashes
from wardflow.llm.tables import map_arrow, slices, text_rows

MASKS = ("11011001", "10110011", "11101001", "11111000")
SPAN = len(MASKS[0])
WINDOW, AGREE = 13, 0.75
_PAD = WINDOW - 1
#: A word as the seeds have it: no ASCII white space inside.
WORD = r"[^\x20\x09-\x0D]+"
BITMAP = 2**22
_SEED_SCHEMA = "id long, place long, seed long, words binary"


def _seeds(words: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's seeds; only those whose bit is set, if a bitmap is given."""
    places, hashes = [], []
    count = len(words) - SPAN + 1
    for k, mask in enumerate(MASKS if count > 0 else ()):
        seed = np.full(count, k + 1, np.uint64)
        for at in (i for i, bit in enumerate(mask) if bit == "1"):
            seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[at: at + count]
        seed = mix(seed)
        hit = np.arange(count) if known is None else np.flatnonzero(known[seed % np.uint64(BITMAP)])
        places.append(hit)
        hashes.append(seed[hit])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def seeds(texts: DataFrame, bitmap: bytes | None = None) -> DataFrame:
    """Seeds of ``(doc_id, text)`` rows: id, word position, hash, and the hashed words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        edge = np.zeros(_PAD, np.uint64)
        for batch in batches:
            ids, bodies = (batch.column(c).to_pylist() for c in (0, 1))
            for lo, hi in slices(bodies):
                out: list[tuple] = []
                for doc_id, text in zip(ids[lo:hi], bodies[lo:hi]):
                    words = word_hashes(text)
                    places, hashes = _seeds(words, known)
                    if len(places):
                        words = np.concatenate([edge, words, edge])
                        out += [(doc_id, p, h, words[p: p + SPAN + 2 * _PAD].tobytes())
                                for p, h in zip(places.tolist(), hashes.view(np.int64).tolist())]
                if out:
                    types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                     names=["id", "place", "seed", "words"])

    return map_arrow(texts, run, _SEED_SCHEMA)


def _bitmap(items: DataFrame) -> bytes:
    """Bits of all benchmark seeds: BITMAP bits, however large the benchmark is."""
    bits = np.zeros(BITMAP, np.uint8)
    slots = items.select(F.pmod(F.col("slot"), F.lit(BITMAP)).alias("slot")).distinct()
    for row in slots.toLocalIterator():
        bits[row.slot] = 1
    return np.packbits(bits).tobytes()


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id, item_id, matched_words, first_word``.

    One row per document and item, with the most agreeing words in any one stretch and the position
    of a seed in it. Words are compared in lower case. Items of fewer than SPAN words are too short to
    tell and match nothing; null and empty texts neither; rows without an id are reported with a null
    id. Other columns are ignored.
    """
    items = text_rows(benchmark, item_col, item_text_col)
    lengths = items.groupBy("doc_id").agg(F.max(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("size"))
    known = seeds(items).join(lengths.withColumnRenamed("doc_id", "id"), "id") \
        .select(F.col("id").alias("item_id"), "size", "seed", F.col("words").alias("item_words")).distinct()
    # the low bits of a signed hash are those of the unsigned one
    bitmap = _bitmap(known.select(F.col("seed").alias("slot")))
    found = seeds(text_rows(docs, id_col, text_col), bitmap).join(known, "seed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                    for c in (4, 5))
            same = np.cumsum(np.pad((a == b) & (a != 0), ((0, 0), (1, 0))), axis=1)
            best = (same[:, WINDOW:] - same[:, :-WINDOW]).max(1)
            need = np.ceil(AGREE * np.minimum(batch.column(3).to_numpy(), WINDOW))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(best, pa.int64())],
                                             names=["id", "place", "item_id", "matched"]).filter(pa.array(best >= need))

    rows = found.select("id", "place", "item_id", F.col("size").cast("long").alias("size"), "words", "item_words")
    return map_arrow(rows, run, "id long, place long, item_id long, matched long") \
        .groupBy(F.col("id").alias("doc_id"), "item_id") \
        .agg(F.max("matched").alias("matched_words"), F.min("place").alias("first_word"))
