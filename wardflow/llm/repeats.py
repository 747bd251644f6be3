"""Paragraphs that repeat, exactly or nearly, within and across documents.

Paragraphs are lines. Their word-shingle sets are MinHashed, and runs of minima (bands) put them into
buckets; 12 bands of 3 miss a pair at similarity 0.8 with odds of 2 in 10,000. In a bucket, each paragraph
is compared exactly with the best-connected one, and the recorded differences decide links that bypass
it. Connected paragraphs form a cluster, of which the first occurrence stays.

A passage may also repeat inside longer paragraphs or across line breaks. Such passages are found from
runs of PIECE words at places that the words themselves choose: in every STRIDE adjacent places, the run of
least hash. Two documents that share PIECE + STRIDE - 1 words or more thus always share a chosen run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.components import components
from wardflow.llm.neardup import buckets, bypassing, compared, with_hub
from wardflow.llm.shingles import mix, set_id, shingle_hashes, word_hashes
from wardflow.llm.tables import map_arrow, slices, staged, text_rows

BANDS, ROWS = 12, 3
#: Shorter paragraphs (headings, licence lines, phrases) may repeat freely.
MIN_WORDS = 20
#: Words of a run, a power of two, and places from which one is chosen: shared passages of 51 words or more
#: are always found.
PIECE, STRIDE = 32, 20
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash bucket keys of non-empty hash sets, BANDS for each."""
    if not sets:
        return np.empty((0, BANDS), np.int64)
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64)[:, None], (BANDS, len(sets))).copy()
    for k, factor in enumerate(_FACTORS):
        band = k % BANDS
        keys[band] = mix(keys[band] + np.minimum.reduceat(flat * factor, first))
    return keys.T.astype(np.int64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` adjacent values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step:])


def chosen_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's chosen runs, each hash once; none for fewer than PIECE words."""
    if len(words) < PIECE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs, step = words, 1
    while step < PIECE:
        runs = mix(runs[:-step]) + runs[step:]
        step *= 2
    width = min(STRIDE, len(runs))
    least = np.pad(_sliding(runs, width, np.minimum), width - 1)
    hashes, places = np.unique(np.where(_sliding(least, width, np.maximum) == runs, runs, 0), return_index=True)
    return places[hashes > 0], hashes[hashes > 0]


def word_starts(text: str) -> np.ndarray:
    """Position of every word's first character."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = _BLANK[data]
    at = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    return at if len(data) == len(text) else np.cumsum((data & 0xC0) != 0x80)[at] - 1


def paragraphs(docs: DataFrame, width: int, min_words: int) -> DataFrame:
    """Long paragraphs: document, line number, first character, words, set id, size and bucket keys. One
    more row for each document, without a line, lists its chosen runs: word places, first characters, hashes."""
    types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 4
    names = ["doc_id", "line", "start", "n_words", "node", "n_shingles", "places", "starts", "runs", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(c).to_pylist() for c in (0, 1))
            for lo, hi in slices(texts):
                rows, sets = [], []
                for doc_id, text in zip(ids[lo:hi], texts[lo:hi]):
                    words, starts = word_hashes(text), word_starts(text)
                    lines = np.cumsum([0, *(len(part) + 1 for part in text.split("\n"))])
                    edges = np.searchsorted(starts, lines)
                    for line in np.flatnonzero(np.diff(edges) >= min_words).tolist():
                        first, end = edges[line], edges[line + 1]
                        sets.append(np.unique(shingle_hashes(words[first:end], width)))
                        rows.append((doc_id, line, lines[line], end - first, set_id(sets[-1]), len(sets[-1]),
                                     None, None, None))
                    places, hashes = chosen_runs(words)
                    if len(places):
                        sets.append(None)
                        rows.append((doc_id, *[None] * 5, places, starts[places], hashes.view(np.int64)))
                if rows:
                    keys = iter(band_keys([s for s in sets if s is not None]))
                    bands = [None if s is None else next(keys) for s in sets]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip([*zip(*rows), bands], types)], names=names)

    return map_arrow(docs, run, "doc_id long, line int, start long, n_words long, node long, n_shingles long, "
                                "places array<long>, starts array<long>, runs array<long>, bands array<long>")


def shared_passages(found: DataFrame) -> DataFrame:
    """Passages that documents share, wherever they stand, from the runs that :func:`paragraphs` lists:
    ``doc_id, start, n_words, cluster_id, occurrences, removed``. Overlapping runs form one passage if the
    same document is the smallest to hold them, and that document keeps it. Passages may overlap."""
    runs = found.where("line is null").select("doc_id", F.inline(F.arrays_zip("places", "starts", "runs"))) \
        .toDF("doc_id", "place", "start", "run")
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("occurrences"), F.min("doc_id").alias("cluster_id"),
                                     F.max("doc_id").alias("last")).where("cluster_id < last")
    in_order = Window.partitionBy("doc_id").orderBy("place")
    new = F.coalesce((F.col("place") - F.lag("place").over(in_order) > PIECE)
                     | (F.col("cluster_id") != F.lag("cluster_id").over(in_order)), F.lit(True))
    return runs.join(common, "run").withColumn("new", new.cast("int")) \
        .withColumn("passage", F.sum("new").over(in_order)).groupBy("doc_id", "passage") \
        .agg(F.min("start").alias("start"), (F.max("place") - F.min("place") + PIECE).alias("n_words"),
             F.first("cluster_id").alias("cluster_id"), F.max("occurrences").alias("occurrences")) \
        .drop("passage").withColumn("removed", F.col("doc_id") != F.col("cluster_id"))


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                        percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence of a paragraph that occurs more than once, exactly or nearly, and every shared
    passage.

    Returns ``doc_id, line, start, n_words, cluster_id`` (smallest document id of the cluster),
    ``occurrences`` and ``removed`` (false for the first occurrence by document id and line). Passages of
    :func:`shared_passages` have no ``line`` and may cover repeated paragraphs. Documents without any
    repeat do not appear; null and empty texts have none. Rows without an id are
    left out. Other columns are ignored.
    """
    docs = text_rows(docs, id_col, text_col).where("doc_id is not null")
    read = staged(paragraphs(docs, width, min_words), "paragraphs")
    found = read.where("line is not null").drop("places", "starts", "runs")
    classes = staged(found.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("doc_id"),
                                               F.first("bands").alias("bands")), "paragraph_classes")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n"))) \
        .where(F.length("col") >= 2 * min_words - 1) \
        .select(F.struct("doc_id", F.col("pos").alias("line")).alias("doc_id"), F.col("col").alias("text"))
    pairs = with_hub(buckets(classes)).select("node", "hub").distinct()
    stars = staged(compared(pairs, classes, lines, width, percent), "paragraph_stars")
    links = stars.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    roots = components(links.unionByName(bypassing(stars, components(links), percent)))
    rows = found.drop("bands", "n_shingles").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    clusters = rows.groupBy("root").agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.min(F.struct("doc_id", "line")).alias("first")).where("occurrences > 1")
    return rows.join(clusters, "root").select(
        "doc_id", "line", "start", "n_words", F.col("first.doc_id").alias("cluster_id"), "occurrences",
        (F.struct("doc_id", "line") != F.col("first")).alias("removed")) \
        .unionByName(shared_passages(read).withColumn("line", F.lit(None).cast("int")))


def without_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns, without the lines marked ``removed`` in ``repeats``. Shared passages
    inside other lines stay."""
    gone = repeats.where("removed and line is not null").groupBy(F.col("doc_id").alias(id_col)) \
        .agg(F.collect_set("line").alias("_gone"))
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, id_col, "left").withColumn(text_col, text).select(*docs.columns)
