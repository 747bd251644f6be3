"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly with numpy.

A word is the mean of the vectors of its character n-grams, so a misspelling or a new ending that
training never saw still shares most of its vectors with the word it disguises. The mean over a run
of words goes through a linear softmax. A document is as toxic as its worst run of WINDOW words, so a
single insult counts the same in a short remark and in a book.

Training starts from each n-gram's log-odds and then fits vectors, softmax and bias together on the
documents' worst runs. As the softmax is linear, the trained vectors fold into one number per n-gram
slot: scoring adds up numbers, and each Python worker scores a distinct word once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import map_arrow, slices

WINDOW = 3
SLOTS, SIZE = 2**18, 8
GRAMS = (3, 4, 5)
#: The training sample is bounded: so many documents of each label, and characters in all.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 10_000_000
STEPS, RATE = 40, 0.2
#: Pull of the vectors towards zero, and the slope under which a step shrinks with the slope. A slot
#: whose words occur in fewer than MIN_DOCS sampled documents stays at zero.
DECAY, FLOOR, MIN_DOCS, SMOOTH = 1e-6, 1e-3, 3, 0.5
REMEMBERED = 150_000
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&_-"


def slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all words' character n-grams (ends marked) and of the whole words, word after word,
    and how many slots each word has."""
    data = [f"<{word}>".encode("utf-8", "surrogatepass") for word in words]
    sizes = np.array([len(d) for d in data], np.int64)
    last = np.cumsum(sizes)
    letters = np.frombuffer(b"".join(data) + bytes(max(GRAMS)), np.uint8).astype(np.uint32)
    count = len(letters) - max(GRAMS)
    left = np.repeat(last, sizes) - np.arange(count)  # letters from here to the word's end
    table = np.zeros((count, 1 + len(GRAMS)), np.int32)
    used = np.zeros(table.shape, bool)
    table[last - sizes, 0] = [zlib.crc32(d) % SLOTS for d in data]
    used[last - sizes, 0] = True
    for k, n in enumerate(GRAMS, 1):
        gram = np.full(count, n, np.uint32)
        for i in range(n):
            gram = (gram ^ letters[i: i + count]) * np.uint32(0x01000193)
        table[:, k] = (gram ^ gram >> np.uint32(15)) % np.uint32(SLOTS)
        used[:, k] = left >= n
    return table[used], np.add.reduceat(used.sum(1), last - sizes)


def tokens(text: str) -> list[str]:
    """Lower-case words, split at white space; :func:`bare` strips them once per distinct word."""
    return text.lower().split()


def bare(word: str) -> str:
    """A word without the punctuation around it."""
    return word.strip(_MARKS)


def worst_runs(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest mean over WINDOW adjacent values (all, if fewer) in each of several joined lists, and
    where that run starts. ``sizes`` are the lists' lengths, none zero."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    first = np.cumsum(sizes) - sizes
    width = np.minimum(sizes, WINDOW)
    runs = sizes - width + 1
    at = np.arange(int(runs.sum())) + np.repeat(first - (np.cumsum(runs) - runs), runs)
    means = (total[at + np.repeat(width, runs)] - total[at]) / np.repeat(width, runs)
    best = np.maximum.reduceat(means, np.cumsum(runs) - runs)
    hit = np.flatnonzero(means == np.repeat(best, runs))
    owner = np.searchsorted(np.cumsum(runs), hit, side="right")
    return best, at[hit[np.unique(owner, return_index=True)[1]]]


@dataclass
class Model:
    """Folded n-gram numbers and the bias: a run's log-odds are its words' mean plus the bias."""

    weights: np.ndarray
    bias: float

    def words(self, words: list[str]) -> list[float]:
        """Each word's mean over its slots; 0 for words of punctuation only."""
        if not words:
            return []
        words = [bare(w) for w in words]
        slot, sizes = slots(words)
        means = np.add.reduceat(self.weights[slot], np.cumsum(sizes) - sizes, dtype=np.float64) / sizes
        return np.where([bool(w) for w in words], means, 0.0).tolist()

    def scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability of toxicity of every text. ``known`` keeps word values between calls."""
        words = [tokens(t or "") for t in texts]
        distinct = set().union(*words)
        if len(known) + len(distinct) > REMEMBERED:
            known.clear()
        new = list(distinct - known.keys())
        known.update(zip(new, self.words(new)))
        sizes = np.array([len(w) for w in words], np.int64)
        odds = np.zeros(len(texts))
        if distinct:
            values = np.fromiter((known[w] for doc in words for w in doc), np.float64, int(sizes.sum()))
            odds[sizes > 0] = worst_runs(values, sizes[sizes > 0])[0]
        return 1 / (1 + np.exp(-np.clip(odds + self.bias, -50, 50)))


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit the embeddings and the softmax together. With one label only (or no text), every score is
    that label's (or 0)."""
    docs = [[bare(word) for word in tokens(t)] for t in texts]
    toxic = np.array([y for d, y in zip(docs, toxic) if d], np.float64)
    docs = [d for d in docs if d]
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(SLOTS, np.float32), 50.0 if toxic.sum() else -50.0)
    index = {w: i for i, w in enumerate(dict.fromkeys(w for d in docs for w in d))}
    sequence = np.fromiter((index[w] for d in docs for w in d), np.int64)
    sizes = np.array([len(d) for d in docs])
    flat, gram_sizes = slots(list(index))
    gram_first = np.cumsum(gram_sizes) - gram_sizes
    used_slots, gram = np.unique(flat, return_inverse=True)
    evidence, shared = _evidence(sequence, sizes, toxic, gram, gram_sizes, len(used_slots))

    softmax = np.random.default_rng(7).normal(0, 0.5, (SIZE, 2)).astype(np.float32)
    direction = softmax[:, 1] - softmax[:, 0]
    vectors = (evidence[:, None] * direction / (direction @ direction)).astype(np.float32)
    bias = np.zeros(1, np.float32)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    for step in range(1, STEPS + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        word = np.add.reduceat((vectors @ direction)[gram], gram_first) / gram_sizes
        values = word[sequence]
        mean, start = worst_runs(values, sizes)
        width = np.minimum(sizes, WINDOW)
        error = (1 / (1 + np.exp(-np.clip(mean + bias[0], -50, 50))) - toxic) * weight
        at = np.arange(int(width.sum())) + np.repeat(start - (np.cumsum(width) - width), width)
        by_word = np.bincount(sequence[at], np.repeat(error / width, width), len(index))
        by_slot = np.bincount(gram, np.repeat(by_word / gram_sizes, gram_sizes), len(used_slots))
        by_slot = (by_slot * shared).astype(np.float32)
        pull = by_slot @ vectors
        slopes = (by_slot[:, None] * direction + DECAY * vectors, np.stack([-pull, pull], 1),
                  np.array([error.sum()], np.float32))
        for value, slope, (mean1, mean2) in zip((vectors, softmax, bias), slopes, state):
            mean1 += 0.1 * (slope - mean1)
            mean2 += 0.01 * (slope * slope - mean2)
            value -= RATE * (mean1 / (1 - 0.9**step)) / (np.sqrt(mean2 / (1 - 0.99**step)) + FLOOR)
    weights = np.zeros(SLOTS, np.float32)
    weights[used_slots] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[0]))


def _evidence(sequence: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, gram: np.ndarray,
              gram_sizes: np.ndarray, slots_used: int) -> tuple[np.ndarray, np.ndarray]:
    """Where training starts: each slot's smoothed log-odds of toxic against clean documents, and
    whether it occurs often enough to be trained at all."""
    pairs = np.unique(sequence * len(sizes) + np.repeat(np.arange(len(sizes)), sizes))
    word, bad = pairs // len(sizes), toxic[pairs % len(sizes)]
    by_label = [np.bincount(gram, np.repeat(np.bincount(word, w, len(gram_sizes)), gram_sizes), slots_used)
                for w in (bad, 1 - bad)]
    shared = sum(by_label) >= MIN_DOCS
    rates = [(n + SMOOTH * share) / share for n, share in zip(by_label, (bad.mean(), 1 - bad.mean()))]
    return np.log(rates[0] / rates[1]) * shared, shared


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def within_limit(sizes: list[tuple[int, int, int, int]], limit: int) -> set[int]:
    """Ids of at most ``limit`` characters in all, from ``(order, id, label, characters)``.

    Either label can count on half of the limit, and on what the other leaves. An id that does not fit is
    skipped, and very long ones come last, so that they never displace many short examples.
    """
    labels = [sorted((size > limit // 40, order, i, size) for order, i, label, size in sizes if label == k)
              for k in (0, 1)]
    chosen, left = set(), limit
    for share, rows in zip((limit // 2, limit), sorted(labels, key=lambda rows: sum(r[3] for r in rows))):
        room = min(share, left)
        for *_, i, size in rows:
            if size <= room:
                chosen.add(i)
                room -= size
                left -= size
    return chosen


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Train on a bounded sample of labelled documents outside the held-out third.

    The sample takes SAMPLE_DOCS ids of each label in hash order, and of those what :func:`within_limit`
    keeps of SAMPLE_CHARS characters. Null labels and labels without a document are ignored. If there are
    labels of both kinds but texts of one only, nothing can be learned and a ValueError is raised.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS) for k in (0, 1)]
    spark = docs.sparkSession
    ids = spark.createDataFrame(picked[0].unionByName(picked[1]).collect(), "id long, label int")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("body is not null") \
        .join(F.broadcast(ids), "id")
    sizes = texts.groupBy("id", "label").agg(F.sum(F.length("body")).alias("size")) \
        .select(F.xxhash64("id"), "id", "label", "size").collect()
    chosen = within_limit(sizes, SAMPLE_CHARS)
    kept = spark.createDataFrame([(i,) for i in chosen], "id long")
    rows = sorted(texts.join(F.broadcast(kept), "id", "left_semi").select("id", "label", "body").collect())
    if ids.select("label").distinct().count() > len({r.label for r in rows}):
        raise ValueError("the training sample lacks texts of one label")
    return train([r.body for r in rows], np.array([r.label for r in rows]))


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = 0.7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text.

    Null and empty texts get the score of a run without any evidence. Rows are independent; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for lo, hi in slices(texts):
                score = model.scores(texts[lo:hi], known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"),
                       F.col(text_col).alias("text"))
    return map_arrow(rows, run, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under ``threshold``."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for lo, hi in slices(texts):
                clean = model.scores(texts[lo:hi], known) < threshold
                yield batch.slice(lo, hi - lo).filter(pa.array(clean))

    return map_arrow(docs, run, docs.schema)
