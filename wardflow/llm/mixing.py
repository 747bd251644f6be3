"""Language-model scores of texts by online mixing of hashed-context bit predictors.

Text is read as bytes with A-Z lower-cased, then an end symbol. A binary code (shorter for frequent bytes)
turns each byte into a few yes/no decisions. Every context, such as the last three bytes or the word so
far, predicts each decision by the log-odds of the counts that all training texts left in the context's slot
of a hash table. A logistic mixer adds the predictions up, with weights gated by whether the word so far is
known, and corrects the weights after every decision. The sum of the decisions' log probabilities is the
text's.

The tables have a fixed number of slots, which rare contexts share; that bounds what workers hold, while
the counts cover every training text. A text is scored in runs of :data:`RUN` decisions, each starting from the
same weights but with its true context, so a score does not depend on other texts.

Next to it stands a plain word-frequency score. Its counts are not bounded: words meet their totals in a
shuffle, and each block of texts gets back the totals of its own words only.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.llm.tables import SLICE_CHARS, map_arrow, slices, staged

SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS
#: Byte contexts by length; the last context is the word so far (its last seven letters).
LENGTHS = (3, 5)
CONTEXTS = len(LENGTHS) + 1
_PAD = bytes(8)
#: Slots that are merged, and sent to the workers, together.
PART = 1 << 14
#: Decisions that one run adapts to, symbols prepared at a time, and the least probability of a decision.
RUN, PIECE, LEAST = 1024, 8192, np.float32(1e-4)
#: Decisions of every run that are laid out for the mixer at a time.
AHEAD = 16
#: Log-odds are kept as bytes, in steps of 1 / SCALE. Weights are halved because the mixer works with tanh.
SCALE = 16
RATE = np.float32(2e-5)
#: First weights of the contexts, and what they gain where the word so far is known.
COMMON = np.array([0.4, 0.5, 0.0], np.float32) / (2 * SCALE)
EXTRA = np.array([-0.1, -0.1, 0.6], np.float32) / (2 * SCALE)
_ODD64 = np.uint64(0x9E3779B97F4A7C15)
_ODD32 = 0x85EBCA6B
BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("n_tokens", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64())),
    ("words", pa.list_(pa.int64())), ("seen", pa.list_(pa.int32())),
    ("ends", pa.binary()), ("own", pa.binary()), ("times", pa.binary())])


def coded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def padded(data: bytes) -> np.ndarray:
    """The bytes of a text, after zero bytes that give its first contexts, and before the end symbol."""
    return np.frombuffer(_PAD + data + b"\xff", np.uint8)


def context_hashes(data: np.ndarray) -> np.ndarray:
    """For every symbol of a :func:`padded` text, the 24-bit hashes of its contexts, in the high bits."""
    size = len(data) - len(_PAD)
    # the eight bytes before each symbol, the last one highest
    last = np.ndarray(size, "<u8", data, strides=(1,))
    hashes = np.empty((CONTEXTS, size), np.uint32)
    for c, length in enumerate(LENGTHS):
        hashes[c] = (last >> np.uint64(64 - 8 * length)) * _ODD64 >> np.uint64(40)
    before = data[len(_PAD) - 1: -1]
    place = np.arange(1, size + 1, dtype=np.int32)
    start = np.maximum.accumulate(np.where(before <= 32, place, 1))
    letters = np.minimum(place - start, 7).astype(np.uint64)
    word = last >> np.uint64(1) >> np.uint64(63) - np.uint64(8) * letters
    # the last accented letter before the word tells languages apart
    accented = before >= 0x80
    if accented.any():
        accent = np.maximum.accumulate(np.where(accented, place, 0))[start - 1]
        word = word * _ODD64 + data[len(_PAD) - 1:][accent - 1] * (accent > 0)
    hashes[-1] = (word ^ word >> np.uint64(31)) * _ODD64 >> np.uint64(40)
    return hashes << np.uint32(8)


def compact(values: np.ndarray) -> bytes:
    """32-bit integers with all lowest bytes first, so that the mostly empty high bytes compress away."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def restored(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")[:, 0].astype(np.int64)


class Code:
    """A binary code of all 256 symbols by their ``counts``: where each symbol's decisions begin, and the tree
    node of every decision.

    Nodes are grouped by fours of levels, so that a context's slots for one symbol lie together. A step packs
    the hash of the node's group (27 bits), its place in the group (4 bits) and the decision's outcome.
    """

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, s) for s, n in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        for node in range(256, 511):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left], parent[right] = (node, 0), (node, 1)
            heapq.heappush(heap, (a + b, node))
        lengths, steps = [], []
        for symbol in range(256):
            path, at = [], symbol
            while at in parent:
                at, outcome = parent[at]
                path.append((at, outcome))
            path.reverse()
            for depth, (node, outcome) in enumerate(path):
                if depth % 4 == 0:
                    group, place = node * _ODD32 & 0xFFFFFFE0, 1
                steps.append(group | place << 1 | outcome)
                place = 2 * place + outcome
            lengths.append(len(path))
        self.lengths = np.array(lengths, np.intp)
        self.begins = (np.cumsum(self.lengths) - self.lengths)
        self.steps = np.array(steps, np.uint32)

    def decisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All decisions that ``symbols`` take, in order: the symbol's place, and the step."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        # indices are of numpy's own index type, which it would otherwise convert them to at every use
        place = np.repeat(np.arange(len(symbols), dtype=np.intp), lengths)
        at = (self.begins[symbols] - ends + lengths).take(place)
        at += np.arange(len(place))
        return place, self.steps.take(at)


def slots(hashes: np.ndarray, steps: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The table slot of each decision, made in the context with the given hash (``hashes`` is overwritten).

    ``places`` holds the steps' places in their groups.
    """
    hashes += steps
    hashes >>= np.uint32(36 - SLOT_BITS)
    hashes <<= np.uint32(4)
    hashes |= places
    return hashes


def symbol_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte, and the end symbol, occurs in all ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(padded(coded(text))[len(_PAD):], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], names=["symbol", "n"])

    out = np.zeros(256, np.int64)
    for symbol, n in map_arrow(texts, run, "symbol int, n long").groupBy("symbol").agg(F.sum("n")).collect():
        out[symbol] = n
    return out


def count_into(table: np.ndarray, data: list[np.ndarray], code: Code) -> None:
    """Add the decisions of :func:`padded` texts to ``table`` (contexts x slots, each with no and yes)."""
    pairs = np.concatenate([context_hashes(d) | d[len(_PAD):] for d in data], axis=1)
    for c in range(CONTEXTS):
        found, times = np.unique(pairs[c], return_counts=True)
        place, steps = code.decisions(found & np.uint32(255))
        at = slots((found & np.uint32(0xFFFFFF00)).take(place), steps, steps >> np.uint32(1) & np.uint32(15))
        np.add.at(table[c], (at.astype(np.int64) << 1) | (steps & np.uint32(1)), times.astype(np.uint32)[place])


def fit(texts: DataFrame, code: Code) -> np.ndarray:
    """Log-odds of every slot (contexts x slots), from the counts of all ``texts``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS, 2 * SLOTS), np.uint32)
        for batch in batches:
            own = batch.column(0).to_pylist()
            for lo, hi in slices(own, 4 * SLICE_CHARS):  # the more text, the fewer distinct pairs in it
                data = [padded(coded(text)) for text in own[lo:hi]]
                count_into(table, data, code)
        for c in range(CONTEXTS):
            for part in range(SLOTS // PART):
                counts = table[c, 2 * PART * part: 2 * PART * (part + 1)]
                used = counts > 0
                if used.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c * (SLOTS // PART) + part], pa.int32()),
                         pa.array([np.packbits(used).tobytes()]), pa.array([compact(counts[used])])],
                        names=["part", "used", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2 * PART, np.int64))
        for batch in batches:
            for part, used, counts in zip(*(batch.column(c).to_pylist() for c in range(3))):
                sums[part][np.unpackbits(np.frombuffer(used, np.uint8)).view(bool)] += restored(counts)
        for part, total in sums.items():
            no, yes = total.reshape(-1, 2).T + 0.2
            odds = np.clip(np.rint(SCALE * np.log(yes / no)), -127, 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([odds.tobytes()])],
                                             names=["part", "odds"])

    counted = map_arrow(texts, gather, "part int, used binary, counts binary").repartition("part")
    model = np.zeros((CONTEXTS * (SLOTS // PART), PART), np.int8)
    # the whole model: CONTEXTS * SLOTS bytes, however many texts there are
    for part, odds in map_arrow(counted, merge, "part int, odds binary").collect():
        model[part] = np.frombuffer(odds, np.int8)
    return model.reshape(CONTEXTS, SLOTS)


def log10_probabilities(texts: list[bytes], model: np.ndarray, code: Code) -> np.ndarray:
    """Log10 probability of each of the :func:`coded` texts under ``model``."""
    data = [padded(t) for t in texts]
    decisions = np.array([code.lengths[d[len(_PAD):]].sum() for d in data])
    runs = -(-decisions // RUN)
    lanes = int(runs.sum())
    number = np.arange(lanes) - np.repeat(np.cumsum(runs) - runs, runs)
    size = np.minimum(np.repeat(decisions, runs) - number * RUN, RUN)
    # runs side by side, longest first; the odd stride keeps neighbours out of each other's cache lines
    order = np.argsort(-size, kind="stable")
    rank = np.empty(lanes, np.int64)
    rank[order] = np.arange(lanes)
    # one decision is four bytes: the log-odds of the contexts, and the outcome
    planes = np.zeros((lanes, RUN + 16), np.uint32)
    for d, lane in zip(data, np.cumsum(runs) - runs):
        hashes, parts = context_hashes(d), []
        for lo in range(0, hashes.shape[1], PIECE):
            place, steps = code.decisions(d[len(_PAD) + lo: len(_PAD) + lo + PIECE])
            part, own = np.empty((len(steps), CONTEXTS + 1), np.int8), steps >> np.uint32(1) & np.uint32(15)
            for c in range(CONTEXTS):
                part[:, c] = model[c].take(slots(hashes[c, lo: lo + PIECE].take(place), steps, own))
            part[:, -1] = steps & np.uint32(1)
            parts.append(part.view(np.uint32)[:, 0])
        inputs = np.concatenate(parts) if len(parts) > 1 else parts[0]
        for k in range(-(-len(inputs) // RUN)):
            own = inputs[k * RUN: (k + 1) * RUN]
            planes[rank[lane + k], :len(own)] = own

    active = np.searchsorted(-size[order], -np.arange(RUN), side="left")
    common = np.repeat(COMMON[:, None], lanes, axis=1)
    extra = np.repeat(EXTRA[:, None], lanes, axis=1)
    chance = np.ones((RUN, lanes), np.float32)
    for t in range(int(size.max())):
        n = active[t]
        if t % AHEAD == 0:
            ahead = np.ascontiguousarray(planes[:n, t: t + AHEAD].T)
        x = ahead[t % AHEAD, :n].view(np.int8).reshape(n, -1).T.astype(np.float32, order="C")
        outcome, x = x[-1], x[:-1]
        known = (x[-1] != 0).astype(np.float32)
        a, b = common[:, :n], extra[:, :n]
        miss = outcome - np.float32(0.5) - np.float32(0.5) * np.tanh(((a + b * known) * x).sum(axis=0))
        chance[t, :n] -= np.abs(miss)
        change = x * (miss * RATE)
        a += change
        b += change * known
    logs = np.log10(np.maximum(chance, LEAST)).sum(axis=0, dtype=np.float64)
    return np.bincount(np.repeat(np.arange(len(texts)), runs)[order], logs, minlength=len(texts))


def _blocks(texts: DataFrame, model: np.ndarray, code: Code) -> DataFrame:
    """Score all texts, and list each block's distinct words with their counts in its training texts."""
    shared = texts.sparkSession.sparkContext.broadcast((model, code))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId() << 32, count()
        for batch in batches:
            doc_ids, held_out, own = (batch.column(c).to_pylist() for c in range(3))
            for lo, hi in slices(own, 4 * SLICE_CHARS):
                data = [coded(t) for t in own[lo:hi]]
                index: dict[bytes, int] = defaultdict(count().__next__)
                words, times, ends = [], [], []
                for text in data:
                    held = Counter(text.split())
                    held[b""] = 1  # the end of the text; no word is empty
                    words += map(index.__getitem__, held)
                    times += held.values()
                    ends.append(len(words))
                words, times, ends = np.array(words), np.array(times), np.array(ends)
                text = np.repeat(np.arange(hi - lo), np.diff(ends, prepend=0))
                order = np.argsort(text * len(index) + words)
                words, times = words[order], times[order]
                learnt = ~np.array(held_out[lo:hi], bool)[text]
                seen = np.bincount(words[learnt], times[learnt], minlength=len(index)).astype(np.int32)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index)).view(np.int64)
                scores = np.concatenate([log10_probabilities(data[a:b], *shared.value)
                                         for a, b in slices(own[lo:hi])])
                total = np.add.reduceat(times, np.concatenate([[0], ends[:-1]])).astype(np.int64)
                values = [part | next(number), doc_ids[lo:hi], held_out[lo:hi], total, [len(t) for t in data], scores,
                          hashes, seen, compact(ends), compact(np.diff(words, prepend=0)), compact(times)]
                yield pa.RecordBatch.from_arrays([pa.array([v], field.type) for v, field in zip(values, BLOCK)],
                                                 schema=BLOCK)

    return map_arrow(texts, run, from_arrow_schema(BLOCK))


def text_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, learning from those that are not ``held_out``.

    Returns ``doc_id, held_out, n_bytes, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Both scores are log10
    probabilities: ``score`` by the mixed bit predictors, ``base_score`` by smoothed frequencies of
    white-space separated words, where the end of a text counts as one. Null texts are empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    learnt = texts.where(~F.col("held_out")).select("text")
    code = Code(symbol_counts(learnt))
    blocks = staged(_blocks(texts, fit(learnt, code), code), "scored-blocks")

    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "seen"))) \
        .select("block", F.col("pos").alias("place"), "col.words", "col.seen")
    same = Window.partitionBy("words")
    totals = words.select(
        "block", "place", F.sum("seen").over(same).alias("total"),
        ((F.row_number().over(same.orderBy("block")) == 1) & (F.sum("seen").over(same) > 0)).alias("first"))
    per_block = totals.groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("totals"),
                                            F.count_if("first").alias("new_words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = batch.column("totals")[i].values
                total = np.zeros(len(found), np.int64)
                total[found.field("place").to_numpy()] = found.field("total").to_numpy()
                ends, words, times = (restored(batch.column(c)[i].as_py()) for c in ("ends", "own", "times"))
                words = np.cumsum(words.astype(np.int32), dtype=np.int32)
                begins = np.concatenate([[0], ends[:-1]])
                # counted with the block's first text only, to be summed over all
                new_words = np.zeros(len(ends), np.int64)
                new_words[0] = batch.column("new_words")[i].as_py()
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[i].values for c in ("doc_ids", "held_out", "n_bytes", "n_tokens")),
                    pa.array(np.add.reduceat(times * (total > 0)[words], begins)), pa.array(new_words),
                    pa.array(np.add.reduceat(times * np.log10(total + 0.5)[words], begins)), batch.column("scores")[i].values,
                ], names=["doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "new_words", "logs", "score"])

    joined = blocks.drop("words", "seen").join(per_block, "block")
    scored = staged(map_arrow(joined, run, "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, "
                                           "new_words long, logs double, score double"), "scored-texts")
    n, v = scored.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)),
                      F.coalesce(F.sum("new_words"), F.lit(0))).first()
    return scored.select(
        "doc_id", "held_out", "n_bytes", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(math.log10(n + 0.5 * (v + 1)))).alias("base_score"), "score",
        F.try_divide(-F.col("score") / F.lit(math.log10(2)), F.col("n_bytes")).alias("bits_per_byte"))
