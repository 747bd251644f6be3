"""Token counts by byte-pair merging with a heap and a linked list; no ids are built.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged again and again, so
the number of tokens is the number of bytes minus the number of merges. Each Python worker counts a
distinct word once.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wardflow.llm.tables import map_arrow, slices, text_rows
from wardflow.llm.tokens import AT_ONCE, Remembered, byte_letters, words

#: The split rule of byte-level vocabularies: contractions, words, numbers, other signs, white space.
#: White space is the Unicode property, which leaves out the separators U+001C to U+001F.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PLACE = 2**32


class MergeRanks:
    """Merge rules of a tokenizer file: for a pair of symbols, its rank and the merged symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = spec["model"]["vocab"]
        self.width = 1 + max(symbols.values())
        self.first = [symbols[letter] for _, letter in sorted(byte_letters().items())]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rules = {symbols[a] * self.width + symbols[b]: (rank, symbols[a + b])
                      for rank, (a, b) in enumerate(pairs)}
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, piece: str) -> int:
        """Tokens of one piece of text."""
        data = piece.encode()
        size, width, rule = len(data), self.width, self.rules.get
        if size == 1:
            return 1
        symbol = [self.first[b] for b in data]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [found[0] * _PLACE + i for i in range(size - 1)
                if (found := rule(symbol[i] * width + symbol[i + 1]))]
        heapify(heap)
        tokens = size
        while heap:
            rank, i = divmod(heappop(heap), _PLACE)
            j = after[i]
            if symbol[i] < 0 or j >= size:
                continue
            found = rule(symbol[i] * width + symbol[j])
            if not found or found[0] != rank:
                continue
            symbol[i], symbol[j] = found[1], -1
            tokens -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if found := rule(symbol[i] * width + symbol[k]):
                    heappush(heap, found[0] * _PLACE + i)
            h = before[i]
            if h >= 0 and (found := rule(symbol[h] * width + symbol[i])):
                heappush(heap, found[0] * _PLACE + h)
        return tokens


@functools.cache
def counter(path: str) -> Remembered:
    """Words to token counts, by the tokenizer file at ``path``; one per Python worker."""
    ranks = MergeRanks(path)
    piece = functools.lru_cache(60_000)(ranks.count)

    def count(word: str) -> int:
        if ranks.special and ranks.special.search(word):
            return (len(ranks.special.findall(word))
                    + sum(piece(p) for part in ranks.special.split(word) for p in PIECES.findall(part)))
        return sum(map(piece, PIECES.findall(word)))

    return Remembered(lambda new: pa.array(map(count, new.to_numpy(zero_copy_only=False)), pa.int64()))


def token_counts(docs: DataFrame, path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library, readable on every executor.
    Special tokens that occur in a text count as one token. Null and empty texts have none. Rows are
    independent, so repeated ids stay separate; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts, AT_ONCE):
                distinct, order, bounds = words(texts[lo:hi])
                before = np.append(0, np.cumsum(counter(path).of(distinct).to_numpy()[order]))
                n = np.diff(before[bounds])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.array([len(t.encode()) for t in texts[lo:hi]], pa.int64()),
                    pa.array(n), pa.array(n > limit),
                ], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_arrow(text_rows(docs, id_col, text_col), run,
                     "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
