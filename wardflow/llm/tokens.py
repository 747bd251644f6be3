"""Token ids of whole texts from a byte-level BPE tokenizer file, at the cost of their distinct words.

Byte-level BPE never merges across a space or line break that is followed by a visible character, so a
text's ids are the ids of its words, one after the other, each with the space or break before it. Arrow
numbers the distinct words of many texts at once; each Python worker encodes a new word once with the
``tokenizers`` library and remembers its ids, packed as little-endian 32-bit integers. The ids of a text
are then a selection of byte strings.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of distinct words that one Python worker remembers, about 400,000 words.
REMEMBERED = 4_000_000
#: A word of letters behind its space or line break, then punctuation: three pieces for the tokenizer at most.
_PLAIN = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-`{-~]*$"
#: Characters of text that are worth numbering at once: the more, the fewer words are distinct.
AT_ONCE = 4_000_000
#: Plain words that the merge model reads as one string.
TOGETHER = 100
_BREAKS = np.isin(np.arange(256), [0x20, 0x0A])
#: First bytes of characters that are surely visible: printable ASCII and the Latin letters from U+00C0 on.
#: Not the brackets that special tokens begin with, as all white space before such a token is one piece.
_VISIBLE = np.isin(np.arange(256), [*{*range(0x21, 0x7F), *range(0xC3, 0xCA)} - {*b"<["}])


def words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the number of each word in reading order, and where in that order
    each text begins (and the last one ends)."""
    _, offsets, data = pa.array(texts, pa.large_string()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    letters = np.frombuffer(data or b"", np.uint8)[: bounds[-1]]
    begins = np.zeros(len(letters) + 1, bool)
    begins[:-2] = _BREAKS[letters[:-1]] & _VISIBLE[letters[1:]]
    begins[bounds[1:] - 1] = False  # what follows a text's last character is another text
    begins[bounds] = True
    places = np.flatnonzero(begins)
    found = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(letters)).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(places, bounds)


class Remembered:
    """Values of words, computed in bulk by ``compute`` on first sight.

    When the known words exceed ``limit`` bytes, only those last asked for are kept.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], limit: int = REMEMBERED):
        self.compute, self.limit = compute, limit
        self.known = pa.array([], pa.large_string())
        self.values = compute(self.known)

    def of(self, distinct: pa.Array) -> pa.Array:
        """The value of each of some distinct words."""
        places = pc.index_in(distinct, self.known).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(places < 0)
        places[missing] = len(self.known) + np.arange(len(missing))
        new = distinct.take(pa.array(missing))
        self.known = pa.concat_arrays([self.known, new])
        self.values = pa.concat_arrays([self.values, self.compute(new)])
        values = self.values.take(pa.array(places))
        if self.known.nbytes > self.limit:
            self.known, self.values = distinct, values
        return values


@functools.cache
def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, all other bytes for the letters from U+0100 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@functools.cache
def encoder(path: str) -> Remembered:
    """Words to packed ids, by the tokenizer file at ``path``; one per Python worker.

    Usually no merge joins a letter to punctuation, or either to a space or line break. So plain words go
    straight to the file's merge model, many in one string, and each token that begins with a space or
    break begins a word. Whatever may hold digits, contractions, special tokens or other scripts goes
    through the whole tokenizer, and so do all words if the file has a merge of that kind.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges, letters = Tokenizer(tokenizer.model), byte_letters()
    space, line = letters[0x20], letters[0x0A]
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    leads = np.zeros(1 + max(vocabulary.values()), bool)
    leads[[i for token, i in vocabulary.items() if token[0] in (space, line)]] = True
    accented = f"{letters[0xC3]}."  # the two bytes of an accented letter
    across = re.compile(rf"(?:[!-~]|{accented})[{space}{line}]|{line}(?:[!-~]|{accented})"
                        rf"|(?:[A-Za-z]|{accented})[!-/:-@\[-`{{-~]")
    separate = not any(map(across.search, vocabulary))
    spelling = np.array([ord(letters[b]) for b in range(256)], "<u2")

    def packed(ids: list[list[int]], ends: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
        joined = np.concatenate([np.zeros(0, "<u4"), *(np.array(x, "<u4") for x in ids)])
        offsets = 4 * np.append(ends(joined), len(joined)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])

    def plain(new: pa.Array) -> pa.Array:
        data = "".join(new.to_numpy(zero_copy_only=False)).encode()
        cuts = [0, *np.cumsum(pc.binary_length(new).to_numpy())[TOGETHER - 1:: TOGETHER].tolist(), len(data)]
        spelled = spelling[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
        coded = merges.encode_batch_fast([spelled[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        return packed([e.ids for e in coded], lambda ids: np.flatnonzero(leads[ids]))

    def other(new: pa.Array) -> pa.Array:
        ids = [e.ids for e in tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        return packed(ids, lambda _: np.cumsum([0, *map(len, ids[:-1])])[: len(ids)])

    def compute(new: pa.Array) -> pa.Array:
        is_plain = pc.and_(pc.match_substring_regex(new, _PLAIN), separate)
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        both = pa.concat_arrays([plain(new.filter(is_plain)), other(new.filter(pc.invert(is_plain)))])
        return both.take(pa.array(np.argsort(order)))

    return Remembered(compute)


def token_ids(texts: list[str], path: str) -> list[bytes]:
    """Each text's ids as packed unsigned 32-bit integers."""
    distinct, order, bounds = words(texts)
    _, offsets, data = encoder(path).of(distinct).take(pa.array(order)).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
    packed = memoryview(data or b"")
    return [bytes(packed[a:b]) for a, b in zip(ends, ends[1:])]


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
