"""Hashed word-shingle sets of texts, vectorised with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_U30, _U27, _U31 = np.uint64(30), np.uint64(27), np.uint64(31)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a one-to-one finaliser: every input bit reaches every output bit)."""
    x = (x ^ (x >> _U30)) * _A
    x = (x ^ (x >> _U27)) * _B
    return x ^ (x >> _U31)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words: A-Z lower-cased, split at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; fewer words count as one run; none give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[: len(words) - width + 1] + np.uint64(width)
    for k in range(1, width):
        out = mix(out) + words[k: len(words) - width + 1 + k]
    return mix(out)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text), width))


def set_id(shingles: np.ndarray) -> int:
    """Order-free 64-bit identity of a shingle set, as a signed integer."""
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))
