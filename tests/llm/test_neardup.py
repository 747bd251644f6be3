"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from wardflow.llm import neardup
from wardflow.llm.shingles import shingle_set


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def varied(rng, count=160):
    """Made-up texts: families of edited copies at many similarities, exact copies, odd rows."""
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b"), (6, "a b c" * 2000)]
    bases = [[rng.choice(words) for _ in range(rng.choice((12, 60, 300)))] for _ in range(6)]
    while len(rows) < count:
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(0, max(2, len(text) // 9))):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((len(rows), " ".join(text)))
    return rows + [(count, rows[20][1]), (count + 1, rows[20][1].upper())]


def templated(rng, count=150):
    """Made-up pages of two templates: mostly own words, some pages close to each other or to the bare template."""
    shared = [[f"{t}{i}" for i in range(120)] for t in "ab"]
    rows = []
    for i in range(count):
        own = [f"own{rng.randrange(10**9)}" for _ in range(rng.choice((0, 6, 20, 24, 24, 24, 40)))]
        if rows and rng.random() < 0.3:
            own = rng.choice(rows)[1].split()[120:]
            own[:3] = [f"new{rng.randrange(10**9)}" for _ in own[:3]]
        rows.append((i, " ".join(rng.choice(shared) + own)))
    return rows


@pytest.mark.parametrize("direct", [0, None])
@pytest.mark.parametrize("made", [varied, templated])
def test_groups_match_brute_force(spark, made, direct):
    rows = made(random.Random(3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    for width in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
               for r in neardup.near_duplicates(docs, width=width, direct=direct).collect()}
        assert got == brute_force(rows, width, 80)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert neardup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (None, None), (7, "a b c"), (7, "d e f"), (7, "a b c")], schema)
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in neardup.near_duplicates(rows).collect())
    assert got == [("7", "7", True)] * 3 + [("None", "None", True)] * 2


def test_estimate_is_close_and_registers_merge():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[400:2200]
    true = 1600 / 2200
    ra, rb, both = (neardup.registers([x]) for x in (a, b, np.union1d(a, b)))
    assert (np.maximum(ra, rb) == both).all()
    sizes = np.array([2000.0]), np.array([1800.0])
    assert abs(neardup.estimate(ra, rb, *sizes)[0] - true) < 0.2
    assert neardup.estimate(ra, ra, sizes[0], sizes[0])[0] == 1


def test_shingles_of_short_texts():
    assert len(shingle_set("", 2)) == 0
    assert len(shingle_set("word", 2)) == 1
    assert len(shingle_set("a b a b", 2)) == 2
