"""Dataset manifest, ranked search and language-model scores against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from wardflow.llm import merkle, mixing, ranking

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf int, score string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# manifest -------------------------------------------------------------------------------------

def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i: i + 16])) for i in range(0, len(nodes), 16)]
        out.append(nodes)
    return out


@given(st.integers(1, 5000))
@settings(max_examples=60, deadline=None)
def test_log_positions_find_every_node(size):
    leaves = [format(i, "064x") for i in range(size)]
    height = len(levels(leaves)) - 1
    if height > merkle.STAGE_LEVELS:
        size = merkle.BLOCK
        leaves, height = leaves[:size], merkle.STAGE_LEVELS
    log = merkle.append_nodes(leaves, height)
    for level, nodes in enumerate(levels(leaves)):
        for i, node in enumerate(nodes):
            at = merkle.log_position(level, i, size)
            assert log[64 * at: 64 * at + 64] == node


def test_manifest_of_sources_of_all_sizes(spark):
    # one source needs a second stage of builders, one is a single document, one is null
    sizes = {"big": 4096 + 17, "one": 1, "": 16, None: 33, "Zebra": 2}
    rows = [(i, source, None if i % 7 else "en", i, None if i % 11 == 0 else f"Text {i}\n", 0, "x")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    upper = F.upper("text")
    found = merkle.manifest(merkle.document_leaves(docs, changed={"text": upper})).select(
        "doc_id", "leaf", "subroot", "root", merkle.fold(F.col("leaf"), F.col("path")).alias("folded"),
        merkle.fold(F.col("changed"), F.col("path")).alias("tampered")).collect()
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: sha("".join(map(text, r[:5]))) for r in rows}
    trees = defaultdict(list)
    for r in sorted(rows):
        trees[r[1]].append(leaf[r[0]])
    subroots = {s: levels(nodes)[-1][0] for s, nodes in trees.items()}
    root = levels([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])[-1][0]
    source = {r[0]: r[1] for r in rows}
    empty = {r[0] for r in rows if r[4] is None}
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaf[r.doc_id], subroots[source[r.doc_id]], root, root)
        assert (r.tampered == root) == (r.doc_id in empty)


def test_manifest_of_repeated_rows_and_of_nothing(spark):
    rows = [(1, "a", None, None, "same", 0, None)] * 3 + [(None, None, None, None, None, None, None)]
    found = merkle.manifest(merkle.document_leaves(spark.createDataFrame(rows, DOCS)))
    assert found.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4
    assert merkle.manifest(merkle.document_leaves(spark.createDataFrame([], DOCS))).count() == 0


# ranking --------------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(d, Counter(TERM.findall(lower(t or "")))) for d, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        asked = TERM.findall(lower(text or ""))
        scores = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("entries", [50, 2_000_000])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranking, "SEGMENT_ENTRIES", entries)
    rng = np.random.default_rng(5)
    words = np.array(["the", "Of", "ñandú", "ñandÚ", "x1", "rare", "É", "stop-word", "a_b", "zz"] + [f"w{i}" for i in range(60)])
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=odds / odds.sum())) for _ in range(600)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(700 + i, "the rare x1 w7") for i in range(40)] + [(800, None), (801, "?!")]
    items = [(1, "THE rare x1"), (2, "w7 w7 w9 ñandú"), (3, None), (4, "unknown"), (5, "the"), (6, " ".join(words)), (6, "w3")]
    got = ranking.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id int, text string"), k=7).collect()
    assert sorted(map(tuple, got), key=repr) == ranked(docs, items, 7)


def test_search_stops_before_the_end_of_the_lists():
    # one document is far better than all others, which hold common terms with falling impacts
    size = 20_000
    impacts = np.repeat(np.arange(size, 0, -1), 2)
    impacts[:2] = 10**9
    segment = ranking.Segment(np.arange(size), 2 * np.arange(1, size + 1), np.tile([0, 1], size), impacts, 2)
    seen = []
    access = segment.access
    segment.access = lambda docs: seen.append(len(docs)) or access(docs)
    scores, ids = segment.search({0: 1, 1: 2}, 3, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    assert ids.tolist() == [0, 1, 2] and scores[0] == 3 * 10**9 and sum(seen) < 100


def test_ranking_without_documents_or_items(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranking.best_documents(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranking.best_documents(some, items).count() == 0


# language-model scores ------------------------------------------------------------------------

def test_word_frequency_scores_and_what_the_model_learns(spark):
    rng = np.random.default_rng(3)
    syllables = ["ka", "lo", "mi", "ten", "sur", "é", "Da"]
    text = lambda: " ".join("".join(rng.choice(syllables, rng.integers(2, 9))) for _ in range(rng.integers(1, 200)))
    docs = [(i, text()) for i in range(400)] + [(1000, None), (1001, ""), (1002, " \n"), (1003, "kalo " * 30_000), (None, "ka")]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other column"))
    found = mixing.text_scores(frame.repartition(4), F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    tokens = {d: (t or "").encode().lower().split() + [b""] for d, t in docs}
    counts = Counter(w for d, own in tokens.items() if not held(d) for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(docs)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0
    unseen = [r for r in found if r.held_out and r.doc_id < 400]
    # far better on texts that it never saw than their letters' frequencies are
    unseen_texts = [(dict(docs)[r.doc_id] or "").encode().lower() + b"\n" for r in unseen]
    letters = Counter(b"".join(unseen_texts))
    plain = sum(k * math.log10(k / letters.total()) for k in letters.values())
    assert sum(r.score for r in unseen) > 0.7 * plain


def test_score_does_not_depend_on_other_texts():
    rng = np.random.default_rng(1)
    code = mixing.Code(rng.integers(0, 1000, 256))
    model = rng.integers(-60, 60, (mixing.CONTEXTS, mixing.SLOTS)).astype(np.int8)
    texts = [b"", b"one", b"two words " * 500, "ñandú é".encode(), b"one"]
    together = mixing.log10_probabilities(texts, model, code)
    alone = np.array([mixing.log10_probabilities([t], model, code)[0] for t in texts])
    assert np.allclose(together, alone, rtol=1e-5)


def test_every_symbol_has_its_own_code():
    code = mixing.Code(np.arange(256) ** 2)
    paths = {tuple(code.steps[b: b + n].tolist()) for b, n in zip(code.begins, code.lengths)}
    bits = {tuple((code.steps[b: b + n] & 1).tolist()) for b, n in zip(code.begins, code.lengths)}
    assert len(paths) == len(bits) == 256
    assert sum(2.0 ** -int(n) for n in code.lengths) == 1.0


def test_compact_integers_round_trip():
    values = np.array([0, 1, 255, 256, 2**31 - 1, 2**32 - 1])
    assert mixing.restored(mixing.compact(values)).tolist() == values.tolist()
