"""Top-k search, benchmark leaks and repeated paragraphs against brute force on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import leaks, repeats, topk


def test_topk_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(0, 0.2, (400, 16)).astype(np.float32)
    data[100:160] = data[0]  # ties
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    rows += [(900, None, "x"), (950, [1.0, None], "x"), (1000, [math.nan] * 16, "x"), (None, [1.0] * 16, "x"),
             (1050, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = np.floor(data.astype(np.float64) * 256).astype(np.int64)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    got = {tuple(r) for r in topk.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    assert got == want
    assert topk.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(4)
    item, short = words(rng, 40), words(rng, 9)
    edited = list(item)
    for k in range(3, 40, 8):
        edited[k] = "other"
    docs = [(0, " ".join(words(rng, 300))), (1, " ".join(words(rng, 50) + item + words(rng, 20))),
            (2, " ".join(edited).upper()), (3, " ".join(short)), (4, None), (5, ""), (6, " ".join(item[:6])),
            (7, " ".join(words(rng, 20) + edited))]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, None), (13, "a b")],
                                      "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.leaks(table, benchmark).collect()}
    assert got == {(1, 10), (2, 10), (7, 10), (3, 11)}
    assert leaks.leaks(table, benchmark.limit(0)).count() == 0
    assert leaks.leaks(table.limit(0), benchmark).count() == 0


def test_repeated_paragraphs(spark):
    rng = random.Random(6)
    passage = words(rng, 60)
    near = [*passage[:30], "other", *passage[31:]]
    lines = [" ".join(words(rng, 50)) for _ in range(6)]
    rows = [(0, f"{lines[0]}\n{' '.join(passage)}\n{lines[1]}"), (1, f"{' '.join(near)}\n{lines[2]}"),
            (2, lines[3]), (3, None), (4, "short line\nshort line"), (5, f"\n{' '.join(passage)}"), (None, lines[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line int")
    found = repeats.repeated_paragraphs(docs)
    got = {(r.doc_id, r.line, r.cluster_id, r.occurrences, r.removed) for r in found.where("line is not null").collect()}
    assert got == {(0, 1, 0, 3, False), (1, 0, 0, 3, True), (5, 1, 0, 3, True)}
    assert {r.doc_id for r in found.where("line is null").collect()} >= {0, 5}
    texts = {r.doc_id: r.text for r in repeats.without_repeats(docs, found).collect()}
    assert texts[0] == rows[0][1] and texts[1] == lines[2] and texts[5] == "" and texts[3] is None


def test_passages_inside_longer_lines(spark):
    rng = random.Random(9)
    rows = []
    for pair in range(20):
        passage = words(rng, 51)
        passage[20] += "\u00e9"
        for k in (0, 1):
            inside = " ".join(passage[:25 + 9 * k]) + "\n " + " ".join(passage[25 + 9 * k:])
            rows.append((2 * pair + k, f"{' '.join(words(rng, 70 + 40 * k))} {inside} {' '.join(words(rng, 90))}"))
    rows += [(100, " ".join(words(rng, 300))), (101, "same " * 500), (102, "  ")]
    found = repeats.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(40))
    texts = dict(rows)
    for r in found:
        passage = texts[r.doc_id][r.start:].split()[:r.n_words]
        assert r.cluster_id == r.doc_id // 2 * 2 and r.removed == (r.doc_id % 2 == 1)
        assert " ".join(passage) in " ".join(texts[r.doc_id ^ 1].split())


def test_a_shared_passage_does_not_take_its_surroundings_along(spark):
    rng = random.Random(12)
    before, passage, after = (words(rng, 90) for _ in range(3))
    copy = [*before, *passage, *after]
    texts = {2: [*words(rng, 40), *passage, *words(rng, 40)], 5: copy, 9: copy}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    gone = {i: set() for i in texts}
    for r in repeats.repeated_paragraphs(docs).where("line is null and removed").collect():
        first = len(" ".join(texts[r.doc_id])[:r.start].split())
        gone[r.doc_id].update(range(first, first + r.n_words))
    assert not gone[2] and gone[5] and gone[5] <= set(range(90, 180))
    assert len(gone[9]) > 230


def test_short_items_with_line_breaks_around_them_are_found_with_a_word_replaced(spark):
    words = "one two three four five six seven eight nine".split()
    items = spark.createDataFrame([(1, "\n\n" + " ".join(words) + "\n \n")], "item_id long, text string")
    edited = " ".join([*words[:8], "changed"])
    docs = spark.createDataFrame([(1, f"before {edited} after"), (2, "one two three")], "doc_id long, text string")
    assert [r.doc_id for r in leaks.leaks(docs, items).collect()] == [1]
