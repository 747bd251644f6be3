"""Toxicity, personal data and page texts on made-up rows (all data is invented)."""

import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from wardflow.llm import maintext, personal, toxicity


def luhn(number):
    digits = [int(c) for c in number][::-1]
    return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def brute_force(text):
    """Matches of the plain patterns, one regular expression each."""
    found = [(m.start(), 0, "email", m.end()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for k, kind, pattern, low, high in ((2, "card", r"[0-9]([\x20-]?[0-9])+", 14, 19),
                                        (3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if low <= len(number) <= high and (kind == "phone" or luhn(number)):
                found.append((m.start(), k, kind, m.end()))
    return [(a, b, kind) for a, _, kind, b in sorted(found)]


def test_plain_spans_stay_beside_the_disguised_ones_that_hold_them():
    text = "write to jane dot doe@example.com"
    plain, every = personal.all_spans(text)
    assert plain == [(18, 33, "email")] and every == [(9, 33, "email"), (18, 33, "email")]
    assert personal.redacted(text) == "write to [EMAIL]"


def test_long_runs_of_digits_and_spaces():
    text = "0" * 10_000 + "1.2.3.4 " + " " * 1_000_000 + "( at )" + "9" * 5_000 + ".1.1.1"
    started = time.process_time()
    assert personal.all_spans(text)[0] == [(0, 10_007, "ip")]
    assert time.process_time() - started < 10


def test_plain_spans_match_the_patterns():
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", " ", "4111111111111111", "4111 1111 1111 1111", "-", "+1 (555) 010-9999", "10.0.0.255",
             "1.2.3.4.5.6.7.8", "300.1.1.1", "x", "é", "\n", "a.b+c%d@e-f.gh.", "0", "7"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert personal.plain_spans(text) == brute_force(text), text


def test_disguises_map_back_to_the_source():
    for text, source in [("mail jo (at) example [dot] com now", "jo (at) example [dot] com"),
                         ("to jane at mail dot example dot org.", "jane at mail dot example dot org"),
                         ("ｊoe＠example.com", "ｊoe＠example.com"), ("j​o@exаmple.com!", "j​o@exаmple.com"),
                         ("+1 five five five zero one zero nine nine nine nine", None)]:
        (start, end, _), = personal.all_spans(text)[1]
        assert text[start:end] == (source or text)
    assert personal.all_spans("we met at noon, a dot on the map")[1] == []
    assert personal.redacted("x a@b.cd y") == "x [EMAIL] y"


def test_addresses_with_mixed_disguises():
    """All addresses are made up for this test."""
    for at in ("@", " @ ", " at ", " [at] ", "(AT)"):
        for first in (".", " dot ", " [dot] ", "(dot)"):
            for second in (".", " dot ", " [dot] ", "(dot)"):
                address = f"jane{first}doe{at}example{second}com"
                if at in (" @ ", " at ") and first == second == ".":
                    continue  # reads like "we met at example.com"
                assert personal.redacted(f"Write to: {address}, or call") == "Write to: [EMAIL], or call", address
    for address in ("jane@example dot com", "jane [at] example dot com", "jane at example [dot] com"):
        assert personal.redacted(f"{address}.") == "[EMAIL]."
    assert personal.all_spans("we met at example.com, a dot at noon")[1] == []


def test_personal_data_table(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", "x"), (2, None, "x"), (None, "", "x")], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in personal.personal_data(docs).collect()}
    assert (rows[1].n_email, rows[1].spans, rows[2].spans) == (1, "email:0:6", "")
    clean = {r.doc_id: r.text for r in personal.without_personal_data(docs).collect()}
    assert clean == {1: "[EMAIL]", 2: None, None: ""}


def test_main_text():
    body = "The first paragraph, with some <b>bold</b> words &amp; signs, is long enough to count."
    page = f"""<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header><p>Site name</p></header>
    <nav><ul><li><a href=x>Home</a><li><a href=y>About</a></ul></nav><div class="cookie-notice">We use cookies.</div>
    <main><article><h1>A   title</h1><p>{body}<p>Short.</p><form><p>Your mail</p></form>
    <ul><li>One thing, told at some length.</li></ul></article></main>
    <section id="comments"><p>{body}</p></section><aside>{body}</aside><footer>{body}</footer></body></html>"""
    want = ["A title", "The first paragraph, with some bold words & signs, is long enough to count.", "Short.",
            "One thing, told at some length."]
    assert maintext.main_text(page).split("\n\n") == want
    assert [maintext.main_text(x) for x in (None, "", "<nav>menu</nav>", "<p", "plain")] == ["", "", "", "<p", "plain"]


def test_wrappers_do_not_hide_the_article():
    body = "The only paragraph, which is long enough to count, stands in a wrapper."
    for wrapper in ('div style="overflow:hidden"', 'div class="overflow-hidden"', 'div class="content has-sidebar"',
                    'form id="search"', 'div class="sidebar"'):
        for inner in (f"<p>{body}</p>", f"<article><p>{body}</p></article>"):
            page = f"<body><nav>Menu</nav><{wrapper}>{inner}</{wrapper.split()[0]}><div hidden>Not shown</div></body>"
            assert maintext.main_text(page) == body, page


def test_short_items_stay_in_a_long_article():
    long = "<p>" + "A sentence of the article, told at length. " * 14 + "</p>"
    rest = "<ul>" + "<li>An item of the short list</li>" * 5 + "</ul><table><tr><td>1<td>2</table>"
    for start, end in (("<article>", "</article>"), ("<div class=text>", "</div>"), ("", "")):
        text = maintext.main_text(f"<body><nav>Menu</nav>{start}{long * 10}{rest}<div class=ad>Buy</div>{end}</body>")
        assert text.count("An item") == 5 and text.endswith("1\n\n2")


def toxic_rows(count):
    """Invented remarks; the marked ones hold an invented insult with a random ending."""
    rng = random.Random(9)
    plain = ["".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(300)]
    for i in range(count):
        text = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "zworx" + rng.choice(plain)[:3]
        yield i, " ".join(text), int(i % 4 == 0)


def test_toxicity_on_held_out_rows(spark):
    rows = list(toxic_rows(900))
    docs = spark.createDataFrame([*rows, (5000, None, 0), (5001, "", 0)], "doc_id long, text string, score int")
    labels = docs.select("doc_id", F.col("score").alias("toxic"))
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(got) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    held = [(got[i].predicted, label) for i, _, label in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(got[i].held_out for i, _, _ in rows) == len(held)
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got.values())


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, toxicity.fit(docs, labels)).first().predicted == 0


def test_a_long_text_does_not_displace_the_training_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 400_000)
    rows = list(toxic_rows(300))
    long = [(i, "word " * 100_000, i % 2) for i in range(1000, 1040)]
    docs = spark.createDataFrame([*rows, *long], "doc_id long, text string, toxic int")
    got = toxicity.toxicity_scores(docs.where("doc_id < 1000"), toxicity.fit(docs, docs)).collect()
    assert sum(r.predicted == rows[r.doc_id][2] for r in got) >= 0.9 * len(got)
    only_long = docs.where("toxic = 0 or doc_id >= 1000")
    with pytest.raises(ValueError, match="one label"):
        toxicity.fit(only_long, only_long)


def test_each_label_has_its_share_of_the_sample():
    many = [(i, i, 0, 10) for i in range(100)]
    assert toxicity.within_limit([*many, (-1, 200, 1, 300), (101, 201, 1, 250)], 800) == {*range(50), 200}
