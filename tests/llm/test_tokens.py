"""Token ids, counts, files and packing against the tokenizers library on odd texts."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from wardflow.llm import counts, packing, tokenfile
from wardflow.llm.tokens import Remembered, token_ids, tokenizer_path, words

TEXTS = [None, "", " ", "a", "a  b", " a b ", "x \n y", "\n\n a", "it's  'll\t b", "don't. \"x\" ´é` ;-)",
         "a <|endoftext|> b<|endoftext|>c", "naïve  １２ x ²½ ª٣ 漢字", "\x1c a\x1d b \x85 c", "word " * 5000,
         "z" * 3000, "same text", "same text"]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts(spark, docs, library):
    rows = {r.doc_id: r for r in counts.token_counts(docs, tokenizer_path()).collect()}
    for i, text in enumerate(TEXTS):
        n = len(ids_of(library, text))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_file_round_trip(spark, docs, library, tmp_path):
    target = str(tmp_path / "ids")
    tokenfile.write(docs, target, tokenizer_path())
    rows = {r.doc_id: r for r in tokenfile.read(spark, target).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*ids_of(library, text), 2]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_simple8b_keeps_any_integers():
    rng = np.random.default_rng(1)
    for size in (0, 1, 59, 60, 61, 5000):
        ids = rng.integers(0, 2**63, size, dtype=np.uint64) >> rng.integers(0, 64, size, dtype=np.uint64)
        ids[::7] = 2**64 - 1
        assert (tokenfile.decode(tokenfile.encode(ids), size) == ids).all()
    assert len(tokenfile.encode(np.zeros(600, np.uint64))) == 10


def test_packing_is_gapless_and_whole(spark, docs, library):
    rows = packing.pack(docs, tokenizer_path(), capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids, at = [*ids_of(library, text), 0], 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            packed = np.array(ids[at: at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(packed))
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 256) + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, tokenizer_path()).count() == 0
    assert counts.token_counts(empty, tokenizer_path()).count() == 0


def test_packing_hands_on_few_bins_and_still_merges_them(spark, monkeypatch):
    monkeypatch.setattr(packing, "OPEN", 2)
    docs = spark.createDataFrame([(i, "word " * (30 + 7 * (i % 9))) for i in range(400)], "doc_id long, text string")
    rows = packing.pack(docs.repartition(20), tokenizer_path(), capacity=256).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(rows) == 400
    for placed in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 256
    # no two sequences fit together, but for those that one partition at most left open
    assert sum(sum(n for _, n in placed) <= 128 for placed in by_sequence.values()) <= 1


def test_words_are_encoded_once_and_lines_are_separate_words(library):
    texts = ["One two.\nTwo two", "two.\n\nTwo", "", "é \nTwo  two \n", "x \n\n<|endoftext|>\nTwo", " ", "two"]
    distinct, order, bounds = words(texts)
    numbered = distinct.take(pa.array(order)).to_pylist()
    assert numbered[:4] == ["One", " two.", "\nTwo", " two"] and len(distinct) == len(set(numbered))
    assert ["".join(numbered[a:b]) for a, b in zip(bounds, bounds[1:])] == texts
    asked = []
    known = Remembered(lambda new: asked.extend(new.to_pylist()) or pc.utf8_length(new), limit=300)
    for _ in range(2):
        assert known.of(distinct).to_pylist() == [len(x) for x in distinct.to_pylist()]
    assert sorted(asked) == sorted(distinct.to_pylist())
    # forgetting changes no value
    for k in range(50):
        assert known.of(pa.array([f" word{k}", " two."], pa.large_string())).to_pylist() == [5 + len(str(k)), 5]
    assert known.known.nbytes < 600
    assert [np.frombuffer(x, "<u4").tolist() for x in token_ids(texts, tokenizer_path())] \
        == [ids_of(library, text) for text in texts]
