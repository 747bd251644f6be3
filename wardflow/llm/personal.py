"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain or disguised.

Plain data is found in the text as it stands. Texts with signs of disguise are rewritten first: look-
alike letters and foreign digits become ASCII, invisible characters vanish, spelled digits become
digits, and "at" and "dot" become signs. The rewriting keeps, for every character it yields, the source
characters it came from, so what is then found maps back to exact places in the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.tables import map_arrow, slices, text_rows

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# a digit inside a run of digits never starts a match that the run's first digit does not
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like the Latin letter below them.
_ALIKE = str.maketrans("авсдеһіјкмнорѕтухАВСЕНІЈКМОРЅТХУαινοτυρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abcdehijkmhopstyxABCEHIJKMOPSTXYaivotupABEZHIKMNOPTYX")
_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
#: Greek and Cyrillic letters, Arabic and Indic digits, invisible characters, full-width forms.
_STRANGE = re.compile("[\u0370-\u04ff\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_SPELLED = re.compile(rf"\b{_DIGIT}(?:[ -]{_DIGIT}){{3,}}\b", re.I)
_BRACKETED = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(at|dot)\s*[\])}>]\s*", re.I)
#: Characters of the words around a disguised sign; invisible ones may stand among them.
_PART = r"\w\u200b-\u200d\u2060\ufeff%+-"
_AT = re.compile(rf"(?:(?<!\s)\s+)?[\[({{<]\s*at\s*[\])}}>]\s*|(?<=[{_PART}]) +at +|(?:(?<! ) +)?[@＠] *", re.I)
_DOT = re.compile(rf"(?:(?<!\s)\s+)?[\[({{<]\s*dot\s*[\])}}>]\s*|(?<=[{_PART}]) +dot +(?=[{_PART}])", re.I)
_LOCAL_PART = re.compile(rf"[.{_PART}]")
_HOST = re.compile(rf"[{_PART}]++(?:(?:\.|{_DOT.pattern})[{_PART}]++)++", re.I)

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of data written plainly: leftmost matches that do not overlap per kind."""
    found: list[Span] = []
    end = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, end, "email"))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disguises as ``(start, end, plain)``, in order and without overlaps."""
    found = [(*m.span(), _ascii(m[0])) for m in _STRANGE.finditer(text)]
    low = text.lower()
    if "dot" in low or "at" in low:
        if any(x in text for x in "[({<"):
            found += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in _BRACKETED.finditer(text)]
        if "dot" in low:
            found += _address_signs(text)
    for m in _SPELLED.finditer(text):
        found.append((*m.span(), "".join(str(_DIGITS.index(w)) for w in re.split("[ -]", m[0].lower()))))
    kept: list[tuple[int, int, str]] = []
    for item in sorted(found):
        if not kept or item[0] >= kept[-1][1]:
            kept.append(item)
    return kept


def _address_signs(text: str) -> list[tuple[int, int, str]]:
    """Disguised at-signs, and disguised dots on both sides of any at-sign, as :func:`_rewrites` has them.
    A spoken "at" or a spaced sign counts only if a dot of the same address is disguised too, as in
    "jane at example dot com": "we met at example.com" names no address."""
    dots = {m.end(): m.start() for m in _DOT.finditer(text)}
    found: list[tuple[int, int, str]] = []
    last = 0
    for at in _AT.finditer(text) if dots else ():
        host = _HOST.match(text, at.end())
        if not host:
            continue
        signs = [(*m.span(), ".") for m in _DOT.finditer(text, at.end(), host.end())]
        start = at.start()
        while start > last:
            if start in dots and start < at.start():
                signs.append((dots[start], start, "."))
                start = dots[start]
            elif _LOCAL_PART.match(text, start - 1):
                start -= 1
            else:
                break
        last = at.end()
        if signs:
            found += signs if at[0] == "@" else [*signs, (*at.span(), "@")]
    return found


def _ascii(char: str) -> str:
    """The ASCII character that a strange one stands for; nothing for invisible ones."""
    digit = unicodedata.digit(char, None)
    plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char).translate(_ALIKE)
    return "" if unicodedata.category(char) == "Cf" else plain


def disguised_spans(text: str) -> list[Span]:
    """Spans, in source positions, of data that only shows once its disguise is undone."""
    rewrites = _rewrites(text)
    if not rewrites:
        return []
    parts, source_start, source_end, last, changed = [], [], [], 0, []
    for start, end, plain in [*rewrites, (len(text), len(text), "")]:
        parts += [text[last:start], plain]
        source_start += [*range(last, start), *[start] * len(plain)]
        source_end += [*range(last + 1, start + 1), *[end] * len(plain)]
        changed.append((start, end))
        last = end
    out, ends = [], [end for _, end in changed]
    for start, end, kind in plain_spans("".join(parts)):
        a, b = source_start[start], source_end[end - 1]
        at = bisect_right(ends, a)
        if at < len(rewrites) and changed[at][0] < b:
            out.append((a, b, kind))
    return out


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and plain and disguised ones together. A disguised span that touches plain ones of its kind
    counts only if it holds them and more; they stay beside it."""
    plain = plain_spans(text)
    of_kind = {k: [p for p in plain if p[2] == k] for k in KINDS}
    more = []
    for s in disguised_spans(text):
        same = of_kind[s[2]]
        touched = same[bisect_right(same, s[0], key=lambda p: p[1]): bisect_left(same, s[1], key=lambda p: p[0])]
        if all(s[0] <= p[0] and p[1] <= s[1] and s != p for p in touched):
            more.append(s)
    return plain, sorted([*plain, *more], key=_order)


def redacted(text: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, last = [], 0
    for start, end, kind in all_spans(text)[1]:
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: ``doc_id``, counts of plain spans per kind, the SHA-256 of
    their list, and ``spans``, the list of all spans (``kind:start:end`` in code points, end exclusive).

    Null texts count as empty. Rows are independent; other columns are ignored.
    """
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                *(pa.array([sum(s[2] == k for s in plain) for plain, _ in found], pa.int64()) for k in KINDS),
                pa.array([hashlib.sha256(_listed(plain).encode()).hexdigest() for plain, _ in found], pa.string()),
                pa.array([_listed(every) for _, every in found], pa.string()),
            ], names=["doc_id", *counts, "base_sha256", "spans"])

    return map_arrow(text_rows(docs, id_col, text_col), run,
                     f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns, with personal data in the text redacted. Null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for lo, hi in slices(texts):
                rows = batch.slice(lo, hi - lo)
                clean = pa.array([t and redacted(t) for t in texts[lo:hi]], batch.column(place).type)
                yield pa.RecordBatch.from_arrays([*rows.columns[:place], clean, *rows.columns[place + 1:]],
                                                 schema=batch.schema)

    return map_arrow(docs, run, docs.schema)
