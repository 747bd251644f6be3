"""Main text of web pages, chosen by tag-path ratios.

A page is read as text blocks, each under the path of elements that hold it. Per path, text length and
punctuation are added up and divided by its number of blocks: article paragraphs share a path with much
text, menus and notices have paths with little. Ratios are smoothed over neighbouring blocks and fused
with the ratio of the path's parent, which keeps headings and short paragraphs with their article. Paths
above a share of the page's best ratio are content. The element that holds nearly all of it is the
article's container, and every block in it belongs to the text, short list items and table cells too.
Parts marked as something else (forms, navigation, adverts, comments) do not take part, unless they turn
out to wrap the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import map_arrow

#: Share of the best fused ratio that a content path needs.
THRESHOLD = 0.12
#: Share of the content's characters that its container holds.
HELD = 0.9
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"(?:^|[;\s])display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_PUNCTUATION = re.compile(r"[,.;:!?。，、；：！？؟،]")
_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var".split())
_NEVER = frozenset("nav header footer aside form button select option dialog menu svg math canvas object video "
                   "audio head".split())
#: Words in class, id or role that mark a part as not the article.
_ASIDE = frozenset("ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs "
                   "comment comments complementary contentinfo cookie cookies consent disqus footer header masthead menu "
                   "modal nav navbar navigation newsletter notice notices popup promo promoted recommended related "
                   "replies search share sharing sidebar signup skip social sponsor sponsored subscribe "
                   "subscription toolbar widget".split())
#: Words that may stand beside those in such a name, as in "site-footer"; "has-sidebar" marks nothing.
_BESIDE = frozenset("area bar block bottom box button buttons container global inner item items left links list main "
                    "outer panel posts primary right secondary section site slot top wrap wrapper".split())
_HOLDERS = frozenset(["", "html", "body", "main", "article", "section", "div", "td"])
_CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
           "th": ("tr", "table"), "option": ("select",)}


@dataclass
class Element:
    """An open or closed element: its name, its parent's number, and whether it is marked as not the article."""

    name: str
    parent: int
    marked: bool = False


@dataclass
class Block:
    """Adjacent text under one path, its element's number, and how many of its characters are links."""

    path: tuple[str, ...]
    element: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _marked(name: str, attributes: str) -> bool:
    """Whether an element's name or attributes say that it is hidden or not part of an article."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if name in _NEVER or "hidden" in values or _NOT_SHOWN.search(values.get("style", "")):
        return True
    for label in " ".join(values.get(k, "") for k in ("class", "id", "role")).split():
        words = {w.lower() for w in _WORD.findall(label)}
        if words & _ASIDE and words <= _ASIDE | _BESIDE:
            return True
    return False


def _totals(elements: list[Element], sizes: list[tuple[int, int]]) -> list[int]:
    """Characters in every element and all it holds, from ``(element, characters)``."""
    total = [0] * len(elements)
    for i, size in sizes:
        total[i] += size
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].parent] += total[i]
    return total


def _skipped(elements: list[Element], total: list[int]) -> list[bool]:
    """Whether each element lies in a marked one. A mark does not count on an element that holds an
    article (teasers and comments, less than half as long as the longest, are none) or, in a page
    without articles, most of the text."""
    longest = max((n for e, n in zip(elements, total) if e.name in ("article", "main")), default=0)
    holds = [False] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        if holds[i] or longest and e.name in ("article", "main") and 2 * total[i] >= longest:
            holds[e.parent] = True
    out = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        wraps = holds[i] or not longest and e.name not in _NEVER - {"form", "header"} and 2 * total[i] > total[0]
        out[i] = out[e.parent] or e.marked and not wraps
    return out


def blocks(page: str) -> tuple[list[Element], list[tuple[int, tuple[str, ...], str, int]]]:
    """A page's elements, and ``(element, path, text, linked characters)`` of its text blocks, in order,
    outside skipped parts."""
    elements = [Element("", 0)]
    stack: list[tuple[str, int]] = []
    found = [Block(())]
    links = last = 0

    def add(text: str) -> None:
        if text:
            found[-1].parts.append(text)
            found[-1].linked += len(text.strip()) * (links > 0)

    def start() -> None:
        path = tuple(name for name, _ in stack)
        found.append(Block(path, stack[-1][1] if stack else 0))

    while match := _TAG.search(page, last):
        add(page[last:match.start()])
        last = match.end()
        name = (match[2] or match[5] or "").lower()
        closing, attributes = bool(match[1] or match[4]), match[3] or match[6] or ""
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in _INLINE:
            continue
        if name in _VOID:
            add(" ")
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            links = 0
            start()
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, last)
            last = end.end() if end else len(page)
            continue
        for i in range(len(stack) - 1, -1, -1):  # elements that the new one ends
            open_name = stack[i][0]
            if open_name == "p" or open_name == name and name in _CLOSES:
                del stack[i:]
                break
            if open_name in _CLOSES.get(name, (open_name,)):
                break
        outer = name in ("html", "body", "main", "article")
        heading = name == "header" and any(n in ("article", "main") for n, _ in stack)
        marked = not outer and _marked("" if heading else name, attributes)
        elements.append(Element(name, stack[-1][1] if stack else 0, marked))
        stack.append((name, len(elements) - 1))
        start()
    add(page[last:])
    out = [(b.element, b.path, text, b.linked) for b in found if b.parts and (text := b.text())]
    skipped = _skipped(elements, _totals(elements, [(i, max(len(t) - linked, 0)) for i, _, t, linked in out]))
    return elements, [b for b in out if not skipped[b[0]]]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if the page has none."""
    elements, every = blocks(page or "")
    shown = [linked < 0.6 * len(t) or len(t) > 200 for _, _, t, linked in every]
    rows = [(p, t) for (_, p, t, _), ok in zip(every, shown) if ok]
    if not rows:
        return ""
    ratio = _ratios(rows)
    parent = _ratios([(p[:-1], t) for p, t in rows])
    own = [ratio[p] for p, _ in rows]
    smooth = [(2 * own[i] + own[max(i - 1, 0)] + own[min(i + 1, len(own) - 1)]) / 4 for i in range(len(own))]
    by_path: dict[tuple, list[float]] = defaultdict(list)
    for (path, _), value in zip(rows, smooth):
        by_path[path].append(value)
    fused = {p: (sum(v) / len(v) + parent[p[:-1]]) / 2 for p, v in by_path.items()}
    least = THRESHOLD * max(fused.values())
    content = [ok and fused[p] >= least for (_, p, _, _), ok in zip(every, shown)]
    inside = _in_container(elements, [(b[0], len(b[2])) for b, ok in zip(every, content) if ok])
    return "\n\n".join(b[2] for b, ok, known in zip(every, shown, content) if known or inside[b[0]] > (not ok))


def _in_container(elements: list[Element], content: list[tuple[int, int]]) -> list[int]:
    """For each element 0 outside the content's container, else 2; 1 if the container is the whole page,
    whose blocks of links are menus."""
    total = _totals(elements, content)
    at = max(i for i, e in enumerate(elements) if e.name in _HOLDERS and total[i] >= HELD * total[0])
    article = at
    while article and elements[article].name != "article":
        article = elements[article].parent
    at = article or at
    inside = [0] * len(elements)
    inside[at] = 1 if elements[at].name in ("", "html", "body") else 2
    for i in range(at + 1, len(elements)):
        inside[i] = inside[elements[i].parent]
    return inside


def _ratios(rows: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """Text length and weighted punctuation per block of each path."""
    total: dict[tuple, float] = defaultdict(float)
    count: dict[tuple, int] = defaultdict(int)
    for path, text in rows:
        total[path] += len(text) + 10 * len(_PUNCTUATION.findall(text))
        count[path] += 1
    return {p: total[p] / count[p] for p in total}


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page. Null and empty pages give an empty text. Rows are
    independent; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).alias("html"))
    return map_arrow(rows, run, "page_id long, url string, text string, n_chars long")
