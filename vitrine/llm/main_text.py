"""The main text of web pages, found by tag-path ratios.

Text stands in blocks, and each block has a tag path: the block elements from the
root of the page down to it.  For each path of a page the characters outside links
and the punctuation marks of its blocks are added up.  Both sums are smoothed over
neighbouring paths, losing four fifths at each step along the tree, and divided by
the likewise smoothed number of blocks.  The fused ratio, the square root of their
product, is high where sentences are and low for menus and notices.  Paths above a
share of the page's best ratio are content, and so is whatever else stands in a
container whose text is mostly content, such as headings.

Elements that are never the main text, by their tag or by a telling class or id,
don't take part; text in ``article`` or ``main`` counts for more.

Null and empty pages give an empty text, repeated pages one result each.  Pages of
any length are read whole, in time proportional to their length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import blocks

KEPT_PER_STEP = 0.2     # of a path's sums, in the smoothed sums of a neighbour
CONTENT_SHARE = 0.3     # of the best ratio
MOSTLY = 0.75           # of a container's text
MAIN_WEIGHT = 10        # of text in an article

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
NEVER = set("aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg "
            "template textarea title video".split())
# words in a class or id that tell what an element is for
TELLING = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
              "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo related share sharing "
              "sidebar social sponsor sponsored subscribe".split())
ABOUT_OTHERS = {"no", "has", "with", "without"}     # as in "has-sidebar"
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split())
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
               "tr": {"td", "th", "tr"}, "option": {"option"}}
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}
TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
PLAIN_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARK = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class Path:
    """A tag path, with sums over its blocks."""

    tag: str
    parent: int
    skipped: str            # the element that keeps it out, if any
    main: bool
    below: dict = field(default_factory=dict)
    chars: int = 0
    marks: int = 0
    blocks: int = 0


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(text))} if text.strip() else {}


def _tells(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    words = [[w.lower() for w in WORD.findall(name)] for name in names]
    return any(w and w[0] not in ABOUT_OTHERS and not TELLING.isdisjoint(w) for w in words)


class Page:
    """A page's tag paths and its blocks of text (path and text), in page order."""

    def __init__(self, html: str) -> None:
        self.paths = [Path("", -1, "", False)]
        self.open, self.count, self.in_link = [0], Counter(), False
        self.found: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.outside: list[str] = []     # of links
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        """Splits ``html`` into tags and text.  What is never closed runs to the page's end, as in browsers."""
        at, pattern = 0, TAG
        while at < len(html):
            start = html.find("<", at)
            self._add(html[at:start] if start >= 0 else html[at:])
            if start < 0:
                return
            mark, letter = html[start + 1:start + 2], html[start + 1:start + 3].lstrip("/")[:1]
            if html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at < 3:
                    return
            elif letter.isascii() and letter.isalpha():
                tag = pattern.match(html, start)
                if not tag and pattern is TAG:      # a quote is never closed: from here on, quotes don't count
                    pattern = PLAIN_TAG
                    tag = pattern.match(html, start)
                if not tag:
                    return
                at, name = tag.end(), tag[1].lower()
                if mark == "/":
                    self._close(name)
                    continue
                self._start(name, tag[2])
                if name in RAW:
                    end = RAW[name].search(html, at)
                    if not end:
                        return
                    at = end.start()
            elif mark in ("!", "?", "/"):
                at = html.find(">", start) + 1
                if not at:
                    return
            else:
                self._add("<")
                at = start + 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path, outside = self.paths[self.open[-1]], "".join(self.outside)
            path.blocks += 1
            path.chars += len("".join(outside.split()))
            path.marks += len(MARK.findall(outside))
            self.found.append((self.open[-1], text))
        self.text, self.outside = [], []

    def _leave(self, tag: str) -> None:
        while self.count[tag]:
            left = self.paths[self.open.pop()].tag
            self.count[left] -= 1
            if left == tag:
                break

    def _skipped(self, tag: str, attributes: dict[str, str], above: Path) -> str:
        if above.skipped and not (above.skipped == "form" and tag in MAIN):
            return above.skipped
        if tag in NEVER or tag == "header" and not above.main:
            return tag
        return tag if tag not in ("html", "body", "main") and _tells(attributes) else ""

    def _start(self, tag: str, written: str) -> None:
        if tag == "a":
            self.in_link = "href" in written.lower()
        if tag in INLINE:
            self.text.append(" " if tag == "br" else "")
            return
        self._end_block()
        if tag in ENDS_PARAGRAPH:
            self._leave("p")
        while self.paths[self.open[-1]].tag in ENDS_BEFORE.get(tag, ()):
            self._leave(self.paths[self.open[-1]].tag)
        if tag in VOID:
            return
        attributes = _attributes(written)
        at = self.open[-1]
        above = self.paths[at]
        kind = tag, self._skipped(tag, attributes, above), attributes.get("class")
        if kind not in above.below:
            above.below[kind] = len(self.paths)
            self.paths.append(Path(tag, at, kind[1], above.main or tag in MAIN))
        self.open.append(above.below[kind])
        self.count[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self._end_block()
            self._leave(tag)

    def _add(self, text: str) -> None:
        if text and not self.paths[self.open[-1]].skipped:
            text = unescape(text)
            self.text.append(text)
            if not self.in_link:
                self.outside.append(text)


def _smoothed(paths: list[Path], values: list[float]) -> list[float]:
    """Each path's value with those of all others, less by every step between them."""
    below = list(values)
    for i in range(len(paths) - 1, 0, -1):
        below[paths[i].parent] += KEPT_PER_STEP * below[i]
    total = list(below)
    for i in range(1, len(paths)):
        total[i] += KEPT_PER_STEP * (total[paths[i].parent] - KEPT_PER_STEP * below[i])
    return total


def content_paths(paths: list[Path]) -> list[bool]:
    """Which paths hold main text."""
    weight = [MAIN_WEIGHT if p.main else 1 for p in paths]
    chars, marks, number = (_smoothed(paths, values) for values in (
        [p.chars for p in paths], [p.marks + 0.1 * p.blocks for p in paths], [p.blocks for p in paths]))
    ratio = [w * (c * m) ** 0.5 / n if p.chars else 0.0
             for p, w, c, m, n in zip(paths, weight, chars, marks, number, strict=True)]
    best = max(ratio)
    content = [0 < best * CONTENT_SHARE <= r for r in ratio]
    mine, whole = [p.chars * c for p, c in zip(paths, content, strict=True)], [p.chars for p in paths]
    for i in range(len(paths) - 1, 0, -1):
        mine[paths[i].parent] += mine[i]
        whole[paths[i].parent] += whole[i]
    inside = [False] * len(paths)
    for i, path in enumerate(paths[1:], 1):
        container = path.tag not in ("html", "body") and mine[i] > 0
        inside[i] = inside[path.parent] or container and (path.tag in MAIN or mine[i] >= MOSTLY * whole[i])
    return [c or i and p.chars > 0 for c, i, p in zip(content, inside, paths, strict=True)]


def main_text(html: str) -> str:
    """The blocks of main text in page order, an empty line between any two."""
    page = Page(html)
    content = content_paths(page.paths)
    return "\n\n".join(text for path, text in page.found if content[path])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _ in blocks(batches, "html"):
        texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
        yield pa.record_batch({"page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html); other columns are ignored."""
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
