"""The visible text of HTML pages, laid out as a reader sees it.

A page is read tag by tag into open elements; closing one hands its rendered
lines to the block around it.  An inline element writes into that block too, so
it may hold blocks and tables itself.  End tags that HTML lets authors leave out
are implied.  Blocks start on lines of their own, paragraphs and headings are set
off by blank lines, list items get bullets or numbers, and table cells are
padded so that columns line up, cells across several columns included.
Preformatted text keeps its white space.  Form fields show their text and all
their options.  Scripts, styles and hidden elements show nothing; what is made
visible again inside an invisible element shows.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object",
          "audio", "video", "canvas", "head"}
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}  # others end it
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "menu", "dl", "pre", "blockquote", "table", "figure"}
BLOCK = SPACED | {"html", "body", "address", "article", "aside", "dd", "details", "dialog", "div", "dt", "fieldset",
                  "figcaption", "footer", "form", "header", "hgroup", "li", "main", "nav", "section", "summary",
                  "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "legend", "center", "hr", "select", "optgroup",
                  "option", "textarea"}
KEPT = {"pre", "textarea"}  # white space in them shows, also inside their elements
# A start tag ends an open element of the second set, unless one of the third stands between.
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
           "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
           "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, set()),
           "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
# Quotes count only after an equals sign, so a stray one does not swallow the text behind its tag.
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
_NUMBER = re.compile(r"\s*(\d{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Element:
    """An open element: its finished lines, the line being written, and table rows.

    ``home`` is the element that takes what is written here: the nearest block,
    or a hidden element itself.  Nothing in a ``hidden`` element shows; an
    ``invisible`` one has its place, but its own text does not show.  ``count``
    is the number of a list's next item, or of the columns that a cell spans.
    """

    __slots__ = ("tag", "hidden", "invisible", "home", "kept", "lines", "text", "rows", "count")

    def __init__(self, tag: str, hidden: bool, parent: _Element | None = None, count: int = 1, invisible: bool = False):
        self.tag, self.hidden, self.count, self.invisible = tag, hidden, count, invisible
        self.home: _Element = self if hidden or tag in BLOCK or parent is None else parent.home
        self.kept: bool = tag in KEPT or parent is not None and parent.kept
        self.lines: list[str] = []
        self.text: list[str] = []
        self.rows: list[list[tuple[int, list[str]]]] = []

    def end_line(self) -> None:
        text = "".join(self.text)
        text = text if self.kept else _SPACE.sub(" ", text).strip(" ")
        if text:
            self.lines += text.removesuffix("\n").split("\n")
        self.text = []

    def add(self, lines: list[str], spaced: bool) -> None:
        self.end_line()
        if not lines:
            return
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")
        if self.lines:
            self.lines += lines[1:] if not self.lines[-1] and not lines[0] else lines
        else:
            self.lines = lines  # no copy, however deep the nesting
        if spaced:
            self.lines.append("")


def _attributes(text: str) -> dict[str, str]:
    """The attributes of a start tag; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _table(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Rows of cells, each its number of columns and its lines, with the columns lined up."""
    placed, ending = [], defaultdict(list)
    for row in rows:
        ends = list(accumulate(span for span, _ in row))
        placed.append([(end - span, lines) for end, (span, lines) in zip(ends, row)])
        for end, (span, lines) in zip(ends, row):
            ending[end].append((end - span, max(map(len, lines), default=0)))
    # A column begins two characters behind the longest text that ends before it.
    begins, reached = {0: 0}, 0
    for column in sorted({start for row in placed for start, _ in row} | set(ending)):
        reached = begins[column] = max([reached, *(begins[start] + width + 2 for start, width in ending[column])])
    shown = []
    for row in placed:
        for n in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for start, lines in row:
                if n < len(lines) and lines[n]:
                    line = line.ljust(begins[start]) + lines[n]
            shown.append(line.rstrip())
    return shown


def _close(element: _Element, parent: _Element) -> None:
    """Hand what ``element`` shows to ``parent``, the block around it."""
    tag = element.tag
    if element.hidden or element.home is not element:
        return
    element.end_line()
    lines = element.lines
    while lines and not lines[-1]:
        lines.pop()
    if tag in ("td", "th"):
        (parent.rows or parent.rows.append([]) or parent.rows)[-1].append((element.count, lines))
    elif tag in ("tr", "thead", "tbody", "tfoot"):
        parent.rows += [row for row in element.rows if row]
        parent.add(lines, False)
    elif tag == "li":
        mark = f"{parent.count}. " if parent.tag == "ol" else "- "
        parent.count += 1
        parent.add([(mark if k == 0 else " " * len(mark)) + line if line else line for k, line in enumerate(lines)], False)
    else:
        parent.add(lines + _table(element.rows) if element.rows else lines, tag in SPACED)


def visible_text(page: str | None) -> str:
    """The text that a page shows; empty for a null or empty page."""
    page = (page or "").replace("\r\n", "\n").replace("\r", "\n")
    stack, at = [_Element("html", False)], 0
    opened = Counter()  # elements of each tag in the stack
    last = page.rfind(">") + 1  # no tag ends behind it

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            _close(element, stack[-1].home)

    def write(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            close_to(len(stack) - 1)
        if text and not (stack[-1].hidden or stack[-1].invisible):
            text = html.unescape(text)
            stack[-1].home.text.append(text if stack[-1].kept else _SPACE.sub(" ", text))

    while found := _TAG.search(page, at, last):
        write(page[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)  # a comment that never ends
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close_to(depth)
                    break
                if stack[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close_to(len(stack) - 1)
        ends, within = IMPLIED.get(tag, ({"p"}, {"table", "td", "th", "li", "div", "section", "article"}) if tag in BLOCK else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1) if any(opened[end] for end in ends) else ():
            if stack[depth].tag in ends:
                close_to(depth)
                break
            if stack[depth].tag in within:
                break
        if tag == "br" and stack[-1].kept:
            write("\n")
        elif tag in ("br", "hr"):
            stack[-1].home.end_line()
        elif tag not in VOID:
            named = _attributes(found[3]) if found[3] else {}
            number = _NUMBER.match(named.get({"ol": "start", "td": "colspan", "th": "colspan"}.get(tag, ""), ""))
            count = int(number[1]) if number else 1
            style = named.get("style", "")
            visibility = _VISIBILITY.findall(style)
            stack.append(_Element(tag, stack[-1].hidden or tag in UNSEEN or "hidden" in named or bool(_NOT_DISPLAYED.search(style)),
                                  stack[-1], count if tag == "ol" else min(max(count, 1), 1000),
                                  visibility[-1].lower() != "visible" if visibility else stack[-1].invisible))
            opened[tag] += 1
            if tag in KEPT and page.startswith("\n", at):
                at += 1  # a line break right after the start tag does not show
            if tag == "optgroup":
                write(html.escape(named.get("label", "")))
                stack[-1].home.end_line()
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
                begin, at = at, end.start() if end else len(page)
                write(page[begin:at])
    write(page[at:])
    close_to(1)
    root = stack[0]
    root.end_line()
    return "\n".join(root.lines + _table(root.rows)).strip("\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(
                    [visible_text(x.as_py()) for x in part.column(2)], pa.string())], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) AS page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
