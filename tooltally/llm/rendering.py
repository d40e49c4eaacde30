"""Visible text of web pages, laid out roughly as a browser shows it.

Pages are read tag by tag into a stack of open elements, with the end tags that
HTML lets authors leave out. Hidden elements are dropped with all they hold.
Blocks start new lines, paragraphs stand apart, list items carry marks and are
indented, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.tables import other_columns, short_batches

#: How a tag begins, and what may end it or open a quoted value.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
SPECIAL = re.compile(r"""[>"']""")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title".split())
INVISIBLE = frozenset("audio canvas datalist head iframe noscript object script style template title video".split())
#: Elements that may stand in a head; any other ends it, as text does.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Elements that start a new line, and those that also stand apart.
BLOCK = frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main nav "
                  "optgroup option search section summary tbody tfoot thead tr".split())
APART = frozenset("blockquote caption dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: What a start tag closes when it is still open, and the elements beyond which it closes nothing.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup"),
          "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "tbody": ("tbody", "thead", "tfoot"), "thead": ("tbody", "thead", "tfoot"),
          "tfoot": ("tbody", "thead", "tfoot"), "body": ("head",)}
LIMITS = frozenset("table ul ol menu dl select".split())
CELL_LIMITS = frozenset(["table"])
#: Elements that mean nothing outside a table.
TABLE_PARTS = frozenset("td th tr tbody thead tfoot".split())
#: Elements that lay out their content on their own before it joins the page.
BOXES = frozenset("li dd td th blockquote tr table".split())
LISTS = frozenset("ul ol menu".split())
#: Boxes inside more boxes than this flow with the text around them, and no cell is padded to more characters than this.
DEEPEST, WIDEST = 24, 200


class Element:
    __slots__ = ("tag", "hidden", "parts", "number", "span", "boxes", "verbatim")

    def __init__(self, tag: str, hidden: bool, parts: list, boxes: int = 0, verbatim: bool = False) -> None:
        self.tag, self.hidden, self.parts, self.number, self.span = tag, hidden, parts, 0, 1
        self.boxes, self.verbatim = boxes, verbatim


def is_row(part: object) -> bool:
    return isinstance(part, list) and bool(part) and isinstance(part[0], tuple)


def lines_of(parts: list) -> list[str]:
    """Lines of text fragments, breaks (1: new line, 2: blank line, 3: always a line) and lists of finished lines."""
    out: list[str] = []
    text: list[str] = []
    gap = 0

    def flush() -> None:
        nonlocal gap
        line = " ".join("".join(text).split())
        text.clear()
        if line:
            out.extend([""] * (gap == 2 and bool(out)))
            out.append(line)
            gap = 0

    for part in parts:
        if isinstance(part, str):
            text.append(part)
        elif part == 3:
            if "".join(text).strip():
                flush()
            elif out and not gap:
                out.append("")
            text.clear()
        else:
            flush()
            if isinstance(part, int):
                gap = max(gap, part)
            elif part:
                # A row that stands in no table, or in a box inside one, is a table of its own.
                part = aligned([part]) if is_row(part) else part
                out.extend([""] * (gap == 2 and bool(out)))
                out.extend(part)
                gap = 1
    flush()
    return out


def aligned(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Rows of cells (columns they span, lines) with each column as wide as its widest cell of one column."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for span, lines in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, lines)])
            at += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            at, line = 0, []
            for span, lines in row:
                width = min(sum(widths.get(c, 0) + 3 for c in range(at, at + span)) - 3, WIDEST)
                line.append((lines[i] if i < len(lines) else "").ljust(width))
                at += span
            out.append(" | ".join(line).rstrip())
    return out


class Page:
    """The elements that are open while a page is read."""

    def __init__(self) -> None:
        self.open = [Element("", False, [])]
        #: Where elements of each tag stand in ``open``, so that none is searched for.
        self.places: dict[str, list[int]] = defaultdict(list)

    def last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of ``tags`` stands; 0 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head":
            if tag in ("head", "html"):
                return
            if tag not in IN_HEAD:
                self.end("head")
        if tag in TABLE_PARTS:
            if not self.places["table"]:
                return
            self.end_any(CLOSES[tag], CELL_LIMITS)
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self.start("tr", "")
        elif tag in CLOSES:
            self.end_any(CLOSES[tag], LIMITS)
        elif tag in APART or tag in BLOCK:
            self.end_any(("p",), BOXES)
        above = self.open[-1]
        given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        hidden = above.hidden or tag in INVISIBLE or "hidden" in given or bool(HIDING.search(given.get("style", "")))
        if tag == "br" and not hidden:
            above.parts.append(3)
        if tag in VOID and tag != "hr":
            return
        if not hidden and tag not in ("td", "th", "tr"):
            above.parts.append(2 if tag in APART and not (tag in ("ul", "ol") and self.inside("li")) else 1 if tag in BLOCK else "")
        if tag == "hr":
            return
        boxed = tag in BOXES and above.boxes < DEEPEST
        element = Element(tag, hidden, [] if hidden or boxed else above.parts, above.boxes + boxed, above.verbatim or tag in ("pre", "textarea"))
        if tag == "ol" and given.get("start", "").isdigit():
            element.number = int(given["start"]) - 1
        if tag in ("td", "th") and given.get("colspan", "").isdigit():
            element.span = min(max(int(given["colspan"]), 1), 1000)
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def inside(self, tag: str) -> bool:
        return any(e.tag == tag for e in self.open[-2:])

    def end_any(self, tags: tuple[str, ...], limits: frozenset) -> None:
        at = self.last(tags)
        if at and at >= self.last(limits):
            self.end_to(at)

    def end(self, tag: str) -> None:
        self.end_any((tag,), frozenset() if tag in ("table", "body", "html") else CELL_LIMITS)

    def end_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.places[self.open[-1].tag].pop()
            self.close(self.open.pop())

    def close(self, element: Element) -> None:
        """Hand what an element shows to the one around it."""
        if element.hidden:
            return
        tag, above = element.tag, self.open[-1]
        if tag in BOXES and element.boxes == above.boxes:
            above.parts.append(1)
        elif tag in ("td", "th"):
            above.parts.append((element.span, lines_of([p for p in element.parts if not isinstance(p, tuple)])))
        elif tag == "tr":
            above.parts.append([tuple(p) if isinstance(p, tuple) else (1, lines_of([p])) for p in element.parts if isinstance(p, tuple) or lines_of([p])])
        elif tag == "table":
            rows = [p for p in element.parts if is_row(p)]
            loose = [p for p in element.parts if not isinstance(p, tuple) and not is_row(p)]
            above.parts += [lines_of(loose), 1, aligned(rows), 2]
        elif tag in BOXES:
            lines, mark = lines_of([p for p in element.parts if not isinstance(p, tuple)]), "  "
            if tag == "li":
                around = self.open[self.last(LISTS)] if self.last(LISTS) else element
                around.number += 1
                mark = f"{around.number}. " if around.tag == "ol" else "- "
            above.parts.append([(mark if not i else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)])
            above.parts.append(2 if tag in APART else 1)
        elif tag in APART or tag in BLOCK:
            above.parts.append(2 if tag in APART and not (tag in ("ul", "ol") and self.inside("li")) else 1)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip(" \t\n\f\r"):
            self.end("head")
        element = self.open[-1]
        if element.hidden:
            return
        if element.verbatim:
            lines = text.replace("\r\n", "\n").split("\n")
            element.parts += [lines] if len(lines) > 1 else [text]
        else:
            element.parts.append(text)


class Tags:
    """Finds the ends of tags. What a failed search has passed is never passed again, so broken quotes cost little."""

    def __init__(self, page: str) -> None:
        self.page, self.last = page, page.rfind(">")
        self.failed: set[int] = set()
        self.looked = self.found = -1

    def special(self, at: int) -> int:
        """The next end of a tag or quote from ``at`` on; -1 if there is none."""
        if not self.looked <= at <= self.found:
            match = SPECIAL.search(self.page, at)
            self.looked, self.found = at, match.start() if match else len(self.page)
        return self.found if self.found < len(self.page) else -1

    def end(self, at: int) -> int:
        """Where the first ``>`` outside of quotes stands; -1 if there is none or a quote stays open."""
        passed = []
        while at <= self.last:
            at = self.special(at)
            if at < 0 or at in self.failed:
                break
            if self.page[at] == ">":
                return at
            passed.append(at)
            at = self.page.find(self.page[at], at + 1) + 1
            if not at:
                break
        self.failed.update(passed)
        return -1


def render(page: str) -> str:
    """All visible text of a page. Broken markup never fails; a ``<`` that opens no tag is text.

    Takes time in proportion to the page's length, whatever its markup."""
    out, tags, at = Page(), Tags(page), 0
    while at < len(page):
        if page[at] != "<":
            end = page.find("<", at)
            end = len(page) if end < 0 else end
            out.text(html.unescape(page[at:end]))
            at = end
            continue
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), at) and at < tags.last:
            at = page.find(">", at) + 1
            continue
        token = TAG.match(page, at)
        end = tags.end(token.end()) if token else -1
        if end < 0:
            out.text("<")
            at += 1
            continue
        tag, at = token[2].lower(), end + 1
        if token[1]:
            out.end(tag)
            continue
        out.start(tag, page[token.end():end])
        if tag in RAW:
            close = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            stop = close.start() if close else len(page)
            out.text(html.unescape(page[at:stop]))
            at = stop
    out.end_to(1)
    return "\n".join(lines_of([p for p in out.open[0].parts if not isinstance(p, tuple)]))


def render_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with their visible ``text`` in place of ``column``. Null pages have null text, empty ones empty text."""
    short_batches(pages.sparkSession)
    show = F.arrow_udf(lambda texts: pa.array([render(t.as_py()) if t.is_valid else None for t in texts], pa.string()), "string")
    return pages.select(*other_columns(pages, column, "text"), show(pages[column]).alias("text"))
