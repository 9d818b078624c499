"""Visible text of HTML pages, laid out the way a reader sees it.

The standard library splits a page into tags and text.  ``TreeBuilder`` turns
those into a tree, closing elements that HTML lets authors leave open, and
``render`` walks the tree: blocks stand apart, list items carry markers, and
the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from forumtone.llm.columns import texts, with_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never shown as text.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: Elements whose children follow the rules of XML, and what isn't shown of them.
FOREIGN = frozenset(("svg", "math"))
UNSEEN_FOREIGN = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
SECTIONS = frozenset(("tbody", "thead", "tfoot"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr form fieldset".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div article section nav aside header footer main address li dt dd tr caption figcaption details summary legend option".split())
#: A start tag closes the open elements named here, up to the nearest of those behind the bar.
IMPLIED_END = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select datalist"), "tr": ("tr td th caption", "table"), "td": ("td th caption", "tr table"),
    "th": ("td th caption", "tr table"), "body": ("head", "html"), "colgroup": ("caption", "table"),
    **dict.fromkeys(SECTIONS, ("tr td th thead tbody tfoot caption", "table")),
}
_CLOSED_BY = {tag: (frozenset(ends.split()), frozenset(scope.split())) for tag, (ends, scope) in IMPLIED_END.items()}
_P_SCOPE = frozenset("html body td th caption button object li div article section blockquote select svg math".split())
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
#: What deeper elements hold is added to the one at this depth, if it is visible.
MAX_DEPTH = 400


class Node:
    """An element; ``children`` holds elements and text."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    @property
    def hidden(self) -> bool:
        return (self.tag in UNSEEN or "hidden" in self.attrs
                or bool(_HIDDEN_STYLE.search(self.attrs.get("style") or "")))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.named = Counter()  # open elements by tag

    def _end(self, i: int) -> None:
        """Ends the open elements from number ``i`` on."""
        self.named.subtract(node.tag for node in self.open[i:])
        del self.open[i:]

    def _close(self, tags: frozenset, scope: frozenset) -> None:
        """Ends the outermost open element of ``tags`` that lies inside the nearest of ``scope``."""
        if not any(self.named[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                return
            if self.open[i].tag in tags:
                below = next((k for k in range(i, 0, -1) if self.open[k - 1].tag not in tags), i)
                self._end(below)
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            self.root.attrs.update(attrs)
            return
        if tag in PARAGRAPHS or tag in BLOCKS and tag not in ("li", "html", "body", "option"):
            self._close(frozenset(("p",)), _P_SCOPE)
        if tag not in ("head", "meta", "link", "title", "script", "style", "base", "template", "noscript") and self.open[-1].tag == "head":
            self._end(-1)
        if tag in _CLOSED_BY:
            self._close(*_CLOSED_BY[tag])
        if self.open[-1].tag == "colgroup" and tag not in ("col", "template"):
            self._end(-1)
        if tag in ("td", "th") and (self.open[-1].tag == "table" or self.open[-1].tag in SECTIONS):
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        if tag in UNSEEN_FOREIGN and self._in_foreign():
            node.attrs["hidden"] = None
        self.open[-1].children.append(node)
        if tag in VOID:
            return
        if len(self.open) >= MAX_DEPTH and not node.hidden:
            above, node = self.open[-1], Node(tag, node.attrs)
            node.children = above.children
        self.open.append(node)
        self.named[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """A slash closes elements of drawings and formulas; void elements need none, and others stay open."""
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and not self.open[-1].children and self._in_foreign():
            self._end(-1)

    def _in_foreign(self) -> bool:
        return any(self.named[tag] for tag in FOREIGN) and next((n.tag for n in reversed(self.open) if n.tag in FOREIGN or n.tag == "foreignobject"), "") in FOREIGN

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Node("br", {}))
            return
        if not self.named[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end(i)
                return
            if self.open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "colgroup" and data.strip():
            self._end(-1)
        self.open[-1].children.append(data)


class Page:
    """Lines of text with the blank lines that blocks ask for."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.marker = ""  # stands before the next line with text

    def write(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self.line.append(first)
            for part in rest:
                self.end_line(always=True)
                self.line.append(part)
            return
        words = re.sub(r"[ \t\n\r\f]+", " ", text)
        if words.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            words = words[1:]
        if words:
            self.line.append(words)

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text:
            text, self.marker = self.marker + text, ""
        if text or always:
            self.lines.extend([""] * (self.gap if self.lines else 0))
            self.gap = 0
            self.lines.append(text)

    def block(self, space: bool) -> None:
        self.end_line()
        self.gap = max(self.gap, int(space))

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def width(text: str) -> int:
    """Columns that a text takes: wide characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _span(node: Node, name: str) -> int:
    value = node.attrs.get(name) or ""
    return min(int(value), 100) if value.isascii() and value.isdigit() and int(value) else 1


def _rows(table: Node) -> list[Node]:
    found, left = [], [table]
    while left:
        node = left.pop()
        for child in reversed(node.children):
            if isinstance(child, Node) and (child.tag == "tr" or child.tag in SECTIONS) and not child.hidden:
                left.append(child)
        if node.tag == "tr":
            found.append(node)
    return found


def render_table(table: Node) -> list[str]:
    """A table's caption and stray text, then its rows with cells padded to the width of their column."""
    lines, left = [], table.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, Node) and child.tag in SECTIONS:
            left.extend(() if child.hidden else reversed(child.children))
        elif isinstance(child, str) and child.strip() or isinstance(child, Node) and child.tag not in ("tr", "colgroup", "col"):
            holder = Node("div", {})
            holder.children = [child]
            lines.extend(filter(None, render(holder).split("\n")))
    grid, busy = [], {}
    for row in _rows(table):
        cells, column = {}, 0
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Node) and cell.hidden:
                continue
            while busy.get(column, 0):
                column += 1
            if isinstance(cell, str):
                cells[column] = [cell.strip()]
                column += 1
                continue
            holder = Node("div", {})
            holder.children = cell.children if cell.tag in ("td", "th") else [cell]
            cells[column] = [x for x in render(holder).split("\n") if x] or [""]
            for c in range(column, column + _span(cell, "colspan")):
                busy[c] = _span(cell, "rowspan")
            column += _span(cell, "colspan")
        busy = {c: n - 1 for c, n in busy.items() if n > 1}
        if any(any(c) for c in cells.values()):
            grid.append(cells)
    widths: dict[int, int] = {}
    for cells in grid:
        for column, parts in cells.items():
            widths[column] = max(widths.get(column, 0), *map(width, parts))
    for cells in grid:
        for i in range(max(map(len, cells.values()))):
            parts = []
            for column in range(max(cells) + 1):
                part = cells.get(column, [])[i:i + 1]
                text = part[0] if part else ""
                parts.append(text + " " * (widths.get(column, 0) - width(text)))
            lines.append("  ".join(parts).rstrip())
    return lines


def shown_options(select: Node) -> list[str]:
    """What a selection shows: all options of a list, else the last selected one or the first."""
    found, left = [], select.children[::-1]
    while left:
        node = left.pop()
        if isinstance(node, str) or node.hidden:
            continue
        if node.tag == "option":
            holder = Node("div", {})
            holder.children = node.children
            found.append((node, node.attrs.get("label") or " ".join(render(holder).split())))
        else:
            left.extend(reversed(node.children))
    if "multiple" in select.attrs or _span(select, "size") > 1:
        return [text for _, text in found]
    return [text for node, text in found if "selected" in node.attrs][-1:] or [text for _, text in found[:1]]


def render(root: Node) -> str:
    """The visible text below a node.  Depth is bounded by the tree builder, so nested tables may recurse."""
    page = Page()
    left: list = [(root, 0, False)]
    numbers: list[int | None] = []
    while left:
        node, depth, preformatted = left.pop()
        if callable(node):
            node()
            continue
        if isinstance(node, str):
            page.write(node, preformatted)
            continue
        if node.hidden:
            continue
        tag = node.tag
        if tag == "br":
            page.end_line(always=True)
            continue
        if tag == "img":
            page.write(node.attrs.get("alt") or "")
            continue
        if tag == "input" and (node.attrs.get("type") or "text").lower() not in ("hidden", "password", "checkbox", "radio", "file"):
            page.write(node.attrs.get("value") or "")
            continue
        if tag == "select":
            page.write(" ".join(shown_options(node)))
            continue
        if tag == "text":  # a label of a drawing
            page.write(" ")
            left.append((lambda: page.write(" "), 0, False))
        if tag == "table":
            page.block(True)
            for line in render_table(node):
                page.line = [line]
                page.end_line()
            page.block(True)
            continue
        nested = tag in ("ul", "ol") and depth > 0
        if tag in BLOCKS:
            page.block(tag in PARAGRAPHS and not nested)
            left.append((lambda space=tag in PARAGRAPHS and not nested: page.block(space), 0, False))
        if tag in ("ul", "ol"):
            start = node.attrs.get("start") or "1"
            numbers.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
            left.append((numbers.pop, 0, False))
            depth += 1
        elif tag == "li":
            marker = "- "
            if numbers and numbers[-1] is not None:
                marker = f"{numbers[-1]}. "
                numbers[-1] += 1
            page.marker = "  " * max(0, depth - 1) + marker
        preformatted = preformatted or tag in ("pre", "textarea")
        left.extend((child, depth, preformatted) for child in reversed(node.children))
    return page.text()


def visible_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of each page; it replaces a column of that name.

    Null and empty pages have an empty text.  Broken markup never fails: tags
    that are not closed end with their parent.
    """
    return with_columns(pages, "text string", lambda: lambda batch: [[visible_text(h) for h in texts(batch, html)]])
