"""The visible text of web pages, laid out as a browser would show it.

A tree builder closes the elements that HTML lets authors leave open. What
attributes or style rules hide is left out, and everything else is kept:
paragraphs apart, list items marked, table cells in aligned columns. Of a
page's style sheets, rules count whose selectors join a tag, classes and ids;
those with other selectors or inside at-rules such as @media do not.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quakelake.llm.storage import ship_library
from quakelake.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("audio canvas datalist head iframe noscript object script style svg template title video".split())
# All that a head can hold; anything else begins the body.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that start on a line of their own, and those with a blank line around them.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table ul".split()
)
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())

# An opening tag closes an open element of these kinds, searched up to one of the given borders.
_TABLE_PARTS = {"tr", "td", "th", "thead", "tbody", "tfoot", "caption", "colgroup"}
_LISTS = {"ul", "ol", "menu"}
IMPLIED_END = {
    "li": ({"li"}, _LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **{part: (_TABLE_PARTS, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
_CLOSES_P = (BLOCKS - {"body", "html", "option", "optgroup", "legend", "summary"}) | {"table"}
_BORDERS = {"table", "td", "th", "caption", "button", "body"}
# Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 150

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SELECTOR = re.compile(r"(\*|[a-z][\w-]*)?((?:[.#][\w-]+)*)", re.I)
_SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)([^;]*)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


# Most columns and rows that a cell may span, by the HTML standard.
MAX_COLSPAN, MAX_ROWSPAN = 1_000, 65_534


class Element:
    __slots__ = ("tag", "attributes", "children", "hidden")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        # What a browser hides before it reads any style.
        self.hidden = tag in UNSEEN or "hidden" in attributes or (tag == "dialog" and "open" not in attributes)


def _blocks(css: str) -> Iterator[tuple[str, str]]:
    """(selectors, declarations) of the rules outside at-rules."""
    css, start, depth, opened = _COMMENT.sub(" ", css), 0, 0, 0
    for mark in re.finditer("[{};]", css):
        if mark[0] == "{":
            opened = opened if depth else mark.start()
            depth += 1
        elif mark[0] == "}" and depth:
            depth -= 1
            if not depth:
                selectors, body = css[start:opened].strip(), css[opened + 1 : mark.start()]
                if not selectors.startswith("@") and "{" not in body:
                    yield selectors, body
                start = mark.end()
        elif not depth:
            start = mark.end()


def _declared(body: str) -> list[tuple[str, str, bool]]:
    """(property, value, whether it is important) of what decides on showing an element."""
    return [(name.lower(), value.lower(), "important" in rest.lower()) for name, value, rest in _SHOWING.findall(body)]


def apply_styles(root: Element, css: str) -> None:
    """Marks the elements below ``root`` that are not displayed, and removes the text of invisible ones.

    The strongest declaration decides, and of equally strong ones the last.
    Visibility is inherited: an element may show again inside an invisible one.
    """
    rules: dict[str, list] = {}
    for order, (selectors, body) in enumerate(_blocks(css)):
        declared = _declared(body)
        for selector in selectors.split(",") if declared else ():
            if (found := _SELECTOR.fullmatch(selector.strip())) and found[0]:
                tag, parts = (found[1] or "*").lower(), re.findall(r"[.#][\w-]+", found[2])
                ids = sum(part[0] == "#" for part in parts)
                weight = (0, ids, len(parts) - ids, tag != "*", order)
                rules.setdefault(parts[0] if parts else tag, []).append((tag, set(parts), weight, declared))
    waiting = [(root, True)]
    while waiting:
        parent, shown = waiting.pop()
        if not shown:
            parent.children = [child for child in parent.children if isinstance(child, Element)]
        for element in parent.children:
            if isinstance(element, str) or element.tag in UNSEEN:
                continue
            known, strongest = element.attributes, {}
            matching = [("*", set(), (1,), _declared(known["style"]))] if known.get("style") else []
            names = set()
            if rules:
                names = {"." + name for name in (known.get("class") or "").split()} | {"#" + (known.get("id") or "")}
                matching += [rule for key in (*names, element.tag, "*") for rule in rules.get(key, ())]
            for tag, parts, weight, declared in matching:
                if tag in ("*", element.tag) and parts <= names:
                    for name, value, important in declared:
                        strongest[name] = max((important, weight, value), strongest.get(name, ()), key=lambda x: x[:2])
            if "display" in strongest:
                element.hidden = strongest["display"][2] == "none"
            if not element.hidden:
                visibility = strongest.get("visibility", (None, None, "inherit"))[2]
                waiting.append((element, shown if visibility in ("inherit", "unset") else visibility not in ("hidden", "collapse")))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", {})
        self.open = [self.root]
        self.styles: list[str] = []

    def _close(self, tags: set[str], borders: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in borders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._close({"head"}, set())
            return
        if tag in _CLOSES_P:
            self._close({"p"}, _BORDERS)
            self._close({"head"}, set())
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
            if tag == "tr" or tag in ("thead", "tbody", "tfoot"):
                self._close({"tr"}, {"table"})
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, {"table"} if tag in _TABLE_PARTS else {"td", "th"} - {tag} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _SPACE.sub("", data):
            self.open.pop()
        self.open[-1].children.append(data)
        if self.open[-1].tag == "style" and (self.open[-1].attributes.get("media") or "all").lower() in ("all", "screen"):
            self.styles.append(data)


class Lines:
    """Lines of output: running text is gathered until a block or a break ends the line."""

    def __init__(self):
        self.done: list[str] = []
        self.running: list[str] = []
        self.gap = False

    def end_line(self, preformatted: bool = False) -> None:
        text = "".join(self.running)
        self.running = []
        lines = text.split("\n") if preformatted else [_SPACE.sub(" ", part).strip() for part in text.split("\v")]
        lines = [line.rstrip() for line in lines]
        shown = [k for k, line in enumerate(lines) if line]
        if shown:
            self.block(lines[shown[0] : shown[-1] + 1], False)

    def block(self, lines: list[str], spaced: bool) -> None:
        if any(lines):
            if (self.gap or spaced) and self.done:
                self.done.append("")
            self.done += lines
            self.gap = spaced


def layout(element: Element, preformatted: bool = False) -> list[str]:
    """The lines that show an element's content."""
    lines = Lines()
    _walk(element, lines, preformatted)
    lines.end_line(preformatted)
    return lines.done


def _walk(element: Element, lines: Lines, preformatted: bool) -> None:
    closed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if not closed:
                lines.running.append(child if preformatted else child.replace("\v", " "))
        elif child.hidden or (closed and child.tag != "summary"):
            continue
        elif child.tag == "br":
            lines.running.append("\n" if preformatted else "\v")
        elif child.tag in BLOCKS:
            lines.end_line(preformatted)
            if child.tag == "table":
                lines.block(_table(child), True)
            elif child.tag in _LISTS:
                lines.block(_list(child), element.tag != "li")
            else:
                inner = layout(child, preformatted or child.tag == "pre")
                lines.block(["    " + x if child.tag in ("dd", "blockquote") and x else x for x in inner], child.tag in SPACED)
        else:
            _walk(child, lines, preformatted)


def _list(element: Element) -> list[str]:
    """Items with a dash or their number; what follows the first line is indented."""
    found: list[str] = []
    start = element.attributes.get("start") or ""
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in element.children:
        loose = isinstance(child, str) or child.tag != "li"
        if not isinstance(child, str) and child.hidden:
            continue
        holder = child
        if loose:
            holder = Element("div", {})
            holder.children = [child]
        inner = layout(holder)
        mark = "" if loose else f"{number}. " if element.tag == "ol" else "- "
        number += not loose
        found += [(" " * len(mark) if k else mark) + line if line else line for k, line in enumerate(inner)]
    return found


def _rows(element: Element) -> Iterator[Element | None]:
    """The rows of a table, and what else it shows; None where a group of rows begins or ends."""
    for child in element.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag in ("thead", "tbody", "tfoot"):
                yield None
                yield from _rows(child)
                yield None
            else:
                yield child
        elif isinstance(child, str) and child.strip():
            text = Element("caption", {})
            text.children = [child]
            yield text


def _span(cell: Element | str, name: str, most: int) -> int:
    """How many columns or rows a cell covers; a rowspan of 0 covers the rest of its group."""
    value = (cell.attributes.get(name) or "").strip() if isinstance(cell, Element) else ""
    if not re.fullmatch("[0-9]{1,9}", value):
        return 1
    return min(int(value), most) or (most if name == "rowspan" else 1)


def _table(element: Element) -> list[str]:
    """Rows as lines, with the cells of each column starting at the same place.

    A cell takes the next column that no cell from a row above reaches into.
    """
    # Lines of a caption or loose text, or the cells of a row: (first column, column after the last, lines).
    grid: list[list[str] | list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # the row in which a column is free again
    for number, row in enumerate(_rows(element)):
        if row is None:
            taken = {}
            continue
        if row.tag != "tr":
            holder = Element("div", {})
            holder.children = [row]
            grid.append(layout(holder))
            continue
        cells, column = [], 0
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Element) and cell.hidden:
                continue
            while taken.get(column, 0) > number:
                column += 1
            holder = Element("div", {})
            holder.children = [cell]
            end, rows = column + _span(cell, "colspan", MAX_COLSPAN), _span(cell, "rowspan", MAX_ROWSPAN)
            cells.append((column, end, layout(cell if isinstance(cell, Element) and cell.tag in ("td", "th") else holder)))
            if rows > 1:
                taken.update(dict.fromkeys(range(column, end), number + rows))
            column = end
        grid.append(cells)
    place = _places([cell for row in grid for cell in row if isinstance(cell, tuple)])
    found: list[str] = []
    for row in grid:
        if row and isinstance(row[0], str):
            found += row
            continue
        for k in range(max((len(lines) for *_, lines in row), default=0)):
            text = ""
            for column, _, lines in row:
                if k < len(lines) and lines[k]:
                    text = text.ljust(max(place[column], len(text) + 2 if text else 0)) + lines[k]
            found.append(text)
    return found


def _places(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Where each column starts, two spaces after all cells that end before it. Columns without a cell of their own take no room."""
    starts = sorted({column for column, *_ in cells})
    ending: dict[int, list[tuple[int, int]]] = {}
    for column, end, lines in cells:
        after = bisect.bisect_left(starts, end)
        if after < len(starts):
            ending.setdefault(starts[after], []).append((column, max(map(len, lines), default=0)))
    place, last = {}, 0
    for column in starts:
        last = max([last, *(place[start] + width + 2 for start, width in ending.get(column, ()))])
        place[column] = last
    return place


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null and for pages that show nothing."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    apply_styles(builder.root, "\n".join(builder.styles))
    return "\n".join(layout(builder.root)).strip("\n")


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, text) of every page, in one pass without a shuffle; repeated rows give repeated results."""
    ship_library(spark)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [visible_text(html) for html in batch["html"]]})

    return pages.select("page_id", "html").mapInPandas(each, "page_id long, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark, read_table(spark, root, "pages"))
