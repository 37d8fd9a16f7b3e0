"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder supplies the end tags that authors leave out, then the tree is
rendered: hidden parts are left out, blocks stand on lines of their own, list
items get markers and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from riskweave.llm.common import map_rows

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object canvas audio video datalist".split())
#: Tags that leave a head open; any other, and text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Parts of drawings and formulas that describe or define and are not shown where they stand.
UNDRAWN = {"svg": frozenset("desc defs metadata symbol clippath mask marker pattern".split()),
           "math": frozenset("annotation annotation-xml mphantom".split())}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main "
    "nav option section summary tr caption".split())
#: A start tag ends the elements listed for it, if one is open inside the nearest of the limits.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist")), "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr",), ("table",)), "tbody": (("thead", "tbody", "tfoot", "caption"), ("table",)),
    "tfoot": (("thead", "tbody", "caption"), ("table",)), "body": (("head",), ())}
WIDEST = 40  # columns are padded up to this width; what is longer runs on, and the next cell starts a new line
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}  # inputs that show a label, and the usual one
_GAP = re.compile(r"[ \t\n\r\f]+")
_UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)", re.I)


def _number(text: str | None, usual: int, least: int = 1, most: int = 1000) -> int:
    """The whole number that an attribute starts with, within limits."""
    found = re.match(r"\s*(-?[0-9]{1,9})", text or "")
    return max(least, min(most, int(found[1]))) if found else usual


class Node:
    __slots__ = ("tag", "attrs", "children", "within")

    def __init__(self, tag: str, attrs: dict[str, str | None], within: str = ""):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.within = tag if tag in UNDRAWN else "" if tag == "foreignobject" else within  # svg, math or neither

    def hidden(self) -> bool:
        return (self.tag in HIDDEN or "hidden" in self.attrs or bool(_UNSEEN.search(self.attrs.get("style") or ""))
                or self.tag in UNDRAWN.get(self.within, ()) or self.within == "svg" and self.attrs.get("display") == "none"
                or self.tag == "input" and (self.attrs.get("type") or "").lower() not in BUTTONS or self.tag == "dialog" and "open" not in self.attrs)


    def shows_text(self, inherited: bool) -> bool:
        """Whether text here can be seen; parts of an invisible element may be made visible again."""
        found = _VISIBILITY.findall(self.attrs.get("style") or "")
        return found[-1].lower() == "visible" if found and found[-1].lower() != "inherit" else inherited


class TreeBuilder(HTMLParser):
    """Builds a tree from tags as they are found, closing elements that a tag ends by implication."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(lambda: [0])  # where elements of each tag are open

    def _end(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _close(self, tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags``, if it lies inside all open ``limits``."""
        place = max(self.places[t][-1] for t in tags)
        if place > max((self.places[t][-1] for t in limits), default=0):
            self._end(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._close(("p",), ("td", "th", "table", "button", "caption"))
        if tag not in IN_HEAD and self.open[-1].tag == "head":
            self._end(len(self.open) - 1)
        node = Node(tag, dict(attrs), self.open[-1].within)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close((tag,), () if tag in ("table", "body", "html") else ("table",) if tag in ("tr", "td", "th", "tbody", "thead", "tfoot")
                        else ("td", "th", "table"))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _GAP.sub("", data):
            self._end(len(self.open) - 1)
        self.open[-1].children.append(data)


class Flow:
    """Text that grows by words and by breaks of one or two lines."""

    def __init__(self):
        self.parts: list[str] = []
        self.lines, self.space, self.indent = 0, False, ""

    def gap(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False

    def write(self, text: str, kept: bool = False) -> None:
        if not kept:
            clean = _GAP.sub(" ", text)
            if clean == " " or not clean:
                self.space |= bool(clean)
                return
            self.space |= clean[0] == " "
            text = clean.strip(" ")
        if self.parts and self.lines:
            self.parts.append("\n" * self.lines + self.indent)
        elif self.parts and self.space:
            self.parts.append(" ")
        elif not self.parts:
            self.parts.append(self.indent)
        self.parts.append(text)
        self.lines, self.space = 0, not kept and clean[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells (text, columns, rows) in aligned columns.

    A cell that reaches over several rows stands in the first of them. A row
    takes one line, and another one where a cell would start before the last ends.
    """
    covered: dict[int, int] = {}  # per column, the first row that no cell from above reaches
    placed, ending = [], defaultdict(list)
    for number, row in enumerate(rows):
        line, column = [], 0
        for text, across, down in row:
            while covered.get(column, 0) > number:
                column += 1
            line.append((column, text))
            ending[column + across].append((column, min(WIDEST, len(text))))
            if down > 1:
                covered.update(dict.fromkeys(range(column, column + across), number + down))
            column += across
        placed.append(line)
    offset, reached = {}, 0
    ends = iter(sorted(ending))
    end = next(ends, None)
    for column in sorted({c for line in placed for c, _ in line}):
        while end is not None and end <= column:
            reached = max([reached, *(offset[c] + width + 2 for c, width in ending[end])])
            end = next(ends, None)
        offset[column] = reached
    lines = []
    for cells in placed:
        line = ""
        for column, text in cells:
            if text and line and len(line) + 2 > offset[column]:
                lines.append(line)
                line = ""
            if text:
                line = line.ljust(offset[column]) + text
        lines.append(line)
    return "\n".join(line for line in lines if line)


def render(html: str | None) -> str:
    """The visible text of a page; empty for null, empty or invisible pages."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    flows, tables, lists, pre = [Flow()], [], [], 0
    stack = [(builder.root, iter(builder.root.children), True)]
    while stack:
        node, children, seen = stack[-1]
        child = next(children, None)
        flow = flows[-1]
        if isinstance(child, str):
            if seen:
                flow.write(child, pre > 0)
            continue
        if child is not None:
            tag = child.tag
            if tag == "br":
                flow.gap(min(2, flow.lines + 1))
            elif not child.hidden():
                shown = child.shows_text(seen)
                if tag in BLOCKS:
                    flow.gap(2 if tag in PARAGRAPHS and not lists else 1)
                elif tag == "text" and child.within == "svg":  # labels stand apart
                    flow.space = True
                if tag in ("ul", "ol"):
                    lists.append([tag, _number(child.attrs.get("start"), 1, -10 ** 9, 10 ** 9) - 1, flow.indent])
                elif tag == "li":
                    if not lists:
                        lists.append(["ul", 0, flow.indent])
                    lists[-1][1] = _number(child.attrs.get("value"), lists[-1][1] + 1, -10 ** 9, 10 ** 9)
                    flow.indent = lists[-1][2]
                    if shown:
                        flow.write("- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. ", kept=True)
                    flow.indent += "  "
                elif tag == "table":
                    tables.append([])
                elif tag == "tr" and tables:
                    tables[-1].append([])
                elif tag in ("td", "th") and tables:
                    flows.append(Flow())
                elif tag == "input" and shown:
                    label = child.attrs.get("value")
                    flow.write(f" {BUTTONS[child.attrs['type'].lower()] if label is None else label} ")
                pre += tag in ("pre", "textarea")
                stack.append((child, iter(child.children), shown))
            continue
        stack.pop()
        tag = node.tag
        pre -= tag in ("pre", "textarea")
        if tag in ("td", "th") and tables:
            flows.pop()
            if not tables[-1]:
                tables[-1].append([])
            down = _number(node.attrs.get("rowspan"), 1, 0, 65534)
            tables[-1][-1].append((_GAP.sub(" ", flow.text()).strip(), _number(node.attrs.get("colspan"), 1), down or 65534))
        elif tag == "table":
            laid_out = _table(tables.pop())
            if laid_out:
                flow.gap(2)
                flow.write(laid_out.replace("\n", "\n" + flow.indent), kept=True)
        elif tag in ("ul", "ol") and lists:
            flow.indent = lists.pop()[2]
        if tag in BLOCKS:
            flow.gap(2 if tag in PARAGRAPHS and not lists else 1)
        elif tag == "text" and node.within == "svg":
            flow.space = True
    return flows[0].text().strip("\n")


def page_texts(df: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and ``text`` of every page; other columns are ignored, rows that share an id each keep a row."""
    return map_rows(df, [html_col], lambda html: (render((html or b"").decode("utf-8", "replace")),), "text string", keep=[id_col])
