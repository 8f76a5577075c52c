"""Visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree with the tags that HTML lets authors leave out,
hidden parts are skipped, and the rest is written with its layout: blank lines
between paragraphs, marked and indented list items, and tables whose columns
line up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, slices, with_columns

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noframes".split())
_UNSEEN = frozenset("head script style template noscript iframe noframes datalist object audio video canvas".split())
#: Parts of drawings and formulas that are definitions or notes, not shown where they stand.
_UNSEEN_INSIDE = frozenset("defs title desc metadata symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
#: Elements of formulas whose text keeps its blanks, and parts that stand apart from their neighbours.
_FORMULA_TEXT = frozenset("mi mn mo ms mtext".split())
_HOLDS_HTML = _FORMULA_TEXT | {"foreignobject"}
_APART = frozenset("text mtd mfrac".split())
#: HTML tags that end a drawing or formula left open.
_ENDS_INSIDE = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small "
    "span strong strike sub sup table tt u ul var".split())
#: All that a head can hold; anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
_BLOCK = _PARAGRAPH | frozenset(
    "html body address article aside caption center dd details dialog div dt fieldset figcaption footer form header legend li main menu nav "
    "optgroup option search section summary tbody td tfoot th thead tr".split())
#: An open element that a new tag ends, and the ancestors at which the search for it stops.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"optgroup"}, {"select"}), "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = _BLOCK - frozenset("html body td th tr tbody thead tfoot caption option optgroup".split())
_SCOPES = frozenset("table td th caption button object foreignobject".split())

#: A comment, a tag, a tag that the page's end cuts off, or a declaration.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<(?=/?[A-Za-z]).*\Z|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
#: Kinds of input fields whose value isn't shown as text.
_NO_VALUE = frozenset("hidden password checkbox radio file color range image".split())
#: Characters up to which a table column is as wide as its widest cell; longer cells run over.
WIDEST_COLUMN = 100
#: Columns within which cells may span others, as in browsers.
_MOST_SPANNED = 1000
_BLANK = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    #: ``svg``, ``text`` (of a drawing) or ``math`` for what a drawing or formula holds.
    inside: str = ""
    #: Whether its own text can be seen; an element inside may say otherwise.
    visible: bool = True

    @property
    def hidden(self) -> bool:
        a = self.attributes
        if self.inside and (self.tag in _UNSEEN_INSIDE or a.get("display") == "none"):
            return True
        return self.tag in _UNSEEN or bool(a) and ("hidden" in a or self.tag == "dialog" and "open" not in a or bool(_HIDDEN_STYLE.search(a.get("style", ""))))


def parse(html: str) -> Element:
    """Build the element tree of a page, with its implied start and end tags."""
    root = Element("html")
    stack, at = [root], 0
    #: Places of the open elements in the stack, by tag.
    places: defaultdict[str, list[int]] = defaultdict(list)

    def leave(place: int) -> None:
        for element in stack[place:]:
            places[element.tag].pop()
        del stack[place:]

    def close(tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        innermost = lambda names: max((places[t][-1] for t in names if places.get(t)), default=0)
        if (place := innermost(tags)) > innermost(stop):
            leave(place)

    def start(tag: str, attributes: dict[str, str], closed: bool = False) -> None:
        within = stack[-1]
        inside = "" if within.tag in _HOLDS_HTML else within.inside
        inside = tag if tag in ("svg", "math") else "text" if inside == "svg" and tag == "text" else inside
        said = _VISIBILITY.search(attributes.get("style", "")) if attributes else None
        said = said[1].lower() if said else attributes.get("visibility") if inside else None
        visible = said == "visible" if said in ("visible", "hidden", "collapse") else within.visible
        within.children.append(element := Element(tag, attributes, inside=inside, visible=visible))
        if tag not in _VOID and not (closed and inside):
            places[tag].append(len(stack))
            stack.append(element)

    while at < len(html):
        found = _TAG.search(html, at)
        if text := html[at: found.start() if found else len(html)]:
            text = unescape(text)
            if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
                leave(len(stack) - 1)
            within = stack[-1]
            # A drawing shows only its text elements, and a formula no blanks between its parts.
            if within.visible and not (within.inside == "svg" and within.tag != "foreignobject" or within.inside == "math" and within.tag not in _FORMULA_TEXT and text.isspace()):
                within.children.append(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if found[1]:
            close({tag}, _SCOPES - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            continue
        while tag in _ENDS_INSIDE and stack[-1].inside and stack[-1].tag not in _HOLDS_HTML:
            leave(len(stack) - 1)
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            leave(len(stack) - 1)
        if tag in _ENDS_PARAGRAPH:
            close({"p"}, _SCOPES)
        if tag in _ENDS:
            close(*_ENDS[tag])
        if tag == "optgroup":
            close({"option"}, {"select"})
        if tag in ("td", "th") and stack[-1].tag in ("table", "thead", "tbody", "tfoot"):
            start("tr", {})
        start(tag, {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(found[3])} if found[3].strip(" /") else {},
              closed := found[3].endswith("/"))
        if tag in _RAW and not (closed and stack[-1].inside):
            end = re.compile(rf"</{tag}[\s/>]|\Z", re.I).search(html, at)
            if tag == "textarea" and stack[-1].visible:
                stack[-1].children.append(unescape(html[at: end.start()]))
            at = end.start()
    return root


def _shown(select: Element) -> list[Element | str]:
    """What a select box shows: all options of a list, else the chosen one or the first that can be."""
    size = select.attributes.get("size", "")
    if "multiple" in select.attributes or size.isdecimal() and int(size) > 1:
        return select.children
    chosen = first = None
    todo = [(child, False) for child in reversed(select.children)]
    while todo:
        node, disabled = todo.pop()
        if isinstance(node, str):
            continue
        disabled = disabled or node.tag in ("option", "optgroup") and "disabled" in node.attributes
        if node.tag != "option":
            todo.extend((child, disabled) for child in reversed(node.children))
        elif "selected" in node.attributes:
            chosen = node
        elif not (first or disabled):
            first = node
    option = chosen or first
    return [" ", Element("span", {}, _labelled(option)), " "] if option else []


def _labelled(option: Element) -> list[Element | str]:
    return [label] if (label := option.attributes.get("label")) else option.children


class _Flow:
    """Lines of text in the making, with the breaks that are due before the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""
        self.marker: str | None = None

    def want(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            self.parts.append(("\n" * self.breaks if self.parts else "") + (self.indent[: -len(self.marker)] + self.marker if self.marker else self.indent))
            self.marker = None
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def inline(self, text: str) -> None:
        words = _BLANK.sub(" ", text)
        if words[:1] == " ":
            self.space = not self.breaks and bool(self.parts)
        if bare := words.strip(" "):
            self.write(bare)
            self.space = words[-1] == " "

    def lines(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.breaks = self.breaks + 1 if self.breaks else 1
            if line:
                self.write(line)

    def text(self) -> str:
        return "".join(self.parts)


class _Table:
    """Cells of a table, each with its first column and the number of columns it spans."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.next = 0
        #: Rows that cells from above still reach down, by column.
        self.taken: dict[int, int] = {}

    def row(self) -> None:
        self.taken = {c: n - 1 for c, n in self.taken.items() if n > 1}
        self.rows.append([])
        self.next = 0

    def cell(self, text: str, across: int, down: int) -> None:
        while self.next in self.taken:
            self.next += 1
        across = min(across, max(1, _MOST_SPANNED - self.next))
        self.rows[-1].append((self.next, across, text.split("\n")))
        if down > 1 and self.next < _MOST_SPANNED:
            # The row that follows counts this one off.
            self.taken.update(dict.fromkeys(range(self.next, self.next + across), down))
        self.next += across

    def text(self) -> str:
        """Rows as lines, each column as wide as its widest cell of its own."""
        widths: defaultdict[int, int] = defaultdict(int)
        for row in self.rows:
            for column, across, lines in row:
                longest = max(map(len, lines))
                if across == 1 and longest <= WIDEST_COLUMN:
                    widths[column] = max(widths[column], longest)
        starts = [0]
        for column in range(max((c + n for row in self.rows for c, n, _lines in row), default=0)):
            starts.append(starts[-1] + widths[column] + 2)
        out = []
        for row in self.rows:
            for k in range(max((len(lines) for _c, _n, lines in row), default=0)):
                line, size = [], 0
                for column, _across, lines in row:
                    if k < len(lines) and lines[k]:
                        gap = max(starts[column] - size, 2 if size else 0)
                        line += [" " * gap, lines[k]]
                        size += gap + len(lines[k])
                out.append("".join(line).rstrip())
        return "\n".join(out)


def _span(element: Element, name: str, most: int = _MOST_SPANNED) -> int:
    value = element.attributes.get(name, "")
    return min(int(value), most) or 1 if value.isdecimal() and len(value) < 9 else 1


def render(root: Element) -> str:
    """Write the visible text of a tree, depth first and without recursion."""
    flow, flows = _Flow(), []
    tables: list[_Table] = []
    lists: list[int | None] = []
    pre = 0
    todo: list[tuple[Element | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            flow.lines(node) if pre else flow.inline(node)
            continue
        tag = node.tag
        breaks = 2 if tag in _PARAGRAPH else int(tag in _BLOCK)
        if tag in ("ul", "ol") and len(lists) > leaving:
            breaks = 1
        if leaving:
            if tag in ("td", "th") and flows:
                cell, flow = flow.text(), flows.pop()
                tables[-1].cell(cell, _span(node, "colspan"), _span(node, "rowspan"))
            elif tag == "table" and tables:
                if text := tables.pop().text():
                    flow.want(2)
                    flow.lines(text)
                flow.want(2)
            elif breaks:
                flow.want(breaks)
            if tag in ("ul", "ol"):
                lists.pop()
            if tag in ("li", "dd"):
                flow.indent, flow.marker = flow.indent[: -len(node.attributes["_mark"])], None
            pre -= tag in ("pre", "textarea")
            continue
        if node.hidden:
            continue
        if tag == "br":
            flow.breaks = flow.breaks + 1 if flow.breaks else 1
            continue
        kind = node.attributes.get("type", "").lower() if tag == "input" else ""
        if node.visible and (tag == "img" or kind == "image"):
            flow.inline(node.attributes.get("alt", ""))
        elif node.visible and tag == "input" and kind not in _NO_VALUE and (value := node.attributes.get("value")):
            flow.inline(f" {value} ")
        if breaks and tag not in ("td", "th", "tr"):
            flow.want(breaks)
        if tag == "select":
            node = Element(tag, {}, _shown(node) if node.visible else [])
        elif tag == "details" and "open" not in node.attributes:
            node = Element(tag, {}, [child for child in node.children if isinstance(child, Element) and child.tag == "summary"][:1])
        elif tag == "option":
            node = Element(tag, {}, _labelled(node))
        elif tag == "optgroup" and node.attributes.get("label"):
            flow.inline(node.attributes["label"])
        elif node.inside and (tag in _APART or tag == "tspan" and "x" in node.attributes):
            # Its place is lost, so a blank keeps it from the words around it.
            between = [" "] if tag == "mfrac" else []
            node = Element("span", {}, [" ", *(x for child in node.children for x in (child, *between)), " "])
        if tag == "table":
            tables.append(_Table())
        elif tag == "tr" and tables:
            tables[-1].row()
        elif tag in ("td", "th") and tables and tables[-1].rows:
            flows.append(flow)
            flow = _Flow()
        elif tag in ("td", "th"):
            node = Element("div", {}, node.children)
        elif tag in ("ul", "ol"):
            lists.append(int(s) if tag == "ol" and (s := node.attributes.get("start", "1")).isdecimal() else 1 if tag == "ol" else None)
        elif tag in ("li", "dd"):
            number = lists[-1] if lists and tag == "li" else None
            mark = "  " if tag == "dd" else "- " if number is None else f"{number}. "
            if number is not None:
                lists[-1] = number + 1
            node.attributes = {"_mark": mark}
            flow.indent, flow.marker = flow.indent + " " * len(mark), mark
        pre += tag in ("pre", "textarea")
        if tag not in _VOID:
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
    return flow.text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the markup column by ``text``, the page's visible text.

    A null page gives a null text, an empty or wholly hidden page an empty one.
    Broken markup is read as far as it goes; every other column is kept.
    """
    keep = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = [None if page is None else render(parse(page)) for page in batch.column(html).to_pylist()]
            yield with_columns(batch, keep, text=pa.array(texts, pa.string()))

    return pages.select(*keep, html).mapInArrow(extract, pages.select(*keep, F.lit(None).cast("string").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
