"""The text that a reader of a web page sees, laid out as plain text.

A page becomes a tree: elements that HTML lets authors leave open are closed where the
next one implies it. The tree is then rendered in order: what is not visible is left
out, blocks start new lines and paragraphs stand apart, list items get their markers,
and the cells of a table's columns are aligned. Style rules in the page count if their
selectors are made of tags, classes and ids, also nested ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest
from textwrap import wrap

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches
from teebox.llm.media_queries import on_screen

VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title datalist object iframe audio video canvas defs desc metadata symbol".split())
#: Elements that a page's head may hold; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks that stand apart by a blank line, and those that only start a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = APART | set("address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
                     "header hgroup hr html legend li main menu nav section summary tbody td tfoot th thead tr".split())
#: An opening tag closes these if they are open, but looks no further up than the scopes.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          **{x: ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
          "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
_ENDS_P = ({"p"}, {"td", "th", "li", "div", "table", "button"})
_DECLARED = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([a-z-]+)([^;]*)", re.I)
#: Comments and strings of a style sheet, which may hold braces.
_ASIDE = re.compile(r"""/\*.*?(?:\*/|\Z)|"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'|<!--|-->""", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_COMPOUND = re.compile(r"(?:[\w-]+|\*)?(?:[.#][\w-]+)*")
#: Lines of table cells longer than this are wrapped if another cell follows.
WIDEST_CELL = 60
#: A tag that may begin here, whether or not it ends.
_TAG = re.compile(r"<[a-zA-Z/!?]")


class Tree(HTMLParser):
    """Elements as [tag, attributes, children]; a string among the children is text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root: list = ["", {}, []]
        self.open = [self.root]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.styles: list[list] = []

    def read(self, html: str) -> None:
        """Take a whole page. A tag that never ends is no text."""
        stop = html.rfind(">") + 1
        cut = _TAG.search(html, stop)
        self.feed(html[:cut.start() if cut else len(html)])
        self.close()

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        deepest = lambda names: max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)
        depth = deepest(tags)
        if depth and depth >= deepest(scopes):
            for tag, *_ in self.open[depth:]:
                self.depths[tag].pop()
            del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in BLOCKS:
            self._close(*_ENDS_P)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node = [tag, dict(attrs), []]
        self.open[-1][2].append(node)
        if tag == "style" and on_screen(node[1].get("media") or ""):
            self.styles.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and _SPACE.sub("", data):
            self._close({"head"}, set())
        self.open[-1][2].append(data)


def _rules(css: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules that hold on a screen."""
    pieces = re.split(r"([{}])", _ASIDE.sub(" ", css))
    blocks: list[tuple[str, bool]] = []
    for text, brace in zip(pieces[::2], pieces[1::2]):
        if brace == "{":
            name = text.rpartition(";")[2].strip().lower()
            holds = not name.startswith("@media") or on_screen(name.removeprefix("@media"))
            blocks.append((name, holds and (not blocks or blocks[-1][1])))
        elif blocks:
            name, holds = blocks.pop()
            if holds:
                yield name, text


class Styles:
    """The page's own rules about display and visibility, matched while elements are entered from the outside in.

    Each rule's selector is a chain of compounds. An element keeps which links of which
    chains end at it or above it, so matching doesn't look back up the tree.
    """

    def __init__(self, styles: list[list]):
        self.links: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)
        self.chains: list[list[tuple[str, frozenset[str]]]] = []
        self.declared: list[list[tuple[str, str, bool]]] = []
        for _, _, children in styles:
            for selectors, rule in _rules("".join(c for c in children if isinstance(c, str))):
                if declared := [(kind.lower(), value.lower(), "!important" in rest.lower().replace(" ", ""))
                                for kind, value, rest in _DECLARED.findall(rule)]:
                    for selector in selectors.split(","):
                        self._add(selector, declared)

    def _add(self, selector: str, declared: list[tuple[str, str, bool]]) -> None:
        chain, direct = [], False
        for part in selector.replace(">", " > ").split():
            if part == ">":
                direct = True
            elif _COMPOUND.fullmatch(part):
                names = frozenset(re.findall(r"[.#]?[\w-]+", part))
                chain.append((">" if direct else " ", names))
                direct = False
            else:
                return  # a selector of another kind, which says nothing about most elements
        for k, (_, names) in enumerate(chain):
            self.links[max(names, default="*")].append((len(self.chains), k))
        self.chains.append(chain)
        self.declared.append(declared)

    def of(self, names: set[str], parent: tuple[frozenset, frozenset]) -> tuple[dict[str, str], tuple[frozenset, frozenset]]:
        """What the rules say about an element, and the links that end at it and at it or above."""
        here, told = [], {}
        for name in (*names, "*"):
            for chain, k in self.links.get(name, ()):
                how, wanted = self.chains[chain][k]
                if wanted <= names and (k == 0 or (chain, k - 1) in parent[0 if how == ">" else 1]):
                    here.append((chain, k))
                    if k == len(self.chains[chain]) - 1:
                        every = [n for _, part in self.chains[chain] for n in part]
                        weight = [sum(n[0] == "#" for n in every), sum(n[0] == "." for n in every), len(every)]
                        for kind, value, important in self.declared[chain]:
                            told[kind] = max(told.get(kind, ([],)), ([important, *weight, chain], value))
        at = frozenset(here)
        return {kind: value for kind, (_, value) in told.items()}, (at, parent[1] | at if at - parent[1] else parent[1])


def _shown_parts(tag: str, attrs: dict[str, str | None], children: list) -> list:
    """The children that an element shows: a closed one only its summary, a list box only what is chosen."""
    if tag == "details" and "open" not in attrs:
        return [c for c in children if not isinstance(c, str) and c[0] == "summary"][:1]
    if tag == "select" and "multiple" not in attrs:
        inner = [c for c in children if not isinstance(c, str)]
        options = [o for c in inner for o in (c[2] if c[0] == "optgroup" else [c]) if not isinstance(o, str) and o[0] == "option"]
        return ([o for o in options if "selected" in o[1]][-1:] or [o for o in options if "disabled" not in o[1]][:1])
    return children


class Flow:
    """Lines of text, with white space collapsed as it is on a page."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent, self.marker = 0, ""
        self.blank = self.space = False

    def text(self, data: str, as_is: bool = False) -> None:
        if as_is:
            for k, line in enumerate(data.split("\n")):
                if k:
                    self.end_line(keep=True)
                self.parts.append(line)
            return
        words = _SPACE.sub(" ", data)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if not words:
            return
        if self.space and self.parts:
            self.parts.append(" ")
        self.space = words[-1] == " "
        self.parts.append(words[:-1] if self.space else words)

    def end_line(self, apart: bool = False, keep: bool = False) -> None:
        """End the line if there is one; ``apart`` asks for a blank line before the next, ``keep`` keeps an empty one."""
        line = "".join(self.parts).rstrip()
        self.parts, self.space = [], False
        if line or keep:
            self.add_line(line)
        self.blank |= apart

    def add_line(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        lead = " " * self.indent
        if self.marker:
            lead, self.marker = lead[:max(0, self.indent - len(self.marker))] + self.marker, ""
        self.lines.append((lead + line).rstrip())


def _span(attrs: dict[str, str | None], name: str, most: int) -> int:
    value = (attrs.get(name) or "").strip()
    return min(max(int(value), 1), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows as lines: cells of one column start at one place, two spaces apart at least.

    A cell is its lines and the columns and rows that it spans.
    """
    placed, hanging = [], []  # cells as [column, end, lines, last in its row]; columns taken from above, and for how many rows
    for row in rows:
        cells, column = [], 0
        for lines, width, height in row:
            while over := next((end for start, end, left in hanging if start <= column < end), 0):
                column = over
            cells.append([column, column + width, lines, False])
            column += width
        if cells:
            cells[-1][3] = True
        hanging = [(start, end, left - 1) for start, end, left in hanging if left > 1] + [
            (start, end, height - 1) for (start, end, *_), (_, _, height) in zip(cells, row) if height > 1]
        placed.append(cells)
    needs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for cell in (cell for cells in placed for cell in cells if not cell[3]):
        cell[2] = [part for line in cell[2] for part in (wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False) or [""])] \
            if any(len(line) > WIDEST_CELL for line in cell[2]) else cell[2]
        needs[cell[1]].append((cell[0], max(map(len, cell[2]), default=0)))
    starts: dict[int, int] = {}
    reached = 0
    for column in sorted({cell[0] for cells in placed for cell in cells} | needs.keys()):
        reached = max([reached, *(starts[start] + size + 2 for start, size in needs[column])])
        starts[column] = reached
    out = []
    for cells in placed:
        for parts in zip_longest(*(lines for _, _, lines, _ in cells), fillvalue=""):
            line = ""
            for (column, *_), part in zip(cells, parts):
                line = line.ljust(starts[column]) + part if part else line
            if line:
                out.append(line)
    return out


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty one."""
    tree = Tree()
    tree.read(html or "")
    styles = Styles(tree.styles)
    flows, tables, lists, plain = [Flow()], [], [], 0
    # an explicit stack, since pages may nest without end; with each node whether text shows there, and its matched rules
    todo = [(tree.root, False, True, (frozenset(), frozenset()))]
    while todo:
        node, done, shown, above = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if shown:
                flow.text(node, plain > 0)
            continue
        tag, attrs, children = node
        in_table = tag in ("td", "th") and bool(tables)
        if not done:
            names = {tag, "#" + (attrs.get("id") or "").lower(), *("." + c for c in (attrs.get("class") or "").lower().split())}
            told, above = styles.of(names, above)
            own = {kind.lower(): value.lower() for kind, value, _ in _DECLARED.findall(attrs.get("style") or "")}
            told = {"display": "none"} | told if "hidden" in attrs else told
            told = told | own
            if tag in UNSEEN or told.get("display") == "none" or tag == "dialog" and "open" not in attrs:
                continue
            shown = told.get("visibility", "inherit") == "visible" or shown and told.get("visibility") not in ("hidden", "collapse")
            if tag == "br":
                flow.end_line(keep=True)
                continue
            if tag == "img":
                flow.text(attrs.get("alt") or "" if shown else "")
                continue
            if in_table:
                flows.append(Flow())
            elif tag in BLOCKS:
                flow.end_line(apart=tag in APART and not (tag in ("ul", "ol") and lists))
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("ul", "ol", "menu"):
                start = attrs.get("start") or ""
                lists.append(int(start) if tag == "ol" and re.fullmatch(r"\d{1,9}", start) else 1 if tag == "ol" else None)
            elif tag == "li":
                number = lists[-1] if lists else None
                flow.marker = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1] += 1
                flow.indent += 3 if number is not None else 2
                node = [tag, {"step": 3 if number is not None else 2}, children]
            elif tag == "pre":
                plain += 1
            todo.append((node, True, shown, above))
            todo.extend((child, False, shown, above) for child in reversed(_shown_parts(tag, attrs, children)))
            continue
        if in_table:
            flow.end_line()
            flows.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((flow.lines, _span(attrs, "colspan", 1000), _span(attrs, "rowspan", 65534)))
            continue
        if tag in BLOCKS:
            flow.end_line(apart=tag in APART and not (tag in ("ul", "ol") and len(lists) > 1))
        if tag == "table":
            for line in _aligned(tables.pop()):
                flow.add_line(line)
            flow.blank = True
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            flow.indent, flow.marker = flow.indent - attrs["step"], ""
        elif tag == "pre":
            plain -= 1
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def add_visible_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the visible text of each page."""
    bound_batches(pages.sparkSession)
    rendered = F.pandas_udf(lambda pages: pd.Series([visible_text(p) for p in pages], dtype=object), "string")
    return pages.withColumn(out, rendered(F.col(html_col)))
