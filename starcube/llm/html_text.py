"""The visible text of HTML pages, laid out roughly as a browser would.

A tree builder reads the tags in order, supplies the end tags that HTML lets
authors omit, and renders each element as it closes: blocks start new lines,
paragraphs stand apart, list items get their marks, and table cells line up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.batches import portions

BATCH_BYTES = 4_000_000
WIDEST_COLUMN = 60
#: Elements nested deeper than this stand beside their parents, as in browsers.
DEEPEST_ELEMENT = 512
#: List items are indented by at most this many columns.
WIDEST_INDENT = 80
#: After this many tags with an unclosed quote, quotes no longer hide a tag's end.
UNCLOSED_QUOTES = 100

_MARKUP = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-z][^\s/>]*)[^>]*>"
_TAG = re.compile(_MARKUP + r"""|<([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<([a-z][^\s/>]*)([^>]*)>""", re.S | re.I)
_PLAIN_TAG = re.compile(_MARKUP + r"|<([a-z][^\s/>]*)([^>]*)>()()", re.S | re.I)
_UNSEEN_STYLE = re.compile(r"""\bstyle\s*=\s*["']?[^"'>]*(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)""", re.I)
_OPEN = re.compile(r"""(?:^|\s)open(?:[\s=/]|$)""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("audio canvas datalist head iframe noembed noframes noscript object script style svg template title video".split())
RAW = set("iframe noembed noframes noscript script style textarea title".split())
PARAGRAPHS = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = PARAGRAPHS | set("address article aside body caption dd details dialog div dt fieldset figcaption footer form header hr html legend li main menu nav option section summary".split())
#: What an opening tag ends, and the elements that it can't reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    **{part: ({"caption", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}

# Layout marks inside unfinished text: a new line, a gap between paragraphs, a space and a line break that stay,
# and the column where further lines start, moved to the right and back.
_LINE, _GAP, _SPACE, _BREAK, _RIGHT, _LEFT = "\x01", "\x02", "\x03", "\x04", "\x05", "\x06"
_MARKS = re.compile("[\x01-\x06]")
_INDENTS = re.compile("([\n\x04]+|\x05+|\x06+)")
_AROUND = re.compile("[ \n\x01\x02]*[\x01\x02][ \n\x01\x02]*")


class Element:
    """An open element: its tag, what it has rendered so far, and its rows or item number."""

    def __init__(self, tag: str, unseen: bool, closed: bool = False, number: int | None = None):
        self.tag, self.unseen, self.closed, self.number = tag, unseen, closed, number
        self.parts: list[str] = []
        self.rows: list[list[str]] = []


def settled(parts: list[str]) -> str:
    """Put parts together and replace the layout marks at their borders by line breaks."""
    text = re.sub(" *\n *", "\n", re.sub(" +", " ", "".join(parts)))
    return indented(_AROUND.sub(lambda m: "\n\n" if _GAP in m[0] else "\n", text).strip(" \n"))


def indented(text: str) -> str:
    """Start every line at the column that the marks before it set."""
    if _RIGHT not in text:
        return text
    out, column = [], 0
    for piece in _INDENTS.split(text):
        if piece[:1] == _RIGHT:
            column += len(piece)
        elif piece[:1] == _LEFT:
            column -= len(piece)
        else:
            out.append(piece)
            if piece[:1] in ("\n", _BREAK):
                out.append(_SPACE * min(column, WIDEST_INDENT))
    return "".join(out)


def trimmed(parts: list[str]) -> list[str]:
    """``parts`` without white space and layout marks at both ends."""
    edge, first, last = f" \n{_LINE}{_GAP}", 0, len(parts)
    while first < last and not parts[first].strip(edge):
        first += 1
    while first < last and not parts[last - 1].strip(edge):
        last -= 1
    kept = parts[first:last]
    if kept:
        kept[0] = kept[0].lstrip(edge)
        kept[-1] = kept[-1].rstrip(edge)
    return kept


def aligned(rows: list[list[str]]) -> str:
    """Table rows as lines whose cells start at equal columns; a very wide cell only moves its own line."""
    wide = [0] * max(map(len, rows), default=0)
    split = [[cell.replace(_BREAK, "\n").split("\n") for cell in row] for row in rows]
    for row in split:
        for i, cell in enumerate(row):
            wide[i] = max(wide[i], *(min(len(line), WIDEST_COLUMN) for line in cell))
    lines = []
    for row in split:
        for k in range(max(map(len, row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(wide[i]) for i, cell in enumerate(row)]
            lines.append("  ".join(cells).rstrip(" " + _SPACE).replace(" ", _SPACE))
    return _BREAK.join(lines)


def close(stack: list[Element]) -> None:
    """End the innermost element and hand what it shows to the one around it."""
    it = stack.pop()
    around = stack[-1]
    if it.unseen or (around.closed and it.tag != "summary"):
        return
    if it.tag in ("td", "th"):
        row = next((e for e in reversed(stack) if e.tag in ("tr", "table")), None)
        if row:
            row.rows = row.rows or [[]]
            row.rows[-1].append(settled(it.parts))
            return
    if it.tag == "tr":
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
        if table:
            table.rows += [*it.rows, []]
            around.parts += it.parts
            return
        it.parts = [_LINE, *it.parts, _LINE, aligned([row for row in it.rows if row]), _LINE]
    if it.tag == "table":
        it.parts += [_LINE, aligned([row for row in it.rows if row])]
    if it.tag == "li":
        mark = "- " if it.number is None else f"{it.number}. "
        it.parts = [mark, _RIGHT * len(mark), *trimmed(it.parts), _LEFT * len(mark)]
    edge = _GAP if it.tag in PARAGRAPHS and not (it.tag in ("ul", "ol") and any(e.tag == "li" for e in stack)) else _LINE if it.tag in BLOCKS else ""
    around.parts += [edge, *it.parts, edge]


def visible_text(page: str) -> str:
    """The text that a reader of the page sees."""
    page = _MARKS.sub("", page)
    stack, at, open_tags = [Element("", False)], 0, Counter()
    muted = 0  # open elements that aren't shown
    last = page.rfind(">") + 1  # no tag ends after this place
    pattern, unclosed = _TAG, 0

    def end(count: int) -> None:
        nonlocal muted
        for _ in range(count):
            open_tags[stack[-1].tag] -= 1
            muted -= stack[-1].unseen
            close(stack)

    def end_to(tags: set[str], border: set[str]) -> None:
        if any(open_tags[t] for t in tags):
            for depth, element in enumerate(reversed(stack), 1):
                if element.tag in tags:
                    return end(depth)
                if element.tag in border:
                    return None
        return None

    def show(text: str) -> None:
        if text and not muted and not stack[-1].closed:
            text = unescape(text) if "&" in text else text
            if open_tags["pre"] or open_tags["textarea"]:
                stack[-1].parts.append(text.replace("\r\n", "\n").replace(" ", _SPACE).replace("\n", _BREAK))
            else:
                stack[-1].parts.append(re.sub("[ \t\n\f\r]+", " ", text))

    while tag := pattern.search(page, at, last):
        show(page[at : tag.start()])
        at = tag.end()
        if page.startswith("<!--", tag.start()) and not tag[0].endswith("-->"):
            at = len(page)
        if tag[4]:
            unclosed += 1
            pattern = _TAG if unclosed < UNCLOSED_QUOTES else _PLAIN_TAG
        name = (tag[2] or tag[4] or "").lower()
        if tag[1]:
            name = tag[1].lower()
            if name == "br":
                stack[-1].parts.append("\n")
            elif open_tags[name]:
                end_to({name}, set() if name in ("table", "body", "html") else {"table"} - {name} if name not in ENDS else {"table"})
            elif name == "p":
                stack[-1].parts.append(_GAP)
        elif name:
            attributes = tag[3] or tag[5] or ""
            if name in ENDS:
                end_to(*ENDS[name])
            elif name in BLOCKS and open_tags["p"]:
                end_to({"p"}, {"table", "td", "th", "li", "button", "object"})
            if open_tags["head"] and (name == "body" or name in BLOCKS):
                end_to({"head"}, set())
            if name in VOID:
                if name in ("br", "hr") and not muted:
                    stack[-1].parts.append("\n" if name == "br" else _LINE)
                continue
            bare = _QUOTED.sub("", attributes)
            unseen = name in UNSEEN or bool(_HIDDEN.search(bare)) or bool(_UNSEEN_STYLE.search(attributes))
            number = None
            if name == "ol":
                first = re.search(r"""\bstart\s*=\s*["']?(\d{1,9})""", attributes, re.I)
                number = int(first[1]) if first else 1
            elif name == "li":
                around = next((e for e in reversed(stack) if e.tag in ("ol", "ul", "menu")), None)
                if around and around.number is not None:
                    number, around.number = around.number, around.number + 1
            if len(stack) > DEEPEST_ELEMENT and not muted:
                end(1)
            stack.append(Element(name, unseen, name == "details" and not _OPEN.search(bare), number))
            open_tags[name] += 1
            muted += unseen
            if name in RAW:
                close_tag = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at, last)
                show(page[at : close_tag.start() if close_tag else len(page)])
                at = close_tag.end() if close_tag else len(page)
                end(1)
    show(page[at:].partition("<!--")[0])
    end(len(stack) - 1)
    text = settled(stack[0].parts).replace(_SPACE, " ").replace(_BREAK, "\n")
    return re.sub("[ \t]+\n", "\n", text).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the HTML replaced by the column ``out``, its visible text.

    A null page gives an empty text. Broken markup is read as browsers do where
    it matters here: missing end tags are supplied, stray ones are skipped, and
    an unfinished tag at the end is text. Time grows with a page's length only,
    however deeply its elements are nested.
    """
    names = [c for c in pages.columns if c not in (html_col, out)]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, html_col, BATCH_BYTES):
            texts = [visible_text(page or "") for page in part.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())], names=[*names, out])

    return pages.mapInArrow(render, pages.select(*names, F.lit("").alias(out)).schema)
