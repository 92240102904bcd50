"""Reading HTML tables and titles out of one page.

This is the per-row helper behind the page parsing job: Spark hands it one page
at a time inside an Arrow batch, and it returns the page's last ``<title>`` and
every visible ``<table>`` in document order.  It uses only the standard
library's tolerant ``html.parser`` tokenizer and adds the table model on top:

* omitted ``</td>``, ``</th>`` and ``</tr>`` close implicitly;
* nested tables get their own entry, numbered in the order their start tag appears;
* text inside comments, ``<script>`` and ``<style>`` is never seen;
* elements with an inline ``display:none`` hide themselves and their subtree;
* the header is the ``<thead>`` rows, else the leading rows made only of ``<th>``;
* ``colspan``/``rowspan`` repeat a cell's text in every position they cover, a
  ``rowspan`` up to the last row of its ``<thead>``, ``<tbody>`` or ``<tfoot>``,
  and short rows are padded with ``None`` to the widest row of the table;
* a text node is all text up to the next tag or comment;
* cell text is all visible text inside the cell with ``<br>`` as a space and each
  run of white space collapsed to one space, trimmed.

Most of a table is tidy rows, whose cells hold text and inline elements. Regular expressions read such a row at once, and neighbouring ones
without spans together, which takes a small part of the time; every other piece of the page goes through the tokenizer tag by tag.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

# Characters treated as white space when cleaning text: ASCII space and controls
# tab to carriage return, next line, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITESPACE_CLASS = "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
_WS_RUN = re.compile(WHITESPACE_CLASS + "+")

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Elements that never have content or an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A table with more cells than this is an error, so that one malformed colspan
# fails with a message instead of taking a task's memory. No cell is ever cut.
MAX_CELLS = 20_000_000


class TableTooLarge(ValueError):
    """A table's spans ask for more cells than can be built."""

_SECTIONS = {"thead": "head", "tbody": "body", "tfoot": "foot"}

_BEFORE_ROWS = frozenset(["table", *_SECTIONS])

# What a start tag inside a table closes when its end tag was left out.
_CLOSED_BY = {
    **{section: ("tr", "td", "th", *_SECTIONS) for section in _SECTIONS},
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# A tidy row, after which another row, the table's end or nothing open follows.
# No attribute in it can hide an element, and inline elements matter to a cell
# only as the ends of text nodes.
_ATTRS = r"""(?:[ \n]++(?:(?!style=)[a-z-]++="[^"<>]*+"|style="(?![^"]*(?i:display))[^"<>&]*+"))*+[ ]?"""
_INLINE = "(?:abbr|a|bdi|big|br|b|cite|code|em|font|img|i|small|span|strong|sub|sup|s|u)"
_INLINE_TAG = f"<(?:/{_INLINE}|{_INLINE}{_ATTRS}/?)>"
_CELL = rf"<t(?P<kind>[dh])(?P<attrs>{_ATTRS})>(?P<text>(?:[^<]++|{_INLINE_TAG})*+)(?:</t(?P=kind)>[ \t\n\r]*+|(?=<t[dhr][ >]|</t|\Z))"
_TIDY_CELL = re.compile(_CELL)
_TIDY_ROW = re.compile(
    rf"[ \t\n\r]*+<tr{_ATTRS}>[ \t\n\r]*+(?P<cells>(?:{_CELL})*+)(?:</tr>|(?=<tr[ >]|</t(?:able|head|body|foot)>))"
)
# Neighbouring tidy rows without spans.
_PLAIN_ATTRS = _ATTRS.replace("(?!style=)", "(?!style=|colspan=|rowspan=)")
_PLAIN_CELL = rf"<t([dh]){_PLAIN_ATTRS}>(?:[^<]++|{_INLINE_TAG})*+(?:</t\1>[ \t\n\r]*+|(?=<t[dhr][ >]|</t))"
_PLAIN_ROWS = re.compile(rf"(?:[ \t\n\r]*+<tr{_ATTRS}>[ \t\n\r]*+(?:{_PLAIN_CELL})*+(?:</tr>|(?=<tr[ >])))++")
# The start of a row, or a cell: its kind, what it holds, its first text, and whatever text follows after an inline tag.
_SPACE_OR_TAG = "(?:[ \t\n\r]|</?(?!/?t)[^>]*+>)*+"
_ROW_OR_CELL = re.compile(f"<t([dhr])[^>]*+>({_SPACE_OR_TAG}([^<]*+){_SPACE_OR_TAG}([^<]*+)(?:</?(?!/?t)[^>]*+>[^<]*+)*+)")
# Frequent tags as most pages write them, after which the tokenizer goes on as before.
_FREQUENT = "(table|thead|tbody|tfoot|tr|td|th|p|h[1-6]|div|span|a|b|i|ul|ol|li|img|br|body|head|html|meta|link)"
_FREQUENT_START = re.compile(f"""<{_FREQUENT}((?: [a-z-]+="[^"<>&]*")*+)>""")
_FREQUENT_END = re.compile(f"</{_FREQUENT}>")
_ATTR = re.compile(' ([a-z-]+)="([^"]*)"')
_SPANS = re.compile(r'[ \n](colspan|rowspan)="([^"]*)"|"[^"]*"')
_TAG = re.compile("<[^>]*>")
_LINE_BREAK = re.compile("</?br[^>]*>")


def clean_text(text: str) -> str:
    """Collapse each run of white space to one space and trim both ends."""
    # space is the only white space that counts as printable
    if text.isprintable() and "  " not in text:
        return text.strip(" ")
    return _WS_RUN.sub(" ", text).strip(" ")


def _span(value: str | None) -> int:
    if not value:
        return 1
    digits = re.match(r"\s*(\d+)", value)
    if not digits:
        return 1
    return max(1, int(digits.group(1)))


class _Cell:
    __slots__ = ("parts", "colspan", "rowspan", "is_header", "depth")

    def __init__(self, is_header: bool, colspan: int, rowspan: int, depth: int, *parts: str):
        self.parts = list(parts)
        self.is_header = is_header
        self.colspan = colspan
        self.rowspan = rowspan
        self.depth = depth


class _HeaderRow(tuple):
    """The texts of a row that has only header cells."""

    __slots__ = ()


class _Table:
    __slots__ = ("idx", "depth", "section", "group", "rows", "row", "row_depth", "cell", "texts")

    def __init__(self, idx: int, depth: int):
        self.idx = idx
        self.depth = depth
        self.section = "body"
        self.group = 0  # counts the row groups; no rowspan reaches into the next one
        # (section, group, [cells]) in document order; of a tidy row, the cells' texts as a tuple
        self.rows: list[tuple[str, int, list[_Cell] | tuple[str, ...]]] = []
        self.row: list[_Cell] | None = None
        self.row_depth = 0
        self.cell: _Cell | None = None
        self.texts: list[str] = []


def _expand(rows: list[list[_Cell] | tuple[str, ...]]) -> list[list[str | None]]:
    """Lay cells on a grid, repeating spanned text, and return the rows as text."""
    if all(isinstance(cells, tuple) for cells in rows) and sum(map(len, rows)) <= MAX_CELLS:
        return list(map(list, rows))
    grid: list[dict[int, str] | tuple[str, ...]] = []
    pending: dict[int, tuple[str, int]] = {}  # column -> (text, rows still to fill)
    n_cells = 0
    for cells in rows:
        if isinstance(cells, tuple):
            if not pending:
                n_cells += len(cells)
                if n_cells > MAX_CELLS:
                    raise TableTooLarge(f"a table of more than {MAX_CELLS} cells")
                grid.append(cells)
                continue
            cells = [_Cell(False, 1, 1, 0, text) for text in cells]
        line: dict[int, str] = {}
        for col, (text, left) in list(pending.items()):
            line[col] = text
            if left <= 1:
                del pending[col]
            else:
                pending[col] = (text, left - 1)
        col = 0
        for cell in cells:
            while col in line:
                col += 1
            n_cells += cell.colspan
            if n_cells > MAX_CELLS:
                raise TableTooLarge(f"a table of more than {MAX_CELLS} cells")
            text = clean_text("".join(cell.parts))
            for k in range(cell.colspan):
                line[col + k] = text
                if cell.rowspan > 1:
                    pending[col + k] = (text, cell.rowspan - 1)
            col += cell.colspan
        n_cells += len(pending)
        grid.append(line)
    # rows spanned past the last row of the section are dropped, as browsers do
    out = []
    for line in grid:
        if isinstance(line, tuple):
            out.append(list(line))
            continue
        width = max(line) + 1 if line else 0
        out.append([line.get(i) for i in range(width)])
    return out


def _expand_groups(rows: list[tuple[int, list[_Cell] | tuple[str, ...]]]) -> list[list[str | None]]:
    """Lay out each row group on a grid of its own, one below the other."""
    return [line for _, group in groupby(rows, key=itemgetter(0)) for line in _expand([cells for _, cells in group])]


def _tidy_cells(row: str, texts: list[str]) -> list[_Cell] | tuple[str, ...]:
    """The cells of a tidy row, only as texts if all are plain; the row's text nodes are added to ``texts``."""
    plain = "<th" not in row and "span=" not in row
    cells = []
    for kind, attrs, text in _TIDY_CELL.findall(row.replace("&nbsp;", " ")):
        if text.isalnum():
            texts.append(text)
        elif "<" in text or "&" in text:
            # references end with their text node
            found = [clean_text(unescape(node)) for node in _TAG.split(text) if node and node != " "]
            texts += filter(None, found)
            if len(found) == 1:
                text = found[0]
            else:
                text = clean_text("".join(map(unescape, _TAG.split(_LINE_BREAK.sub(" ", text)))))
        elif text := clean_text(text):
            texts.append(text)
        if plain:
            cells.append(text)
        else:
            spans = dict(_SPANS.findall(attrs)) if "span=" in attrs else {}
            colspan, rowspan = (_span(unescape(spans.get(name, ""))) for name in ("colspan", "rowspan"))
            cells.append(_Cell(kind == "h", colspan, rowspan, 0, text))
    return tuple(cells) if plain else cells


def _plain_rows(rows: str, texts: list[str]) -> list[tuple[str, ...]]:
    """The cells' texts of neighbouring rows without spans; their text nodes are added to ``texts``."""
    found: list[tuple[str, list[str]]] = []
    for kind, whole, text, more in _ROW_OR_CELL.findall(rows.replace("&nbsp;", " ")):
        if kind == "r":
            cells: list[str] = []
            kinds: list[str] = []
            found.append((kinds, cells))
            continue
        if more or "&" in text:
            # references end with their text node
            texts += filter(None, [clean_text(unescape(node)) for node in _TAG.split(whole)])
            text = clean_text("".join(map(unescape, _TAG.split(_LINE_BREAK.sub(" ", whole)))))
        elif text and (text := clean_text(text)):
            texts.append(text)
        kinds.append(kind)
        cells.append(text)
    return [_HeaderRow(cells) if kinds and "d" not in kinds else tuple(cells) for kinds, cells in found]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []  # (tag, hides its subtree)
        self.hidden = 0
        self.tables: list[_Table] = []
        self.done: list[dict] = []
        self.n_tables = 0
        self.in_title = False
        self.title_parts: list[str] = []
        self.title: str | None = None
        self.data: list[str] = []  # text since the last tag or comment

    # -- element stack -------------------------------------------------
    def _push(self, tag: str, hides: bool) -> None:
        self.stack.append((tag, hides))
        if hides:
            self.hidden += 1

    def _pop_to(self, depth: int) -> None:
        """Close every element at or above stack position ``depth``."""
        while len(self.stack) > depth:
            tag, hides = self.stack.pop()
            if hides:
                self.hidden -= 1
            if tag == "table" and self.tables and self.tables[-1].depth == len(self.stack):
                self._finish_table()
            elif tag in ("td", "th") and self.tables:
                t = self.tables[-1]
                if t.cell is not None and t.cell.depth == len(self.stack):
                    t.cell = None
            elif tag == "tr" and self.tables:
                t = self.tables[-1]
                if t.row is not None and t.row_depth == len(self.stack):
                    self._close_row(t)
            elif tag == "title":
                self._close_title()

    def _find(self, tag: str, floor: int = 0) -> int:
        for i in range(len(self.stack) - 1, floor - 1, -1):
            if self.stack[i][0] == tag:
                return i
        return -1

    # -- table model ----------------------------------------------------
    def _close_row(self, t: _Table) -> None:
        if t.row is not None:
            t.rows.append((t.section, t.group, t.row))
        t.row = None
        t.cell = None

    def _finish_table(self) -> None:
        t = self.tables.pop()
        self._close_row(t)
        section = {name: [(group, cells) for sec, group, cells in t.rows if sec == name] for name in ("head", "body", "foot")}
        header_rows = _expand_groups(section["head"])
        body_rows = _expand_groups(section["body"])
        if not header_rows:
            # the leading rows of header cells; what they span stays in the rows below
            n = 0
            for _, cells in section["body"]:
                if isinstance(cells, tuple):
                    if not isinstance(cells, _HeaderRow):
                        break
                elif not cells or not all(c.is_header for c in cells):
                    break
                n += 1
            header_rows, body_rows = body_rows[:n], body_rows[n:]
        body_rows += _expand_groups(section["foot"])
        width = max((len(r) for r in body_rows), default=0)
        width = max([width] + [len(r) for r in header_rows])
        if width * len(body_rows) > MAX_CELLS:
            raise TableTooLarge(f"a table of {len(body_rows)} rows and {width} columns")
        body_rows = [r + [None] * (width - len(r)) for r in body_rows]
        self.done.append(
            {
                "table_idx": t.idx,
                "header": header_rows[-1] if header_rows else [],
                "header_depth": len(header_rows),
                "rows": body_rows,
                "texts": t.texts,
            }
        )

    def _table_ctx(self) -> _Table | None:
        return self.tables[-1] if self.tables else None

    def _close_title(self) -> None:
        if self.in_title:
            self.title = "".join(self.title_parts)
            self.in_title = False

    # -- tidy rows --------------------------------------------------------
    def _skip_tidy_rows(self, at: int) -> int:
        """Take in the tidy rows that begin at ``at``, if a row can begin there; return where they end."""
        if self.hidden or self.in_title or self.cdata_elem or not self.tables:
            return at
        t = self.tables[-1]
        above = len(self.stack) - 1 - t.depth
        if above > 1 or (above == 1 and self.stack[-1][0] not in _SECTIONS):
            return at
        ends = ("</table>", f"</{self.stack[-1][0]}>", "<tr")
        while True:
            if plain := _PLAIN_ROWS.match(self.rawdata, at):
                at = plain.end()
                texts: list[str] = []
                t.rows += [(t.section, t.group, cells) for cells in _plain_rows(plain[0], texts)]
                for open_table in self.tables:
                    open_table.texts += texts
            row = _TIDY_ROW.match(self.rawdata, at)
            if not row:
                break
            # an end tag of a section that is not open leaves the row open
            if not row[0].endswith("</tr>") and not self.rawdata.startswith(ends, row.end()):
                break
            at = row.end()
            texts = []
            t.rows.append((t.section, t.group, _tidy_cells(row["cells"], texts)))
            for open_table in self.tables:
                open_table.texts += texts
        return at

    def parse_starttag(self, i: int) -> int:
        if tag := _FREQUENT_START.match(self.rawdata, i):
            self.lasttag, end = tag[1], tag.end()
            self.handle_starttag(tag[1], _ATTR.findall(tag[2]))
        else:
            end = super().parse_starttag(i)
        return self._skip_tidy_rows(end) if end > 0 and self.lasttag in _BEFORE_ROWS else end

    def parse_endtag(self, i: int) -> int:
        tag = _FREQUENT_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if tag:
            end = tag.end()
            self.handle_endtag(tag[1])
        else:
            end = super().parse_endtag(i)
        return self._skip_tidy_rows(end) if end > 0 and self.rawdata.startswith("</tr", i) else end

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the tokenizer would count here, are not needed."""
        return j

    # -- tokenizer callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._flush_text()
        attrs = dict(attrs)
        hides = bool(_HIDDEN.search(attrs.get("style") or ""))
        visible = self.hidden == 0 and not hides
        t = self._table_ctx()

        if tag == "title":
            self._close_title()
            self.in_title = True
            self.title_parts = []
            self._push(tag, hides)
            return
        if tag in _VOID:
            if tag == "br" and t is not None and t.cell is not None and self.hidden == 0:
                t.cell.parts.append(" ")
            return
        if tag == "p":
            top = self._find("p")
            if top >= 0 and all(s[0] not in ("table", "td", "th", "div") for s in self.stack[top:]):
                self._pop_to(top)
        if tag == "table":
            # a table cannot open directly in a row: it belongs in a cell
            if visible:
                self._push(tag, hides)
                self.tables.append(_Table(self.n_tables, len(self.stack) - 1))
                self.n_tables += 1
            else:
                self._push(tag, hides)
            return
        table_depth = self._find("table") if tag in _CLOSED_BY else -1
        if table_depth < 0:
            self._push(tag, hides)
            return
        # close first: the open row or cell may be what hides this place
        self._close_open(table_depth, _CLOSED_BY[tag])
        if self.hidden or hides:
            self._push(tag, hides)
            return
        t = self.tables[-1]
        if tag in _SECTIONS:
            t.section = _SECTIONS[tag]
            t.group += 1
            self._push(tag, hides)
        elif tag == "tr":
            self._push(tag, hides)
            t.row = []
            t.row_depth = len(self.stack) - 1
        else:
            if t.row is None:
                t.row = []
                t.row_depth = len(self.stack)
                self._push("tr", False)
            self._push(tag, hides)
            cell = _Cell(tag == "th", _span(attrs.get("colspan")), _span(attrs.get("rowspan")), len(self.stack) - 1)
            t.row.append(cell)
            t.cell = cell

    def _close_open(self, table_depth: int, tags) -> None:
        """Implicitly close open rows, cells or sections of the table at stack
        position ``table_depth``: the outermost open one closes, and everything
        opened inside it with it."""
        for i in range(table_depth + 1, len(self.stack)):
            if self.stack[i][0] in tags:
                self._pop_to(i)
                return

    def handle_endtag(self, tag):
        self._flush_text()
        if tag in _VOID:
            if tag == "br":
                t = self._table_ctx()
                if t is not None and t.cell is not None and self.hidden == 0:
                    t.cell.parts.append(" ")
            return
        # end tags inside a table, hidden or not, cannot close elements outside it
        table_depth = self._find("table")
        floor = 0 if tag == "table" else table_depth + 1
        i = self._find(tag, floor)
        if i >= 0:
            self._pop_to(i)
        if tag in _SECTIONS and self.tables and self.tables[-1].depth == table_depth:
            self.tables[-1].section = "body"
            self.tables[-1].group += 1

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_comment(self, data):
        self._flush_text()

    def handle_data(self, data):
        self.data.append(data)

    def _flush_text(self) -> None:
        """Take in the text node that ends here; the tokenizer may have cut it into parts."""
        if not self.data:
            return
        data = "".join(self.data)
        self.data = []
        if self.stack and self.stack[-1][0] in ("script", "style"):
            return
        if self.in_title:
            self.title_parts.append(data)
        if self.hidden or not self.tables:
            return
        t = self.tables[-1]
        if t.cell is not None:
            t.cell.parts.append(data)
        text = clean_text(data)
        if text:
            for open_table in self.tables:
                open_table.texts.append(text)

    def finish(self):
        self.close()
        self._flush_text()
        self._pop_to(0)
        while self.tables:
            self._finish_table()
        self._close_title()
        self.done.sort(key=lambda d: d["table_idx"])


def parse_page(html: str | None) -> tuple[str | None, list[dict]]:
    """Return ``(title, tables)`` for one page.

    ``title`` is the raw text of the last ``<title>`` element with entities
    decoded, or ``None``.  ``tables`` lists dicts with ``table_idx``, ``header``,
    ``header_depth``, ``rows`` and ``texts``.
    """
    if html is None:
        return None, []
    parser = _PageParser()
    parser.feed(html)
    parser.finish()
    return parser.title, parser.done
