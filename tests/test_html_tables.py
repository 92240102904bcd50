"""The single-page table parser: tolerant HTML, spans, hidden parts, titles."""

import re

import pytest

from tablewright.functions import html_tables
from tablewright.functions.html_tables import TableTooLarge, clean_text, parse_page


def test_title_is_last_title_with_entities_decoded():
    title, tables = parse_page("<title>First</title><p>x</p><title>Copa &amp; Mundial 2010</title>")
    assert title == "Copa & Mundial 2010"
    assert tables == []
    # the title text is kept as written, white space included
    assert parse_page("<title>A\n B</title>")[0] == "A\n B"


def test_missing_and_empty_pages():
    assert parse_page(None) == (None, [])
    title, tables = parse_page("")
    assert title is None and tables == []


def test_header_from_th_rows_and_implicit_closing():
    html = """<table>
      <tr><th>Team<th>Pts
      <tr><td>Brasil<td>9
      <tr><td> Costa  Rica <td>3
    </table>"""
    _, tables = parse_page(html)
    assert len(tables) == 1
    t = tables[0]
    assert t["table_idx"] == 0
    assert t["header"] == ["Team", "Pts"]
    assert t["rows"] == [["Brasil", "9"], ["Costa Rica", "3"]]


def test_colspan_rowspan_repeat_text_and_short_rows_are_padded():
    html = """<table>
      <thead><tr><th colspan="2">A</th><th>B</th></tr></thead>
      <tr><td rowspan="2">x</td><td>1</td><td>2</td></tr>
      <tr><td>3</td></tr>
    </table>"""
    _, (t,) = parse_page(html)
    assert t["header"] == ["A", "A", "B"]
    assert t["rows"] == [["x", "1", "2"], ["x", "3", None]]


def test_nested_tables_numbered_by_start_tag_and_hidden_content_skipped():
    html = """<table><tr><td>outer
        <table><tr><td>inner</td></tr></table>
      </td></tr></table>
      <table style="display: none"><tr><td>hidden</td></tr></table>
      <script>document.write('<table><tr><td>no</td></tr></table>')</script>
      <!-- <table><tr><td>comment</td></tr></table> -->
      <table><tr><td>last<span style="DISPLAY:none">secret</span></td></tr></table>"""
    _, tables = parse_page(html)
    texts = [t["rows"] for t in tables]
    assert [t["table_idx"] for t in tables] == [0, 1, 2]
    assert texts[1] == [["inner"]]
    assert texts[2] == [["last"]]
    assert all("hidden" not in str(t) and "comment" not in str(t) and "no" != str(t) for t in texts)


def test_br_is_space_and_whitespace_collapses():
    _, (t,) = parse_page("<table><tr><td>Goal<br>Diff</td><td>\t a \n\n b </td></tr></table>")
    assert t["rows"] == [["Goal Diff", "a b"]]
    assert clean_text(" x　 y\n") == "x y"


def _rows(html):
    _, (t,) = parse_page(html)
    return t["header"], t["rows"]


def test_hidden_row_and_cell_without_end_tags_hide_only_themselves():
    html = """<table><tr><td>a<tr style="display:none"><td>hidden<td>too
      <tr><td>b<td style="display:none">x<td>c<tr><td>d</table>"""
    assert _rows(html) == ([], [["a", None], ["b", "c"], ["d", None]])


def test_rows_of_a_hidden_inner_table_leave_the_outer_row_open():
    html = """<table><tr><td>a<table style="display:none"><tr><td>x<tr><td>y</table><td>b</table>"""
    assert _rows(html) == ([], [["a", "b"]])


def test_long_rowspan_reaches_the_last_row():
    html = "<table><tr><td rowspan=1500>s<td>0" + "".join(f"<tr><td>{i}" for i in range(1, 1500)) + "</table>"
    assert _rows(html) == ([], [["s", str(i)] for i in range(1500)])


def test_rowspan_ends_with_its_row_group():
    html = "<table><tbody><tr><td rowspan=9>s<td>1<tr><td>2<tbody><tr><td>u<td>3</table>"
    assert _rows(html) == ([], [["s", "1"], ["s", "2"], ["u", "3"]])


def test_header_cell_spans_into_the_first_body_row():
    assert _rows("<table><tr><th rowspan=2>T<th>P<tr><td>1<tr><td>u<td>2</table>") == (["T", "P"], [["T", "1"], ["u", "2"]])


def test_a_text_node_ends_only_at_a_tag_or_comment():
    _, (t,) = parse_page("<table><tr><td>a < b &amp; c<!-- note -->d<b>e</b></table>")
    assert t["texts"] == ["a < b & c", "d", "e"]
    assert t["rows"] == [["a < b & cde"]]


def test_a_table_too_large_to_build_is_an_error():
    with pytest.raises(TableTooLarge):
        parse_page("<table><tr><td colspan=99999999999>s</table>")


TIDY = """<table class="wikitable"><tbody><tr><th>Team</th><th><abbr title="x">Pts</abbr></th></tr>
<tr><td style="text-align:left"><img src="/f.png" width="23">&nbsp;<a href="/b" title="B">Costa  Rica</a><sup>[a]</sup></td><td><b>9</b></td></tr>
<tr><td rowspan="2">A &amp;<br>B<td>1
<tr><td>&am<b>p;</b></td></tr>
<tr><td colspan="2">end</td></tr></tbody></table>"""


def test_tidy_rows_read_like_any_other():
    # tag names in capitals are read tag by tag
    capitals = re.sub(r"</?t[rdh]", lambda tag: tag[0].upper(), TIDY)
    assert parse_page(TIDY) == parse_page(capitals)
    assert _rows(TIDY) == (["Team", "Pts"], [["Costa Rica[a]", "9"], ["A & B", "1"], ["A & B", "&amp;"], ["end", "end"]])


def test_tidy_rows_are_read_at_once(monkeypatch):
    tags = []
    start = html_tables._PageParser.handle_starttag
    monkeypatch.setattr(html_tables._PageParser, "handle_starttag", lambda page, tag, attrs: (tags.append(tag), start(page, tag, attrs)))
    _, rows = _rows("<table><tbody>" + "<tr><td>a</td><td><b>1</b></td></tr>\n" * 1000 + "</tbody></table>")
    assert rows == [["a", "1"]] * 1000
    assert tags == ["table", "tbody"]


def test_neighbouring_rows_without_spans_are_read_together(monkeypatch):
    runs = []
    read = html_tables._plain_rows
    monkeypatch.setattr(html_tables, "_plain_rows", lambda rows, texts: (runs.append(rows), read(rows, texts))[1])
    head = "<tr><th>Team</th><th>Pts</th></tr>"
    table = f"<table>{head}" + "<tr><th>a &amp; b</th><td>1<br>2 </td></tr>\n<tr><td><b> c</b>\t d<td>&nbsp;<tr></tr>" * 500 + "</table>"
    header, rows = _rows(table)
    assert header == ["Team", "Pts"]
    assert rows == [["a & b", "1 2"], ["c d", ""], [None, None]] * 500
    assert len(runs) == 1
