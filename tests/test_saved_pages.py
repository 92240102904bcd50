"""Pages kept as files, with made-up contents that careless reading would change."""

from pathlib import Path

from tablewright.sources.pages import read_saved_pages

CONTENTS = {
    "1.html": "<p>a</p>\r\n<p>b</p>\r\n",
    "2.html": "﻿  <p>ñ</p>\n\n",
    "3.html": "",
    "4.html": "<p>a</p>\r\n<p>b</p>\r\n",
    "007.html": "\x00\x0b",
    "a page 5.html": "named by words",
}


def test_every_file_is_one_unchanged_page(spark, scratch):
    for name, text in CONTENTS.items():
        (Path(scratch) / name).write_bytes(text.encode())
    (Path(scratch) / "notes.txt").write_text("no page")
    found = read_saved_pages(spark, scratch).collect()
    assert sorted((r.snapshot_id or 0, r.html) for r in found) == sorted(
        (int(name[:-5]) if name[:-5].isdigit() else 0, text) for name, text in CONTENTS.items()
    )
    assert len({r.url for r in found}) == len(CONTENTS)
    assert read_saved_pages(spark, scratch).schema.simpleString() == "struct<snapshot_id:bigint,url:string,html:string>"


def test_empty_files_keep_their_address_and_are_not_looked_for_one_by_one(spark, scratch, monkeypatch):
    names = ["1.html", "a +b%20ñ.html", *(f"{i}.html" for i in range(10, 60))]
    for name in names:
        (Path(scratch) / name).write_text("" if name < "2" or name > "a" else "x")
    calls = []
    send = type(spark._jvm._gateway_client).send_command
    monkeypatch.setattr(type(spark._jvm._gateway_client), "send_command", lambda *a, **k: (calls.append(1), send(*a, **k))[1])
    pages = read_saved_pages(spark, scratch)
    few = len(calls)
    for i in range(60, 260):
        (Path(scratch) / f"{i}.html").write_text("x")
    calls.clear()
    read_saved_pages(spark, scratch)
    assert len(calls) < few + 100
    assert sorted(r.url for r in pages.where("html = ''").collect()) == sorted(
        f"file:{scratch}/{name}" for name in names if name < "2" or name > "a"
    )


def _scans(pages):
    return pages._jdf.queryExecution().executedPlan().toString().count("FileScan binaryFile")


def test_the_folder_is_scanned_once_unless_a_file_is_empty(spark, scratch):
    for name, text in [("1.html", "a"), ("2.html", " "), ("3.html", "a")]:
        (Path(scratch) / name).write_text(text)
    (Path(scratch) / "notes.txt").write_text("")
    pages = read_saved_pages(spark, scratch)
    assert _scans(pages) == 1
    assert sorted((r.snapshot_id, r.html) for r in pages.collect()) == [(1, "a"), (2, " "), (3, "a")]

    (Path(scratch) / "4.html").write_text("")
    pages = read_saved_pages(spark, scratch)
    assert _scans(pages) == 2
    assert sorted((r.snapshot_id, r.html) for r in pages.collect()) == [(1, "a"), (2, " "), (3, "a"), (4, "")]


def test_a_folder_without_pages_gives_no_rows(spark, scratch):
    (Path(scratch) / "notes.txt").write_text("no page")
    assert read_saved_pages(spark, scratch).collect() == []
