"""Find secrets in texts: known forms, and strings too random for their surroundings.

Three forms are always reported: values assigned to a name such as ``password``
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). Beyond these, every long string of letters and digits that follows a
word such as ``key`` or ``auth`` is a candidate. Its novelty is the number of
compressed bytes it adds to the text around it, with zstandard primed by common
identifiers, per byte of its length. Names, paths and repeated values compress
well; a string that hardly compresses is reported (``novel``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shingles import text_slices

KINDS = ("assign", "access", "hex", "novel")
#: Shortest value of an assignment, shortest hexadecimal string and shortest candidate.
MIN_VALUE, MIN_HEX, MIN_CANDIDATE = 6, 24, 16
#: Bytes before a candidate in which a sensitive word must stand, and bytes on either side it is compressed with.
REACH, AROUND = 48, 512
#: Compressed bytes per byte from which a candidate is novel.
NOVELTY = 0.7

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_SENSITIVE = re.compile(rb"key|secret|token|passw|passphrase|credential|auth|bearer|private|signature|cookie|session")

#: Names and values that code is full of; candidates made of them compress well.
IDENTIFIERS = b""" access account address application authentication authorization background certificate client_id
client_secret collection column configuration connection container content-type controller created_at credentials
customer database default description development directory document element encoding endpoint environment example
exception expires_at expression function generator get_ http:// https:// identifier implementation import index
instance integer interface localhost manager message metadata method module namespace number object operation option
organization package parameter password permission placeholder primary_key private_key process production project
property protocol public_key query read_only reference refresh_token registration repository request resource response
return schema secret_key security self. sequence server service session set_ signature source static status storage
string structure subscription template test_ timestamp token transaction undefined unique updated_at username utf-8
validation value variable version window www. your_api_key_here changeme 0123456789 abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0000000000000000 xxxxxxxxxxxxxxxx """

SPAN_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_HEX = _bytes_of(_DIGITS + "abcdef")
_LONG = _bytes_of(_DIGITS + _LOWER + _LOWER.upper() + "+/_=-")


def _runs(data: np.ndarray, of: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of at least ``least`` of these bytes start and end."""
    edge = np.flatnonzero(np.diff(of[data], prepend=False, append=False))
    starts, ends = edge[0::2], edge[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)


def novelty(text: bytes, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to what surrounds it, per byte."""
    around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
    compress = _compressor().compress
    return (len(compress(around + text[start:end])) - len(compress(around))) / (end - start)


def _is_novel(text: bytes, start: int, end: int) -> bool:
    value = text[start:end]
    mixed = any(c in b"0123456789" for c in value) and value.upper() != value.lower()
    return mixed and bool(_SENSITIVE.search(text[max(0, start - REACH) : start].lower())) and novelty(text, start, end) >= NOVELTY


def find_secrets(texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
    """``kind, start, end`` of each text's secrets, in characters, by start and then kind."""
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, np.uint8)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, text in enumerate(texts):
        found[i] += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text.lower()) if len(m[2]) >= MIN_VALUE]
        found[i] += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    for kind, runs in ((2, _runs(data, _HEX, MIN_HEX)), (3, _runs(data, _LONG, MIN_CANDIDATE))):
        for i, start, end in zip((np.searchsorted(first, runs[0], side="right") - 1).tolist(), *(r.tolist() for r in runs)):
            start, end = start - int(first[i]), end - int(first[i])
            if kind == 2 or (all(b >= end or e <= start for b, _, e in found[i]) and _is_novel(texts[i], start, end)):
                found[i].append((start, kind, end))
    return [[(KINDS[k], *_characters(text, a, b)) for a, k, b in sorted(spans)] for text, spans in zip(texts, found)]


def _characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The same span counted in characters; a secret's own are single bytes."""
    before = start if text.isascii() else len(text[:start].decode())
    return before, before + end - start


def _secret_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in find_secrets(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), pa.array(spans, _SPANS)], names=["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` lists kind, start and end (exclusive) of each secret in ``text``.

    Null and empty texts have none. Repeated rows are each reported."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_secret_batches, SPAN_SCHEMA)
