"""Find passages of benchmark items in documents, also where they were edited.

By the q-gram lemma, a text region within ``k`` edits of a passage of ``m``
characters shares at least ``m - q + 1 - k * q`` of its q-grams, all on nearby
diagonals (position in the text less position in the passage). So each task
counts shared q-grams in overlapping diagonal bands, keeps the bands that reach
that number, and aligns only those, within the band.

Long items are cut into overlapping passages, so that a document quoting part of
an item is found too: short passages at close starts for verbatim quotes, and
long ones, whose edits may stand closer together. Items too short for edits are
looked up as they are, between word boundaries. Characters are UTF-8 bytes here; letters A-Z count
as a-z and any white space as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shingles import gram_hashes, text_slices

Q = 12
#: Edits allowed per character of a passage.
EDIT_SHARE = 0.06
#: Bytes of a passage, and between the starts of two, for short and for long passages.
PASSAGES = ((80, 20), (200, 100))
#: Bytes between texts that are searched together: more than any passage's edits, so that none spans two texts.
GAP = b"\0" * (int(max(size for size, _ in PASSAGES) * EDIT_SHARE) + 1)
#: Items with fewer bytes must occur unedited, as whole words.
MIN_EDITED = 40
#: Bytes of benchmark text that tasks hold at once; a larger benchmark takes several passes over the documents.
PASS_BYTES = 1_300_000

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, edits int"


def _passages(text: bytes) -> set[bytes]:
    """The passages of an item; the last of each length ends where the item does."""
    found = set()
    for size, step in PASSAGES:
        last = max(0, len(text) - size)
        found |= {text[start : start + size] for start in [*range(0, last, step), last]}
    return found


def _parts_words(text: bytes, at: int) -> bool:
    """Whether no word of the text goes on across byte ``at``."""
    before, after = text[max(0, at - 4) : at].decode("utf-8", "ignore"), text[at : at + 4].decode("utf-8", "ignore")
    return not (before[-1:].isalnum() and after[:1].isalnum())


class Phrases:
    """Short texts that are found where they occur unedited, as whole words."""

    def __init__(self, rows: list[tuple[int, bytes]]) -> None:
        self.items: dict[bytes, list[int]] = {}
        for item, text in rows:
            self.items.setdefault(text, []).append(item)
        self.hashes = {n: np.unique([gram_hashes(t, n)[0] for t in self.items if len(t) == n]) for n in {len(t) for t in self.items}}

    def find(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and edits of each occurrence."""
        for n, hashes in self.hashes.items():
            for start in np.flatnonzero(np.isin(gram_hashes(text, n), hashes)).tolist():
                if _parts_words(text, start) and _parts_words(text, start + n):
                    for item in self.items.get(text[start : start + n], []):
                        yield item, start, start + n, 0


@dataclass
class Index:
    """The q-grams of some passages, sorted by hash."""

    passages: list[bytes]
    items: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    gram_passage: np.ndarray
    gram_place: np.ndarray
    maybe: np.ndarray
    phrases: Phrases

    _BITS = 22

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]]) -> Index:
        items, passages = [], []
        for item, text in rows:
            for passage in sorted(_passages(text)) if len(text) >= MIN_EDITED else []:
                items.append(item)
                passages.append(passage)
        lengths = np.array([len(p) for p in passages], dtype=np.int64)
        edits = (lengths * EDIT_SHARE).astype(np.int64)
        grams = [gram_hashes(p, Q) for p in passages]
        owner = np.repeat(np.arange(len(passages)), np.array([len(g) for g in grams], dtype=np.int64))
        place = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])
        joined = np.concatenate([np.zeros(0, dtype=np.uint64), *grams])
        order = np.argsort(joined, kind="stable")
        maybe = np.zeros(1 << cls._BITS, dtype=bool)
        maybe[joined >> np.uint64(64 - cls._BITS)] = True
        phrases = Phrases([(item, text) for item, text in rows if len(text) < MIN_EDITED])
        needed = lengths - Q + 1 - edits * Q
        return cls(passages, np.array(items, dtype=np.int64), edits, needed, joined[order], owner[order], place[order], maybe, phrases)

    def hits(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of each q-gram that the text shares with a passage."""
        grams = gram_hashes(text, Q)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - self._BITS)])
        first = np.searchsorted(self.grams, grams[at], side="left")
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        entry = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.gram_passage[entry], np.repeat(at, count) - self.gram_place[entry]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Item, start, end and edits of each passage within its budget."""
        passage, diagonal = self.hits(text)
        step = self.edits[passage] + 1
        band = diagonal // step
        # A match spans at most ``step`` diagonals, so one of its two bands of twice that width holds it whole.
        keys, count = np.unique(
            np.stack([np.tile(passage, 2), np.concatenate([band, band - 1])], axis=1), axis=0, return_counts=True
        )
        keys = keys[count >= self.needed[keys[:, 0]]] if len(keys) else keys
        passage, band = keys.T.astype(np.int64)
        ends, edits = align(text, [self.passages[p] for p in passage], band * (self.edits[passage] + 1), self.edits[passage])
        found = edits <= self.edits[passage]
        passage, ends, edits = passage[found], ends[found], edits[found]
        starts = np.maximum(ends - np.array([len(self.passages[p]) for p in passage], dtype=np.int64), 0)
        return self.items[passage], starts, ends, edits


def align(text: bytes, passages: list[bytes], diagonals: np.ndarray, budgets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each passage and a region of the text near its diagonal, and where that region ends.

    The band starts ``budget`` before the diagonal and is four budgets wide.
    All passages are aligned together, one passage character at a time."""
    n = len(passages)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    width = 4 * int(budgets.max()) + 3
    lengths = np.array([len(p) for p in passages])
    letters = np.zeros((lengths.max(), n), dtype=np.uint8)
    for i, p in enumerate(passages):
        letters[: len(p), i] = np.frombuffer(p, np.uint8)
    # The text stands between bytes that occur in no passage.
    pad = width + int(lengths.max())
    data = np.concatenate([np.full(pad, 255, np.uint8), np.frombuffer(text, np.uint8), np.full(pad + width, 255, np.uint8)])
    places = (diagonals - budgets + pad)[:, None] + np.arange(width)
    places = np.clip(places, 0, len(data) - 1 - int(lengths.max()))
    offsets = np.arange(width)
    costs = np.zeros((n, width), dtype=np.int32)
    final = np.zeros_like(costs)
    for j in range(int(lengths.max())):
        skipped = np.full_like(costs, 1 << 20)
        skipped[:, :-1] = costs[:, 1:] + 1
        costs = np.minimum(costs + (data[places + j] != letters[j][:, None]), skipped)
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
        done = lengths == j + 1
        final[done] = costs[done]
    best = final.argmin(axis=1)
    return places[np.arange(n), best] + lengths - pad, final[np.arange(n), best]


def _find_in(texts: list[bytes], index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, start, end and edits of each match; starts and ends count from the text's start."""
    joined = GAP.join(texts).translate(_PLAIN)
    first = np.cumsum([0] + [len(t) + len(GAP) for t in texts])
    for item, start, end, edits in chain(zip(*index.find(joined)), index.phrases.find(joined)):
        text = int(np.searchsorted(first, (start + end) // 2, side="right")) - 1
        size = len(texts[text])
        yield text, int(item), int(max(start - first[text], 0)), int(min(end - first[text], size)), int(edits)


def _match_batches(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
    for batch in batches:
        found: dict[tuple[int, int], list[int]] = {}
        for first, texts in text_slices(batch["text"]):
            for i, item, start, end, edits in _find_in(texts, index):
                # Places are counted in characters.
                start, end = (len(texts[i][:x].decode("utf-8", "ignore")) for x in (start, end))
                old = found.setdefault((first + i, item), [start, end, edits])
                found[first + i, item] = [min(old[0], start), max(old[1], end), min(old[2], edits)]
        ids = batch["doc_id"]
        rows = [(ids[i].as_py(), item, *span) for (i, item), span in sorted(found.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _clean_batches(batches: Iterator[pa.RecordBatch], column: str, index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = np.ones(len(batch), dtype=bool)
        for first, texts in text_slices(batch[column]):
            clean[[first + i for i, *_ in _find_in(texts, index)]] = False
        yield batch.filter(pa.array(clean))


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark in parts of a bounded size. Items that are null or empty are left out."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        text = (row.text or "").strip().encode().translate(_PLAIN)
        if text:
            held.append((row.item_id, text))
            size += len(text)
        if size >= PASS_BYTES:
            yield Index.build(held)
            held, size = [], 0
    if held:
        yield Index.build(held)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each benchmark item of which a document holds a passage.

    ``start`` and ``end`` are characters of the text, ``edits`` those of the
    best passage. Null and empty texts match nothing. Repeated rows are each reported.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for index in _indexes(benchmark):
        found = found.unionByName(narrow.mapInArrow(partial(_match_batches, index=index), MATCH_SCHEMA))
    return found


def _is_one_word() -> Column:
    bare = F.regexp_replace("text", r"^\s+|\s+$", "")
    return ~bare.rlike(r"\s") & (F.octet_length(bare) < MIN_EDITED)


def one_word_items(benchmark: DataFrame) -> DataFrame:
    """Items of a single word, which are no evidence that a document was copied from the benchmark."""
    return benchmark.where(_is_one_word())


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns.

    The items that ``one_word_items`` lists drop no document."""
    for index in _indexes(benchmark.where(~_is_one_word())):
        docs = docs.mapInArrow(partial(_clean_batches, column="text", index=index), docs.schema)
    return docs
