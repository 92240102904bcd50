"""Mine phrases whose words occur together far more often than chance would have it.

Counting phrases would move each of them as text. Instead, Rabin-Karp
fingerprints stand for them: prefix polynomials over the words' hashes give the hash
of every run of words by one subtraction. The steps:

1. For each length in turn, tasks fingerprint all phrases and add up equal
   ones. Spark deals the sums by ranges of fingerprints, packed by the hundred, and
   other tasks add up each range. With a fingerprint go its number of
   occurrences and the hash of a document that holds it.
2. A phrase is no more frequent than its parts. So longer phrases are only
   counted if both phrases of one word less in them were frequent. A bitmap of
   a fixed size remembers those; as it fills up, it spares less work but never loses a phrase.
3. Frequent phrases are read from the documents that their fingerprints point to.
   A second, independent hash tells fingerprints that several texts share, and
   their phrases are counted again as text.

Only frequent phrases ever exist as text. They are few enough to be scored by joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import whole_groups
from tablewright.llm.shingles import mix
from tablewright.plans.workspace import Scratch, materialize

#: Bytes that end a piece of text; no phrase goes beyond them. Words end there, and at spaces and tabs.
_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
_ENDS_PIECE = np.array([bool(_PIECE_END.match(bytes([i]))) for i in range(256)])
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

_BASE = 0x9E3779B97F4A7C15 | 1
#: Two random numbers for each byte, the same for both cases of a letter.
_BYTE_CODES = np.random.default_rng(31_013).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_BYTE_CODES[:, 65:91] = _BYTE_CODES[:, 97:123]

#: Bytes of text that are hashed in one step.
SLICE_BYTES = 1 << 18
#: Fingerprints that a task adds up before it sends them on.
HELD = 1 << 19
#: Ranges of fingerprints, as a power of two. One task at a time adds up a range.
RANGE_BITS = 12
#: Bits of the map of frequent phrases (8 MB).
MAP_BITS = 26

COUNT = np.dtype([("key", "<u8"), ("n", "<i8"), ("locator", "<i8"), ("check", "<i4")])
PACKED_SCHEMA = "range int, counts binary"
COUNT_SCHEMA = "key long, n long, check int, other_check int, locator long"


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    factors = [np.full(size, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for f in factors:
        f[0] = 1
    return np.multiply.accumulate(factors[0]), np.multiply.accumulate(factors[1])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each start and end, from one prefix polynomial."""
    up, down = _powers(1 << len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of several texts, and the fingerprints of the phrases they form."""

    def __init__(self, batch: pa.RecordBatch, rows: list[int], parts: list[bytes], bits: int) -> None:
        self.text = b"\n".join(parts) + b"\n"
        data = np.frombuffer(self.text, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_ENDS_WORD[data], prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[self.starts]
        part = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), self.starts, side="right")
        self.row = np.array(rows)[part]
        self.lang = batch["lang_code"].to_numpy().view(np.uint64)[self.row]
        self.codes = [span_hashes(codes[data], self.starts, self.ends) for codes in _BYTE_CODES]
        self.shift = np.uint64(64 - bits)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the fingerprint of each phrase. The phrase of no words occurs once at every word."""
        last = max(length - 1, 0)
        first = np.flatnonzero(self.piece[: len(self.piece) - last] == self.piece[last:])
        return first, mix(span_hashes(self.codes[0], first, first + length) ^ self.lang[first]) >> self.shift

    def checks(self, first: np.ndarray, length: int) -> np.ndarray:
        return (span_hashes(self.codes[1], first, first + length) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def spell(self, first: int, length: int) -> str:
        spans = zip(self.starts[first : first + length].tolist(), self.ends[first : first + length].tolist())
        return b" ".join(self.text[start:end] for start, end in spans).lower().decode("utf-8", "replace")


def _read_words(batch: pa.RecordBatch, bits: int) -> Iterator[Words]:
    """All words of a batch in slices. Long texts are cut where a piece ends."""
    rows, parts, size = [], [], 0
    for row, value in enumerate(batch["text"].cast(pa.binary())):
        text, start = value.as_py(), 0
        while start < len(text):
            cut = _PIECE_END.search(text, start + SLICE_BYTES)
            end = cut.end() if cut else len(text)
            rows.append(row)
            parts.append(text[start:end])
            size, start = size + end - start, end
            if size >= SLICE_BYTES:
                yield Words(batch, rows, parts, bits)
                rows, parts, size = [], [], 0
    if parts:
        yield Words(batch, rows, parts, bits)


def _in_map(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << MAP_BITS) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _runs(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, and where in it the key or the check changes."""
    order = np.argsort(keys)
    keys, checks = keys[order], checks[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    return order, np.flatnonzero(new)


def _count_batches(batches: Iterator[pa.RecordBatch], length: int, shorter: np.ndarray | None, bits: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of all phrases of a length whose parts may be frequent, equal ones added up."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def added_up() -> Iterator[pa.RecordBatch]:
        keys, checks, locators = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order, starts = _runs(keys, checks)
        least = np.minimum.reduceat(locators[order], starts) if len(starts) else locators
        one = order[starts]
        counts = np.empty(len(one), dtype=COUNT)
        counts["key"], counts["check"], counts["locator"] = keys[one], checks[one], least
        counts["n"] = np.diff(starts, append=len(keys))
        ranges = (counts["key"] >> np.uint64(max(bits - RANGE_BITS, 0))).astype(np.int32)
        edges = np.flatnonzero(np.diff(ranges, prepend=-1))
        packed = [counts[start:end].tobytes() for start, end in zip(edges, [*edges[1:], len(counts)])]
        yield pa.RecordBatch.from_arrays([pa.array(ranges[edges]), pa.array(packed, pa.binary())], names=["range", "counts"])

    for batch in batches:
        locators = batch["locator"].to_numpy()
        for words in _read_words(batch, bits):
            first, keys = words.phrases(length)
            if shorter is not None:
                part, part_keys = words.phrases(length - 1)
                frequent = np.zeros(len(words.starts) + 1, dtype=bool)
                frequent[part[_in_map(shorter, part_keys)]] = True
                kept = frequent[first] & frequent[first + 1]
                first, keys = first[kept], keys[kept]
            held.append((keys, words.checks(first, length), locators[words.row[first]]))
            if sum(len(keys) for keys, _, _ in held) >= HELD:
                yield from added_up()
    if held:
        yield from added_up()


def _sum_ranges(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """The frequent fingerprints of whole ranges, with the least and the greatest check of each."""
    for rows, _ in whole_groups(batches, ["range"]):
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=COUNT)
        counts = counts[np.argsort(counts["key"])]
        starts = np.flatnonzero(np.append(True, counts["key"][1:] != counts["key"][:-1]))
        n = np.add.reduceat(counts["n"], starts)
        least, greatest = (f.reduceat(counts["check"], starts) for f in (np.minimum, np.maximum))
        columns = [counts["key"][starts].view(np.int64), n, least, greatest, np.minimum.reduceat(counts["locator"], starts)]
        names = ["key", "n", "check", "other_check", "locator"]
        yield pa.RecordBatch.from_arrays([pa.array(c[n >= min_count]) for c in columns], names=names)


def _spell_batches(batches: Iterator[pa.RecordBatch], lengths: list[int], shared: np.ndarray | None, bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases behind fingerprints: those that each row lists as ``keys``, once or a few times,
    or all occurrences of those in the map ``shared``."""
    for batch in batches:
        langs = batch["lang"]
        for words in _read_words(batch, bits):
            found: list[tuple[int, int, int, str, str]] = []
            if shared is None:
                wanted = batch["keys"].take(pa.array(np.unique(words.row))).flatten().to_numpy().view(np.uint64)
            for length in lengths:
                first, keys = words.phrases(length)
                chosen = np.isin(keys, wanted) if shared is None else _in_map(shared, keys)
                first, keys = first[chosen], keys[chosen]
                checks = words.checks(first, length)
                if shared is None:
                    order, starts = _runs(keys, checks)
                    first, keys, checks = (c[order[starts]] for c in (first, keys, checks))
                for key, check, word in zip(keys.view(np.int64).tolist(), checks.tolist(), first.tolist()):
                    found.append((key, length, check, langs[int(words.row[word])].as_py(), words.spell(word, length)))
            columns = list(zip(*found)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()]
            names = ["key", "words", "check", "lang", "phrase"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


SPELL_SCHEMA = "key long, words int, check int, lang string, phrase string"


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A map with the bits of all ``key`` set; at most 2**20 numbers, however many keys there are."""
    place = F.col("key").bitwiseAND((1 << MAP_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    numbers = keys.groupBy(F.shiftright(place, 6).alias("number")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bitmap[numbers["number"].to_numpy()] = numbers["bits"].to_numpy()
    return bitmap.view(np.uint64)


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, bits: int = 64) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases that occur at least ``min_count`` times in a language.

    Reads ``doc_id, text, lang``. Words lie between white space and punctuation
    marks; a phrase is up to ``max_words`` words without such a mark between
    them, in lower case (A-Z only) and joined by spaces. The empty phrase occurs
    at every word, so its count is the number of words. Null texts are empty, and
    a null language is ``und``. Repeated rows count as often as they occur.
    Fingerprints have ``bits`` bits; fewer make more phrases share one, which
    costs time but changes no count."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_code"), F.xxhash64("doc_id", "text").alias("locator")
    )
    lengths = list(range(max_words + 1))
    with Scratch(docs.sparkSession, "phrases") as scratch:
        counted, shorter = None, None
        for length in lengths:
            packed = texts.mapInArrow(lambda rows, length=length, shorter=shorter: _count_batches(rows, length, shorter, bits), PACKED_SCHEMA)
            ranges = packed.repartition("range").sortWithinPartitions("range")
            sums = ranges.mapInArrow(lambda rows: _sum_ranges(rows, min_count), COUNT_SCHEMA)
            sums = scratch.store(sums.withColumn("words", F.lit(length)))
            counted = sums if counted is None else counted.unionByName(sums)
            shorter = _bitmap(sums) if 0 < length < max_words else None
        shared = F.col("check") != F.col("other_check")
        pointers = counted.where(~shared).groupBy("locator").agg(F.collect_list("key").alias("keys"))
        holders = texts.join(pointers, "locator").select("text", "lang", "lang_code", "keys")
        spelled = holders.mapInArrow(lambda rows: _spell_batches(rows, lengths, None, bits), SPELL_SCHEMA)
        spelled = spelled.groupBy("key", "words", "check").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
        phrases = counted.where(~shared).join(spelled, ["key", "words", "check"]).select("lang", "phrase", "words", "n")
        ambiguous = counted.where(shared).select("key", "words")
        if not ambiguous.isEmpty():
            bitmap = _bitmap(ambiguous)
            spelled = texts.mapInArrow(lambda rows: _spell_batches(rows, lengths, bitmap, bits), SPELL_SCHEMA)
            again = spelled.join(ambiguous, ["key", "words"]).groupBy("lang", "phrase", "words").agg(F.count("*").alias("n"))
            phrases = phrases.unionByName(again.where(F.col("n") >= min_count))
        return materialize(phrases, name="phrases")


def _whole(count: str) -> Column:
    return F.col(count).cast("decimal(16,0)")


def _joined(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def rank_collocations(phrases: DataFrame, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two wherever that can be done. Its score
    is a million times ``a * a / (l * r)`` (rounded down), with the counts of
    both parts, at the cut where that is lowest, the first of equal ones. A phrase
    is left out if a longer one around it has ``absorbed_percent`` of its
    occurrences. Equal scores rank by ``a``, then by the phrase's bytes.
    ``phrases`` are those of :func:`frequent_phrases`, so each part of a phrase is among them."""
    candidates = phrases.where("words >= 2").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(1, F.col("k")).alias("first"), _joined(F.col("k") + 1, F.col("words")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # Sixteen digits a count, so that all products fit into 38.
    cuts = cuts.withColumns({"above": _whole("a") * _whole("a") * F.lit(1_000_000), "below": _whole("l") * _whole("r")})
    cut = F.struct(F.expr("above div below").alias("score"), "k", "l", "r")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))

    longer = candidates.where("words >= 3").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = longer.select("lang", _joined(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    absorbed = 100 * F.coalesce("around", F.lit(0)) >= absorbed_percent * F.col("a")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~absorbed)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    words = phrases.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
