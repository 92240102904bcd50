"""Phrases of made-up documents, against a count of all phrases as text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import collocations
from tablewright.llm.collocations import COUNT, _sum_ranges, frequent_phrases, rank_collocations

DOCS = "doc_id long, text string, lang string"


def made_up_documents():
    rng = np.random.default_rng(12)
    words = ["New", "york", "City", "a", "of", "Ünder", "naïve", "x y", "12", "co-op"]
    rows = []
    for i in range(120):
        text = "".join(words[int(w)] + [" ", " ", " ", "\t ", ", ", "\n"][rng.integers(6)] for w in rng.zipf(1.6, 80) % 10)
        rows.append((i, text, ["en", "fr", None][i % 3]))
    return rows + [(200, None, "en"), (201, "", "de"), (202, " .,; ", "de"), (3, rows[3][1], "en"), (None, "New york City " * 12, "en")]


def count_as_text(docs, max_words=3):
    counts = {}
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            here = counts.setdefault(lang or "und", Counter())
            for size in range(max_words + 1):
                here.update(tuple(words[i : i + size]) for i in range(len(words) - max(size, 1) + 1))
    return counts


def best_as_text(counts, least, top):
    rows = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(2 * b >= a for b in around):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return rows


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_equal_a_count_of_texts(spark, bits):
    """Nine bits make nearly all fingerprints stand for several phrases."""
    docs = made_up_documents()
    counts = count_as_text(docs)
    found = frequent_phrases(spark.createDataFrame(docs, DOCS), min_count=10, bits=bits)
    expected = {(lang, " ".join(p), len(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 10}
    assert {tuple(r) for r in found.collect()} == expected
    ranked = rank_collocations(found, top=25).collect()
    assert {tuple(r) for r in ranked} == best_as_text(counts, 10, 25)


def test_longer_phrases_and_long_texts_cut_at_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 64)
    docs = made_up_documents()
    found = frequent_phrases(spark.createDataFrame(docs, DOCS), max_words=4, min_count=4)
    expected = {(lang, " ".join(p), len(p), n) for lang, f in count_as_text(docs, 4).items() for p, n in f.items() if n >= 4}
    assert {tuple(r) for r in found.collect()} == expected


def test_scores_of_large_counts_are_exact(spark):
    big = 3_000_000_019
    rows = [("en", "a b", 2, big), ("en", "a", 1, big + 8), ("en", "b", 1, big + 9), ("en", "", 0, 10**12)]
    found = rank_collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found.score == 10**6 * big * big // ((big + 8) * (big + 9))


def test_no_documents_give_no_phrases(spark):
    assert rank_collocations(frequent_phrases(spark.createDataFrame([], DOCS))).count() == 0


def test_a_range_of_fingerprints_is_added_up_across_batches():
    def batch(*rows):
        packed = [np.array(counts, dtype=COUNT).tobytes() for _, counts in rows]
        return pa.RecordBatch.from_pydict({"range": pa.array([r for r, _ in rows], pa.int32()), "counts": pa.array(packed, pa.binary())})

    batches = [batch((0, [(5, 2, 70, 1), (6, 1, 70, 1)]), (1, [(9, 2, 80, 3)])), batch((1, [(9, 1, 60, 4)]), (2, [(12, 3, 90, 2)]))]
    found = [row for out in _sum_ranges(iter(batches), 3) for row in out.to_pylist()]
    assert [tuple(row.values()) for row in found] == [(9, 3, 3, 4, 60), (12, 3, 2, 2, 90)]
