"""Shards of made-up documents: whole groups, the least capacity, and gapless slots."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import sharding
from tablewright.llm.sharding import LAST_PLACE, Piece, least_capacity, place_of, plan_shards, read_shards, size_of, write_shards


def least_by_trying(sizes, shards):
    """The least capacity over every way to cut a short list."""
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return min(int(np.diff(edges[[0, *cut, len(sizes)]]).max()) for cut in cuts)


@pytest.mark.parametrize("seed", range(20))
def test_capacity_is_the_least_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice([1, 2, 3, 50], rng.integers(1, 10)).tolist()
    pieces = [Piece(i, i, size) for i, size in enumerate(sizes)]
    for shards in (1, 2, 3, 4):
        capacity = least_capacity(pieces, shards)
        assert capacity == least_by_trying(sizes, shards)
        cuts = sharding._even_cuts(pieces, shards, capacity)
        held = [sum(s for i, s in enumerate(sizes) if sum(cut < i for cut in cuts) == shard) for shard in range(shards)]
        assert sum(held) == sum(sizes) and max(held) <= capacity


@pytest.mark.parametrize("hot", [0, 5_000])
def test_refined_pieces_find_the_capacity_of_single_groups(spark, monkeypatch, hot):
    monkeypatch.setattr(sharding, "PIECES", 16)
    rng = np.random.default_rng(4)
    places = np.unique(rng.integers(0, LAST_PLACE, 400))
    sizes = rng.integers(1, 60, len(places))
    sizes[100] += hot
    rows = spark.createDataFrame(list(zip(places.tolist(), sizes.tolist())), "place long, size long")
    capacity, cuts = plan_shards(rows, 5)
    assert capacity == least_capacity([Piece(p, p, s) for p, s in zip(places.tolist(), sizes.tolist())], 5)
    held = np.bincount(np.searchsorted(cuts, places), weights=sizes, minlength=5)
    assert held.max() <= capacity and held.min() > 0


def test_shards_keep_copies_together_and_count_slots(spark, scratch):
    texts = [f"text {i % 70} " * (i % 7 + 1) for i in range(300)] + [None, "", None] + ["the same"] * 200 + ["x" * 3_000_000]
    rows = [(i, t, f"s{i % 3}", i) for i, t in enumerate(texts)] + [(5, texts[5], "s2", 5), (None, "no id", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot long")
    capacity = write_shards(docs, f"{scratch}/shards", 4)
    found = read_shards(spark, f"{scratch}/shards").select("shard", "slot", "doc.doc_id", "doc.text", F.col("doc.shard").alias("own")).collect()
    assert sorted((r.doc_id or -1, r.text or "", r.own or "") for r in found) == sorted((i or -1, t or "", s or "") for i, t, s, _ in rows)
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(len({r.shard for r in found if (r.text or "") == text}) == 1 for text in {t or "" for t in texts})
    assert capacity >= 3_000_001


def test_no_documents_give_empty_shards(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_shards(docs, f"{scratch}/none", 8) == 0
    assert read_shards(spark, f"{scratch}/none").count() == 0


def test_null_and_empty_texts_share_a_place(spark):
    row = spark.createDataFrame([(None, "", "ñ")], "a string, b string, c string").select(
        place_of("a") == place_of("b"), size_of("a"), size_of("b"), size_of("c")
    )
    assert tuple(row.first()) == (True, 1, 1, 3)
