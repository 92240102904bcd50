"""Many made-up texts that are almost, but not quite, near duplicates of each other."""

import numpy as np

from tablewright.llm import near_duplicates as nd


def near_misses(count, changed):
    """Texts that each replace other words of one base text."""
    rng = np.random.default_rng(9)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(count):
        words = list(base)
        for k in rng.choice(len(words), changed, replace=False):
            words[k] = f"x{i}y{k}"
        texts.append(" ".join(words))
    return texts


def smallest_reachable(texts):
    """The smallest text that links lead to, and how alike each pair is, by comparing all pairs."""
    sets = [{tuple(t.split()[i : i + 5]) for i in range(296)} for t in texts]
    alike = np.array([[len(a & b) / len(a | b) for a in sets] for b in sets])
    root = np.arange(len(texts))
    for _ in texts:
        root = np.where(alike >= 0.75, root[None, :], len(texts)).min(axis=1)
    return dict(enumerate(root.tolist())), alike


def test_texts_just_below_the_threshold_are_no_row_for_each_pair(spark, monkeypatch):
    rows = {}
    compare = nd._compare
    for count in (100, 200):

        def counted(*args, spanning, count=count):
            found = compare(*args, spanning=spanning)
            if not spanning:
                rows[count] = found.count()
            return found

        monkeypatch.setattr(nd, "_compare", counted)
        texts = near_misses(count, 7)
        root, alike = smallest_reachable(texts)
        assert (alike > 0.63).mean() > 0.5
        found = nd.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert {r.doc_id: r.component_id for r in found} == root
    assert rows[200] < 200 * 12 and rows[200] < 4 * rows[100]


def test_links_between_shelves_of_other_components_are_found(spark, monkeypatch):
    monkeypatch.setattr(nd, "SHELF", 3)
    monkeypatch.setattr(nd, "VISITORS", 4)
    texts = near_misses(60, 6)
    root, _ = smallest_reachable(texts)
    found = nd.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert 1 < len(set(root.values())) < 60
    assert {r.doc_id: r.component_id for r in found} == root


def test_few_texts_beside_the_wanted_ones_are_moved(spark):
    docs = spark.range(40_000).selectExpr("xxhash64(id) as locator", "cast(id as string) as text")
    wanted = docs.where("cast(text as int) % 10 = 0").select("locator")
    found = {int(row.text) for row in nd._likely_among(docs, wanted).collect()}
    assert found >= set(range(0, 40_000, 10))
    assert len(found) < 8_000
    assert nd._likely_among(docs, wanted.limit(0)).count() == 0
