"""How the search for near-duplicate embeddings finds its links. The vectors are made up."""

import numpy as np

from tablewright.llm import near_vectors as nv


def test_rounds_find_the_links_and_saturated_lists_grow(spark, monkeypatch):
    rng = np.random.default_rng(5)
    ones, aside = rng.normal(size=(2, 900, 24))
    ones /= np.linalg.norm(ones, axis=1)[:, None]
    aside -= (aside * ones).sum(axis=1)[:, None] * ones
    twins = 0.96 * ones + np.sqrt(1 - 0.96**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    vectors = np.concatenate([ones, twins, rng.normal(0, 0.02, (60, 24)) + ones[0]])
    lengths = []
    merge = nv._merge

    def counted(*args):
        lists = merge(*args)
        lengths.append(lists.groupBy("node", "within").count().groupBy("within").agg({"count": "max"}).collect())
        return lists

    monkeypatch.setattr(nv, "_merge", counted)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in nv.near_duplicate_vectors(docs, neighbours=4).collect()}
    assert lengths and found[0].descent_recall >= 0.9
    longest = {r.within: r["max(count)"] for r in lengths[-1]}
    assert longest[False] == 4 < longest[True] <= 4 * nv.GROWTH
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [found[i].n_links for i in range(len(vectors))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
