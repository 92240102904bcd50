"""Nearest names against a comparison of all pairs. The names are made up."""

import random

from tablewright.operators import nearest_names as search


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(name):
    return " ".join(name.lower().split())


def test_nearest_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 7)
    rng = random.Random(5)
    listed = ["".join(rng.choices("abcdñé ", k=rng.randint(1, 12))).strip() or "a" for _ in range(60)]
    listed += ["República del Norte", "república  del norte", "日本", "X", ""]
    names = []
    for name in listed[:50]:
        changed = list(name)
        for _ in range(rng.randint(0, 4)):
            place = rng.randint(0, len(changed))
            changed[place : place + rng.randint(0, 1)] = rng.choice(["", "Q", "a", "É"])
        names.append("".join(changed))
    names += ["REPÚBLICA DEL NORTE", "Norte", "", "a very long name that is like no other at all", "中国", names[0]]
    found = search.nearest_names(
        spark.createDataFrame([(n,) for n in [*names, None]], "name string"), spark.createDataFrame([(n,) for n in [*listed, None, listed[0]]], "name string")
    ).collect()
    expected = {}
    for name in names:
        distance, _, nearest = min((edits(folded(name), folded(other)), other.encode(), other) for other in listed)
        expected[name] = (nearest, distance)
    assert {r.name: (r.nearest, r.distance) for r in found} == expected and len(found) == len(expected)


def test_an_empty_list_gives_nothing(spark):
    names = spark.createDataFrame([("a",)], "name string")
    assert search.nearest_names(names, names.limit(0)).count() == 0
