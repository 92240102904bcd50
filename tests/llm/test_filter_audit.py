"""The filter audit on made-up documents, against filters that really run one after another."""

import re
from itertools import permutations

import numpy as np

from tablewright.llm.filter_audit import audit_filters, failed_filters, survivors, with_labels


def made_up_documents():
    rng = np.random.default_rng(8)
    kinds = ["word%d " * 1, "Same WORDS again ", "cheap $$ %d ", "plain text "]
    rows = []
    for i in range(160):
        text = "".join((kinds[rng.integers(4)].replace("%d", str(rng.integers(900)))) for _ in range(rng.integers(1, 260)))
        rows.append((i, text if i % 3 else rows[i // 4][1] if i else text, ["en", "fr", None][i % 3 - 1]))
    return rows + [(500, None, "en"), (501, "", "en"), (502, "A B\x0bÉ", "en"), (None, rows[3][1], "en"), (7, rows[7][1], "en")]


def fails(name, doc, kept_texts):
    number, text = doc[0], doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": number is not None and any(i is not None and i < number and t == text for i, t in kept_texts),
    }[name]


def test_audit_equals_filters_run_in_every_order(spark):
    docs = made_up_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 160, 2)] + [(4, None, 1), (None, 1, 1)]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    texts = [(i, t or "") for i, t, _ in docs]
    failing = {f: {n for n, d in enumerate(docs) if fails(f, d, texts)} for f in "ABCDE"}
    expected, shapley = {}, {}
    for part in ("en", "fr", ""):
        members = {n for n, d in enumerate(docs) if (d[2] or "") == part}
        for order in permutations("ABCDE"):
            alive = set(members)
            for step, f in enumerate(order, start=1):
                lost = alive & failing[f]
                alive = alive - lost
                alone = sum(all((n in failing[g]) == (g == f) for g in "ABCDE") for n in members)
                labelled = [sum(docs[n][0] in marked for n in lost) for marked in (good, toxic)]
                expected[part, "".join(order), step] = (len(alive), len(lost), len(members & failing[f]) - len(lost), alone, *labelled)
                shapley[part, f] = shapley.get((part, f), 0) + len(lost)
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(with_labels(failed_filters(rows), marks), "ABCDE").collect()
    assert len(found) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_every_set_of_filters_lets_through_what_fails_none_of_it():
    rng = np.random.default_rng(2)
    cells = {int(mask): rng.integers(0, 9, 3) for mask in rng.choice(32, 20, replace=False)}
    states = survivors(cells, 5)
    for active in range(32):
        assert (states[active] == sum((n for mask, n in cells.items() if not mask & active), np.zeros(3, int))).all()


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(with_labels(failed_filters(docs), labels), "ABCDE").count() == 0
