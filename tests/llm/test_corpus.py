"""Corpus operators on small made-up rows: texts, names and secrets are invented for the tests."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from tablewright.llm import mixing, toxicity
from tablewright.llm.sampling import labelled_sample
from tablewright.llm.decontamination import benchmark_matches, without_benchmark
from tablewright.llm.language_id import UNKNOWN, Network, fit_language_network, identify_languages, train, with_language
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.near_duplicates import near_duplicates, without_near_duplicates
from tablewright.llm.near_vectors import near_duplicate_vectors
from tablewright.llm.quality import fit_form_classifier, score_quality
from tablewright.llm.secrets import find_secrets, scan_secrets
from tablewright.llm.token_files import EliasFano, elias_fano, load_tokenizer, read_token_files, write_token_files

DOCS = "doc_id long, text string, lang string, source string, slot string"
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdefghiklmnoprstu"), 6)) for _ in range(400)]


def prose(words, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


def odd_docs(spark):
    """Null and empty texts, repeated rows, a null id and a column whose name a step uses itself."""
    text = prose(60, 1)
    near = text.rsplit(" ", 1)[0]
    rows = [(1, text, "en", "a", "x"), (2, text, "en", "a", "x"), (3, near, None, None, None), (4, None, "en", "b", "x")]
    rows += [(5, "", "en", "b", "x"), (6, prose(60, 2), "en", "b", "x"), (6, prose(60, 2), "en", "b", "x"), (None, prose(50, 4), "en", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_equal_brute_force(spark):
    texts = {}
    for i in range(60):
        words = prose(80, i % 12).split()
        for k in range(i // 12 * 2):
            words[(k * 17 + i) % 80] = f"x{i}{k}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(76)} for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == root


def test_near_duplicates_of_odd_rows(spark):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd_docs(spark)).collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (None, None, True)}
    kept = without_near_duplicates(odd_docs(spark))
    assert kept.columns == ["doc_id", "text", "lang", "source", "slot"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6]


def test_vectors_equal_brute_force(spark):
    centres = RNG.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:20] + RNG.normal(0, 0.05, (20, 16)), centres[:1], RNG.normal(0, 0.02, (30, 16)) + centres[0]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, []), (905, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_vectors_far_from_the_largest_group_are_linked_too(spark):
    group = RNG.normal(0, 0.02, (600, 32)) + RNG.normal(size=32)
    ones = RNG.normal(size=(400, 32))
    ones /= np.linalg.norm(ones, axis=1)[:, None]
    aside = RNG.normal(size=(400, 32))
    aside -= (aside * ones).sum(axis=1)[:, None] * ones
    twins = 0.955 * ones + np.sqrt(1 - 0.955**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([ones, twins, group]))]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), max_rounds=0).collect()}
    assert [found[400 + i].component_id for i in range(400)] == list(range(400))


@pytest.mark.parametrize("recall", [0.5, 0.999])
def test_a_single_link_joins_two_dense_groups(spark, recall):
    def group(angle, towards):
        # One vector leans towards the other group, and the rest lie close together.
        angles = np.append(np.full(60, angle), towards)
        flat = np.stack([np.cos(angles), np.sin(angles)], axis=1)
        return np.concatenate([flat, RNG.normal(0, 0.001, (61, 6))], axis=1)

    vectors = np.concatenate([group(0.0, 0.15), group(0.6, 0.45)])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    assert links[:61, 61:].sum() == 1
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(docs, recall=recall).collect()}
    assert {r.component_id for r in found.values()} == {0}
    assert [found[i].n_links for i in range(len(vectors))] == links.sum(axis=1).tolist()


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * 10, None, s, None) for i, s in enumerate("a" * 300 + "b" * 300 + "c" * 20)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = {r.source: r["count"] for r in mixing.mixed_corpus(docs).groupBy("source").count().collect()}
    # c stops at three times its size; a and b share the rest by 1 to 2.
    assert taken["c"] == 60 and abs(taken["a"] - 560 / 3) < 5 and abs(taken["b"] - 2 * 560 / 3) < 5
    assert mixing.mixed_corpus(odd_docs(spark)).columns == docs.columns
    assert mixing.mixed_corpus(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    item = prose(40, 70)
    edited = item[:50] + "#" + item[51:90] + item[92:]
    texts = [f"{prose(30, 71)} {item} {prose(9, 72)}", f"{prose(5, 73)} {edited.upper()}", prose(300, 74), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()) == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [2, 3, 4]


def test_quotes_from_benchmark_items_and_short_items(spark):
    item = prose(60, 80)
    texts = [f"{prose(30, 81)} {item[start : start + 100]} {prose(30, 82)}" for start in (0, 57, 133, len(item) - 100)]
    texts += ["It said “Who ran?”", "who ran? he did", "nobody knows who ran?x", "who rang?", prose(90, 83)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "Who ran")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect())
    assert found == [(0, 7), (1, 7), (2, 7), (3, 7), (4, 8), (5, 8), (6, 8)]
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [7, 8]


def test_language_network_tells_languages_apart(spark):
    texts = ["the thing with that other " * 20, "über größe straße für mädchen " * 20] * 4
    network = train(texts, ["en", "de"] * 4, steps=60)
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, None), (4, "12 + 3")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, network).collect()} == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN}
    assert sorted(r.doc_id for r in with_language(docs, network).collect()) == [1, 2]
    nothing = fit_language_network(spark.createDataFrame([], DOCS))
    assert isinstance(nothing, Network) and {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}
    assert sorted(r.doc_id for r in with_language(docs, nothing).collect()) == [1, 2]


def test_secrets_of_known_form_and_by_novelty(spark):
    # Made-up credentials.
    texts = ['é token = "abcdef1"'.encode(), b"AKIA" + b"Z9" * 8, b"0123456789abcdef" * 2, b"auth: user_password_token_123", b"auth x9Qz7LmP2vRt8KwB4nYc6Js1"]
    kinds = [[k for k, *_ in found] for found in find_secrets(texts)]
    assert kinds == [["assign"], ["access"], ["hex"], [], ["novel"]]
    assert find_secrets(texts)[0] == [("assign", 2, 18)]
    assert all(r.spans == [] for r in scan_secrets(odd_docs(spark)).collect())


def test_swapped_identity_terms_lower_false_alarms():
    # The made-up insult is "grumbo"; toxic texts name one group more often.
    toxic = [f"{prose(12, i)} grumbo {'women' if i % 4 else ''}" for i in range(80)]
    clean = [f"{prose(12, 100 + i)} {'women' if i % 8 == 0 else ''}" for i in range(80)]
    scores = []
    for fairness in (0.0, 20.0):
        model = toxicity.train(toxic + clean, [1] * 80 + [0] * 80, fairness=fairness)
        assert model.scores([b"a grumbo here"])[0] > 0.5
        scores.append(model.scores([b"the women here"])[0] - model.scores([b"the people here"])[0])
    assert scores[1] < scores[0] / 2


def test_licenses(spark):
    texts = [f"{prose(33, 5)} Released under the MIT License. {prose(20, 6)}", prose(200, 7), None, "", "the MIT License"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    assert [(r.doc_id, r.license, r.containment) for r in scan_licenses(docs).collect()] == [(0, "MIT", 1.0)]


def test_licenses_in_other_words(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "Licensed under the MIT License.": {"MIT"},
        gnu.format("", 3): {"GPL-3.0"},
        gnu.format("", 2): {"GPL-2.0"},
        gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        "made available under the terms of the Eclipse Public License 2.0 which is available at": {"EPL-2.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear": {"ISC"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR mit\nint x;": {"GPL-2.0", "MIT"},
        "# SPDX-License-Identifier: Artistic-2.0 and then some": {"Artistic-2.0"},
    }
    docs = spark.createDataFrame([(i, f"{prose(21, i)} {t} {prose(30, 50 + i)}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())
    assert {r.first_word for r in found if r.doc_id >= 8} == {21}


def test_quality_record_of_a_site_moves_a_score(spark):
    good, bad = [prose(60, i) for i in range(40)], [prose(60, i).upper() + "!!" for i in range(40)]
    labelled = spark.createDataFrame([(t, q) for q, texts in ((1, good), (0, bad)) for t in texts], "text string, quality int")
    classifier = fit_form_classifier(labelled)
    rows = [(i, t, "en", "good", None) for i, t in enumerate(good)] + [(100 + i, t, "en", "bad", None) for i, t in enumerate(bad)]
    rows += [(200, prose(60, 99), "en", "good", None), (201, prose(60, 99), "en", "bad", None), (202, None, None, None, None)]
    found = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, DOCS), classifier, "source", "lang").collect()}
    assert len(found) == len(rows) and found[200].form_score == pytest.approx(found[201].form_score)
    assert found[200].score > found[201].score and found[200].site_rate > found[201].site_rate


def test_token_files_round_trip(spark, scratch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files on this machine")
    tokenizer = str(Path(folder) / "word_bpe_49k.json")
    texts = {3: "It's a test, isn't it?\n\nÉté 12 ab.", 1: None, 2: "", 9: prose(500, 8)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_token_files(docs, f"{scratch}/tokens", tokenizer, end_id=2)
    start, want = 0, []
    for i in sorted(texts):
        ids = load_tokenizer(tokenizer).encode(texts[i] or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, f"{scratch}/tokens").collect()) == want
    ends = np.cumsum(RNG.integers(1, 900, 1000))
    assert EliasFano(len(ends), *elias_fano(ends)).all().tolist() == ends.tolist()


def test_labelled_sample_is_bounded_and_takes_only_labelled_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(60)] + [(1, "text 1"), (60, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(1, 1), (55, None), (60, 1), (99, 0)], "doc_id long, toxic int")
    everything = sorted((r.toxic, r.text) for r in labelled_sample(docs, labels, "toxic").collect())
    assert everything == sorted((i % 2, f"text {i}") for i in range(50))
    few = labelled_sample(docs, labels, "toxic", size=5)
    assert sorted(r.toxic for r in few.collect()) == [0] * 5 + [1] * 5
    assert labelled_sample(docs.limit(0), labels, "toxic").count() == 0
