"""What must not depend on the texts that happen to lie beside a text. The texts are made up."""

import os

import numpy as np
import pytest

from tablewright.llm.decontamination import benchmark_matches, one_word_items, without_benchmark
from tablewright.llm.language_id import train, with_language
from tablewright.llm.token_files import _encoder, load_tokenizer


def prose(words, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), 6)) for _ in range(words))


def test_a_passage_split_over_two_documents_is_no_match(spark):
    item = prose(11, 1)
    rows, cuts = [], range(4, len(item) - 4, 9)
    for cut in cuts:
        rows += [(len(rows), f"{prose(9, 2)} {item[:cut]}"), (len(rows) + 1, item[cut:])]
    rows.append((len(rows), f"{prose(9, 3)} {item}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert 70 < len(item) < 80
    # Only the last text holds the item; cut off by four bytes, it is within its edits.
    assert {r.doc_id for r in benchmark_matches(docs, benchmark).collect()} == {1, len(rows) - 1} | {2 * i for i, cut in enumerate(cuts) if len(item) - cut <= 4}


def test_special_tokens_in_any_case():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ["a <|EndOfText|> b", "a <|endoftext|> b", "<|", "plain Words here.", "", " ", "x<|startoftext|>", "A|> B <| c"]
    expected = [load_tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts]
    encoder = _encoder(path)
    assert [np.frombuffer(ids, encoder.type).tolist() for ids in encoder.encode([t.encode() for t in texts])] == expected


def test_an_item_of_one_word_drops_no_document(spark):
    benchmark = spark.createDataFrame([(1, " The\n"), (2, "Who ran"), (3, prose(20, 5)), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the end"), (2, "He asked who ran."), (3, prose(20, 5)), (4, "")], "doc_id long, text string")
    assert [r.item_id for r in one_word_items(benchmark).collect()] == [1]
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == {(1, 1), (2, 2), (3, 3)}
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [1, 4]


def test_texts_that_fit_all_languages_alike_are_dropped(spark):
    # Made-up languages with letters of their own and, in long stretches, a word that all three have.
    words, shared = ["abc cab bac ", "def fed edf ", "ghi hig igh "], "uvw "
    network = train([w * 60 + shared * 400 for w in words] * 3, ["x", "y", "z"] * 3, steps=150)
    mixed = "".join(w * 50 for w in words)
    texts = [words[0] * 50, words[1] * 50 + words[0] * 12, mixed, shared * 200, shared * 20, "abc def ghi", "1 2 3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # A text in several languages stays, and so does one too short to judge.
    assert sorted(r.doc_id for r in with_language(docs, network).collect()) == [0, 1, 2, 4, 5]
