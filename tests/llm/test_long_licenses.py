"""License notices in long texts, which are read in pieces, and license texts. The long texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import licenses

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""


def prose(words, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), 6)) for _ in range(words))


def test_pieces_change_nothing(spark, monkeypatch):
    notices = ["Licensed under the Apache License, Version 2.0", MIT, "SPDX-License-Identifier: ISC"]
    texts = [f"{prose(before, before)}  {notices[before % 3]} ; {prose(60, 2)}" for before in range(48)]
    texts += ["w" * 500 + f" -- {notices[0]}", " " * 500 + notices[0], None, "", " .; "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(licenses.scan_licenses(docs).collect())
    monkeypatch.setattr(licenses, "PIECE", 100)
    pieces = sorted(licenses.scan_licenses(docs).collect())
    assert [r[:3] for r in pieces] == [r[:3] for r in whole]
    # The place is that of a window, and windows start anew in each piece.
    assert all(abs(a.first_word - b.first_word) <= licenses.WINDOW for a, b in zip(pieces, whole))
    assert [r.doc_id for r in whole] == list(range(50))


def test_a_text_of_fifty_megabytes(spark):
    # The id keeps Spark from writing the text into its plan.
    filler = F.repeat(F.lit("some plain words; "), (F.col("id") + 50_000_000 // 18).cast("int"))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(filler, F.lit("released under the MIT License.")).alias("text"))
    (found,) = licenses.scan_licenses(docs).collect()
    assert found.license == "MIT" and abs(found.first_word - 3 * (50_000_000 // 18)) <= licenses.WINDOW


def test_license_texts_have_the_identifier_of_their_license(spark):
    gnu = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    texts = {
        MIT: {"MIT"},
        MIT[-140:]: {"MIT"},
        f"{gnu}.": {"GPL"},
        f"{gnu}, either version 3 of the License": {"GPL-3.0"},
        "You may copy it under the terms of the GNU Lesser General Public License.": {"LGPL"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())
