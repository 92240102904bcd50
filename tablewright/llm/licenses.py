"""Find license notices in texts.

A text becomes the hashes of its three-word shingles, in order. Windows of eight
shingles, one at every fourth, are compared with all runs of five shingles of
the templates by MinHash: each of 20 bands holds one min-hash, so a window that
holds a whole run shares a band with a probability above 0.9999 (0.999 for
templates of only three shingles). What a band retrieves is then verified: the
share of the template's own shingles that stand around the window. Lines with an
SPDX tag name their licenses themselves and are read as they stand.

Only DataFrame functions are used. Long texts are cut between words into pieces
that overlap by more than a notice, so a task never holds the windows of a whole
text. Only windows that hit a template leave their task, so a frequent notice is
no hot key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE, WINDOW, STEP, RUN, BANDS = 3, 8, 4, 5, 20
#: Characters after which a long text is cut, at the end of the word.
PIECE = 50_000

#: Notices by SPDX identifier: sentences that name the license, and passages of the license itself.
NOTICES = {
    "Apache-2.0": ["TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. License shall mean the terms"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
        "governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": ["each individual or legal entity that creates, contributes to the creation of, or owns Covered Software"],
    "EPL-1.0": [],
    "EPL-2.0": [],
    "BSL-1.0": ["any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0", "Creative Commons Legal Code CC0 1.0 Universal"],
    "ISC": [
        "with or without fee is hereby granted, provided that the above copyright notice and this permission notice",
    ],
    "0BSD": ["for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors"],
}

#: Licenses of which a notice may leave out the version, and how the identifiers with a version begin.
UNVERSIONED = {"GPL": "GPL-", "LGPL": "LGPL-", "AGPL": "AGPL-"}

#: Names that a sentence gives a license.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "BSD": [f"{kind} License" for kind in ("BSD", "New BSD", "Modified BSD", "Simplified BSD", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD")],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
}
_SENTENCES = [f"{verb} under the {{}}" for verb in ("licensed", "released", "distributed", "available", "published", "provided")]
_SENTENCES += ["terms of the {}", "conditions of the {}", "governed by the {}", "covered by the {}"]

for _id, _kind, _short, _version in (
    ("GPL-2.0", "", "GPL", "2"),
    ("GPL-3.0", "", "GPL", "3"),
    ("LGPL-2.1", "Lesser ", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser ", "LGPL", "3"),
    ("AGPL-3.0", "Affero ", "AGPL", "3"),
):
    _name, _by = f"GNU {_kind}General Public License", "as published by the Free Software Foundation"
    _NAMES[_id] = [f"{_name} {v}{_version}" for v in ("version ", "v", "")]
    _NAMES[_id] += [f"{gnu}{_short}{v}{_version}" for gnu in ("", "GNU ") for v in (" version ", " v", "v", " ")]
    # The standard file header, with its usual variants.
    NOTICES[_id] += [f"the {_name} {_by}, either version {_version} {rest}" for rest in ("of the License", "or (at your option)")]
    NOTICES[_id] += [f"the {_name} version {_version} {_by}", f"the {_name} {_by}, version {_version} of the License"]

for _id, _kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")):
    _NAMES[_id] = [f"GNU {_kind}General Public License", f"GNU {_id}", f"{_id} license"]
    NOTICES[_id] = [f"the GNU {_kind}General Public License as published by the Free Software Foundation"]

for _id, _names in _NAMES.items():
    # A sentence of fewer than five words has too few shingles.
    NOTICES[_id] += [text for n in _names for s in _SENTENCES if len(re.findall(r"\w+", text := s.format(n))) >= 5]

for _kind, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("3.0", "4.0"):
        NOTICES[f"CC-{_kind}-{_version}"] = [
            f"Licensed under CC {_kind} {_version}",
            f"under the CC {_kind} {_version}",
            f"under a CC {_kind} {_version}",
            f"Creative Commons {_name} {_version}",
        ]

#: What an SPDX line says after its tag: identifiers joined by AND, OR and WITH.
_TAG = r"(?i)\bSPDX-License-Identifier\s*:"
_EXPRESSION = r"^[\s(\"']*[A-Za-z0-9][\w.+-]*(?:[\s)]+(?:AND|OR|WITH)[\s(]+[A-Za-z0-9][\w.+-]*)*"

#: One random number per band; min-hashes are taken after an exclusive or with it.
_FLIPS = [int(x) for x in np.random.default_rng(7).integers(-(1 << 62), 1 << 62, BANDS)]


def _plain(text: str) -> Column:
    """The words of a text in lower case, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def _words(plain: str | Column, limit: int = -1) -> Column:
    return F.array_remove(F.split(plain, " ", limit), "")


def _count(plain: str | Column) -> Column:
    """How many words there are, without a list of them. A piece may start with its space."""
    trimmed = F.trim(plain)
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1)


def _pieces(docs: DataFrame, overlap: int) -> DataFrame:
    """``doc_id, before, words``: the words of each piece of a text and up to ``overlap`` that follow it, after ``before`` others."""
    cut = F.regexp_extract_all("plain", F.lit(rf"(?s).{{1,{PIECE}}}[^ ]*"), F.lit(0))
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain("text").alias("plain")).select("doc_id", cut.alias("cut"))
    pieces = pieces.select("doc_id", "cut", F.transform("cut", _count).alias("counts"))

    def piece(text: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("counts", F.lit(1), i), F.lit(0), lambda a, b: a + b)
        return F.struct(text.alias("text"), F.coalesce(F.get("cut", i + 1), F.lit("")).alias("next"), before.alias("before"))

    # With explode, Spark would also test the list for emptiness before it is stored, and cut each text twice.
    pieces = pieces.select("doc_id", F.explode_outer(F.transform("cut", piece)).alias("piece"))
    # A piece starts with its space, so the limit leaves room for an empty word and for the rest.
    after = F.slice(_words("piece.next", overlap + 2), F.lit(1), F.lit(overlap))
    return pieces.select("doc_id", "piece.before", F.concat(_words("piece.text"), after).alias("words"))


def _shingles(words: str) -> Column:
    """Hash of the words at each place and after it; the last two hold fewer words and match nothing."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def _in_bands(windows: DataFrame, of: str) -> DataFrame:
    """A row for each ``band`` of each window, with the min-hash ``key`` of the up to WINDOW shingles in ``of``."""
    flips = F.posexplode(F.array(*map(F.lit, _FLIPS))).alias("band", "flip")
    key = F.least(*[F.get(of, F.lit(k)).bitwiseXOR(F.col("flip")) for k in range(WINDOW)])
    return windows.select("*", flips).withColumn("key", key).drop("flip")


def _tagged(docs: DataFrame, known: Mapping[str, Sequence[str]]) -> DataFrame:
    """``doc_id, license, containment, place`` of each license that an SPDX line names, without "only", "or later" and exceptions."""
    texts = docs.where(F.col("text").rlike(_TAG)).select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    parts = texts.select("doc_id", "row", F.posexplode(F.split("text", _TAG)).alias("part", "text"))
    # The tag itself has three words.
    before = F.sum(_count(_plain("text")) + 3).over(Window.partitionBy("row").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    said = F.regexp_replace(F.regexp_extract("text", _EXPRESSION, 0), r"[\s)]+WITH[\s(]+[\w.+-]+", "")
    named = parts.withColumn("place", before - 2).where("part > 0").select("doc_id", "place", F.explode(F.split(said, r"[\s()\"']+")).alias("license"))
    named = named.withColumn("license", F.regexp_replace("license", r"(?i)(-only|-or-later|\+)?[.-]*$", ""))
    spelled = F.create_map(*[F.lit(x) for name in known for x in (name.lower(), name)])
    named = named.where(~F.lower("license").isin("", "and", "or", "none", "noassertion"))
    return named.select("doc_id", F.coalesce(spelled[F.lower("license")], "license").alias("license"), F.lit(1.0).alias("containment"), "place")


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.9) -> DataFrame:
    """``doc_id, license, containment, first_word`` of each notice that a document holds.

    ``containment`` is the share of the notice's shingles found together, and
    ``first_word`` the place, in words, near which the first stands. Null and
    empty texts hold none, and texts of any length are read whole. Rows with one
    ``doc_id`` are reported together. A notice that names no version is reported
    as ``UNVERSIONED`` has it, unless the document names a version as well.
    A notice needs at least three shingles, that is five words.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(k, t) for k, texts in notices.items() for t in texts], "license string, text string").withColumn("words", _words(_plain("text")))
    templates = templates.select("license", F.slice(_shingles("words"), F.lit(1), F.size("words") - SHINGLE + 1).alias("template"))
    runs = F.sequence(F.lit(1), F.greatest(F.size("template") - RUN + 1, F.lit(1)))
    keys = templates.select("license", "template", F.explode(F.transform(runs, lambda i: F.slice("template", i, RUN))).alias("run"))
    keys = _in_bands(keys, "run").drop("run").distinct()

    longest = max(len(re.findall(r"\w+", text)) for texts in notices.values() for text in texts)
    places = F.sequence(F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), F.lit(STEP))

    def window(place: Column) -> Column:
        around = F.slice("shingles", F.greatest(F.lit(1), place - longest), F.lit(2 * longest + WINDOW))
        return F.struct(place.alias("place"), F.slice("shingles", place, WINDOW).alias("own"), around.alias("around"))

    windows = (
        _pieces(docs, longest + WINDOW)
        .select("doc_id", "before", _shingles("words").alias("shingles"))
        .select("doc_id", "before", F.transform(places, window).alias("windows"))
        # As above: with explode, the text would be split anew for each word.
        .select("doc_id", "before", F.explode_outer("windows").alias("window"))
        .select("doc_id", "before", "window.place", "window.own", "window.around")
    )
    # A notice has a few dozen keys, and the notices are given by the caller.
    around = _in_bands(windows, "own").join(F.broadcast(keys), ["band", "key"])
    # Only as much text as the notice is long; more could hold its shingles by chance.
    size, own = F.size("template"), F.least(F.col("place"), F.lit(longest + 1))
    around = around.withColumn("around", F.slice("around", F.greatest(F.lit(1), own - size), 2 * size + WINDOW))
    share = F.size(F.array_intersect("template", "around")) / F.size(F.array_distinct("template"))
    verified = around.withColumn("containment", share).where(F.col("containment") >= containment)
    verified = verified.select("doc_id", "license", "containment", (F.col("before") + F.col("place")).alias("place")).unionByName(_tagged(docs, notices))
    found = verified.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), (F.min("place") - 1).cast("long").alias("first_word")
    )
    family = F.create_map(*[F.lit(x) for pair in UNVERSIONED.items() for x in pair])[F.col("license")]
    others = F.collect_list("license").over(Window.partitionBy("doc_id"))
    versioned = F.exists("others", lambda other: other.startswith(F.col("family")))
    found = found.withColumns({"family": family, "others": others})
    return found.where(F.col("family").isNull() | ~versioned).drop("family", "others")
