"""Licence notices in documents, retrieved by MinHash over short windows and then verified.

Texts and notices are cut into overlapping windows of four shingles (a shingle is five
words). A window's bands are the smallest hashes of its shingles in twelve orders. A notice
of a single shingle lies in two windows of a text that overlap by half, so it is the smallest
in one of them in a third of the orders and shares a band with a chance of 99 %; longer
notices fill whole windows and are all but certain to. Retrieved notices are verified by the
exact share of their shingles that the document contains. All steps are DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.decontaminate import word_array
from quarry.session import table

SHINGLE_WORDS = 5
WINDOW, STEP = 4, 2
CONTAINED = 0.8
ORDERS = range(1, 13)  # each number gives an order of its own

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {0}Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. {1}Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ {2}Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_GNU = """is free software{3} you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation{4} either version {1} of the License, or (at your option) any later version. This {2} is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""
_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CC_NAMES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Texts, standard headers and common short notices; longer texts are in the folder licence_texts.
NOTICES = [
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software. """ + _AS_IS),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    *[("BSD-2-Clause", _BSD_2.format(*marks)) for marks in (("", ""), ("1. ", "2. "))],
    *[("BSD-3-Clause", _BSD_3.format(*marks)) for marks in (("", "", ""), ("1. ", "2. ", "3. "))],
    *[(licence, _GNU.format(*name, kind, ":", ",")) for licence, name in _GNU_NAMES.items()
      for kind in ("program", "library")],
    *[(f"CC-{short}-4.0", text) for short, name in _CC_NAMES.items() for text in (
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"This work is licensed under the Creative Commons {name} 4.0 International License.")],
]


def notices(spark: SparkSession) -> DataFrame:
    """(licence, text) of common licences, several texts for most."""
    folder = Path(__file__).with_name("licence_texts")
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(folder.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "licence string, text string")


def with_shingles(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``id_col``, shingles): hashes of all runs of five words, in order; null for shorter texts."""
    # Each step reads the one before as a column, so no text is split again for every shingle.
    # A filter, or a plain explode, would pull the whole expression down and undo that.
    words = df.select(F.col(id_col), F.filter(word_array(F.col(text_col)), lambda w: w != "").alias("words"))
    starts = F.when(F.size("words") >= SHINGLE_WORDS,
                    F.sequence(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1)))
    return words.select(
        id_col, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS))).alias("shingles"))


def with_bands(df: DataFrame, id_col: str, step: int) -> DataFrame:
    """(``id_col``, band): band keys of the windows that begin at every ``step``-th shingle.

    The first window begins one step early, so that every shingle lies in two windows.
    """
    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(-STEP), F.size("shingles") - 1, F.lit(step)))
    windows = (df.select(id_col, "shingles", F.explode_outer(starts).alias("start"))
               .withColumn("order", F.explode(F.array(*map(F.lit, ORDERS)))))
    held = [F.get("shingles", F.col("start") + i) for i in range(WINDOW)]
    return windows.select(id_col, F.least(*[F.when(s.isNotNull(), F.xxhash64(s, "order")) for s in held]).alias("band"))


def licence_matches(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(``id_col``, licence, containment) of every licence with a text a document holds to at least 0.8.

    A licence may have several texts; the best one counts. Where texts of licences are alike, one
    is left out if all that speaks for it is also part of a better match. Null texts and texts or
    notices under five words match nothing. Other columns are ignored.
    """
    named = stored(templates.select("licence", "text", F.xxhash64("licence", "text").alias("notice")).distinct(), "named")
    known = stored(with_shingles(named, "notice", "text"), "notices")
    keys = stored(with_bands(known, "notice", 1).where("band IS NOT NULL").distinct(), "bands")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = stored(with_bands(with_shingles(texts, "doc", "text"), "doc", STEP)
                   .join(F.broadcast(keys), "band").select("doc", "notice").distinct(), "candidates")
    wanted = stored(known.select("notice", F.explode("shingles").alias("shingle")).distinct(), "shingles")
    sizes = wanted.groupBy("notice").agg(F.count("*").alias("size")).join(named.select("notice", "licence"), "notice")
    held = stored(with_shingles(texts.join(found.select("doc").distinct(), "doc", "left_semi"), "doc", "text")
                  .select("doc", F.explode_outer("shingles").alias("shingle"))
                  .join(F.broadcast(wanted), "shingle").distinct().join(found, ["doc", "notice"], "left_semi"), "held")
    matched = stored(held.groupBy("doc", "notice").agg(F.count("*").alias("n")).join(sizes, "notice")
                     .select("doc", "notice", "licence", F.struct("n", (F.col("n") / F.col("size")).alias("containment"))
                             .alias("match")).where(F.col("match.containment") >= CONTAINED), "matched")
    proof = held.join(matched, ["doc", "notice"])
    other = proof.select("doc", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("notice", "licence", "match")])
    covered = (proof.join(other, ["doc", "shingle"])
               .where((F.col("licence") != F.col("other_licence")) & (F.col("other_match") > F.col("match")))
               .groupBy("doc", "notice", "other_notice", "match").agg(F.count("*").alias("common"))
               .where(F.col("common") == F.col("match.n")).select("doc", "notice").distinct())
    return (matched.join(covered, ["doc", "notice"], "left_anti").groupBy(F.col("doc").alias(id_col), "licence")
            .agg(F.max("match.containment").alias("containment")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in ``documents``."""
    return licence_matches(table(spark, tables_dir, "documents"), notices(spark))
