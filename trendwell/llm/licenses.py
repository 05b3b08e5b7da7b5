"""Find licences in documents: full texts, usual file headers and one-line notices.

Notices and documents are compared as sets of word shingles.  Overlapping windows
of a document, as long as the notices sought, are reduced to MinHash values; a window
that shares a value with a notice is compared with it exactly.  Windows are
placed so that one of them has a Jaccard similarity above 1/3 with any notice
it holds, and ``HASHES`` one-row bands then miss it with a probability below 0.0001.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.llm.work import read_table, staged

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 24
#: Usual one-line notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Further one-line notices, of other versions.
OTHER_NOTICES = {
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
}
#: File header of the GNU licences.
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} {terms}.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {name} for more details."""
GNU_TERMS = {
    "only": "version {} as published by the Free Software Foundation",
    "or-later": "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version",
}
GNU_VERSIONS = [
    ("GPL", "2.0", "program", "General Public License"), ("GPL", "3.0", "program", "General Public License"),
    ("LGPL", "2.1", "library", "Lesser General Public License"), ("LGPL", "3.0", "library", "Lesser General Public License"),
    ("AGPL", "3.0", "program", "Affero General Public License"),
]
#: A notice this many times shorter than a text of the same licence around it is a part of the text.
PART_OF_TEXT = 8


def templates() -> list[tuple[str, str]]:
    """SPDX identifiers with the texts, file headers and notices that stand for them."""
    found = [*NOTICES.items(), *OTHER_NOTICES.items()]
    for kind, version, work, name in GNU_VERSIONS:
        for end, terms in GNU_TERMS.items():
            found.append((f"{kind}-{version}-{end}", GNU_HEADER.format(work=work, name=name, terms=terms.format(version.removesuffix(".0")))))
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        found.append((path.stem, text))
        if path.stem.startswith("BSD"):  # often with bullets in place of numbers
            found.append((path.stem, re.sub(r"(?m)^\s*\d\.", "", text)))
    return found


def _family(license: Column) -> Column:
    """What the versions of one licence have in common; the GNU licences share most of their wording."""
    return F.regexp_replace(F.regexp_replace(license, r"-\d.*$", ""), "^[AL]GPL$", "GPL")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words; case and punctuation do not matter."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = F.transform(F.array(words), lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(size)))
    )))
    return F.coalesce(runs[0], F.array().cast("array<bigint>"))


def _minima(hashes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(HASHES)), lambda p: F.struct(
        p.alias("p"), F.array_min(F.transform(hashes, lambda x: F.struct(F.xxhash64(x, p).alias("h"), x.alias("x")))).alias("least")
    ))


def find_notices(docs: DataFrame, notices: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Notices that occur in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``notices`` the columns ``license`` and ``notice``: a
    list that fits in memory.  Returns ``doc_id, license, containment, first_word``: the
    largest share of the notice's shingles in one window, and the word at which the first such
    window starts.  Where versions of one licence match the same words, the best match counts.  Notices of fewer than five words are not sought; null and short texts hold none.
    """
    sought = (
        notices.select("license", F.array_distinct(shingles(F.col("notice"))).alias("own"))
        .where(F.size("own") > 0)
        .withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int"))
    )
    sought = staged(sought, "notices")
    keys = staged(sought.select("license", "span", "own", F.inline(_minima(F.col("own")))), "notice_keys")
    spans = {r.span: r.least for r in keys.groupBy("span").agg(F.collect_set("least.x").alias("least")).collect()}
    if not spans:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)

    # a window agrees with a notice only on one of the notice's own minima, so texts without any need no windows
    texts = docs.select("doc_id", shingles(F.col("text")).alias("all"))
    texts = staged(texts.where(F.arrays_overlap("all", F.lit(sorted({x for least in spans.values() for x in least})).cast("array<bigint>"))), "texts_with_notices")
    near = F.array(*(F.when(F.arrays_overlap("all", F.lit(least).cast("array<bigint>")), F.lit(span)) for span, least in sorted(spans.items())))
    step = F.greatest(F.lit(1), F.floor(F.col("span") / 2).cast("int"))
    windows = texts.withColumn("span", F.explode(F.array_compact(near))).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("all") - 1, step)))
    windows = windows.select("doc_id", "span", "start", F.slice("all", F.col("start") + 1, F.col("span") + step - 1).alias("part"))
    met = windows.select("*", F.inline(_minima(F.col("part")))).join(F.broadcast(keys.select("license", "span", "own", "p", "least")), ["span", "p", "least"])
    met = met.select("doc_id", "license", "start", "part", F.size("own").alias("size"), F.array_intersect("part", "own").alias("both"))
    met = met.withColumn("containment", F.size("both") / F.col("size")).where(F.col("containment") >= min_containment)
    first, last = (F.col("start") + F.array_position("part", F.element_at("both", i)) for i in (1, -1))
    met = met.select("doc_id", "license", "start", "size", "containment", _family(F.col("license")).alias("family"), first.alias("first"), last.alias("last")).distinct()

    # matches of one family that overlap compete
    order = Window.partitionBy("doc_id", "family").orderBy("first", "last")
    apart = F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    met = met.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("place", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = Window.partitionBy("doc_id", "family", "place")
    met = met.withColumn("longest", F.max("size").over(place)).where(F.col("size") * PART_OF_TEXT > F.col("longest"))
    met = met.withColumn("best", F.max("containment").over(place)).withColumn("own_best", F.max("containment").over(place.partitionBy("doc_id", "family", "place", "license")))
    return met.where("own_best = best").groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("start").alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in all documents."""
    notices = spark.createDataFrame(templates(), "license string, notice string")
    return find_notices(read_table(spark, data_dir, "documents"), notices)
