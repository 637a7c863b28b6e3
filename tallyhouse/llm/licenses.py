"""Finding license notices in documents.

Notices are short and a document is long, so a document is cut into
overlapping windows a little longer than the notice looked for. MinHash values
of a window's shingles retrieve the notices it may hold; the share of the
notice's shingles that the window really has then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import stored

SHINGLE_WORDS = 5
_FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
         "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_KEEP = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
             "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
             "in the documentation and/or other materials provided with the distribution.")
_BSD_NAME = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
            "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
            "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
            "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
            "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
            "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.")
_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
          "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
          "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
          "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
#: Well-known notices and whole short licenses by SPDX identifier. A license may have several.
NOTICES = [
    ("AGPL-3.0-or-later", _FREE.format("Affero General Public License", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_KEEP} {_BSD_END}"),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),  # the sentence that they share, alone
    ("BSD-3-Clause", f"{_BSD} {_BSD_KEEP} {_BSD_NAME} {_BSD_END}"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0-or-later", _FREE.format("General Public License", 2)),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", _FREE.format("General Public License", 3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1-or-later", _FREE.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _FREE.format("Lesser General Public License", 3)),
    ("MIT", "Released under the MIT License"),
    ("MIT", f"{_MIT} {_AS_IS}"),
    ("MIT", _MIT[:_MIT.index(" (the")]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(license, notice) rows of ``notices``, by default the well-known ones."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices or NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; words are runs of letters and digits
    in lower case. NULL for fewer words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    marks = F.transform(words, lambda word: F.xxhash64(word))
    # The words' hashes are handed to the lambda as one value, so they are not worked out again for each shingle.
    return F.flatten(F.transform(F.array(marks), lambda m: F.transform(
        F.when(F.size(m) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(m) - SHINGLE_WORDS)),
        lambda i: F.xxhash64(*[m[i + k] for k in range(SHINGLE_WORDS)]))))


def license_notices(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_share: float = 0.8, bands: int = 24) -> DataFrame:
    """(id, license, share, first_word): every license of which a document
    holds a notice, with the largest share of the notice's shingles found in
    one place and the position of the first such place, in words. Where the
    notices of several licenses match the same words, as many are alike, only
    the one with the largest share counts, then the longest.

    ``notices`` (license, notice) is a small table of parameters. A window is
    half longer than the notice, so a notice always lies within one window and
    makes up at least half of it or so: with one MinHash value a band, each by
    a hash function of its own, 24 bands miss a notice in fewer than one of
    10,000 places, whatever words stand around it. A notice or a text
    with fewer than five words matches nothing, as does NULL. Rows that repeat
    an id give one result for each license. Other columns are not read.
    """
    def least(marks: Column, band: int) -> Column:
        return F.array_min(F.transform(marks, lambda mark: F.xxhash64(mark, F.lit(band))))

    def behind(marks: Column, band: int) -> Column:
        return F.array_min(F.transform(marks, lambda mark: F.struct(F.xxhash64(mark, F.lit(band)), mark.alias("mark"))))["mark"]

    def signature(marks: Column) -> Column:
        return F.array(*[least(marks, band) for band in range(bands)])

    known = notices.select("license", shingles(F.col("notice")).alias("wanted")).where(F.size("wanted") > 0)
    known = known.withColumn("span", F.size("wanted")).withColumn("wanted", F.array_distinct("wanted"))
    known = stored(known.withColumn("signature", signature(F.col("wanted"))).withColumn("length", F.size("wanted")), "notices")
    lengths = [row[0] for row in known.select("length").distinct().collect()]
    # A window's MinHash value can equal a notice's only if the shingle behind it is there.
    telling = [row[0] for row in known.select(F.explode(F.array(*[behind(F.col("wanted"), band) for band in range(bands)]))).distinct().collect()]
    if not lengths:
        lengths, telling = [1], [0]
    marked = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col)).alias("marks")).where(
        F.arrays_overlap("marks", F.array(*map(F.lit, telling))))

    def windows(length: int) -> Column:
        step = max(1, length // 2)
        return F.transform(F.sequence(F.lit(0), F.size("marks") - 1, F.lit(step)), lambda at: F.struct(
            F.lit(length).alias("length"), at.alias("at"), F.slice("marks", at + 1, length + step).alias("window")))

    windowed = marked.select("id", F.explode(F.concat(*map(windows, lengths))).alias("w")).select("id", "w.*").where(
        F.arrays_overlap("window", F.array(*map(F.lit, telling))))
    retrieved = (windowed.select("id", "length", "at", "window", F.posexplode(signature(F.col("window"))).alias("band", "value"))
                 .join(F.broadcast(known.select("license", "wanted", "length", "span", F.posexplode("signature").alias("band", "value"))),
                       ["length", "band", "value"]))
    share = F.size(F.array_intersect("wanted", "window")) / F.col("length")
    # The notice lies around the middle one of its shingles: windows of different lengths that hold it then agree.
    hits = F.filter(F.transform("window", lambda mark, k: F.when(F.array_contains("wanted", mark), k)), lambda k: k.isNotNull())
    half = F.floor(F.col("span") / 2).cast("int")
    first = F.greatest(F.lit(0), F.col("at") + F.get(hits, F.floor(F.size(hits) / 2).cast("int")) - half)
    held = retrieved.where(share >= min_share).select("id", F.struct(
        share.alias("share"), "length", "license", first.alias("first"), (first + F.col("span") - 1).alias("last")).alias("found"))
    # One document's notices, each once: at most a few for each of its own passages.
    places = held.groupBy("id").agg(F.collect_set("found").alias("all"))

    def better(one: Column, two: Column) -> Column:
        return (two["first"] <= one["last"]) & (one["first"] <= two["last"]) & (
            F.struct(two["share"], two["length"], two["license"]) > F.struct(one["share"], one["length"], one["license"]))

    best = F.filter("all", lambda one: ~F.exists("all", lambda two: better(one, two)))
    return (places.select("id", F.explode(best).alias("found")).groupBy(F.col("id").alias(id_col), F.col("found.license").alias("license"))
            .agg(F.max("found.share").alias("share"), F.min("found.first").alias("first_word")))
