"""Find license notices in texts: MinHash bands retrieve candidates, shared shingles confirm them.

For every notice length there are overlapping windows of that many words. A window and a notice
are compared if all ROWS minima of one of BANDS bands agree. A match then holds at least `least_share`
of the notice's five-word shingles, and the phrase that tells the notice from related licenses. At a share of
0.8, the two sets have a similarity of 2/3, and are compared with a probability of
1 - (1 - (2/3) ** ROWS) ** BANDS = 0.999; equal ones always are.

Windows are only cut around anchors. The anchor of a shingle is its longest word, so a text
without any notice's anchor has none of its shingles, and nothing is missed. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirescope.llm.mixing import words_of

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 2

# Opening or identifying sentences of common public licenses, and a phrase of up to five plain words that a match
# must hold (empty: none), where a related license differs in little else.
NOTICES = [
    ("MIT", "Released under the MIT License.", ""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "version 2.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software", ""),
    ("ISC", "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", ""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "v 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work", ""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", ""),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", ""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "attribution-sharealike 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "attribution-noncommercial 4.0"),
]
GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
for _id, _name, _version in GNU_LICENSES:
    NOTICES += [
        (_id, f"This work is licensed under the {_name}, version {_version}.", f"license version {_version}"),
        (_id, f"terms of the {_name} as published by the Free Software Foundation, either version {_version} of the License", f"version {_version} of the license"),
    ]
# Licenses whose text holds another one's notice, too.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}


def plain_words(text: Column) -> Column:
    """Lower-cased words without punctuation at their ends."""
    return F.filter(F.transform(words_of(text), lambda w: F.btrim(w, F.lit(".,;:!?()[]\"'"))), lambda w: w != "")


def shingles(words: Column) -> Column:
    """The distinct runs of SHINGLE_WORDS words; fewer words are one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(SHINGLE_WORDS)), " ")))


def band_keys(runs: Column) -> Column:
    """One key per band, made of the minima of its ROWS hash functions over the shingles."""
    least = lambda k: F.array_min(F.transform(runs, lambda s: F.xxhash64(s, F.lit(k))))
    return F.array(*[F.xxhash64(F.lit(b), *[least(b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None, least_share: float = 0.8) -> DataFrame:
    """(doc_id, license_id, first_word, share): the best match of each license in each document.

    first_word is the position of the matching window among the words that hold more than
    punctuation, from 0; the first of equally good windows counts. share is the part of the
    notice's shingles found there. A license is left out where one that extends it is found. Null texts have no match, and rows with equal doc_id count as
    one document.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices or NOTICES, "license_id string, notice string, mark string")
    known = known.select("license_id", "mark", plain_words(F.col("notice")).alias("words")).where(F.size("words") > 0)
    known = known.select("license_id", "mark", F.size("words").alias("length"), shingles(F.col("words")).alias("notice_runs"))
    longest_word = lambda run: F.array_sort(F.split(run, " "), lambda a, b: F.length(b) - F.length(a))[0]
    facts = known.agg(
        F.array_distinct(F.flatten(F.collect_set(F.transform("notice_runs", longest_word)))).alias("anchors"),
        F.collect_set("length").alias("lengths"),
    ).first()
    anchors, lengths = F.lit(facts["anchors"]), F.lit(facts["lengths"])
    widest = max(facts["lengths"])

    words = docs.select("doc_id", plain_words(F.col("text")).alias("words")).where(F.arrays_overlap("words", anchors))
    marks = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.array_contains(anchors, F.col("words")[i - 1]))
    around = words.select("doc_id", "words", F.explode(marks).alias("mark")).select(
        "doc_id",
        F.greatest(F.col("mark") - widest + 1, F.lit(1)).alias("base"),
        "mark",
        F.slice("words", F.greatest(F.col("mark") - widest + 1, F.lit(1)), F.lit(2 * widest)).alias("near"),
    )
    # Windows of every length that hold the mark.
    starts = F.sequence(F.greatest(F.col("mark") - F.col("length") + 1, F.lit(1)), F.col("mark"))
    windows = around.select("*", F.explode(lengths).alias("length")).select("*", F.explode(starts).alias("start"))
    windows = windows.select(
        "doc_id", "length", "start", shingles(F.slice("near", F.col("start") - F.col("base") + 1, F.col("length"))).alias("runs")
    )
    found = windows.select("*", F.explode(band_keys(F.col("runs"))).alias("key"))
    # The notices are a fixed list, hence small enough for every executor.
    listed = known.select("*", F.explode(band_keys(F.col("notice_runs"))).alias("key"))
    share = F.size(F.array_intersect("runs", "notice_runs")) / F.size("notice_runs")
    marked = F.exists("runs", lambda run: F.concat(F.lit(" "), run, F.lit(" ")).contains(F.concat(F.lit(" "), F.col("mark"), F.lit(" "))))
    matches = found.join(F.broadcast(listed), ["key", "length"]).withColumn("share", share)
    matches = matches.where((F.col("share") >= least_share) & ((F.col("mark") == "") | marked))
    best = F.max(F.struct("share", (-F.col("start")).alias("place"))).alias("best")
    matches = matches.groupBy("doc_id", "license_id").agg(best)
    in_document = F.collect_set("license_id").over(Window.partitionBy("doc_id"))
    extension = F.element_at(F.create_map(*[F.lit(x) for pair in EXTENDED_BY.items() for x in pair]), F.col("license_id"))
    matches = matches.withColumn("extended", F.coalesce(F.array_contains(in_document, extension), F.lit(False))).where("not extended")
    return matches.select("doc_id", "license_id", (-F.col("best.place") - 1).cast("long").alias("first_word"), F.col("best.share").alias("share"))
