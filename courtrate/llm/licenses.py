"""Find license notices in documents by an exact set-similarity join.

A text matches a notice when some run of its words, at most ``SPREAD`` times as
long as the notice, holds at least ``CONTAINMENT`` of the notice's distinct
words. Runs go on over line breaks, as notices are often wrapped. All such
matches are found:

- Texts are cut into overlapping blocks, so that every run lies within one.
- Words are ranked by how many documents hold them, rarest first. A block that
  misses no more than the allowed number of words must hold one of a notice's
  rarest few, its *prefix*. Only such pairs are compared.
- The positions of the shared prefix word bound how many words can still agree.

Besides the notices, fixed phrases are counted wherever their words stand in a
row. Null texts are empty and have no words, phrases or labels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.llm.tables import stored
from courtrate.llm.text import ALPHANUMERIC, let, lower_ascii, run_at, starts, words

CONTAINMENT = 0.9
# Room for words between those of a notice, such as names and years.
SPREAD = 2

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening or typical sentences of common public license notices.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights"),
    ("all-rights-reserved", "All rights reserved"),
]


def license_words(text: Column) -> Column:
    return words(lower_ascii(text), ALPHANUMERIC)


def phrase_places(items: Column, phrase: str) -> Column:
    """The places, from 0, where the phrase's words stand in a row."""
    wanted = phrase.split()

    def here(at: Column) -> Column:
        same = [word == F.lit(w) for word, w in zip(run_at(items, at, len(wanted)), wanted)]
        return F.forall(F.array(*same), lambda x: x)

    # Few texts hold the first word at all, so the others are not searched.
    return F.when(F.array_contains(items, wanted[0]), F.filter(starts(items, len(wanted)), here)).otherwise(
        F.array().cast("array<int>")
    )


def word_blocks(items: Column, longest: int) -> Column:
    """Blocks of neighbouring words that hold every run of up to ``longest`` words."""
    last = F.greatest(F.ceil(F.size(items) / longest).cast("int") - 2, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * longest + 1, 2 * longest))


def match_notices(
    docs: DataFrame, notices: DataFrame | None = None, containment: float = CONTAINMENT
) -> DataFrame:
    """Per document and label with a match: ``doc_id, label, containment``, the best of its runs of words.

    ``notices`` is a table of texts to look for, ``label, text``: sentences or
    whole licenses, by default ``NOTICES``. Notices without a word match nothing.
    """
    spark: SparkSession = docs.sparkSession
    if notices is None:
        notices = spark.createDataFrame(NOTICES, "label string, text string")
    templates = notices.select("label", license_words(F.col("text")).alias("words")).filter("size(words) > 0").collect()
    if not templates:
        return docs.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("containment")).limit(0)
    vocabulary = sorted({w for t in templates for w in t.words})

    # How many documents hold each word of the notices; other words never match.
    known = F.array(*[F.lit(w) for w in vocabulary])
    held = docs.select(F.explode(F.array_intersect(license_words(F.col("text")), known)).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, notice in templates:
        ranked = [w for w in vocabulary if w in notice]
        needed = math.ceil(containment * len(ranked) - 1e-9)
        for place, word in enumerate(ranked[: len(ranked) - needed + 1]):
            rows.append((label, word, place, needed, SPREAD * len(notice), ranked))
    prefixes = spark.createDataFrame(
        rows, "label string, word string, place int, needed int, span int, ranked array<string>"
    )

    # Blocks with a prefix word, and the notices' words in them, rarest first.
    ranking = F.array(*[F.lit(w) for w in vocabulary])
    rare = F.array(*[F.lit(w) for w in sorted({r[1] for r in rows})])
    blocks = F.transform(
        let(license_words(F.col("text")), lambda items: word_blocks(items, max(r[4] for r in rows))),
        lambda block: F.struct(block.alias("block"), F.array_intersect(ranking, block).alias("words")),
    )
    found = docs.select("doc_id", F.explode(F.filter(blocks, lambda b: F.arrays_overlap(b.words, rare))).alias("b"))
    pairs = found.select("doc_id", "b.*", F.explode(F.array_intersect("b.words", rare)).alias("word"))
    # The notices are a short fixed list. Words behind the shared one bound what can still agree.
    behind = F.size("words") - F.array_position("words", F.col("word")) + 1
    close = pairs.join(F.broadcast(prefixes), "word").filter(
        (F.least(behind, F.size("ranked") - F.col("place")) >= F.col("needed"))
        & (F.size(F.array_intersect("words", "ranked")) >= F.col("needed"))
    )
    runs = F.sequence(F.lit(0), F.greatest(F.size("block") - F.col("span"), F.lit(0)))
    shared = F.array_max(
        F.transform(runs, lambda i: F.size(F.array_intersect(F.slice("block", i + 1, F.col("span")), "ranked")))
    )
    return (
        close.withColumn("shared", shared)
        .filter("shared >= needed")
        .groupBy("doc_id", "label")
        .agg(F.max(F.col("shared") / F.size("ranked")).alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
    notices: DataFrame | None = None,
) -> DataFrame:
    """Per document: ``doc_id, n_words, places, phrase_labels, notices``.

    ``places`` lists where phrases start, in words from 0, and ``notices`` the
    notices that match, with their containment. Rows that share a document id
    share their notices.
    """
    found = stored(match_notices(docs, notices, containment), "license-notices")
    matched = found.groupBy("doc_id").agg(F.collect_list(F.struct("label", "containment")).alias("notices"))
    split = docs.select("doc_id", license_words(F.col("text")).alias("words"))
    places = {label: phrase_places(F.col("words"), phrase) for phrase, label in phrases.items()}
    counted = split.select(
        "doc_id", F.size("words").alias("n_words"), F.array(*places.values()).alias("by_phrase")
    )
    labels = F.array(*[F.lit(label) for label in places])
    hit = F.filter(labels, lambda label, i: F.size(F.get("by_phrase", i)) > 0)
    return counted.join(matched, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.flatten("by_phrase").alias("places"),
        hit.alias("phrase_labels"),
        F.coalesce("notices", F.array().cast("array<struct<label:string,containment:double>>")).alias("notices"),
    )
