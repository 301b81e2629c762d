"""License scan: which licenses a text names or quotes.

Two kinds of evidence: phrases such as "mit license", by place; and notices that
the text contains, even with words added or changed and however its lines are
wrapped. A notice matches where a run of twice its length has at least
``containment`` of its distinct words and the name that sets the license apart
from those with a like notice. One run can match notices of several licenses.

The second is a set-similarity join of blocks of words with the notice templates.
Blocks overlap so far that every run lies in one. Template words are ordered by
how many texts have them, rarest first. A match must share one of a template's
first words (prefix filter), have enough words (length filter) and, from the
first shared word on, enough words left in the template (positional filter); only
then are the whole sets compared, and after that the runs.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in
lower case. The templates are a parameter of a few dozen sentences, so they are
sent to all tasks.

Defined cases: a null text is an empty one, with no words and no labels; rows
equal in key and text get equal results; an empty table gives no rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsync.llm.columns import once

# phrases that name a license, and their labels; each ends with the word "license"
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# labels, the notices by which licenses are usually stated, and a pattern of the words that set each apart
NOTICES = (
    ("agpl", "This program is licensed under the GNU Affero General Public License", "affero"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License", "attribution(?! (non|share|no))"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "by (nc )?sa"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ""),
    ("mit", "Released under the MIT License", "mit"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
)

# all but the other ASCII characters; listed, as Java matches a class of this kind four times as fast as a negated one
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_WORD_ANY_CASE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def license_words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(_WORD), F.lit(0))


def phrase_places(text: Column, phrases: Sequence[tuple[str, str]] = PHRASES) -> Column:
    """Array of (place of the first word, label) for every place where a phrase's words stand in a row."""
    empty = F.array().cast("array<struct<place:int,label:string>>")

    def found(words: Column) -> Column:
        def at(word: Column, i: Column) -> Column:
            hit = F.lit(None).cast("struct<place:int,label:string>")
            for phrase, label in phrases:
                *before, last = phrase.split()
                same = word == last
                for back, other in enumerate(reversed(before), 1):
                    same = same & (F.get(words, i - back) == other)
                hit = F.when(same, F.struct((i - len(before)).alias("place"), F.lit(label).alias("label"))).otherwise(hit)
            return hit

        return F.filter(F.transform(words, at), lambda x: x.isNotNull())

    endings = "|".join(sorted({p.split()[-1] for p, _ in phrases}))
    return F.when(text.rlike(f"(?i){endings}"), once(license_words(text), found)).otherwise(empty)


def _needed(words: int, containment: float) -> int:
    return math.ceil(containment * words - 1e-9)


def _blocks_with(words: Column, wanted: Sequence[str], step: int) -> Column:
    """Array of (block, words) of the blocks that have a wanted word: three steps long, one starts at every step."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*wanted), i)), lambda i: i.isNotNull())
    steps = F.array_distinct(F.transform(places, lambda i: F.floor(i / step).cast("int")))
    blocks = F.array_distinct(F.flatten(F.transform(steps, lambda s: F.array(*(F.greatest(s - back, F.lit(0)) for back in range(3))))))
    return F.transform(blocks, lambda b: F.struct(b.alias("block"), F.slice(words, b * step + 1, F.lit(3 * step)).alias("words")))


def notice_matches(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES, *, containment: float = 0.8, key: Sequence[str], text: str) -> DataFrame:
    """``key`` columns, ``block``, ``label`` and ``contained`` share of every block and template that match."""
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices), "label string, notice string, name string").select("label", "name", license_words(F.col("notice")).alias("words"))
    sets = [(r.label, r.name, sorted(set(r.words)), 2 * len(r.words)) for r in templates.collect()]
    vocabulary = sorted({w for _, _, words, _ in sets for w in words})

    known = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), license_words(F.col(text)))).alias("word"))
    frequency = dict(known.groupBy("word").count().collect())  # one row per template word
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}

    rows = []
    for label, name, words, run in sets:
        ordered, need = sorted(words, key=rank.__getitem__), _needed(len(words), containment)
        rows += [(w, place, label, name, ordered, need, run) for place, w in enumerate(ordered[: len(ordered) - need + 1])]
    prefixes = spark.createDataFrame(rows, "word string, place int, label string, name string, template array<string>, need int, run int")
    first_words = sorted({r[0] for r in rows})
    step = max(run for *_, run in sets) // 2

    found = once(license_words(F.col(text)), lambda words: _blocks_with(words, first_words, step))
    blocks = docs.select(*key, F.inline(found))
    shared = blocks.select("*", F.explode(F.array_intersect("words", F.array(*map(F.lit, first_words)))).alias("word"))
    candidates = shared.join(F.broadcast(prefixes), "word").where((F.size("words") >= F.col("need")) & (F.size("template") - F.col("place") >= F.col("need")))
    close = candidates.where(F.size(F.array_intersect("template", "words")) >= F.col("need"))

    def shared_words(start: Column) -> Column:
        part = F.slice("words", start, F.col("run"))
        return F.when(F.call_function("rlike", F.array_join(part, " "), F.concat(F.lit(r"\b("), "name", F.lit(")"))), F.size(F.array_intersect("template", part))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("run") + 1, F.lit(1)))
    overlap = close.select(*key, "block", "label", "need", F.size("template").alias("size"), F.array_max(F.transform(starts, shared_words)).alias("overlap"))
    return overlap.where("overlap >= need").select(*key, "block", "label", (F.col("overlap") / F.col("size")).alias("contained"))


def scan_licenses(docs: DataFrame, *, key: str = "doc_id", text: str = "text", containment: float = 0.8) -> DataFrame:
    """One row per document: word count, phrase places, labels of both kinds and a score.

    ``score`` is 1 where a phrase stands, else the largest contained share of a
    matching notice, else 0.
    """
    own = docs.select(F.col(key).alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text")).withColumn("doc_hash", F.xxhash64("doc_text"))
    matches = notice_matches(own, containment=containment, key=["doc_key", "doc_hash"], text="doc_text")
    found = matches.groupBy("doc_key", "doc_hash").agg(F.collect_set("label").alias("notice_labels"), F.max("contained").alias("contained"))
    named = own.select("doc_key", "doc_hash", F.regexp_count("doc_text", F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"), phrase_places(F.col("doc_text")).alias("places"))
    joined = named.join(found.withColumnRenamed("doc_key", "found_key").withColumnRenamed("doc_hash", "found_hash"), F.expr("doc_key <=> found_key AND doc_hash = found_hash"), "left")
    labels = F.array_distinct(F.col("places.label"))
    return joined.select(
        "doc_key",
        "n_words",
        "places",
        F.array_sort(labels).alias("phrase_labels"),
        F.array_sort(F.array_union(labels, F.coalesce("notice_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
