"""Syncmer fingerprints, next rows and license scans against plain Python."""

from __future__ import annotations

import random
import re
from itertools import accumulate, pairwise

import xxhash
from pyspark.sql import functions as F

from leadsync.llm import licenses, syncmers
from leadsync.llm.neighbours import with_next


def _signed(data: bytes, seed: int) -> int:
    return int.from_bytes(xxhash.xxh64(data, seed % 2**64).digest(), "big", signed=True)


def _plain_places(text):
    """Where runs of words start whose least pair stands at an edge; 0 for a text without any."""
    words = [_signed(w.encode(), 42) for w in (text or "").split()]
    pairs = [_signed(b.to_bytes(8, "little", signed=True), _signed(a.to_bytes(8, "little", signed=True), 42)) for a, b in pairwise(words)]
    runs = [pairs[i : i + syncmers.PAIRS] for i in range(len(words) - syncmers.K + 1)]
    return [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])] or [0]


def test_anchors_equal_plain_ones_and_prints_keep_their_places(docs_of):
    random.seed(4)
    sizes = [0, 1, 15, 16, 17, 18, 19, 33, 500, 3000, 60]
    # made-up texts, some of few different words or of one word alone
    rows = [(i, " ".join(f"w{random.randrange(10 ** (i % 4 + 1))}" for _ in range(n))) for i, n in enumerate(sizes)]
    rows += [(90, None), (91, "same " * 80), (92, " \n\t ")]
    got = docs_of(rows).select("doc_id", "text", syncmers.syncmer_anchors(F.col("text")).alias("anchors"), syncmers.fingerprint(F.col("text")).alias("prints")).collect()
    assert len(got) == len(rows)
    for r in got:
        places = [a.place for a in r.anchors]
        assert places == _plain_places(r.text)
        assert list(accumulate(p & 15 for p in r.prints)) == places
        assert [p >> 4 for p in r.prints] == [a.hash >> 4 for a in r.anchors]


def test_fingerprints_are_much_smaller_than_their_texts(docs_of):
    random.seed(5)
    text = " ".join("".join(random.choices("abcdefgh", k=random.randrange(2, 9))) for _ in range(20_000))
    size = docs_of([(1, text)]).select(F.length(syncmers.fingerprint_text(syncmers.fingerprint(F.col("text"))))).first()[0]
    assert size < len(text) / 5


def test_anchors_depend_on_their_own_words_alone(docs_of):
    random.seed(3)
    a, b, c = ([f"{x}{random.randrange(10**6)}" for _ in range(400)] for x in "abc")
    # made-up texts: the passage b stands in both, at different places
    rows = [(0, " ".join(a + b)), (1, " ".join(["x"] * 7 + b + c)), (2, None), (3, ""), (4, "three words only"), (5, "three words only")]
    got = {r.doc_id: r for r in docs_of(rows).select("doc_id", syncmers.syncmer_anchors(F.col("text")).alias("anchors"), syncmers.fingerprint(F.col("text")).alias("prints")).collect()}
    inside = [{(x.place - at, x.hash) for x in got[i].anchors if at <= x.place <= at + 400 - syncmers.K} for i, at in ((0, 400), (1, 7))]
    assert inside[0] == inside[1] and 30 < len(inside[0]) < 70
    assert got[2].prints == got[3].prints and got[4].prints == got[5].prints != got[3].prints


def test_likeness_is_near_the_jaccard_index(docs_of):
    words = [f"w{i}" for i in range(600)]
    texts = docs_of([(0, " ".join(words))]).select(
        syncmers.fingerprint(F.col("text")).alias("a"), *(syncmers.fingerprint(F.lit(" ".join(words[:n] + [f"v{i}" for i in range(600 - n)]))).alias(f"b{n}") for n in (600, 300, 0))
    )
    full, half, none = texts.select(*(syncmers.likeness(F.col("a"), F.col(f"b{n}")) for n in (600, 300, 0))).first()
    assert full == 1 and none == 0 and 0.1 < half < 0.6


def test_long_texts_are_matched_by_all_anchors_and_their_places(docs_of):
    random.seed(9)
    a, b = ([f"{x}{random.randrange(10**6)}" for _ in range(20_000)] for x in "ab")
    # made-up texts: one word changed, one passage shared, every seventh word doubled
    others = [[*a[:9000], "new", *a[9001:]], [*b[:5000], *a[100:400], *b[5000:]], [w for i, w in enumerate(a) for w in [w] * (1 + (i % 7 == 0))]]
    pairs = docs_of([(i, " ".join(o)) for i, o in enumerate(others)]).withColumn("a", F.lit(" ".join(a)))
    got = {r.doc_id: r.near for r in pairs.select("doc_id", syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("text"))).alias("near")).collect()}
    assert 0.998 < got[0] < 1 and 0.004 < got[1] < 0.012 and got[2] < 0.5


def test_every_text_has_an_anchor(docs_of):
    rows = [(i, " ".join(f"w{i * 7 + k}" for k in range(i % 40))) for i in range(400)]
    found = docs_of(rows).select("text", syncmers.fingerprint(F.col("text")).alias("prints")).withColumn("own", syncmers.likeness(F.col("prints"), F.col("prints")))
    assert all(r.prints and r.own == 1 for r in found.collect())


def test_next_rows_wrap_around(docs_of):
    rows = [(i * 3 - 50, f"t{i}") for i in range(100)]
    got = {r.doc_id: r.next_text for r in with_next(docs_of(rows).select("doc_id", "text"), "doc_id", "text", ["text"]).collect()}
    assert got == {key: rows[(i + 1) % 100][1] for i, (key, _) in enumerate(rows)}
    odd = with_next(docs_of([(1, "b"), (1, "a"), (None, "z"), (2, "c")]).select("doc_id", "text"), "doc_id", "text", ["text"])
    assert {(r.text, r.next_text) for r in odd.collect()} == {("a", "b"), ("b", "c"), ("c", "z"), ("z", "a")}
    assert with_next(docs_of([(1, "b")]).select("doc_id", "text").limit(0), "doc_id", "text", ["text"]).count() == 0


def _plain_matches(text, notices, containment):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    found, own = set(), words(text or "")
    for label, notice, name in notices:
        template = words(notice)
        runs = [own[i : i + 2 * len(template)] for i in range(len(own))]
        if any(len({*template} & {*run}) >= containment * len({*template}) - 1e-9 and re.search(rf"\b({name})", " ".join(run)) for run in runs):
            found.add(label)
    return found


def test_license_words_break_at_other_ascii_characters_only(docs_of):
    chars = [chr(c) for c in (*range(0x500), 0x2028, 0x3000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF)]
    rows = [(0, "".join(f"aB{c}" for c in chars)), (1, "".join(chars)), (2, " ".join(chars))]
    got = docs_of(rows).select("doc_id", licenses.license_words(F.col("text")).alias("words")).collect()
    counts = {r.doc_key: r.n_words for r in licenses.scan_licenses(docs_of(rows)).collect()}
    for doc, text in rows:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert {r.doc_id: r.words for r in got}[doc] == plain and counts[doc] == len(plain)


def test_license_scan_finds_what_comparing_all_blocks_finds(docs_of):
    random.seed(5)
    texts = [None, "", "MIT license, the Apache License; GNU GENERAL PUBLIC LICENSE\nmit\nlicense", "Mit licenses", "license"]
    for _, notice, _ in licenses.NOTICES * 6:
        words = notice.split()
        for _ in range(random.randrange(5)):
            words[random.randrange(len(words))] = random.choice(["the", "license", "other", "work"])
        texts.append("Some line before\n" + " ".join(words + ["and", "more"] * random.randrange(20)))
        texts.append("# x\n" * random.randrange(90) + "\n# ".join(" ".join(words[i : i + 6]) for i in range(0, len(words), 6)))
    rows = [*enumerate(texts), (0, None), (3, "Mit licenses"), (None, "Released under the MIT License.")]
    for row in licenses.scan_licenses(docs_of(rows)).collect():
        text = texts[row.doc_key] if row.doc_key is not None else rows[-1][1]
        assert set(row.labels) - set(row.phrase_labels) <= _plain_matches(text, licenses.NOTICES, 0.8) <= set(row.labels), text
        if row.doc_key == 2:
            assert [(p.place, p.label) for p in row.places] == [(0, "mit"), (3, "apache"), (6, "gpl"), (9, "mit")]
            assert row.n_words == 11 and row.score == 1
        if row.doc_key in (0, 1):
            assert (row.n_words, row.labels, row.score) == (0, [], 0)
    assert licenses.scan_licenses(docs_of(rows)).count() == len(rows)


def test_wrapped_notices_are_found_and_like_licenses_told_apart(docs_of):
    wrapped = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the Software)",
        "gpl": "This work is licensed under the GNU General Public License, version 3.",
        # the phrase "general public license" names gpl here too
        "agpl,gpl": "This work is licensed under the GNU Affero General Public License, version 3.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "cc-by-sa": "Licensed under CC BY-SA 4.0.",
        "apache,mit": "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.",
    }
    got = {r.doc_key: ",".join(r.labels) for r in licenses.scan_licenses(docs_of(list(enumerate(wrapped.values())))).collect()}
    assert got == dict(enumerate(wrapped))
