"""Exact de-duplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from leadsync.llm import exact_dedup


def _groups(rows):
    by_text = {}
    for key, text in rows:
        by_text.setdefault(text or "", []).append(key)
    known = {t: (max((k for k in keys if k is not None), default=None), len(keys)) for t, keys in by_text.items()}
    return sorted(((key, hashlib.sha256((text or "").encode()).hexdigest(), *known[text or ""], key == known[text or ""][0]) for key, text in rows), key=repr)


def _rows(groups):
    return sorted((tuple(r) for r in groups.select("doc_key", "digest", "keep_key", "group_size", "kept").collect()), key=repr)


def test_groups_equal_plain_grouping(docs_of):
    random.seed(8)
    # a third of all rows are one text; the last texts are very long and differ at the end only
    texts = ["hot"] * 300 + random.choices([None, "", " ", "a", "A", "ä", "ä", "a\n"], k=60) + [f"text {random.randrange(400)}" for _ in range(500)]
    texts += ["long " * 100_000 + end for end in "aab"]
    random.shuffle(texts)
    rows = [*((i * 7, t) for i, t in enumerate(texts)), (None, "hot"), (None, "alone"), (7, texts[1])]
    docs = docs_of(rows)
    assert _rows(exact_dedup.copy_groups(docs)) == _groups(rows)
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_stay_apart(docs_of):
    rows = [(i, f"text {i % 40}") for i in range(200)]

    def weak(text):
        return F.concat(F.lit("only a few different digests "), F.char_length(text))

    got = exact_dedup.copy_groups(docs_of(rows), digest=weak)
    assert sorted((r.doc_key, r.keep_key, r.group_size, r.kept) for r in got.collect()) == [(i, 160 + i % 40, 5, i >= 160) for i in range(200)]
