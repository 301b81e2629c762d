"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from leadsync.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", max_size=5), max_size=25))
def test_automaton_finds_all_pairs(words):
    got = {frozenset(pair) for pair in spelling.one_edit_pairs(sorted(words))}
    assert got == {frozenset((a, b)) for a in words for b in words if a < b and _one_edit(a, b)}


def _variants(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def test_groups_equal_comparing_all_words(spark):
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randrange(1, 9))) for _ in range(900)}
    # made-up words with a shared start, and two very long ones
    words |= {"international" + "".join(random.choices("xyz", k=3)) for _ in range(20)} | {"q" * 3_000, "q" * 2_999}
    counts = {w: int(5 * random.paretovariate(0.4)) for w in words}
    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5))
    assert {tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == _variants(counts)


def test_chains_of_forms_lead_to_the_last(spark):
    word, rows = "abcdefghij", []
    for i in range(10):
        rows.append((word[:i] + "z" * (10 - i), 5**i))
    got = {r.word: r.root for r in spelling.variant_groups(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert set(got.values()) == {"abcdefghiz"}


def test_words_of_odd_rows(docs_of):
    rows = [(1, None), (2, ""), (3, "Ünïted STATES, x-ray ÀB"), (3, "Ünïted STATES, x-ray ÀB"), (None, "1united2"), (4, "united " * 30_000)]
    docs = docs_of(rows)
    want = Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    assert Counter(r.word for r in spelling.word_runs(docs).collect()) == want
    assert {tuple(r) for r in spelling.vocabulary(spelling.word_runs(docs), min_count=2).collect()} == {("states", 2), ("Ünïted", 2), ("united", 30_001)}
    assert spelling.variant_groups(spelling.vocabulary(spelling.word_runs(docs.limit(0)))).count() == 0
