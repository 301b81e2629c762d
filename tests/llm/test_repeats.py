"""Repeat removal against counting all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsync.llm import repeats


def _plain(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), len(d) - len(kept), bytes(gone).count(b"\x01\x00"), kept))
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=12).map(lambda b: bytes(x % 2 for x in b)), min_size=2, max_size=8, unique=True))
def test_intervals_are_the_shared_prefixes(strings):
    strings.sort()
    common = [repeats.common_prefix(a, b) for a, b in zip(strings, strings[1:], strict=False)]
    got = {(strings[lo][:depth], hi - lo + 1) for depth, lo, hi in repeats.intervals(common, 1)}
    every = Counter(s[:n] for s in strings for n in range(1, len(s) + 1))
    nodes = {p: n for p, n in every.items() if n > 1 and all(every[p + bytes([c])] < n for c in (0, 1))}
    assert got == set(nodes.items())


@pytest.mark.parametrize("max_group", [50_000, 4])
def test_removal_equals_counting_all_strings(docs_of, max_group):
    random.seed(6)
    noise = lambda n: "".join(random.choices("abcdé ", k=n))
    shared = [noise(n) for n in (60, 79, 80, 81, 100, 150, 400)]
    # made up for the test: passages of many lengths in new surroundings, overlaps, runs, copies
    texts = [None, "", noise(79), "x" * 300, "ab" * 100]
    for _ in range(60):
        parts = [p[random.randrange(20) : len(p) - random.randrange(20)] for p in random.choices(shared, k=3)]
        texts.append(noise(random.randrange(60)) + noise(9).join(parts) + noise(random.randrange(200)))
    texts += [texts[9], texts[9][:150]]
    rows = list(enumerate(texts))
    got = repeats.without_repeats(docs_of(rows), length=80, max_group=max_group).collect()
    want = _plain(texts, 80)
    assert {r.doc_key: (r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in got} == dict(enumerate(want))


@pytest.mark.parametrize("max_group", [50_000, 4])
def test_repeat_groups_have_all_places_of_every_repeated_string(docs_of, max_group):
    random.seed(8)
    noise = lambda n: "".join(random.choices("abcdé ", k=n))
    shared = [noise(n) for n in (80, 100, 150, 400)]
    # made up for the test: passages cut at different places, copies, runs of one letter
    texts = [None, "", "x" * 200, "ab" * 90]
    for _ in range(25):
        part = random.choice(shared)
        texts.append(noise(random.randrange(40)) + part[random.randrange(20) : len(part) - random.randrange(20)] + noise(random.randrange(40)))
    texts += [texts[9], texts[9], texts[9][:150]]
    datas, length = [(t or "").encode() for t in texts], 80
    groups = {}
    for r in repeats.repeat_groups(docs_of(list(enumerate(texts))), length=length, max_group=max_group).collect():
        groups.setdefault((bytes(r.repeat_id), r.n_places), []).append((r.doc_key, r.start, r.end))
    covered = {}
    for (_, n_places), places in groups.items():
        string = datas[places[0][0]][places[0][1] : places[0][2]]
        every = [(i, at, at + len(string)) for i, d in enumerate(datas) for at in range(len(d)) if d.startswith(string, at)]
        assert sorted(places) == every and len(every) == n_places > 1 and len(string) >= length
        for at in range(len(string) - length + 1):
            covered.setdefault(string[at : at + length], set()).add(n_places)
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    assert {x for x, n in seen.items() if n > 1} == set(covered)
    assert all(seen[x] in found for x, found in covered.items())


def test_odd_rows(docs_of):
    long = "".join(random.Random(1).choices("abcdefgh", k=500))
    rows = [(1, long), (1, long), (2, "own"), (2, long[:150]), (None, "x" * 250), (None, None)]
    got = sorted((r.doc_key or 0, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(docs_of(rows)).collect())
    assert got == [(0, 0, 0, 0), (0, 250, 250, 1), (1, 500, 500, 1), (1, 500, 500, 1), (2, 3, 0, 0), (2, 150, 0, 0)]
    assert repeats.without_repeats(docs_of(rows).limit(0)).count() == 0
    assert repeats.repeat_groups(docs_of(rows).limit(0)).count() == 0
