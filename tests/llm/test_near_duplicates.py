"""The near-duplicate join against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from leadsync.llm import near_duplicates
from leadsync.llm.components import components


def _classes(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(40)] + [(random.randrange(100, 200), random.randrange(100, 200)) for _ in range(60)] + [(300, 301), (301, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _classes(links, {n for link in links if link[0] != link[1] for n in link})
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near_duplicates.prefix_depth(1.0, 0.999) == 8
    depths = [near_duplicates.prefix_depth(0.8, r) for r in (0.5, 0.9, 0.99, 0.999)]
    assert depths == sorted(depths, reverse=True) and depths[0] > depths[-1]
    assert 1 - (1 - 0.8 ** depths[-1]) ** near_duplicates.TREES >= 0.999


def _runs(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_are_those_of_all_pairs(docs_of):
    random.seed(2)
    base = [[f"w{random.randrange(5000)}" for _ in range(n)] for n in (150, 150, 60, 7, 3)]
    texts = [None, "", "", " ", "x " * 5000]
    for words in base * 9:
        words = list(words)
        for _ in range(random.randrange(4)):
            words[random.randrange(len(words))] = f"v{random.randrange(5000)}"
        texts.append(" ".join(words))
    texts += texts[-3:]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (a := _runs(texts[i] or "")) and (b := _runs(texts[j] or "")) and len(a & b) >= 0.8 * len(a | b)]
    links += [(i, j) for i, j in combinations(range(len(texts)), 2) if (texts[i] or "") == (texts[j] or "")]
    want = _classes(links, range(len(texts)))
    got = near_duplicates.duplicate_classes(docs_of([*enumerate(texts), (None, "no key")])).collect()
    assert {r.doc_key: r.class_id for r in got} == want | {None: None}
    linked = {i for i, j in links if _runs(texts[i] or "") and texts[i] != texts[j]} | {j for i, j in links if _runs(texts[j] or "") and texts[i] != texts[j]}
    assert {r.doc_key for r in got if r.n_links} == linked
    assert near_duplicates.duplicate_classes(docs_of([(1, "x")]).limit(0)).count() == 0


@pytest.mark.parametrize("block_texts", [512, 7])
def test_every_link_between_different_texts_is_counted(docs_of, block_texts):
    random.seed(8)
    texts = []
    for n, copies in ((200, 40), (90, 25), (8, 3)):
        base = [f"w{random.randrange(5000)}" for _ in range(n)]
        for i in range(copies):
            words = list(base)
            for _ in range(random.randrange(1 + n // 50)):
                words[random.randrange(n)] = f"v{random.randrange(5000)}"
            texts.append(" ".join([*words, f"end{i}"]))
    texts += texts[:5]
    runs = {t: _runs(t) for t in texts}
    want = {t: sum(t != u and len(runs[t] & runs[u]) >= 0.8 * len(runs[t] | runs[u]) for u in runs) for t in runs}
    got = near_duplicates.duplicate_classes(docs_of(list(enumerate(texts))), block_texts=block_texts).collect()
    assert {r.doc_key: r.n_links for r in got} == {i: want[t] for i, t in enumerate(texts)}
    assert max(want.values()) > 30
