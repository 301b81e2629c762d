"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from leadsync.llm import search

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return _TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(docs, queries, count):
    texts = [(key, _terms(text)) for key, text in docs]
    n_docs, n_terms = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    out = []
    for query, text in queries:
        weights = {}
        for term in set(_terms(text)):
            found = sum(1 for _, t in texts if term in t)
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found + 1)))
        scored = []
        for key, terms in texts:
            size = 50 + (50 * len(terms) * n_docs) // n_terms
            score = sum(w * (10**9 * terms.count(t) // (1000 * terms.count(t) + 20 * size)) for t, w in weights.items())
            if score:
                scored.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out)


def test_results_equal_scoring_all_documents(spark, docs_of, monkeypatch):
    random.seed(6)
    words = [f"w{int(random.paretovariate(0.5))}" for _ in range(3_000)]
    texts = [None, "", "?! -", "É é W1 w1", "w1 " * 700 + "w2", *(" ".join(random.choices(words, k=int(3 * random.paretovariate(0.9)) % 900)) for _ in range(1_500))]
    texts += [texts[40]] * 80  # ties
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(random.choices(words, k=random.randrange(1, 30)))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, "W1, W1; é É"), (93, texts[40])]
    table = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 20)
    # several segments a task, of two blocks, so that lists and blocks are skipped
    got = search.top_documents(docs_of(docs), table.union(table.limit(3)), count=10, segment_docs=300)
    assert sorted(tuple(r) for r in got.collect()) == _ranked(docs, queries, 10)
    assert search.top_documents(docs_of(docs[:3]), table).count() == 0
    assert search.top_documents(docs_of(docs).limit(0), table).count() == 0
    assert search.top_documents(docs_of(docs), table.limit(0)).columns == ["query_key", "rank", "doc_key", "score"]


def test_blocks_without_a_chance_stay_packed(monkeypatch):
    # made up: the rare term is in one block only, the common one everywhere, once in each text but one
    lengths = np.full(2_048, 50)
    docs = np.concatenate([np.arange(2_048), [700], np.full(9, 700)])
    slots = np.concatenate([np.zeros(2_048, int), [1], np.zeros(9, int)])
    row = search._segment(list(range(2_048)), lengths.tolist(), docs, slots, ["common", "rare"])
    corpus = search.Corpus(row["n_docs"], row["n_terms"])
    segment, opened = search._Segment(row, corpus), []
    unpacked = segment.postings
    monkeypatch.setattr(segment, "postings", lambda row, blocks=None: opened.append((row, None if blocks is None else blocks.tolist())) or unpacked(row, blocks))
    weights = {"common": 10, "rare": 5_000}
    everything = search._search(segment, weights, 0)
    best = everything[1].max()
    opened.clear()
    found, scores = search._search(segment, weights, int(best))
    assert (found.tolist(), scores.tolist()) == ([700], [best])
    assert opened == [(1, None), (0, [700 // search.BLOCK])]
