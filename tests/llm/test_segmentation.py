"""Sampled segmentations against all segmentations of short texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from leadsync.llm.segmentation import Lattice, PieceTable, decoded_texts, sample_batch, sampled_segmentations


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table(path):
    return PieceTable(path)


def _all_ways(table, text):
    """Every segmentation into known pieces with its probability, by trying all cuts."""
    log_probs = {int(i): float(p) for _, ids, ps in table.by_length.values() for i, p in zip(ids, ps, strict=True)}
    ways = {(): 0.0} if not text else {}
    for n in range(1, len(text) + 1):
        piece = table.model.piece_to_id(text[:n])
        if piece in log_probs:
            ways |= {(piece, *rest): p + log_probs[piece] for rest, p in _all_ways(table, text[n:]).items()}
    return ways


def _normalised(ways):
    total = sum(map(math.exp, ways.values()))
    return {k: math.exp(v) / total for k, v in ways.items()}


def test_samples_run_through_all_segmentations_once(table):
    lattice = Lattice(table)
    want = _normalised(_all_ways(table, "▁here▁the"))
    for seed in range(5):
        rows = sample_batch(lattice, ["here the"], [seed], 1000)[0]
        assert len(rows) == len(want) == len({tuple(r[3]) for r in rows})
        assert all(abs(math.exp(r[1]) - want[tuple(r[3])]) < 1e-9 and r[2] == 0 for r in rows)
        assert [r[0] for r in rows] == sorted((r[0] for r in rows), reverse=True)


def test_samples_follow_the_probabilities(table):
    lattice, n = Lattice(table, max_chars=50), 6000
    want = _normalised(_all_ways(table, "▁there"))
    drawn = [rows for at in range(0, n, 500) for rows in sample_batch(lattice, ["there"] * 500, list(range(at, at + 500)), 2)]
    first = Counter(tuple(rows[0][3]) for rows in drawn)
    second = Counter(tuple(rows[1][3]) for rows in drawn)
    for way, p in want.items():
        assert abs(first[way] / n - p) < 4 * math.sqrt(p * (1 - p) / n) + 1e-3
        # drawn second: after another one was drawn first and left out
        q = sum(o * p / (1 - o) for other, o in want.items() if other != way)
        assert abs(second[way] / n - q) < 4 * math.sqrt(q * (1 - q) / n) + 1e-3
    # weighting samples by their inclusion probability gives unbiased sums
    sums = [sum(math.exp(r[1] - r[2]) for r in rows) for rows in drawn]
    assert abs(np.mean(sums) - 1) < 5 * np.std(sums) / math.sqrt(n) + 1e-3


def test_decoding_gives_the_texts_back(spark, docs_of, path):
    # made up for the test: runs of spaces, characters without a piece, a long word, repeated rows
    texts = [None, "", "Hello  world\n", "漢字 ① \t x", "a" * 3000, " lead", "the same text", "the same text"]
    rows = [*enumerate(texts), (None, "no key"), (6, "the same text")]
    got = decoded_texts(sampled_segmentations(docs_of(rows), path, samples=3), path).collect()
    assert all(r.decoded == (texts[r.doc_key] or "" if r.doc_key is not None else "no key") for r in got)
    assert Counter(r.doc_key for r in got)[0] == 1 and Counter(r.doc_key for r in got)[4] == 3
    assert len({tuple(r.ids) for r in got if r.doc_key == 6}) == 3 and Counter(r.doc_key for r in got)[6] == 6
    assert sampled_segmentations(docs_of(rows).limit(0), path).count() == 0
