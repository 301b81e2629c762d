"""Token coding, token files and packing against exact round trips and plain Python."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadsync.llm import packing, simple8b, token_files
from leadsync.llm.encoding import CachedEncoder
from leadsync.session import fresh_dir

# made up for the test: nulls, empty and long texts, odd white space, special-token text
TEXTS = ["Hello, world!  two  spaces\n\nnew line", None, "", " ", "\x1c x 　 y\t\t", "a <|endoftext|> b<|endoftext|>", "Ünïcode 漢字 " * 300, "word " * 9000, "Hello, world!  two  spaces\n\nnew line"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, texts = Tokenizer.from_file(path), [t or "" for t in TEXTS]
    for max_words in (0, 1000):
        cached = CachedEncoder(path, max_words)
        for _ in range(2):
            ids, counts = cached.encode(texts)
            got = np.split(ids, np.cumsum(counts)[:-1])
            assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_full_cache_keeps_the_words_it_met_first(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, cached = Tokenizer.from_file(path), CachedEncoder(path, 1000)
    # made-up words, some with a special token in them
    texts = [" ".join(f"w{i * 700 + k}" + "<|endoftext|>" * (i == 3 and k % 90 == 0) for k in range(700)) for i in range(8)]
    for text in texts:
        ids, counts = cached.encode([text])
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]
        assert len(cached._slot) <= 1700 and "w1" in cached._slot


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=600), max_size=6))
def test_simple8b_round_trip(lists):
    lengths = np.array([len(x) for x in lists], np.int64)
    words, block_words, n_blocks = simple8b.encode(np.array([i for x in lists for i in x], np.uint64), lengths)
    block_ids = [min(simple8b.BLOCK, n - at) for n in lengths.tolist() for at in range(0, n, simple8b.BLOCK)]
    assert n_blocks.sum() == len(block_words) == len(block_ids)
    assert simple8b.decode(words, block_words, np.array(block_ids, np.int64)).tolist() == [i for x in lists for i in x]


def test_small_ids_share_words():
    assert len(simple8b.encode(np.ones(240, np.uint64), np.array([240]))[0]) == 4
    assert len(simple8b.encode(np.full(240, 40_000, np.uint64), np.array([240]))[0]) == 80


def test_token_files_round_trip_in_key_order(spark, docs_of):
    rows = [(i * 7 % 9, text) for i, text in enumerate(TEXTS)] + [(None, "no key")]
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), fresh_dir(spark, "test-tokens")
    token_files.write_token_files(docs_of(rows), folder, path, end_id=2, partitions=4)
    got = sorted(token_files.token_ids(token_files.read_token_files(spark, folder)).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_key, row.start, row.ids) == (key, start, want)
        start += len(want)


def test_token_files_of_an_empty_table(spark, docs_of):
    folder = fresh_dir(spark, "test-tokens")
    token_files.write_token_files(docs_of([(1, "x")]).limit(0), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200), st.integers(1, 8))
def test_bins_are_gapless_and_bounded(lengths, limit):
    bins, used = packing.OpenBins(64, limit), {}
    for n in lengths:
        found, offset = bins.place(n)
        assert offset == used.get(found, 0)
        used[found] = offset + n
        assert used[found] <= 64 and bins._open <= limit


def test_best_fit_takes_the_fullest_bin_that_has_room():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = packing.OpenBins(10, 1)
    # the second piece opens a bin, and the fuller one closes
    assert [bins.place(n) for n in (9, 8, 1, 1)] == [(0, 0), (1, 0), (1, 8), (1, 9)]


def test_packed_pieces_cover_every_text(docs_of):
    rows = list(enumerate(TEXTS)) + [(3, "repeated key"), (None, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs_of(rows), path, end_id=1, max_tokens=512)
    got = packing.pack_pieces(pieces, max_tokens=512).collect()
    plain = Tokenizer.from_file(path)
    want = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows)
    by_doc: dict = {}
    for r in sorted((r for r in got if r.doc_key != 3), key=lambda r: r.start):
        assert r.start == r.piece * 512
        by_doc.setdefault(r.doc_key, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(ids in want for ids in by_doc.values()) and len(by_doc) == len(rows) - 2
    for sequence in {r.sequence_id for r in got}:
        end = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert sum(r.length for r in got) == sum(map(len, want))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_tokenizers(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = CachedEncoder(path), Tokenizer.from_file(path)
    random.seed(2)
    parts = [" ", " ", "  ", "   ", "\n", "\t", "\n\n", " ", " ", "a", "the", "Word", "é", "'s", "12", "...", "日本", "́"]
    texts = ["", " ", "  ", "a ", " a", *("".join(random.choices(parts, k=random.randrange(1, 12))) for _ in range(4_000))]
    ids, lengths = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
