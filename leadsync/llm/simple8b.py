"""Simple-8b coding of integer ids in 64-bit words, vectorised over blocks.

The low 4 bits of a word are its selector; the other 60 hold as many ids as
fit at one width (60 ids of 1 bit ... 1 id of 60 bits). Selector 0 is the
escape: two such words in a row hold one id of more than 60 bits, low part
first. Ids are coded in blocks of ``BLOCK``; the last word of a block may have
unused places, so blocks decode independently and all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# ids per word and bits per id of selectors 1 to 14; selector 0 is the escape
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
_LOW60 = np.uint64((1 << 60) - 1)


def _bit_length(ids: np.ndarray) -> np.ndarray:
    bits = np.zeros(ids.shape, np.uint8)
    for width in sorted({1, *WIDTHS[1:].tolist()}, reverse=True):
        bits[ids < np.uint64(1 << width)] = width
    bits[ids > _LOW60] = 64
    return bits


def _windows(bits: np.ndarray, count: int) -> np.ndarray:
    """Largest bit length among each id and the ``count - 1`` after it (zeros follow a block)."""
    most, have = bits.copy(), 1
    while have < count:
        step = min(have, count - have)
        most[:, :-step] = np.maximum(most[:, :-step], most[:, step:])
        have += step
    return most


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes lists of ids that stand in a row in ``ids``; ``lengths`` has the size of each.

    Returns the words, the number of words of each block, and the number of
    blocks of each list.
    """
    lengths = np.asarray(lengths, np.int64)
    n_blocks = -(-lengths // BLOCK)
    total = int(n_blocks.sum())
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), n_blocks
    # place every list at the start of a block of its own; what is left of its last block stays 0
    list_start = np.cumsum(lengths) - lengths
    block_start = (np.cumsum(n_blocks) - n_blocks) * BLOCK
    grid = np.zeros(total * BLOCK, np.uint64)
    grid[np.arange(len(ids)) + np.repeat(block_start - list_start, lengths)] = ids
    grid = grid.reshape(total, BLOCK)
    filled = np.full(total, BLOCK, np.int64)
    some = lengths > 0
    filled[(np.cumsum(n_blocks) - 1)[some]] = (lengths - (n_blocks - 1) * BLOCK)[some]

    bits = _bit_length(grid)
    best = np.full(grid.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, 0, -1):
        best[_windows(bits, int(COUNTS[selector])) <= WIDTHS[selector]] = selector
    best[bits == 64] = 0
    step = np.maximum(COUNTS, 1)

    # all blocks advance by one word at a time
    at, live, starts = np.zeros(total, np.int64), np.arange(total), []
    while len(live):
        starts.append(live * BLOCK + at[live])
        at[live] += step[best[live, at[live]]]
        live = live[at[live] < filled[live]]
    start = np.sort(np.concatenate(starts))
    selector = best.reshape(-1)[start].astype(np.int64)
    # the ids of each word: a word at a block's end has fewer than its selector allows
    block = start // BLOCK
    count = np.minimum(step[selector], (block + 1) * BLOCK - start)
    first = np.cumsum(count) - count
    place = np.arange(int(count.sum())) - np.repeat(first, count)
    value = grid.reshape(-1)[np.repeat(start, count) + place]
    shift = (4 + place * np.repeat(WIDTHS[selector], count)).astype(np.uint64)
    words = np.bitwise_or.reduceat((value & _LOW60) << shift, first) | selector.astype(np.uint64)
    escaped = np.flatnonzero(selector == 0)
    if len(escaped):
        words = np.insert(words, escaped + 1, (value[first[escaped]] >> np.uint64(60)) << np.uint64(4))
        block = np.insert(block, escaped + 1, block[escaped])
    return words, np.bincount(block, minlength=total), n_blocks


def decode(words: np.ndarray, block_words: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """All ids (uint64) of blocks in a row, from each block's number of words and of ids."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    count = COUNTS[selector]
    escapes = np.flatnonzero(selector == 0)
    count[escapes[::2]] = 1
    block = np.repeat(np.arange(len(block_words)), block_words)
    first = np.cumsum(count) - count
    place = np.arange(int(count.sum())) - np.repeat(first, count)
    width = np.repeat(WIDTHS[selector], count)
    shift = (4 + place * width).astype(np.uint64)
    ids = (np.repeat(words, count) >> shift) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    ids[first[escapes[::2]]] |= (words[escapes[1::2]] >> np.uint64(4)) << np.uint64(60)
    # leave out the unused places at the end of each block
    of = np.repeat(block, count)
    block_first = np.searchsorted(of, np.arange(len(block_words)))
    return ids[np.arange(len(ids)) - block_first[of] < np.asarray(block_ids)[of]]
