"""Sampled SentencePiece segmentations without replacement, and decoding.

A text can be cut into vocabulary pieces in many ways; models train better on
several of them. For each text this draws ``samples`` different segmentations,
each in proportion to the product of its pieces' probabilities among those not
drawn yet.

The draw is a best-first (A*) search with Gumbel noise. The set of all
segmentations has a noisy score whose maximum belongs to an exact sample. That
sample splits what is left into regions: those that share its first j pieces and
differ in the next one. A region's best score can be drawn from its total
probability, known from the lattice, before any member is looked at; the region
with the best score holds the next sample. The best score among the regions left
at the end tells how likely each sample was to be included.

Pieces never reach over the start of a run of spaces, so the lattice of a text
is that of its words in a row, and equal words of a batch share one. All random
numbers derive from the row's key, so a row's samples don't depend on batches,
partitions or retries.

Defined cases: a null or empty text has one segmentation, of no pieces; a text
with fewer segmentations than asked for returns them all, each certain to be
included; rows equal in key and text get equal samples; rows without a key use
one seed; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile("▁*[^▁]+|▁+")
_CHARS_AT_ONCE = 400_000
_UNLIKELY = 150.0
_TIMES = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_key long, sample int, score double, log_prob double, log_inclusion double, ids array<int>"


def _random(seeds: np.ndarray, step: int) -> np.ndarray:
    """One number in (0, 1) for each 64-bit seed and step."""
    x = seeds + np.uint64((step + 1) * int(_TIMES) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)


def _seeds(seed: int, numbers: np.ndarray) -> np.ndarray:
    return (np.uint64(seed % 2**64) ^ (numbers.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * _TIMES


class PieceTable:
    """The pieces of a SentencePiece model, and all their beginnings, by length and hash, with log probabilities.

    A beginning that is no piece itself has the id -1.

    Unigram models have them as scores. Scores of merge (BPE) models are ranks;
    there the probability of rank r is taken as 1 / (r + 2), Zipf's law.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        usable = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        scores = {i: max(self.model.get_score(i), -float(size)) for i in usable}  # runs of spaces have no score of their own
        ranks = all(float(s).is_integer() for s in scores.values())
        by_length: dict[int, dict[int, tuple[int, float]]] = {}
        for i, score in scores.items():
            *beginnings, whole = enumerate(self._hashes(self.model.id_to_piece(i)), 1)
            for length, found in beginnings:
                by_length.setdefault(length, {}).setdefault(found, (-1, -np.inf))
            by_length.setdefault(whole[0], {})[whole[1]] = i, -np.log(2 - score) if ranks else score
        self.longest = max(by_length)
        self.by_length = {}
        for length, found in by_length.items():
            hashes = np.array(sorted(found), np.uint64)
            ids, log_probs = zip(*(found[h] for h in hashes.tolist()), strict=True)
            self.by_length[length] = hashes, np.array(ids, np.int32), np.array(log_probs)
        self.byte_ids = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.byte_log_prob = min(log_probs[ids >= 0].min(initial=0.0) for _, ids, log_probs in self.by_length.values()) - 1

    @staticmethod
    def _hashes(piece: str) -> Iterator[int]:
        """The hash of each beginning of a piece, the whole of it last."""
        found = 0
        for char in piece:
            found = (found * int(_TIMES) + ord(char) + 1) % 2**64
            yield found


class Lattice:
    """The lattices of different words in a row: at each character, the pieces that start there.

    ``reach[at, n - 1]`` is the probability that a segmentation that has a cut
    before character ``at`` goes on with a piece of at most ``n`` characters.
    The words of earlier texts stay until ``max_chars`` are used.
    """

    def __init__(self, table: PieceTable, max_chars: int = 1_500_000):
        self.table, self._max_chars = table, max_chars
        self._clear(0)

    def _clear(self, room: int) -> None:
        n = max(self._max_chars, room)
        self._start: dict[str, int] = {}
        self._used = 0
        self.left, self.chars = np.zeros(n, np.int32), np.zeros(n, np.uint32)
        self.reach, self.ids = np.zeros((n, self.table.longest)), np.zeros((n, self.table.longest), np.int32)

    def starts(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Where the lattice of each word of each text starts; new words are added."""
        flat = list(chain.from_iterable(texts))
        for _ in range(2):
            found = np.fromiter(map(self._start.get, flat, repeat(-1)), np.int64, len(flat))
            missing = np.flatnonzero(found < 0).tolist()
            if not missing:
                break
            new = list({flat[i] for i in missing})
            if self._used + sum(map(len, new)) > len(self.left):
                new = list(set(flat))
                self._clear(sum(map(len, new)))
            self._add(new)
        return np.split(found, np.cumsum([len(t) for t in texts])[:-1])

    def _add(self, words: list[str]) -> None:
        table = self.table
        lengths = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(lengths) - lengths
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        n = len(chars)
        left = np.repeat(start + lengths, lengths) - np.arange(n)
        width = min(table.longest, int(lengths.max()))
        own = slice(self._used, self._used + n)
        weight, all_ids = self.reach[own], self.ids[own]
        weight.fill(-np.inf)
        all_ids.fill(-1)
        at, hashes = np.arange(n), np.zeros(n, np.uint64)
        for length in range(1, width + 1):
            here = left[at] >= length
            at = at[here]
            hashes = hashes[here] * _TIMES + chars[at + length - 1] + np.uint64(1)
            known, ids, log_probs = table.by_length[length]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            # only where some piece begins like this can a longer one follow
            hit = known[place] == hashes
            at, hashes, place = at[hit], hashes[hit], place[hit]
            weight[at, length - 1], all_ids[at, length - 1] = log_probs[place], ids[place]
        # a character without a piece of its own is spelled in bytes
        spelled = np.flatnonzero(all_ids[:, 0] < 0)
        weight[spelled, 0] = table.byte_log_prob * _utf8_length(chars[spelled])

        # log of the summed probability of all ways on from each character, from the words' ends back
        ahead = np.zeros(n + 1)
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, int(left.max()) + 2))
        for to_end, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), 1):
            rows, m = order[lo:hi], min(to_end, width)
            ways, inner = weight[rows, :m], min(m, to_end - 1)
            ways[:, :inner] += ahead[rows[:, None] + np.arange(1, inner + 1)]
            most = ways.max(axis=1, keepdims=True)
            chance = np.exp(ways - most)
            total = chance.sum(axis=1)
            ahead[rows] = most[:, 0] + np.log(total)
            weight[rows, :m] = chance / total[:, None]
        np.cumsum(np.maximum(weight, 0.0, out=weight), axis=1, out=weight)
        self.left[own], self.chars[own] = left, chars
        self._start.update(zip(words, (start + self._used).tolist(), strict=True))
        self._used += n

    def others(self, place: int, barred: list[int]) -> np.ndarray:
        """Probabilities of the pieces at a place, with 0 for the barred ones."""
        chance = np.diff(self.reach[place], prepend=0.0)
        chance[barred] = 0
        return chance

    def walk(self, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Draws the rest of a word from each start: number of the start, and place, length - 1 and log probability of each piece."""
        live, at, steps = np.arange(len(starts)), starts, []
        while len(live):
            reach = self.reach[at]
            chosen = (reach > (_random(seeds[live], len(steps)) * reach[:, -1])[:, None]).argmax(axis=1)
            ends = np.arange(len(at)) * reach.shape[1] + chosen
            chance = reach.ravel()[ends] - np.where(chosen > 0, reach.ravel()[ends - 1], 0.0)
            steps.append((live, at, chosen, np.log(chance)))
            more = self.left[at] > chosen + 1
            live, at = live[more], at[more] + chosen[more] + 1
        if not steps:
            return *(np.zeros(0, np.int64),) * 3, np.zeros(0)
        owner, places, chosen, log_chance = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        return owner[order], places[order], chosen[order], log_chance[order]

    def piece_ids(self, places: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        ids = self.ids[places, chosen]
        spelled = np.flatnonzero(ids < 0)
        if not len(spelled):
            return ids
        counts = np.ones(len(ids), np.int64)
        counts[spelled] = _utf8_length(self.chars[places[spelled]])
        text = "".join(map(chr, self.chars[places[spelled]].tolist())).encode("utf-8", "surrogatepass")
        out = np.repeat(ids, counts)
        out[out < 0] = self.table.byte_ids[np.frombuffer(text, np.uint8)]
        return out


@lru_cache(1)
def piece_lattice(path: str) -> Lattice:
    """The worker process's lattice for a model file."""
    return Lattice(PieceTable(path))


class _Search:
    """The samples of one text so far and the regions that are left."""

    def __init__(self, lattice: Lattice, words: np.ndarray, seed: int):
        self.lattice, self.words, self.seed = lattice, words, seed
        self.samples: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float, float]] = []
        self._regions: list[np.ndarray] = []  # per sample: the best score of the region at each of its steps
        self._taken: dict[tuple[int, int], list[int]] = {}  # choices taken at the step where a sample left its parent
        self.best = float(-np.log(-np.log(_random(_seeds(seed, np.array([0])), 0)[0])))
        self._from: tuple[int, int] | None = None

    def open(self) -> tuple[np.ndarray, np.ndarray]:
        """Fixes the next sample's first pieces; returns where the free walk starts, and its seeds."""
        number = len(self.samples)
        if self._from is None:
            self._head, first_word, rest = (*(np.zeros(0, np.int64),) * 3, np.zeros(0)), 0, np.zeros(0, np.int64)
            self._left, self._barred = 0, []
        else:
            parent, step = self._from
            owner, places, chosen, log_chance, *_ = self.samples[parent]
            at = places[step]
            barred = self._taken.get(self._from, [int(chosen[step])])
            reach = np.cumsum(self.lattice.others(at, barred))
            pick = int((reach > _random(_seeds(self.seed, np.array([number])), 1)[0] * reach[-1]).argmax())
            own_chance = np.log(self.lattice.others(at, [])[pick])
            self._head = (owner[: step + 1], places[: step + 1], np.append(chosen[:step], pick), np.append(log_chance[:step], own_chance))
            self._left, self._barred = step, [*barred, pick]
            first_word = owner[step] + 1
            rest = np.array([at + pick + 1] if self.lattice.left[at] > pick + 1 else [], np.int64)
        starts = np.concatenate([rest, self.words[first_word:]])
        self._numbers = np.concatenate([np.full(len(rest), first_word - 1), np.arange(first_word, len(self.words))])
        return starts, _seeds(self.seed + number * 0x51_7C_C1_B7, self._numbers + 1)

    def close(self, owner: np.ndarray, *walked: np.ndarray) -> None:
        """Takes the walked pieces, and splits the sample's region."""
        number = len(self.samples)
        owner, places, chosen, log_chance = (np.concatenate(x) for x in zip(self._head, (self._numbers[owner], *walked), strict=True))
        so_far = np.cumsum(log_chance)
        self.samples.append((owner, places, chosen, log_chance, self.best, float(so_far[-1]) if len(so_far) else 0.0))
        if self._from is not None:
            self._regions[self._from[0]][self._from[1]] = -np.inf
        # regions this unlikely never have the best score: the noise of 64-bit numbers is below 40
        n = max(int(np.searchsorted(-so_far, _UNLIKELY)), self._left + 1) if len(so_far) else 0
        before = so_far[:n] - log_chance[:n]
        rest = self.lattice.reach[places[:n], -1] - np.exp(log_chance[:n])
        rest[(self.lattice.ids[places[:n]] > 0).sum(axis=1) + (self.lattice.ids[places[:n], 0] < 0) < 2] = 0  # no other way on
        rest[: self._left] = 0  # those regions are the parent's
        if self._barred:
            rest[self._left] = self.lattice.others(places[self._left], self._barred).sum()
            self._taken[number, self._left] = self._barred
        with np.errstate(divide="ignore"):
            mass = np.log(np.maximum(rest, 0)) + before
        noise = _random(_seeds(self.seed + number * 0x2545F491, np.arange(n) + 1), 2)
        # the maximum of a region's Gumbel scores, given that it is below the sample's
        self._regions.append(mass - np.log(np.exp(mass - self.best) - np.log(noise)))
        tops = [(r.max(), i, int(r.argmax())) for i, r in enumerate(self._regions) if len(r)]
        best = max(tops, default=(-np.inf, 0, 0))
        self.best, self._from = float(best[0]), best[1:]


def sample_batch(lattice: Lattice, texts: list[str], seeds: list[int], samples: int) -> list[list[tuple[float, float, float, np.ndarray]]]:
    """Per text, its samples in order: noisy score, log probability, log inclusion probability and piece ids."""
    words = lattice.starts([_WORD.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts])
    searches = [_Search(lattice, own, seed) for own, seed in zip(words, seeds, strict=True)]
    for _ in range(samples):
        live = [s for s in searches if s.best > -np.inf]
        if not live:
            break
        starts, walk_seeds = zip(*(s.open() for s in live), strict=True)
        bounds = np.cumsum([0, *map(len, starts)])
        owner, *walked = lattice.walk(np.concatenate(starts), np.concatenate(walk_seeds))
        cuts = np.searchsorted(owner, bounds)
        for i, s in enumerate(live):
            own = slice(cuts[i], cuts[i + 1])
            s.close(owner[own] - bounds[i], *(x[own] for x in walked))
    out = []
    for s in searches:
        rows = []
        for _, places, chosen, _, score, log_prob in s.samples:
            gap = log_prob - s.best  # against the best score that was not drawn
            inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 50.0)))))
            rows.append((score, log_prob, inclusion, lattice.piece_ids(places, chosen)))
        out.append(rows)
    return out


def sampled_segmentations(docs: DataFrame, model: str, *, key: str = "doc_id", text: str = "text", samples: int = 2, seed: int = 0) -> DataFrame:
    """One row per document and sample: ``doc_key, sample, score, log_prob, log_inclusion, ids``.

    ``sample`` counts from 0 in order of falling ``score``; ``log_inclusion`` is
    the log of the probability that a segmentation is among the samples.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model)
        for batch in batches:
            texts, keys = batch["doc_text"].to_pylist(), batch["doc_key"].to_pylist()
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= _CHARS_AT_ONCE):
                    size += len(texts[end])
                    end += 1
                drawn = sample_batch(lattice, texts[at:end], [(k or 0) * 0x1_0000_0001 + seed for k in keys[at:end]], samples)
                rows = [(k, i, *row) for k, own in zip(keys[at:end], drawn, strict=True) for i, row in enumerate(own)]
                ids = [row[5] for row in rows]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([*columns, lists], names=[c.split()[0] for c in _SCHEMA.split(", ")])
                at = end

    rows = docs.select(F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text"))
    return rows.mapInArrow(sampled, _SCHEMA)


def decoded_texts(segmented: DataFrame, model: str) -> DataFrame:
    """Adds ``decoded``, the text of each row's ``ids``. Other columns stay as they are."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([piece_lattice(model).table.model.decode(x.tolist()) for x in ids])

    return segmented.withColumn("decoded", decode("ids"))
