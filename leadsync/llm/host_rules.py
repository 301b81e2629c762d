"""Quality rules judged per host: documents of a host that mostly fails go too.

Each text is measured once and checked against a few rules. The rate of failing
documents of a host is shrunk towards that of all hosts with a beta prior fitted
to the hosts themselves, so a host with two bad documents out of two isn't
condemned on that alone. A document is kept if it passes the base rules and its
host isn't rejected.

Defined cases: a null or empty text has no words and fails; documents without
a host are judged by the base rules alone; repeated rows each count and keep
their own verdict; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.llm.columns import possible_values
from leadsync.session import fresh_dir, write_step

_SYMBOLS = b"#*$%&|<>"
_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules; rates and shares are from 0 to 1."""

    min_words: int = 10
    max_repeat_share: float = 0.2
    max_symbols_per_word: float = 0.3
    min_word_chars: float = 2.0
    max_word_chars: float = 15.0
    max_host_rate: float = 0.6


def repeated_window_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of five words found twice or more in the text."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # number the pairs, then windows of four, then of five: equal numbers mean equal words
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    if pairs.max() + 1 == len(pairs):
        return 0
    fours = np.unique(pairs[:-2] * (pairs.max() + 1) + pairs[2:], return_inverse=True)[1]
    _, fives, counts = np.unique(fours[:-1] * len(number) + ids[4:], return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[fives] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + _WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text. Words are runs of anything but ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    return (
        len(words),
        len(text) - len(data) + sum(map(len, words)),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def measure_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``doc_key``, ``doc_hash`` (of the text), ``doc_host`` and the ``MEASURES`` of every row."""

    keys = ["doc_key", "doc_hash", "doc_host"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(x.as_py()) for x in batch["doc_text"]], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keys), *map(pa.array, found.T.copy())], names=[*keys, *MEASURES])

    rows = docs.select(F.col(key).cast("long").alias("doc_key"), F.xxhash64(text).alias("doc_hash"), F.col(host).cast("string").alias("doc_host"), F.col(text).alias("doc_text"))
    return rows.mapInArrow(measured, "doc_key long, doc_hash long, doc_host string, " + ", ".join(f"{m} long" for m in MEASURES))


def beta_prior(mean: float, variance: float, chance: float) -> tuple[float, float]:
    """Beta parameters of the hosts' own rates, from the mean and variance of the measured ones.

    ``chance`` is the mean of 1/n over hosts of n documents. Equal hosts measure
    differently by chance, the more so the smaller they are; only the variance
    beyond that tells how much hosts differ. Hosts that don't differ beyond
    chance give a strong prior, at most 1,000 documents' worth; hosts that differ
    as much as they can give a weak one, at least one document's.
    """
    mean = min(max(mean, 0.001), 0.999)
    differing = (variance / (mean * (1 - mean)) - chance) / (1 - chance) if chance < 1 else 0.0
    weight = min(max(1 / differing - 1, 1.0), 1000.0) if differing > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, rules: HostRules = HostRules(), *, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures, ``base_failed``, ``rule_failed``, ``host_rate`` and ``kept`` of every row, by ``doc_key``.

    The measures are written once to the shared folder (a few numbers per
    document), so the host rates and the verdicts read the texts only once.
    """
    measured = measure_texts(docs, key=key, text=text, host=host)
    base = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    length = F.try_divide("word_chars", "n_words")
    style = (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words")) | ~length.between(rules.min_word_chars, rules.max_word_chars)
    checked = measured.withColumn("base_failed", base).withColumn("rule_failed", F.col("base_failed") | F.coalesce(style, F.lit(True)))
    judged = write_step(checked, fresh_dir(docs.sparkSession, "host-rules"))

    hosts = judged.where("doc_host IS NOT NULL").groupBy("doc_host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    a, b = beta_prior(*(x or 0.0 for x in hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()))
    rates = hosts.select("doc_host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    verdict = ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= rules.max_host_rate)
    return judged.join(rates, "doc_host", "left").withColumn("kept", verdict)


def accepted_documents(docs: DataFrame, rules: HostRules = HostRules(), *, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that are kept, as they are."""
    own = F.struct(F.col(key).cast("long").alias("doc_key"), F.xxhash64(text).alias("doc_hash"), F.col(host).cast("string").alias("doc_host"))
    rejected = judge_documents(docs, rules, key=key, text=text, host=host).where("NOT kept").select(F.struct("doc_key", "doc_hash", "doc_host").alias("_rejected"))
    packed = docs.select(F.struct("*").alias("_row"), own.alias("_own"))
    # most accepted documents stay out of the shuffle
    doubtful = possible_values(rejected, "_rejected")(F.col("_own"))
    cleared = packed.where(doubtful).join(rejected, F.expr("_own <=> _rejected"), "left_anti")
    return packed.where(~doubtful).union(cleared).select("_row.*")
