"""Document fingerprints from closed syncmers of words.

Every run of ``K`` words is looked at through its pairs of neighbouring words.
If the pair with the least hash stands at either end, the run is an anchor. That
depends on the run's own words alone, so an edit moves no anchor outside the
runs it touches, and equal passages have equal anchors at equal distances
wherever they stand. About one run in eight is an anchor, and an anchor never
starts more than ``K - 2`` words after the one before it.

A fingerprint has one 32-bit number for each anchor: 28 bits of the hash of its
words, then 4 bits for its distance from the anchor before it. So all places are
kept, and two anchors match if both their words and that distance are equal. The
likeness is the Jaccard index of the anchors under this match.

Defined cases: a null text is an empty one; a text without an anchor, such as one
of fewer than ``K`` words, has one, all of it; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsync.llm.columns import once, words_of

PAIRS = 16
K = PAIRS + 1


def syncmer_anchors(text: Column) -> Column:
    """Array of (hash, place of the first word) of the closed syncmers of a text."""

    def least_of(width: int, values: Column) -> Column:
        """The least of each ``width`` values in a row, a power of two, by doubling."""
        if width == 1:
            return values
        return once(least_of(width // 2, values), lambda half: F.transform(half, lambda x, i: F.least(x, F.get(half, i + width // 2))))

    def anchors(words: Column) -> Column:
        def of_pairs(pairs: Column) -> Column:
            def at_edge(least: Column, i: Column) -> Column:
                edge = F.least(F.get(pairs, i), F.get(pairs, i + (PAIRS - 1)))
                made = F.struct(F.hash(F.slice(words, i + 1, F.lit(K))).alias("hash"), i.alias("place"))
                return F.when((i < F.size(words) - PAIRS) & (edge == least), made)

            return F.filter(F.transform(least_of(PAIRS, pairs), at_edge), lambda a: a.isNotNull())

        whole = F.array(F.struct(F.hash(words).alias("hash"), F.lit(0).alias("place")))
        pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return once(once(pairs, of_pairs), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    return once(F.transform(words_of(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w)), anchors)


def fingerprint(text: Column) -> Column:
    """All anchors in order, each a number with its hash in the upper 28 bits and its distance from the last one in the lower 4."""

    def packed(anchors: Column) -> Column:
        def one(a: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(anchors, i - 1)["place"]).otherwise(0)
            return a["hash"].bitwiseAND(-16).bitwiseOR(a["place"] - before)

        return F.transform(anchors, one)

    return once(syncmer_anchors(text), packed)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of the anchors behind two fingerprints."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits per anchor: seven of its hash, one of its distance."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(p.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
