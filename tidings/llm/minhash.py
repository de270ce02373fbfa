"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The top bits of a hash choose one of 256 bins, and each
bin keeps its least hash.  An empty bin borrows from a bin that is not: it probes the bins in an order of
its own, the same for every document, so two documents borrow alike (optimal densification).  Only the lowest four bits of
each bin are stored, packed into 16 integers.  Two unrelated bins agree in four bits with a chance of
1/16, which the estimate of likeness corrects for.

Everything is a column expression: no shuffle, no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
#: Direct probes of an empty bin before it looks for the first full bin in its probing order.
PROBES = 12

_BELOW = 56  # bits of a hash below those that choose the bin
_LEAST = (1 << _BELOW) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingle_hashes(text: Column) -> Column:
    """One hash for each run of five words; a shorter text is one shingle, and so is an empty one."""
    spaced = F.lower(F.coalesce(text, F.lit("")))
    for blank in "\n\t\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")

    def windows(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashed, i + n) for n in range(SHINGLE_WORDS)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _least_by_bin(hashes: Column) -> Column:
    """The least hash of each bin in order, null where a bin has none."""
    highest = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), _BELOW).bitwiseOR(F.lit(_LEAST)))

    def firsts(ordered: Column) -> Column:
        first = F.filter(ordered, lambda h, i: F.coalesce(F.shiftright(h.bitwiseXOR(F.get(ordered, i - 1)), _BELOW) != 0, F.lit(True)))
        return F.transform(first, lambda h: F.when(h.bitwiseAND(F.lit(_LEAST)) != _LEAST, h))

    return _let(F.sort_array(F.concat(hashes, highest)), firsts)  # a highest value for each bin makes all of them appear


def _densified(bins: Column) -> Column:
    """The bins with every empty one filled from the first full bin in its own probing order."""
    mixed = [(b * 2654435761 + 40503) % (1 << 32) for b in range(BINS)]
    start = F.array(*[F.lit(m >> 24) for m in mixed])
    stride = F.array(*[F.lit((m >> 8) % BINS | 1) for m in mixed])  # odd, so that every bin is reached
    back = F.array(*[F.lit(pow((m >> 8) % BINS | 1, -1, BINS)) for m in mixed])

    def filled(full: Column) -> Column:
        def value(b: Column) -> Column:
            probes = [F.get(bins, (F.get(start, b) + F.get(stride, b) * n).bitwiseAND(F.lit(BINS - 1))) for n in range(PROBES)]
            turn = F.array_min(F.transform(full, lambda f: F.struct(((f - F.get(start, b)) * F.get(back, b)).bitwiseAND(F.lit(BINS - 1)), f.alias("bin"))))
            return F.coalesce(F.get(bins, b), *probes, F.get(bins, turn["bin"]))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)

    return _let(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(bins, b).isNotNull()), filled)


def _packed(bins: Column) -> Column:
    """The lowest bits of all bins, 16 bins in one integer."""
    held = 64 // BITS

    def word(w: Column) -> Column:
        return F.aggregate(
            F.slice(bins, w * held + 1, held), F.lit(0).cast("long"), lambda a, h: F.shiftleft(a, BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << BITS) - 1)))
        )

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // held - 1)), word)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column, an array of 16 long integers; null counts as empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return _let(_least_by_bin(_shingle_hashes(text)), lambda bins: _let(_densified(bins), _packed))


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1; null if a fingerprint is null."""

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        return F.bit_count(d.bitwiseAND(F.lit(0x1111111111111111)))

    unlike = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, n: s + n)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - unlike / F.lit(BINS) - chance) / (1 - chance))
