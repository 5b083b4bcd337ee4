"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

The elements of a text are its runs of ``RUN`` words, numbered by occurrence so
that repeats count. Scripts without spaces have no such words: a run of more than
``LONGEST_WORD`` characters counts as all its overlapping pieces of ``PIECE``
characters, so that an edit changes only the pieces around it. They are hashed onto a ring. From each of ``SIZE`` fixed
points, which stand for as many orderings of the elements, the next ``TUPLE``
elements are taken, put back in text order, and hashed together. Two texts agree
at a point when they share these elements in the same order, so moved passages
lower the likeness as edits do.

Everything is built-in array functions on the row itself: no shuffle, and work
that grows with n log n of a text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 2
TUPLE = 2
SIZE = 64
LONGEST_WORD = 16
PIECE = 5
_WHITE = r"\x20\x09-\x0D"
_WHOLE = r"(?<![^%s])[^%s]{1,%d}+(?![^%s])" % (_WHITE, _WHITE, LONGEST_WORD, _WHITE)
# A whole word is passed at once, a longer run character by character.
_WORDS = r"(?=(%s|[^%s]{%d}))(?:%s|.)" % (_WHOLE, _WHITE, PIECE, _WHOLE)
# An element is one long: its hash in the high bits, its place in the text in the low ones.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_STEPS = [1 << bit for bit in reversed(range(_PLACE_BITS))]


def _element(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE)))


def _count_while(holds) -> Column:
    """The largest n for which ``holds(n)``, when it holds for all smaller ones too."""
    return F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0),
                       lambda n, step: F.when(holds(n + step), n + step).otherwise(n))


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``texts`` plus ``name``, the fingerprint of column ``text``: an array of ``SIZE`` integers.

    Words are split at white space, and longer runs into overlapping pieces. Null and
    empty texts share one fingerprint, and so do texts with the same words.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORDS), F.lit(1))
    hashed = texts.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
    runs = hashed.withColumn("_runs", F.sort_array(F.transform(
        F.when(F.size("_words") > 0, F.col("_words")).otherwise(F.array(F.lit(0).cast("long"))),
        lambda word, at: _element(F.xxhash64(word, *(F.get("_words", at + i) for i in range(1, RUN))), at)))).drop("_words")

    def numbered(run: Column, at: Column) -> Column:
        def same(back: Column) -> Column:
            return F.shiftright(F.get("_runs", at - back), _PLACE_BITS) == F.shiftright(run, _PLACE_BITS)
        occurrence = F.when(same(F.lit(1)), _count_while(same)).otherwise(F.lit(0))
        return _element(F.xxhash64(F.shiftright(run, _PLACE_BITS), occurrence), run)

    ring = runs.withColumn("_ring", F.sort_array(F.transform("_runs", numbered))).drop("_runs")
    points = F.array(*(F.lit(-(1 << 63) + at * ((1 << 64) // SIZE)) for at in range(SIZE)))

    def signature(point: Column) -> Column:
        before = _count_while(lambda n: F.get("_ring", n - 1) < point)
        # Place first, so that sorting restores the text order.
        chosen = F.transform(F.sequence(before, before + (TUPLE - 1)), lambda at: F.get("_ring", F.pmod(at, F.size("_ring"))))
        ordered = F.sort_array(F.transform(chosen, lambda e: F.shiftleft(e.bitwiseAND(F.lit(_PLACE)), 64 - _PLACE_BITS - 1)
                                           .bitwiseOR(F.shiftrightunsigned(e, _PLACE_BITS + 1))))
        kept = F.transform(ordered, lambda e: e.bitwiseAND(F.lit((1 << (64 - _PLACE_BITS - 1)) - 1)))
        return F.xxhash64(kept).bitwiseAND(F.lit(0xFFFF)).cast("int")

    return ring.withColumn(name, F.transform(points, signature)).drop("_ring")


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as a string of four hexadecimal digits per point."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 4, "0")), "")


def likeness(left: str, right: str) -> Column:
    """The share of points at which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda equal: equal)) / F.lit(float(SIZE))
