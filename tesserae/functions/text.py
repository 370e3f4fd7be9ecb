"""Column expressions for character-bigram text features.

Everything here is a plain Spark column expression, so it runs inside the
JVM, works the same on batch and streaming DataFrames, and never shuffles.
Each expression is linear in the length of the text: no expression scans
the string once per character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every overlapping pair of code points: a zero-width look-ahead captures the
# pair, and the trailing "." steps one code point (the final "." is needed so
# that a supplementary character is stepped over whole).
_BIGRAM_PATTERN = "(?s)(?=(..))."

# UTF-16 surrogate arithmetic for code points outside the Basic Multilingual Plane.
_SUPPLEMENTARY_BASE = 0x10000
_HIGH_SURROGATE = 0xD800
_LOW_SURROGATE = 0xDC00
_SUPPLEMENTARY_PATTERN = "[\\x{10000}-\\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_bigrams(text: Column | str) -> Column:
    """Every substring of two consecutive code points, in order.

    ``"abab"`` gives ``[ab, ba, ab]``; a one-character text gives that
    character alone; an empty text gives ``[]``; null stays null. Case,
    white space, newlines and emoji are kept as they are.
    """
    t = _col(text)
    return (F.when(F.length(t) == 1, F.array(t))
            .otherwise(F.regexp_extract_all(t, F.lit(_BIGRAM_PATTERN), 1)))


def code_points(text: Column | str) -> Column:
    """The Unicode code points of a text as ``array<int>``; ``[]`` for ``""``."""
    t = _col(text)
    return F.when(F.length(t) == 0, F.array().cast("array<int>")).otherwise(
        F.transform(F.split(t, ""), lambda ch: F.ascii(ch)))


def utf16_units(text: Column | str) -> Column:
    """The UTF-16 code units of a text as ``array<int>``.

    Code points in the Basic Multilingual Plane are one unit; the rest split
    into a high and a low surrogate, as a JVM ``String`` stores them. Texts
    without supplementary characters (nearly all) skip the expansion.
    """
    t = _col(text)
    cps = code_points(t)

    def expand(cp: Column) -> Column:
        off = cp - F.lit(_SUPPLEMENTARY_BASE)
        return F.when(cp < _SUPPLEMENTARY_BASE, F.array(cp)).otherwise(
            F.array(F.shiftright(off, 10) + _HIGH_SURROGATE,
                    off.bitwiseAND(F.lit(0x3FF)) + _LOW_SURROGATE))

    return F.when(F.regexp_like(t, F.lit(_SUPPLEMENTARY_PATTERN)),
                  F.flatten(F.transform(cps, expand))).otherwise(cps)


def poly31_buckets(units: Column | str, num_features: int = 1000) -> Column:
    """Bucket of every bigram under the ``poly31`` scheme, one per occurrence.

    ``units`` is a column of UTF-16 code units (see :func:`utf16_units`); it
    is referenced several times, so pass a projected column, not an
    expression. Each adjacent pair ``(a, b)`` goes to bucket
    ``(31*a + b) mod n`` -- the JVM ``String.hashCode`` of a two-character
    string -- and a single unit ``c`` goes to ``c mod n``. An empty text gives
    no buckets.
    """
    u = _col(units)
    n = F.size(u)
    head = F.slice(u, 1, F.greatest(n - 1, F.lit(0)))
    tail = F.slice(u, 2, F.greatest(n - 1, F.lit(0)))
    pairs = F.zip_with(head, tail, lambda a, b: (a * 31 + b) % num_features)
    return (F.when(n >= 2, pairs)
            .when(n == 1, F.array(F.element_at(u, 1) % num_features))
            .otherwise(F.array().cast("array<int>")))


def run_starts(sorted_values: Column | str) -> Column:
    """0-based positions where a new run of equal values begins in a sorted array.

    No lambda refers to anything but its own arguments, so each element is
    visited once: the array is zipped with itself shifted by one.
    """
    s = _col(sorted_values)
    prev = F.slice(F.concat(F.slice(s, 1, 1), s), 1, F.size(s))
    differs = F.zip_with(s, prev, lambda cur, before: cur != before)
    marked = F.transform(differs, lambda d, i: F.when(d | (i == 0), i).otherwise(F.lit(-1)))
    return F.filter(marked, lambda p: p >= 0)


def run_lengths(starts: Column | str, total: Column) -> Column:
    """Lengths of the runs that begin at ``starts`` in an array of ``total`` items."""
    st = _col(starts)
    m = F.size(st)
    nxt = F.concat(F.slice(st, 2, F.greatest(m - 1, F.lit(0))), F.array(total))
    return F.when(m > 0, F.zip_with(st, nxt, lambda a, b: (b - a).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))


def sum_of_squares(counts: Column | str) -> Column:
    """Squared Euclidean length of a vector given by its non-zero counts."""
    return F.aggregate(_col(counts), F.lit(0).cast("long"), lambda acc, c: acc + c * c)
