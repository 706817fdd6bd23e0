"""Words and hashed word shingles of a text as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row.

    An expression named inside a higher-order function's lambda is evaluated for
    every element; bound to a lambda variable first, it is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space; an empty array for null or blank text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), "")


def hashed_shingles(ws: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of every run of ``size`` words, in text order, repeats included.

    A text of fewer words counts as one shingle, an empty one has none.
    """

    def runs(w: Column) -> Column:
        hashed = F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, size))))
        return F.slice(hashed, F.lit(1), F.greatest(F.size(w) - (size - 1), F.least(F.size(w), F.lit(1))))

    return let(ws, runs)
