"""Document fingerprints: samples of shingle hashes that can be merged and compared.

A hash is kept if it lies below a fixed fraction of the range, whichever document it comes
from.  So a short text can be looked for in a very long one, or in many texts merged, and
long texts have longer fingerprints.  Short texts would have hardly any hash below that
limit, so a fingerprint always has the smallest ``LEAST`` hashes as well.

A fingerprint is a sorted array of hashes.  All functions work on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower

SHINGLE_WORDS = 5
LARGEST = 2**63 - 1
LIMIT = LARGEST // 16
LEAST = 32
SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _reduced(hashes: Column) -> Column:
    """The hashes that a fingerprint keeps, in ascending order."""
    return _with(F.sort_array(F.array_distinct(hashes)), lambda every: F.slice(
        every, F.lit(1), F.greatest(F.size(F.filter(every, lambda h: h <= LIMIT)), F.lit(LEAST))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text by its runs of five words, with A-Z lower-cased.

    A text of fewer words is one run.  A text without words, or null, has none.
    """
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SPACE), "")

    def shingles(w: Column) -> Column:
        run = lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))), 1)
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, run)).otherwise(
            F.array().cast("array<bigint>"))

    return _reduced(_with(F.transform(words, lambda w: F.xxhash64(w)), shingles))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts, or groups of texts, taken together."""
    return _reduced(F.concat(a, b))


def _known_up_to(hashes: Column) -> Column:
    """The largest value up to which a fingerprint has every hash of its text."""
    return F.when(F.size(hashes) < LEAST, F.lit(LARGEST)).otherwise(
        F.greatest(F.lit(LIMIT), F.element_at(hashes, -1)))


def _compared(a: Column, b: Column, whole: Callable[[Column, Column], Column]) -> Column:
    limit = F.least(_known_up_to(a), _known_up_to(b))

    def shared(known: Column) -> Column:
        count = lambda hashes: F.size(F.filter(hashes, lambda h: h <= known))
        return F.coalesce(F.try_divide(count(F.array_intersect(a, b)), whole(count(a), count(b))),
                          F.lit(0.0))

    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(_with(limit, shared))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the runs of ``a`` that ``b`` has too, from 0 to 1.

    It is 0 if one side is empty, and 1 if both are.
    """
    return _compared(a, b, lambda in_a, in_b: in_a)


def likeness(a: Column, b: Column) -> Column:
    """Containment of the text with fewer runs in the other one."""
    return _compared(a, b, F.least)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
