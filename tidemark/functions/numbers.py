"""Number parsing and four-decimal rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip

# A plain decimal or scientific number, such as ``12``, ``-.5`` or ``+2.457E-01``.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Value that exports use for "no result".
SENTINEL = -999.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text) -> Column:
    """Read text as a double when it is a plain number, else null.

    ``try_cast`` alone would also accept ``nan``, ``Infinity`` or ``1d``;
    the pattern guard keeps only decimal and scientific notation.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_result_text(c) -> Column:
    """Parse an exported value text: strip, decimal comma to dot, read."""
    return to_number(F.translate(strip(c), ",", "."))


def parse_censored_text(c) -> Column:
    """Parse a value text that may start with a ``<`` or ``>`` limit symbol.

    Strip, decimal comma to dot, drop one leading ``<`` or ``>``, read.
    """
    t = F.translate(strip(c), ",", ".")
    return to_number(F.regexp_replace(t, r"^[<>]", ""))


def nan_to_null(c) -> Column:
    """NaN (which poisons sums) becomes null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def format4(c) -> Column:
    """Text with exactly four decimals, rounding the exact binary value half to even.

    Java's ``DecimalFormat`` (behind SQL ``format_number`` with a pattern)
    rounds the exact binary value, with one exception at |x| = 5e-5, whose
    nearest double lies just above the tie; doubling it there gives the
    same four-decimal text.  Null stays null.
    """
    x = _col(c).cast("double")
    guarded = F.when(F.abs(x) == F.lit(5e-5), x * 2).otherwise(x)
    return F.call_function("format_number", guarded, F.lit("0.0000"))
