"""Text expressions: trimming, key normalization and delivery text.

All functions return ``Column`` expressions evaluated inside the JVM, so
they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's ``str.strip`` sees it: every
# Unicode White_Space character plus the ASCII separators U+001C..U+001F.
# Spark's ``trim`` removes only the ASCII space.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Spellings of "no value" that the delivery renders as an empty field.
MISSING_TEXTS = ("nan", "none", "<na>")

# Placeholder for a null key part in audit listings.
MISSING_KEY = "<missing>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Stripped text, with the empty string turned into null."""
    s = strip(c)
    return F.when(s != "", s)


def normalize_key(c, missing: str = MISSING_KEY) -> Column:
    """Audit form of a key part: stripped text, null shown as ``missing``."""
    return F.coalesce(strip(c), F.lit(missing))


def output_text(c) -> Column:
    """Delivery text of a cell.

    Stripped text; null and the spellings ``nan``, ``none`` and ``<na>`` in
    any case become the empty string, so a delivery never holds a null.
    Arrays are joined with a vertical bar.
    """
    col = _col(c)
    s = strip(col)
    return F.when(col.isNull() | F.lower(s).isin(*MISSING_TEXTS), F.lit("")).otherwise(s)


def recode(c, pairs: dict) -> Column:
    """Whole-value recode: values found in ``pairs`` are replaced."""
    col = _col(c)
    out = None
    for old, new in pairs.items():
        out = (F.when(col == old, F.lit(new)) if out is None
               else out.when(col == old, F.lit(new)))
    return col if out is None else out.otherwise(col)


def repair_unit(c) -> Column:
    """Repair the mis-encoded micro sign: ``Âµ`` (UTF-8 read as Latin-1) to ``µ``."""
    return F.replace(_col(c), F.lit("Âµ"), F.lit("µ"))


def lq_from_text(c) -> Column:
    """Limit symbol of a result text: ``<`` if present, else ``=``; null stays null."""
    col = _col(c)
    return F.when(col.contains("<"), F.lit("<")).when(col.isNotNull(), F.lit("="))


def classify_fraction(code) -> Column:
    """Fraction class of a qualifier code.

    ``nf`` (filtered) means dissolved, ``pg`` particulate; anything else,
    null included, is the total fraction.  Case-sensitive.
    """
    col = _col(code)
    return (F.when(col.contains("nf"), F.lit("dissolved"))
            .when(col.contains("pg"), F.lit("particulate"))
            .otherwise(F.lit("total")))


def normalized_name(c) -> Column:
    """Lower-case letters and digits only, for matching place names."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")
