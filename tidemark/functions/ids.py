"""Ordering of parameter identifiers.

Identifiers mix numbers and text (``1283``, ``6561a``, ``FISH``).  The
natural order puts whole-number ids first, by numeric value, then the rest
as text; nulls go last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c) -> Column:
    return _col(c).rlike(r"^[0-9]{1,38}$")


def natural_order(c) -> list[Column]:
    """Sort expressions giving the natural id order, nulls last."""
    col = _col(c)
    whole = is_whole_number(col)
    return [
        col.isNull().asc(),
        (~whole).asc(),
        F.when(whole, col.try_cast("decimal(38,0)")).asc_nulls_last(),
        col.asc_nulls_last(),
    ]
