"""Join helpers: size-checked broadcast and null-safe key conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) the library broadcasts on its own.  Code
# mappings hold hundreds of rows; anything beyond this bound is joined with
# a shuffle instead, and AQE may still broadcast it once it has measured it.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) lookup
    side, each time, because the table may have grown since.  A larger side
    is returned unhinted so the planner shuffles it.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs) -> Column:
    """Conjunction of ``left[a] <=> right[b]`` for each ``(a, b)`` in ``pairs``."""
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond
