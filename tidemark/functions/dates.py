"""Date parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip

# Formats of the laboratory feed's planned date, in the order they are
# tried: day first, ISO, day first with a time, then month first.
LAB_DATE_FORMATS = ("dd-MM-yyyy", "yyyy-MM-dd", "dd/MM/yyyy HH:mm", "M/d/yyyy")

DELIVERY_DATE_FORMAT = "dd/MM/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_one(text: Column, fmt: str) -> Column:
    if any(ch in fmt for ch in "Hhms"):
        return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
    return F.try_to_date(text, fmt)


def parse_date(c, formats=LAB_DATE_FORMATS) -> Column:
    """First format (in order) that reads the whole stripped text as a valid date.

    A time part, when a format has one, is dropped.  Unreadable text is null.
    """
    text = strip(c)
    return F.coalesce(*[_parse_one(text, f) for f in formats])


def parse_date_format_index(c, formats=LAB_DATE_FORMATS) -> Column:
    """1-based position in ``formats`` of the format ``parse_date`` used, or null."""
    text = strip(c)
    out = None
    for i, f in enumerate(formats, start=1):
        ok = _parse_one(text, f).isNotNull()
        out = F.when(ok, F.lit(i)) if out is None else out.when(ok, F.lit(i))
    return out


def render_date(c) -> Column:
    """Delivery text of a date: ``dd/MM/yyyy``."""
    return F.date_format(_col(c), DELIVERY_DATE_FORMAT)


def year_range(col, year: int) -> Column:
    """Half-open range test for one calendar year.

    Written as two comparisons with literals so the Parquet reader can skip
    row groups and files from other years.
    """
    c = _col(col)
    return (c >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        c < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def packed_timestamp(date_text, time_text) -> Column:
    """Timestamp (no zone) from ``yyyyMMdd`` and a packed ``HHmm`` time.

    Apostrophes (``09'05``) are removed and short times are left-padded with
    zeros (``905`` is 09:05).  Longer text is not truncated, so it fails to
    parse and gives null, as does any other unreadable input.
    """
    t = F.regexp_replace(_col(time_text), "'", "")
    padded = F.when(F.length(t) >= 4, t).otherwise(F.lpad(t, 4, "0"))
    stamp = F.concat(_col(date_text), padded)
    ok = stamp.rlike(r"^[0-9]{12}$")

    def part(start, length):
        return F.substring(stamp, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                      part(11, 2), F.lit(0))
    return F.when(ok, parsed)
