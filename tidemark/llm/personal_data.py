"""Personal data in texts: patterns propose spans, checksums confirm them, context rates them.

Everything is a built-in column expression, so the search runs inside the scan's own stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    A match may only begin where the pattern's first characters begin or where the match
    before it ended, and repeats don't give characters back, so the search takes linear time
    on long runs of digits or letters.  ``likely`` and ``unlikely`` are words before a span
    that raise or lower its score from ``score``.
    """

    name: str
    pattern: str
    score: float
    likely: str
    unlikely: str = "version|build|order|invoice|isbn|example"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", 0.8, "mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6,
         "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.7, "card|credit|debit|visa|payment|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax|contact"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                 r"(?![A-Za-z0-9])", 0.7, "iban|account|bank|transfer|konto|compte|cuenta"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number whose letters count as 10 to 35, country and check last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)),
                        lambda i: F.ascii(turned.substr(i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda rest, c: F.when(
        c < 58, (rest * 10 + c - 48) % 97).otherwise((rest * 100 + c - 55) % 97))


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    digits = F.length(_digits(value))
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        passes = F.call_function("luhn_check", _digits(value))
        return F.when(digits.between(12, 19), passes).otherwise(False)
    if kind == "phone":
        return digits.between(9, 15)
    if kind == "iban":
        return F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34) & (
            _mod_97(value) == 1)
    return F.lit(True)


def _spans(text: Column, values: Column, kind: Kind, rank: int) -> Column:
    """Confirmed matches with their places, which follow from the lengths of the text between."""
    gaps = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        F.arrays_zip(F.transform(gaps, F.length).alias("gap"),
                     F.transform(values, F.length).alias("own")), start,
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(x["own"], F.lit(0))).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    placed = F.zip_with(F.slice(starts, 1, F.size(values)), values, lambda at, value: F.struct(
        at.alias("start"), F.lit(rank).alias("rank"), (at + F.length(value)).alias("end"),
        F.lit(kind.name).alias("kind"), value.alias("value")))
    return F.filter(placed, lambda s: _confirmed(kind.name, s["value"]))


def _rated(text: Column, span: Column) -> Column:
    """The span with a score: that of its kind, moved by words shortly before it."""
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.lower(text.substr(first + 1, span["start"] - first))
    score = F.lit(0.0)
    for kind in KINDS:
        own = (F.lit(kind.score) + F.when(before.rlike(rf"\b(?:{kind.likely})"), 0.2).otherwise(0.0)
               - F.when(before.rlike(rf"\b(?:{kind.unlikely})"), 0.3).otherwise(0.0))
        score = F.when(span["kind"] == kind.name, own).otherwise(score)
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"),
                    span["end"].alias("end"), span["value"].alias("value"),
                    F.round(score, 2).alias("score"))


def find(docs: DataFrame, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """``docs`` with an array of ``kind, start, end, value, score``, by start and kind.

    Places are in characters, end exclusive.  Spans of one kind don't overlap: the leftmost
    counts, and one that fails its checks is dropped without a second try.  A null or empty
    text has an empty array.  An existing column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = {kind.name: f"_{found_col}_{kind.name}" for kind in KINDS}
    values = docs.drop(found_col).withColumns({
        names[k.name]: F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in KINDS})
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    spans = values.withColumns({
        names[k.name]: F.when(F.size(names[k.name]) > 0, _spans(text, F.col(names[k.name]), k, i))
        .otherwise(none) for i, k in enumerate(KINDS)})
    every = F.array_sort(F.concat(*names.values()))
    return (spans.withColumn(found_col, F.transform(every, lambda s: _rated(text, s)))
            .drop(*names.values()))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
