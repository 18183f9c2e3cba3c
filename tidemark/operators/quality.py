"""Quality filters and duplicate resolution.

Accepted quality codes are 0 (normal), 3 (wider spread), 90 (deviating but
approved) and 99 (gap, delivered as ``NV``).  Computed values (method
``BER``) are dropped.

A *case* is one station, sample date, fraction, parameter and source unit.
An export may hold several rows per case; the best one is the row with the
lowest quality code, then the lowest ``row_seq``.  Resolution runs as an
aggregate (partial aggregation before the shuffle), never as a window over
the facts, so a hot case cannot pile up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import year_range
from tidemark.operators.mapping import first_per_key

ACCEPTED_CODES = (0, 3, 90, 99)
EXCLUDED_METHOD = "BER"
DEFAULT_HEIGHT = -100
LEGACY_QUALITY_LIMIT = 50

CASE_KEY = ("station", "sample_date", "fraction", "parameter_id", "source_unit")


def other_method(method_col: str = "waardebewerkings_methode_code",
                 excluded: str = EXCLUDED_METHOD) -> Column:
    """Whether a value isn't computed; a null method passes."""
    return ~F.col(method_col).eqNullSafe(F.lit(excluded))


def accepted_quality(quality_col: str = "event_aquocode", codes=ACCEPTED_CODES) -> Column:
    """Whether a quality code is accepted; a null code fails."""
    return F.coalesce(F.col(quality_col).isin(*codes), F.lit(False))


def method_filter(df: DataFrame, method_col: str = "waardebewerkings_methode_code",
                  excluded: str = EXCLUDED_METHOD) -> DataFrame:
    """Drop computed values; a null method passes."""
    return df.where(other_method(method_col, excluded))


def quality_filter(df: DataFrame, quality_col: str = "event_aquocode",
                   codes=ACCEPTED_CODES) -> DataFrame:
    """Keep accepted quality codes; a null code fails."""
    return df.where(accepted_quality(quality_col, codes))


def accept(df: DataFrame, method_col: str = "waardebewerkings_methode_code",
           quality_col: str = "event_aquocode", codes=ACCEPTED_CODES) -> DataFrame:
    """Method and quality filter of the yearly job."""
    return quality_filter(method_filter(df, method_col), quality_col, codes)


def height_filter(df: DataFrame, height: int = DEFAULT_HEIGHT,
                  height_col: str = "bemonsteringshoogte_code") -> DataFrame:
    """Filter on sampling height; a null height fails."""
    return df.where(F.col(height_col) == F.lit(height))


def quality_threshold(df: DataFrame, quality_col: str = "kwc",
                      limit: int = LEGACY_QUALITY_LIMIT) -> DataFrame:
    """Keep codes up to ``limit`` inclusive; lower is better."""
    return df.where(F.col(quality_col) <= F.lit(limit))


def year_filter(df: DataFrame, year: int, date_col: str) -> DataFrame:
    """Keep one calendar year with a range predicate the scan can push down."""
    return df.where(year_range(date_col, year))


def resolve_cases(df: DataFrame, case_key=CASE_KEY, quality_col: str = "quality",
                  seq_col: str = "row_seq") -> DataFrame:
    """One row per case: lowest quality code, then lowest ``row_seq`` (the kept rows)."""
    return first_per_key(df, list(case_key), [quality_col, seq_col])


def _per_code_aggs(quality, seq, codes):
    aggs = []
    for i, code in enumerate(codes):
        hit = quality == F.lit(code)
        aggs.append(F.count_if(hit).alias(f"_n{i}"))
        aggs.append(F.min(F.when(hit, seq)).alias(f"_s{i}"))
    return aggs


def _best_of(codes, best, prefix):
    return F.coalesce(*[F.when(best == F.lit(c), F.col(f"{prefix}{i}"))
                        for i, c in enumerate(codes)])


def case_summary(df: DataFrame, case_key=CASE_KEY, quality_col: str = "quality",
                 seq_col: str = "row_seq", codes=ACCEPTED_CODES) -> DataFrame:
    """Per case: best valid code, its first row and row counts per valid code.

    Columns: the case key, ``best_quality`` (null when no row is valid),
    ``kept_row_seq``, ``n_rows``, ``n_best`` and ``code_counts`` (a map from
    each valid code to its rows).  Only fixed-width aggregates are used, so
    Spark aggregates with a hash map and combines map-side.
    """
    codes = sorted(codes)
    q, seq = F.col(quality_col), F.col(seq_col)
    valid = q.isin(*codes)
    agg = df.groupBy(*case_key).agg(
        F.min(F.when(valid, q)).alias("best_quality"),
        F.count(F.lit(1)).alias("n_rows"),
        *_per_code_aggs(q, seq, codes))
    best = F.col("best_quality")
    counts = F.create_map(*[x for i, c in enumerate(codes) for x in (F.lit(c), F.col(f"_n{i}"))])
    return agg.select(
        *case_key, "best_quality",
        _best_of(codes, best, "_s").alias("kept_row_seq"),
        "n_rows",
        _best_of(codes, best, "_n").alias("n_best"),
        counts.alias("code_counts"))


def case_labels(df: DataFrame, case_key=CASE_KEY, quality_col: str = "quality",
                seq_col: str = "row_seq", codes=ACCEPTED_CODES) -> DataFrame:
    """Label every row of a case ``kept``, ``tie``, ``superseded`` or ``invalid``.

    ``invalid``: null or unaccepted code.  Among valid rows, the lowest code
    with the lowest ``row_seq`` is ``kept``, other rows with that code
    ``tie``, the rest ``superseded``.  Adds ``label`` and ``best_quality``.
    The per-case summary is joined back null-safely on the case key; with
    AQE a skewed case is split across tasks instead of sorted in one.
    """
    summary = case_summary(df, case_key, quality_col, seq_col, codes).select(
        *[F.col(k).alias(f"_c_{k}") for k in case_key], "best_quality", "kept_row_seq")
    cond = None
    for k in case_key:
        c = df[k].eqNullSafe(summary[f"_c_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(summary, cond, "inner")
    q = F.col(quality_col)
    label = (F.when(~q.isin(*codes) | q.isNull(), "invalid")
             .when(F.col(seq_col) == F.col("kept_row_seq"), "kept")
             .when(q == F.col("best_quality"), "tie")
             .otherwise("superseded"))
    return joined.withColumn("label", label).drop(
        *[f"_c_{k}" for k in case_key], "kept_row_seq")


def case_notes(df: DataFrame, case_key=CASE_KEY, quality_col: str = "quality",
               seq_col: str = "row_seq", codes=ACCEPTED_CODES) -> DataFrame:
    """Per resolved case, which worse codes existed and how many rows each had.

    Input rows are accepted rows.  Columns: the case key, ``best_quality``,
    ``kept_row_seq``, ``n_rows``, ``worse_codes`` (code above the best to its
    row count), ``has_worse`` and ``n_ties`` (rows tied on the best code,
    minus the kept one).
    """
    s = case_summary(df, case_key, quality_col, seq_col, codes)
    worse = F.map_filter("code_counts",
                         lambda k, v: (k > F.col("best_quality")) & (v > 0))
    return s.select(
        *case_key, "best_quality", "kept_row_seq", "n_rows",
        worse.alias("worse_codes"),
        (F.size(worse) > 0).alias("has_worse"),
        (F.col("n_best") - 1).alias("n_ties"))
