"""The typed core of the yearly job: mapped, filtered, resolved, converted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import nan_to_null
from tidemark.functions.text import strip
from tidemark.operators import mapping, quality

# Columns of a harmonized (resolved) row.
HARMONIZED_COLUMNS = ("row_seq", "station", "sample_date", "fraction", "parameter_id",
                      "unit_id", "conversion", "quality", "raw_value", "result", "lq",
                      "source_unit")


def typed_rows(mapped: DataFrame, keep=()) -> DataFrame:
    """Short typed names for mapped export rows, with the converted result.

    ``result`` is value x factor (null if either is); a missing limit symbol
    becomes ``=`` when the value is present.  NaN is turned into null on
    entry so a single NaN cannot poison a compound sum.  The method, the
    stripped quantity code and the sampling height stay for filters and
    audits; columns named in ``keep`` are carried through unchanged.
    """
    raw = nan_to_null(F.col("event_waarde"))
    factor = nan_to_null(F.col("conversion"))
    symbol = F.col("event_waarde_limietsymbool")
    return mapped.select(
        "row_seq", "station", F.col("eventdatum").alias("sample_date"), "fraction",
        "parameter_id", "unit_id", factor.alias("conversion"),
        F.col("event_aquocode").alias("quality"), raw.alias("raw_value"),
        (raw * factor).alias("result"),
        F.when(symbol.isNull() & raw.isNotNull(), F.lit("=")).otherwise(symbol).alias("lq"),
        strip("eenheid_code").alias("source_unit"),
        F.col("waardebewerkings_methode_code").alias("method"),
        strip("grootheid_code").alias("quantity"),
        F.col("bemonsteringshoogte_code").alias("height"), *keep)


def _unwatched(stage: str, rows: DataFrame) -> DataFrame:
    return rows


def mapped_rows(measurements: DataFrame, parameter_map: DataFrame, station_map: DataFrame,
                fraction_map: DataFrame, keep=(), watch=_unwatched) -> DataFrame:
    """Export rows after the three lookups, in typed form."""
    return typed_rows(mapping.map_codes(measurements, parameter_map, station_map, fraction_map, watch),
                      keep)


def accepted_rows(rows: DataFrame, codes=quality.ACCEPTED_CODES, watch=_unwatched) -> DataFrame:
    """Typed rows passing the method and quality filter."""
    by_method = watch("method_filter", quality.method_filter(rows, "method"))
    return watch("quality_filter", quality.quality_filter(by_method, "quality", codes))


def harmonize(measurements: DataFrame, parameter_map: DataFrame, station_map: DataFrame,
              fraction_map: DataFrame, codes=quality.ACCEPTED_CODES, watch=_unwatched,
              keep=()) -> DataFrame:
    """Map, filter, resolve duplicates and convert: one best row per case.

    Columns of the export named in ``keep`` stay, unchanged, after the harmonized ones.
    ``watch`` is called with the name and rows of each stage and returns the rows to go on
    with, as ``audit.RowCounts`` does to count them.
    """
    rows = accepted_rows(mapped_rows(watch("load", measurements), parameter_map, station_map,
                                     fraction_map, keep, watch), codes, watch)
    columns = [*HARMONIZED_COLUMNS, *keep]
    resolved = quality.resolve_cases(rows.select(*columns))
    return watch("case_resolution", resolved.select(*columns))
