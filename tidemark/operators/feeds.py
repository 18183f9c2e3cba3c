"""The laboratory side feed.

Lab results (chlorophyll-a) arrive in their own layout: a lab station code,
a planned date in mixed formats, a result text with a limit symbol and a
numeric result.  They are adapted to delivery rows of parameter 1439 in
µg/L, without quality filter or duplicate resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import LAB_DATE_FORMATS, parse_date, parse_date_format_index, render_date
from tidemark.functions.numbers import format4
from tidemark.functions.text import lq_from_text, recode, strip
from tidemark.operators.joins import bounded_broadcast

LAB_PARAMETER = "1439"
LAB_UNIT = "µg/L"
NOT_APPLICABLE = "NVT"
TOTAL_FRACTION = "EB"


def lab_dates(lab: DataFrame, formats=LAB_DATE_FORMATS) -> DataFrame:
    """Parsed planned date and the index of the format that read it."""
    return lab.select("lab_row", parse_date("ugeplandedatum", formats).alias("sample_date"),
                      parse_date_format_index("ugeplandedatum", formats).alias("format"))


def lab_rows(lab: DataFrame, lab_stations: DataFrame, years: Sequence[int],
             formats=LAB_DATE_FORMATS) -> DataFrame:
    """Lab results of the given years as delivery rows.

    The station is looked up per row on the stripped lab code (no match
    gives ''); rows whose date cannot be read or lies outside ``years`` are
    dropped.  ``NVT`` qualifiers become the total fraction ``EB``.
    """
    stations = bounded_broadcast(lab_stations.select(
        F.col("lab_code").alias("_lab_code"), F.col("station_id").alias("_station")))
    dated = lab.withColumn("_date", parse_date("ugeplandedatum", formats)).withColumn(
        "_code", strip("umeetpunt"))
    in_year = dated.where(F.year("_date").isin(*years))
    joined = in_year.join(stations, in_year["_code"] == stations["_lab_code"], "left")
    qualifier = F.coalesce(strip("uhoedanigheid"), F.lit(""))
    return joined.select(
        F.coalesce("_station", F.lit("")).alias("station"),
        render_date("_date").alias("sample_date"),
        recode(qualifier, {NOT_APPLICABLE: TOTAL_FRACTION}).alias("fraction"),
        F.lit(LAB_PARAMETER).alias("parameter_id"),
        F.coalesce(lq_from_text("resulttext"), F.lit("")).alias("lq"),
        F.coalesce(format4("resultvalue"), F.lit("")).alias("result"),
        F.lit(LAB_UNIT).alias("unit_id"))


def lab_station_misses(lab: DataFrame, lab_stations: DataFrame) -> DataFrame:
    """Stripped lab station codes without a lookup row, with what they would lose."""
    codes = bounded_broadcast(lab_stations.select(F.col("lab_code").alias("_lab_code")))
    keyed = lab.withColumn("umeetpunt", strip("umeetpunt"))
    missing = keyed.join(codes, keyed["umeetpunt"] == codes["_lab_code"], "left_anti")
    return missing.groupBy("umeetpunt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ugeplandedatum").alias("first_date"),
        F.max("ugeplandedatum").alias("last_date"))
