"""Legacy daily-means job.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.  The
whole job writes its daily means under the shared folder and returns them
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import SENTINEL
from tidemark.operators import harmonize, legacy
from tidemark.session import shared_dir
from tidemark.sources import sinks
from tidemark.sources.tables import Tables


def legacy_daily_means(spark: SparkSession, base_dir: str,
                       out_base: str | None = None) -> DataFrame:
    """Known locations, good quality, mapped, parsed and averaged per day; written."""
    t = Tables(spark, base_dir)
    means = legacy.daily_means(t.legacy_measurements, t.station_map, t.legacy_crosswalk)
    out_base = out_base or f"{shared_dir(spark)}/tidemark/legacy_daily_means"
    return spark.read.parquet(sinks.publish(means, out_base))


def legacy_known_locations(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """Legacy rows at known locations with acceptable quality."""
    t = Tables(spark, base_dir)
    return legacy.known_locations(t.legacy_measurements, t.station_map, limit).select(
        "legacy_row", "locoms", "paroms", "kwc")


def legacy_description_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy rows mapped by description, fanning out."""
    t = Tables(spark, base_dir)
    return legacy.map_by_description(t.legacy_measurements, t.legacy_crosswalk).select(
        "legacy_row", "paroms", "parameter_id", "fraction", "unit_id")


def legacy_parsed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy readings with timestamp and number."""
    return legacy.parsed_readings(Tables(spark, base_dir).legacy_measurements).select(
        "legacy_row", "ts", "value", "lq", "sentinel")


def legacy_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily values of the old and the current export, compared per station and parameter.

    Readings of -999 count as missing, values below the limit of quantification at face value.
    """
    t = Tables(spark, base_dir)
    old = legacy.daily_means(t.legacy_measurements, t.station_map, t.legacy_crosswalk,
                             keep_sentinel=False)
    rows = harmonize.harmonize(t.measurements, t.parameter_map, t.station_map, t.fraction_map)
    value = F.when(F.coalesce(F.col("raw_value") != SENTINEL, F.lit(False)), F.col("result"))
    current = rows.groupBy("station", "parameter_id", F.col("sample_date").alias("day")).agg(
        F.avg(value).alias("mean"))
    return legacy.compare_exports(legacy.station_days(old, t.station_map), current)
