"""The legacy export: daily means per location, parameter and day.

The older export is all text: a location name, a parameter description, a
quality code (lower is better), a packed date and time and a value text
that may carry a limit symbol or a decimal comma.  Rows at known locations
with good quality are mapped by description and averaged per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import packed_timestamp
from tidemark.functions.numbers import SENTINEL, parse_censored_text
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.quality import LEGACY_QUALITY_LIMIT, quality_threshold


def known_locations(legacy: DataFrame, station_map: DataFrame,
                    limit: int = LEGACY_QUALITY_LIMIT) -> DataFrame:
    """Rows whose location name is a mapped legacy location, with good quality."""
    names = bounded_broadcast(station_map.where(F.col("legacy_location").isNotNull())
                              .select(F.col("legacy_location").alias("_loc")).distinct())
    kept = legacy.join(names, legacy["locoms"] == names["_loc"], "left_semi")
    return quality_threshold(kept, "kwc", limit)


def map_by_description(legacy: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows joined to the crosswalk on the exact description; fans out."""
    cw = bounded_broadcast(crosswalk.select(
        F.col("paroms").alias("_cw_paroms"), "parameter_id", "fraction", "unit_id"))
    return legacy.join(cw, legacy["paroms"] == cw["_cw_paroms"], "inner").drop("_cw_paroms")


def parsed_readings(legacy: DataFrame) -> DataFrame:
    """Timestamp from the packed date and time, number from the value text.

    ``lq`` is ``<`` or ``>`` when the text carries one, else ``=`` for a
    number; ``sentinel`` marks the -999 no-result value.
    """
    value = parse_censored_text("waarde")
    text = F.col("waarde")
    lq = (F.when(text.contains("<"), F.lit("<")).when(text.contains(">"), F.lit(">"))
          .when(value.isNotNull(), F.lit("=")))
    return legacy.select(
        "*", packed_timestamp("datum", "tijd").alias("ts"), value.alias("value"),
        lq.alias("lq"), (value == F.lit(SENTINEL)).alias("sentinel"))


def daily_means(legacy: DataFrame, station_map: DataFrame, crosswalk: DataFrame,
                limit: int = LEGACY_QUALITY_LIMIT, keep_sentinel: bool = True) -> DataFrame:
    """Mean value per location, description and day.

    Without ``keep_sentinel`` a reading of -999 counts as missing, not as a value.

    Only the existence of a crosswalk row is tested before averaging (a
    semi join), so a description with several targets is not counted
    several times; the reported id is the smallest target id of the
    description.  The average is a partial aggregate: the hot location is
    combined map-side before the shuffle.
    """
    rows = known_locations(legacy, station_map, limit)
    described = bounded_broadcast(crosswalk.select(F.col("paroms").alias("_d")).distinct())
    rows = rows.join(described, rows["paroms"] == described["_d"], "left_semi")
    parsed = parsed_readings(rows).withColumn("day", F.to_date("ts"))
    parsed = parsed.where(F.col("day").isNotNull() & F.col("paroms").isNotNull())
    if not keep_sentinel:
        parsed = parsed.withColumn("value", F.nullif("value", F.lit(SENTINEL)))
    means = parsed.groupBy("locoms", "paroms", "day").agg(
        F.count("value").alias("n_values"), F.avg("value").alias("value_daily_mean"))
    ids = bounded_broadcast(crosswalk.groupBy(F.col("paroms").alias("_p")).agg(
        F.min("parameter_id").alias("parameter_id")))
    out = means.join(ids, means["paroms"] == ids["_p"], "left")
    return out.select("locoms", "paroms", "day", "parameter_id", "n_values",
                      "value_daily_mean")


def station_days(means: DataFrame, station_map: DataFrame) -> DataFrame:
    """``station, parameter_id, day, mean``: daily means at every station of their location."""
    stations = bounded_broadcast(station_map.select(
        F.col("station_id").alias("station"), F.col("legacy_location").alias("locoms")).dropna().distinct())
    return means.join(stations, "locoms").groupBy("station", "parameter_id", "day").agg(
        F.avg("value_daily_mean").alias("mean"))


def compare_exports(old: DataFrame, current: DataFrame) -> DataFrame:
    """Whether the current export continues the old series, per station and parameter.

    Both sides have ``station, parameter_id, day, mean``, with a day at most once.  Days
    without a mean don't count.  The means of both sides are taken over their common days.
    """
    sides = (old.withColumnRenamed("mean", "old").unionByName(
        current.withColumnRenamed("mean", "current"), allowMissingColumns=True))
    series = ["station", "parameter_id"]
    days = sides.where("station IS NOT NULL AND coalesce(old, current) IS NOT NULL").groupBy(
        *series, "day").agg(F.max("old").alias("old"), F.max("current").alias("current"))
    both = F.col("old").isNotNull() & F.col("current").isNotNull()
    mean = lambda side: F.avg(F.when(both, F.col(side))).alias(f"{side}_mean")
    return days.groupBy(*series).agg(
        F.count("old").alias("old_days"), F.count("current").alias("current_days"),
        F.count_if(both).alias("common_days"), mean("old"), mean("current")).withColumn(
            "ratio", F.try_divide("current_mean", "old_mean"))
