"""Checks of resolved results against each other, and trends over the years.

The functions take harmonized rows, which hold one row per case.  A series (station,
fraction, parameter, unit) therefore has at most one row a day for each source unit, however
often an observation was exported, so a series fits a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import nan_to_null
from tidemark.functions.text import strip
from tidemark.session import materialize

SERIES = ("station", "fraction", "parameter_id", "unit_id")
NOT_VALID_CODE = 99
MISSING_VALUE = -999
EARTH_RADIUS_M = 6_371_000.0
# Turns a median absolute deviation into the standard deviation of a normal distribution.
DEVIATION_SCALE = 0.6745


def _median(value: str) -> Column:
    """The middle value, of two the lower one."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")


def measured_results(rows: DataFrame) -> DataFrame:
    """Rows with a station and a valid result that isn't the missing-value code."""
    return rows.where(F.col("station").isNotNull() & F.col("result").isNotNull()
                      & (F.col("quality") != NOT_VALID_CODE) & (F.col("raw_value") != MISSING_VALUE))


def dissolved_above_total(rows: DataFrame) -> DataFrame:
    """Pairs of a sample whose dissolved part is higher than the total of the same substance.

    ``rows`` also have the export's ``parameter_code`` and ``grootheid_code``.  A dissolved
    result below its limit, or a total above its own, may still agree and is left out.  Rows
    meet in one grouping by sample and substance, so they are read and dealt out once.
    """
    key = ["station", "sample_date", "parameter_code", "grootheid_code", "unit_id"]
    row = F.struct("row_seq", "result")
    dissolved = (F.col("fraction") == "DIS") & ~F.col("lq").eqNullSafe("<")
    total = (F.col("fraction") == "EB") & ~F.col("lq").eqNullSafe(">")
    samples = (measured_results(rows)
               .withColumns({c: strip(c) for c in ("parameter_code", "grootheid_code")})
               .where(dissolved | total).dropna(subset=key).groupBy(*key)
               .agg(F.collect_list(F.when(dissolved, row)).alias("parts"),
                    F.collect_list(F.when(total, row)).alias("totals")))
    return (samples.withColumn("part", F.explode("parts")).withColumn("whole", F.explode("totals"))
            .where("part.result > whole.result")
            .select(*key, F.col("part.row_seq").alias("dissolved_row"),
                    F.col("whole.row_seq").alias("total_row"),
                    F.col("part.result").alias("dissolved"), F.col("whole.result").alias("total")))


def suspect_results(rows: DataFrame, least_score: float = 3.5, least_rows: int = 10) -> DataFrame:
    """Results far outside the usual range of their series, such as unit slips.

    Distances are taken between logarithms, so a slip by a factor stands out as much upwards
    as downwards and the unit of a series doesn't matter.  ``score`` compares the distance
    from the median with the median distance.  A series with fewer than ``least_rows``
    results, or whose median distance is 0, has no usual range.
    """
    series = Window.partitionBy(*SERIES)
    distance = F.abs(F.log10("result") - F.log10("usual_result"))
    return (rows.where(F.col("station").isNotNull() & (F.col("result") > 0)
                       & (F.col("quality") != NOT_VALID_CODE))
            .withColumn("usual_result", _median("result").over(series))
            .withColumn("n", F.count("*").over(series))
            .withColumn("distance", distance)
            .withColumn("usual_distance", _median("distance").over(series))
            .where((F.col("n") >= least_rows) & (F.col("usual_distance") > 0))
            .withColumn("score", DEVIATION_SCALE * F.col("distance") / F.col("usual_distance"))
            .where(F.col("score") > least_score)
            .select("row_seq", "station", "sample_date", "fraction", "parameter_id", "unit_id",
                    "result", "usual_result", (F.col("result") / F.col("usual_result")).alias("ratio"),
                    "score"))


def seasonal_trends(rows: DataFrame) -> DataFrame:
    """Rising or falling trend of each series, free of the seasons (seasonal Kendall test).

    Each month counts with its median result, and values are only compared with those of the
    same calendar month in other years.  ``s`` is how many of these pairs rise minus how many
    fall, ``z`` its standard score and ``slope`` the median change a year.  A calendar month
    has one value a year, so its pairs stay few.
    """
    monthly = (measured_results(rows).where(F.col("sample_date").isNotNull())
               .groupBy(*SERIES, F.month("sample_date").alias("month"),
                        F.year("sample_date").alias("year"))
               .agg(_median("result").alias("value")))
    values = F.col("values")

    def changes(early: Column) -> Column:
        later = F.filter(values, lambda v: v["year"] > early["year"])
        return F.transform(later, lambda v: (v["value"] - early["value"]) / (v["year"] - early["year"]))

    def ties(one: Column) -> Column:
        # t equal values take t(t-1)(2t+5) off the variance, so each of them (t-1)(2t+5).
        t = F.size(F.filter(values, lambda v: v["value"] == one["value"]))
        return (t - 1) * (2 * t + 5)

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))

    n = F.size("values")
    months = (monthly.groupBy(*SERIES, "month")
              .agg(F.collect_list(F.struct("year", "value")).alias("values"))
              .select(*SERIES, n.alias("n"), F.flatten(F.transform(values, changes)).alias("changes"),
                      ((n * (n - 1) * (2 * n + 5) - total(F.transform(values, ties))) / 18)
                      .alias("variance")))
    s = F.col("s")
    slopes = F.array_sort(F.flatten("slopes"))
    return (months.groupBy(*SERIES).agg(
                F.sum("n").alias("n_months"), F.sum(F.size("changes")).alias("n_pairs"),
                F.sum(total(F.transform("changes", F.signum))).alias("s"),
                F.sum("variance").alias("variance"), F.collect_list("changes").alias("slopes"))
            .where("n_pairs > 0")
            .select(*SERIES, "n_months", "n_pairs", "s",
                    ((s - F.signum(s)) / F.when(s != 0, F.sqrt("variance")).otherwise(1)).alias("z"),
                    F.get(slopes, F.floor((F.size(slopes) - 1) / 2).cast("int")).alias("slope")))


def nearest_stations(measurements: DataFrame, station_map: DataFrame) -> DataFrame:
    """For every measured location without a station, the nearest location that has one.

    Locations are taken by their code exactly as exported, at the mean position of their
    rows; rows without a code name no location.  Measurements are first reduced to one row per
    location.  The locations with a station are at most as many as the station mapping has
    rows, a small table kept by hand, so each open location is compared with all of them.
    """
    lat, lon = nan_to_null(F.col("locatie_lat_etrs89")), nan_to_null(F.col("locatie_lon_etrs89"))
    placed = lat.isNotNull() & lon.isNotNull()
    stations = station_map.where("locatie_code IS NOT NULL").groupBy("locatie_code").agg(
        F.min_by("station_id", "map_row").alias("station_id"), F.lit(True).alias("mapped"))
    # Both sides of the comparison come from this table, so the measurements are read once.
    places = materialize(measurements.where("locatie_code IS NOT NULL").groupBy("locatie_code")
                         .agg(F.count("*").alias("n_rows"), F.radians(F.avg(F.when(placed, lat))).alias("lat"),
                              F.radians(F.avg(F.when(placed, lon))).alias("lon"))
                         .where("lat IS NOT NULL").join(stations, "locatie_code", "left"))
    known = places.where("mapped").select(
        F.col("locatie_code").alias("code"), F.col("station_id").alias("station"),
        F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    half = (F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2")
            * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2))
    metres = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    near = F.min(F.when(F.col("code").isNotNull(), F.struct(metres.alias("metres"), "code", "station")))
    return (places.where("mapped IS NULL").join(known, F.lit(True), "left")
            .groupBy("locatie_code", "n_rows").agg(near.alias("near"))
            .select("locatie_code", "n_rows", F.col("near.code").alias("nearest_code"),
                    F.col("near.station").alias("station_id"),
                    F.round("near.metres", 1).alias("distance_m")))
