"""Stating what was not measured, and manual rows.

The delivery must say, per station, which expected parameters were not
measured (``NM``).  Two sources of expectation exist: parameters the
mapping flags ``N`` (reported ``NM`` at every station), and target
combinations some station reported that another lacks.

Combinations are few, whatever the number of measurements, so a station's
are kept as one list and compared with the list of all.  Deliveries of
several years can be worked on together by their ``reporting_year``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import output_text, strip
from tidemark.operators.delivery import NOT_MEASURED
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.mapping import first_per_key, split_by_flag

DEFAULT_STATION = "DEFAULT"
YEAR = "reporting_year"


def _with_year(delivery: DataFrame) -> DataFrame:
    """Delivery rows by ``reporting_year``; rows without that column form one delivery."""
    return delivery if YEAR in delivery.columns else delivery.withColumn(YEAR, F.lit(0))


def _like(rows: DataFrame, delivery: DataFrame) -> DataFrame:
    return rows if YEAR in delivery.columns else rows.drop(YEAR)


def _not_measured(station="station", combination="combination") -> list[Column]:
    """The seven columns of a row that says ``NM`` for a station and combination."""
    c = F.col(combination)
    return [F.col(station).alias("station"), F.lit("").alias("sample_date"),
            c["fraction"].alias("fraction"), F.coalesce(c["parameter_id"], F.lit("")).alias("parameter_id"),
            F.lit("=").alias("lq"), F.lit(NOT_MEASURED).alias("result"), c["unit_id"].alias("unit_id")]


def not_measured_pairs(mapping: DataFrame) -> DataFrame:
    """Distinct stripped (parameter_id, unit_id) of mapping rows flagged ``N``."""
    nm = split_by_flag(mapping).not_measured.where(F.col("parameter_id").isNotNull())
    return nm.select(strip("parameter_id").alias("parameter_id"),
                     strip("unit_id").alias("unit_id")).distinct()


def not_measured_summary(mapping: DataFrame) -> DataFrame:
    """Mapping rows flagged ``N`` counted per (parameter_id, unit_id)."""
    return (split_by_flag(mapping).not_measured.groupBy("parameter_id", "unit_id")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def not_measured_table(mapping: DataFrame, default_station: str = DEFAULT_STATION) -> DataFrame:
    """Plain ``NM`` list: one row per pair, without stations expanded."""
    return not_measured_pairs(mapping).select(
        F.lit(default_station).alias("station"), F.lit("").alias("date"),
        F.lit("").alias("fraction"), "parameter_id",
        F.coalesce("unit_id", F.lit("")).alias("unit_id"),
        F.lit(NOT_MEASURED).alias("result"))


def _flagged_combinations(mapping: DataFrame) -> Column:
    """All not-measured pairs as one list of combinations, a scalar subquery."""
    pair = F.struct(F.lit("").alias("fraction"), "parameter_id",
                    F.coalesce("unit_id", F.lit("")).alias("unit_id"))
    return not_measured_pairs(mapping).agg(F.collect_list(pair)).scalar()


def not_measured_global(delivery: DataFrame, mapping: DataFrame,
                        default_station: str = DEFAULT_STATION, years=(0,)) -> DataFrame:
    """One ``NM`` row per not-measured pair at every delivery station.

    Whether the parameter was measured is not checked.  Without any station the pairs are
    listed once under ``default_station``.  Rows with a ``reporting_year`` are one delivery
    for each of ``years``.
    """
    rows = _with_year(delivery)
    stations = rows.select(YEAR, strip("station").alias("station")).where("station <> ''").distinct()
    wanted = delivery.sparkSession.createDataFrame([(y,) for y in years], f"{YEAR} int")
    flagged = (wanted.join(stations, YEAR, "left")
               .withColumn("station", F.coalesce("station", F.lit(default_station)))
               .withColumn("flagged", _flagged_combinations(mapping)))
    out = flagged.withColumn("combination", F.explode("flagged")).select(YEAR, *_not_measured())
    return _like(out, delivery)


def _combinations(delivery: DataFrame) -> DataFrame:
    """Distinct (fraction, parameter, unit) of every station and year; blanks as ''."""
    combination = F.struct(output_text("fraction").alias("fraction"), F.col("parameter_id"),
                           output_text("unit_id").alias("unit_id"))
    return _with_year(delivery).select(YEAR, strip("station").alias("station"),
                                       combination.alias("combination")).distinct()


def station_combinations(delivery: DataFrame) -> DataFrame:
    """``reporting_year, station, present, expected``: what a station has, and what any has.

    Both are lists of combinations, no longer than the reporting standard has targets.  So
    the stations are compared one by one, without a grid of stations and combinations.
    """
    seen = _combinations(delivery)
    present = seen.where("station <> ''").groupBy(YEAR, "station").agg(
        F.collect_set("combination").alias("present"))
    expected = seen.groupBy(YEAR).agg(F.collect_set("combination").alias("expected"))
    return present.join(expected, YEAR)


def not_measured_local(delivery: DataFrame) -> DataFrame:
    """One ``NM`` row per station and expected combination it lacks.

    After appending these rows every station has every combination of its year.
    """
    missing = station_combinations(delivery).withColumn(
        "combination", F.explode(F.array_except("expected", "present")))
    return _like(missing.select(YEAR, *_not_measured()), delivery)


def silent_station_rows(reported: DataFrame, station_map: DataFrame, mapping: DataFrame) -> DataFrame:
    """``NM`` rows for registered stations that ``reported`` has no row of.

    Such a station gets every pair flagged not measured and every combination that any
    station reported, as the delivery gives to the stations that it knows.
    """
    known = reported.select(strip("station").alias("station")).distinct()
    silent = station_map.select(strip("station_id").alias("station")).where(
        "station <> ''").distinct().join(known, "station", "left_anti")
    reported_ones = _combinations(reported).agg(F.collect_set("combination")).scalar()
    return (silent.withColumn("flagged", _flagged_combinations(mapping))
            .withColumn("reported", reported_ones)
            .withColumn("combination", F.explode(F.concat("flagged", "reported")))
            .select(*_not_measured()))


def station_coverage(delivery: DataFrame) -> DataFrame:
    """Per station: expected, present and missing combinations, and the missing ids."""
    missing = F.array_except("expected", "present")
    count = lambda c: F.size(c).cast("bigint")
    return station_combinations(delivery).select(
        "station", count("expected").alias("n_expected"), count("present").alias("n_present"),
        count(missing).alias("n_missing"),
        F.array_sort(F.array_distinct(F.array_compact(F.transform(
            missing, lambda c: c["parameter_id"])))).alias("missing"))


def manual_units(mapping: DataFrame) -> DataFrame:
    """Per stripped id flagged ``AM``: the unit of its first mapping row."""
    am = split_by_flag(mapping).manual.select(
        strip("parameter_id").alias("am_id"), "map_row", "unit_id")
    return first_per_key(am, ["am_id"], "map_row").select("am_id", "unit_id")


def manual_assessment_rows(assessments: DataFrame, mapping: DataFrame, year: int) -> DataFrame:
    """Manual class labels as delivery rows dated 31 December of ``year``."""
    units = bounded_broadcast(manual_units(mapping))
    keyed = assessments.withColumn("_pid", strip("parameter_id"))
    rows = keyed.where(F.col("class_label").isNotNull()).join(
        units, keyed["_pid"] == units["am_id"], "inner")
    return rows.select(
        F.coalesce(strip("station_id"), F.lit("")).alias("station"),
        F.lit(f"31/12/{year:04d}").alias("sample_date"),
        F.lit("").alias("fraction"),
        F.col("_pid").alias("parameter_id"),
        F.lit("").alias("lq"),
        F.col("class_label").alias("result"),
        F.coalesce("unit_id", F.lit("")).alias("unit_id"))


def skipped_assessments(assessments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Assessments left out: unknown parameter (wins) or missing label."""
    ids = bounded_broadcast(manual_units(mapping).select("am_id"))
    keyed = assessments.withColumn("_pid", strip("parameter_id"))
    joined = keyed.join(ids, keyed["_pid"] == ids["am_id"], "left")
    reason = (F.when(F.col("am_id").isNull(), F.lit("unknown_parameter"))
              .when(F.col("class_label").isNull(), F.lit("no_label")))
    return joined.select("assessment_row", "station_id", "parameter_id",
                         reason.alias("reason")).where(F.col("reason").isNotNull())
