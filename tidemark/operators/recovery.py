"""Recover a mapping from its results: which source codes a finished delivery was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import render_date
from tidemark.functions.numbers import format4, nan_to_null
from tidemark.functions.text import output_text, strip
from tidemark.operators.mapping import SOURCE_KEY, attach_stations

TARGET = ("fraction", "parameter_id", "unit_id")
FACTORS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
SAMPLE = ("station", "sample_date", "result")


def delivered_results(delivery: DataFrame) -> DataFrame:
    """Each delivered number other than 0 at a station and date, with its repeats ``n``."""
    number = F.col("result").try_cast("double")
    return (delivery.where((F.col("station") != "") & (F.col("sample_date") != "") & (number != 0))
            .groupBy(*SAMPLE, *TARGET).agg(F.count("*").alias("n")))


def explaining_sources(results: DataFrame, measurements: DataFrame, station_map: DataFrame,
                       factors=FACTORS, least_share: float = 0.5) -> DataFrame:
    """Source codes and factors that explain ``least_share`` or more of a target's results.

    A source explains a result if one of its values at that station and date, times the
    factor, reads the same.  Values are written out with every factor and meet the results on
    station, date and text, so only equal numbers are paired and no station or source is
    compared with all others.

    Values are dealt out by station and date before they are multiplied.  With
    ``session.joined_in_place`` they stay there, so no shuffle grows with the factors.
    """
    sources = (attach_stations(measurements, station_map)
               .select(output_text("station").alias("station"),
                       render_date("eventdatum").alias("sample_date"),
                       nan_to_null("event_waarde").alias("value"),
                       *[strip(c).alias(c) for c in SOURCE_KEY])
               .where("value <> 0 AND station <> ''")
               .repartition("station", "sample_date").distinct()
               .withColumn("factor", F.explode(F.array(*map(F.lit, factors))))
               .withColumn("result", format4(F.col("value") * F.col("factor")))
               .drop("value"))
    totals = results.groupBy(*TARGET).agg(F.sum("n").alias("n_results"))
    # Several values of a source may read the same; they explain a result once.
    explained = sources.join(results.hint("shuffle_hash"), list(SAMPLE)).distinct()
    return (explained.groupBy(*TARGET, *SOURCE_KEY, "factor")
            .agg(F.sum("n").alias("n_explained")).join(totals, list(TARGET))
            .where(F.col("n_explained") >= F.col("n_results") * least_share)
            .select(*TARGET, *SOURCE_KEY, "factor", "n_results", "n_explained"))


def unexplained_targets(results: DataFrame, mapping: DataFrame) -> DataFrame:
    """Delivered targets that no source in ``mapping`` explains, with their results."""
    return (results.groupBy(*TARGET).agg(F.sum("n").alias("n_results"))
            .join(mapping, list(TARGET), "left_anti"))
