"""Audit queries of the yearly job.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, delivery, harmonize, mapping, quality
from tidemark.operators.coverage import not_measured_summary
from tidemark.plans.yearly import DEFAULT_YEAR, accepted, harmonized, mapped
from tidemark.sources.tables import Tables


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct combinations, stations and fractions of the resolved rows."""
    return audit.summarize(harmonized(Tables(spark, base_dir)))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in and out of each stage of the yearly job.

    One pass counts every stage up to the filters: a row counts as often as its
    location and qualifier have mapping rows.  Case resolution takes another pass.
    """
    t = Tables(spark, base_dir)
    repeats = F.count(F.lit(1))
    stations = t.station_map.groupBy("locatie_code").agg(repeats.alias("station_id"))
    fractions = t.fraction_map.groupBy("hoedanigheid_code").agg(repeats.alias("fraction"))
    rows = mapping.attach_fractions(mapping.attach_stations(
        mapping.lookup_parameters(t.measurements, t.parameter_map, "left"), stations), fractions)
    found = F.col("parameter_id").isNotNull().cast("bigint")
    stationed = found * F.coalesce("station", F.lit(1))
    fractioned = stationed * F.coalesce("fraction", F.lit(1))
    by_method = F.when(quality.other_method(), fractioned)
    accepted_rows = F.when(quality.accepted_quality(), by_method)
    stages = {"load": F.lit(1), "parameter_lookup": found, "station_lookup": stationed,
              "fraction_lookup": fractioned, "method_filter": by_method,
              "quality_filter": accepted_rows}
    counted = rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in stages.items()])
    resolved = harmonized(t).agg(F.count(F.lit(1)).alias("rows_out"))
    return audit.stage_changes(
        counted.select(F.posexplode(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows_out")) for s in stages]))
            .alias("seq", "s"))
        .select("s.stage", (F.col("seq") + 1).alias("seq"), "s.rows_out")
        .union(resolved.select(F.lit("case_resolution"), F.lit(len(stages) + 1), "rows_out")))


def unused_mapping_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping keys no measurement uses."""
    t = Tables(spark, base_dir)
    return audit.unused_mapping_keys(t.measurements, t.parameter_map)


def repeated_mapping_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping keys with several rows."""
    return audit.repeated_mapping_keys(Tables(spark, base_dir).parameter_map)


def codes_lost_by_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameter ids the method and quality filter removes entirely."""
    return audit.codes_lost_by_filter(mapped(Tables(spark, base_dir)))


def same_day_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated station, quantity, parameter, fraction, date, code and unit keys."""
    return audit.same_day_duplicates(accepted(Tables(spark, base_dir)))


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, dates and date range per measurement series."""
    return audit.series_profile(accepted(Tables(spark, base_dir)))


def series_same_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series without quantity, days with several rows."""
    return audit.series_same_day_profile(accepted(Tables(spark, base_dir)))


def quality_rollup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series counts by station, code and fraction with subtotals."""
    return audit.quality_rollup(audit.series_same_day_profile(accepted(Tables(spark, base_dir))))


def top_parameters_per_station(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parameters with most resolved rows per station."""
    top = audit.top_per_group(harmonized(Tables(spark, base_dir)), "station", "parameter_id", k)
    return top.select("station", "parameter_id", "n_rows", F.col("rank").cast("int"))


def parameter_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per mapped parameter id, unmapped included."""
    t = Tables(spark, base_dir)
    return audit.parameter_row_counts(t.measurements, t.parameter_map)


def lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without parameter, station or fraction."""
    t = Tables(spark, base_dir)
    return audit.lookup_misses(t.measurements, t.parameter_map, t.station_map, t.fraction_map)


def unknown_quality_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality codes absent from the official code list."""
    t = Tables(spark, base_dir)
    m = t.measurements.select(F.col("event_aquocode").alias("quality"))
    return audit.unknown_codes(m, "quality", t.code_lists)


def mapped_unmapped_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed code combinations split into mapped and unmapped."""
    t = Tables(spark, base_dir)
    return audit.mapped_unmapped(t.measurements, t.parameter_map)


def mapping_coverage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped and unmapped combinations per location."""
    t = Tables(spark, base_dir)
    return audit.coverage_per_location(audit.mapped_unmapped(t.measurements, t.parameter_map))


def not_measured_mapping_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-measured mapping rows per parameter and unit."""
    return not_measured_summary(Tables(spark, base_dir).parameter_map)


def distinct_source_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalized source key combinations with their rows."""
    return mapping.source_combinations(Tables(spark, base_dir).measurements)


def lookup_by_parameter_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup on the parameter code alone, which may fan out."""
    t = Tables(spark, base_dir)
    return mapping.lookup_by_parameter_code(t.measurements, t.parameter_map).select(
        "row_seq", "map_row", "parameter_id")


def quantity_fallback_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """4-part lookup with the quantity-code fallback."""
    t = Tables(spark, base_dir)
    return mapping.quantity_fallback(t.measurements, t.parameter_map).select(
        "row_seq", "primary_id", "fallback_id", "parameter_id")


def drop_unmapped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows still carrying a parameter after the lookup that keeps misses."""
    t = Tables(spark, base_dir)
    looked = mapping.quantity_fallback(t.measurements, t.parameter_map)
    return looked.where(F.col("parameter_id").isNotNull()).select("row_seq", "parameter_id")


def result_text_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value text parsed and compared with the numeric value."""
    from tidemark.functions.numbers import parse_result_text
    m = Tables(spark, base_dir).measurements
    parsed = parse_result_text("event_waarde_tekst")
    v = F.col("event_waarde")
    close = F.abs(parsed - v) <= F.lit(0.005) * F.greatest(F.abs(parsed), F.abs(v))
    agrees = (F.when(parsed.isNull() & v.isNull(), F.lit(True))
              .when(parsed.isNotNull() & v.isNotNull(), close).otherwise(F.lit(False)))
    return m.select("row_seq", parsed.alias("parsed"), agrees.alias("agrees"))


def censored_result_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of resolved results below the limit of quantification, per station and parameter.

    A result counts as censored when its limit symbol is ``<``; rows that are
    delivered as not valid or without a value are left out of both counts.
    """
    t = Tables(spark, base_dir)
    rows = delivery.with_valid(harmonized(t), mapping.forced_not_valid_ids(
        t.parameter_map)).where("valid")
    g = rows.groupBy("station", "parameter_id").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(F.col("lq") == "<").alias("n_censored"))
    return g.withColumn("share_censored", F.col("n_censored") / F.col("n_results"))


def extract_year_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract file and sample year, the rows it holds; late years flagged."""
    return audit.extract_year_spread(Tables(spark, base_dir).measurements)


def station_month_gaps(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per station and measured series, the months of the year without a result.

    The sampling-frequency check before delivery: resolved measurements of
    the reporting year (by sample date), per station, parameter, fraction
    and unit, with the months that have no valid result.
    """
    t = Tables(spark, base_dir)
    rows = harmonize.harmonize(quality.year_filter(t.measurements, year, "eventdatum"),
                               t.parameter_map, t.station_map, t.fraction_map)
    return audit.month_gaps(delivery.with_valid(
        rows, mapping.forced_not_valid_ids(t.parameter_map)))
