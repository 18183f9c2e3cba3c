"""The yearly harmonization job and its intermediate tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds
the input tables (see ``tidemark.sources.tables``), and returns a lazy
DataFrame.  Functions that must write (the delivery export and the whole
yearly job) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import compounds, coverage, delivery, feeds, harmonize, mapping, quality
from tidemark.session import materialize, shared_dir, temporary_tables
from tidemark.sources import sinks
from tidemark.sources.tables import Tables, read_extracts

DEFAULT_YEAR = 2024


# --- building blocks on a Tables object --------------------------------------------

def harmonized(t: Tables, keep=()) -> DataFrame:
    return harmonize.harmonize(t.measurements, t.parameter_map, t.station_map, t.fraction_map,
                               keep=keep)


def mapped(t: Tables) -> DataFrame:
    return harmonize.mapped_rows(t.measurements, t.parameter_map, t.station_map, t.fraction_map)


def accepted(t: Tables) -> DataFrame:
    return harmonize.accepted_rows(mapped(t))


def after_compounds(t: Tables, rules=compounds.DEFAULT_RULES, rows: DataFrame | None = None):
    """Resolved rows with compound rows; the resolved rows are written once
    because both the compound aggregate and the source removal read them."""
    rows = harmonized(t) if rows is None else rows
    return compounds.apply_compounds(materialize(rows), compounds.rules_frame(t.spark, rules))


def measured_delivery(t: Tables, rows: DataFrame | None = None, extra_nv_ids=()) -> DataFrame:
    rows = after_compounds(t) if rows is None else rows
    nv_ids = mapping.forced_not_valid_ids(t.parameter_map, extra_nv_ids)
    return delivery.render_measured(rows, nv_ids)


def lab_delivery(t: Tables, year: int = DEFAULT_YEAR) -> DataFrame:
    return feeds.lab_rows(t.lab_results, t.lab_stations, [year])


def _of_years(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Measurements of ``years`` by sample date, whichever extract file holds them."""
    first, last = min(years), max(years)
    kept = rows.where(F.col("eventdatum").between(F.make_date(F.lit(first), F.lit(1), F.lit(1)),
                                                  F.make_date(F.lit(last), F.lit(12), F.lit(31))))
    return kept if len(set(years)) == last - first + 1 else kept.where(
        F.year("eventdatum").isin(*years))


def reported_blocks(t: Tables, years: Sequence[int], measured: DataFrame | None = None,
                    extra_nv_ids=(), assessed_year: int | None = None) -> list[DataFrame]:
    """The three blocks of reported rows, each with its ``reporting_year``.

    1 measured and derived rows, 2 lab feed, 3 manual assessments, which belong to
    ``assessed_year``, by default the last one.  ``measured`` are the rows after compounds;
    without it the measurements of ``years`` are harmonized.
    """
    if measured is None:
        rows = harmonize.harmonize(_of_years(t.measurements, years), t.parameter_map,
                                   t.station_map, t.fraction_map)
        measured = after_compounds(t, rows=rows)
    assessed_year = assessed_year or max(years)
    blocks = [materialize(measured_delivery(t, measured, extra_nv_ids)),
              feeds.lab_rows(t.lab_results, t.lab_stations, years),
              coverage.manual_assessment_rows(t.assessments, t.parameter_map, assessed_year)
              .where(F.lit(assessed_year in years))]
    year = F.substring("sample_date", 7, 4).cast("int").alias(coverage.YEAR)
    return [b.select(year, "*") for b in blocks]


def blocks_by_year(t: Tables, years: Sequence[int], measured: DataFrame | None = None,
                   extra_nv_ids=(), assessed_year: int | None = None) -> DataFrame:
    """The five delivery blocks of each year, tagged ``reporting_year`` and ``block``.

    Text without nulls.  After the reported rows (see ``reported_blocks``) come 4 ``NM`` for
    parameters flagged not measured at every station of the year, and 5 ``NM`` for
    combinations that one of these stations lacks and another reports in that year.
    """
    reported = reported_blocks(t, years, measured, extra_nv_ids, assessed_year)
    rows = reduce(DataFrame.unionByName, reported)
    blocks = delivery.append_blocks([
        *reported, coverage.not_measured_global(rows, t.parameter_map, years=years),
        coverage.not_measured_local(rows)])
    return delivery.standardize(blocks).select(coverage.YEAR, *delivery.DELIVERY_COLUMNS, "block")


def delivery_blocks(t: Tables, year: int = DEFAULT_YEAR, measured: DataFrame | None = None,
                    extra_nv_ids=()) -> DataFrame:
    """The five delivery blocks of one year; see ``blocks_by_year``."""
    return blocks_by_year(t, [year], measured, extra_nv_ids).drop(coverage.YEAR)


def all_years_blocks(t: Tables, assessed_year: int = DEFAULT_YEAR) -> DataFrame:
    """The five delivery blocks of every year that has measurements."""
    years = sorted(r[0] for r in t.measurements.select(F.year("eventdatum").alias("year"))
                   .where("year IS NOT NULL").distinct().collect())
    return blocks_by_year(t, years, assessed_year=assessed_year)


# --- queries -----------------------------------------------------------------------

def harmonized_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One best row per case, mapped, filtered and converted: the typed core."""
    return harmonized(Tables(spark, base_dir))


def accepted_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw measurements passing the method and quality filter."""
    m = Tables(spark, base_dir).measurements
    return quality.accept(m).select("row_seq", "event_aquocode", "waardebewerkings_methode_code")


def height_filtered_measurements(spark: SparkSession, base_dir: str,
                                 height: int = quality.DEFAULT_HEIGHT) -> DataFrame:
    """Accepted measurements at one sampling height."""
    m = Tables(spark, base_dir).measurements
    return quality.height_filter(quality.accept(m), height).select(
        "row_seq", "bemonsteringshoogte_code")


def parameter_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements with parameter id, target unit and factor; misses dropped."""
    t = Tables(spark, base_dir)
    return mapping.lookup_parameters(t.measurements, t.parameter_map, "inner").select(
        "row_seq", "parameter_id", "unit_id", "conversion")


def first_row_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first parameter mapping row of each stripped 4-part key."""
    from tidemark.functions.text import strip
    pm = Tables(spark, base_dir).parameter_map
    return mapping.first_per_key(pm, [strip(k) for k in mapping.SOURCE_KEY], "map_row")


def forced_not_valid_ids(spark: SparkSession, base_dir: str, extra_ids=()) -> DataFrame:
    """Parameter ids always delivered as not valid."""
    return mapping.forced_not_valid_ids(Tables(spark, base_dir).parameter_map, extra_ids)


def mapping_flag_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mapping row with its role by flag."""
    return mapping.flag_roles(Tables(spark, base_dir).parameter_map)


def case_resolution_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mapped, non-computed row labelled kept, tie, superseded or invalid."""
    rows = quality.method_filter(mapped(Tables(spark, base_dir)), "method")
    return quality.case_labels(rows).select(
        "row_seq", "station", "fraction", "parameter_id", "quality", "label", "best_quality")


def case_resolution_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per resolved case, the worse codes that existed and their row counts."""
    return quality.case_notes(accepted(Tables(spark, base_dir)))


def compound_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound rows of complete station-day groups."""
    t = Tables(spark, base_dir)
    groups = compounds.compound_groups(harmonized(t), compounds.rules_frame(spark))
    return compounds.compound_rows(groups).select(
        "parameter_id", "station", "sample_date", "result",
        F.col("raw_value").alias("raw_sum"), "quality", "lq", "fraction", "unit_id",
        "source_unit", "n_sources")


def compound_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source values behind each compound row."""
    t = Tables(spark, base_dir)
    codes = ("grootheid_code", "hoedanigheid_code")
    rows = harmonize.accepted_rows(harmonize.mapped_rows(
        t.measurements, t.parameter_map, t.station_map, t.fraction_map, codes))
    resolved = quality.resolve_cases(rows.select(*harmonize.HARMONIZED_COLUMNS, *codes))
    return compounds.provenance(resolved, compounds.rules_frame(spark))


def incomplete_compound_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days where a compound rule found some, not all, sources."""
    t = Tables(spark, base_dir)
    return compounds.incomplete_groups(
        compounds.compound_groups(harmonized(t), compounds.rules_frame(spark)))


def compound_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete compound groups whose sources disagree or repeat."""
    t = Tables(spark, base_dir)
    return compounds.conflicts(
        compounds.compound_groups(harmonized(t), compounds.rules_frame(spark)))


def measured_after_compounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved rows plus compound rows, consumed sources removed."""
    return after_compounds(Tables(spark, base_dir)).select(
        "station", "sample_date", "fraction", "parameter_id", "unit_id", "quality", "lq",
        "result", "derived")


def leaked_sentinel_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results delivered as numbers although they stem from the missing-value code -999."""
    t = Tables(spark, base_dir)
    return delivery.leaked_sentinels(after_compounds(t), mapping.forced_not_valid_ids(t.parameter_map))


def lenient_compound_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient compound sums: every group with a source, incomplete ones too."""
    t = Tables(spark, base_dir)
    return compounds.lenient_sums(harmonized(t), compounds.rules_frame(spark)).select(
        "parameter_id", "station", "sample_date", "fraction", "unit_id", "source_unit",
        "conversion", "result", "n_sources", "quality_list", "lq")


def compound_rule_layers(spark: SparkSession, base_dir: str, rules=None) -> DataFrame:
    """Compound rules applied in dependency order.

    ``rules`` is a rule table (see ``compounds.RULE_SCHEMA``); by default the
    standard rules.  A rule may read another rule's target.
    """
    t = Tables(spark, base_dir)
    rules = compounds.rules_frame(spark) if rules is None else rules
    return compounds.apply_rule_layers(harmonized(t), rules).select(
        "station", "sample_date", "fraction", "parameter_id", "unit_id", "quality", "lq",
        "result", "derived")


def measured_delivery_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured and derived rows in the seven delivery text columns."""
    return measured_delivery(Tables(spark, base_dir))


def result_formatting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-decimal result text of each harmonized row."""
    rows = harmonized(Tables(spark, base_dir))
    return rows.select("row_seq", delivery.result_text("result", "quality").alias("text"))


def sorted_measured_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows after compounds with their 1-based delivery rank."""
    rows = after_compounds(Tables(spark, base_dir)).select(
        "station", "sample_date", "parameter_id", "fraction", "result", "quality")
    order = delivery.measured_sort_keys() + [F.col("result").asc_nulls_last(),
                                             F.col("quality").asc_nulls_last()]
    return delivery.global_rank(rows, order)


def not_measured_global_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``NM`` for every not-measured parameter at every measured station."""
    t = Tables(spark, base_dir)
    return coverage.not_measured_global(measured_delivery(t), t.parameter_map)


def not_measured_local_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``NM`` for every expected combination a station did not report."""
    return coverage.not_measured_local(materialize(measured_delivery(Tables(spark, base_dir))))


def not_measured_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain ``NM`` list without stations expanded."""
    return coverage.not_measured_table(Tables(spark, base_dir).parameter_map)


def station_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, expected, present and missing target combinations."""
    return coverage.station_coverage(materialize(measured_delivery(Tables(spark, base_dir))))


def manual_assessment_rows(spark: SparkSession, base_dir: str,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """Manual class labels as delivery rows."""
    t = Tables(spark, base_dir)
    return coverage.manual_assessment_rows(t.assessments, t.parameter_map, year)


def skipped_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual assessments left out, with the reason."""
    t = Tables(spark, base_dir)
    return coverage.skipped_assessments(t.assessments, t.parameter_map)


def lab_feed_rows(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lab results of one year as delivery rows."""
    return lab_delivery(Tables(spark, base_dir), year)


def lab_date_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned lab dates parsed, with the format that read them."""
    return feeds.lab_dates(Tables(spark, base_dir).lab_results)


def lab_station_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab station codes without a lookup row."""
    t = Tables(spark, base_dir)
    return feeds.lab_station_misses(t.lab_results, t.lab_stations)


def combined_measured_and_lab(spark: SparkSession, base_dir: str,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Measured delivery rows and lab rows appended by name, with their source."""
    t = Tables(spark, base_dir)
    measured = measured_delivery(t).withColumn("source", F.lit("measured"))
    lab = lab_delivery(t, year).withColumn("source", F.lit("lab"))
    return measured.unionByName(lab, allowMissingColumns=True)


def final_delivery(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                   out_base: str | None = None, write: bool = True) -> DataFrame:
    """The delivery of one year in five blocks, text without nulls.

    With ``write`` the delivery is also published as ``;``-separated UTF-8
    text with a byte-order mark and the Dutch headers, ordered by block and
    then station, real date and parameter, under
    ``<out_base>/year=<year>/run=<id>``.  The returned rows (with ``block``)
    are the ones written.
    """
    blocks = delivery_blocks(Tables(spark, base_dir), year)
    if not write:
        return blocks
    blocks = materialize(blocks)
    out_base = out_base or f"{shared_dir(spark)}/tidemark/final_delivery"
    sinks.write_delivery(blocks, f"{out_base}/year={year}")
    return blocks


def delivery_backfill(spark: SparkSession, base_dir: str, assessed_year: int = DEFAULT_YEAR,
                      out_base: str | None = None) -> DataFrame:
    """Every year's delivery again, as after a correction of the mapping, in one job.

    The reporting year is a key of every step, so the measurements are read and harmonized
    once for all years.  Each year is published under ``<out_base>/year=<year>/run=<id>``.
    """
    blocks = materialize(all_years_blocks(Tables(spark, base_dir), assessed_year))
    sinks.write_deliveries(blocks, out_base or f"{shared_dir(spark)}/tidemark/backfill")
    return blocks


def silent_station_rows(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """``NM`` rows for registered stations that delivered nothing in the year."""
    t = Tables(spark, base_dir)
    reported = delivery.standardize(reduce(DataFrame.unionByName, reported_blocks(t, [year])))
    return coverage.silent_station_rows(reported.drop(coverage.YEAR), t.station_map, t.parameter_map)


def french_header_delivery(spark: SparkSession, base_dir: str,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """The final delivery under the French header profile."""
    blocks = delivery_blocks(Tables(spark, base_dir), year)
    return delivery.with_headers(blocks, delivery.FRENCH_HEADERS, delivery.FRENCH_ORDER)


def delivery_export(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                    out_base: str | None = None) -> DataFrame:
    """Write the final delivery as text and return it read back.

    Written to ``<out_base>/year=<year>/run=<id>`` (default under the shared
    folder); a rerun publishes a newer run that replaces this one for
    readers.
    """
    out_base = out_base or f"{shared_dir(spark)}/tidemark/delivery"
    with temporary_tables(spark):
        blocks = materialize(delivery_blocks(Tables(spark, base_dir), year))
        path = sinks.write_delivery(blocks, f"{out_base}/year={year}")
        back = sinks.read_delivery(spark, path)
        sinks.assert_same_rows(blocks.drop("block"), back)
    return back


def reporting_year_scan(spark: SparkSession, base_dir: str,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """Observations of one year by sample date, from every extract file."""
    scan = read_extracts(spark, f"{base_dir.rstrip('/')}/measurements.parquet")
    rows = quality.year_filter(scan, year, "eventdatum")
    extract_year = F.regexp_extract("extract_name", r"([0-9]{4})", 1).try_cast("int")
    return rows.select(
        "row_seq", "extract_name", extract_year.alias("extract_year"),
        (extract_year > F.year("eventdatum")).alias("late"), "eventdatum")


def annual_blocks(t: Tables, year: int = DEFAULT_YEAR,
                  measurements: DataFrame | None = None, **watch) -> DataFrame:
    """The delivery blocks of one year from ``measurements``, by default all of them."""
    rows = t.measurements if measurements is None else measurements
    resolved = harmonize.harmonize(_of_years(rows, [year]), t.parameter_map, t.station_map,
                                   t.fraction_map, **watch)
    return blocks_from_resolved(t, year, resolved)


def blocks_from_resolved(t: Tables, year: int, resolved: DataFrame) -> DataFrame:
    """The delivery blocks of one year from measurements already resolved to cases.

    ``resolved`` has the harmonized columns and holds the reporting year
    only; compounds, the lab feed, manual assessments and ``NM`` rows are
    added here.
    """
    return delivery_blocks(t, year, measured=after_compounds(t, rows=resolved))


def annual_harmonization(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                         out_base: str | None = None, **watch) -> DataFrame:
    """The whole yearly job: one reporting year's delivery, written as a file set.

    Measurements are scanned for the reporting year by sample date (late
    rows in the next year's extract included), harmonized, extended with
    compounds, the lab feed, manual assessments and ``NM`` rows, and written
    in delivery order.  Returns the written rows, read back.  With ``watch`` the rows of
    each stage are counted on the way (see ``audit.RowCounts``).
    """
    out_base = out_base or f"{shared_dir(spark)}/tidemark/annual"
    with temporary_tables(spark):
        blocks = materialize(annual_blocks(Tables(spark, base_dir), year, **watch))
        path = sinks.write_delivery(blocks, f"{out_base}/year={year}")
    return sinks.read_delivery(spark, path)


def extract_arrival(name="extract_name") -> F.Column:
    """Arrival order of an extract file from its name ``<prefix>_<year>_<sequence>``.

    Year and sequence are compared as numbers (so sequence 10 follows 9),
    then the whole name breaks ties and orders names without the pattern.
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.struct(
        F.regexp_extract(name, r"([0-9]{4})", 1).try_cast("int").alias("year"),
        F.regexp_extract(name, r"_([0-9]+)$", 1).try_cast("int").alias("sequence"),
        name.alias("name"))


def delivery_diff(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """What the newest extract file changes in the year's delivery.

    The year's delivery as published before the newest extract arrived
    (every extract file but the newest) is compared with the delivery
    rebuilt from all of them: late rows, corrections and better-quality
    duplicates in the new file show as added, removed or changed rows (see
    ``delivery.diff``).  The newest extract is found by a scalar subquery,
    not on the driver.
    """
    t = Tables(spark, base_dir)
    m = t.measurements
    newest = m.select(F.max(extract_arrival())).scalar()
    before = m.where(extract_arrival() < newest)
    return delivery.diff(annual_blocks(t, year, before), annual_blocks(t, year, m))


def delivery_summary(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per delivery block: rows, stations, parameters, and rows that are NV, NM or blank.

    The checks a person runs before sending the delivery.  The rows are
    first reduced per (block, station, parameter) with their counts, a table
    bounded by stations and parameters, and the distinct counts are taken
    over that.
    """
    blocks = delivery_blocks(Tables(spark, base_dir), year)
    result = F.col("result")
    reduced = blocks.groupBy("block", "station", "parameter_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(result == delivery.NOT_VALID).alias("_nv"),
        F.count_if(result == delivery.NOT_MEASURED).alias("_nm"),
        F.count_if(result == "").alias("_blank"))
    return reduced.groupBy("block").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct(F.when(F.col("station") != "", F.col("station"))).alias("n_stations"),
        F.count_distinct(F.when(F.col("parameter_id") != "", F.col("parameter_id")))
        .alias("n_parameters"),
        F.sum("_nv").cast("bigint").alias("n_not_valid"),
        F.sum("_nm").cast("bigint").alias("n_not_measured"),
        F.sum("_blank").cast("bigint").alias("n_blank_result"))
