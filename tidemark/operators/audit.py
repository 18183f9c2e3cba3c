"""Audits of mapping coverage, duplicates and row loss.

Every audit returns a DataFrame instead of printing.  Fact-sized inputs are
always aggregated (with map-side combining) before they meet a mapping
table, so an audit costs about one scan and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import natural_order
from tidemark.functions.text import strip
from tidemark.operators import mapping, quality
from tidemark.operators.joins import bounded_broadcast, null_safe_on

QUALITY_LIST = "kwaliteitscode"
UNIT_LIST = "eenheid"


def summarize(rows: DataFrame, station="station", fraction="fraction",
              combination=("parameter_id", "fraction", "unit_id")) -> DataFrame:
    """Rows, distinct combinations (nulls count), stations and fractions.

    Two levels of aggregation instead of several distinct counts over the
    rows: the rows are first reduced to their distinct (station, fraction,
    combination) keys with a row count, a table bounded by the code
    universe, and the distinct counts are taken over that.
    """
    present = [c for c in combination if c in rows.columns]
    keys = list(dict.fromkeys(present + [c for c in (station, fraction) if c in rows.columns]))
    reduced = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").cast("bigint").alias("n_rows"),
            F.count_distinct(F.struct(*present)).alias("n_combinations")]
    if station in rows.columns:
        aggs.append(F.count_distinct(station).alias("n_stations"))
    if fraction in rows.columns:
        aggs.append(F.count_distinct(fraction).alias("n_fractions"))
    out = reduced.agg(*aggs)
    return out.select("n_rows", *[c for c in out.columns if c != "n_rows"])


def stage_changes(out: DataFrame) -> DataFrame:
    """Rows in and out of each stage, with the change and share.

    ``out`` has ``stage``, ``seq`` (pipeline order) and ``rows_out``, one row per stage.
    """
    # The stage table has one row per stage; ordering it needs no partitioning.
    by_seq = Window.orderBy("seq")
    rows_in = F.coalesce(F.lag("rows_out").over(by_seq), F.lit(0)).cast("bigint")
    change = F.col("rows_out") - F.col("rows_in")
    return (out.withColumn("rows_in", rows_in)
            .select("stage", "seq", "rows_in", "rows_out", change.alias("change"),
                    F.when(F.col("rows_in") != 0, F.lit(100.0) * change / F.col("rows_in"))
                    .alias("pct_change")))


class RowCounts:
    """Counts the rows of a job's stages while the job runs, without reading anything again.

    Pass it as ``watch``.  The counts are there once the job has written its result.
    """

    def __init__(self):
        self._stages: dict[str, Observation] = {}

    def __call__(self, stage: str, rows: DataFrame) -> DataFrame:
        self._stages[stage] = Observation()
        return rows.observe(self._stages[stage], F.count(F.lit(1)).alias("n"))

    def changes(self, spark: SparkSession) -> DataFrame:
        """The counts as ``stage_changes`` gives them."""
        rows = [(stage, i, seen.get["n"]) for i, (stage, seen) in enumerate(self._stages.items(), 1)]
        return stage_changes(spark.createDataFrame(rows, "stage string, seq int, rows_out bigint"))


def _trimmed_keys(df: DataFrame) -> DataFrame:
    return df.select(*[strip(k).alias(k) for k in mapping.SOURCE_KEY])


def unused_mapping_keys(measurements: DataFrame, parameter_map: DataFrame) -> DataFrame:
    """Stripped keys of joinable mapping rows that no measurement uses."""
    firsts = mapping.trimmed_key_mapping(mapping.split_by_flag(parameter_map).measured)
    seen = _trimmed_keys(measurements).distinct()
    cond = null_safe_on(firsts, seen, [(f"k_{k}", k) for k in mapping.SOURCE_KEY])
    unused = firsts.join(seen, cond, "left_anti")
    return unused.select(*[F.col(f"k_{k}").alias(k) for k in mapping.SOURCE_KEY],
                         "parameter_id")


def repeated_mapping_keys(parameter_map: DataFrame) -> DataFrame:
    """Stripped mapping keys with several rows, their targets and the winner."""
    keyed = parameter_map.select(*[strip(k).alias(k) for k in mapping.SOURCE_KEY],
                                 "map_row", "parameter_id")
    g = keyed.groupBy(*mapping.SOURCE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("parameter_id")).alias("targets"),
        F.min_by("parameter_id", "map_row").alias("first_target"))
    return g.where(F.col("n_rows") > 1).select(
        *mapping.SOURCE_KEY, "n_rows", "targets", F.size("targets").alias("n_targets"),
        "first_target",
        ((F.size("targets") > 1) | F.col("first_target").isNull()).alias("conflict"))


def codes_lost_by_filter(mapped_rows: DataFrame) -> DataFrame:
    """Parameter ids the method and quality filter removes entirely.

    One pass: per id, rows before, their distinct codes and how many rows
    pass; ids with none passing are listed.
    """
    passes = (~F.col("method").eqNullSafe(F.lit(quality.EXCLUDED_METHOD))
              & F.col("quality").isin(*quality.ACCEPTED_CODES))
    g = mapped_rows.groupBy("parameter_id").agg(
        F.count(F.lit(1)).alias("n_rows_before"),
        F.array_sort(F.collect_set("quality")).alias("codes"),
        F.count_if(F.coalesce(passes, F.lit(False))).alias("_n_after"))
    return g.where(F.col("_n_after") == 0).select("parameter_id", "n_rows_before", "codes")


def same_day_duplicates(rows: DataFrame) -> DataFrame:
    """Station, quantity, parameter, fraction, date, code and unit keys repeated."""
    keys = ["station", "quantity", "parameter_id", "fraction", "sample_date", "quality",
            "source_unit"]
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return g.select("station", F.col("quantity").alias("grootheid_code"), "parameter_id",
                    "fraction", F.col("sample_date").alias("eventdatum"), "quality",
                    F.col("source_unit").alias("eenheid_code"), "n_rows")


def series_profile(rows: DataFrame) -> DataFrame:
    """Per series at a station: rows, distinct dates, first and last date."""
    keys = ["station", "quantity", "parameter_id", "fraction", "quality", "source_unit"]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample_date").alias("n_dates"),
        F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))
    return g.select("station", F.col("quantity").alias("grootheid_code"), "parameter_id",
                    "fraction", "quality", F.col("source_unit").alias("eenheid_code"),
                    "n_rows", "n_dates", "first_date", "last_date")


SERIES_KEY = ("station", "parameter_id", "fraction", "quality", "source_unit")


def series_same_day_profile(rows: DataFrame) -> DataFrame:
    """Per series without quantity: rows, dates, days with several rows.

    Aggregates per day first, then per series, so no series is collected.
    """
    per_day = rows.groupBy(*SERIES_KEY, "sample_date").agg(F.count(F.lit(1)).alias("_n"))
    dated = F.col("sample_date").isNotNull()
    g = per_day.groupBy(*SERIES_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count_if(dated).alias("n_dates"),
        F.count_if(dated & (F.col("_n") > 1)).alias("same_day_days"),
        F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))
    return g.select("station", "parameter_id", "fraction", "quality",
                    F.col("source_unit").alias("eenheid_code"), "n_rows", "n_dates",
                    "same_day_days", (F.col("same_day_days") > 0).alias("has_same_day"),
                    "first_date", "last_date")


def quality_rollup(series: DataFrame) -> DataFrame:
    """Series, parameters and same-day series by station, code and fraction.

    A rollup with subtotals per (station, code), per station and overall;
    ``level`` counts the key columns rolled up.
    """
    g = series.rollup("station", "quality", "fraction").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_series"),
        F.count_distinct("parameter_id").alias("n_parameters"),
        F.count_if("has_same_day").alias("n_same_day"))
    return g.select("station", "quality", "fraction", "level", "n_series", "n_parameters",
                    "n_same_day")


def top_per_group(rows: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` items with most rows per group; ties by natural id order.

    Rows are counted per (group, item) first; the ranking window then runs
    over one row per item, never over the facts.
    """
    counts = rows.groupBy(group, item).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(group).orderBy(F.col("n_rows").desc(), *natural_order(item))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def parameter_row_counts(measurements: DataFrame, parameter_map: DataFrame) -> DataFrame:
    """Rows per parameter id after a lookup that keeps misses."""
    looked = mapping.lookup_parameters(measurements, parameter_map, "left")
    return looked.groupBy("parameter_id").agg(F.count(F.lit(1)).alias("n_rows"))


def lookup_misses(measurements: DataFrame, parameter_map: DataFrame, station_map: DataFrame,
                  fraction_map: DataFrame) -> DataFrame:
    """Rows without parameter, and among the rest without station or fraction.

    One pass over the facts: the lookups are existence tests against
    distinct (broadcast) codes, so multiplying mapping rows count once.
    """
    looked = mapping.lookup_parameters(measurements, parameter_map, "left")
    codes = bounded_broadcast(station_map.select(F.col("locatie_code").alias("_st")).distinct())
    fr = bounded_broadcast(fraction_map.groupBy(F.col("hoedanigheid_code").alias("_fr")).agg(
        F.bool_or(F.col("fraction").isNotNull()).alias("_has_fraction")))
    j = looked.join(codes, looked["locatie_code"].eqNullSafe(codes["_st"]), "left")
    j = j.withColumn("_q", strip("hoedanigheid_code"))
    j = j.join(fr, j["_q"] == fr["_fr"], "left")
    mapped = F.col("parameter_id").isNotNull()
    return j.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~mapped).alias("no_parameter"),
        F.count_if(mapped & F.col("_st").isNull()).alias("no_station"),
        F.count_if(mapped & ~F.coalesce("_has_fraction", F.lit(False))).alias("no_fraction"))


def unknown_codes(values: DataFrame, value_col: str, code_lists: DataFrame,
                  list_name: str = QUALITY_LIST) -> DataFrame:
    """Distinct non-null codes absent from an official code list, with row counts.

    Code list codes are compared as integers, so zero-padding is ignored.
    """
    known = bounded_broadcast(
        code_lists.where(F.col("list_name") == list_name)
        .select(strip("code").try_cast("int").alias("_known")).distinct())
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(value_col)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(known, counts[value_col] == known["_known"], "left_anti")


MAPPED_SPLIT_KEY = ("parameter_code", "grootheid_code", "hoedanigheid_code")
OBSERVED_COMBINATION = ("locatie_code", "parameter_code", "grootheid_code",
                        "hoedanigheid_code", "eenheid_code")


def mapped_unmapped(measurements: DataFrame, parameter_map: DataFrame) -> DataFrame:
    """Distinct observed combinations, marked mapped when a mapping row has their key.

    The key leaves out the unit and compares exactly and null-safely with
    any mapping row.
    """
    combos = measurements.select(*OBSERVED_COMBINATION).distinct()
    keys = bounded_broadcast(parameter_map.select(
        *[F.col(k).alias(f"_m_{k}") for k in MAPPED_SPLIT_KEY]).distinct()
        .withColumn("_hit", F.lit(True)))
    cond = null_safe_on(combos, keys, [(k, f"_m_{k}") for k in MAPPED_SPLIT_KEY])
    j = combos.join(keys, cond, "left")
    return j.select(*OBSERVED_COMBINATION, F.coalesce("_hit", F.lit(False)).alias("mapped"))


def coverage_per_location(split: DataFrame) -> DataFrame:
    """Mapped and unmapped combination counts per location code."""
    g = split.groupBy("locatie_code").agg(
        F.count_if("mapped").alias("n_mapped"), F.count_if(~F.col("mapped")).alias("n_unmapped"))
    return g.withColumn("share_mapped",
                        F.col("n_mapped") / (F.col("n_mapped") + F.col("n_unmapped")))


def extract_year_spread(measurements: DataFrame, extract="extract_name",
                        date="eventdatum") -> DataFrame:
    """Per extract file and sample year: rows, first and last sample date.

    An extract is filed under one year (the first four-digit number in its
    name) but may hold late observations of earlier years.  ``late`` marks
    sample years before the extract's own, whose published deliveries the
    file changes.  One aggregate over the facts, combined map-side.
    """
    extract_year = F.regexp_extract(F.col(extract), r"([0-9]{4})", 1).try_cast("int")
    spread = measurements.groupBy(
        extract, extract_year.alias("extract_year"), F.year(date).alias("sample_year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(date).alias("first_date"),
        F.max(date).alias("last_date"))
    return spread.withColumn("late", F.col("sample_year") < F.col("extract_year"))


# A delivered series: one parameter in one fraction and unit at a station.
DELIVERED_SERIES_KEY = ("station", "parameter_id", "fraction", "unit_id")


def month_gaps(rows: DataFrame, date: str = "sample_date",
               keys=DELIVERED_SERIES_KEY) -> DataFrame:
    """Per series, the calendar months without a result.

    A month counts as covered when the series has a ``valid`` row dated in
    it.  The covered months of a series are one 12-bit mask
    (``bit_or`` of ``1 << (month - 1)``), an aggregate combined map-side,
    so a hot station never gathers its rows in one task; the missing months
    are read from the mask over the fixed list 1 to 12.  A series whose rows
    are all invalid misses all twelve months.  ``n_rows`` counts valid rows.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.month(date) - 1)
    masks = rows.groupBy(*keys).agg(
        F.count_if("valid").alias("n_rows"),
        F.coalesce(F.bit_or(F.when(F.col("valid"), bit)), F.lit(0)).alias("_mask"))
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)),
                       lambda m: F.col("_mask").bitwiseAND(
                           F.call_function("shiftleft", F.lit(1), m - 1)) == 0)
    return masks.select(*keys, "n_rows", F.bit_count("_mask").cast("bigint").alias("n_months"),
                        missing.alias("missing_months"))
