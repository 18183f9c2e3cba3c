"""Code translation through mapping tables.

The parameter mapping translates a 4-part source key (parameter, quantity,
qualifier, unit code) to a reporting parameter, target unit and conversion
factor.  Its ``reported`` flag decides how a row takes part:

* blank, null or unknown: an ordinary measured parameter;
* ``SR``: source of a compound parameter (still measured);
* ``SNV``: measured, but always delivered as not valid;
* ``N``: not measured, reported once per station as ``NM``;
* ``SK``: skipped, so a derived compound is not counted twice;
* ``AM``: supplies the unit of manual assessments.

Flags compare exactly: ``sk`` or `` `` are ordinary measured rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import blank_to_null, normalize_key, strip
from tidemark.operators.joins import bounded_broadcast, null_safe_on

SOURCE_KEY = ("parameter_code", "grootheid_code", "hoedanigheid_code", "eenheid_code")
NOT_JOINED_FLAGS = ("N", "SK", "AM")

# Physical quantities whose id may be filled from the quantity code alone.
FALLBACK_QUANTITIES = ("GELDHD", "HH", "T", "pH")


class FlagSplit(NamedTuple):
    measured: DataFrame
    not_measured: DataFrame
    manual: DataFrame
    skipped: DataFrame
    force_nv: DataFrame


def _flag():
    return F.coalesce(F.col("reported"), F.lit(""))


def split_by_flag(mapping: DataFrame) -> FlagSplit:
    """Split the mapping on its ``reported`` flag; ``force_nv`` is part of ``measured``."""
    flag = _flag()
    return FlagSplit(
        measured=mapping.where(~flag.isin(*NOT_JOINED_FLAGS)),
        not_measured=mapping.where(flag == "N"),
        manual=mapping.where(flag == "AM"),
        skipped=mapping.where(flag == "SK"),
        force_nv=mapping.where(flag == "SNV"),
    )


def flag_roles(mapping: DataFrame) -> DataFrame:
    """One row per mapping row with its role and compound / forced-NV marks."""
    flag = _flag()
    role = (F.when(flag == "N", "not_measured").when(flag == "SK", "skipped")
            .when(flag == "AM", "manual").otherwise("measured"))
    return mapping.select(
        "map_row", "parameter_id", "reported", role.alias("role"),
        (flag == "SR").alias("compound_source"), (flag == "SNV").alias("force_nv"))


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row with the lowest ``order`` of each key; null keys group.

    ``order`` is a column name or a list of names compared in turn.  An
    aggregate over a struct led by the order columns: partial aggregation
    runs before the shuffle, and a hot key never gathers in one task.
    Keys are column names or expressions; the result has exactly the
    columns of ``df``, taken from the winning row.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    packed = F.min(F.struct(*[F.col(c) for c in order_cols],
                            *[F.col(c) for c in df.columns if c not in order_cols]))
    grouped = df.groupBy(*key_cols).agg(packed.alias("_first"))
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])


def trimmed_key_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping rows keyed by their stripped 4-part key (first row wins)."""
    keyed = mapping.select(*[strip(k).alias(f"k_{k}") for k in SOURCE_KEY],
                           "map_row", "parameter_id", "unit_id", "conversion")
    return first_per_key(keyed, [f"k_{k}" for k in SOURCE_KEY], "map_row")


def lookup_parameters(facts: DataFrame, mapping: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``parameter_id``, ``unit_id``, ``conversion`` and ``map_row``.

    The stripped 4-part key of each fact must equal, null-safely and
    case-sensitively, the key of a mapping row not flagged ``N``, ``SK`` or
    ``AM``.  The first mapping row of a key wins even when its target is
    null.  With ``how='inner'`` facts without a match or with a null
    target are dropped; with ``how='left'`` they stay with null columns.
    """
    lookup = trimmed_key_mapping(split_by_flag(mapping).measured)
    if how == "inner":
        lookup = lookup.where(F.col("parameter_id").isNotNull())
    lookup = bounded_broadcast(lookup)
    keyed = facts.select("*", *[strip(k).alias(f"_k_{k}") for k in SOURCE_KEY])
    cond = null_safe_on(keyed, lookup, [(f"_k_{k}", f"k_{k}") for k in SOURCE_KEY])
    joined = keyed.join(lookup, cond, how)
    return joined.drop(*[f"_k_{k}" for k in SOURCE_KEY], *[f"k_{k}" for k in SOURCE_KEY])


def attach_stations(facts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Add ``station`` from the station mapping.

    Exact, untrimmed, null-safe match on the location code.  A location with
    two mapping rows yields two rows; a location without one keeps a null
    station.
    """
    lookup = bounded_broadcast(station_map.select(
        F.col("locatie_code").alias("_st_code"), F.col("station_id").alias("station")))
    joined = facts.join(lookup, facts["locatie_code"].eqNullSafe(lookup["_st_code"]), "left")
    return joined.drop("_st_code")


def attach_fractions(facts: DataFrame, fraction_map: DataFrame) -> DataFrame:
    """Add ``fraction`` from the fraction mapping on the stripped qualifier.

    A null qualifier never matches; several mapping rows multiply.
    """
    lookup = bounded_broadcast(fraction_map.select(
        F.col("hoedanigheid_code").alias("_fr_code"), "fraction"))
    keyed = facts.withColumn("_fr_key", strip("hoedanigheid_code"))
    joined = keyed.join(lookup, keyed["_fr_key"] == lookup["_fr_code"], "left")
    return joined.drop("_fr_key", "_fr_code")


def map_codes(measurements: DataFrame, parameter_map: DataFrame, station_map: DataFrame,
              fraction_map: DataFrame, watch=lambda stage, rows: rows) -> DataFrame:
    """The three lookups of the yearly job in their fixed order: parameter, station, fraction."""
    out = watch("parameter_lookup", lookup_parameters(measurements, parameter_map, "inner"))
    out = watch("station_lookup", attach_stations(out, station_map))
    return watch("fraction_lookup", attach_fractions(out, fraction_map))


def lookup_by_parameter_code(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Lookup on the parameter code alone; may fan out.

    Null-safe, untrimmed, every flag; facts without a match keep null ids.
    """
    lookup = bounded_broadcast(mapping.select(
        F.col("parameter_code").alias("_pc"), "map_row", "parameter_id"))
    joined = facts.join(lookup, facts["parameter_code"].eqNullSafe(lookup["_pc"]), "left")
    return joined.drop("_pc")


def quantity_fallback(facts: DataFrame, mapping: DataFrame,
                      quantities=FALLBACK_QUANTITIES) -> DataFrame:
    """Fill ids the 4-part lookup missed from the quantity code.

    Adds ``primary_id`` (4-part lookup kept as a left join), ``fallback_id``
    (id of the first mapping row with an equal stripped quantity code, only
    for the physical ``quantities``) and ``parameter_id``, the first of the
    two that is set.
    """
    primary = lookup_parameters(facts, mapping, "left").withColumnRenamed(
        "parameter_id", "primary_id").drop("unit_id", "conversion", "map_row")
    by_quantity = first_per_key(
        mapping.select(strip("grootheid_code").alias("_q"), "map_row", "parameter_id"),
        ["_q"], "map_row").select("_q", F.col("parameter_id").alias("fallback_id"))
    by_quantity = bounded_broadcast(by_quantity.where(F.col("_q").isin(*quantities)))
    keyed = primary.withColumn("_gq", strip("grootheid_code"))
    out = keyed.join(by_quantity, keyed["_gq"] == by_quantity["_q"], "left").drop("_gq", "_q")
    return out.withColumn("parameter_id", F.coalesce("primary_id", "fallback_id"))


def forced_not_valid_ids(mapping: DataFrame, extra_ids=()) -> DataFrame:
    """Distinct ids always delivered as ``NV``: ``SNV`` rows plus ``extra_ids``."""
    snv = (split_by_flag(mapping).force_nv
           .select(blank_to_null("parameter_id").alias("parameter_id"))
           .where(F.col("parameter_id").isNotNull()))
    extra = [str(i).strip() for i in extra_ids if i is not None and str(i).strip()]
    if extra:
        spark = mapping.sparkSession
        snv = snv.unionByName(spark.createDataFrame([(i,) for i in extra], "parameter_id string"))
    return snv.distinct()


def source_combinations(df: DataFrame, keys=SOURCE_KEY) -> DataFrame:
    """Distinct normalized key combinations with their row counts."""
    return df.groupBy(*[normalize_key(k).alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_rows"))
