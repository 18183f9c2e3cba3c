"""Rendering the seven-column text delivery.

The delivery holds, per row: station, sample date (``dd/MM/yyyy``),
fraction, parameter id, limit symbol, result and unit, all as text and
never null.  Results have exactly four decimals; quality 99, forced-NV
parameters and the -999 sentinel are delivered as ``NV``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import render_date
from tidemark.functions.ids import natural_order
from tidemark.functions.numbers import SENTINEL, format4
from tidemark.functions.text import output_text, strip
from tidemark.operators.joins import bounded_broadcast, null_safe_on
from tidemark.session import materialize

DELIVERY_COLUMNS = ("station", "sample_date", "fraction", "parameter_id", "lq", "result",
                    "unit_id")

# A delivery row is identified by where, when and what was measured, in
# which unit; the limit symbol and the result are its values.
DELIVERY_KEY = ("station", "sample_date", "fraction", "parameter_id", "unit_id")
DELIVERY_VALUES = ("lq", "result")

GAP_CODE = 99
NOT_VALID = "NV"
NOT_MEASURED = "NM"

# Header profiles of the delivery format, keyed by internal column.  The
# misspelling "identiticatie" belongs to the format.
DUTCH_HEADERS = {
    "station": "Unieke identiticatie meetpunt",
    "sample_date": "Datum staalname",
    "fraction": "Geanalyseerde fractie",
    "parameter_id": "Unieke identificatie gemeten parameter",
    "lq": "Aanpak kwantificeringsgrens",
    "result": "Resultaat",
    "unit_id": "Unieke identificatie van de eenheid",
}
DUTCH_ORDER = DELIVERY_COLUMNS

# The alternative (French) header profile and its column order.
FRENCH_HEADERS = {
    "station": "Identitication unique de la station",
    "sample_date": "Date de prélévement",
    "fraction": "Fraction analysée",
    "parameter_id": "Identification unique du paramètre mesuré",
    "lq": "Gestion de la Limite de Quantification",
    "result": "Résultat",
    "unit_id": "Identification unique de l'unité",
}
FRENCH_ORDER = ("station", "sample_date", "fraction", "parameter_id", "lq", "result",
                "unit_id")

# Column order of the Dutch rendering of French-headed tables.
RENAMED_DUTCH_ORDER = ("station", "fraction", "sample_date", "lq", "result", "parameter_id",
                       "unit_id")


def result_text(result, quality, force_nv=None) -> F.Column:
    """Four-decimal result text.

    ``NV`` when the quality code is 99 (even for a null result) or the
    parameter is forced not valid; ``NV`` for the -999 sentinel; empty when
    the result is null.
    """
    r, q = F.col(result), F.col(quality)
    nv = q == F.lit(GAP_CODE)
    if force_nv is not None:
        nv = nv | F.coalesce(force_nv, F.lit(False))
    return (F.when(nv, F.lit(NOT_VALID))
            .when(r == F.lit(SENTINEL), F.lit(NOT_VALID))
            .when(r.isNull(), F.lit(""))
            .otherwise(format4(r)))


def with_valid(rows: DataFrame, force_nv_ids: DataFrame) -> DataFrame:
    """Resolved rows with ``valid``: whether the row is delivered as a real result.

    Gaps (quality 99), missing values, the -999 sentinel and parameters that
    are forced not valid are not.  ``force_nv_ids`` is as in ``render_measured``.
    """
    ids = bounded_broadcast(force_nv_ids.select(
        F.col("parameter_id").alias("_nv_id")).distinct())
    real = (F.col("result").isNotNull() & (F.col("quality") != F.lit(GAP_CODE))
            & (F.col("result") != F.lit(SENTINEL)) & (F.col("raw_value") != F.lit(SENTINEL)))
    joined = rows.join(ids, strip("parameter_id") == ids["_nv_id"], "left")
    return (joined.withColumn("valid", F.coalesce(real, F.lit(False)) & F.col("_nv_id").isNull())
            .drop("_nv_id"))


def leaked_sentinels(rows: DataFrame, force_nv_ids: DataFrame) -> DataFrame:
    """Rows after compounds that are delivered as a number made from a missing value.

    The code -999 is recognised only while it is unchanged.  A conversion factor or a compound
    sum turns it into a plausible number.  ``n_sentinels`` counts the source rows with the code.
    """
    ids = bounded_broadcast(force_nv_ids.select(F.col("parameter_id").alias("_nv_id")).distinct())
    numbers = rows.where((F.col("n_sentinels") > 0) & (F.col("result") != F.lit(SENTINEL))
                         & ~F.col("quality").eqNullSafe(GAP_CODE))
    return numbers.join(ids, strip("parameter_id") == F.col("_nv_id"), "left_anti").select(
        "station", "sample_date", "fraction", "parameter_id", "unit_id", "derived", "result",
        "n_sentinels")


def render_measured(rows: DataFrame, force_nv_ids: DataFrame) -> DataFrame:
    """Measured (and derived) rows in the seven text columns.

    ``force_nv_ids`` has one column ``parameter_id`` (stripped ids).
    """
    ids = bounded_broadcast(force_nv_ids.select(
        F.col("parameter_id").alias("_nv_id")).distinct())
    keyed = rows.withColumn("_pid", strip("parameter_id"))
    joined = keyed.join(ids, keyed["_pid"] == ids["_nv_id"], "left")
    forced = F.col("_nv_id").isNotNull()
    return joined.select(
        output_text("station").alias("station"),
        F.coalesce(render_date("sample_date"), F.lit("")).alias("sample_date"),
        output_text("fraction").alias("fraction"),
        output_text("parameter_id").alias("parameter_id"),
        output_text("lq").alias("lq"),
        result_text("result", "quality", forced).alias("result"),
        output_text("unit_id").alias("unit_id"))


def select_output_columns(df: DataFrame, columns=DELIVERY_COLUMNS) -> DataFrame:
    """Keep the delivery columns in order; fail if one is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing delivery columns: {missing}")
    return df.select(*columns)


def standardize(df: DataFrame, columns=DELIVERY_COLUMNS) -> DataFrame:
    """All delivery columns as stripped text without nulls."""
    others = [c for c in df.columns if c not in columns]
    return df.select(*[output_text(c).alias(c) for c in columns], *others)


def with_headers(df: DataFrame, headers=DUTCH_HEADERS, order=DUTCH_ORDER) -> DataFrame:
    """Rename the delivery columns to a header profile, in that profile's order."""
    return df.select(*[F.col(c).alias(headers[c]) for c in order])


def from_headers(df: DataFrame, headers=DUTCH_HEADERS) -> DataFrame:
    """Inverse of ``with_headers``; tolerates a byte-order mark on the first header."""
    back = {v: k for k, v in headers.items()}
    cols = []
    for c in df.columns:
        name = back.get(c.lstrip("\ufeff"))
        if name is not None:
            cols.append(F.col(f"`{c}`").alias(name))
    return df.select(*cols)


def measured_sort_keys(station="station", sample_date="sample_date",
                       parameter_id="parameter_id", fraction="fraction"):
    """Station, real date, parameter (natural id order), fraction; nulls last."""
    return [F.col(station).asc_nulls_last(), F.col(sample_date).asc_nulls_last(),
            *natural_order(parameter_id), F.col(fraction).asc_nulls_last()]


def global_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, computed without one task.

    The rows are range-partitioned and sorted by ``order``; each row's rank
    is its index inside its partition plus the row count of all earlier
    partitions.  The sorted rows are stored once, so that counts and rows
    come from the same partitions: two evaluations of a sort may cut them
    differently.  The per-partition counts are a table of one row per
    partition, broadcast back.
    """
    ordered = materialize(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(_offset_window()) - F.col("_n")).alias("_offset"))
    joined = ordered.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return joined.withColumn(name, F.col("_offset") + local + 1).drop("_pid", "_mid", "_offset")


def _offset_window():
    from pyspark.sql import Window
    # The count table has one row per partition; its running sum is tiny.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def french_to_dutch(df: DataFrame) -> DataFrame:
    """Switch French headers to Dutch ones, in the Dutch rendering's column order."""
    internal = from_headers(df, FRENCH_HEADERS)
    return with_headers(internal, DUTCH_HEADERS, RENAMED_DUTCH_ORDER)


def append_blocks(blocks) -> DataFrame:
    """Append delivery blocks by column name, duplicates kept, tagging ``block``."""
    out = None
    for i, df in enumerate(blocks, start=1):
        tagged = df.withColumn("block", F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def diff(old: DataFrame, new: DataFrame, key=DELIVERY_KEY, values=DELIVERY_VALUES) -> DataFrame:
    """Rows added, removed or changed between two versions of a delivery.

    Both versions are compared as multisets: per ``key`` and value
    combination, ``n_old`` and ``n_new`` count its rows in each version, and
    only combinations whose counts differ are returned.  ``change`` is
    ``added`` when the key is absent from ``old``, ``removed`` when it is
    absent from ``new``, and ``changed`` when the key is in both but its
    values differ (an old value has ``n_new`` 0 and the new one ``n_old``
    0; a repeated row shows as a count that grew).  Null cells compare
    equal.

    Both versions are reduced by one aggregate (combined map-side) before
    anything is joined; the join only meets keys that differ.
    """
    cols = [*key, *values]
    sides = (old.select(*cols, F.lit(1).alias("_o"), F.lit(0).alias("_n"))
             .unionByName(new.select(*cols, F.lit(0).alias("_o"), F.lit(1).alias("_n"))))
    counts = sides.groupBy(*cols).agg(F.sum("_o").cast("bigint").alias("n_old"),
                                      F.sum("_n").cast("bigint").alias("n_new"))
    differ = F.col("n_old") != F.col("n_new")
    per_key = (counts.groupBy(*key)
               .agg(F.sum("n_old").alias("_key_old"), F.sum("n_new").alias("_key_new"),
                    F.count_if(differ).alias("_n_differ"))
               .where(F.col("_n_differ") > 0)
               .select(*[F.col(k).alias(f"_k_{k}") for k in key], "_key_old", "_key_new"))
    rows = counts.where(differ)
    joined = rows.join(per_key, null_safe_on(rows, per_key, [(k, f"_k_{k}") for k in key]))
    change = (F.when(F.col("_key_old") == 0, F.lit("added"))
              .when(F.col("_key_new") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return joined.select(*cols, "n_old", "n_new", change.alias("change"))
