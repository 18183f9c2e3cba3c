"""Writing job output.

Each write lands in a fresh run folder ``<base>/run=<id>``.  A rerun with
the same inputs therefore *replaces* the published result (readers take the
newest run) without the library deleting anything it did not create in the
same run; Spark's commit protocol makes a run folder appear only when its
write succeeded.  Old runs can be removed by the operator of the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import DELIVERY_DATE_FORMAT
from tidemark.functions.ids import natural_order
from tidemark.operators.delivery import (DELIVERY_COLUMNS, DUTCH_HEADERS, DUTCH_ORDER,
                                         select_output_columns)

BOM = "\ufeff"

# Options of the delivery text format: ';' separated, '"' quoted with
# doubled quotes inside, UTF-8, empty strings as empty fields.
DELIVERY_CSV_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "encoding": "UTF-8",
}


def new_run_id() -> str:
    """Unique id of one write; later writes sort after earlier ones, within a second too."""
    now = time.time_ns()
    second = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
    return f"{second}-{now % 10**9:09d}-{uuid.uuid4().hex[:6]}"


def run_path(base: str, run_id: str) -> str:
    return f"{base.rstrip('/')}/run={run_id}"


def publish(df: DataFrame, base: str, fmt: str = "parquet", options: dict | None = None,
            run_id: str | None = None) -> str:
    """Write ``df`` as a new run under ``base`` and return the run folder."""
    path = run_path(base, run_id or new_run_id())
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
    return path


def write_tables(tables: dict, base: str, fmt: str = "parquet") -> dict:
    """Write several named tables, one folder each, in one run."""
    run_id = new_run_id()
    return {name: publish(df, f"{base.rstrip('/')}/{name}", fmt, run_id=run_id)
            for name, df in tables.items()}


def read_current(spark: SparkSession, base: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Rows of the newest run under ``base``."""
    df = (spark.read.format(fmt).options(**(options or {})).option("basePath", base)
          .load(base))
    newest = df.agg(F.max("run").alias("_newest"))
    return df.join(F.broadcast(newest), F.col("run") == F.col("_newest")).drop("_newest")


def delivery_order(block_col: str = "block"):
    """Written order: block, then station, real date, parameter (natural), fraction.

    Blank stations, dates and fractions come last.
    """
    parsed = F.try_to_date(F.col("sample_date"), DELIVERY_DATE_FORMAT)
    filled = lambda name: F.nullif(F.col(name), F.lit("")).asc_nulls_last()
    keys = [filled("station"), parsed.asc_nulls_last(), *natural_order("parameter_id"),
            filled("fraction")]
    return ([F.col(block_col).asc()] if block_col else []) + keys


def _delivery_lines(delivery: DataFrame, headers: dict, order, bom: bool) -> DataFrame:
    """The delivery as ordered ``line`` rows; each ``reporting_year`` starts with its headers."""
    year = ["reporting_year"] if "reporting_year" in delivery.columns else []
    block = "block" if "block" in delivery.columns else None
    cells = select_output_columns(delivery, [*order, *year, *filter(None, [block])])
    header = (BOM if bom else "") + ";".join(headers[c] for c in order)
    options = {k: v for k, v in DELIVERY_CSV_OPTIONS.items() if k != "encoding"}
    rows = cells.withColumns({"line": F.to_csv(F.struct(*order), options), "is_row": F.lit(1)})
    tops = delivery.select(*year).distinct() if year else delivery.sparkSession.range(1).select()
    tops = tops.withColumns({"line": F.lit(header), "is_row": F.lit(0)})
    return (rows.unionByName(tops, allowMissingColumns=True)
            .orderBy(*year, "is_row", *delivery_order(block)).select(*year, "line"))


def write_delivery(delivery: DataFrame, base: str, headers=DUTCH_HEADERS, order=DUTCH_ORDER,
                   bom: bool = True, run_id: str | None = None) -> str:
    """Write the delivery as ``;``-separated UTF-8 text, and return its run folder.

    Many tasks write one part each.  The parts, joined in the order of their names, are one
    CSV file: only the first begins with the headers, after a byte-order mark so that
    spreadsheet programs read it as UTF-8.
    """
    return publish(_delivery_lines(delivery, headers, order, bom), base, "text", run_id=run_id)


def write_deliveries(delivery: DataFrame, base: str, headers=DUTCH_HEADERS, order=DUTCH_ORDER,
                     bom: bool = True, run_id: str | None = None) -> str:
    """Write each ``reporting_year`` as a delivery of its own, all in one job.

    Year 2024 goes to ``<base>/year=2024/run=<id>``, as ``write_delivery`` would do with a
    folder for each year.  Returns the run id.
    """
    run_id = run_id or new_run_id()
    (_delivery_lines(delivery, headers, order, bom).withColumnRenamed("reporting_year", "year")
     .withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("year", "run").text(base))
    return run_id


def read_delivery(spark: SparkSession, path: str, headers=DUTCH_HEADERS,
                  order=DUTCH_ORDER) -> DataFrame:
    """Read a written delivery back as text in the internal column names.

    Empty fields come back as empty strings, never null.
    """
    raw = (spark.read.options(**DELIVERY_CSV_OPTIONS).options(header="false", multiLine="true")
           .schema(", ".join(f"{c} string" for c in order)).csv(path))
    is_header = F.lit(True)
    for c in order:
        is_header &= F.ltrim(F.coalesce(c, F.lit("")), F.lit(BOM)) == headers[c]
    return raw.where(~is_header).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DELIVERY_COLUMNS])


def assert_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Fail unless both frames hold the same multiset of rows.

    One aggregate over the union of both sides, each row counted +1 on one
    side and -1 on the other; any key whose counts do not cancel is a
    difference.  Columns are matched by name.
    """
    cols = expected.columns
    signed = (expected.select(*cols, F.lit(1).alias("_side"))
              .unionByName(actual.select(*cols, F.lit(-1).alias("_side"))))
    diff = (signed.groupBy(*cols).agg(F.sum("_side").alias("_n"))
            .where(F.col("_n") != 0).limit(5).collect())
    if diff:
        raise AssertionError(f"written rows differ from the source, e.g. {diff}")
