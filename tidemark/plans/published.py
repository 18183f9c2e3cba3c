"""Checks and statistics over the deliveries sent out so far.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.  A year is
published again after corrections; its run with the highest number is current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators.delivery import DELIVERY_COLUMNS, DUTCH_HEADERS, DUTCH_ORDER, from_headers
from tidemark.plans import yearly_sql
from tidemark.plans.sqltext import st
from tidemark.plans.yearly import all_years_blocks
from tidemark.session import shared_dir
from tidemark.sources.sinks import BOM, DELIVERY_CSV_OPTIONS
from tidemark.sources.tables import Tables

SERIES = ("station", "fraction", "parameter_id", "unit_id")
ROW_KEY = ("station", "sample_date", "fraction", "parameter_id", "unit_id")


def published_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All published rows with stripped cells; blanks are empty text."""
    rows = spark.read.parquet(f"{base_dir.rstrip('/')}/published_deliveries.parquet")
    cells = {c: F.coalesce(strip("station_id" if c == "station" else c), F.lit(""))
             for c in DELIVERY_COLUMNS}
    return rows.select("published_row", "reporting_year", "run_no",
                       *[v.alias(c) for c, v in cells.items()])


def current_rows(rows: DataFrame) -> DataFrame:
    """The rows of each year's current run."""
    current = rows.groupBy("reporting_year").agg(F.max("run_no").alias("run_no"))
    return rows.join(current, ["reporting_year", "run_no"])


def published_year_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each series in each year's current run, with the year before."""
    rows = current_rows(published_rows(spark, base_dir))
    number = F.when(F.col("result").rlike(r"^-?[0-9]+([.,][0-9]+)?$"),
                    F.replace("result", F.lit(","), F.lit(".")).cast("double"))
    stats = (rows.withColumn("number", number)
             .groupBy(*SERIES, "reporting_year").agg(
                 F.count("*").alias("n_rows"), F.count("number").alias("n_results"),
                 F.count_if(F.col("number").isNotNull() & (F.col("lq") == "<")).alias("n_below"),
                 F.count_if(F.col("result") == "NV").alias("n_not_valid"),
                 F.count_if(F.col("result") == "NM").alias("n_not_measured"),
                 F.avg("number").alias("mean_result"), F.min("number").alias("min_result"),
                 F.max("number").alias("max_result")))
    # Years are few, so a series is a short window whatever the number of rows.
    before = Window.partitionBy(*SERIES).orderBy("reporting_year").rangeBetween(-1, -1)
    return stats.withColumn("previous_mean", F.max("mean_result").over(before))


PUBLISHED_YEAR_STATISTICS_SQL = f"""
WITH p AS (
  SELECT reporting_year, run_no, coalesce({st('station_id')}, '') AS station,
         coalesce({st('fraction')}, '') AS fraction,
         coalesce({st('parameter_id')}, '') AS parameter_id,
         coalesce({st('unit_id')}, '') AS unit_id, coalesce({st('lq')}, '') AS lq,
         coalesce({st('result')}, '') AS result
  FROM published_deliveries),
n AS (
  SELECT *, CASE WHEN regexp_full_match(result, '-?[0-9]+([.,][0-9]+)?')
                 THEN CAST(replace(result, ',', '.') AS DOUBLE) END AS number
  FROM p WHERE run_no = (SELECT max(run_no) FROM p AS q WHERE q.reporting_year = p.reporting_year)),
s AS (
  SELECT station, fraction, parameter_id, unit_id, reporting_year, count(*) AS n_rows,
         count(number) AS n_results, count(*) FILTER (WHERE number IS NOT NULL AND lq = '<') AS n_below,
         count(*) FILTER (WHERE result = 'NV') AS n_not_valid,
         count(*) FILTER (WHERE result = 'NM') AS n_not_measured,
         avg(number) AS mean_result, min(number) AS min_result, max(number) AS max_result
  FROM n GROUP BY ALL)
SELECT s.*, b.mean_result AS previous_mean
FROM s LEFT JOIN s AS b ON b.station = s.station AND b.fraction = s.fraction
  AND b.parameter_id = s.parameter_id AND b.unit_id = s.unit_id
  AND b.reporting_year = s.reporting_year - 1
"""


def published_format_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows that break the delivery format, with the rules they break."""
    rows = published_rows(spark, base_dir)
    manual = (spark.read.parquet(f"{base_dir.rstrip('/')}/parameter_map.parquet")
              .where(F.col("reported") == "AM").select(strip("parameter_id").alias("parameter_id"))
              .dropna().distinct().withColumn("manual", F.lit(True)))
    date, result = F.col("sample_date"), F.col("result")
    real_date = date.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & (
        F.year(F.try_to_date(date, "dd/MM/yyyy")) == F.col("reporting_year"))
    broken = {
        "date": ~(F.coalesce(real_date, F.lit(False)) | ((date == "") & (result == "NM"))),
        "parameter": F.col("parameter_id") == "",
        "result": ~(result.isin("NV", "NM") | result.rlike(r"^-?[0-9]+\.[0-9]{4}$")
                    | (F.coalesce("manual", F.lit(False)) & (result != ""))),
        "station": F.col("station") == ""}
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in broken.items()]))
    return (rows.join(manual, "parameter_id", "left")
            .select("published_row", "reporting_year", "run_no", found.alias("broken"))
            .where(F.size("broken") > 0))


PUBLISHED_FORMAT_VIOLATIONS_SQL = f"""
WITH p AS (
  SELECT published_row, reporting_year, run_no, coalesce({st('station_id')}, '') AS station,
         coalesce({st('parameter_id')}, '') AS parameter_id,
         coalesce({st('sample_date')}, '') AS day, coalesce({st('result')}, '') AS result
  FROM published_deliveries),
v AS (
  SELECT published_row, reporting_year, run_no, list_filter([
    CASE WHEN NOT (coalesce(regexp_full_match(day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                            AND year(try_strptime(day, '%d/%m/%Y')) = reporting_year, false)
                   OR (day = '' AND result = 'NM')) THEN 'date' END,
    CASE WHEN parameter_id = '' THEN 'parameter' END,
    CASE WHEN NOT (result IN ('NV', 'NM') OR regexp_full_match(result, '-?[0-9]+[.][0-9]{{4}}')
                   OR (result <> '' AND parameter_id IN (
                         SELECT {st('parameter_id')} FROM parameter_map
                         WHERE reported = 'AM' AND parameter_id IS NOT NULL))) THEN 'result' END,
    CASE WHEN station = '' THEN 'station' END], lambda x: x IS NOT NULL) AS broken
  FROM p)
SELECT * FROM v WHERE len(broken) > 0
"""


def published_delivery_diff(spark: SparkSession, base_dir: str,
                            out_base: str | None = None) -> DataFrame:
    """Rows that each published run adds, removes or changes against the run before it.

    Every run is written as text in the delivery format and read back, so the files that
    are sent out are what is compared.
    """
    names = [DUTCH_HEADERS[c] for c in DUTCH_ORDER]
    names[0] = BOM + names[0]
    run = ["reporting_year", "run_no"]
    base = out_base or f"{shared_dir(spark)}/tidemark/published"
    path = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
    (published_rows(spark, base_dir)
     .select(*run, *[F.col(c).alias(n) for c, n in zip(DUTCH_ORDER, names)])
     .write.partitionBy(*run).options(**DELIVERY_CSV_OPTIONS).csv(path))
    text = spark.read.options(**DELIVERY_CSV_OPTIONS).option("multiLine", "true").csv(path)
    cells = from_headers(text.drop(*run)).columns
    rows = text.select(*[F.col(c).cast("int") for c in run], *[
        F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n)
        for c, n in zip([c for c in text.columns if c not in run], cells)])
    order = Window.partitionBy("reporting_year").orderBy("run_no")
    pairs = (rows.select(*run).distinct().withColumn("old_run", F.lag("run_no").over(order))
             .where("old_run IS NOT NULL").withColumnRenamed("run_no", "new_run"))
    value = F.concat_ws(" ", "lq", "result")
    sides = [rows.withColumnRenamed("run_no", side).join(pairs, ["reporting_year", side]).select(
                 "reporting_year", "old_run", "new_run", *ROW_KEY,
                 F.lit(side).alias("side"), value.alias("value"))
             for side in ("old_run", "new_run")]
    lists = {side: F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("value"))))
             for side in ("old_run", "new_run")}
    return (sides[0].union(sides[1]).groupBy("reporting_year", "old_run", "new_run", *ROW_KEY)
            .agg(lists["old_run"].alias("old_values"), lists["new_run"].alias("new_values"))
            .where("old_values <> new_values")
            .select("reporting_year", "old_run", "new_run", *ROW_KEY,
                    F.when(F.size("old_values") == 0, "added")
                    .when(F.size("new_values") == 0, "removed").otherwise("changed").alias("change"),
                    "old_values", "new_values"))


PUBLISHED_DELIVERY_DIFF_SQL = f"""
WITH p AS (
  SELECT reporting_year, run_no, coalesce({st('station_id')}, '') AS station,
         coalesce({st('sample_date')}, '') AS sample_date, coalesce({st('fraction')}, '') AS fraction,
         coalesce({st('parameter_id')}, '') AS parameter_id, coalesce({st('unit_id')}, '') AS unit_id,
         coalesce({st('lq')}, '') || ' ' || coalesce({st('result')}, '') AS value
  FROM published_deliveries),
r AS (SELECT reporting_year, run_no AS new_run,
             lag(run_no) OVER (PARTITION BY reporting_year ORDER BY run_no) AS old_run
      FROM (SELECT DISTINCT reporting_year, run_no FROM p)),
s AS (
  SELECT r.*, p.* EXCLUDE (reporting_year), p.run_no = r.new_run AS newer
  FROM r JOIN p ON p.reporting_year = r.reporting_year AND p.run_no IN (r.old_run, r.new_run)
  WHERE r.old_run IS NOT NULL),
g AS (
  SELECT reporting_year, old_run, new_run, station, sample_date, fraction, parameter_id, unit_id,
         coalesce(list_sort(list(value) FILTER (WHERE NOT newer)), []) AS old_values,
         coalesce(list_sort(list(value) FILTER (WHERE newer)), []) AS new_values
  FROM s GROUP BY ALL)
SELECT reporting_year, old_run, new_run, station, sample_date, fraction, parameter_id, unit_id,
       CASE WHEN len(old_values) = 0 THEN 'added' WHEN len(new_values) = 0 THEN 'removed'
            ELSE 'changed' END AS change, old_values, new_values
FROM g WHERE old_values <> new_values
"""


def compare_deliveries(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Per year and parameter, how many keys have the same content in both deliveries.

    A key is a station, day, fraction, parameter and unit of a year; its content is all its
    pairs of ``lq`` and ``result`` with their repeats.  Cells compare as stripped text.  Both
    sides are counted in one aggregate, so nothing is joined and a key with very many rows is
    reduced before it meets the others.
    """
    key = ["reporting_year", *ROW_KEY]
    cells = [F.coalesce(strip(c), F.lit("")).alias(c) for c in (*ROW_KEY, "lq", "result")]
    sides = [rows.select("reporting_year", *cells, F.lit(c).alias("c"), F.lit(p).alias("p"))
             for rows, c, p in ((computed, 1, 0), (published, 0, 1))]
    keys = (sides[0].union(sides[1]).groupBy(*key, "lq", "result")
            .agg(F.sum("c").alias("c"), F.sum("p").alias("p"))
            .groupBy(*key).agg(F.sum("c").alias("c"), F.sum("p").alias("p"),
                               F.bool_and(F.col("c") == F.col("p")).alias("same")))
    both = (F.col("c") > 0) & (F.col("p") > 0)
    return keys.groupBy("reporting_year", "parameter_id").agg(
        F.count_if("same").alias("n_same"), F.count_if(both & ~F.col("same")).alias("n_different"),
        F.count_if(F.col("c") == 0).alias("n_only_published"),
        F.count_if(F.col("p") == 0).alias("n_only_computed"))


def delivery_reproduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the yearly job reproduces the published deliveries, per year and parameter."""
    return compare_deliveries(all_years_blocks(Tables(spark, base_dir)),
                              current_rows(published_rows(spark, base_dir)))


DELIVERY_REPRODUCTION_SQL = f"""
WITH cells AS (
  SELECT reporting_year, station, sample_date, fraction, parameter_id, unit_id, lq, result,
         true AS computed FROM ({yearly_sql.DELIVERY_BACKFILL_SQL})
  UNION ALL
  SELECT reporting_year, station_id, sample_date, fraction, parameter_id, unit_id, lq, result, false
  FROM published_deliveries AS p
  WHERE run_no = (SELECT max(run_no) FROM published_deliveries AS q
                  WHERE q.reporting_year = p.reporting_year)),
texts AS (
  SELECT reporting_year, computed, {', '.join(
      f"coalesce({st(c)}, '') AS {c}" for c in (*ROW_KEY, 'lq', 'result'))}
  FROM cells),
keys AS (
  SELECT reporting_year, parameter_id,
         list_sort(list({{'l': lq, 'r': result}}) FILTER (WHERE computed)) AS c,
         list_sort(list({{'l': lq, 'r': result}}) FILTER (WHERE NOT computed)) AS p
  FROM texts GROUP BY reporting_year, {', '.join(ROW_KEY)})
SELECT reporting_year, parameter_id, count(*) FILTER (WHERE c = p) AS n_same,
       count(*) FILTER (WHERE c <> p) AS n_different,
       count(*) FILTER (WHERE c IS NULL) AS n_only_published,
       count(*) FILTER (WHERE p IS NULL) AS n_only_computed
FROM keys GROUP BY reporting_year, parameter_id
"""
