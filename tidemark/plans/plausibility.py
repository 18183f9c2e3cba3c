"""Queries that look for implausible results, trends and unmapped places, with their SQL.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import plausibility
from tidemark.plans.sqltext import MAPPED_CTE, nan_null, st
from tidemark.plans.yearly import harmonized
from tidemark.sources.tables import Tables

_MEASURED = "station IS NOT NULL AND result IS NOT NULL AND quality <> 99 AND raw_value <> -999"


def dissolved_above_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples whose dissolved part exceeds the total: wrong fractions, units or results."""
    return plausibility.dissolved_above_total(
        harmonized(Tables(spark, base_dir), keep=("parameter_code", "grootheid_code")))


DISSOLVED_ABOVE_TOTAL_SQL = f"""WITH {MAPPED_CTE},
codes AS (
  SELECT DISTINCT row_seq, {st('parameter_code')} AS parameter_code,
         {st('grootheid_code')} AS grootheid_code FROM measurements),
r AS (SELECT * FROM harmonized JOIN codes USING (row_seq) WHERE {_MEASURED})
SELECT d.station, d.sample_date, d.parameter_code, d.grootheid_code, d.unit_id,
       d.row_seq AS dissolved_row, t.row_seq AS total_row, d.result AS dissolved, t.result AS total
FROM r AS d JOIN r AS t USING (station, sample_date, parameter_code, grootheid_code, unit_id)
WHERE d.fraction = 'DIS' AND t.fraction = 'EB' AND d.result > t.result
  AND d.lq IS DISTINCT FROM '<' AND t.lq IS DISTINCT FROM '>'
"""


def suspect_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results far outside the usual range of their series, to check before delivery."""
    return plausibility.suspect_results(harmonized(Tables(spark, base_dir)))


SUSPECT_RESULTS_SQL = f"""WITH {MAPPED_CTE},
r AS (
  SELECT *, quantile_disc(result, 0.5) OVER series AS usual_result, count(*) OVER series AS n
  FROM harmonized WHERE station IS NOT NULL AND result > 0 AND quality <> 99
  WINDOW series AS (PARTITION BY station, fraction, parameter_id, unit_id)),
d AS (SELECT *, abs(log10(result) - log10(usual_result)) AS distance FROM r),
u AS (
  SELECT *, quantile_disc(distance, 0.5) OVER (
    PARTITION BY station, fraction, parameter_id, unit_id) AS usual_distance FROM d)
SELECT row_seq, station, sample_date, fraction, parameter_id, unit_id, result, usual_result,
       result / usual_result AS ratio, 0.6745 * distance / usual_distance AS score
FROM u WHERE n >= 10 AND usual_distance > 0 AND 0.6745 * distance / usual_distance > 3.5
"""


def seasonal_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of every measured series over the years, for the water-quality report."""
    return plausibility.seasonal_trends(harmonized(Tables(spark, base_dir)))


SEASONAL_TRENDS_SQL = f"""WITH {MAPPED_CTE},
m AS (
  SELECT {{'s': station, 'f': fraction, 'p': parameter_id, 'u': unit_id}} AS series,
         month(sample_date) AS month, year(sample_date) AS year, quantile_disc(result, 0.5) AS value
  FROM harmonized WHERE sample_date IS NOT NULL AND {_MEASURED} GROUP BY ALL),
pairs AS (
  SELECT series, count(*) AS n_pairs, CAST(sum(sign(b.value - a.value)) AS BIGINT) AS s,
         quantile_disc((b.value - a.value) / (b.year - a.year), 0.5) AS slope
  FROM m AS a JOIN m AS b USING (series, month) WHERE a.year < b.year GROUP BY series),
sizes AS (SELECT series, month, value, count(*) AS t FROM m GROUP BY ALL),
months AS (
  SELECT series, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties
  FROM sizes GROUP BY series, month),
v AS (
  SELECT series, CAST(sum(n) AS BIGINT) AS n_months,
         sum(n * (n - 1) * (2 * n + 5) - ties) / 18 AS variance
  FROM months GROUP BY series)
SELECT series.s AS station, series.f AS fraction, series.p AS parameter_id, series.u AS unit_id,
       n_months, n_pairs, s,
       CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt(variance) END AS z, slope
FROM pairs JOIN v USING (series)
"""


def unmapped_location_proposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """A station for every measured location that the station mapping misses, by position."""
    t = Tables(spark, base_dir)
    return plausibility.nearest_stations(t.measurements, t.station_map)


_LAT, _LON = nan_null("locatie_lat_etrs89"), nan_null("locatie_lon_etrs89")
UNMAPPED_LOCATION_PROPOSALS_SQL = f"""
WITH places AS (
  SELECT locatie_code, count(*) AS n_rows,
         avg({_LAT}) FILTER (WHERE {_LON} IS NOT NULL) AS lat,
         avg({_LON}) FILTER (WHERE {_LAT} IS NOT NULL) AS lon,
         locatie_code IN (SELECT locatie_code FROM station_map
                          WHERE locatie_code IS NOT NULL) AS mapped
  FROM measurements WHERE locatie_code IS NOT NULL GROUP BY locatie_code),
ranked AS (
  SELECT u.locatie_code, u.n_rows, k.locatie_code AS nearest_code,
         12742000 * asin(sqrt(least(1, pow(sin(radians(k.lat - u.lat) / 2), 2) + cos(radians(u.lat))
           * cos(radians(k.lat)) * pow(sin(radians(k.lon - u.lon) / 2), 2)))) AS distance_m
  FROM places AS u LEFT JOIN places AS k ON k.mapped AND k.lat IS NOT NULL
  WHERE NOT u.mapped AND u.lat IS NOT NULL)
SELECT locatie_code, n_rows, nearest_code,
       (SELECT arg_min({{'v': station_id}}, map_row).v FROM station_map
        WHERE locatie_code = nearest_code) AS station_id, round(distance_m, 1) AS distance_m
FROM ranked
QUALIFY row_number() OVER (PARTITION BY locatie_code ORDER BY distance_m, nearest_code) = 1
"""
